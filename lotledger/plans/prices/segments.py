"""Market segmentation: cluster properties by price level, land share and age."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.prices import current_price
from lotledger.functions.statistics import standard_deviation
from lotledger.operators.training import training_layout
from lotledger.settings import DEFAULTS, EARLIEST_YEAR_BUILT, StudySettings

FEATURE_COLUMNS = ("log_price", "land_share", "age")

_MAX_ITERATIONS = 50
# K-means converges when no centroid moves more than this many standard deviations.
_TOLERANCE = 0.01


def segment_market(
    roll: DataFrame, n_segments: int = 6, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Assign the anchor year's properties to segments using k-means on standardised features."""
    properties = _build_features(roll, settings.anchor_year)
    stat_exprs = (
        F.struct(F.avg(name), standard_deviation(F.col(name)))
        for name in FEATURE_COLUMNS
    )
    feature_stats = properties.agg(*stat_exprs).first()
    if not any(stddev for _, stddev in feature_stats):
        return properties.withColumn("segment", F.lit(0))

    z_scores = (
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, feature_stats)
    )
    features = array_to_vector(F.array(*z_scores))
    kmeans = KMeans(
        k=n_segments,
        seed=settings.seed,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
        weightCol="count",
        predictionCol="segment",
    )
    with training_layout(properties.groupBy(*FEATURE_COLUMNS).count()) as training_data:
        model = kmeans.fit(training_data.withColumn("features", features))
    return model.transform(properties.withColumn("features", features)).drop("features")


def _build_features(roll: DataFrame, year: int) -> DataFrame:
    land_value = F.col("current_land_value")
    price = current_price()
    is_valid = (
        (F.col("report_year") == year)
        & (land_value >= 0)
        & (F.col("current_improvement_value") >= 0)
        & (price > 0)
        & F.col("year_built").between(EARLIEST_YEAR_BUILT, year)
    )
    return roll.filter(is_valid).select(
        "pid",
        "folio",
        F.log(price).alias("log_price"),
        (land_value / price).alias("land_share"),
        (year - F.col("year_built")).alias("age"),
    )
