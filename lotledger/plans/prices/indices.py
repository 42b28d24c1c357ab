"""Price indices based on within-property changes, so new construction does not bias them."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.addresses import postal_area
from lotledger.operators.regression import fit_period_effects
from lotledger.plans.prices.history import positive_prices, with_prior_year
from lotledger.settings import DEFAULTS, StudySettings
from lotledger.sources.results import create_result_table


def compute_chained_area_index(
    roll: DataFrame, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Chain each area's yearly geometric mean price growth into an index.

    The first report year is 100. The index is null after any year with too few pairs.
    """
    start_year = settings.report_years[0]
    with_postal_code = roll.filter(F.col("property_postal_code").isNotNull())
    yearly_growth = (
        with_prior_year(
            positive_prices(with_postal_code, F.min(postal_area()).alias("fsa")),
            "price",
        )
        .filter(F.col("report_year") > start_year)
        .groupBy("fsa", "report_year")
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg(F.log(F.col("price") / F.col("prior_price"))).alias("log_growth"),
        )
        .filter(F.col("n_pairs") >= settings.min_group_rows)
    )
    window = Window.partitionBy("fsa").orderBy("report_year")
    is_contiguous = F.count("*").over(window) == F.col("report_year") - start_year
    return yearly_growth.select(
        "fsa",
        "report_year",
        "n_pairs",
        F.exp("log_growth").alias("growth"),
        F.when(is_contiguous, 100 * F.exp(F.sum("log_growth").over(window))).alias(
            "index_value"
        ),
    )


def compute_fixed_effects_index(
    roll: DataFrame, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Compute a citywide index by regressing log price on property and year fixed effects.

    Unlike a chained index, it also uses non-consecutive years. The first report year is 100.
    """
    observations = positive_prices(roll).withColumn("log_price", F.log("price"))
    effects = fit_period_effects(
        observations, "pid", "report_year", "log_price", base=settings.report_years[0]
    )
    rows = (
        (year, n_pids, None if effect is None else 100 * math.exp(effect))
        for year, (n_pids, effect) in effects.items()
    )
    return create_result_table(
        roll.sparkSession, rows, "report_year int, n_pids long, index_value double"
    )
