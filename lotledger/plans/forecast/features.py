"""Feature preparation and train/validation splits for the price models."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.operators.sampling import uniform_draw
from lotledger.operators.skew import join_lookup
from lotledger.plans.prices.panel import price_column
from lotledger.settings import DEFAULTS, StudySettings
from lotledger.sources.results import create_result_table

HOLDOUT_FRACTION = 0.25


def label_column(settings: StudySettings = DEFAULTS) -> str:
    """Return the name of the price column used as the training label."""
    return price_column(settings.anchor_year)


def lag_price_columns(year: int, settings: StudySettings = DEFAULTS) -> list[str]:
    """Return the lagged price columns used to predict ``year``, oldest first."""
    return [
        price_column(lag_year)
        for lag_year in range(year - len(settings.report_years), year)
    ]


def is_training() -> Column:
    """Return a predicate matching rows in the training split."""
    return F.col("split_name") == "train"


def build_model_rows(panel: DataFrame, settings: StudySettings = DEFAULTS) -> DataFrame:
    """Select panel rows with an area, a year built and all prices, and add ``split_name``.

    The split is keyed on pid and folio, so duplicates cannot leak between training and validation.
    """
    required_cols = [*map(price_column, settings.years), "year_built", "fsa"]
    complete_rows = panel.select("pid", "folio", *required_cols).dropna(
        subset=required_cols
    )
    is_holdout = uniform_draw(settings.seed, "pid", "folio") < HOLDOUT_FRACTION
    return complete_rows.withColumn(
        "split_name", F.when(is_holdout, "valid").otherwise("train")
    )


def sort_for_scoring(rows: DataFrame, settings: StudySettings = DEFAULTS) -> DataFrame:
    """Sort each partition by area and price so that similar rows are adjacent.

    Similar rows take the same paths through a forest, which keeps those nodes in the CPU cache.
    Materialise the result, because the planner drops a sort that is followed by a join.
    """
    return rows.sortWithinPartitions("fsa", label_column(settings))


def assign_fold(n_folds: int, settings: StudySettings = DEFAULTS) -> Column:
    """Return a zero-based fold index, keyed on pid and independent of the holdout split."""
    return F.floor(uniform_draw(f"fold {settings.seed}", "pid") * n_folds)


def index_areas(rows: DataFrame, settings: StudySettings = DEFAULTS) -> DataFrame:
    """Add a sparse one-hot encoding of the postal area to the model rows.

    ``fsa_index`` is the index of the row's active indicator, with areas in code point order.
    ``n_features`` is the length of the full vector: lagged prices, year built and indicators.
    """
    area_index = build_area_index(rows)
    n_features = len(settings.report_years) + 1 + area_index.count()
    indexed = join_lookup(rows.drop("split_name"), area_index, ["fsa"])
    return indexed.withColumn("n_features", F.lit(n_features))


def build_area_index(rows: DataFrame) -> DataFrame:
    """Build the ``(fsa, fsa_index)`` lookup table, in code point order.

    Three-character area codes have bounded cardinality, so they are safe to collect.
    """
    areas = sorted(name for (name,) in rows.select("fsa").distinct().collect())
    return create_result_table(
        rows.sparkSession, zip(areas, count()), "fsa string, fsa_index int"
    )
