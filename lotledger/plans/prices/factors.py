"""Significance tests and effect sizes for construction year and postal area as price factors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.statistics import SIGNIFICANCE_LEVEL, chi_squared_tail
from lotledger.operators.ordering import Running, with_running_aggregates
from lotledger.operators.skew import join_lookup, with_size_stats
from lotledger.plans.prices.panel import price_column, filter_with_postal_area
from lotledger.settings import DEFAULTS, StudySettings
from lotledger.sources.results import create_result_table
from lotledger.sources.scratch import materialise

_GROUP_KEY = ["factor", "level"]


def run_factor_tests(panel: DataFrame, settings: StudySettings = DEFAULTS) -> DataFrame:
    """Test ``year_built`` and ``fsa`` on the same prices and groups as their charts.

    Returns one row per factor. ``variance_share`` is the between-group share of total variance.
    The Kruskal-Wallis test makes the same comparison on ranks, so it is robust to outliers. Both
    are null if there are fewer than two groups or all prices are equal.
    """
    counts = _count_prices_by_level(panel, settings)
    weight = F.col("count")
    deviations = join_lookup(
        counts, materialise(_compute_deviations(counts)), ["factor", "price"]
    )
    group_sums = deviations.groupBy(*_GROUP_KEY).agg(
        F.sum(weight).alias("size"),
        *(F.sum(weight * F.col(name)).alias(name) for name in ("of_price", "of_rank")),
        *(
            F.sum(weight * F.col(c) ** 2).alias(f"squares_{c}")
            for c in ("of_price", "of_rank")
        ),
    )
    is_testable = (F.count("*") > 1) & (F.sum("squares_of_rank") > 0)

    def eta_squared(name: str) -> Column:
        ss_between = F.sum(F.col(name) ** 2 / F.col("size"))
        return F.when(is_testable, F.try_divide(ss_between, F.sum(f"squares_{name}")))

    test_results = group_sums.groupBy("factor").agg(
        F.sum("size").alias("n_rows"),
        F.count("*").alias("n_groups"),
        eta_squared("of_price").alias("variance_share"),
        # Computing H from the share of observed rank variance includes the tie correction.
        ((F.sum("size") - 1) * eta_squared("of_rank")).alias("h_statistic"),
    )
    factors = create_result_table(
        panel.sparkSession, [["year_built"], ["fsa"]], "factor string"
    )
    return (
        factors.join(test_results, "factor", "left")
        .fillna(0, ["n_rows", "n_groups"])
        .withColumn(
            "p_value", chi_squared_tail(F.col("h_statistic"), F.col("n_groups") - 1)
        )
        .withColumn("significant", F.col("p_value") < SIGNIFICANCE_LEVEL)
    )


def _count_prices_by_level(panel: DataFrame, settings: StudySettings) -> DataFrame:
    """Count the occurrences of each price by factor and level."""

    def build_observation(factor: str, year: int) -> Column:
        level = F.col(factor).cast("string").alias("level")
        price = F.col(price_column(year)).alias("price")
        return F.struct(F.lit(factor).alias("factor"), level, price)

    first_year = settings.report_years[0]
    year_built_struct = F.when(
        F.col("year_built") < first_year, build_observation("year_built", first_year)
    )
    factor_structs = F.array_compact(
        F.array(year_built_struct, build_observation("fsa", settings.anchor_year))
    )
    observations = filter_with_postal_area(panel).select(F.inline(factor_structs))
    counts = materialise(observations.groupBy(*_GROUP_KEY, "price").count())
    # An area's size includes rows with a null price, for consistency with its chart.
    group_sizes = counts.groupBy(*_GROUP_KEY).agg(F.sum("count").alias("size"))
    eligible_groups = group_sizes.filter(
        (F.col("factor") != "fsa") | (F.col("size") >= settings.min_group_rows)
    )
    return join_lookup(
        counts.dropna(subset="price"),
        with_size_stats(eligible_groups),
        _GROUP_KEY,
        "left_semi",
    )


def _compute_deviations(counts: DataFrame) -> DataFrame:
    """Compute the deviations of each price and its average rank from the factor's overall means."""
    tie_count, price = F.col("ties"), F.col("price")
    running_totals = with_running_aggregates(
        materialise(
            counts.groupBy("factor", "price").agg(F.sum("count").alias("ties"))
        ),
        ["factor"],
        ["price"],
        cheaper=Running("sum", tie_count, "before"),
        n_rows=Running("sum", tie_count, "all"),
        total=Running("sum", price.cast("double") * tie_count, "all"),
    )
    return running_totals.select(
        "factor",
        "price",
        (price - F.col("total") / F.col("n_rows")).alias("of_price"),
        (F.coalesce("cheaper", F.lit(0)) + (tie_count - F.col("n_rows")) / 2).alias(
            "of_rank"
        ),
    )
