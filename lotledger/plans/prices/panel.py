"""The price panel: a wide table of anchor-year properties with their prices for each study year."""

from collections.abc import Callable, Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.addresses import house_number, postal_area
from lotledger.functions.prices import (
    current_price,
    deflate,
    inflate,
    is_studied_zoning,
    percent_change,
    previous_price,
)
from lotledger.operators.skew import find_hot_keys, left_join_many_to_many
from lotledger.plans.prices.inflation import Rates
from lotledger.settings import DEFAULTS, StudySettings
from lotledger.sources.scratch import materialise

# Legal description and unit number columns, which no stage reads.
UNUSED_COLUMNS = (
    *(f"narrative_legal_line{n}" for n in range(1, 6)),
    "from_civic_number",
)

_PRICE_STRUCT_EXPR = "struct(price, previous_price)"


def price_column(year: int) -> str:
    """Return the panel column name for a year's assessed price."""
    return f"price_{year}"


def adjusted_column(year: int) -> str:
    """Return the panel column name for a year's inflation-adjusted price."""
    return f"adjusted_{year}"


def rate_column(year: int) -> str:
    """Return the panel column name for a year's inflation rate (null without an assessment)."""
    return f"inflation_{year}"


def build_panel(
    roll: DataFrame, rates: Rates, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Join each anchor-year assessment to the same pid's assessments from earlier years.

    Only rows in a studied zoning class and a year with an inflation rate are included, so a
    rezoned property has gaps. Duplicate pids within a year fan out; ``repeated_key_audit`` lists
    them. Rows with a null pid are kept but have no history.
    """
    years_with_rates = [year for year in settings.report_years if year in rates]
    filtered_roll = roll.drop(*UNUSED_COLUMNS).filter(
        is_studied_zoning(settings.excluded_zoning)
        & F.col("report_year").isin(years_with_rates)
    )
    assessments = _with_prices(filtered_roll, settings.anchor_year)
    hot_keys = find_hot_keys(filtered_roll.filter(F.col("pid").isNotNull()), ["pid"])
    if hot_keys is None:
        wide = _aggregate_history(assessments, settings)
    else:
        non_skewed = _aggregate_history(
            assessments.join(hot_keys, "pid", "left_anti"), settings
        )
        skewed = _join_skewed_history(
            assessments.join(hot_keys, "pid", "left_semi"), settings
        )
        wide = non_skewed.unionByName(skewed)

    years = settings.report_years
    # The rate is null for a year with no assessment, which makes its adjusted price null too.
    rate_by_year = {
        year: F.when(F.expr(f"in_{year} IS NOT NULL"), rates.get(year))
        for year in years
    }
    return wide.select(
        *filtered_roll.columns,
        postal_area().alias("fsa"),
        F.expr(f"in_{years[0]}.previous_price AS {price_column(settings.base_year)}"),
        *(F.expr(f"in_{year}.price AS {price_column(year)}") for year in years),
        *(rate_by_year[year].cast("double").alias(rate_column(year)) for year in years),
    ).withColumns(
        {adjusted_column(year): _inflate_base_price(year, settings) for year in years}
    )


def filter_with_postal_area(panel: DataFrame) -> DataFrame:
    """Keep rows that have a postal area. Only the trend tests also use rows without one."""
    return panel.filter(F.col("fsa").isNotNull())


def select_panel_overview(
    panel: DataFrame, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Select the panel's identifier, address, construction year and price columns."""
    return panel.select(
        "pid",
        "folio",
        "to_civic_number",
        "street_name",
        "property_postal_code",
        "fsa",
        "year_built",
        *map(price_column, settings.years),
        *map(adjusted_column, settings.report_years),
    )


def select_property_addresses(
    panel: DataFrame, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Select geocoding inputs for rows with a postal area, defaulting missing house numbers to 0.

    The adjusted price is included here because joining it back later would match locations to
    the wrong rows wherever a pid is null or duplicated.
    """
    return filter_with_postal_area(panel).select(
        "pid",
        "folio",
        "fsa",
        house_number().alias("civic_number"),
        "street_name",
        "property_postal_code",
        adjusted_column(settings.anchor_year),
    )


def stack_adjusted_prices(
    panel: DataFrame, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Unpivot non-null adjusted prices to one row per panel row and year, including the base year."""
    return panel.select("pid", "folio", explode_adjusted_prices(settings))


def adjusted_price_columns(settings: StudySettings = DEFAULTS) -> dict[int, str]:
    """Map each year to its adjusted price column. The base year uses its unadjusted price."""
    adjusted_cols = {year: adjusted_column(year) for year in settings.report_years}
    return {settings.base_year: price_column(settings.base_year), **adjusted_cols}


def explode_adjusted_prices(settings: StudySettings = DEFAULTS) -> Column:
    """Explode a panel row into ``(year, adjusted_price)`` rows, skipping null prices."""

    def build_price_array(year: int, name: str) -> Column:
        price = F.col(name).cast("double").alias("adjusted_price")
        row = F.struct(F.lit(year).alias("year"), price)
        return F.when(F.col(name).isNotNull(), F.array(row)).otherwise(F.array())

    return F.inline(
        F.concat(*starmap(build_price_array, adjusted_price_columns(settings).items()))
    )


def compute_real_prices(
    panel: DataFrame, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Deflate each year's price to base-year dollars and add the real gain since the base year."""

    def build_price_columns(year: int) -> list[Column]:
        price = F.col(price_column(year))
        rate = F.lit(0.0) if year == settings.base_year else F.col(rate_column(year))
        return [price.alias("price"), deflate(price, rate).alias("real_price")]

    base_price_col = price_column(settings.base_year)
    return (
        panel.select(
            "pid",
            "folio",
            "fsa",
            base_price_col,
            unpivot_years(settings.years, build_price_columns),
        )
        .filter(F.col("price").isNotNull())
        .withColumn(
            "real_gain_pct", percent_change(F.col("real_price"), F.col(base_price_col))
        )
        .drop(base_price_col)
    )


def unpivot_years(
    years: Sequence[int], columns_for_year: Callable[[int], list[Column]]
) -> Column:
    """Unpivot a wide row into one row per year, with ``year`` and that year's value columns."""
    rows = (
        F.struct(F.lit(year).alias("year"), *columns_for_year(year)) for year in years
    )
    return F.inline(F.array(*rows))


def _with_prices(roll: DataFrame, anchor_year: int) -> DataFrame:
    """Add current and previous prices, and null out the unused attributes of non-anchor years."""
    key_cols = ["pid", "report_year"]
    attribute_cols = [f"`{name}`" for name in roll.columns if name not in key_cols]
    return roll.select(
        *key_cols,
        current_price().alias("price"),
        previous_price().alias("previous_price"),
        *(
            F.expr(f"if(report_year = {anchor_year}, {c}, NULL) AS {c}")
            for c in attribute_cols
        ),
    )


def _aggregate_history(assessments: DataFrame, settings: StudySettings) -> DataFrame:
    """Return anchor rows with ``in_<year>`` for each report year, using one scan and one shuffle.

    Each pid's prices are collected in a single task, so hot keys must be removed first. Rows with
    a null pid collect no history and are salted by input partition id to avoid skew.
    """
    salted = assessments.withColumn(
        "spread", F.expr("if(pid IS NULL, spark_partition_id(), 0)")
    )
    prior_years = settings.report_years[:-1]
    # Only anchor rows get the collected arrays. Filling them on every row would take quadratic space.
    history_window = (
        Window.partitionBy("pid", "spread")
        .orderBy(F.expr(f"int(report_year = {settings.anchor_year})"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )

    def collect_prices(year: int) -> Column:
        prices = F.expr(
            f"if(pid IS NOT NULL AND report_year = {year}, {_PRICE_STRUCT_EXPR}, NULL)"
        )
        return F.collect_list(prices).over(history_window)

    with_history = salted.withColumns(
        {f"all_{year}": collect_prices(year) for year in prior_years}
    )
    wide = _select_anchor_rows(with_history, settings)
    for year in prior_years:
        wide = wide.withColumn(f"in_{year}", F.explode_outer(f"all_{year}"))
    return wide.drop("spread", *(f"all_{year}" for year in prior_years))


def _join_skewed_history(assessments: DataFrame, settings: StudySettings) -> DataFrame:
    """Build the same output as ``_aggregate_history`` for hot keys, with one salted join per year."""
    materialised = materialise(assessments)
    wide = _select_anchor_rows(materialised, settings)
    for year in settings.report_years[:-1]:
        year_assessments = materialised.filter(F.col("report_year") == year)
        prices = year_assessments.selectExpr(
            "pid", f"{_PRICE_STRUCT_EXPR} AS in_{year}"
        )
        wide = materialise(left_join_many_to_many(wide, prices, ["pid"]))
    return wide


def _select_anchor_rows(assessments: DataFrame, settings: StudySettings) -> DataFrame:
    anchor_rows = assessments.filter(F.col("report_year") == settings.anchor_year)
    return anchor_rows.withColumn(
        f"in_{settings.anchor_year}", F.expr(_PRICE_STRUCT_EXPR)
    )


def _inflate_base_price(year: int, settings: StudySettings) -> Column:
    rate = F.col(rate_column(year))
    if settings.adjustment == "deflate":
        return deflate(F.col(price_column(year)), rate)
    return inflate(F.col(price_column(settings.base_year)), rate)
