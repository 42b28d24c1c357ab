"""Year-over-year change detection for each property in the roll."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.prices import current_price
from lotledger.operators.skew import join_lookup
from lotledger.sources.scratch import materialise

TRACKED_COLUMNS = (
    "folio",
    "legal_type",
    "zoning_classification",
    "to_civic_number",
    "street_name",
    "property_postal_code",
    "year_built",
)

_KEY = ["pid", "report_year"]


def build_change_log(roll: DataFrame, first_year: int) -> DataFrame:
    """List the properties ``added``, ``returned``, ``dropped`` or ``changed`` in each roll year.

    A property has changed if its set of values, including null, in any of ``TRACKED_COLUMNS``
    differs from the previous year. Price-only changes and duplicate rows are ignored.
    """
    keyed = roll.filter(F.col("pid").isNotNull() & F.col("report_year").isNotNull())
    signatures = F.struct(
        *(_value_set_signature(name).alias(name) for name in TRACKED_COLUMNS)
    ).alias("outlines")
    snapshots = materialise(
        keyed.groupBy(*_KEY).agg(F.max(current_price()).alias("price"), signatures)
    )
    years = [year for (year,) in snapshots.select("report_year").distinct().collect()]

    year = F.col("report_year")
    pid_window = Window.partitionBy("pid").orderBy("report_year")
    history = snapshots.withColumns(
        {
            "prior": F.lag(F.struct(year, "price", "outlines")).over(pid_window),
            "next_year": F.lead(year).over(pid_window),
        }
    ).join(materialise(_diff_multivalued_columns(keyed, snapshots)), _KEY, "left")

    def get_name_if_changed(name: str) -> Column:
        signature_changed = F.col("outlines")[name] != F.col("prior.outlines")[name]
        return F.when(signature_changed | F.array_contains("differing", name), name)

    changed_columns = F.nullif(
        F.concat_ws(",", *map(get_name_if_changed, TRACKED_COLUMNS)), F.lit("")
    )
    price = F.col("price")
    last_seen_year = F.col("prior.report_year")
    change_entry = (
        F.when(last_seen_year.isNull(), _entry(year, "added", after=price))
        .when(last_seen_year < year - 1, _entry(year, "returned", after=price))
        .when(
            changed_columns.isNotNull(),
            _entry(year, "changed", changed_columns, F.col("prior.price"), price),
        )
    )
    exists_next_year = F.col("next_year").eqNullSafe(year + 1)
    dropped_entry = F.when(~exists_next_year, _entry(year + 1, "dropped", before=price))
    entries = history.select("pid", F.inline(F.array(change_entry, dropped_entry)))
    return entries.filter(year.isin(years) & (year >= first_year))


def _value_set_signature(name: str) -> Column:
    """Summarise a column's set of values as its min, max and a null flag.

    Sets that differ only in values between the min and max have the same signature.
    """
    value = F.col(name)
    has_null = F.bool_or(value.isNull()).alias("has_null")
    return F.struct(F.min(value).alias("low"), F.max(value).alias("high"), has_null)


def _diff_multivalued_columns(keyed: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compare full value sets to find ``differing`` columns for the few multivalued properties."""
    multivalued_flags = (
        F.col(f"outlines.{name}.low") != F.col(f"outlines.{name}.high")
        for name in TRACKED_COLUMNS
    )
    pids = materialise(
        snapshots.filter(F.greatest(*multivalued_flags)).select("pid").distinct()
    )
    string_columns = [F.col(name).cast("string") for name in TRACKED_COLUMNS]
    values = join_lookup(keyed, pids, ["pid"], "left_semi").unpivot(
        _KEY, string_columns, "name", "value"
    )
    return (
        values.withColumn("age", F.explode(F.lit([0, 1])))
        .groupBy(
            "pid",
            (F.col("report_year") + F.col("age")).alias("report_year"),
            "name",
            "value",
        )
        .agg((F.min("age") == F.max("age")).alias("one_sided"))
        .filter("one_sided")
        .groupBy(*_KEY)
        .agg(F.collect_set("name").alias("differing"))
    )


def _entry(
    year: Column,
    change_kind: str,
    changed_columns: Column | None = None,
    before: Column | None = None,
    after: Column | None = None,
) -> Column:
    return F.struct(
        year.alias("report_year"),
        F.lit(change_kind).alias("change_kind"),
        F.lit(changed_columns).cast("string").alias("changed_columns"),
        F.lit(before).cast("long").alias("price_before"),
        F.lit(after).cast("long").alias("price_after"),
    )
