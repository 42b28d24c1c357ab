"""Running totals, row numbers and ranks over groups of any size.

A window function processes each group in a single task. To handle skew, hot keys are first
range-partitioned into slices. Windows run within each slice, and per-slice summaries combine the
results across slices.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.operators.skew import join_lookup, with_size_stats, split_hot_keys
from lotledger.sources.scratch import materialise

_SLICE_COLUMN = "_slice"
_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}


@dataclass(frozen=True)
class Running:
    """An aggregate of ``value`` over the preceding rows, following rows or all rows of a group.

    The result is null when the window frame is empty.
    """

    aggregate: Literal["sum", "min", "max"]
    value: Column
    rows: Literal["before", "after", "all"]

    def over(
        self, value: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Apply this aggregate to ``value`` as a window function."""
        window = Window.partitionBy(*keys)
        if self.rows != "all":
            # An unbounded-following frame takes quadratic time, so reverse the sort instead.
            direction = F.asc if self.rows == "before" else F.desc
            window = window.orderBy(*map(direction, order_by))
            window = window.rowsBetween(Window.unboundedPreceding, -1)
        return _AGGREGATES[self.aggregate](value).over(window)

    def merge(self, within_slice: Column, across_slices: Column) -> Column:
        """Combine the within-slice and cross-slice results. Either may be null."""
        if self.rows == "all":
            return across_slices
        if self.aggregate == "sum":
            return F.coalesce(within_slice + across_slices, within_slice, across_slices)
        return (F.least if self.aggregate == "min" else F.greatest)(
            within_slice, across_slices
        )


def with_running_aggregates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Running
) -> DataFrame:
    """Add running aggregates partitioned by ``keys`` and sorted ascending by ``order_by``."""
    regular_df, hot_df = split_hot_keys(df, keys)
    result_df = _aggregate_over_window(regular_df, keys, order_by, aggregates)
    return (
        result_df
        if hot_df is None
        else result_df.unionByName(
            _aggregate_over_slices(hot_df, keys, order_by, aggregates)
        )
    )


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add a global 1-based row number, sorted ascending by ``order_by`` with nulls first."""
    materialised_df = materialise(df.withColumn("_table", F.lit(0)))
    counted_df = with_running_aggregates(
        materialised_df,
        ["_table"],
        order_by,
        _before=Running("sum", F.lit(1), "before"),
    )
    row_number = (F.coalesce("_before", F.lit(0)) + 1).cast("int")
    return counted_df.withColumn(output_col, row_number).drop("_table", "_before")


def rank_descending(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add ``rank`` by descending ``value_col`` per group, plus ``group_rows`` and ``group_total``.

    Ties share a rank. Hot keys are ranked on their distinct values, so heavily repeated values
    do not cause skew either.
    """
    regular_df, hot_df = split_hot_keys(df, keys)
    rank_window = Window.partitionBy(*keys).orderBy(F.desc(value_col))
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = regular_df.withColumns(
        {
            "rank": F.rank().over(rank_window).cast("bigint"),
            "group_rows": F.count("*").over(group_window),
            "group_total": F.sum(value_col).over(group_window),
        }
    )
    if hot_df is None:
        return ranked_df
    tie_count = F.col("count")
    value_ranks_df = with_running_aggregates(
        materialise(hot_df.groupBy(*keys, value_col).count()),
        keys,
        [value_col],
        rank=Running("sum", tie_count, "after"),
        group_rows=Running("sum", tie_count, "all"),
        group_total=Running("sum", tie_count * F.col(value_col), "all"),
    )
    value_ranks_df = value_ranks_df.withColumn(
        "rank", F.coalesce("rank", F.lit(0)) + 1
    ).drop("count")
    return ranked_df.unionByName(
        join_lookup(
            hot_df, with_size_stats(value_ranks_df), [*keys, value_col], null_safe=True
        )
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``output_col``.

    Spark applies the limit in every task before the shuffle, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= n)


def _aggregate_over_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, Running],
) -> DataFrame:
    return df.withColumns(
        {
            name: spec.over(spec.value, keys, order_by)
            for name, spec in aggregates.items()
        }
    )


def _aggregate_over_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, Running],
) -> DataFrame:
    # Range boundaries are sampled, so materialise the slices to keep both reads consistent.
    sliced_df = materialise(
        df.repartitionByRange(*keys, *order_by).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
    )
    slice_keys = [*keys, _SLICE_COLUMN]
    summary_df = sliced_df.groupBy(*slice_keys).agg(
        *(
            _AGGREGATES[spec.aggregate](spec.value).alias(name)
            for name, spec in aggregates.items()
        )
    )
    cross_slice_df = summary_df.select(
        *slice_keys,
        *(
            spec.over(F.col(name), keys, [_SLICE_COLUMN]).alias(f"_carried_{name}")
            for name, spec in aggregates.items()
        ),
    )
    within_slice_df = _aggregate_over_window(
        sliced_df, slice_keys, order_by, aggregates
    )
    return join_lookup(
        within_slice_df, with_size_stats(cross_slice_df), slice_keys, null_safe=True
    ).select(
        *df.columns,
        *(
            spec.merge(F.col(name), F.col(f"_carried_{name}")).alias(name)
            for name, spec in aggregates.items()
        ),
    )
