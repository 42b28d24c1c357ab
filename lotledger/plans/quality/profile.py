"""Column profiling: null counts, distinct counts and maximum string lengths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.operators.skew import repartition_for_parallelism


def profile_columns(df: DataFrame, per: str) -> DataFrame:
    """Profile all columns except ``per`` with exact counts, one row per column and ``per`` value.

    The input is scanned once. Pre-aggregating by value distributes the shuffle by value, even when
    the data is skewed on ``per``.
    """
    value_columns = [name for name in df.columns if name != per]
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    value = F.col("value")
    occurrences = F.col("count")
    return (
        repartition_for_parallelism(df)
        .unpivot(
            per,
            [F.col(name).cast("string") for name in value_columns],
            "column_name",
            "value",
        )
        .groupBy(per, "column_name", "value")
        .count()
        .groupBy(per, "column_name")
        .agg(
            F.sum(occurrences).alias("n_rows"),
            F.sum(F.when(value.isNull(), occurrences).otherwise(0)).alias("n_null"),
            F.count(value).alias("n_distinct"),
            F.max(
                F.when(F.col("column_name").isin(string_columns), F.length(value))
            ).alias("max_length"),
        )
    )
