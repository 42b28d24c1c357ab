"""Citywide and per-postal-area aggregates, computed in a single pass with grouping sets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_city_and_areas(
    df: DataFrame, *aggregates: Column, per: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows`` and ``aggregates`` citywide (scope ``all``, null fsa) and per ``fsa``.

    Rows with a null fsa count only towards the citywide result. ``per`` lists additional grouping
    columns. If it is empty, a placeholder row ensures a citywide result even for empty input, so
    the aggregates must ignore nulls.
    """
    flagged = df.withColumn("is_row", F.lit(True))
    if not per:
        placeholder_row = df.sparkSession.range(1, numPartitions=1).drop("id")
        flagged = flagged.unionByName(placeholder_row, allowMissingColumns=True)
    scope = F.when(F.grouping("fsa") == 1, "all").otherwise("fsa").alias("scope")
    grouped = flagged.groupingSets([[*per], [*per, "fsa"]], *per, "fsa").agg(
        scope, F.count("is_row").alias("n_rows"), *aggregates
    )
    keys = [*per, "scope", "fsa"]
    filtered = grouped.filter((F.col("scope") == "all") | F.col("fsa").isNotNull())
    return filtered.select(*keys, *grouped.columns[len(keys) :])
