"""Distinct property counts per postal area, estimated from stored HyperLogLog sketches.

Sketches are mergeable, so a new year can be added without rescanning earlier rolls.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.addresses import postal_area
from lotledger.sources.tables import read_stored, overwrite_partitions

# 2^14 registers take at most 16 kB and give a standard error under 1%.
_SKETCH_PRECISION = 14


def update_sketches(roll: DataFrame, path: str) -> DataFrame:
    """Write a sketch per area and year in ``roll``, and return the sketches of all stored years."""
    sketches = (
        roll.select("pid", postal_area().alias("fsa"), "report_year")
        .dropna()
        .groupBy("fsa", "report_year")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64("pid"), _SKETCH_PRECISION).alias("sketch"),
        )
    )
    overwrite_partitions(sketches, path, "report_year")
    return read_stored(roll.sparkSession, path, sketches.schema)


def estimate_distinct_properties(sketches: DataFrame) -> DataFrame:
    """Estimate the yearly and cumulative distinct pid counts for each area and year."""
    running_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("fsa").orderBy("report_year")
    )
    return sketches.select(
        "fsa",
        "report_year",
        "n_rows",
        F.hll_sketch_estimate("sketch").alias("pids_in_year"),
        F.hll_sketch_estimate(running_sketch).alias("pids_to_date"),
    )
