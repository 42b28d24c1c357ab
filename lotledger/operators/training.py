"""Deterministic partitioning and ordering of training data, so seeded fits are reproducible."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lotledger.operators.sampling import number_duplicates
from lotledger.sources.scratch import materialise

# Small tables are split into a few partitions to use several cores. Beyond that, partitions are
# filled before more are added, because MLlib shuffles one set of statistics per partition.
_MIN_ROWS_PER_PARTITION = 2_500
_BASE_PARTITION_COUNT = 8
_MAX_ROWS_PER_PARTITION = 250_000

# At this row count and above, the startup overhead of a pass is small relative to its runtime.
_NARROW_PASSES_FROM = 1_000_000
_FULL_NODES_PER_PASS = 200
_MAX_PASS_MEMORY_MB = 256
# A bin holds the count, the sum and the sum of squares of its labels.
_BYTES_PER_BIN = 24


@contextmanager
def training_layout(table: DataFrame) -> Iterator[DataFrame]:
    """Yield the rows deterministically partitioned and sorted by value, cached until exit.

    MLlib draws random numbers by partition and row position, so a seed is only reproducible with
    a fixed layout. Duplicates are distributed across partitions like any other rows. The cache
    keeps its lineage, so a partition lost to an executor failure is recomputed identically.
    """
    numbered = materialise(number_duplicates(table, "_copy"))
    partitioned = numbered.repartition(
        _choose_num_partitions(numbered.count()), *numbered.columns
    )
    sorted_df = partitioned.sortWithinPartitions(*numbered.columns).drop("_copy")
    try:
        yield sorted_df.persist()
    finally:
        sorted_df.unpersist()


def fills_cluster(spark: SparkSession, n_rows: int) -> bool:
    """Return whether a single fit on ``n_rows`` rows gives every core a full partition."""
    return n_rows >= _MAX_ROWS_PER_PARTITION * spark.sparkContext.defaultParallelism


def estimate_pass_memory_mb(n_rows: int, n_bins: int) -> int:
    """Estimate MLlib's ``maxMemoryInMB`` for regression trees with up to ``n_bins`` bins per node.

    The setting controls how many nodes are split per pass over the data. Every row traverses all
    trees in the pass, so smaller passes keep their nodes in the CPU cache and leave more heap for
    cached rows. It does not affect the fitted trees as long as every split considers all features.
    """
    if n_rows < _NARROW_PASSES_FROM:
        return _MAX_PASS_MEMORY_MB
    return min(
        math.ceil(_FULL_NODES_PER_PASS * n_bins * _BYTES_PER_BIN / 2**20),
        _MAX_PASS_MEMORY_MB,
    )


def _choose_num_partitions(n_rows: int) -> int:
    return max(
        min(math.ceil(n_rows / _MIN_ROWS_PER_PARTITION), _BASE_PARTITION_COUNT),
        math.ceil(n_rows / _MAX_ROWS_PER_PARTITION),
        1,
    )
