"""Idempotent streaming sinks. A micro-batch replayed after a restart is stored only once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotledger.operators.ordering import top_n_per_group
from lotledger.session import ROCKSDB_STATE_STORE_CONF, session_options
from lotledger.sources.batches import BATCH_COLUMN, BatchTable
from lotledger.sources.scratch import materialise, scratch_scope


def start_stream(
    stream_df: DataFrame,
    folder: str,
    write_batch: Callable[[int, DataFrame], None],
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` on each micro-batch, checkpointing in ``folder``.

    ``every`` is the trigger interval, such as ``"1 minute"``. Without one, the query processes all
    available input and then stops. State is kept in RocksDB, unless the session configures
    another state store.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_batch(batch_id, batch_df)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    with session_options(stream_df.sparkSession, ROCKSDB_STATE_STORE_CONF):
        return writer.start(checkpointLocation=f"{folder}/checkpoint")


class AppendOnlyTable:
    """Append-only sink for rows derived from a stream of updates, deduplicated by update id.

    Every ``merge_every`` batches, a compacted copy of the new batches is also written. This reduces
    the number of directories that readers of a long-running stream open by that factor.
    """

    def __init__(
        self, spark: SparkSession, folder: str, merge_every: int = 100
    ) -> None:
        self._folder = folder
        self._merge_every = merge_every
        self._table = BatchTable(spark, f"{folder}/rows")
        self._merged = BatchTable(spark, f"{folder}/merged")

    def follow(
        self,
        updates: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        every: str | None,
    ) -> StreamingQuery:
        """Start a query that deduplicates updates, applies ``transform`` and appends the result."""

        def append_batch(batch_id: int, batch_df: DataFrame) -> None:
            # Materialise once: Spark commits state only on a full read, and again on every reread.
            self._table.write(batch_id, transform(materialise(batch_df)))
            if (
                len(unmerged_ids := self._unmerged(self._merged.batches()))
                >= self._merge_every
            ):
                unmerged_df = self._table.read_numbered(unmerged_ids).drop(BATCH_COLUMN)
                self._merged.write(unmerged_ids[-1], unmerged_df.hint("rebalance"))

        return start_stream(
            deduplicate_updates(updates), self._folder, append_batch, every
        )

    def rows(self) -> DataFrame:
        """Return all rows appended so far."""
        merged_ids = self._merged.batches()
        if not merged_ids:
            return self._table.read()
        df = self._merged.read_numbered(merged_ids)
        if unmerged_ids := self._unmerged(merged_ids):
            df = df.unionByName(self._table.read_numbered(unmerged_ids))
        return df.drop(BATCH_COLUMN)

    def _unmerged(self, merged_ids: list[int]) -> list[int]:
        last_merged_id = max(merged_ids, default=-1)
        return [
            batch_id for batch_id in self._table.batches() if batch_id > last_merged_id
        ]


class KeyedTable:
    """Upsert sink that holds the latest row per key of a streaming aggregation.

    Each batch writes only the changed rows. Every ``snapshot_every`` batches, a full snapshot is
    written instead, so readers never have to merge more than that many batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        snapshot_every: int = 20,
    ) -> None:
        self._folder = folder
        self._keys = keys
        self._snapshot_every = snapshot_every
        self._table = BatchTable(spark, f"{folder}/rows")

    def follow(self, aggregated_df: DataFrame, every: str | None) -> StreamingQuery:
        """Start writing the changed rows of an aggregation grouped by the table's keys."""
        return start_stream(
            aggregated_df, self._folder, self._store, every, mode="update"
        )

    def rows(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._since_snapshot())

    def _store(self, batch_id: int, changes_df: DataFrame) -> None:
        if self._table.has(batch_id):
            # A replayed batch must still be read in full, or Spark would not commit its state.
            changes_df.write.format("noop").mode("append").save()
        elif batch_id and batch_id % self._snapshot_every == 0:
            versioned_df = changes_df.withColumn(BATCH_COLUMN, F.lit(batch_id))
            self._table.write(
                batch_id, self._newest(versioned_df.unionByName(self._since_snapshot()))
            )
        else:
            self._table.write(batch_id, changes_df)

    def _since_snapshot(self) -> DataFrame:
        batch_ids = self._table.batches()
        snapshot_id = max(
            (n for n in batch_ids if n % self._snapshot_every == 0), default=0
        )
        return self._table.read_numbered([n for n in batch_ids if n >= snapshot_id])

    def _newest(self, versioned_df: DataFrame) -> DataFrame:
        return top_n_per_group(
            versioned_df, self._keys, [F.desc(BATCH_COLUMN)], 1, "nth"
        ).drop("nth", BATCH_COLUMN)


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate updates by ``update_id``.

    Corrections may arrive arbitrarily late, so there is no watermark and every id stays in state.
    """
    return updates.dropDuplicates(["update_id"])
