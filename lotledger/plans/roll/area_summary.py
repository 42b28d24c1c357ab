"""A price summary by year and postal area, updated incrementally as corrections arrive."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.errors import InputError
from lotledger.functions.addresses import postal_area
from lotledger.functions.prices import current_price
from lotledger.operators.skew import join_lookup, with_size_stats
from lotledger.plans.roll.corrections import (
    KEY,
    PRECEDENCE_COLUMNS,
    is_upsert,
    is_valid_update,
)
from lotledger.sources.batches import BatchTable
from lotledger.sources.files import Location
from lotledger.sources.scratch import materialise, scratch_scope

_GROUP_KEY = ["report_year", "fsa"]
_MEASURE_COLUMNS = ["n_rows", "n_priced", "total_price"]


class AreaSummary:
    """A stored summary, backed by a ledger of each key's contribution to it.

    A correction retracts its key's old contribution and adds the new one, and only these deltas
    are applied to the summary. Measures are integers, so no rounding error accumulates.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._ledger = BatchTable(spark, f"{path}/ledger")
        self._summaries = BatchTable(spark, f"{path}/summary")
        self._applied_months = Location(spark, f"{path}/_applied")

    def start_from(self, roll: DataFrame) -> None:
        """Initialise batch 0 from the uncorrected roll, unless it already exists."""
        null_version = F.lit(None).cast(
            "struct<issued_at: timestamp_ntz, update_id: bigint>"
        )
        self._ledger.write(0, _compute_contributions(roll, F.lit(True), null_version))
        self._summarise(0)

    def apply(
        self,
        batches: Mapping[int, DataFrame],
        after_each: Callable[[int], None] | None = None,
    ) -> None:
        """Apply batches of corrections in batch id order, writing the summary after each.

        Batch ids must increase across calls, and batches already applied are skipped. The keys of
        all pending batches are looked up together, so catching up takes a single ledger scan.
        """
        applied_ids = self._ledger.batches()
        ledger = self._ledger.read()
        self._summarise(applied_ids[-1])
        pending_ids = sorted(batches.keys() - set(applied_ids))
        if not pending_ids:
            return
        if pending_ids[0] < applied_ids[-1]:
            raise InputError(
                f"batch {pending_ids[0]} comes after batch {applied_ids[-1]} was applied"
            )

        with scratch_scope():
            keys = reduce(
                DataFrame.union,
                (batches[batch_id].select(*KEY) for batch_id in pending_ids),
            )
            keys = materialise(keys.distinct())
            affected_entries = materialise(join_lookup(ledger, keys, KEY, "left_semi"))
            for batch_id in pending_ids:
                self._ledger.write(
                    batch_id,
                    _compute_ledger_deltas(affected_entries, batches[batch_id]),
                )
                self._summarise(batch_id)
                if after_each:
                    after_each(batch_id)
                affected_entries = affected_entries.union(self._ledger.read_latest())

    def apply_by_month(self, updates: DataFrame) -> None:
        """Apply corrections in one batch per calendar month of arrival, oldest first.

        Each month is fingerprinted by the count and a hash of its update ids. Later calls skip
        unchanged months and reprocess changed ones, regardless of how old the new rows are.
        Replaying a month's previously applied corrections is a no-op.
        """
        received_at = F.col("received_at")
        id_checksum = F.sum(F.xxhash64("update_id").cast("decimal(38, 0)"))
        months = updates.groupBy(
            F.trunc(received_at.cast("date"), "month").alias("month")
        ).agg(
            F.concat_ws("_", "month", F.count("*"), id_checksum).alias("contents"),
            F.min(received_at).cast("string").alias("earliest"),
            F.max(received_at).cast("string").alias("latest"),
        )
        applied = set(self._applied_months.names())
        changed = [
            month for month in sorted(months.collect()) if month.contents not in applied
        ]
        batch_months = dict(
            enumerate(changed, start=max(self._ledger.batches(), default=0) + 1)
        )
        self.apply(
            {
                n: updates.filter(received_at.between(m.earliest, m.latest))
                for n, m in batch_months.items()
            },
            after_each=lambda n: (
                self._applied_months / batch_months[n].contents
            ).write_text(""),
        )

    def rows(self) -> DataFrame:
        """Return the row count, priced row count and mean price of each non-empty year and area."""
        avg_price = F.try_divide("total_price", "n_priced")
        return (
            self._summaries.read_latest()
            .withColumn("avg_price", avg_price)
            .drop("total_price")
        )

    def _summarise(self, batch_id: int) -> None:
        """Add pending ledger deltas to the summary, including any left by an interrupted run."""
        last_summarised_id = max(self._summaries.batches(), default=-1)
        if batch_id <= last_summarised_id:
            return
        pending_ids = [
            n for n in self._ledger.batches() if last_summarised_id < n <= batch_id
        ]
        measures = self._ledger.read_numbered(pending_ids).select(
            *_GROUP_KEY, *_MEASURE_COLUMNS
        )
        if last_summarised_id >= 0:
            measures = measures.unionByName(self._summaries.read_latest())
        totals = (
            measures.dropna(subset=_GROUP_KEY)
            .groupBy(*_GROUP_KEY)
            .agg(*_sum_measures())
        )
        self._summaries.write(batch_id, totals.filter(F.col("n_rows") > 0))


def _compute_contributions(
    df: DataFrame, row_exists: Column, version: Column
) -> DataFrame:
    price = F.when(row_exists, current_price())
    return df.select(
        *KEY,
        postal_area().alias("fsa"),
        version.alias("version"),
        row_exists.cast("bigint").alias("n_rows"),
        price.isNotNull().cast("bigint").alias("n_priced"),
        F.coalesce(price, F.lit(0)).alias("total_price"),
    )


def _compute_ledger_deltas(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """Return deltas that retract each key's current contribution and add its latest update.

    A key is skipped unless its latest update is newer than all of its versions in the ledger.
    """
    valid = updates.filter(is_valid_update())
    incoming = with_size_stats(
        _compute_contributions(valid, is_upsert(), F.struct(*PRECEDENCE_COLUMNS))
    )
    is_applied = F.col("is_booked")
    # Reduce each key and area to its negated ledger total and its latest incoming update,
    # regardless of how many rows it has.
    delta_exprs = (
        F.when(is_applied, -F.sum(name))
        .otherwise(F.max_by(name, "version"))
        .alias(name)
        for name in _MEASURE_COLUMNS
    )
    candidates = (
        join_lookup(ledger, incoming.select(*KEY).distinct(), KEY)
        .withColumn("is_booked", F.lit(True))
        .unionByName(incoming.withColumn("is_booked", F.lit(False)))
        .groupBy(*KEY, "fsa", "is_booked")
        .agg(F.max("version").alias("version"), *delta_exprs)
    )
    # Version ties go to the existing ledger entry, so replaying an update is idempotent.
    priority = F.struct("version", "is_booked")
    max_priority = F.col("winner")
    return (
        candidates.withColumn("winner", F.max(priority).over(Window.partitionBy(*KEY)))
        .filter(~max_priority["is_booked"] & (is_applied | (priority == max_priority)))
        .select(*ledger.columns)
    )


def _sum_measures() -> list[Column]:
    return [F.sum(name).alias(name) for name in _MEASURE_COLUMNS]
