"""Repeated lookups of a few keys in a large table, for example from streaming micro-batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.operators.skew import is_broadcastable
from lotledger.sources.scratch import materialise

_SLOT_COLUMN = "_slot"
_N_SLOTS = 1 << 12


class LookupTable:
    """A materialised table, sorted by a hash of its key to enable Parquet data skipping."""

    def __init__(self, df: DataFrame, key: Sequence[str]) -> None:
        self._key = list(key)
        self._rows = materialise(df)
        self._is_small = is_broadcastable(self._rows)
        if not self._is_small:
            bucketed = self._rows.withColumn(_SLOT_COLUMN, self._slot())
            self._rows = materialise(
                bucketed.repartitionByRange(_SLOT_COLUMN).sortWithinPartitions(
                    _SLOT_COLUMN
                )
            )

    def rows_for(self, probe_df: DataFrame) -> DataFrame:
        """Return a superset of the rows whose key occurs in the materialised ``probe_df``.

        If the keys are small enough to broadcast, rows are filtered during the scan, which avoids
        shuffling the table. Otherwise the full table is returned for a regular join.
        """
        keys = probe_df.select(*self._key)
        if self._is_small or not is_broadcastable(keys):
            return self._rows.drop(_SLOT_COLUMN)
        buckets = [
            bucket for (bucket,) in keys.select(self._slot()).distinct().collect()
        ]
        candidates = self._rows.filter(F.col(_SLOT_COLUMN).isin(buckets)).drop(
            _SLOT_COLUMN
        )
        return materialise(
            candidates.join(F.broadcast(keys), self._key, "left_semi").repartition(1)
        )

    def _slot(self) -> Column:
        return F.pmod(
            F.xxhash64(*(F.col(name).cast("string") for name in self._key)), _N_SLOTS
        )
