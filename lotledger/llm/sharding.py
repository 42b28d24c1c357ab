"""Sharding with Maglev consistent hashing (Eisenbud et al., "Maglev", 2016).

Each shard's id determines a preference order over the slots of a prime-sized lookup table. Shards
claim their next preferred free slot in round-robin order, so slot counts differ by at most one.
Each document is hashed to a slot and assigned a shard by one lookup in the broadcast table. Adding
or removing a shard leaves most slots, and therefore most documents, on the same shard.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lotledger.errors import InputError
from lotledger.llm.columns import unique_column_name, text_or_empty
from lotledger.sources.files import Location

TABLE_SIZE = 65_537
# Caps the broadcast size. A table should have at least 100 slots per shard.
MAX_TABLE_SIZE = 1 << 22


@dataclass(frozen=True)
class ShardTable:
    """Lookup table mapping each slot to a shard."""

    owners: tuple[int, ...]

    @classmethod
    def fill(cls, shards: Iterable[int], size: int = TABLE_SIZE) -> "ShardTable":
        """Populate a table of ``size`` slots with the given shard ids. ``size`` must be prime."""
        shards = sorted(set(shards))
        if not 2 <= size <= MAX_TABLE_SIZE or not _is_prime(size):
            raise InputError(
                f"the table size must be a prime of at most {MAX_TABLE_SIZE}"
            )
        if not 1 <= len(shards) <= size:
            raise InputError(f"there must be from 1 to {size} shards")
        # The size is prime, so probing with any smaller step visits every slot.
        next_slots = {
            shard: xxh3_64_intdigest(b"start %d" % shard) % size for shard in shards
        }
        steps = {
            shard: xxh3_64_intdigest(b"step %d" % shard) % (size - 1) + 1
            for shard in shards
        }
        owners: list[int | None] = [None] * size
        for i in range(size):
            shard = shards[i % len(shards)]
            while owners[next_slots[shard]] is not None:
                next_slots[shard] = (next_slots[shard] + steps[shard]) % size
            owners[next_slots[shard]] = shard
        return cls(tuple(owners))


def assign_shards(docs: DataFrame, table: ShardTable) -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle.

    Assignment depends only on the id, so large sources and duplicate groups are distributed evenly,
    and cleaning a document's text does not change its shard. Rows with the same id share a shard.
    Rows with a null id are hashed by their text instead.
    """
    owners = pa.array(table.owners, pa.int32())
    slots = pa.table(
        {"slot": pa.array(range(len(owners)), pa.int32()), "shard": owners}
    )
    lookup = F.broadcast(docs.sparkSession.createDataFrame(slots))
    slot_col = unique_column_name(docs, "_slot")
    hashed_docs = docs.drop("slot", "shard").withColumn(
        slot_col, F.pmod(_hash_document(0), len(owners)).cast("int")
    )
    return hashed_docs.join(lookup, F.col(slot_col) == F.col("slot")).drop(slot_col)


def write_shards(docs: DataFrame, table: ShardTable, path: str) -> DataFrame:
    """Write the output of ``assign_shards`` as Parquet partitioned by shard, and read it back.

    Large shards are split across multiple tasks and files. Rows within each file are in
    pseudo-random order to interleave sources. Empty shards have no partition directory. Existing
    data is never overwritten: ``path`` must not exist yet.
    """
    if Location(docs.sparkSession, path).exists():
        raise InputError(f"{path} exists already; shards need a new folder")
    sharded_docs = assign_shards(docs, table)
    shuffled_docs = sharded_docs.hint("rebalance", "shard").sortWithinPartitions(
        "shard", _hash_document(1)
    )
    shuffled_docs.write.parquet(path, partitionBy="shard")
    return docs.sparkSession.read.schema(sharded_docs.schema).parquet(path)


def _hash_document(seed: int) -> Column:
    doc_id = F.col("doc_id").cast("long")
    return F.xxhash64(F.lit(seed), doc_id, F.when(doc_id.isNull(), text_or_empty()))


def _is_prime(number: int) -> bool:
    return all(number % divisor for divisor in range(2, math.isqrt(number) + 1))
