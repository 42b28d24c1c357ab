"""Find the fingerprints that each document shares with other documents, and their frequencies.

A corpus has about as many fingerprints as words, too many for one row each, and most are unique.
They are therefore counted in three stages that shuffle packed arrays:

1. Each block of a few megabytes of text pre-aggregates its fingerprints and hash-partitions the
   counts into buckets. A hot fingerprint, such as one found in a third of all documents, is thus
   shuffled once per block rather than once per document.
2. Each bucket sums the counts and responds to the blocks with the shared fingerprints only.
3. Each block maps the responses back to its documents.

There are as many buckets as blocks, so task memory does not grow with the corpus. A fingerprint is
identified by its bucket and 42 more hash bits; colliding fingerprints are counted as one.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotledger.llm.arrays import lengths_to_offsets, pack, find_run_starts, unpack
from lotledger.llm.columns import row_key, text_bytes
from lotledger.llm.workers import iter_slices
from lotledger.sources.shipping import ship_library

BLOCK_BYTES = 4 << 20
# An address identifies a fingerprint occurrence in the corpus: the partition id, then the offset.
ADDRESS_BITS = 56

_PARTITION_OFFSET_BITS = 33
# A fingerprint's top bits select its bucket. Requests drop them to make room for its position.
_POSITION_BITS = 22
_PAGE_SIZE = 1 << _POSITION_BITS
_COUNTS_DTYPE = np.dtype([("documents", "u2"), ("occurrences", "u2")])
_RESPONSE_DTYPE = np.dtype(
    [("place", "u4"), ("documents", "u4"), ("occurrences", "u4"), ("home", "i8")]
)
_REQUEST_SCHEMA = (
    "bucket long, block long, page long, entries binary, counts binary, roster binary"
)
_RESPONSE_SCHEMA = "block long, answers binary, roster binary"


@dataclass(frozen=True)
class Fingerprints:
    """Well-mixed 64-bit hash ``values``, concatenated in text order, and the count per text.

    ``notes`` holds optional caller metadata that is passed through to the results.
    """

    values: np.ndarray
    per_text: np.ndarray
    notes: np.ndarray | None = None


@dataclass(frozen=True)
class BlockIndex:
    """Row metadata for a block. The fingerprints of row ``i`` start at position ``offsets[i]``."""

    address: int
    keys: pa.StructArray
    offsets: np.ndarray
    n_distinct: np.ndarray
    notes: np.ndarray | None


@dataclass(frozen=True)
class SharedFingerprints:
    """The occurrences, in order, of the fingerprints that a block's rows share with other rows.

    ``homes`` holds the address of each fingerprint's first occurrence, which is its global id.
    """

    rows: np.ndarray
    places: np.ndarray
    documents: np.ndarray
    occurrences: np.ndarray
    homes: np.ndarray


def find_shared_fingerprints(
    docs: DataFrame,
    fingerprint_fn: Callable[[pa.BinaryArray], Fingerprints],
    result_fn: Callable[[BlockIndex, SharedFingerprints], pa.Table],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``result_fn`` to each block's shared fingerprints, returning rows with ``schema``."""
    ship_library(docs.sparkSession)
    texts = docs.select(row_key().alias("key"), text_bytes().alias("text"))
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = min(total_bytes // block_bytes + 1, _PAGE_SIZE)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        address = TaskContext.get().partitionId() << _PARTITION_OFFSET_BITS
        for block in _split_into_blocks(batches, block_bytes):
            fingerprints = fingerprint_fn(block["text"])
            yield from _build_requests(address, block["key"], fingerprints, n_buckets)
            address += max(len(fingerprints.values), len(block))

    def build_block_result(responses: pa.Table) -> pa.Table:
        return result_fn(*_parse_responses(responses)).cast(arrow_schema)

    # Sort so that a retried task builds the same blocks and its requests match the earlier attempt.
    requests = texts.sortWithinPartitions("key.doc_id", "key.text_hash").mapInArrow(
        emit_requests, _REQUEST_SCHEMA
    )
    responses = requests.groupBy("bucket").applyInArrow(
        _aggregate_bucket, _RESPONSE_SCHEMA
    )
    return responses.groupBy("block").applyInArrow(build_block_result, schema)


def _split_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_slice in iter_slices(batch["text"], block_bytes):
            yield batch[block_slice]


def _build_requests(
    address: int, keys: pa.StructArray, fingerprints: Fingerprints, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield a block's per-bucket count requests, plus a pass-through row with its metadata."""
    positions = np.argsort(fingerprints.values)
    values = fingerprints.values[positions]
    starts = find_run_starts(values)
    occurrences = np.diff(starts, append=len(values))
    first_positions = np.minimum.reduceat(positions, starts)

    value_ids = np.repeat(np.arange(len(starts)), occurrences)
    is_repeat = positions != first_positions[value_ids]
    repeat_positions = positions[is_repeat]
    repeat_value_ids = value_ids[is_repeat]
    row_ids = np.repeat(np.arange(len(keys), dtype=np.int32), fingerprints.per_text)
    in_other_row = (
        row_ids[repeat_positions] != row_ids[first_positions[repeat_value_ids]]
    )
    extra_pairs = np.sort(
        repeat_value_ids[in_other_row] * len(keys)
        + row_ids[repeat_positions[in_other_row]]
    )
    extra_value_ids, extra_row_ids = np.divmod(
        extra_pairs[find_run_starts(extra_pairs)], len(keys)
    )
    n_distinct = fingerprints.per_text + np.bincount(extra_row_ids, minlength=len(keys))
    n_distinct -= np.bincount(row_ids[repeat_positions], minlength=len(keys))

    counts = np.empty(len(starts), _COUNTS_DTYPE)
    _store(counts["documents"], 1 + np.bincount(extra_value_ids, minlength=len(starts)))
    _store(counts["occurrences"], occurrences)
    for page_start in range(0, len(values), _PAGE_SIZE):
        on_page = (first_positions >= page_start) & (
            first_positions < page_start + _PAGE_SIZE
        )
        distinct = values[starts[on_page]]
        page_offsets = first_positions[on_page] - page_start
        buckets = (distinct >> (64 - _POSITION_BITS)).astype(
            np.int64
        ) * n_buckets >> _POSITION_BITS
        boundaries = np.append(find_run_starts(buckets), len(buckets))
        yield _build_request_batch(
            buckets[boundaries[:-1]],
            address,
            page_start,
            entries=pack(
                distinct << _POSITION_BITS | page_offsets.astype(np.uint64), boundaries
            ),
            counts=pack(counts[on_page], boundaries),
        )

    offsets = lengths_to_offsets(fingerprints.per_text)
    block_index = BlockIndex(
        address, pa.concat_arrays([keys]), offsets, n_distinct, fingerprints.notes
    )
    metadata = (
        block_index,
        repeat_positions.astype(np.uint32),
        first_positions[repeat_value_ids].astype(np.uint32),
    )
    yield _build_request_batch(
        [-1 - address], address, 0, roster=pa.array([pickle.dumps(metadata)])
    )


def _build_request_batch(
    buckets: Iterable[int], address: int, page_start: int, **payloads
) -> pa.RecordBatch:
    buckets = pa.array(buckets, pa.int64())
    nulls = pa.nulls(len(buckets), pa.binary())
    return pa.record_batch(
        {
            "bucket": buckets,
            "block": np.full(len(buckets), address),
            "page": np.full(len(buckets), page_start),
            **{
                name: payloads.get(name, nulls)
                for name in ("entries", "counts", "roster")
            },
        }
    )


def _aggregate_bucket(parcels: pa.Table) -> pa.Table:
    """Sum a bucket's counts and return, for each request, the totals of its shared fingerprints."""
    entries = unpack(parcels["entries"], np.uint64)
    counts = unpack(parcels["counts"], _COUNTS_DTYPE)
    sizes = (
        pc.binary_length(parcels["entries"]).fill_null(0).to_numpy() // entries.itemsize
    )
    order = np.argsort(entries)
    starts = find_run_starts(entries[order] >> _POSITION_BITS)
    run_lengths = np.diff(starts, append=len(order))
    doc_counts = np.add.reduceat(counts["documents"][order], starts, dtype=np.int64)

    is_shared = doc_counts > 1
    order = order[np.repeat(is_shared, run_lengths)]
    run_lengths = run_lengths[is_shared]
    starts = lengths_to_offsets(run_lengths)[:-1]
    request_ids = np.repeat(np.arange(len(parcels)), sizes)[order]
    positions = parcels["page"].to_numpy()[request_ids] + (
        entries[order] % _PAGE_SIZE
    ).astype(np.int64)
    totals = {
        "documents": doc_counts[is_shared],
        "occurrences": np.add.reduceat(
            counts["occurrences"][order], starts, dtype=np.int64
        ),
        "home": np.minimum.reduceat(
            parcels["block"].to_numpy()[request_ids] + positions, starts
        ),
    }
    results = np.empty(len(order), _RESPONSE_DTYPE)
    results["place"] = positions
    for name, total in totals.items():
        _store(results[name], np.repeat(total, run_lengths))
    result_counts = np.bincount(request_ids, minlength=len(parcels))
    packed = pack(results[np.argsort(order)], lengths_to_offsets(result_counts))
    responses = pa.table(
        {"block": parcels["block"], "answers": packed, "roster": parcels["roster"]}
    )
    return responses.filter(pc.or_(result_counts > 0, parcels["roster"].is_valid()))


def _parse_responses(responses: pa.Table) -> tuple[BlockIndex, SharedFingerprints]:
    block_index, repeat_positions, first_positions = pickle.loads(
        responses["roster"].drop_null()[0].as_py()
    )
    results = unpack(responses["answers"], _RESPONSE_DTYPE)
    result_ids = np.full(block_index.offsets[-1], -1)
    result_ids[results["place"]] = np.arange(len(results))
    result_ids[repeat_positions] = result_ids[first_positions]
    positions = np.flatnonzero(result_ids >= 0)
    rows = np.searchsorted(block_index.offsets, positions, "right") - 1
    stats = (
        results[name][result_ids[positions]]
        for name in ("documents", "occurrences", "home")
    )
    return block_index, SharedFingerprints(rows, positions, *stats)


def _store(target: np.ndarray, values: np.ndarray) -> None:
    """Store values clamped to the target dtype's maximum. Larger counts need not be exact."""
    target[:] = np.minimum(values, np.iinfo(target.dtype).max)
