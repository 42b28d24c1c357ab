"""Split a corpus into short pieces so that identical byte windows fall in the same group.

A window's anchor (its minimizer) is the smallest hash of its 24-byte substrings, so identical
windows have the same anchor, and adjacent windows usually do. A run of windows whose anchor occurs
in no other document cannot be a duplicate and is dropped. The remaining runs are grouped by their
anchor's first occurrence. This keeps adjacent runs of a duplicated passage together, so they are
shuffled as one piece.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.arrays import (
    to_list_array,
    update_hashes,
    lengths_to_offsets,
    positions_in_lists,
    find_run_starts,
    unpack,
)
from lotledger.llm.census import (
    Fingerprints,
    BlockIndex,
    SharedFingerprints,
    find_shared_fingerprints,
)
from lotledger.llm.columns import let, row_key, text_bytes
from lotledger.sources.scratch import materialise

MAX_WINDOWS_PER_PIECE = 112
WORD_BYTES = 8

_ANCHOR_WORDS = 3
_ANCHORS_PER_GROUP = 4
# Hashing this many bytes at a time keeps the intermediate arrays in the CPU cache.
_CHUNK_BYTES = 1 << 15
_SEGMENTS_SCHEMA = (
    "key struct<doc_id: long, text_hash: long>,"
    " stretches array<struct<start: int, windows: int, group: long, crowded: boolean>>"
)


def shared_pieces(
    docs: DataFrame, window: int, crowd: int, block_bytes: int
) -> DataFrame:
    """Return ``(key, start, piece, group, crowded)`` rows covering all candidate duplicate windows.

    An anchor that occurs more than ``crowd`` times is a hot key, flagged as ``crowded``. Its group
    is salted into subgroups of about that size, so its identical windows may be in different groups.
    """
    fingerprint_fn = partial(_find_anchor_runs, window=window)
    result_fn = partial(_build_segments, crowd=crowd)
    segments = materialise(
        find_shared_fingerprints(
            docs, fingerprint_fn, result_fn, _SEGMENTS_SCHEMA, block_bytes
        )
    )

    def extract_pieces(text: Column) -> Column:
        return F.transform(
            "stretches",
            lambda segment: F.struct(
                segment["start"].alias("start"),
                text.substr(
                    segment["start"] + 1, segment["windows"] + window - 1
                ).alias("piece"),
                segment["group"].alias("group"),
                segment["crowded"].alias("crowded"),
            ),
        )

    texts = docs.select(row_key().alias("key"), "text")
    joined = texts.join(segments.dropDuplicates(["key"]).hint("merge"), "key")
    return joined.select("key", F.inline(let(text_bytes(), extract_pieces)))


def _find_anchor_runs(texts: pa.BinaryArray, window: int) -> Fingerprints:
    """Return the anchor of each run of windows, with the run's window count in ``notes``."""
    data = unpack(texts, np.uint8)
    lengths = pc.binary_length(texts).to_numpy()
    anchors = np.empty(max(len(data) - window + 1, 0), np.uint64)
    for start in range(0, len(anchors), _CHUNK_BYTES):
        chunk = data[start : start + _CHUNK_BYTES + window - 1]
        anchors[start : start + _CHUNK_BYTES] = _compute_anchors(chunk, window)

    text_starts = lengths_to_offsets(lengths)[:-1]
    text_stops = text_starts + np.maximum(lengths - window + 1, 0)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1 : len(anchors)] = anchors[1:] != anchors[:-1]
    is_boundary[text_starts] = is_boundary[text_stops] = True
    boundaries = np.flatnonzero(is_boundary)
    rows = np.searchsorted(text_starts, boundaries[:-1], "right") - 1
    in_text = boundaries[:-1] < text_stops[rows]
    run_ids, _, sizes = _split_runs(np.diff(boundaries)[in_text])
    # The minimum of many hashes is biased towards small values, so rehash it.
    values = update_hashes(anchors[boundaries[:-1][in_text][run_ids]], 1)
    runs_per_text = np.bincount(rows[in_text][run_ids], minlength=len(texts))
    return Fingerprints(values, runs_per_text, sizes.astype(np.uint8))


def _compute_anchors(data: np.ndarray, window: int) -> np.ndarray:
    """Compute the anchor of every window."""
    anchor_bytes = min(_ANCHOR_WORDS, window // WORD_BYTES) * WORD_BYTES
    words = np.ndarray(len(data) - WORD_BYTES + 1, "<u8", data, strides=(1,)).copy()
    hashes = np.zeros(len(data) - anchor_bytes + 1, np.uint64)
    for offset in range(0, anchor_bytes, WORD_BYTES):
        update_hashes(hashes, words[offset : offset + len(hashes)])
    span, target_span = 1, window - anchor_bytes + 1
    while span < target_span:
        step = min(span, target_span - span)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span += step
    return hashes


def _build_segments(
    roster: BlockIndex, shared: SharedFingerprints, crowd: int
) -> pa.Table:
    """Build each row's segments by merging adjacent shared runs that belong to the same group."""
    run_offsets = lengths_to_offsets(roster.notes)
    starts = run_offsets[shared.places] - run_offsets[roster.offsets[shared.rows]]
    groups = shared.homes // _ANCHORS_PER_GROUP
    is_hot = shared.occurrences > crowd
    gaps = shared.places - np.arange(len(starts))
    first_indices = find_run_starts(shared.rows, gaps, groups, is_hot)
    merged_run_ids, window_offsets, sizes = _split_runs(
        np.add.reduceat(roster.notes[shared.places], first_indices, dtype=np.int64)
    )
    first_indices = first_indices[merged_run_ids]
    rows = shared.rows[first_indices]
    n_salts = (shared.occurrences[first_indices] - 1) // crowd + 1
    salts = update_hashes((roster.address + rows).astype(np.uint64), 0) % n_salts
    salted_groups = update_hashes(
        update_hashes(groups[first_indices].astype(np.uint64), 0), salts
    )
    segments = pa.StructArray.from_arrays(
        [
            pa.array(starts[first_indices] + window_offsets, pa.int32()),
            pa.array(sizes, pa.int32()),
            pa.array(salted_groups.view(np.int64)),
            pa.array(is_hot[first_indices]),
        ],
        ["start", "windows", "group", "crowded"],
    )
    segments_by_row = to_list_array(segments, rows, len(roster.keys))
    table = pa.table({"key": roster.keys, "stretches": segments_by_row})
    return table.filter(pc.greater(segments_by_row.value_lengths(), 0))


def _split_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split runs into bounded pieces and return each piece's run index, window offset and size."""
    n_pieces = -(-sizes // MAX_WINDOWS_PER_PIECE)
    run_ids = np.repeat(np.arange(len(sizes)), n_pieces)
    window_offsets = positions_in_lists(n_pieces) * MAX_WINDOWS_PER_PIECE
    return (
        run_ids,
        window_offsets,
        np.minimum(sizes[run_ids] - window_offsets, MAX_WINDOWS_PER_PIECE),
    )
