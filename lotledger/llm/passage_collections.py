"""Bounded collections of text pieces, from BWT construction to duplicate window detection."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from lotledger.llm.arrays import (
    update_hashes,
    lengths_to_offsets,
    pack,
    positions_in_lists,
    find_run_starts,
    unpack,
)
from lotledger.llm.bwt import NO_SYMBOL, CollectionTransform
from lotledger.llm.passage_anchors import MAX_WINDOWS_PER_PIECE

STATE_SCHEMA = (
    "symbols binary, common binary, heads binary, columns binary, uses binary"
)
MATCH_SCHEMA = (
    "key struct<doc_id: long, text_hash: long>, start int, end int, piece binary"
)
WINDOW_BATCH_SCHEMA = "group long, windows binary, uses binary"

# Sentinel for null ids, so that they sort last.
_MAX_DOC_ID = np.iinfo(np.int64).max
_OCCURRENCE_DTYPE = np.dtype(
    [
        ("doc_id", "i8"),
        ("text_hash", "i8"),
        ("start", "i4"),
        ("piece", "i4"),
        ("has_id", "?"),
        ("crowded", "?"),
    ]
)
_OCCURRENCE_BATCH_SIZE = 10_000


@dataclass
class Collection:
    """The BWT of a set of distinct pieces, their pending byte columns, and their occurrences."""

    transform: CollectionTransform
    columns: np.ndarray
    uses: np.ndarray

    @classmethod
    def of_pieces(
        cls, pieces: pa.BinaryArray, occurrences: np.ndarray, width: int
    ) -> "Collection":
        """Build the initial state from pieces of at most ``width`` bytes."""
        encoded = pieces.dictionary_encode()
        lengths = pc.binary_length(encoded.dictionary).to_numpy()
        padded = np.full((len(lengths), width), NO_SYMBOL, np.uint8)
        padded[np.arange(width) < lengths[:, None]] = unpack(
            encoded.dictionary, np.uint8
        )
        occurrences["piece"] = encoded.indices
        return cls(
            CollectionTransform.of_empty_strings(len(lengths)),
            padded.T[::-1],
            occurrences,
        )

    @classmethod
    def of_row(cls, batch: pa.RecordBatch, index: int) -> "Collection":
        """Deserialise the state from a row written by ``as_row``."""

        def read_array(name: str, dtype: np.dtype) -> np.ndarray:
            return np.frombuffer(batch[name][index].as_buffer(), dtype).copy()

        heads = read_array("heads", np.int64)
        transform = CollectionTransform(
            read_array("symbols", np.uint8), read_array("common", np.uint8), heads
        )
        return cls(
            transform,
            read_array("columns", np.uint8).reshape(-1, len(heads)),
            read_array("uses", _OCCURRENCE_DTYPE),
        )

    def as_row(self) -> pa.RecordBatch:
        """Serialise the state as a single ``STATE_SCHEMA`` row."""
        arrays = {**vars(self.transform), "columns": self.columns, "uses": self.uses}
        return pa.record_batch(
            {name: [array.tobytes()] for name, array in arrays.items()}
        )

    def advance(self, rounds: int) -> "Collection":
        """Insert up to ``rounds`` pending columns into the transform."""
        for column in np.ascontiguousarray(self.columns[:rounds]):
            self.transform.prepend(column)
        self.columns = self.columns[rounds:]
        return self

    def findings(self, window: int) -> Iterator[pa.RecordBatch]:
        """Yield ``MATCH_SCHEMA`` batches with the runs of windows that also occur under a smaller id.

        The transform must be complete. The remaining windows of a hot-anchor (``crowded``) piece
        may have a match in another collection. These unresolved runs are also emitted, and are
        distinguished by a non-null ``piece`` holding their bytes.
        """
        suffix_rows = self.transform.suffix_rows(window + MAX_WINDOWS_PER_PIECE)
        is_window = suffix_rows[:, window:] >= 0
        min_doc_ids = np.full(is_window.shape, _MAX_DOC_ID)
        min_doc_ids[is_window] = self._owners(
            suffix_rows[:, :-window], is_window, window
        )
        for offset in range(0, len(self.uses), _OCCURRENCE_BATCH_SIZE):
            occurrences = self.uses[offset : offset + _OCCURRENCE_BATCH_SIZE]
            is_duplicate = (
                min_doc_ids[occurrences["piece"]] < occurrences["doc_id"][:, None]
            )
            flagged, starts, lengths = _find_flagged_runs(
                occurrences, is_duplicate, window
            )
            yield _build_match_batch(
                flagged, starts, lengths, pa.nulls(len(flagged), pa.binary())
            )

            hot_occurrences = occurrences[occurrences["crowded"]]
            is_unresolved = (
                is_window[hot_occurrences["piece"]]
                & ~is_duplicate[occurrences["crowded"]]
            )
            flagged, starts, lengths = _find_flagged_runs(
                hot_occurrences, is_unresolved, window
            )
            # Byte i of a piece is the BWT symbol of the suffix that starts at i + 1.
            suffix_starts = np.repeat(starts, lengths) + positions_in_lists(lengths) + 1
            content = self.transform.symbols[
                suffix_rows[np.repeat(flagged["piece"], lengths), suffix_starts]
            ]
            yield _build_match_batch(
                flagged, starts, lengths, pack(content, lengths_to_offsets(lengths))
            )

    def _owners(
        self, suffix_rows: np.ndarray, is_window: np.ndarray, window: int
    ) -> np.ndarray:
        """Return the minimum ``doc_id`` per window. Suffixes starting with the same window form one block."""
        blocks = np.cumsum(self.transform.common < window)[suffix_rows[is_window]]
        min_id_by_piece = np.full(len(suffix_rows), _MAX_DOC_ID)
        np.minimum.at(min_id_by_piece, self.uses["piece"], self.uses["doc_id"])
        min_id_by_block = np.full(blocks.max() + 1, _MAX_DOC_ID)
        np.minimum.at(
            min_id_by_block, blocks, np.repeat(min_id_by_piece, is_window.sum(axis=1))
        )
        return min_id_by_block[blocks]


def collect_pieces(members: pa.Table, width: int) -> Iterator[Collection]:
    """Yield a single collection containing all the pieces in ``members``."""
    occurrences = _extract_occurrences(members)
    occurrences["crowded"] = members["crowded"]
    yield Collection.of_pieces(members["piece"].combine_chunks(), occurrences, width)


def partition_windows(
    pieces: pa.RecordBatch, window: int, n_groups: int
) -> pa.RecordBatch:
    """Explode pieces into sliding windows and hash-partition them into ``WINDOW_BATCH_SCHEMA`` rows."""
    lengths = pc.binary_length(pieces["piece"]).to_numpy()
    counts = lengths - window + 1
    occurrences = np.repeat(_extract_occurrences(pieces), counts)
    window_offsets = positions_in_lists(counts)
    occurrences["start"] += window_offsets
    buffer_offsets = (
        np.repeat(lengths_to_offsets(lengths)[:-1], counts) + window_offsets
    )
    windows = sliding_window_view(unpack(pieces["piece"], np.uint8), window)[
        buffer_offsets
    ]
    groups = (_hash_windows(windows) % n_groups).astype(np.int64)
    order = np.argsort(groups)
    group_offsets = np.append(find_run_starts(groups[order]), len(order))
    return pa.record_batch(
        {
            "group": groups[order[group_offsets[:-1]]],
            "windows": pack(windows[order], group_offsets * window),
            "uses": pack(occurrences[order], group_offsets),
        }
    )


def collect_windows(parcels: pa.Table, window: int, size: int) -> Iterator[Collection]:
    """Split one group from ``partition_windows`` into collections of about ``size`` windows.

    Identical windows go to the same collection.
    """
    windows = unpack(parcels["windows"], np.uint8).reshape(-1, window)
    occurrences = unpack(parcels["uses"], _OCCURRENCE_DTYPE)
    n_collections = len(windows) // size + 1
    collection_ids = update_hashes(_hash_windows(windows), 1) % n_collections
    order = np.argsort(collection_ids)
    for indices in np.split(order, find_run_starts(collection_ids[order])[1:]):
        pieces = pack(windows[indices], np.arange(len(indices) + 1) * window)
        yield Collection.of_pieces(pieces, occurrences[indices], window)


def _hash_windows(windows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(windows), np.uint64)
    for words in (
        np.pad(windows, ((0, 0), (0, -windows.shape[1] % 8))).view(np.uint64).T
    ):
        update_hashes(hashes, words)
    return hashes


def _extract_occurrences(pieces: pa.Table | pa.RecordBatch) -> np.ndarray:
    doc_ids, text_hashes = pieces["key"].flatten()
    occurrences = np.zeros(len(pieces), _OCCURRENCE_DTYPE)
    occurrences["doc_id"], occurrences["has_id"] = (
        doc_ids.fill_null(_MAX_DOC_ID),
        doc_ids.is_valid(),
    )
    occurrences["text_hash"], occurrences["start"] = text_hashes, pieces["start"]
    return occurrences


def _find_flagged_runs(
    occurrences: np.ndarray, flags: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the occurrence, offset within the piece and byte length of each run of flagged windows."""
    row_indices, edges = np.nonzero(np.diff(flags, axis=1, prepend=False, append=False))
    return (
        occurrences[row_indices[::2]],
        edges[::2],
        edges[1::2] - edges[::2] + window - 1,
    )


def _build_match_batch(
    occurrences: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    pieces: pa.BinaryArray,
) -> pa.RecordBatch:
    key = [
        pa.array(occurrences["doc_id"].copy(), mask=~occurrences["has_id"]),
        occurrences["text_hash"].copy(),
    ]
    return pa.record_batch(
        {
            "key": pa.StructArray.from_arrays(key, ["doc_id", "text_hash"]),
            "start": pa.array(occurrences["start"] + starts, pa.int32()),
            "end": pa.array(occurrences["start"] + starts + lengths, pa.int32()),
            "piece": pieces,
        }
    )
