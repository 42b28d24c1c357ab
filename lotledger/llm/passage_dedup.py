"""Cross-document passage deduplication based on suffix sorting.

A single transform over whole documents would need one round per byte of the longest document, and
each round would rewrite the corpus. Instead, the corpus is split into short pieces, grouped so that
identical windows are co-located (``passage_anchors``), and partitioned into fixed-size collections.

All collections then build their Burrows-Wheeler transform and LCP array incrementally, one symbol
per piece per round (``bwt``). State is checkpointed to the shared directory. Each pass reads the
checkpoint sequentially, advances one collection at a time by several rounds, and writes the next
checkpoint, so losing an executor costs only part of one pass. After the last pass, suffixes that
start with the same window are adjacent, and the smallest ``doc_id`` among them retains the window.

The pieces of a hot anchor are spread across many collections, each of which resolves most of their
duplicates. Unresolved windows are repartitioned by their own hash and searched a second time.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.errors import InputError
from lotledger.llm.census import BLOCK_BYTES
from lotledger.llm.columns import let, row_key, unique_column_name, text_bytes
from lotledger.llm.passage_anchors import (
    MAX_WINDOWS_PER_PIECE,
    WORD_BYTES,
    shared_pieces,
)
from lotledger.llm.passage_collections import (
    MATCH_SCHEMA,
    STATE_SCHEMA,
    WINDOW_BATCH_SCHEMA,
    Collection,
    collect_pieces,
    collect_windows,
    partition_windows,
)
from lotledger.llm.row_joins import left_join_by_key
from lotledger.llm.workers import iter_slices
from lotledger.sources.scratch import IterationState, materialise_result

_MAX_WINDOW = 256 - MAX_WINDOWS_PER_PIECE
# Exploding pieces into windows expands the data about 30x, so keep batches small.
_PIECE_BATCH_BYTES = 1 << 18


@dataclass(frozen=True)
class PassageSettings:
    """Passage deduplication settings.

    ``min_bytes`` is the window length. The other fields tune performance and do not affect results.
    An anchor with more than ``crowd`` occurrences would overflow a collection, so its pieces are
    spread across several. Setting ``rounds_per_pass`` to 1 checkpoints after every round.
    """

    min_bytes: int = 50
    rounds_per_pass: int = 96
    pieces_per_collection: int = 2_500
    crowd: int = 1_000
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if not WORD_BYTES <= self.min_bytes <= _MAX_WINDOW:
            raise InputError(f"min_bytes must be from {WORD_BYTES} to {_MAX_WINDOW}")

    @property
    def rounds(self) -> int:
        """The total number of rounds, equal to the maximum piece length."""
        return self.min_bytes + MAX_WINDOWS_PER_PIECE - 1


def mark_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Add the maximal duplicate byte ranges ``(start, end)`` as ``removed``, and the remaining bytes as ``kept``.

    A byte of the UTF-8 text is removed if it lies in a window that also occurs in a document with
    a smaller id. Repeats within a document are retained, as are null, empty and short texts. Rows
    with the same id are not deduplicated against each other, and null ids sort last.
    """
    spans_col = unique_column_name(docs, "_spans")
    retained_bytes = let(
        text_bytes(),
        lambda text: _concat_parts(_extract_retained_parts(text, F.col(spans_col))),
    ).cast("binary")
    docs_with_spans = _with_spans(docs, spans_col, settings)
    return docs_with_spans.withColumns(
        {"removed": F.col(spans_col), "kept": retained_bytes}
    ).drop(spans_col)


def remove_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Remove the ranges found by ``mark_repeated_passages`` from ``text``, keeping all rows.

    Partially covered characters are removed entirely. A text may become empty; nulls stay null.
    """
    spans_col = unique_column_name(docs, "_spans")

    def remove_spans(text: Column) -> Column:
        return _concat_parts(
            F.transform(
                _extract_retained_parts(text, F.col(spans_col)),
                _trim_partial_characters,
            )
        )

    text = F.when(F.size(spans_col) > 0, let(text_bytes(), remove_spans)).otherwise(
        F.col("text")
    )
    return (
        _with_spans(docs, spans_col, settings).withColumn("text", text).drop(spans_col)
    )


def _with_spans(
    docs: DataFrame, output_col: str, settings: PassageSettings
) -> DataFrame:
    spans = materialise_result(
        lambda: _find_repeated_spans(docs.select("doc_id", "text"), settings)
    )
    return left_join_by_key(docs, row_key(), spans, output_col).withColumn(
        output_col, F.coalesce(output_col, F.array())
    )


def _find_repeated_spans(docs: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return ``(key, spans)`` for the rows that contain duplicate passages."""
    window = settings.min_bytes
    collection_size = settings.pieces_per_collection
    build_pieces = partial(
        shared_pieces, docs, window, settings.crowd, settings.block_bytes
    )
    pieces = materialise_result(build_pieces)
    partitioned = pieces.withColumn(
        "group", F.pmod("group", pieces.count() // collection_size + 1)
    )
    matches = _search_groups(
        partitioned, partial(collect_pieces, width=settings.rounds), settings
    )

    unresolved = matches.filter(F.col("piece").isNotNull())
    (n_windows,) = unresolved.agg(F.sum(F.octet_length("piece") - window + 1)).first()
    if n_windows:
        partitioned = _build_window_batches(
            unresolved, window, n_windows * window // settings.block_bytes + 1
        )
        build_collections = partial(
            collect_windows, window=window, size=collection_size
        )
        matches = matches.union(
            _search_groups(partitioned, build_collections, settings)
        )

    # collect_set bounds the spans per key by the text length, even if the row has many duplicates.
    spans = F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    spans_by_key = matches.filter(F.col("piece").isNull()).groupBy("key").agg(spans)
    return spans_by_key.select("key", _merged(F.col("spans")).alias("spans"))


def _build_window_batches(pieces: DataFrame, window: int, n_groups: int) -> DataFrame:
    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["piece"], _PIECE_BATCH_BYTES):
                yield partition_windows(batch[row_slice], window, n_groups)

    return pieces.mapInArrow(partition_batches, WINDOW_BATCH_SCHEMA)


def _search_groups(
    partitioned: DataFrame,
    build_collections: Callable[[pa.Table], Iterator[Collection]],
    settings: PassageSettings,
) -> DataFrame:
    """Build the collections for each group, search them for duplicates and materialise the matches."""

    def run_first_pass(group: pa.Table) -> pa.Table:
        collections = (
            collection.advance(settings.rounds_per_pass)
            for collection in build_collections(group)
        )
        return pa.Table.from_batches(map(Collection.as_row, collections))

    def advance_collections(batches: Iterator[pa.RecordBatch]) -> Iterator[Collection]:
        for batch in batches:
            for index in range(len(batch)):
                yield Collection.of_row(batch, index).advance(settings.rounds_per_pass)

    def run_intermediate_pass(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(Collection.as_row, advance_collections(batches))

    def run_last_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for collection in advance_collections(batches):
            yield from filter(len, collection.findings(settings.min_bytes))

    def run_all_passes() -> DataFrame:
        checkpoint = IterationState()
        state = checkpoint.replace(
            partitioned.groupBy("group").applyInArrow(run_first_pass, STATE_SCHEMA)
        )
        for _ in range(
            2 * settings.rounds_per_pass, settings.rounds, settings.rounds_per_pass
        ):
            state = checkpoint.replace(
                state.mapInArrow(run_intermediate_pass, STATE_SCHEMA)
            )
        return state.mapInArrow(run_last_pass, MATCH_SCHEMA)

    return materialise_result(run_all_passes)


def _merged(spans: Column) -> Column:
    """Merge overlapping and adjacent spans.

    With starts and ends sorted independently, a gap occurs wherever a start exceeds the previous end.
    """

    def merge_intervals(starts: Column, ends: Column) -> Column:
        return F.zip_with(
            F.filter(starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))),
            F.filter(
                ends,
                lambda end, i: (i == F.size(ends) - 1) | (F.get(starts, i + 1) > end),
            ),
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    bounds = F.array(spans["start"], F.sort_array(spans["end"]))
    return let(bounds, lambda pair: merge_intervals(pair[0], pair[1]))


def _extract_retained_parts(text: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.octet_length(text))
    return F.zip_with(
        starts, ends, lambda start, end: text.substr(start + 1, end - start)
    )


def _concat_parts(parts: Column) -> Column:
    return F.concat_ws("", parts.cast("array<string>"))


def _trim_partial_characters(part: Column) -> Column:
    """Strip incomplete UTF-8 sequences from both ends of ``part``."""
    pattern = r"\A[\x80-\xBF]+|(?:[\xC0-\xFF]|[\xE0-\xFF][\x80-\xBF]|[\xF0-\xFF][\x80-\xBF]{2})\z"
    return F.encode(
        F.regexp_replace(F.decode(part, "ISO-8859-1"), pattern, ""), "ISO-8859-1"
    )
