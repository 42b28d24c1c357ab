"""Helpers for processing texts in Spark's Python workers, in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lotledger.sources.shipping import ship_library

_SLICE_BYTES = 2 << 20


def iter_slices(values: pa.Array, max_size: int = _SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of texts or lists, each within ``max_size`` or holding one value."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(
        length_fn(values).fill_null(0).to_numpy().astype(np.int64) + 1
    )
    start = 0
    while start < len(values):
        limit = max_size + (end_offsets[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(end_offsets, limit, "right")))
        yield slice(start, stop)
        start = stop


def apply_arrow_udf(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    values: Column,
) -> Column:
    """Apply ``function`` to a column of texts or lists, in size-bounded Arrow batches."""
    ship_library(spark)

    @F.arrow_udf(result_type)
    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch):
                yield function(batch[batch_slice])

    # If deterministic, the UDF would be inlined into any filter on its result and evaluated twice.
    return apply_in_slices.asNondeterministic()(values)


class WordCache:
    """A cache that maps words to bytes, calling ``translate`` only on cache misses.

    The cache is cleared when it exceeds ``max_bytes``.
    """

    _BYTES_PER_ENTRY = 130

    def __init__(
        self,
        translate: Callable[[list[bytes]], Iterable[bytes]],
        max_bytes: int = 120 << 20,
    ) -> None:
        self._translate = translate
        self._max_bytes = max_bytes
        self._known: dict[bytes, bytes] = {}
        self._bytes = 0

    def __call__(self, word_lists: pa.ListArray) -> pa.BinaryArray:
        """Translate the words in each list and concatenate the results."""
        if self._bytes > self._max_bytes:
            self._known, self._bytes = {}, 0
        encoded = word_lists.flatten().view(pa.binary()).dictionary_encode()
        words = encoded.dictionary.to_numpy(zero_copy_only=False)
        results = pa.array(list(map(self._known.get, words)), pa.binary())
        if results.null_count:
            is_miss = results.is_null()
            new_words = words[is_miss.to_numpy(zero_copy_only=False)].tolist()
            new_results = list(self._translate(new_words))
            self._known.update(zip(new_words, new_results, strict=True))
            self._bytes += self._BYTES_PER_ENTRY * len(new_words)
            self._bytes += sum(map(len, new_words + new_results))
            results = pc.replace_with_mask(
                results, is_miss, pa.array(new_results, pa.binary())
            )
        translated = pa.ListArray.from_arrays(
            word_lists.offsets, results.take(encoded.indices)
        )
        return pc.binary_join(translated, b"")


def split_words(texts: pa.BinaryArray) -> pa.ListArray:
    """Split each text on ASCII whitespace. Leading or trailing whitespace yields an empty word."""
    return pc.ascii_split_whitespace(texts.view(pa.string()))
