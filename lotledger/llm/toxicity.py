"""Compression-based toxicity classification.

One zstandard dictionary is trained on toxic texts and another on non-toxic texts. Each window of a
document is compressed with both, and the maximum and mean bytes saved by the toxic dictionary are
calibrated against the labels.

Toxic texts differ from others in only a few words, and chance substring matches would mask that
signal. Each word is therefore first encoded as two hash codes, one for the stem and one for the
full word, which rules out partial matches. A code is added to just one dictionary only if the
labels show that it is discriminative for that class.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from lotledger.llm.arrays import update_hashes, find_run_starts
from lotledger.llm.columns import row_key, text_bytes, with_struct_fields
from lotledger.llm.row_joins import anti_join_by_key
from lotledger.llm.workers import WordCache, apply_arrow_udf, iter_slices, split_words
from lotledger.operators.skew import join_lookup
from lotledger.sources.scratch import materialise, scratch_scope

WINDOW_WORDS = 64

_CODE_BYTES = 8
_WORD_BYTES = 2 * _CODE_BYTES
_STEM_LETTERS = 5
_WORD_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}]+")
_ASCII_TRANSLATION_TABLE = re.sub(
    rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower()
)
# Minimum frequency ratio between the classes and minimum likelihood-ratio statistic for a code to
# count as discriminative. The latter corresponds to a p-value of about 1e-6.
_TYPICAL_RATIO, _TYPICAL_EVIDENCE = 20, 24
_MAX_OCCURRENCES_PER_TEXT = 3
_MAX_TYPICAL_CODES, _COMMON_CODES = 8192, 64
# zstandard stores a block raw unless it shrinks by a minimum margin. Zero padding guarantees that.
_PADDING = bytes(64)
_COMPRESSION_PARAMS = {
    "window_log": 18,
    "hash_log": 17,
    "chain_log": 17,
    "search_log": 2,
    "min_match": 6,
}
_SAVINGS_TYPE = pa.struct({"peak_saving": pa.int32(), "mean_saving": pa.float64()})


@dataclass(frozen=True)
class TrainingSample:
    """Per-class limits on the hash-based sample used to train the dictionaries.

    Duplicate rows count once towards these limits. Calibration uses all labelled rows.
    """

    max_documents: int = 4_000
    max_bytes: int = 12 << 20


@dataclass(frozen=True)
class CompressionDictionaries:
    """The contents of the two zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes


@dataclass(frozen=True)
class Calibration:
    """A logistic regression on the compression savings, with its decision boundary at 0.5."""

    intercept: float
    peak_weight: float
    mean_weight: float

    def score(self) -> Column:
        """Return the probability that a row from ``measure_savings`` is toxic."""
        peak, mean = _feature_columns()
        return 1 / (
            1
            + F.exp(-self.intercept - self.peak_weight * peak - self.mean_weight * mean)
        )


def score_toxicity(
    docs: DataFrame, labels: DataFrame, sample: TrainingSample = TrainingSample()
) -> DataFrame:
    """Train on ``labels`` and return each row's ``doc_id``, savings and ``score`` from 0 to 1.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) for any subset of the documents. Labels with a
    null are ignored, and conflicting labels resolve to toxic. Scores depend only on the text, so
    duplicate rows and rows with a null ID are scored normally. Null or empty texts have zero
    savings, like texts with no discriminative words. With no labels, every score is below 0.5.
    """
    scored = _score_keys(docs, labels, sample)
    return scored.select("key.doc_id", "peak_saving", "mean_saving", "score")


def drop_toxic(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.5,
    sample: TrainingSample = TrainingSample(),
) -> DataFrame:
    """Return the rows whose ``score_toxicity`` score is below ``threshold``."""
    toxic = _score_keys(docs, labels, sample).filter(F.col("score") >= threshold)
    return anti_join_by_key(docs, row_key(), toxic.select("key"))


def train_dictionaries(
    docs: DataFrame, labels: DataFrame, sample: TrainingSample = TrainingSample()
) -> CompressionDictionaries:
    """Build a dictionary per class: its discriminative codes, then the most frequent shared ones."""
    labels_by_class = (
        _clean_labels(labels).filter(F.col("toxic") == y) for y in (1, 0)
    )
    sampled_labels = DataFrame.union(
        *(
            df.orderBy(F.xxhash64("doc_id")).limit(sample.max_documents)
            for df in labels_by_class
        )
    )
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("toxic", F.xxhash64(row_key()).alias("lot"), text_bytes().alias("text"))
        # Exclude oversized texts so that one cannot use up the sample's byte budget.
        .filter(F.octet_length("text") <= sample.max_bytes // 20)
    )
    with scratch_scope():
        distinct_texts = materialise(texts.distinct())
        toxic_codes, ordinary_codes = (
            _count_codes(
                _read_sample(distinct_texts.filter(F.col("toxic") == y), sample)
            )
            for y in (1, 0)
        )
    codes = np.concatenate([toxic_codes, ordinary_codes])
    order = np.argsort(codes)
    starts = find_run_starts(codes[order])
    codes, counts = codes[order[starts]], np.diff(starts, append=len(order))
    toxic_counts = np.add.reduceat(order < len(toxic_codes), starts, dtype=np.int64)
    discriminative = [
        _select_discriminative_codes(toxic_counts, counts - toxic_counts),
        _select_discriminative_codes(counts - toxic_counts, toxic_counts),
    ]
    counts[np.concatenate(discriminative)] = 0
    most_frequent = np.argsort(counts, kind="stable")[-_COMMON_CODES:]
    common_codes = codes[most_frequent[counts[most_frequent] > 0]].tobytes()
    return CompressionDictionaries(
        *(codes[indices].tobytes() + common_codes for indices in discriminative)
    )


def measure_savings(
    docs: DataFrame, dictionaries: CompressionDictionaries
) -> DataFrame:
    """Add ``peak_saving`` and ``mean_saving``: bytes saved per window by the toxic dictionary."""
    window_bytes = WINDOW_WORDS * _WORD_BYTES
    encode = _build_encoder()

    def compute_savings(texts: pa.Array) -> pa.Array:
        toxic = _build_compressor(dictionaries.toxic)
        ordinary = _build_compressor(dictionaries.ordinary)
        results = []
        for encoded in encode(texts):
            starts = range(0, max(len(encoded), 1), window_bytes)
            windows = (
                encoded[start : start + window_bytes] + _PADDING for start in starts
            )
            savings = [
                len(ordinary.compress(window)) - len(toxic.compress(window))
                for window in windows
            ]
            results.append((max(savings), sum(savings) / len(savings)))
        return pa.array(results, _SAVINGS_TYPE)

    result_type = "struct<peak_saving: int, mean_saving: double>"
    return with_struct_fields(
        docs,
        apply_arrow_udf(docs.sparkSession, compute_savings, result_type, text_bytes()),
    )


def calibrate(measured: DataFrame, labels: DataFrame) -> Calibration:
    """Fit a logistic regression to a histogram of all labelled rows from ``measure_savings``."""
    bins = [F.round(feature, 1) for feature in _feature_columns()]
    savings = measured.select("doc_id", "peak_saving", "mean_saving")
    with scratch_scope():
        labelled = join_lookup(savings, materialise(_clean_labels(labels)), ["doc_id"])
        histogram = labelled.groupBy(*bins).agg(F.sum("toxic"), F.count("*")).collect()
    # A non-toxic pseudo-observation with zero savings keeps the fit well defined for any labels.
    peak, mean, n_toxic, n_total = np.array([(0, 0, 0, 1), *sorted(histogram)], float).T
    features = np.stack([np.ones_like(peak), peak, mean], axis=1)
    weights = np.zeros(3)
    ridge = np.diag([0.01, 0.3, 0.3])
    for _ in range(100):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (n_toxic - n_total * probs) - ridge @ weights
        hessian = (
            features.T @ (features * (n_total * probs * (1 - probs))[:, None]) + ridge
        )
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1.0, np.abs(step).max())
    return Calibration(*weights.tolist())


def _score_keys(
    docs: DataFrame, labels: DataFrame, sample: TrainingSample
) -> DataFrame:
    keyed = docs.select("doc_id", "text", row_key().alias("key"))
    dictionaries = train_dictionaries(docs, labels, sample)
    measured = materialise(measure_savings(keyed, dictionaries).drop("text"))
    return measured.withColumn("score", calibrate(measured, labels).score())


def _feature_columns() -> list[Column]:
    return [F.asinh("peak_saving"), F.asinh("mean_saving")]


def _clean_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).dropna()
    return valid_labels.groupBy("doc_id").agg(
        (F.max("toxic") > 0).cast("int").alias("toxic")
    )


def _read_sample(texts: DataFrame, sample: TrainingSample) -> Iterator[bytes]:
    """Yield complete encoded texts in hash (``lot``) order, up to the sample's limits."""
    sizes = (
        texts.select("lot", F.octet_length("text"))
        .orderBy("lot")
        .limit(sample.max_documents)
    )
    remaining_bytes = sample.max_bytes
    cutoff_hash = None
    for row_hash, size in sizes.collect():
        if (remaining_bytes := remaining_bytes - size) < 0:
            break
        cutoff_hash = row_hash
    sampled_rows = texts.filter(F.col("lot") <= cutoff_hash).select("lot", "text")
    sampled_texts = pa.array(
        [text for _, text in sorted(sampled_rows.collect())], pa.binary()
    )
    encode = _build_encoder()
    for batch_slice in iter_slices(sampled_texts):
        yield from encode(sampled_texts[batch_slice])


def _count_codes(texts: Iterable[bytes]) -> np.ndarray:
    """Return the texts' codes, repeated once per distinct context up to a per-text cap.

    Near-duplicates of earlier texts are skipped. Otherwise every word in a heavily duplicated text
    would appear discriminative for its class.
    """
    occurrences = [np.empty(0, np.uint64)]
    seen = set()
    for text in texts:
        words = np.frombuffer(text, np.uint64).reshape(-1, 2)
        contexts = np.zeros(len(words), np.uint64)
        for lag in range(min(4, len(words))):
            update_hashes(contexts[lag:], words[: len(words) - lag, 1])
        distinct_contexts, first_indices = np.unique(contexts, return_index=True)
        sketch = set(distinct_contexts[:8].tolist())
        is_new = 2 * len(sketch & seen) < len(sketch)
        seen |= sketch
        if is_new:
            codes, counts = np.unique(words[first_indices], return_counts=True)
            occurrences.append(
                np.repeat(codes, np.minimum(counts, _MAX_OCCURRENCES_PER_TEXT))
            )
    return np.concatenate(occurrences)


def _select_discriminative_codes(
    counts: np.ndarray, other_counts: np.ndarray
) -> np.ndarray:
    """Return the indices of a class's discriminative codes, given their counts in both classes."""
    if not (counts.any() and other_counts.any()):
        return np.empty(0, np.int64)
    prior = counts.sum() / (counts.sum() + other_counts.sum())
    candidates = np.flatnonzero(
        (counts > 0) & (counts * (1 - prior) >= _TYPICAL_RATIO * other_counts * prior)
    )
    counts = counts[candidates]
    other_counts = other_counts[candidates]
    g_statistic = 2 * counts * np.log(counts / ((counts + other_counts) * prior))
    g_statistic += (
        2
        * other_counts
        * np.log(np.maximum(other_counts, 1) / ((counts + other_counts) * (1 - prior)))
    )
    top_indices = np.argsort(g_statistic, kind="stable")[-_MAX_TYPICAL_CODES:]
    return candidates[top_indices[g_statistic[top_indices] >= _TYPICAL_EVIDENCE]]


def _encode_words(chunk: bytes) -> bytes:
    text, codes = chunk.decode(), bytearray()
    for word in [text] if chunk.isalnum() else _WORD_PATTERN.findall(text.casefold()):
        codes += xxh3_64_digest(word[:_STEM_LETTERS].encode(), 1) + xxh3_64_digest(
            word.encode()
        )
    return bytes(codes)


def _build_encoder() -> Callable[[pa.BinaryArray], list[bytes]]:
    """Return a function that encodes each text as the hash codes of its words."""
    word_cache = WordCache(lambda chunks: map(_encode_words, chunks))

    def encode(texts: pa.BinaryArray) -> list[bytes]:
        normalised = [
            text.translate(_ASCII_TRANSLATION_TABLE) for text in texts.to_pylist()
        ]
        return word_cache(split_words(pa.array(normalised, pa.binary()))).to_pylist()

    return encode


@lru_cache(maxsize=2)
def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY, **_COMPRESSION_PARAMS
    )
    dictionary = zstandard.ZstdCompressionDict(
        _PADDING + content + _PADDING, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
