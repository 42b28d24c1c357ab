"""Build each document's set of word shingles, ordered by ascending document frequency."""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from lotledger.llm.arrays import (
    to_list_array,
    update_hashes,
    lengths_to_offsets,
    positions_in_lists,
    find_run_starts,
)
from lotledger.llm.census import (
    ADDRESS_BITS,
    Fingerprints,
    BlockIndex,
    SharedFingerprints,
    find_shared_fingerprints,
)

PARITY_WORDS = ("parity_0", "parity_1", "parity_2", "parity_3")

_PARITY_FIELDS = ", ".join(f"{word}: long" for word in PARITY_WORDS)
_SHINGLE_SET_SCHEMA = (
    "set_id long, doc_id long, size long, digest binary, shared array<long>,"
    f" prefix array<struct<shingle: long, position: long, {_PARITY_FIELDS}>>"
)


def build_shingle_sets(
    docs: DataFrame, words: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return one row per document with ``set_id``, ``doc_id`` and the shingle set's ``size``.

    Shingles are identified by fingerprint. Those unique to a row sort first and are counted but
    not stored. Similar sets must have overlapping prefixes, so a set whose prefix contains only
    unique shingles cannot match any other. Sets that pass this prefix filter also have:

    - ``shared``: the sorted shingles that also occur in other rows.
    - ``prefix``: the shared shingles in the prefix, each with its ``position`` in the full set.
      Shingles are hashed into 256 buckets, and the ``parity`` bits mark the buckets that hold an
      odd number of the set's shingles after that position.
    - ``digest``: a value that is equal for identical sets. Null for sets that fail the filter.
    """
    fingerprint_fn = partial(_hash_shingles, words=words)
    build_table_fn = partial(_build_set_table, threshold=threshold)
    return find_shared_fingerprints(
        docs, fingerprint_fn, build_table_fn, _SHINGLE_SET_SCHEMA, block_bytes
    )


def _hash_shingles(texts: pa.BinaryArray, words: int) -> Fingerprints:
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.view(pa.string())))
    is_word = pc.not_equal(tokens.flatten(), "")
    rows = tokens.value_parent_indices().filter(is_word).to_numpy()
    encoded = tokens.flatten().filter(is_word).view(pa.binary()).dictionary_encode()
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )

    # Zero-pad each text so that one shorter than the shingle length still yields a single shingle.
    padded = np.zeros(len(rows) + (len(texts) + 1) * words, np.uint64)
    padded[np.arange(len(rows)) + rows * words] = word_hashes[
        encoded.indices.to_numpy()
    ]
    hashes = np.zeros(len(padded) - words, np.uint64)
    for offset in range(words):
        update_hashes(hashes, padded[offset : offset + len(hashes)])
    n_words = np.bincount(rows, minlength=len(texts))
    n_shingles = np.maximum(n_words - words + 1, n_words > 0)
    starts = np.repeat(
        lengths_to_offsets(n_words + words)[:-1], n_shingles
    ) + positions_in_lists(n_shingles)
    return Fingerprints(hashes[starts], n_shingles)


def _build_set_table(
    roster: BlockIndex, shared: SharedFingerprints, threshold: Fraction
) -> pa.Table:
    n_rows = len(roster.keys)
    sizes = roster.n_distinct
    # Pack the log-scaled document frequency into the seven bits above the address.
    log_doc_freq = np.minimum(4 * np.log2(shared.documents), 127).astype(np.int64)
    shingles = log_doc_freq << ADDRESS_BITS | shared.homes
    order = np.lexsort((shingles, shared.rows))
    order = order[find_run_starts(shingles[order], shared.rows[order])]
    shingles = shingles[order]
    rows = shared.rows[order]

    n_shared = np.bincount(rows, minlength=n_rows)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    n_shared[n_shared < min_overlap] = 0
    shingles = shingles[n_shared[rows] > 0]
    rows = rows[n_shared[rows] > 0]
    offsets = lengths_to_offsets(n_shared)
    positions = (sizes - n_shared)[rows] + positions_in_lists(n_shared)
    prefix_indices = np.flatnonzero(positions <= (sizes - min_overlap)[rows])
    cumulative = _cumulative_parities(shingles)
    parities = (
        cumulative[:, offsets[rows[prefix_indices] + 1] - 1]
        ^ cumulative[:, prefix_indices]
    )
    prefix = pa.StructArray.from_arrays(
        [shingles[prefix_indices], positions[prefix_indices], *parities],
        ["shingle", "position", *PARITY_WORDS],
    )

    set_ids = roster.address + np.arange(n_rows)
    digests: list[bytes | None] = [None] * n_rows
    for row in np.flatnonzero(n_shared):
        if n_shared[row] == sizes[row]:
            digests[row] = xxh3_128_digest(
                shingles[offsets[row] : offsets[row + 1]].tobytes()
            )
        else:
            # A set with a unique shingle has no exact duplicate, so its ID serves as the digest.
            digests[row] = set_ids[row].tobytes()
    return pa.table(
        {
            "set_id": set_ids,
            "doc_id": roster.keys.field("doc_id"),
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "shared": to_list_array(shingles, rows, n_rows),
            "prefix": to_list_array(prefix, rows[prefix_indices], n_rows),
        }
    )


def _cumulative_parities(shingles: np.ndarray) -> np.ndarray:
    """Return the running XOR of the shingles' bucket bits, with one row per 64-bit parity word."""
    hashes = update_hashes(update_hashes(shingles.astype(np.uint64), 0), 0)
    word, bit = np.divmod((hashes % (64 * len(PARITY_WORDS))).astype(np.int64), 64)
    bits = np.zeros((len(PARITY_WORDS), len(shingles)), np.int64)
    bits[word, np.arange(len(shingles))] = 1 << bit
    return np.bitwise_xor.accumulate(bits, axis=1)
