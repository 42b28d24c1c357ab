"""Build training sequences by power-of-two decomposition.

A document of 5,000 tokens becomes pieces of 2,048, 2,048, 512, 256, 128 and 8. Each piece is its
own sequence, and sequences are bucketed by length for batch sampling. No sequence crosses a
document boundary or needs padding (Pouransari et al., "Dataset Decomposition", 2024).
"""

import struct
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.errors import InputError
from lotledger.llm.columns import let, text_bytes
from lotledger.llm.tokenising import text_encoder
from lotledger.llm.workers import apply_arrow_udf
from lotledger.operators.ordering import Running, with_running_aggregates
from lotledger.operators.skew import join_lookup, with_size_stats
from lotledger.sources.scratch import materialise

MAX_LENGTH = 2048

_ID_BYTES = 4
# monotonically_increasing_id stores the row number in this many low bits, below the partition id.
_ROW_BITS = 33


def pack_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Split documents with ``split_documents`` and assign sequence ids with ``bucket_pieces``."""
    return bucket_pieces(split_documents(docs, tokenizer_path, eos_id, max_length))


def split_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``.

    Each document is tokenised using the ``tokenizers`` file and terminated with ``eos_id``, so a
    null or empty text yields one piece of length 1. ``ids`` holds little-endian uint32 token ids.
    Every row is split, including duplicates and rows with a null id. Other columns are dropped.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise InputError(
            f"the longest sequence must be a power of two, not {max_length}"
        )
    spark = docs.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    eos_bytes = struct.pack("<I", eos_id)

    def tokenise(texts: pa.Array) -> pa.Array:
        return pc.binary_join_element_wise(
            text_encoder(tokenizer_json.value)(texts), eos_bytes, b""
        )

    token_ids = apply_arrow_udf(spark, tokenise, "binary", text_bytes())
    tokenised = docs.select("doc_id", token_ids.alias("ids"))
    pieces = let(F.col("ids"), lambda token_ids: _pieces(token_ids, max_length))
    return tokenised.select("doc_id", F.inline(pieces))


def bucket_pieces(pieces: DataFrame) -> DataFrame:
    """Bucket pieces by ``length``, and add ``sequence_id`` and ``offset``.

    Sequence ids are contiguous from 0, longest first, so each bucket is a range of ids. ``offset``,
    the position of a piece in its sequence, is always 0. No tokens are shuffled: each partition is
    sorted by length and materialised, and only the sizes of its runs are aggregated. Order within a
    bucket therefore follows the input partitions, and tied pieces get consecutive ids.
    """
    ordered = pieces.sortWithinPartitions(F.desc("length"), "doc_id", "start")
    numbered = materialise(
        ordered.withColumn("sequence_id", F.monotonically_increasing_id())
    )
    run_key = F.struct(
        (-F.col("length")).alias("bucket"),
        F.shiftright("sequence_id", _ROW_BITS).alias("task"),
    )
    run_sizes = numbered.groupBy(run_key.alias("_run")).agg(
        F.count("*").alias("size"),
        F.min("sequence_id").alias("first"),
        F.lit(0).alias("corpus"),
    )
    prefix_sum = Running("sum", F.col("size"), "before")
    id_offsets = with_running_aggregates(
        materialise(run_sizes), ["corpus"], ["_run"], earlier=prefix_sum
    ).select("_run", (F.coalesce("earlier", F.lit(0)) - F.col("first")).alias("_shift"))
    return join_lookup(
        numbered.withColumn("_run", run_key), with_size_stats(id_offsets), ["_run"]
    ).select(
        *pieces.columns,
        (F.col("sequence_id") + F.col("_shift")).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )


def _pieces(token_ids: Column, max_length: int) -> Column:
    """Split token ids into full-length pieces, then one piece per set bit of the remainder."""
    n_tokens = (F.octet_length(token_ids) / _ID_BYTES).cast("int")

    def build_piece(start: Column, length: Column) -> Column:
        return F.struct(
            start.cast("long").alias("start"),
            length.cast("long").alias("length"),
            n_tokens.cast("long").alias("doc_tokens"),
            token_ids.substr(start * _ID_BYTES + 1, length * _ID_BYTES).alias("ids"),
        )

    full_lengths = F.array_repeat(
        F.lit(max_length), (n_tokens / max_length).cast("int")
    )
    powers = F.lit([max_length >> shift for shift in range(1, max_length.bit_length())])
    remainder_lengths = F.filter(
        powers.cast("array<int>"), lambda power: n_tokens.bitwiseAND(power) != 0
    )
    return F.concat(
        F.transform(
            full_lengths, lambda length, index: build_piece(index * length, length)
        ),
        F.transform(
            remainder_lengths,
            lambda length: build_piece(n_tokens - n_tokens % (2 * length), length),
        ),
    )
