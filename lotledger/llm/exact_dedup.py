"""Exact deduplication by progressive refinement, using only DataFrame operations.

Candidates are narrowed down by length and then by prefix hash, and only the remaining ones are
rescanned to compute the SHA-256 of their full text. Finding duplicates shuffles no text, and every
grouping is partially aggregated before the shuffle, so large groups do not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.columns import (
    row_key,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from lotledger.llm.row_joins import left_join_by_key
from lotledger.operators.skew import join_lookup
from lotledger.sources.scratch import materialise, materialise_result

PREFIX_CHARS = 128
# Maximum size, in 64-bit words, of the candidate bitmap that filters the second scan.
_BITMAP_WORDS = 1 << 20


def normalised_text() -> Column:
    """Return the text with each run of ASCII whitespace collapsed to a single space."""
    # A single space needs no replacing, and leaving it out of the pattern saves a match per word.
    return F.regexp_replace(text_or_empty(), r"\s{2,}|[\x09-\x0D]", " ")


def text_digest() -> Column:
    """Return the hex SHA-256 of ``normalised_text``, which is equal for exact duplicates."""
    return F.sha2(normalised_text(), 256)


def mark_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row.

    Texts are duplicates if they are equal after whitespace normalisation; null is treated as empty.
    Exactly one row per group is kept: the one with the smallest id, with nulls last. If that row is
    repeated, every occurrence counts towards ``group_size`` and only one is kept.
    """
    info_col = unique_column_name(docs, "_marks")
    return with_struct_fields(
        _with_duplicate_info(docs, info_col, prefix_chars), F.col(info_col)
    ).drop(info_col)


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` marks as kept, with their original columns."""
    info_col = unique_column_name(docs, "_marks")
    return (
        _with_duplicate_info(docs, info_col, prefix_chars)
        .filter(F.col(info_col)["kept"])
        .drop(info_col)
    )


def _with_duplicate_info(
    docs: DataFrame, output_col: str, prefix_chars: int
) -> DataFrame:
    groups = materialise_result(
        lambda: _find_duplicate_groups(docs.select("doc_id", "text"), prefix_chars)
    )
    joined = left_join_by_key(docs, row_key(), groups, output_col)
    group = F.col(output_col)

    def build_info(is_kept: Column) -> Column:
        return F.struct(
            F.coalesce(group["keep_id"], F.col("doc_id").cast("long")).alias("keep_id"),
            F.coalesce(group["size"], F.lit(1)).alias("group_size"),
            is_kept.alias("kept"),
        )

    n_canonical = F.coalesce(group["claims"], F.lit(1))
    if groups.filter(F.col("group.claims") > 1).isEmpty():
        return joined.withColumn(output_col, build_info(n_canonical == 1))
    resolved = joined.filter(n_canonical <= 1).withColumn(
        output_col, build_info(n_canonical == 1)
    )
    flag_col = unique_column_name(docs, "_chosen")
    tied = _with_tiebreak_flag(joined.filter(n_canonical > 1), flag_col)
    return resolved.union(
        tied.withColumn(output_col, build_info(F.col(flag_col))).drop(flag_col)
    )


def _with_tiebreak_flag(tied: DataFrame, output_col: str) -> DataFrame:
    """Add a flag ``output_col`` that is true for exactly one row per id and text.

    These rows have the same key, so a generated row id breaks the tie. The ids are materialised
    because a retried task might assign them in a different order.
    """
    row_id_col = unique_column_name(tied, "_serial")
    numbered = materialise(tied.withColumn(row_id_col, F.monotonically_increasing_id()))
    min_row_ids = (
        numbered.groupBy(row_key())
        .agg(F.min(row_id_col).alias(output_col))
        .select(output_col)
    )
    joined = numbered.join(
        materialise(min_row_ids), F.col(row_id_col) == F.col(output_col), "left"
    )
    return joined.withColumn(output_col, F.col(output_col).isNotNull()).drop(row_id_col)


def _find_duplicate_groups(docs: DataFrame, prefix_chars: int) -> DataFrame:
    """Return ``(key, group)`` for each distinct row that has a duplicate.

    ``group`` holds ``keep_id``, ``size`` and ``claims``. ``claims`` is the row's occurrence count
    if it is the canonical row (the one to keep), and 0 otherwise.
    """
    signatures = materialise(
        docs.select("doc_id", normalised_text().alias("text")).select(
            "doc_id",
            F.octet_length("text").alias("length"),
            F.xxhash64(F.substring("text", 1, prefix_chars)).alias("prefix_hash"),
        )
    )
    same_length = materialise(_keep_duplicate_keys(signatures, ["length"]))
    same_prefix = _keep_duplicate_keys(same_length, ["length", "prefix_hash"])
    hashed = materialise(
        _prefilter_by_bitmap(docs, same_prefix)
        .groupBy(row_key().alias("key"), F.unhex(text_digest()).alias("digest"))
        .count()
    )
    canonical_key = F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"]
    groups = (
        hashed.groupBy("digest")
        .agg(canonical_key.alias("keeper"), F.sum("count").alias("size"))
        .filter(F.col("size") > 1)
    )
    n_canonical = F.when(F.col("key") == F.col("keeper"), F.col("count")).otherwise(0)
    group = F.struct(
        F.col("keeper.doc_id").alias("keep_id"), "size", n_canonical.alias("claims")
    )
    return join_lookup(hashed, materialise(groups), ["digest"]).select(
        "key", group.alias("group")
    )


def _keep_duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the rows whose values for ``keys`` occur more than once."""
    duplicate_keys = df.groupBy(*keys).count().filter(F.col("count") > 1).select(*keys)
    return join_lookup(df, materialise(duplicate_keys), keys, "left_semi")


def _prefilter_by_bitmap(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Filter ``docs`` to the candidates with a broadcast bitmap, to avoid shuffling text.

    The bitmap has a fixed size, so its false positive rate rises as it fills. False positives only
    cost an extra hash, and end up in singleton groups.
    """
    id_hash = F.xxhash64("doc_id")
    word_index = F.pmod(F.shiftright(id_hash, 6), F.lit(_BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(id_hash, 64).cast("int")
    )
    bitmap = candidates.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    is_set = (word_index == F.col("word")) & (F.col("bits").bitwiseAND(bit_mask) != 0)
    return docs.join(F.broadcast(materialise(bitmap)), is_set, "left_semi")
