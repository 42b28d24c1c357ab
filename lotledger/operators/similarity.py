"""An exact edit-distance join that uses blocking keys to avoid comparing all pairs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.operators.skew import join_salted, repartition_for_parallelism
from lotledger.sources.scratch import materialise

# Deletion keys are more selective than segment keys, but their count is polynomial in the length.
_MAX_LENGTH_FOR_DELETION_KEYS = 48


def find_similar_texts(
    left_df: DataFrame, right_df: DataFrame, max_edits: int
) -> DataFrame:
    """Return the distinct pairs of strings at most ``max_edits`` apart, with their ``edit_distance``.

    Each input has one column, and the result keeps both names. Edits are insertions, deletions and
    substitutions of code points. Strings within the limit are guaranteed to share a blocking key,
    so only pairs with a common key are compared.
    """
    (left_col,), (right_col,) = left_df.columns, right_df.columns
    left_df, right_df = (
        repartition_for_parallelism(df.dropna().distinct(), 10**max_edits)
        for df in (left_df, right_df)
    )
    short_left_df = left_df.filter(
        F.length(left_col) <= _MAX_LENGTH_FOR_DELETION_KEYS + max_edits
    )
    long_left_df = left_df.filter(
        F.length(left_col) > _MAX_LENGTH_FOR_DELETION_KEYS - max_edits
    )
    is_short = F.length(right_col) <= _MAX_LENGTH_FOR_DELETION_KEYS
    offsets = range(-max_edits, max_edits + 1)

    probe_df = _deletion_keys(short_left_df, max_edits).union(
        _segment_keys(long_left_df, max_edits, offsets)
    )
    index_df = _deletion_keys(right_df.filter(is_short), max_edits).union(
        _segment_keys(right_df.filter(~is_short), max_edits, [0])
    )
    # Prevent a broadcast, since the planner's size estimate ignores the many keys per string.
    key_matches_df = join_salted(probe_df, index_df.hint("merge"), ["_key"])
    # Similar strings share many keys. Deduplicate and materialise so each distance is computed once.
    candidates_df = repartition_for_parallelism(
        materialise(key_matches_df.select(left_col, right_col).distinct())
    )
    distances_df = candidates_df.withColumn(
        "edit_distance", F.levenshtein(left_col, right_col, max_edits)
    )
    return distances_df.filter(F.col("edit_distance") >= 0)


def _deletion_keys(texts_df: DataFrame, max_edits: int) -> DataFrame:
    """Hash every variant with up to ``max_edits`` deletions. Matching strings share a variant."""
    (text_col,) = texts_df.columns
    variant, position = F.col("_rest"), F.col("_at")
    variants_df = texts_df.select(
        text_col, F.col(text_col).alias("_rest"), F.lit(1).alias("_at")
    )
    for _ in range(max_edits):
        # Positions never decrease, so each combination occurs once; deleting past the end is a no-op.
        past_end = F.length(variant) + 1
        variants_df = variants_df.withColumn(
            "_at", F.explode(F.sequence(position, past_end))
        )
        variants_df = variants_df.withColumn(
            "_rest", F.overlay(variant, F.lit(""), position, F.lit(1))
        )
    return variants_df.select(text_col, F.xxhash64(variant).alias("_key"))


def _segment_keys(
    texts_df: DataFrame, max_edits: int, offsets: Iterable[int]
) -> DataFrame:
    """Hash ``max_edits + 1`` segments of each string, so at least one is unaffected by the edits.

    ``offsets`` lists the allowed differences in the other string's length and in segment position.
    """
    (text_col,) = texts_df.columns
    offset_array = F.array(*map(F.lit, offsets))
    segments_df = (
        texts_df.withColumn("_longer", F.explode(offset_array))
        .withColumn("_shift", F.explode(offset_array))
        .withColumn("_piece", F.explode(F.sequence(F.lit(0), F.lit(max_edits))))
    )
    length = F.length(text_col) + F.col("_longer")
    width = F.floor(length / (max_edits + 1)).cast("int")
    start = F.greatest(F.col("_piece") * width + F.col("_shift") + 1, F.lit(1))
    key = F.xxhash64(length, "_piece", F.col(text_col).substr(start, width))
    return segments_df.select(text_col, key.alias("_key"))
