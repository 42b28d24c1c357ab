"""Skew-aware joins of operator results back onto corpus rows.

Results grow with the corpus, so the join shuffles the corpus rows once. Hot keys, such as the key
shared by rows with neither id nor text, are salted across several tasks. The input may have
arbitrary additional columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.columns import unique_column_name
from lotledger.operators.skew import find_hot_keys, join_salted
from lotledger.sources.scratch import materialise


def left_join_by_key(
    docs: DataFrame, key: Column, results: DataFrame, output_col: str
) -> DataFrame:
    """Left join a materialised (key, value) table, adding the value as ``output_col`` (null if unmatched)."""
    key_col = unique_column_name(docs, "_key")
    return _join_by_key(
        docs.withColumn(key_col, key), results.toDF(key_col, output_col), "left"
    ).drop(key_col)


def anti_join_by_key(docs: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is not in the single-column DataFrame ``keys``."""
    key_col = unique_column_name(docs, "_key")
    excluded_keys = materialise(keys.toDF(key_col).distinct())
    return _join_by_key(docs.withColumn(key_col, key), excluded_keys, "left_anti").drop(
        key_col
    )


def _join_by_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    key_col, *value_cols = results.columns
    # A join key can only be hot if its doc_id is, and ids can be checked without scanning the text.
    if find_hot_keys(docs, ["doc_id"]) is None:
        return docs.join(results.hint("merge"), key_col, how)
    wrapped = docs.select(key_col, F.struct("*").alias("row"))
    return join_salted(wrapped, results, [key_col], how).select("row.*", *value_cols)
