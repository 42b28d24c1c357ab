"""Pipeline that turns raw documents into training sequences.

It filters out toxic documents, removes exact duplicates and keeps one document per near-duplicate
cluster. It then removes passages that occur in an earlier document and packs the remaining text.

Each stage takes a session, the previous stage's documents and the data directory. All but the last
preserve the input columns. Nulls, empty texts, duplicate rows and empty tables are handled as
documented in ``lotledger.llm``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm.exact_dedup import drop_exact_duplicates
from lotledger.llm.near_dedup import drop_near_duplicates
from lotledger.llm.packing import pack_documents
from lotledger.llm.passage_dedup import remove_repeated_passages
from lotledger.llm.queries import (
    END_OF_DOCUMENT,
    PACKING_TOKENIZER,
    read_corpus_table,
    tokenizer_path,
    training_labels,
)
from lotledger.llm.toxicity import drop_toxic
from lotledger.sources.scratch import IterationState


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, training_labels(spark, sf_dir))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on exact text, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per cluster, at a Jaccard threshold of 0.8 on five-word shingles."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that occur in an earlier document, keeping all rows."""
    deduplicated = remove_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def as_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences whose lengths are powers of two."""
    return pack_documents(docs, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("ngram_jaccard_join", without_near_duplicates),
    ("suffix_array_dedup", without_repeated_passages),
    ("packing", as_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    state = IterationState()
    for _, stage in STAGES:
        docs = state.replace(stage(spark, docs, sf_dir))
    return docs
