"""Queries that run the corpus operators on a data directory, replacing large outputs with digests.

The directory holds the ``documents``, ``labels`` and ``pages`` Parquet tables. Vocabularies are
loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.errors import InputError
from lotledger.llm.byte_bpe import ByteBpe, encode_and_decode
from lotledger.llm.columns import text_bytes
from lotledger.llm.exact_dedup import mark_exact_duplicates, text_digest
from lotledger.llm.licences import scan_licences
from lotledger.llm.near_dedup import find_near_duplicate_groups
from lotledger.llm.packing import bucket_pieces, split_documents
from lotledger.llm.passage_dedup import mark_repeated_passages
from lotledger.llm.quality import assess_quality
from lotledger.llm.sharding import ShardTable, write_shards
from lotledger.llm.toxicity import score_toxicity
from lotledger.llm.url_filter import (
    UrlRule,
    fit_url_model,
    classify_urls,
    label_by_rules,
)
from lotledger.sources.scratch import scratch_path
from lotledger.sources.tables import table_path

N_SHARDS = 64
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
BYTE_BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Resolve the path to a vocabulary file."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise InputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out to evaluate accuracy."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document passage deduplication statistics and a digest of the retained bytes."""
    n_bytes = F.octet_length(text_bytes()).cast("long")
    return mark_repeated_passages(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write shards to ``output`` or scratch space and return each document's shard assignment."""
    docs = read_corpus_table(spark, data_dir)
    table = ShardTable.fill(range(N_SHARDS))
    sharded_docs = write_shards(docs, table, output or scratch_path(spark, "shards"))
    n_bytes = F.octet_length(text_bytes()).cast("long").alias("n_bytes")
    return sharded_docs.select("doc_id", "slot", "shard", n_bytes)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training labels."""
    scored_docs = score_toxicity(
        read_corpus_table(spark, data_dir), training_labels(spark, data_dir)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored_docs.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences mentioned in each document and a score for how much they restrict reuse."""
    return scan_licences(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a model trained on the rule-labelled pages."""
    pages = read_corpus_table(spark, data_dir, "pages")
    model = fit_url_model(label_by_rules(pages, URL_RULES))
    classified_pages = classify_urls(pages, URL_RULES, model)
    return classified_pages.select(
        "page_id", "host", "path", "rule", "verdict", "score"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum."""
    tokenizer_file = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = split_documents(
        read_corpus_table(spark, data_dir), tokenizer_file, END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return bucket_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its token ids and decoded text."""
    vocabulary = ByteBpe.read(tokenizer_path(BYTE_BPE_RANKS, tokenizer_dir))
    return encode_and_decode(read_corpus_table(spark, data_dir), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    docs = read_corpus_table(spark, data_dir).withColumn("text_sha256", text_digest())
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate groups using four-word shingles and a similarity threshold of 0.85."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir), words=4, similarity=0.85
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess whether each document resembles prose in one of the corpus's languages."""
    assessed_docs = assess_quality(read_corpus_table(spark, data_dir))
    return assessed_docs.drop("lang", "class_counts", "word_counts")
