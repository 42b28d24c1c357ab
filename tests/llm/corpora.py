"""Small test corpora. All texts, ids and labels here are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

_SYLLABLES = "ba ke mi no pu ra se ti vo zu lä né ñu 語".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random pseudo-words. Texts from different seeds share no passage."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Randomly replace, delete or insert words in ``text``."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"x{rng.randrange(50)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


# Nulls, empty and very long texts, duplicate rows, one id with two texts, and unusual characters.
EDGE_CASE_ROWS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "one"),
    (9005, generate_text(9005, 40_000)),
    (9006, generate_text(9006, 30)),
    (9006, generate_text(9006, 30)),
    (9007, generate_text(9007, 30)),
    (9007, generate_text(9008, 30)),
    (None, generate_text(9007, 30)),
    (None, generate_text(9009, 30)),
    (None, None),
    (
        -5,
        "İSTANBUL ΟΔΟΣ e\u0301 \u0301 it's 😀\x00\x1c\x85\u00a0\u2028  <|endoftext|> 12 ▁x\n\n y ",
    ),
    (2**62, "la " * 3_000),
]
# Names that the operators use for their internal columns.
CONFLICTING_COLUMN_NAMES = (
    "_key",
    "_group",
    "_marks",
    "_record",
    "_spans",
    "_dropped",
    "key",
    "count",
    "a.b",
)


def create_corpus(
    spark: SparkSession, rows: Sequence[Document], extra_columns: Iterable[str] = ()
) -> DataFrame:
    """Create a three-partition corpus with a string column for each name in ``extra_columns``."""
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
        }
    )
    docs_df = spark.createDataFrame(table).repartition(3)
    return docs_df.select("*", *(F.lit("own").alias(name) for name in extra_columns))


def read_stored_rows(
    data_dir: str, table: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    """Read the given columns of a Parquet table in ``data_dir`` as a list of row tuples."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row, optionally restricted to ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))
