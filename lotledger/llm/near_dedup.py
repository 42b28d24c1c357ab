"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Sets are ordered rarest shingle first and joined on their prefix shingles. Length, positional and
suffix filters prune pairs that cannot be similar (Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection", 2008), and each remaining pair is verified once.

Only the connected components are needed, so a large group is never expanded into all its pairs.
Identical sets are deduplicated. Sets that share a prefix shingle are first compared with the most
central among them, which connects most groups. After that only cross-component pairs are
candidates.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.errors import InputError
from lotledger.llm.census import BLOCK_BYTES
from lotledger.llm.row_joins import anti_join_by_key
from lotledger.llm.shingles import PARITY_WORDS, build_shingle_sets
from lotledger.operators.components import connected_components
from lotledger.operators.ordering import top_n_per_group
from lotledger.operators.skew import join_lookup, join_salted
from lotledger.sources.scratch import materialise, materialise_result

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8


def find_near_duplicate_groups(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (its group's smallest id) per row.

    Text is split into words on ASCII whitespace, with ASCII letters lower-cased. Its shingles are
    its distinct n-grams of length ``words``, or a single shingle of all its words if it is shorter.
    Two texts are linked if their Jaccard similarity is at least ``similarity``.

    A text with no words, including a null one, has an empty set and no links. Rows with the same id
    belong to one group. A row with a null id has no links and a null ``component_id``.
    """
    if words < 1 or not 0 < similarity <= 1:
        raise InputError(
            "shingles need at least one word, and a similarity above 0 and up to 1"
        )
    threshold = Fraction(similarity).limit_denominator(1_000_000)

    def build_groups() -> DataFrame:
        sets = materialise(build_shingle_sets(docs, words, threshold, block_bytes))
        sizes = sets.select("doc_id", F.col("size").alias("n_shingles"))
        valid_sets = sets.dropna(subset=["doc_id", "digest"])
        return _with_component(sizes, _find_components(valid_sets, threshold))

    return materialise_result(build_groups)


def drop_near_duplicates(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate group, and rows with a null id."""
    groups = find_near_duplicate_groups(docs, words, similarity)
    duplicate_ids = groups.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    return anti_join_by_key(docs, F.col("doc_id").cast("long"), duplicate_ids)


def _find_components(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(node, root)`` for each document connected to one with a smaller id."""
    distinct_sets = materialise(
        top_n_per_group(sets, ["digest"], ["doc_id", "set_id"], 1, "copy")
    )
    representatives = distinct_sets.select("digest", F.col("doc_id").alias("root"))
    members = sets.select("digest", F.col("doc_id").alias("node"))
    exact_matches = join_lookup(members, representatives, ["digest"])

    postings = materialise(_build_postings(distinct_sets, threshold))
    centre_pairs = materialise(
        _select_distinct_pairs(
            postings.filter(_may_be_similar("entry", "centre", threshold)),
            "entry",
            "centre",
        )
    )
    edges = _verify_pairs(centre_pairs, distinct_sets, threshold).unionByName(
        exact_matches.drop("digest")
    )
    components = connected_components(edges, "node", "root")

    cross_pairs = _find_cross_component_pairs(postings, components, threshold).subtract(
        centre_pairs
    )
    cross_edges = materialise(
        _verify_pairs(materialise(cross_pairs), distinct_sets, threshold)
    )
    if cross_edges.isEmpty():
        return components
    return connected_components(components.unionByName(cross_edges), "node", "root")


def _build_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build ``(shingle, entry, centre)`` postings for prefix shingles shared by multiple sets.

    The centre is the entry in which the shingle has the lowest position. An entry is pruned if its
    suffix is too short to match even the smallest set in the posting list.
    """
    entry = F.struct("position", "doc_id", "set_id", "size", *PARITY_WORDS).alias(
        "entry"
    )
    entries = sets.select("doc_id", "set_id", "size", F.inline("prefix")).select(
        "shingle", entry
    )
    shingle_stats = entries.groupBy("shingle").agg(
        F.min("entry").alias("centre"),
        F.min("entry.size").alias("least"),
        F.count("*").alias("n"),
    )
    max_overlap = F.col("entry.size") - F.col("entry.position")
    is_candidate = _is_similar(
        max_overlap, F.col("entry.size") + F.col("least"), threshold
    )
    joined = join_lookup(
        entries, materialise(shingle_stats.filter(F.col("n") > 1)), ["shingle"]
    )
    return joined.filter(is_candidate).select("shingle", "entry", "centre")


def _find_cross_component_pairs(
    postings: DataFrame, components: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the candidate pairs whose documents are in different components.

    A shingle's largest component is never self-joined, which avoids work quadratic in its size.
    """
    entries = postings.select("shingle", "entry", "entry.doc_id")
    labelled_entries = materialise(_with_component(entries, components).drop("doc_id"))
    cross_component_shingles = (
        labelled_entries.groupBy("shingle", "component_id")
        .count()
        .groupBy("shingle")
        .agg(
            F.max(F.struct("count", "component_id")).alias("top"),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") > 1)
        .select("shingle", F.col("top.component_id").alias("largest"))
    )
    entries = materialise(
        join_lookup(
            labelled_entries, materialise(cross_component_shingles), ["shingle"]
        )
    )
    in_largest = F.col("component_id") == F.col("largest")
    other_entries = entries.filter(~in_largest).select(
        "shingle",
        F.col("entry").alias("other"),
        F.col("component_id").alias("other_component"),
    )
    is_canonical_order = in_largest | (F.col("component_id") < F.col("other_component"))
    condition = is_canonical_order & _may_be_similar("entry", "other", threshold)
    candidates = join_salted(entries, other_entries, ["shingle"], condition=condition)
    return _select_distinct_pairs(candidates, "entry", "other")


def _may_be_similar(left_col: str, right_col: str, threshold: Fraction) -> Column:
    """Apply the pruning filters, which a similar pair always passes at its first common shingle."""
    a, b = F.col(left_col), F.col(right_col)
    total_size = a["size"] + b["size"]
    suffix_len_a = a["size"] - a["position"]
    suffix_len_b = b["size"] - b["position"]
    # Each differing parity bit means that one suffix has a shingle that the other lacks.
    min_unmatched = sum(
        F.bit_count(a[word].bitwiseXOR(b[word])) for word in PARITY_WORDS
    )
    length_filter = _is_similar(F.least(a["size"], b["size"]), total_size, threshold)
    position_filter = _is_similar(
        F.least(suffix_len_a, suffix_len_b), total_size, threshold
    )
    suffix_filter = _is_similar(
        F.shiftright(suffix_len_a + suffix_len_b - min_unmatched, 1),
        total_size,
        threshold,
    )
    return (
        (a["set_id"] != b["set_id"]) & length_filter & position_filter & suffix_filter
    )


def _is_similar(overlap: Column, total_size: Column, threshold: Fraction) -> Column:
    """Check whether two sets meet the Jaccard threshold, given their overlap and summed sizes."""
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


def _select_distinct_pairs(
    candidates: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    ids = F.col(left_col)["set_id"], F.col(right_col)["set_id"]
    return candidates.select(
        F.least(*ids).alias("a_id"), F.greatest(*ids).alias("b_id")
    ).distinct()


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a ``(node, root)`` edge of document ids for each pair that meets the threshold."""
    for side in ("a", "b"):
        set_struct = F.struct("doc_id", "size", "shared").alias(side)
        lookup = sets.select(F.col("set_id").alias(f"{side}_id"), set_struct)
        pairs = join_salted(pairs, lookup.hint("merge"), [f"{side}_id"])
    overlap = F.size(F.array_intersect("a.shared", "b.shared")).cast("long")
    similar_pairs = pairs.filter(
        _is_similar(overlap, F.col("a.size") + F.col("b.size"), threshold)
    )
    return similar_pairs.select(
        F.col("a.doc_id").alias("node"), F.col("b.doc_id").alias("root")
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = join_lookup(
        df, components.withColumnRenamed("node", "doc_id"), ["doc_id"], "left"
    )
    return joined.withColumn("component_id", F.coalesce("root", "doc_id")).drop("root")
