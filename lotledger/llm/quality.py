"""Quality filtering that compares document histograms with per-language reference distributions.

Prose in a given language has a stable distribution of character classes and common words, unlike
menus, keyword lists, all-caps text and markup. A document is kept if it passes two basic rules and
both of its histograms are close, in Jensen-Shannon distance, to the reference for its own language
or for one of the corpus's major languages.

All metrics are computed per row with built-in functions. Text is not shuffled unless there are too
many languages to broadcast their common words.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.columns import (
    let,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from lotledger.operators.ordering import top_n_per_group
from lotledger.operators.skew import join_lookup
from lotledger.sources.scratch import materialise

REPEAT_WINDOW = 8
# Lower-case letters and letters from caseless scripts.
_PLAIN_LETTERS = r"a-z\p{Ll}\p{Lo}\p{Lm}\p{M}"
# Upper-case letters, digits and sentence punctuation. Whitespace and "other" are two more classes.
_RARER_CLASSES = (r"\p{Lu}\p{Lt}", r"\p{N}", r""".,;:?'"()\p{Pd}\p{Pi}\p{Pf}""")
_N_CLASSES = len(_RARER_CLASSES) + 3
_SYMBOLS = "#*$%&|<>"
_REFERENCES_TYPE = (
    "array<struct<lang: string, class_shares: array<double>,"
    " words: array<string>, word_shares: array<double>>>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for dropping a document. Distances range from 0 (identical histograms) to 1."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_class_distance: float = 0.22
    max_word_distance: float = 0.22
    # Histograms of shorter texts are too noisy, so the distance check is skipped.
    min_chars_for_classes: int = 100
    # Can be as low as ``min_words``, because the threshold is already relaxed for short texts.
    min_words_for_common_words: int = 20
    # In a minor language with fewer valid documents, one outlier could dominate the reference.
    min_docs_for_reference: int = 20


@dataclass(frozen=True)
class LanguageReference:
    """Mean relative frequencies of the character classes and common words in one language."""

    lang: str
    class_shares: Sequence[float]
    words: Sequence[str]
    word_shares: Sequence[float]


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Assess documents against references fitted on the whole corpus. Requires a ``lang`` column.

    Returns ``doc_id`` and the columns added by ``profile_texts`` and ``apply_quality_rules``.
    """
    vocabularies = find_common_words(docs)
    major_vocabularies = {
        row.lang: row.words for row in vocabularies.filter("is_major").collect()
    }
    profiled_docs = profile_texts(
        docs.select("doc_id", "lang", "text"), major_vocabularies, vocabularies
    )
    profiles = materialise(profiled_docs.drop("text"))
    references = fit_references(profiles, vocabularies, rules)
    major_rows = references.filter("is_major").drop("is_major").collect()
    major_references = [LanguageReference(**row.asDict()) for row in sorted(major_rows)]
    return apply_quality_rules(profiles, major_references, rules, references)


def find_common_words(
    docs: DataFrame,
    per_language: int = 12,
    max_letters: int = 5,
    min_share: float = 0.001,
) -> DataFrame:
    """Return the short lower-case ``words`` with the highest document frequency for each ``lang``.

    ``is_major`` flags languages with at least ``min_share`` of the documents. There are at most
    ``1 / min_share`` of them, so their rows are safe to collect to the driver.
    """
    labelled_docs = docs.filter(F.col("lang").isNotNull())
    lang_counts = materialise(labelled_docs.groupBy("lang").count())
    min_docs = min_share * (lang_counts.agg(F.sum("count")).first()[0] or 0)
    pattern = rf"(?<!\S)[{_PLAIN_LETTERS}]{{1,{max_letters}}}+(?!\S)"
    short_words = F.array_distinct(
        F.regexp_extract_all(text_or_empty(), F.lit(pattern), 0)
    )
    doc_frequencies = (
        labelled_docs.select("lang", F.explode(short_words).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    ranked = top_n_per_group(
        doc_frequencies, ["lang"], [F.desc("count"), "word"], per_language, "rank"
    )
    words = ranked.groupBy("lang").agg(
        F.sort_array(F.collect_list("word")).alias("words")
    )
    return materialise(
        lang_counts.join(words, "lang", "left").select(
            "lang",
            F.coalesce("words", F.array()).alias("words"),
            (F.col("count") >= min_docs).alias("is_major"),
        )
    )


def profile_texts(
    docs: DataFrame,
    vocabulary: Mapping[str, Sequence[str]],
    lang_vocabularies: DataFrame | None = None,
) -> DataFrame:
    """Add the text statistics used by the quality rules. Words are split on ASCII whitespace.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    - ``n_symbols``: the number of characters from ``#*$%&|<>``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by an 8-gram that repeats within the text.
    - ``class_counts`` and ``word_counts``: the histograms. The latter covers ``vocabulary`` plus
      the words for the row's ``lang`` in ``lang_vocabularies``, from ``find_common_words``.

    All counts are zero for null or empty text.
    """
    text = text_or_empty()
    common_words = sorted({word for words in vocabulary.values() for word in words})
    lang_words_col = unique_column_name(docs, "_own")
    if lang_vocabularies is not None:
        docs = _with_language_value(
            docs,
            lang_vocabularies,
            F.col("words").alias(lang_words_col),
            list(vocabulary),
        )

    def is_common(word: Column) -> Column:
        in_vocabulary = word.isin(common_words)
        return (
            in_vocabulary
            if lang_vocabularies is None
            else in_vocabulary | F.array_contains(lang_words_col, word)
        )

    def build_profile(
        words: Column, non_plain_chars: Column, word_chars: Column
    ) -> Column:
        rare_counts = [
            _count_characters(non_plain_chars, char_class)
            for char_class in _RARER_CLASSES
        ]
        n_plain = word_chars - F.length(non_plain_chars)
        n_spaces = F.length(text) - word_chars
        counts = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": _count_characters(non_plain_chars, _SYMBOLS),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            F.array(
                n_plain,
                n_spaces,
                *rare_counts,
                F.length(non_plain_chars) - sum(rare_counts),
            ).alias("class_counts"),
            let(F.filter(words, is_common), _count_words).alias("word_counts"),
        )

    def profile_words(words: Column) -> Column:
        # Stripping plain letters leaves a short string, so the other classes are cheap to count.
        def profile_characters(joined: Column) -> Column:
            non_plain_chars = F.regexp_replace(joined, f"[{_PLAIN_LETTERS}]+", "")
            char_info = F.struct(
                non_plain_chars.alias("marked"), F.length(joined).alias("length")
            )
            return let(
                char_info,
                lambda info: build_profile(words, info["marked"], info["length"]),
            )

        return let(F.concat_ws("", words), profile_characters)

    return with_struct_fields(
        docs, let(F.array_remove(F.split(text, r"\s"), ""), profile_words)
    ).drop(lang_words_col)


def fit_references(
    profiles: DataFrame, vocabularies: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute the mean histograms for each ``lang`` over all profiles that pass the basic rules.

    Returns the ``LanguageReference`` fields plus ``is_major``. A minor language needs at least
    ``min_docs_for_reference`` valid profiles, regardless of corpus size.
    """
    valid_profiles = profiles.filter(
        ~_fails_basic_rules(rules) & (F.col("n_words") > 0) & F.col("lang").isNotNull()
    )
    mean_shares = F.array(*(F.avg(F.col("shares")[i]) for i in range(_N_CLASSES)))
    class_stats = (
        valid_profiles.select(
            "lang", _normalise_counts(F.col("class_counts")).alias("shares")
        )
        .groupBy("lang")
        .agg(F.count("*").alias("n_docs"), mean_shares.alias("class_shares"))
    )
    vocabulary_words = vocabularies.select("lang", F.explode("words").alias("key"))
    word_totals = (
        valid_profiles.select("lang", "n_words", F.explode("word_counts"))
        .groupBy("lang", "key")
        .agg(F.sum(F.col("value") / F.col("n_words")).alias("total"))
        .join(vocabulary_words, ["lang", "key"])
        .groupBy("lang")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("key", "total"))).alias("totals")
        )
    )
    word_shares = F.transform(
        "words",
        lambda word: F.coalesce(F.try_element_at("totals", word), F.lit(0.0))
        / F.col("n_docs"),
    )
    return materialise(
        vocabularies.join(class_stats, "lang")
        .join(word_totals, "lang", "left")
        .filter(F.col("is_major") | (F.col("n_docs") >= rules.min_docs_for_reference))
        .select(
            "lang",
            "class_shares",
            "words",
            word_shares.alias("word_shares"),
            "is_major",
        )
    )


def apply_quality_rules(
    profiles: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
    lang_references: DataFrame | None = None,
) -> DataFrame:
    """Add ``base_failed``, ``kept``, and the nearest ``reference_lang`` with its two distances.

    ``base_failed`` flags texts that are too short (including null and empty) or too repetitive.
    Every row is compared with all ``references``, so ``lang`` may be null or wrong for text in
    those languages. If ``lang_references`` (from ``fit_references``) is given, each row is also
    compared with the reference for its own ``lang``. Ties go to the first language by name.

    A distance is null and ignored if the text is too short for it. The same applies to the word
    distance if the row's ``lang`` is in neither set, since other languages' words are uninformative.
    Without references, only the basic rules apply. Duplicate rows get the same result.
    """
    n_words = F.col("n_words")
    n_chars = _array_sum(F.col("class_counts"))
    candidates = F.from_json(
        F.lit(json.dumps([asdict(ref) for ref in references])), _REFERENCES_TYPE
    )
    use_word_distance = n_words >= max(1, rules.min_words_for_common_words)
    lang_reference_col = unique_column_name(profiles, "_own")
    if lang_references is not None:
        lang = F.col("lang")
        shared_langs = [ref.lang for ref in references]
        reference_struct = F.struct(
            lang.cast("string").alias("lang"), "class_shares", "words", "word_shares"
        )
        profiles = _with_language_value(
            profiles,
            lang_references,
            reference_struct.alias(lang_reference_col),
            shared_langs,
        )
        has_lang_reference = F.col(lang_reference_col).isNotNull()
        candidates = F.when(
            has_lang_reference, F.array_append(candidates, F.col(lang_reference_col))
        ).otherwise(candidates)
        use_word_distance &= (
            lang.isNull() | lang.isin(shared_langs) | has_lang_reference
        )

    def compare_to_reference(reference: Column) -> Column:
        observed_shares = F.transform(
            reference["words"],
            lambda word: F.coalesce(F.try_element_at("word_counts", word), F.lit(0))
            / n_words,
        )
        class_distance = F.when(
            n_chars >= max(1, rules.min_chars_for_classes),
            jensen_shannon_distance(
                _normalise_counts(F.col("class_counts")), reference["class_shares"]
            ),
        )
        word_distance = F.when(
            use_word_distance,
            jensen_shannon_distance(
                let(observed_shares, _append_remainder),
                _append_remainder(reference["word_shares"]),
            ),
        )
        # Characters within a word are correlated, so both thresholds use the word count as sample size.
        class_threshold = _adjusted_threshold(
            rules.max_class_distance, F.lit(_N_CLASSES), n_words
        )
        word_threshold = _adjusted_threshold(
            rules.max_word_distance, F.size(reference["words"]) + 1, n_words
        )
        return let(
            F.array(class_distance, word_distance),
            lambda distances: F.struct(
                F.greatest(
                    distances[0] / class_threshold,
                    distances[1] / word_threshold,
                    F.lit(0.0),
                ).alias("excess"),
                reference["lang"].alias("lang"),
                distances[0].alias("class_distance"),
                distances[1].alias("word_distance"),
            ),
        )

    def build_result(nearest: Column) -> Column:
        within_threshold = F.coalesce(nearest["excess"] <= 1, F.lit(True))
        return F.struct(
            _fails_basic_rules(rules).alias("base_failed"),
            (~_fails_basic_rules(rules) & within_threshold).alias("kept"),
            nearest["lang"].alias("reference_lang"),
            nearest["class_distance"].alias("class_distance"),
            nearest["word_distance"].alias("word_distance"),
        )

    return with_struct_fields(
        profiles,
        let(F.array_min(F.transform(candidates, compare_to_reference)), build_result),
    ).drop(lang_reference_col)


def jensen_shannon_distance(p: Column, q: Column) -> Column:
    """Return the square root of the base-2 Jensen-Shannon divergence of two probability arrays."""

    def kl_term(prob: Column, other_prob: Column) -> Column:
        return F.when(
            prob > 0, prob * F.log2(2 * prob / (prob + other_prob))
        ).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: kl_term(a, b) + kl_term(b, a))
    return F.sqrt(F.greatest(_array_sum(terms) / 2, F.lit(0.0)))


def _with_language_value(
    df: DataFrame, lookup: DataFrame, value: Column, shared_langs: list[str]
) -> DataFrame:
    """Look up ``value`` by ``lang``. It is null for ``shared_langs``, which already apply to all rows."""
    lang_values = lookup.filter(~F.col("lang").isin(shared_langs)).select("lang", value)
    return join_lookup(df, lang_values, ["lang"], "left")


def _adjusted_threshold(
    threshold: float, n_bins: Column, sample_size: Column
) -> Column:
    """Relax ``threshold`` by the divergence expected from sampling noise at this sample size."""
    expected_divergence = (n_bins - 1) / (
        8 * F.log(F.lit(2.0)) * F.greatest(sample_size, F.lit(1))
    )
    return F.sqrt(threshold**2 + expected_divergence)


def _fails_basic_rules(rules: QualityRules) -> Column:
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    return (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _normalise_counts(counts: Column) -> Column:
    return let(
        _array_sum(counts),
        lambda total: F.transform(counts, lambda count: count / total),
    )


def _append_remainder(shares: Column) -> Column:
    return F.array_append(shares, F.greatest(1 - _array_sum(shares), F.lit(0.0)))


def _count_characters(text: Column, char_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def _count_words(words: Column) -> Column:
    def build_entry(word: Column) -> Column:
        return F.struct(word, F.size(words) - F.size(F.array_remove(words, word)))

    return F.map_from_entries(F.transform(F.array_distinct(words), build_entry))


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicate n-grams adjacent, and is skipped for texts that have none.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, index - 1)
            next_ngram = F.get(sorted_ngrams, index + 1)
            return (ngram["window"] == prev_ngram["window"]) | (
                ngram["window"] == next_ngram["window"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_non_overlapping(start: Column, index: Column) -> Column:
            return F.least(F.get(starts, index + 1) - start, F.lit(REPEAT_WINDOW))

        return _array_sum(F.transform(starts, count_non_overlapping))

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed_ngrams = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
        )
        has_repeats = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_repeats,
            let(
                let(F.sort_array(indexed_ngrams), find_duplicate_starts),
                count_covered_words,
            ),
        )

    ngrams = F.transform(
        F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1),
        lambda start: F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)),
    )
    return F.coalesce(
        F.when(F.size(words) > REPEAT_WINDOW, let(ngrams, count_from_ngrams)), F.lit(0)
    )
