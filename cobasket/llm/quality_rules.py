"""Quality filtering by Jensen-Shannon distance between a document and its language profile.

Each language's *profile* is computed from the corpus and holds two distributions: one over
character classes and one over its most common words. A document's histograms are compared with
these. Short texts are noisy, so they get looser thresholds, and the shortest are rejected without
being compared.

Rows are processed only with built-in DataFrame functions, and evaluating them needs no shuffle.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobasket.execution.lineage import save
from cobasket.execution.ordering import top_n_per_group
from cobasket.functions.planning import prevent_filter_pushdown, let
from cobasket.llm.documents import (
    WHITESPACE_CHARS,
    text_or_empty,
    with_struct_fields,
    extract_words,
)

# The characters that `n_symbols` counts.
_SYMBOLS = "#*$%&|<>"

# Lowercase letters and digits form one character class; whitespace and "other" are two more.
# The rare classes are uppercase letters, prose punctuation, and table or markup delimiters.
_PLAIN_CLASS = r"\p{Ll}\p{Lo}\p{M}\p{N}"
_RARE_CLASSES = (r"\p{Lu}", r".,;:?'\x22()\-", r"|<>\[\]{}\\")
_N_CLASSES = len(_RARE_CLASSES) + 3

# In a profile, a duplicate group with over 0.1% of all rows shares the weight of a single text.
_LARGE_GROUP, _FULL_WEIGHT = 1000, 1000

# A language needs at least 1/10,000 of all words to be profiled, which bounds the profile count.
_SMALL_LANGUAGE_THRESHOLD = 10_000

_PROFILE_TYPE = (
    "struct<lang: string, class_shares: array<double>, words: array<string>, "
    "word_shares: array<double>>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    A histogram passes if its squared distance is at most ``max_distance^2 + slack / n_words``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.15
    class_slack: float = 0.5
    max_word_distance: float = 0.25
    word_slack: float = 5.0
    n_common_words: int = 20
    min_profile_words: int = 2000


@dataclass(frozen=True)
class LanguageProfile:
    """A language's reference distributions. The last ``word_shares`` entry covers all other words."""

    lang: str
    class_shares: list[float]
    words: list[str]
    word_shares: list[float]


def build_language_profiles(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> list[LanguageProfile]:
    """Build a profile for each ``lang`` that has enough words across all of its documents.

    Character class shares are medians over documents, which makes them robust to outliers. A large
    duplicate group is downweighted to about one text, so it cannot dominate the profile.
    """
    texts = _with_weight(docs.select("lang", "text").dropna())
    words = extract_words(F.col("text"))
    language_stats = _median_class_shares(
        texts.withColumn(
            "counts", prevent_filter_pushdown(let(words, _count_char_classes))
        )
    )
    top_languages = (
        language_stats.orderBy(F.desc("n_words"), "lang")
        .limit(_SMALL_LANGUAGE_THRESHOLD)
        .collect()
    )
    total_words = sum(row.n_words for row in top_languages)
    min_weighted_words = max(
        rules.min_profile_words * _FULL_WEIGHT, total_words / _SMALL_LANGUAGE_THRESHOLD
    )
    languages = sorted(
        row for row in top_languages if row.n_words >= min_weighted_words
    )

    vocabulary = (
        texts.where(F.col("lang").isin([row.lang for row in languages]))
        .select("lang", "weight", F.explode(words).alias("word"))
        .groupBy("lang", "word")
        .agg(F.sum("weight").alias("n"))
    )
    # Referencing the count prevents predicate pushdown, so the regex runs only on distinct words.
    alphabetic_words = vocabulary.where(
        F.when(F.col("word").rlike(r"\A[\p{L}\p{M}]+\z"), F.col("n")) > 0
    )
    top_words = top_n_per_group(
        alphabetic_words, ["lang"], [F.desc("n"), "word"], rules.n_common_words
    )
    common_words = defaultdict(dict)
    for row in sorted(top_words.collect()):
        common_words[row.lang][row.word] = row.n

    def build_profile(lang: str, medians: list[float], n_words: int) -> LanguageProfile:
        counts = [
            *common_words[lang].values(),
            n_words - sum(common_words[lang].values()),
        ]
        class_shares = [median / sum(medians) for median in medians]
        return LanguageProfile(
            lang, class_shares, [*common_words[lang]], [n / n_words for n in counts]
        )

    return [build_profile(*row) for row in languages]


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    profiles: Sequence[LanguageProfile] | None = None,
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag. By default, ``profiles`` are built from ``docs``.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points and ``#*$%&|<>``;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words in trigrams that occur more than once in the text;
    - ``base_failed``: the text has too few words (e.g. it is null or empty) or is too repetitive;
    - ``class_distance``, ``word_distance``: distances (0 to 1) to the ``profile_lang`` profile.

    Each document is compared with the profile for its ``lang``. If ``lang`` is null or that profile
    does not match, the best-fitting one is used, so a wrong label alone never causes a rejection.
    Documents that fail the base checks, or whose language has no profile, get null distances and
    are evaluated on ``base_failed`` alone. All rows are preserved regardless of id, as are all
    columns that do not share a name with an output.
    """
    if profiles is None:
        profiles = build_language_profiles(docs, rules)

    def apply_rules(words: Column, counts: Column) -> Column:
        n_words = counts["n_words"]
        is_repetitive = (
            100 * counts["n_repeat_words"] > rules.max_repeat_percent * n_words
        )
        failed = (n_words < rules.min_words) | is_repetitive

        def build_results(fit: Column) -> Column:
            matches_profile = F.coalesce(fit["excess"] <= 1, F.lit(True))
            results = counts.withField("base_failed", failed).withField(
                "kept", ~failed & matches_profile
            )
            for name in ("profile_lang", "class_distance", "word_distance"):
                results = results.withField(name, fit[name])
            return results

        return let(
            F.when(~failed & (n_words > 0), _best_profile_fit(words, profiles, rules)),
            build_results,
        )

    results = let(
        extract_words(text_or_empty()),
        lambda w: let(_base_counts(w), lambda c: apply_rules(w, c)),
    )
    return with_struct_fields(docs, results)


def jensen_shannon_distance(counts: Column, shares: Column) -> Column:
    """Return the distance, from 0 to 1, between a non-empty histogram and a distribution."""

    def divergence(p: Column, q: Column) -> Column:
        p_term, q_term = (
            F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0) for x in (p, q)
        )
        return (p_term + q_term) / 2

    def array_sum(terms: Column) -> Column:
        return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)

    observed_shares = let(
        counts,
        lambda c: let(array_sum(c), lambda n: F.transform(c, lambda count: count / n)),
    )
    return F.sqrt(
        F.greatest(
            array_sum(F.zip_with(observed_shares, shares, divergence)), F.lit(0.0)
        )
    )


def _with_weight(texts: DataFrame) -> DataFrame:
    """Add a ``weight`` column. At most :data:`_LARGE_GROUP` large duplicate groups are broadcast."""
    hashed = texts.withColumn("text_hash", F.xxhash64("text"))
    groups = save(
        hashed.groupBy("text_hash").count(), n_texts="coalesce(sum(count), 0)"
    )
    large_groups = groups.frame.where(
        F.col("count") > max(groups.metrics["n_texts"] / _LARGE_GROUP, 1)
    )
    weight = F.ceil(_FULL_WEIGHT / F.coalesce("count", F.lit(1)))
    return hashed.join(F.broadcast(large_groups), "text_hash", "left").withColumn(
        "weight", weight
    )


def _median_class_shares(texts: DataFrame) -> DataFrame:
    """Compute median class shares per language. Rounding bounds the aggregation buffer size."""
    counts = [F.col("counts")[index] for index in range(_N_CLASSES)]
    per_mille = (F.ceil(1000 * count / sum(counts)) for count in counts)
    medians = F.array(
        *(F.percentile(share, 0.5, F.col("weight")) for share in per_mille)
    )
    n_words = F.sum(counts[0] * F.col("weight")).alias("n_words")
    return texts.where(counts[0] > 0).groupBy("lang").agg(medians, n_words)


def _base_counts(words: Column) -> Column:
    lines = F.filter(
        F.split(text_or_empty(), "\n"),
        lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]"),
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": _count_characters(text_or_empty(), _SYMBOLS),
        "n_dup_lines": let(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": F.when(
            F.size(words) > 3, _count_repeated_words(words)
        ).otherwise(0),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams. Candidates are found by hash, then compared exactly."""

    def trigram_at(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    def find_candidates(mask: Column) -> Column:
        """Find positions with duplicate hashes, packing them into the low bits to sort plain longs."""
        hashes = F.transform(
            F.sequence(F.lit(0), F.size(words) - 3),
            lambda pos: F.xxhash64(*trigram_at(pos)).bitwiseOR(mask) - pos,
        )
        duplicates = _find_duplicates(
            hashes, lambda a, b: a.bitwiseOR(mask) == b.bitwiseOR(mask)
        )
        return F.transform(
            duplicates, lambda packed: (packed.bitwiseOR(mask) - packed).cast("int")
        )

    position_mask = F.pow(2, F.ceil(F.log2(F.size(words)))).cast("long") - 1
    candidates = F.transform(
        let(position_mask, find_candidates),
        lambda pos: F.struct(
            F.concat_ws(" ", *trigram_at(pos)).alias("run"), pos.alias("place")
        ),
    )
    repeats = _find_duplicates(candidates, lambda a, b: a["run"] == b["run"])
    covered_positions = F.transform(
        repeats["place"], lambda pos: F.array(pos, pos + 1, pos + 2)
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _find_duplicates(
    values: Column, are_equal: Callable[[Column, Column], Column]
) -> Column:
    """Sort ``values`` and return those that match an adjacent value according to ``are_equal``."""

    def find_adjacent_matches(ordered: Column) -> Column:
        indices = F.sequence(F.lit(1), F.greatest(F.size(ordered) - 1, F.lit(1)))
        match_indices = F.filter(
            indices, lambda i: are_equal(F.get(ordered, i - 1), F.get(ordered, i))
        )
        duplicate_indices = F.array_distinct(
            F.flatten(F.transform(match_indices, lambda i: F.array(i - 1, i)))
        )
        return F.transform(duplicate_indices, lambda i: ordered[i])

    return let(F.sort_array(values), find_adjacent_matches)


def _count_characters(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, f"[{characters}]+", ""))


def _count_char_classes(words: Column) -> Column:
    """Count the characters in each class. Whitespace comes first and is counted once per word."""

    def build_counts(chars: Column, non_plain: Column) -> Column:
        def prepend_other_counts(rare_counts: Column) -> Column:
            n_plain = F.length(chars) - F.length(non_plain)
            n_other = F.length(non_plain) - sum(
                rare_counts[index] for index in range(len(_RARE_CLASSES))
            )
            return F.concat(F.array(F.size(words), n_plain, n_other), rare_counts)

        return let(
            F.array(
                *(
                    _count_characters(non_plain, char_class)
                    for char_class in _RARE_CLASSES
                )
            ),
            prepend_other_counts,
        )

    def strip_and_count(chars: Column) -> Column:
        """Strip the plain class first, starting with the cheap a-z range, to shorten later scans."""
        non_plain = F.regexp_replace(
            F.regexp_replace(chars, "[a-z]+", ""), f"[{_PLAIN_CLASS}]+", ""
        )
        return let(non_plain, lambda remaining: build_counts(chars, remaining))

    return let(F.array_join(words, ""), strip_and_count)


def _word_counts(words: Column, vocabulary: Sequence[str]) -> Column:
    """Return a map from word hash to count for the ``vocabulary`` words that occur in the text."""

    def run_length_encode(ordered: Column) -> Column:
        def to_map(ends: Column) -> Column:
            lengths = F.transform(
                ends, lambda end, i: end - F.zeroifnull(F.get(ends, i - 1))
            )
            return F.map_from_arrays(
                F.transform(ends, lambda end: ordered[end - 1]), lengths
            )

        def is_run_end(pos: Column) -> Column:
            return (pos > 0) & ~F.get(ordered, pos - 1).eqNullSafe(F.get(ordered, pos))

        return let(F.filter(F.sequence(F.lit(0), F.size(ordered)), is_run_end), to_map)

    matched_words = F.filter(words, lambda word: word.isin(*vocabulary))
    return let(
        F.sort_array(F.transform(matched_words, lambda word: F.xxhash64(word))),
        run_length_encode,
    )


def _best_profile_fit(
    words: Column, profiles: Sequence[LanguageProfile], rules: QualityRules
) -> Column:
    """Return distances to the selected profile. ``excess`` is above 1 if either exceeds its limit."""
    n_words, lang = F.size(words), F.col("lang")
    profile_array = F.from_json(
        F.lit(json.dumps([*map(asdict, profiles)])), f"array<{_PROFILE_TYPE}>"
    )
    vocabulary = sorted({word for profile in profiles for word in profile.words})

    def compute_fit(histograms: Column, profile: Column) -> Column:
        def get_count(word: Column) -> Column:
            return F.coalesce(
                F.try_element_at(histograms["words"], F.xxhash64(word)), F.lit(0)
            )

        def append_other_count(counts: Column) -> Column:
            return F.array_append(
                counts, F.aggregate(counts, n_words, lambda acc, n: acc - n)
            )

        def score_distances(distances: Column) -> Column:
            excess = F.greatest(
                distances[0] ** 2
                / (rules.max_class_distance**2 + rules.class_slack / n_words),
                distances[1] ** 2
                / (rules.max_word_distance**2 + rules.word_slack / n_words),
            )
            return F.struct(
                excess.alias("excess"),
                profile["lang"].alias("profile_lang"),
                distances[0].alias("class_distance"),
                distances[1].alias("word_distance"),
            )

        word_counts = let(F.transform(profile["words"], get_count), append_other_count)
        class_distance = jensen_shannon_distance(
            histograms["classes"], profile["class_shares"]
        )
        word_distance = jensen_shannon_distance(word_counts, profile["word_shares"])
        return let(F.array(class_distance, word_distance), score_distances)

    def select_fit(histograms: Column) -> Column:
        def find_best_fit(candidates: Column) -> Column:
            return F.array_min(
                F.transform(
                    candidates, lambda profile: compute_fit(histograms, profile)
                )
            )

        label_fit = find_best_fit(
            F.filter(profile_array, lambda profile: profile["lang"] == lang)
        )
        return let(
            label_fit,
            lambda fit: F.when(
                lang.isNull() | (fit["excess"] > 1), find_best_fit(profile_array)
            ).otherwise(fit),
        )

    class_counts = _count_char_classes(words)
    common_word_counts = _word_counts(words, vocabulary)
    return let(
        F.struct(class_counts.alias("classes"), common_word_counts.alias("words")),
        select_fit,
    )
