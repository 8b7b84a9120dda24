"""Test text metrics and distances against plain Python, and quality rules on corrupted text."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from cobasket.llm import jobs
from cobasket.llm.quality_rules import (
    LanguageProfile,
    QualityRules,
    evaluate_quality,
    build_language_profiles,
)
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    sort_rows,
    get_physical_plan,
    collect_rows,
)
from tests.llm.corpora import (
    assert_keeps_other_columns,
    documents,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
    words,
)

MEASURES = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def measures(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [*zip(tokens, tokens[1:], tokens[2:])]
    counts = Counter(trigrams)
    repeat_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(tokens) < 50 or 2 * len(repeat_positions) > len(tokens)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        n_dup_lines,
        len(repeat_positions),
        failed,
    )


def jensen_shannon_distance(counts: list[int], reference_probs: list[float]) -> float:
    def entropy(distribution: list[float]) -> float:
        return -sum(p * math.log2(p) for p in distribution if p)

    observed_probs = [count / sum(counts) for count in counts]
    mixture = [(p + q) / 2 for p, q in zip(observed_probs, reference_probs)]
    return math.sqrt(
        entropy(mixture) - (entropy(observed_probs) + entropy(reference_probs)) / 2
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(0)
    texts = [generate_text(rng, n) for n in (49, 50, 200, 100_000)]
    texts += ["".join(rng.choices("ab#|  \n\n\r\x85", k=n)) for n in range(0, 400, 7)]
    texts += ["a a a", "a a a a", "a b c\na b c\n \n \na b c "]
    rows = with_edge_case_rows(enumerate(texts))
    result = evaluate_quality(documents(spark, rows).withColumn("lang", F.lit("aa")))
    expected = [(doc_id, *measures(text)) for doc_id, text in rows]
    assert collect_rows(result, "doc_id", *MEASURES) == sort_rows(expected)


def test_distances_match_jensen_shannon_definition(spark):
    class_probs = [0.2, 0.7, 0.0, 0.05, 0.05, 0.0]
    word_probs = [0.2, 0.1, 0.7]
    profile = LanguageProfile("xx", class_probs, ["the", "of"], word_probs)
    docs = documents(spark, [(1, "The cat, the ö42 | the #", "xx")], "lang string")
    result = evaluate_quality(docs, QualityRules(min_words=1), [profile])
    expected = (
        jensen_shannon_distance([7, 14, 1, 1, 1, 1], class_probs),
        jensen_shannon_distance([2, 0, 5], word_probs),
    )
    assert_rows(result.select("class_distance", "word_distance"), [expected])


def test_keeps_only_prose_when_a_third_of_rows_are_duplicate_junk(spark):
    rng = random.Random(1)
    good_rows = [
        (generate_text(rng, rng.randint(60, 400), lang), lang)
        for lang in ["aa", "cc"] * 40
    ]
    good_rows += [
        (generate_text(rng, 900), "cc"),
        (generate_text(rng, 900), None),
        (generate_text(rng, 300, "bb"), "rare"),
    ]
    sample = words(generate_text(rng, 900))
    # Synthetic low-quality texts.
    junk = [" | ".join(sample), "### ".join(sample), " ".join(sample).upper()]
    junk += [
        " ".join(word for word in sample if len(word) > 4),
        " ".join(map(str, range(900))),
    ]
    bad_rows = [(text, lang) for text in junk for lang in ("aa", None)] + [
        (junk[0], "aa")
    ] * 50
    rows = [(n, *row) for n, row in enumerate(good_rows + bad_rows)]
    docs = documents(spark, rows, "lang string")
    profiles = build_language_profiles(docs)
    assert [profile.lang for profile in profiles] == ["aa", "cc"]
    filtered_df = evaluate_quality(docs, profiles=profiles).where("kept")
    assert collect_rows(filtered_df, "doc_id") == sort_rows(zip(range(len(good_rows))))


def test_empty_input_and_conflicting_columns(spark):
    assert evaluate_quality(documents(spark, [], "lang string")).collect() == []
    docs = documents(
        spark, [(1, generate_text(random.Random(0), 3000), "aa")], "lang string"
    )
    assert_keeps_other_columns(
        evaluate_quality(with_conflicting_columns(docs)), ["kept", "n_words"]
    )


def test_job_matches_sql_without_python_udfs_or_shuffle(spark, data_root, capsys):
    folder = f"{data_root}/sf0.01"
    result = jobs.quality_verdicts(spark, folder)
    plan = get_physical_plan(result, capsys)
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
    assert_matches_sql(
        result.select("doc_id", *MEASURES), folder, jobs.TEXT_MEASURES_SQL
    )
    labelled = result.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    predictions = collect_rows(labelled.where("n_words >= 50"), "kept", "quality")
    assert sum(kept == quality for kept, quality in predictions) >= 0.99 * len(
        predictions
    )
