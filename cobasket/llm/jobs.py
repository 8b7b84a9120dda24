"""Predefined jobs over a directory with the ``documents``, ``labels`` and ``benchmark`` tables.

Each job is called as ``job(spark, data_dir)`` and returns one row per document. When an operator
produces text or tokens, the job reports counts and digests so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.functions.planning import prevent_filter_pushdown
from cobasket.llm.bpe import WordBpe
from cobasket.llm.decontamination import flag_contaminated
from cobasket.llm.documents import text_or_empty, extract_words
from cobasket.llm.language_id import LanguageIdentifier
from cobasket.llm.language_model import score_documents
from cobasket.llm.quality_classifier import QualityClassifier
from cobasket.llm.quality_rules import evaluate_quality
from cobasket.llm.repeats import total_span_length
from cobasket.llm.sharding import assign_shards
from cobasket.llm.simhash import near_duplicate_groups
from cobasket.llm.substring_dedup import remove_repeated_passages
from cobasket.llm.suffix_dedup import remove_repeated_bytes
from cobasket.sources.retail import table

VOCABULARY_FILE = "word_bpe_49k.json"
N_SHARDS = 16

# Minimum score for a document to be classified as high quality.
QUALITY_SCORE_THRESHOLD = 0.3

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on 90% of the corpus."""
    scores = score_documents(table(spark, data_dir, "documents"), ~_in_fold(0, of=10))
    return scores.selectExpr(
        "doc_id",
        "NOT is_training AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_score AS base_score",
        "score",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the corpus."""
    docs = table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predicted = LanguageIdentifier.fit(docs.where(~held_out)).predict(docs)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, distances from its language, and filter decision."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return evaluate_quality(docs).drop("text", "lang")


TEXT_MEASURES_SQL = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL} AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), trios AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS trio
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM trios QUALIFY count(trio) OVER (PARTITION BY doc_id, trio) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM repeated, range(3) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - list_unique(lines) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an exact or approximate match of a benchmark passage."""
    docs = table(spark, data_dir, "documents")
    benchmark = table(spark, data_dir, "benchmark")
    flagged = flag_contaminated(docs, benchmark)
    return flagged.select("doc_id", "contaminated", "n_items", "min_edits")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on 80% of the labels."""
    docs = table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = QualityClassifier.fit(
        docs, table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (
        (F.col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted")
    )
    return model.predict(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for deduplicating 100-byte substrings.

    Only the first occurrence of each repeated substring is kept.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_bytes(docs).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        total_span_length(F.col("removed")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for deduplicating word 13-grams.

    Each 13-gram is kept only in the first document that contains it.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = remove_repeated_passages(docs).select(
        "doc_id",
        total_span_length(F.col("removed")).alias("n_removed"),
        prevent_filter_pushdown(extract_words(F.col("kept_text"))).alias("kept"),
    )
    return deduplicated.selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(array_join(kept, ' '), 256) AS kept_sha256",
    )


REPEATED_PASSAGES_REMOVED_SQL = f"""
WITH placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM documents)
), runs AS (
    SELECT *, CASE WHEN count(*) OVER w = 13 THEN string_agg(word, ' ') OVER w END AS run
    FROM placed
    WINDOW w AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, run IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeats FROM runs
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS goes
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = WordBpe.load(VOCABULARY_FILE, tokenizer_dir)
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return vocabulary.round_trip(docs).drop("text")


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 16 shards of roughly equal byte size.

    The ``law`` column names the balancing criterion. Balancing by bytes moves rows between all
    shards when a shard is added, so ``grown_shard`` is left null.
    """
    return assign_shards(table(spark, data_dir, "documents"), N_SHARDS).select(
        "doc_id",
        "size",
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``of`` is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
