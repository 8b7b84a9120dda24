"""Corpus pipeline that filters, deduplicates, decontaminates and tokenizes raw documents.

Each stage is called as ``stage(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input
tables. Every stage except the last returns the retained documents with their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.execution.lineage import save_and_clean_shuffle
from cobasket.llm.bpe import WordBpe
from cobasket.llm.decontamination import drop_contaminated
from cobasket.llm.jobs import VOCABULARY_FILE
from cobasket.llm.quality_rules import evaluate_quality
from cobasket.llm.simhash import drop_near_duplicates
from cobasket.llm.suffix_dedup import remove_repeated_bytes
from cobasket.sources.retail import table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts."""
    packed = docs.select("text", "lang", F.struct("*").alias("document"))
    return evaluate_quality(packed).where("kept").select("document.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster (lowest ID, nulls last). Texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of every 100-byte substring and update ``n_chars``.

    Documents whose entire text is removed are dropped. Those with nothing removed, such as null or
    empty texts and exact duplicate rows, pass through unchanged.
    """
    packed = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )
    deduplicated = remove_repeated_bytes(packed, min_bytes=100)
    is_modified = F.size("removed") > 0
    kept_text = F.col("kept_text")
    columns = {name: F.col("others")[name] for name in docs.columns}
    columns["text"] = F.when(is_modified, kept_text).otherwise(F.col("text"))
    if "n_chars" in columns:
        n_chars = F.length(kept_text).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(is_modified, n_chars).otherwise(columns["n_chars"])
    remaining = deduplicated.where(~is_modified | (kept_text != ""))
    return remaining.select(*(column.alias(name) for name, column in columns.items()))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing a passage from the ``benchmark`` table; keep null and empty texts."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count, and hashes of the IDs and the decoded text.

    Null and empty texts produce no tokens. ``doc_id`` is the only input column retained.
    """
    tokenizer = WordBpe.load(VOCABULARY_FILE)
    return tokenizer.round_trip(docs.select("doc_id", "text"), keep_ids=True).drop(
        "text"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_strings),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding_and_decoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so
    losing an executor does not recompute earlier stages.
    """
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = save_and_clean_shuffle(stage(spark, docs, sf_dir)).frame
    return docs
