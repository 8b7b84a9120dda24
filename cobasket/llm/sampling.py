"""Collect a size-limited sample of labelled texts for training a classifier."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def collect_training_sample(
    labelled_docs: DataFrame, max_rows: int, max_bytes: int
) -> tuple[pa.Array, list]:
    """Sample ``doc_id, text, label`` rows and return their untruncated texts and their labels.

    Rows are taken in hash order, so the sample is pseudo-randomly ordered and independent of the
    partitioning. It is limited to ``max_rows`` rows and ``max_bytes`` of text.
    """
    text_bytes = F.octet_length("text")
    ranked = labelled_docs.where(text_bytes <= max_bytes).withColumn(
        "rank", F.xxhash64("text", "doc_id")
    )
    candidates = ranked.orderBy("rank", "label").limit(max_rows)
    cumulative_window = Window.orderBy("rank", "label").rowsBetween(
        Window.unboundedPreceding, 0
    )
    sample = (
        candidates.withColumn("n_bytes", F.sum(text_bytes).over(cumulative_window))
        .where(F.col("n_bytes") <= max_bytes)
        .toArrow()
    )
    return sample["text"].combine_chunks(), sample["label"].to_pylist()
