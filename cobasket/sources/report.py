"""Reader and writer for the text report of candidate and frequent itemsets.

Each section has a heading and one line of comma-separated labels per itemset size, with a blank
line between sizes. A line can be too large for a single task, so it is never built in memory:
labels are globally sorted and written in fragments. A typical report is a single part file; a
larger one is the concatenation of its part files in name order.

Only line feeds and carriage returns in items are escaped, as ``\\n`` and ``\\r``.
"""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobasket.execution.joins import lookup
from cobasket.execution.lineage import MaterializedFrame, ensure_materialized
from cobasket.functions.itemsets import label
from cobasket.sources import files

# The headings of the two sections.
CANDIDATES_HEADING = "Candidates:"
FREQUENT_HEADING = "Frequent Itemsets:"

_PART_BYTES = 128 * 1024 * 1024


def write_report(
    candidates: MaterializedFrame | DataFrame,
    output_dir: str,
    gap: bool = True,
    part_bytes: int = _PART_BYTES,
) -> None:
    """Write the report to ``output_dir/report``, overwriting any previous report.

    ``candidates`` must have ``itemset``, ``size`` and ``is_frequent`` columns. ``gap`` adds a blank
    line between the sections.
    """
    candidates = ensure_materialized(candidates)
    require_replaceable_report(candidates.frame.sparkSession, output_dir)
    sort_cols = ["section", "size", "itemset"]
    section_expr = "explode(if(is_frequent, array(0, 1), array(0))) AS section"
    entries = candidates.frame.selectExpr(section_expr, "size", "itemset")

    pending_headings = {
        0: f"{CANDIDATES_HEADING}\n",
        1: "\n" * (1 + gap) + f"{FREQUENT_HEADING}\n",
    }
    prefix = F.lit(",")
    line_starts = entries.groupBy("section", "size").agg(F.min("itemset")).collect()
    for section, _, itemset in sorted(line_starts):
        is_line_start = (F.col("section") == section) & (
            F.col("itemset") == F.lit(itemset)
        )
        prefix = F.when(is_line_start, pending_headings.pop(section, "\n\n")).otherwise(
            prefix
        )

    label_col = label("itemset")
    for line_break, escaped in (("\n", r"\n"), ("\r", r"\r")):
        label_col = F.replace(label_col, F.lit(line_break), F.lit(escaped))

    # The text writer requires a line separator, so use the label's closing parenthesis.
    (
        entries.repartitionByRange(
            max(1, math.ceil(candidates.n_bytes / part_bytes)), *sort_cols
        )
        .sortWithinPartitions(*sort_cols)
        .select(F.concat(prefix, F.rtrim(label_col, F.lit(")"))))
        .write.mode("overwrite")
        .text(_get_report_path(output_dir), lineSep=")")
    )
    if empty_sections := "".join(pending_headings.values()):
        files.write_text(
            entries.sparkSession,
            f"{_get_report_path(output_dir)}/part-last.txt",
            empty_sections,
        )


def require_replaceable_report(spark: SparkSession, output_dir: str) -> None:
    """Raise ``FileExistsError`` if ``output_dir/report`` contains anything but a previous report."""
    files.require_safe_to_overwrite(spark, _get_report_path(output_dir), "part-")


def read_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the report in ``output_dir`` as one ``value`` per 1-based ``line_no``."""
    part_files = spark.read.text(
        files.literal(_get_report_path(output_dir)), wholetext=True
    ).selectExpr("_metadata.file_name AS part", r"split(value, '\n') AS pieces")
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    line_offsets = part_files.selectExpr("part", "size(pieces) - 1 AS n_breaks").select(
        "part",
        (F.coalesce(F.sum("n_breaks").over(preceding_window), F.lit(0)) + 1).alias(
            "first_line"
        ),
    )
    return (
        lookup(part_files, line_offsets, "part")
        .selectExpr(
            "part",
            "first_line",
            "size(pieces) n",
            "posexplode(pieces) AS (place, piece)",
        )
        .where("piece != '' OR place < n - 1")
        .groupBy(F.expr("first_line + place AS line_no"))
        .agg(F.expr("listagg(piece) WITHIN GROUP (ORDER BY part) AS value"))
    )


def _get_report_path(output_dir: str) -> str:
    return f"{output_dir.rstrip('/')}/report"
