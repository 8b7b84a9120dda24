"""Readers for CSV exports of ``key,item`` records, from files or from a table of raw lines.

All fields are untrimmed strings. The first record of the first file is the header, and any record
equal to it is dropped regardless of position. Fields after the second are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.functions import csv_fields
from cobasket.functions.planning import prevent_filter_pushdown
from cobasket.mining.baskets import Baskets
from cobasket.sources import files

# LF is the only line separator. A CR directly before it is stripped; any other CR is kept as data.
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

LINE_KINDS = ("blank", "broken", "header", "short", "pair")


def read_baskets(spark: SparkSession, path: str, has_header: bool = True) -> Baskets:
    """Read baskets from a CSV file or directory, using the first field as the basket ID."""
    header = read_header_from_files(spark, path) if has_header else None
    return Baskets(pairs(_read_all_lines(spark, path), header))


def read_export_stream(
    spark: SparkSession, input_dir: str, header: Sequence[str]
) -> DataFrame:
    """Stream pairs from ``input_dir``. A stream has no first file, so ``header`` is required."""
    return pairs(
        to_lines_df(
            files.create_stream_reader(spark).options(**TEXT_OPTIONS).text(input_dir)
        ),
        header,
    )


def parse_baskets(lines: DataFrame) -> Baskets:
    """Parse baskets from a DataFrame with ``file_name``, ``line_no`` and ``raw_line`` columns."""
    return Baskets(pairs(lines, read_header_from_lines(lines)))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_name`` of each non-empty data file at or under ``path``."""
    files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    return files_df.select(F.col("path").alias("file_name"))


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the lines of the given files without glob expansion."""
    return to_lines_df(
        spark.read.options(**TEXT_OPTIONS).text(list(map(files.literal, paths)))
    )


def to_lines_df(text_df: DataFrame) -> DataFrame:
    """Project a batch or streaming text scan to ``file_name``, ``block_start`` and ``raw_line``."""
    line = F.expr(r"if(endswith(value, '\r'), left(value, length(value) - 1), value)")
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        prevent_filter_pushdown(line).alias("raw_line"),
    )


def read_header_from_files(spark: SparkSession, path: str) -> list[str] | None:
    """Return the fields of the first record in file name order. Usually reads only one line."""
    first_file = list_files(spark, path).orderBy(F.split("file_name", "/")).first()
    if first_file is None:
        return None
    first_record = (
        read_lines(spark, first_file)
        .where(_is_record())
        .where("block_start = 0")
        .first()
    )
    if first_record is None:
        path_segments = F.expr("split(url_decode(replace(file_name, '+', '%2B')), '/')")
        indexed_lines = _read_all_lines(spark, path).withColumn(
            "place", F.monotonically_increasing_id()
        )
        first_record = (
            indexed_lines.where(_is_record())
            .orderBy(path_segments, "block_start", "place")
            .first()
        )
    return first_record and csv_fields.parse_fields(first_record.raw_line)


def read_header_from_lines(lines: DataFrame) -> list[str] | None:
    """Return the fields of the first record in a DataFrame of raw lines."""
    first_record = lines.where(_is_record()).orderBy("file_name", "line_no").first()
    return first_record and csv_fields.parse_fields(first_record.raw_line)


def classify_lines(lines: DataFrame, header: Sequence[str] | None) -> DataFrame:
    """Add a ``kind`` column with the first entry of ``LINE_KINDS`` that matches each line.

    Also adds ``basket_id`` and ``item``, which are only meaningful when the kind is "pair".
    """
    line = F.col("raw_line")
    kind = (
        F.when(line.isNull() | (line == ""), "blank")
        .when(~csv_fields.has_valid_quoting(line), "broken")
        .when(csv_fields.has_values(line, header) if header else F.lit(False), "header")
        .when(~csv_fields.has_min_fields(line, 2), "short")
        .otherwise("pair")
    )
    basket_id = csv_fields.field(line, 0)
    item = csv_fields.field(line, 1)
    return lines.withColumns({"kind": kind, "basket_id": basket_id, "item": item})


def pairs(lines: DataFrame, header: Sequence[str] | None) -> DataFrame:
    """Return the ``basket_id`` and ``item`` of every record, including duplicates."""
    return (
        classify_lines(lines, header).where("kind = 'pair'").select("basket_id", "item")
    )


def audit_lines(lines: DataFrame, header: Sequence[str] | None) -> DataFrame:
    """Count each file's lines by kind, plus its pairs with extra or empty fields."""
    is_pair = F.col("kind") == "pair"
    return (
        classify_lines(lines, header)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_lines"),
            *(
                F.count_if(F.col("kind") == kind).alias(f"n_{kind}")
                for kind in LINE_KINDS
            ),
            F.count_if(is_pair & csv_fields.has_min_fields(F.col("raw_line"), 3)).alias(
                "n_wide"
            ),
            F.count_if(is_pair & F.expr("'' IN (basket_id, item)")).alias("n_empty"),
        )
        .withColumnRenamed("n_pair", "n_pairs")
    )


def _read_all_lines(spark: SparkSession, path: str) -> DataFrame:
    return to_lines_df(spark.read.options(**TEXT_OPTIONS).text(path))


def _is_record() -> Column:
    line = F.col("raw_line")
    return csv_fields.has_valid_quoting(line) & csv_fields.has_min_fields(line, 2)
