"""Parquet output for mining results that are too large to read as text."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from cobasket.sources import files


def publish_itemsets(
    itemsets: DataFrame,
    output_dir: str,
    split_by: str = "size",
    empty_parts: Iterable[int] = (),
) -> DataFrame:
    """Write ``output_dir/itemsets`` partitioned by ``split_by``, and read it back.

    Previous output is fully overwritten, regardless of the session's partition overwrite mode.
    ``empty_parts`` lists partition values with no rows; each gets a readable, empty partition.
    """
    table_path = f"{output_dir.rstrip('/')}/itemsets"
    files.require_safe_to_overwrite(itemsets.sparkSession, table_path, f"{split_by}=")
    (
        itemsets.hint("rebalance", split_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(split_by)
        .parquet(table_path)
    )
    for value in empty_parts:
        itemsets.drop(split_by).limit(0).write.parquet(
            f"{table_path}/{split_by}={value}"
        )
    reader = itemsets.sparkSession.read.schema(itemsets.schema)
    return reader.parquet(files.literal(table_path)).select(*itemsets.columns)
