"""File operations that the DataFrame API does not provide, for any Hadoop file system."""

import re

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from cobasket.execution.settings import BATCH_BYTES


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader that limits each micro-batch to the configured size."""
    return spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES.get(spark))


def literal(path: str) -> str:
    """Escape glob characters in a path so that Spark's readers treat it literally."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def glob(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return sorted paths under ``base_dir`` matching ``pattern``; empty if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, f"{literal(base_dir)}/{pattern}")
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def require_safe_to_overwrite(
    spark: SparkSession, output_dir: str, prefix: str
) -> None:
    """Raise ``FileExistsError`` if ``output_dir`` contains anything other than previous output.

    Previous output means entries whose names start with ``prefix``, plus Spark's hidden files.
    """
    names = (path.rsplit("/", 1)[1] for path in glob(spark, output_dir, "*"))
    if unexpected_names := [
        name for name in names if not name.startswith((prefix, "_", "."))
    ]:
        raise FileExistsError(
            f"{output_dir} holds {unexpected_names[0]}, which is not from an earlier run"
        )


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write one small UTF-8 file."""
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.create(path)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
