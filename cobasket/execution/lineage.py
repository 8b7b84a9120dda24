"""Materialization of intermediate results in the cluster's shared checkpoint directory."""

import math
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any, Self

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from cobasket.execution.settings import HELD_ROWS, ROWS_PER_TASK, unless_set

# Producing fewer rows than this takes less time than starting another task.
_MIN_ROWS_PER_TASK = 100_000

# Beyond this, extra tasks do not improve load balancing and only produce smaller shuffle blocks.
_MAX_TASKS_PER_CORE = 16

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Paths written by `save_as_table` within the innermost `scratch_tables` block.
_owned_tables: ContextVar[list[str]] = ContextVar("own_tables")


@dataclass(frozen=True)
class MaterializedFrame:
    """A DataFrame backed by durable storage and cheap to reread, with its size statistics."""

    frame: DataFrame
    n_rows: int
    n_bytes: int
    n_partitions: int
    metrics: Mapping[str, Any]
    is_reduced: bool = False

    def reduced_to(self, frame: DataFrame) -> Self:
        """Wrap a filter, projection or aggregate of this frame; the sizes become upper bounds."""
        return replace(self, frame=frame, is_reduced=True)

    def select(self, *columns: Column | str) -> Self:
        """Select the given columns."""
        return self.reduced_to(self.frame.select(*columns))

    def selectExpr(self, *expressions: str) -> Self:
        """Select or rename columns with SQL expressions, like ``DataFrame.selectExpr``."""
        return self.reduced_to(self.frame.selectExpr(*expressions))

    def where(self, condition: Column | str) -> Self:
        """Filter rows by the given condition."""
        return self.reduced_to(self.frame.where(condition))

    def renamed(self, *names: str) -> Self:
        """Rename all columns by position."""
        return replace(self, frame=self.frame.toDF(*names))

    def spread_for(self, output_rows: float) -> DataFrame:
        """Repartition if needed for a step that expands this frame to ``output_rows`` rows."""
        n_tasks = num_tasks_for_output(self.frame.sparkSession, output_rows)
        if n_tasks < 2 * max(self.n_partitions, 1):
            return self.frame
        return self.frame.repartition(n_tasks)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may do without one. It gets a place among the session's own files, which
    Spark removes when the application ends.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if checkpoint_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = f"{SparkFiles.getRootDirectory()}/cobasket"
    if current_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, for output with no explicit location."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def save(frame: DataFrame, **metrics: str) -> MaterializedFrame:
    """Checkpoint ``frame``, computing its size and the given SQL aggregates in the same pass."""
    get_checkpoint_dir(frame.sparkSession)
    return _materialize_with_metrics(frame, metrics, lambda df: df.checkpoint())


def ensure_materialized(table: MaterializedFrame | DataFrame) -> MaterializedFrame:
    """Checkpoint a table unless it is already materialized."""
    return table if isinstance(table, MaterializedFrame) else save(table)


def save_as_table(frame: DataFrame, **metrics: str) -> MaterializedFrame:
    """Materialize ``frame`` as Parquet; use instead of :func:`save` for iterative self-joins.

    A checkpoint inherits Spark's size estimate, which is squared on every iteration until it is
    large enough to stall query planning. A Parquet table reports its actual size.
    """
    spark = frame.sparkSession
    path = new_temp_path(spark, "table")
    _owned_tables.get([]).append(path)

    def write_and_reload(df: DataFrame) -> DataFrame:
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    return _materialize_with_metrics(frame, metrics, write_and_reload)


def save_and_clean_shuffle(frame: DataFrame, **metrics: str) -> MaterializedFrame:
    """Run :func:`save_as_table` and have Spark delete the query's shuffle files immediately.

    Otherwise shuffle files accumulate across queries until garbage collection triggers cleanup.
    """
    with unless_set(frame.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return save_as_table(frame, **metrics)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that :func:`save_as_table` created in this block."""
    table_paths = []
    token = _owned_tables.set(table_paths)
    try:
        yield
    finally:
        _owned_tables.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, table_paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def measure_stored_table(df: DataFrame) -> MaterializedFrame:
    """Compute size statistics for a stored table, or a projection of one, without copying it."""
    size_exprs = (f"{sql} AS {name}" for name, sql in _size_aggregates(df).items())
    return MaterializedFrame(
        df,
        metrics={},
        **_with_partition_id(df).selectExpr(*size_exprs).first().asDict(),
    )


def num_tasks_for_output(spark: SparkSession, output_rows: float) -> int:
    """Return the number of tasks to use for producing ``output_rows`` rows.

    Spark sizes partitions by input bytes, which is a poor estimate of the cost of an explode.
    """
    n_cores = spark.sparkContext.defaultParallelism
    usable_cores = min(n_cores, int(output_rows // _MIN_ROWS_PER_TASK))
    target_tasks = max(
        1, usable_cores, math.ceil(output_rows / ROWS_PER_TASK.get(spark))
    )
    n_shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(target_tasks, max(_MAX_TASKS_PER_CORE * n_cores, n_shuffle_partitions))


def num_tasks_for_memory(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks needed to process ``n_rows`` rows with bounded memory per task."""
    return max(
        num_tasks_for_output(spark, n_rows), math.ceil(n_rows / HELD_ROWS.get(spark))
    )


def _materialize_with_metrics(
    frame: DataFrame,
    metrics: dict[str, str],
    materialize: Callable[[DataFrame], DataFrame],
) -> MaterializedFrame:
    size_exprs = _size_aggregates(frame)
    observation = Observation()
    aggregates = (
        F.expr(f"{sql} AS {name}") for name, sql in (size_exprs | metrics).items()
    )
    stored_df = materialize(
        _with_partition_id(frame).observe(observation, *aggregates).drop("_partition")
    )
    observed_metrics = observation.get
    return MaterializedFrame(
        stored_df,
        metrics={name: observed_metrics[name] for name in metrics},
        **{name: observed_metrics[name] for name in size_exprs},
    )


def _with_partition_id(frame: DataFrame) -> DataFrame:
    return frame.selectExpr("*", "spark_partition_id() AS _partition")


def _size_aggregates(frame: DataFrame) -> dict[str, str]:
    row_bytes = " + ".join(
        _estimated_bytes_sql(f"`{field.name}`", field.dataType)
        for field in frame.schema
    )
    return {
        "n_rows": "count(*)",
        "n_bytes": f"coalesce(sum(8L + {row_bytes}), 0)",
        "n_partitions": "coalesce(max(_partition) + 1, 0)",
    }


def _estimated_bytes_sql(expr: str, dtype: DataType) -> str:
    """Build SQL that estimates the size of ``expr`` in Spark's in-memory row format."""
    if isinstance(dtype, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({expr}), 0)"
    if isinstance(dtype, StructType):
        field_sizes = (
            _estimated_bytes_sql(f"{expr}.`{field.name}`", field.dataType)
            for field in dtype
        )
        return f"16 + {' + '.join(field_sizes)}"
    if isinstance(dtype, ArrayType):
        element_size = _estimated_bytes_sql("element", dtype.elementType)
        if element_size.isdigit():
            return f"24 + {element_size}L * coalesce(array_size({expr}), 0)"
        return f"24 + coalesce(aggregate({expr}, 0L, (total, element) -> total + {element_size}), 0)"
    return "8"
