"""Tests for checkpointing, skew-safe joins and row numbering."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cobasket.execution.joins import distinct_keys, lookup, filter_by_keys
from cobasket.execution.lineage import (
    new_temp_path,
    save,
    save_as_table,
    scratch_tables,
    get_checkpoint_dir,
)
from cobasket.execution.ordering import with_global_row_number, top_n_per_group
from cobasket.execution.settings import HOT_KEY_ROWS, ROWS_PER_TASK
from tests.conftest import NO_BROADCAST_CONF
from tests.helpers import get_physical_plan, collect_rows

NO_COALESCING_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("store", [save, save_as_table])
def test_save_reports_row_count_size_and_metrics(spark, store):
    df = spark.createDataFrame(
        [(1, ["x" * 1000]), (5, None)], "n long, items array<string>"
    )
    saved = store(df, total="sum(n)")
    assert (saved.n_rows, saved.metrics) == (2, {"total": 6})
    assert 1000 < saved.n_bytes < 1200
    assert collect_rows(saved.frame) == collect_rows(df)
    assert store(df.where("n > 9").groupBy("n").count()).n_rows == 0


def test_temp_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_temp_path(spark, "x")
    second_path = new_temp_path(spark, "x")
    assert first_path != second_path
    assert first_path.startswith(get_checkpoint_dir(spark))


def test_scratch_tables_cleans_up_only_tables_created_in_scope(spark):
    outer_df = save_as_table(spark.range(3)).frame
    with scratch_tables(spark):
        inner_files = save_as_table(outer_df).frame.inputFiles()
        assert all(Path.from_uri(uri).exists() for uri in inner_files)
    assert not any(Path.from_uri(uri).exists() for uri in inner_files)
    assert outer_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_repartitions_by_expected_output_rows(spark, configure):
    configure({ROWS_PER_TASK.key: 10})
    saved = save(spark.range(100, numPartitions=1))
    assert saved.spread_for(10).rdd.getNumPartitions() == 1
    assert saved.spread_for(120).rdd.getNumPartitions() == 12


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, configure, how):
    configure(NO_BROADCAST_CONF)
    df = spark.createDataFrame(
        [(1, n % 3) for n in range(40)] + [(2, 0), (3, 0)] + [(None, 0)] * 9,
        "key long, n long",
    )
    lookup_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key int, v string"
    )
    assert collect_rows(lookup(df, lookup_df, "key", how)) == collect_rows(
        df.join(lookup_df, "key", how)
    )


def test_duplicate_hot_key_rows_are_distributed_across_partitions(spark, configure):
    configure(NO_BROADCAST_CONF | NO_COALESCING_CONF | {HOT_KEY_ROWS.key: 100})
    skewed_df = spark.range(6400, numPartitions=64).selectExpr("id div 6400 AS key")
    joined_df = lookup(skewed_df, spark.range(5).toDF("key"), "key")
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 6400 / 3


def test_lookup_respects_broadcast_threshold(spark, configure, capsys):
    df, lookup_df = spark.range(3), spark.range(2)
    assert "BroadcastHashJoin" in get_physical_plan(lookup(df, lookup_df, "id"), capsys)
    configure(NO_BROADCAST_CONF)
    assert "Broadcast" not in get_physical_plan(lookup(df, lookup_df, "id"), capsys)


def test_key_range_filter_is_pushed_down(spark, tmp_path, capsys):
    spark.range(100).write.parquet(f"{tmp_path}/stored")
    stored_df = spark.read.parquet(f"{tmp_path}/stored")
    filtered_df = filter_by_keys(stored_df, distinct_keys(spark.range(40, 50, 5), "id"))
    assert collect_rows(filtered_df) == [(40,), (45,)]
    assert "GreaterThanOrEqual(id,40), LessThanOrEqual(id,45)" in get_physical_plan(
        filtered_df, capsys
    )
    assert filter_by_keys(stored_df, distinct_keys(spark.range(0), "id")).isEmpty()


def test_global_row_number_avoids_single_partition_shuffle(spark, configure, capsys):
    configure(NO_COALESCING_CONF)
    result = with_global_row_number(spark.range(1000), [F.desc("id")])
    assert result.n_partitions > 1
    assert "SinglePartition" not in get_physical_plan(result.frame, capsys)
    assert dict(collect_rows(result.frame)) == {1000 - n: n for n in range(1000)}
    assert with_global_row_number(spark.range(0), ["id"]).frame.isEmpty()


def test_top_n_applies_partial_limit_before_shuffle(spark, capsys):
    top_df = top_n_per_group(
        spark.range(100).selectExpr("id % 2 AS g", "id"), ["g"], ["id"], 2
    )
    assert collect_rows(top_df) == [(0, 0, 1), (0, 2, 2), (1, 1, 1), (1, 3, 2)]
    assert "Partial" in get_physical_plan(top_df, capsys).split("Exchange")[1]
