"""Tests that jobs avoid unnecessary shuffles, storage and memory use. All data is synthetic."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path
from tempfile import TemporaryDirectory

import pytest

from cobasket import Baskets, MinSupport, frequent_itemsets, frequent_pairs
from cobasket.execution import settings
from cobasket.mining import in_task, packing, search
from cobasket.mining.frequent import encode_frequent
from cobasket.operators import requests
from cobasket.plans.exports import ingest_exports
from cobasket.streaming.receipts import ReceiptAssembler
from tests.conftest import NO_BROADCAST_CONF
from tests.helpers import make_baskets, frequent, make_random_pairs, collect_supports


@contextmanager
def tasks_of(spark) -> Iterator[list[dict]]:
    """Yield a list that is populated on exit with the block's task metrics from an event log."""
    context = spark._jsc.sc()
    jvm = spark._jvm
    task_metrics = []
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield task_metrics
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "log").read_bytes().splitlines())
        task_metrics += (
            event["Task Metrics"] for event in events if "Task Metrics" in event
        )


def sum_shuffle_writes(task_metrics: list[dict], unit: str) -> int:
    return sum(
        task["Shuffle Write Metrics"][f"Shuffle {unit} Written"]
        for task in task_metrics
    )


def make_wide_baskets(spark) -> Baskets:
    """Create 2,000 baskets of 60 rows each, hash-distributed over 20,000 items."""
    df = spark.range(120_000).selectExpr(
        "id div 60 AS key", "pmod(hash(id), 20000) AS item"
    )
    return Baskets.of(df, "key", "item")


@pytest.fixture
def searched(spark, monkeypatch):
    """Return an accumulator that counts the search branches passed to tasks."""
    n_branches = spark.sparkContext.accumulator(0)
    original_finish = in_task.finish

    def count_and_finish(batches, **kwargs):
        batches = list(batches)
        n_branches.add(sum(map(len, batches)))
        yield from original_finish(batches, **kwargs)

    monkeypatch.setattr(in_task, "finish", count_and_finish)
    return n_branches


@pytest.mark.parametrize("mine", [frequent_itemsets, frequent_pairs])
def test_search_is_not_recomputed_when_items_exceed_the_broadcast_limit(
    spark, configure, searched, mine
):
    baskets = make_baskets(spark, make_random_pairs(seed=1))
    expected = sorted(mine(baskets, MinSupport(3)).collect())
    baseline_count = searched.value
    configure(NO_BROADCAST_CONF)
    assert sorted(mine(baskets, MinSupport(3)).collect()) == expected
    assert searched.value - baseline_count == baseline_count > 0


def test_search_shuffle_bytes_per_pair_are_bounded(spark, configure):
    configure({settings.ROWS_PER_TASK.key: 100_000, "spark.sql.shuffle.partitions": 32})
    encoded = encode_frequent(make_wide_baskets(spark), MinSupport(4))
    with tasks_of(spark) as task_metrics:
        search.search(encoded, min_size=2).collect()
    assert (
        0
        < sum_shuffle_writes(task_metrics, "Bytes")
        < 2.5 * encoded.short.metrics["n_pairs"]
    )


def test_packed_branches_match_brute_force(spark, configure, long_baskets, monkeypatch):
    configure(
        {
            settings.ROWS_PER_TASK.key: 60,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 5,
        }
    )
    monkeypatch.setattr(search, "_CODES_PER_SHARE", 20)
    monkeypatch.setattr(packing, "_GATHERED_BYTES", 600)
    monkeypatch.setattr(packing, "_ROWS_PER_BATCH", 3)
    pairs = make_random_pairs(seed=1, n_long=4)
    itemsets_df = frequent_itemsets(make_baskets(spark, pairs), MinSupport(3))
    assert collect_supports(itemsets_df) == frequent(pairs, 3)


def test_search_is_not_recomputed_for_requests_with_long_baskets(
    spark, configure, long_baskets, searched
):
    configure({settings.PREFIX_CODES.key: 1_000_000})
    pairs = [(str(key), f"{key // 2}{suffix}") for key in range(12) for suffix in "ab"]
    pairs += [("guest", item) for _, item in pairs]
    baskets = Baskets(spark.createDataFrame(pairs, ["basket_id", "item"]))
    schema = "request_id long, case_no string, min_support string, row_filter string"
    requests_df = spark.createDataFrame([(1, "1", "3", None)], schema)
    configure(NO_BROADCAST_CONF)
    assert requests.run_requests(requests_df, baskets).summary.collect() == [
        (1, "done", 13, 18, 2)
    ]
    # Six distinct short baskets each generate one candidate pair, and are then searched together
    # with the six branches of the long "guest" basket.
    assert searched.value == 6 + (6 + 6)


def test_prefix_sizes_are_not_computed_for_rare_items(spark, configure):
    configure({settings.PREFIX_CODES.key: 10_000})
    encoded = encode_frequent(
        make_wide_baskets(spark).with_more_rows_than(50), MinSupport(3)
    )
    with tasks_of(spark) as task_metrics:
        search.search(encoded, min_size=2)
    assert sum_shuffle_writes(task_metrics, "Records") <= encoded.short.n_rows


def test_items_infrequent_in_their_group_are_shuffled_only_for_counting(
    spark, configure
):
    configure(
        {settings.BROADCAST_BYTES.key: 3000, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    n_rows = 100_000
    item_expr = "if(id % 250 < 2, id % 250, id) AS item"
    df = spark.range(n_rows).selectExpr(
        "id div 1000 AS card", "id div 250 AS key", item_expr
    )
    baskets = Baskets.of(df, "key", "item", by=["card"])
    with tasks_of(spark) as task_metrics:
        actual = frequent_itemsets(baskets, MinSupport.one_in(4, at_least=3)).collect()
    expected_itemsets = [["0"], ["0", "1"], ["1"]]
    assert sorted(actual) == [
        (card, s, len(s), 4) for card in range(100) for s in expected_itemsets
    ]
    assert sum_shuffle_writes(task_metrics, "Records") < 1.2 * n_rows


def test_peak_task_memory_does_not_grow_with_export_size(spark, configure, tmp_path):
    configure({settings.HELD_ROWS.key: 20_000, "spark.sql.files.minPartitionNum": 1})
    peak_memory = []
    for n_lines in (40_000, 400_000):
        export_path = tmp_path / f"{n_lines}.csv"
        export_path.write_text(
            "key,item\n" + "".join(f"{n},a\n" for n in range(1, n_lines)) + "7,a\n"
        )
        with tasks_of(spark) as task_metrics:
            counts_df = ingest_exports(spark, str(export_path), f"{tmp_path}/{n_lines}")
            row_count_histogram = dict(counts_df.groupBy("n_rows").count().collect())
        assert row_count_histogram == {1: n_lines - 2, 2: 1}
        peak_memory.append(max(task["Peak Execution Memory"] for task in task_metrics))
    assert peak_memory[1] <= 1.02 * peak_memory[0]


def test_scans_are_shuffled_once_per_batch(spark, configure, tmp_path):
    def make_scans_df(start: int, stop: int):
        time_columns = (
            f"TIMESTAMP_NTZ '2025-03-03' AS {name}"
            for name in ("scanned_at", "received_at")
        )
        columns = "id AS scan_id", "id div 100 AS receipt_id", "string(id % 90) AS sku"
        return spark.range(start, stop).selectExpr(*columns, *time_columns)

    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    job = ReceiptAssembler(spark, str(tmp_path), timedelta(hours=48))
    job.absorb(make_scans_df(0, 150), 0)
    with tasks_of(spark) as task_metrics:
        job.absorb(make_scans_df(120, 20_000), 1)
    assert sum_shuffle_writes(task_metrics, "Records") < 1.2 * 20_000
    assert (
        job.baskets().selectExpr("size(items)", "n_scans").collect()
        == [(90, 100)] * 200
    )
