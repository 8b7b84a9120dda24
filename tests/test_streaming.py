"""Streaming jobs match the batch result regardless of row order and recover from a crash.

Each job receives its rows in shuffled micro-batches. It crashes once after a batch has been written
but before Spark has committed it to the checkpoint, so the restart replays the batch.
"""

import random
from collections import Counter
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from cobasket import MinSupport
from cobasket.execution.settings import STATE_SHARDS
from cobasket.sources.csv_exports import read_export_stream
from cobasket.sources.retail import SCAN_SCHEMA
from cobasket.streaming.alerts import WatchSetAlerts
from cobasket.streaming.itemsets import RunningItemsets
from cobasket.streaming.new_pairs import DistinctPairTable
from cobasket.streaming.qualified_supports import QualifiedSupports
from cobasket.streaming.receipts import ReceiptAssembler
from cobasket.streaming.window_pairs import SlidingWindowPairs
from tests.helpers import (
    assert_rows,
    group_items_by_key,
    frequent,
    make_random_pairs,
    collect_rows,
    collect_supports,
)

MONDAY = datetime(2025, 3, 3)


def make_synthetic_scans() -> list[tuple]:
    """Generate three weeks of scans, including late arrivals, null timestamps and duplicates."""
    rng = random.Random(111)
    scans = []
    for scan_id, (receipt_id, sku) in enumerate(
        make_random_pairs(seed=112, n_baskets=60)
    ):
        scanned_at = MONDAY + timedelta(
            days=(receipt_id or 0) % 21, seconds=rng.choice([-1, 0, 0, 60])
        )
        received_at = scanned_at + timedelta(hours=rng.choice([0, 0, 1, 48, 49]))
        scans.append(
            (
                scan_id,
                receipt_id,
                sku,
                None if scan_id % 25 == 0 else scanned_at,
                received_at,
            )
        )
    scans += rng.sample(scans, 30)
    rng.shuffle(scans)
    return scans


SCANS = make_synthetic_scans()
SCANNED_PAIRS = [(receipt_id, sku) for _, receipt_id, sku, _, _ in SCANS]


@pytest.fixture
def replay(spark, tmp_path):
    def run(make_job, rows=SCANS, schema=SCAN_SCHEMA, n_batches=3):
        input_dir = f"{tmp_path}/inbox"
        job_dir = f"{tmp_path}/job"

        def process_available(job):
            job.start(
                spark.readStream.schema(schema).parquet(input_dir)
            ).awaitTermination()

        def process_batch_and_crash(batch_df, batch_id):
            make_job(spark, job_dir).absorb(batch_df, batch_id)
            raise OSError("crashed on purpose")

        for batch_index in range(n_batches):
            input_df = spark.createDataFrame(rows[batch_index::n_batches], schema)
            input_df.coalesce(1).write.mode("append").parquet(input_dir)
            if batch_index == 1:
                failing_job = make_job(spark, job_dir)
                failing_job.absorb = process_batch_and_crash
                with pytest.raises(StreamingQueryException, match="crashed on purpose"):
                    process_available(failing_job)
            process_available(make_job(spark, job_dir))
        return make_job(spark, job_dir)

    return run


def test_each_pair_is_appended_once(spark, tmp_path):
    # The malformed lines are synthetic test data.
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    csv_texts = ['k,i\n1,a\n1,a\n2,"open\n', '"1","a"\n"k",i\n,\nk,i,x\nalone\n']
    for file_index, text in enumerate(csv_texts):
        (input_dir / f"{file_index}.csv").write_text(text)
        job = DistinctPairTable(spark, f"{tmp_path}/job")
        job.start(
            read_export_stream(spark, str(input_dir), ["k", "i"])
        ).awaitTermination()
    assert_rows(job.pairs(), [("1", "a"), ("", ""), ("k", "i")])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_earlier_rows_are_counted_once_a_key_passes_the_row_filter(replay):
    pairs = [(str(key), item) for key, item in SCANNED_PAIRS if None not in (key, item)]
    row_counts = Counter(key for key, _ in pairs)
    job = replay(
        partial(QualifiedSupports, row_filter=3), pairs, "basket_id string, item string"
    )
    expected = Counter(item for key, item in set(pairs) if row_counts[key] > 3)
    assert_rows(job.supports(), expected.items())


def test_qualifying_reads_no_stored_pairs(spark, replay, tmp_path):
    pairs = [("hot", f"item {n % 50}") for n in range(300)] + [
        (str(n), "x") for n in range(600)
    ]
    schema = "basket_id string, item string"
    job = replay(partial(QualifiedSupports, row_filter=70), pairs, schema, n_batches=1)
    assert_rows(job.supports(), [(f"item {n}", 1) for n in range(50)])
    assert {path.parents[1].name for path in tmp_path.glob("job/**/*.parquet")} == {
        "supports"
    }


def test_pending_keys_keep_the_initial_shard_count_across_restarts(
    spark, configure, tmp_path
):
    input_dir = f"{tmp_path}/inbox"
    schema = "basket_id string, item string"
    first_batch = [(str(n), "x") for n in range(500)]
    second_batch = [
        ("7", "y"),
        ("7", "y"),
        ("8", "y"),
        *(("9", item) for item in "abcd"),
    ]
    state_row_counts = []
    for n_shards, pairs in ((4, first_batch), (7, second_batch), (9, [("9", "e")])):
        configure({STATE_SHARDS.key: n_shards})
        spark.createDataFrame(pairs, schema).coalesce(1).write.mode("append").parquet(
            input_dir
        )
        job = QualifiedSupports(spark, f"{tmp_path}/job", row_filter=2)
        query = job.start(spark.readStream.schema(schema).parquet(input_dir))
        query.awaitTermination()
        state_row_counts.append(
            sum(op.numRowsTotal for op in query.lastProgress.stateOperators)
        )
    assert state_row_counts == [4, 4 + 7, 4 + 8]
    assert_rows(job.supports(), [("x", 2), *((item, 1) for item in "yabcde")])


def test_receipts_span_batches_and_late_scans_are_rejected(replay):
    max_delay = timedelta(hours=48)
    job = replay(partial(ReceiptAssembler, max_delay=max_delay))
    accepted = {
        scan for scan in SCANS if None not in scan and scan[4] - scan[3] <= max_delay
    }
    expected = []
    for receipt_id, items in group_items_by_key(scan[1:3] for scan in accepted).items():
        scan_times = [scan[3] for scan in accepted if scan[1] == receipt_id]
        expected.append((receipt_id, sorted(items), len(scan_times), min(scan_times)))
    assert_rows(job.baskets(), expected)
    assert_rows(
        job.rejected().select("scan_id"), [scan[:1] for scan in set(SCANS) - accepted]
    )
    reasons = {reason for (reason,) in collect_rows(job.rejected(), "reason")}
    assert reasons == {"no_receipt", "no_sku", "no_scan_time", "too_late"}


def test_running_itemsets_count_receipts_that_span_batches(replay):
    support = MinSupport.one_in(15, at_least=2)
    job = replay(partial(RunningItemsets, support=support), n_batches=2)
    threshold = support.among(len(group_items_by_key(SCANNED_PAIRS)))
    assert collect_supports(job.itemsets()) == frequent(SCANNED_PAIRS, threshold)


def test_windows_are_corrected_for_late_scans(replay):
    support = MinSupport.one_in(12, at_least=2)
    job = replay(partial(SlidingWindowPairs, support=support, n_weeks=2), n_batches=2)
    expected = []
    for week in range(-3, 4):
        start, end = MONDAY + timedelta(weeks=week), MONDAY + timedelta(weeks=week + 2)
        pairs = [scan[1:3] for scan in SCANS if scan[3] and start <= scan[3] < end]
        n_baskets = len(group_items_by_key(pairs))
        supports = frequent(pairs, support.among(n_baskets))
        expected += [
            (start.date(), *s, n, n_baskets) for s, n in supports.items() if len(s) == 2
        ]
    assert_rows(job.pairs(), expected)


def test_pair_counts_are_deferred_until_items_are_frequent_then_backfilled(
    spark, tmp_path
):
    job = SlidingWindowPairs(spark, str(tmp_path), MinSupport(4), n_weeks=2)
    scans = []

    def process_batch(batch_id: int, receipts: list[tuple[int, int, str]]) -> None:
        rows = [
            (n, sku, MONDAY + timedelta(weeks=w))
            for n, w, skus in receipts
            for sku in skus
        ]
        schema = "receipt_id long, sku string, scanned_at timestamp_ntz"
        job.absorb(spark.createDataFrame(rows, schema), batch_id)
        scans.extend(rows)

    process_batch(
        0, [(1, 0, "abcxyz"), (2, 0, "ab"), (2, 1, "c"), (3, 1, "abc"), (4, 0, "ab")]
    )
    counts_df = spark.read.parquet(f"{tmp_path}/counts", recursiveFileLookup=True)
    assert set(collect_rows(counts_df, "item_a", "item_b")) == {
        (None, None),
        ("a", "b"),
    }

    process_batch(1, [(4, 0, "c"), (3, 1, "c"), (5, 2, "ac"), (6, 2, "ac")])
    process_batch(2, [(7, 2, "ac"), (8, 1, "bc")])
    expected = []
    for week in range(-1, 3):
        start, end = MONDAY + timedelta(weeks=week), MONDAY + timedelta(weeks=week + 2)
        pairs = [scan[:2] for scan in scans if start <= scan[2] < end]
        supports, n_baskets = frequent(pairs, 4), len(group_items_by_key(pairs))
        expected += [
            (start.date(), *s, n, n_baskets) for s, n in supports.items() if len(s) == 2
        ]
    assert len(expected) == 4
    assert_rows(job.pairs(), expected)


@pytest.mark.parametrize(
    "make_job", [partial(SlidingWindowPairs, n_weeks=2), RunningItemsets]
)
def test_bytes_read_for_a_late_scan_do_not_grow_with_history(spark, tmp_path, make_job):
    def make_scans_df(start: int, stop: int, skus: str):
        columns = f"explode(array({skus})) sku", f"TIMESTAMP_NTZ '{MONDAY}' scanned_at"
        return spark.range(start, stop).selectExpr("id receipt_id", *columns)

    def get_bytes_read() -> int:
        statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(fs_stats.getBytesRead() for fs_stats in statistics)

    bytes_read, bytes_stored = [], []
    for n_receipts in (200, 100_000):
        job = make_job(
            spark, f"{tmp_path}/{n_receipts}", MinSupport.one_in(10, at_least=2)
        )
        job.absorb(
            make_scans_df(0, 100, "'a', 'b'").union(
                make_scans_df(100, n_receipts, "'a', 'b'")
            ),
            0,
        )
        bytes_before = get_bytes_read()
        job.absorb(make_scans_df(0, 1, "'c'"), 1)
        bytes_read.append(get_bytes_read() - bytes_before)
        bytes_stored.append(
            sum(p.stat().st_size for p in tmp_path.glob(f"{n_receipts}/**/*.parquet"))
        )
    # Opening a local file reads its checksums (1/128 of its size), even if its data is skipped.
    assert 0 < bytes_read[1] < bytes_read[0] + (bytes_stored[1] - bytes_stored[0]) / 50


def test_alert_times_are_corrected_for_out_of_order_scans(spark, replay):
    watch_sets = [
        ["100"],
        ["100", "98"],
        ["100", "98"],
        ["", "100"],
        ["100", "never"],
        ["A", "🍐"],
    ]
    watch_sets_df = spark.createDataFrame(enumerate(watch_sets), ["set_id", "itemset"])
    job = replay(partial(WatchSetAlerts, watch_sets=watch_sets_df, n_receipts=4))
    first_received_at = {
        scan[1:3]: scan[4] for scan in sorted(SCANS, key=lambda s: s[4], reverse=True)
    }
    expected = []
    for set_id, itemset in enumerate(watch_sets):
        matching_keys = [
            key
            for key, items in group_items_by_key(SCANNED_PAIRS).items()
            if items >= set(itemset)
        ]
        match_times = sorted(
            max(first_received_at[key, item] for item in itemset)
            for key in matching_keys
        )
        expected += (
            [(set_id, len(match_times), match_times[3])]
            if len(match_times) >= 4
            else []
        )
    assert_rows(job.alerts(), expected)
