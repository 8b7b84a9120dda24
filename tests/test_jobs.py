"""Job tests on synthetic tables small enough to compute the expected results by hand."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cobasket.execution.constants import create_literal_df
from cobasket.plans import exports, predictions, two_pass, upkeep, warehouse
from cobasket.stores.itemset_store import ItemsetStore
from cobasket.stores.pair_export import PairExport
from tests.conftest import NO_BROADCAST_CONF
from tests.helpers import EDGE_CASE_ITEMS, assert_rows, get_physical_plan, collect_rows

SCAN_COLUMNS = (
    "scan_id long, receipt_id long, card_no string, sku string, "
    "scanned_at timestamp_ntz, received_at timestamp_ntz"
)
MAY, OCTOBER, DECEMBER = (datetime(2025, month, 1) for month in (5, 10, 12))


def make_scans(
    receipts: list[str], start_id: int = 0, at: datetime = MAY
) -> list[tuple]:
    """Build scan rows from receipt strings, with one character per SKU and one card per receipt."""
    numbered = enumerate(receipts, start_id)
    return [
        (1000 * n + ord(sku), n, f"C{n}", sku, at, at)
        for n, skus in numbered
        for sku in skus
    ]


@pytest.fixture
def write(spark, tmp_path):
    """Provide a function that appends rows to a Parquet table and returns the data directory."""

    def append_rows(
        table_name: str, rows: list[tuple], schema: str = SCAN_COLUMNS
    ) -> str:
        writer = create_literal_df(spark, rows, schema).write.mode("append")
        writer.parquet(f"{tmp_path}/data/{table_name}.parquet")
        return f"{tmp_path}/data"

    return append_rows


def test_productive_rules_must_improve_on_simpler_rules(spark, write):
    data_dir = write("till_scans", make_scans(["abc"] * 10 + ["a", "b"] * 90))
    actual = predictions.productive_rules(spark, data_dir).select(
        "antecedent", "consequent"
    )
    assert_rows(actual, [("a|b", "c"), ("c", "a"), ("c", "b")])


def test_holdout_split_uses_earliest_arrival_per_receipt(spark, write):
    early_rows = make_scans(["a"] * 8)
    late_rows = make_scans(["b"] * 8, at=DECEMBER)
    data_dir = write(
        "till_scans",
        early_rows + late_rows + make_scans(["ab", "a", "a", "a"], 8, OCTOBER),
    )
    expected = [("a", "b", 1.0, 4, 1, 0.25), ("b", "a", 1.0, 1, 1, 1.0)]
    assert_rows(predictions.rule_holdout_validation(spark, data_dir), expected)


def test_contrast_itemsets_include_cards_from_all_waves(spark, write):
    write("till_scans", make_scans(["ax", "bx"] * 30))
    cards = [(f"C{n}", [1, 2, None][n % 3], n % 2 == 0) for n in range(60)]
    data_dir = write("cards", cards, "card_no string, wave int, responded boolean")
    actual = predictions.responder_contrast_itemsets(spark, data_dir)
    expected = [("a", 30, 0), ("a|x", 30, 0), ("b", 0, 30), ("b|x", 0, 30)]
    assert_rows(actual.select("itemset", "n_true", "n_false"), expected)


def test_order_attribute_itemsets_skip_null_attributes(spark, write):
    orders = [(n, n // 7, "F" if n >= 7 else None, None, None) for n in range(15)]
    columns = (
        "o_orderkey long, o_custkey long, o_orderstatus string, o_orderpriority string"
    )
    write("orders", orders, f"{columns}, o_orderdate date")
    write(
        "customer",
        [(0, 5, "AUTO")],
        "c_custkey long, c_nationkey int, c_mktsegment string",
    )
    data_dir = write("nation", [(5, "PERU")], "n_nationkey int, n_name string")
    expected = [
        ("nation=PERU", 1, 7),
        ("segment=AUTO", 1, 7),
        ("nation=PERU|segment=AUTO", 2, 7),
    ]
    assert_rows(
        warehouse.order_attribute_itemsets(spark, data_dir),
        [*expected, ("status=F", 1, 8)],
    )


def test_miner_does_not_recompute_shuffled_fact_join(
    spark, data_root, configure, monkeypatch, capsys
):
    plans = []

    def capture_plan(baskets, support):
        plans.append(get_physical_plan(baskets.rows, capsys))
        return baskets.rows.selectExpr("array(item) AS itemset")

    configure(NO_BROADCAST_CONF)
    monkeypatch.setattr(warehouse, "frequent_itemsets", capture_plan)
    for job in (warehouse.order_brand_itemsets, warehouse.order_attribute_itemsets):
        job(spark, f"{data_root}/sf0.001")
    assert len(plans) == 2 and not any(
        "Join" in plan or "FileScan" in plan for plan in plans
    )


def test_chunk_count_sweep_matches_two_pass_candidate_counts(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    by_size = two_pass.candidate_support(spark, data_dir).groupBy("size")
    expected = by_size.agg(F.count("*"), F.expr("count_if(NOT is_frequent)"))
    sweep_df = two_pass.chunk_count_sweep(spark, data_dir).where("n_chunks = 4")
    assert collect_rows(sweep_df, "size", "n_candidates", "n_false") == collect_rows(
        expected
    )


def test_incremental_refresh_resumes_from_stored_state(
    spark, write, tmp_path, monkeypatch
):
    def run_refresh(data_dir: str):
        return upkeep.itemset_incremental_refresh(spark, data_dir, f"{tmp_path}/store")

    data_dir = write(
        "till_scans", make_scans(["a"] * 7) + make_scans(["ab"] * 3, 7, DECEMBER)
    )
    assert_rows(run_refresh(data_dir), [("a", 1, 7, 10, "kept")])

    write("till_scans", make_scans(["b"] * 2, 0, datetime(2026, 1, 1)))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ItemsetStore, "absorb", lambda *_: 1 / 0)
        run_refresh(data_dir)
    write("till_scans", make_scans(["b"] * 2, 2, datetime(2026, 1, 2)))
    expected = [
        ("a", 1, 10, 10, "kept"),
        ("b", 1, 5, 7, "added"),
        ("a|b", 2, 5, 7, "added"),
    ]
    assert_rows(run_refresh(data_dir), expected)

    with pytest.raises(ValueError, match="do not extend"):
        run_refresh(write("till_scans", make_scans(["c"])))


def test_valid_request_without_itemsets_writes_empty_output(spark, write, tmp_path):
    lines = [("f", n, line) for n, line in enumerate(["k,i", "1,a", "2,a"])]
    write("visit_lines", lines, "file_name string, line_no long, raw_line string")
    requests = [(1, "1", "2", None), (2, "1", "3", None), (3, "9", "2", None)]
    schema = "request_id long, case_no string, min_support string, row_filter string"
    exports.mining_requests_run(
        spark, write("mining_requests", requests, schema), str(tmp_path)
    )
    outputs = {
        p.name: collect_rows(spark.read.parquet(str(p)))
        for p in tmp_path.glob("itemsets/req*")
    }
    assert outputs == {"request_id=1": [(("a",), 1, 2)], "request_id=2": []}


def test_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    values = [
        *EDGE_CASE_ITEMS,
        '"',
        '"a"b',
        "a\\",
        '\\"',
        "NULL",
        "42 ",
        "\t",
        "\x00",
        "#",
        "﻿",
        "item",
    ]
    valid_rows = [(n, 1, value, value, MAY, MAY) for n, value in enumerate(values)]
    invalid_rows = [
        (-1, 1, None, "a", MAY),
        (-2, 1, "C", None, MAY),
        (-3, 1, "C", "a", None),
    ]
    invalid_rows += [(-4, 1, "C\r", "a", MAY), (-5, 1, "C", "a\nb", MAY)]
    rows = (
        valid_rows * 2
        + [(99, 2, *valid_rows[0][2:])]
        + [(*row, MAY) for row in invalid_rows] * 2
    )
    export = PairExport(spark, f"{tmp_path}/odd [name]")
    export.write(create_literal_df(spark, make_scans(["old"]), SCAN_COLUMNS))
    export.write(create_literal_df(spark, rows, SCAN_COLUMNS))
    expected = [
        (f"2025-05-01-{value}", value, 1 + (value == values[0])) for value in values
    ]
    assert_rows(export.baskets().members(), expected)
    reasons = ["no_card", "no_sku", "no_scan_time", "line_break", "line_break"]
    assert_rows(
        export.rejected().select("scan_id", "reason"), zip(range(-1, -6, -1), reasons)
    )
    assert all(
        p.read_text().startswith("basket_id,item\n") for p in tmp_path.rglob("*.csv")
    )
    export.write(create_literal_df(spark, [], SCAN_COLUMNS))
    assert export.baskets().rows.isEmpty()
