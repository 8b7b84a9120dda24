"""Tests that stored tables stay consistent across replays, failures and restarts."""

from datetime import datetime
from pathlib import Path

import pytest

from cobasket import Chunking, MinSupport, TwoPassMining
from cobasket.sources.itemset_table import publish_itemsets
from cobasket.stores import pair_store
from cobasket.stores.basket_table import BasketTable
from cobasket.stores.itemset_store import ItemsetStore
from cobasket.stores.pair_store import PairStore
from cobasket.stores.resumable import ResumableRun
from cobasket.stores.versioned import KeyedTable, VersionedTable
from tests.helpers import (
    compute_all_supports,
    assert_rows,
    make_baskets,
    group_items_by_key,
    frequent,
    make_random_pairs,
    collect_rows,
    collect_supports,
)

CHANGE_SCHEMA = (
    "change_id long, receipt_id long, change_kind string, skus array<string>, "
    "changed_at timestamp_ntz"
)


def list_paths(directory: Path) -> set[Path]:
    return set(directory.rglob("*"))


def test_versioned_table_ignores_failed_writes_and_skips_duplicate_versions(
    spark, tmp_path
):
    table = VersionedTable(spark, f"{tmp_path}/odd [name]", "id long")
    assert table.latest().isEmpty()
    table.write(spark.range(2))
    with pytest.raises(Exception, match="on purpose"):
        table.write(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('on purpose')) id"), 1
        )
    assert list(table.versions()) == [0]
    table.write(spark.range(5, 6), 1)
    table.write(spark.range(7, 8), 1)
    assert collect_rows(table.latest()) == [(5,)]
    assert collect_rows(table.latest(before=1)) == [(0,), (1,)]
    assert collect_rows(table.accumulated()) == [(0,), (1,), (5,)]


def test_upsert_write_size_is_independent_of_table_size(spark, tmp_path):
    bytes_written = []
    for n_rows in (10_000, 100_000):
        table = KeyedTable(spark, f"{tmp_path}/{n_rows}", "id long, v string", "id")
        table.create(spark.range(n_rows).selectExpr("id", "string(hash(id)) AS v"))
        paths_before = list_paths(tmp_path)
        table.upsert(spark.range(0, 10_000, 100).selectExpr("id", "'new' AS v"))
        bytes_written.append(
            sum(path.stat().st_size for path in list_paths(tmp_path) - paths_before)
        )
    assert bytes_written[0] == bytes_written[1] > 0


def test_compaction_preserves_rows_and_replays_are_idempotent(spark, tmp_path):
    def make_df(value: str, *keys: int):
        return spark.createDataFrame(
            [(key, value) for key in keys], "id long, v string"
        )

    table = KeyedTable(spark, str(tmp_path), "id long, v string", "id")
    table.upsert(make_df("old", -1, 2, 3), version=0)
    table.upsert(make_df("new", 2, 4), version=1)
    table.compact()
    paths_before = list_paths(tmp_path)
    table.compact()
    table.upsert(make_df("replayed", 2, 4), version=1)
    assert list_paths(tmp_path) == paths_before
    assert all("/snapshots/" in name for name in table.current().inputFiles())
    assert_rows(table.rows_for(make_df("", 2, 4), before=1), [(2, "old")])
    table.upsert(make_df("newer", 3, 4))
    assert_rows(table.current(), [(-1, "old"), (2, "new"), (3, "newer"), (4, "newer")])


def test_republishing_removes_stale_partitions(spark, tmp_path, configure):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    itemsets = spark.createDataFrame([(["a"], 1), (["a", "b"], 2)], ["itemset", "size"])
    assert collect_rows(publish_itemsets(itemsets, str(tmp_path))) == collect_rows(
        itemsets
    )
    assert collect_rows(
        publish_itemsets(itemsets.where("size = 1"), str(tmp_path))
    ) == [(("a",), 1)]
    assert [path.name for path in tmp_path.glob("itemsets/size=*")] == ["size=1"]
    assert publish_itemsets(itemsets.where("size = 3"), str(tmp_path)).isEmpty()


def test_publishing_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "itemsets").mkdir()
    (tmp_path / "itemsets" / "notes.txt").write_text("kept")
    with pytest.raises(FileExistsError, match="notes.txt"):
        publish_itemsets(
            spark.createDataFrame([(["a"], 1)], ["itemset", "size"]), str(tmp_path)
        )
    assert (tmp_path / "itemsets" / "notes.txt").exists()


def test_incremental_load_ingests_only_new_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(pair_store, "_FILES_PER_LOAD", 1)
    # The malformed lines are synthetic test data.
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    (export_dir / "a 100%.csv").write_text('k,i\n1,x\n1,x\nalone\n\n2,"open\n')
    (export_dir / "b.csv").write_text("k,i\n")
    store = PairStore(spark, f"{tmp_path}/store")
    assert store.load(str(export_dir)) == 2
    paths_before = list_paths(tmp_path)
    assert store.load(str(export_dir)) == 0
    assert list_paths(tmp_path) == paths_before

    (export_dir / "c.csv").write_text("k,i\n1,x\n,\n")
    store.load(str(export_dir))
    assert (
        collect_rows(store.pairs(), "basket_id", "item")
        == [("", "")] + [("1", "x")] * 3
    )
    assert_rows(
        store.quarantine(),
        [
            (f"file:{export_dir}/a%20100%25.csv", "one_field", "alone"),
            (f"file:{export_dir}/a%20100%25.csv", "broken_quote", '2,"open'),
        ],
    )


def test_merge_applies_changes_in_event_time_order_and_is_idempotent(spark, tmp_path):
    early = datetime(2025, 1, 1)
    late = datetime(2025, 1, 2)
    first_batch = [
        (1, 1, "void", ["ignored"], late),
        (2, 2, "replace", ["x"], late),
        (3, 2, "replace", ["z", None, "y", "y"], late),
        (4, 3, "replace", [None], early),
        (5, 4, "VOID", None, late),
        (5, 4, "VOID", None, late),
        (6, None, "void", None, late),
    ]
    second_batch = [
        (7, 1, "replace", ["stale"], early),
        (8, 9, "replace", [""], early),
        (9, 4, "replace", None, late),
    ]
    table = BasketTable(spark, str(tmp_path))
    table.create(make_baskets(spark, [(key, "a") for key in (1, 2, 3, 4)]))
    for changes in (first_batch, second_batch):
        table.merge(spark.createDataFrame(changes, CHANGE_SCHEMA))
    paths_before = list_paths(tmp_path)
    table.merge(spark.createDataFrame(first_batch + second_batch, CHANGE_SCHEMA))
    assert list_paths(tmp_path) == paths_before
    assert_rows(table.baskets(), [(2, ["y", "z"], 3), (4, ["a"], None), (9, [""], 8)])
    reasons = collect_rows(table.rejected(), "change_id", "reason")
    assert reasons == [(5, "unknown_kind"), (6, "no_receipt"), (9, "no_content")]


def test_run_resumes_only_from_matching_complete_checkpoint(
    spark, tmp_path, monkeypatch
):
    pairs = make_random_pairs(seed=101, n_baskets=80)

    def make_run(rows=pairs, support=10):
        mining = TwoPassMining(
            make_baskets(spark, rows), MinSupport(support), Chunking(2)
        )
        return ResumableRun(mining, str(tmp_path))

    make_run().find_candidates()
    assert (
        len(
            {
                make_run().folder,
                make_run(support=11).folder,
                make_run(pairs + [(1, "new")]).folder,
            }
        )
        == 3
    )
    (success_marker,) = tmp_path.glob("*/candidates/*/_SUCCESS")
    success_marker.unlink()
    make_run().find_candidates()
    assert len(list(tmp_path.glob("*/candidates/*"))) == 2

    monkeypatch.setattr(
        TwoPassMining, "candidates", lambda _: pytest.fail("mined again")
    )
    assert collect_supports(make_run(pairs[::-1]).finish()) == frequent(pairs, 10)
    paths_before = list_paths(tmp_path)
    assert collect_supports(make_run().finish()) == frequent(pairs, 10)
    assert list_paths(tmp_path) == paths_before


def test_incremental_itemsets_match_full_recompute_after_each_batch(spark, tmp_path):
    many_new_baskets = [
        (200 + key, item) for key in range(40) for item in ("new", "newer", "98")
    ]
    batches = [
        make_random_pairs(seed=102, n_baskets=60),
        many_new_baskets + [(0, "new"), (1, "100")],
        [(key, "late") for key in range(30)],
        [],
    ]
    support = MinSupport.one_in(10, at_least=2)
    store, all_pairs, old_frequent = ItemsetStore(spark, str(tmp_path), support), [], {}
    for batch_id, pairs in enumerate(batches):
        old_supports, all_pairs = compute_all_supports(all_pairs), all_pairs + pairs
        new_supports, new_frequent = compute_all_supports(all_pairs), frequent(
            all_pairs, support.among(len(group_items_by_key(all_pairs)))
        )
        changes = store.absorb(make_baskets(spark, pairs).rows, batch_id).changes()
        statuses = dict.fromkeys(old_frequent, "dropped") | {
            s: "kept" if s in old_frequent else "added" for s in new_frequent
        }
        assert_rows(
            changes,
            [
                (s, len(s), old_supports[s], new_supports[s], statuses[s])
                for s in statuses
            ],
        )
        assert collect_supports(store.itemsets()) == new_frequent
        old_frequent = new_frequent
