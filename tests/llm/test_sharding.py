"""Test that shards are balanced, complete and contiguously numbered."""

import zlib
from collections import Counter, defaultdict

import pytest

from cobasket.llm import jobs
from cobasket.llm.sharding import assign_shards, write_shards
from tests.helpers import sort_rows, get_physical_plan, collect_rows
from tests.llm.corpora import (
    assert_keeps_other_columns,
    documents,
    read_sample_rows,
    with_conflicting_columns,
    with_edge_case_rows,
)


def check_and_get_shard_sizes(rows) -> list[int]:
    """Assert that each shard's slots are contiguous and return the sizes of non-empty shards."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [sizes[shard] for shard in sorted(sizes)]


def test_only_hot_key_is_split_across_shards(spark, configure):
    configure({"spark.sql.shuffle.partitions": 21})
    texts = [str(n % 3000) * 10 for n in range(6000)] + ["hot" * 20] * 3000
    rows = with_edge_case_rows(enumerate(texts))
    result = assign_shards(documents(spark, rows), 7).collect()
    sizes = check_and_get_shard_sizes(result)
    assert sort_rows(row[:3] for row in result) == sort_rows(
        (doc_id, text, len((text or "").encode()) + 1) for doc_id, text in rows
    )
    assert sizes == [pytest.approx(sum(sizes) / 7, abs=301)] * 7
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in result}
    )
    assert {text for text, n in shards_per_text.items() if n > 1} == {"hot" * 20}


def test_shard_assignment_is_independent_of_partitioning(spark, configure):
    docs = documents(spark, [(n, "x" * (n % 97)) for n in range(500)])
    expected = collect_rows(assign_shards(docs, 5))
    configure({"spark.sql.shuffle.partitions": 17})
    assert collect_rows(assign_shards(docs.repartition(4), 5)) == expected


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, None)],
        [(None, "same")] * 30,
        [(1, "a"), (2, "b" * 3_000_000), (3, "c")],
    ],
    ids=["empty", "null", "repeated", "long"],
)
def test_assigns_all_rows_when_shards_cannot_be_balanced(spark, rows):
    result = assign_shards(documents(spark, rows), 4).collect()
    assert len(result) == len(rows) and all(0 <= row.shard < 4 for row in result)
    assert sum(check_and_get_shard_sizes(result)) == sum(
        len(text or "") + 1 for _, text in rows
    )


def test_conflicting_columns(spark):
    result = assign_shards(
        with_conflicting_columns(documents(spark, [(1, "a"), (2, "b")])), 1
    )
    assert_keeps_other_columns(result, replaced=["size", "shard"])


def test_write_shards_preserves_all_rows(spark, tmp_path):
    docs = documents(spark, [(n, f"text {n}") for n in range(100)])
    write_shards(docs, str(tmp_path / "out"), 3)
    assert len(list(tmp_path.glob("out/shard=*"))) == 3
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "out")), "doc_id", "text"
    ) == collect_rows(docs)


def test_job_shuffles_once_without_python_udfs(spark, data_root, capsys):
    folder = f"{data_root}/sf0.1"
    result = jobs.shard_assignment(spark, folder)
    plan = get_physical_plan(result, capsys)
    rows = result.collect()
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    sizes = check_and_get_shard_sizes(rows)
    assert (
        sizes
        == [pytest.approx(sum(sizes) / 16, abs=max(row.size for row in rows))] * 16
    )
    checksums = {
        doc_id: zlib.crc32(text.encode())
        for doc_id, text in read_sample_rows(spark, folder)
    }
    assert {row.doc_id: row.text_crc32 for row in rows} == checksums
