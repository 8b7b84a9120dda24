"""Tests for two-pass mining and its report output."""

import csv
import zlib
from pathlib import Path

import pytest

from cobasket import (
    Baskets,
    Chunking,
    MinSupport,
    TwoPassMining,
    mine_exports,
    read_report,
    write_report,
)
from cobasket.mining.two_pass import UnsafeSplitError
from cobasket.plans.exports import mine_exports_in_chunks
from tests.helpers import (
    SMALL_PAIRS,
    compute_all_supports,
    assert_rows,
    make_baskets,
    group_items_by_key,
    frequent,
    make_random_pairs,
    read_report_text,
    collect_rows,
    collect_supports,
)

SMALL_REPORT = """\
Candidates:
('100'),('101'),('98'),('99')

('100', '101'),('100', '98'),('101', '98'),('98', '99')

('100', '101', '98')

Frequent Itemsets:
('100'),('101'),('98')

('100', '101'),('100', '98'),('101', '98')

('100', '101', '98')"""


def read_report_lines(spark, output_dir: Path) -> list[str]:
    lines = dict(collect_rows(read_report(spark, str(output_dir))))
    return [lines[line_number] for line_number in range(1, len(lines) + 1)]


def make_candidates_df(spark, candidates: dict):
    rows = [
        (list(itemset), len(itemset), is_frequent)
        for itemset, is_frequent in candidates.items()
    ]
    return spark.createDataFrame(
        rows, "itemset array<string>, size long, is_frequent boolean"
    )


@pytest.mark.parametrize("n_partitions", [1, 5])
def test_candidates_depend_on_chunking_not_partitioning(spark, n_partitions):
    pairs = [
        pair for pair in make_random_pairs(seed=21, n_baskets=90) if None not in pair
    ]
    n_baskets = len(group_items_by_key(pairs))
    supports = compute_all_supports(pairs)
    chunk_counts = {}
    for chunk in range(3):
        chunk_pairs = [(key, item) for key, item in pairs if key % 3 == chunk]
        for itemset, n in compute_all_supports(chunk_pairs).items():
            if n * n_baskets >= 9 * len(group_items_by_key(chunk_pairs)):
                chunk_counts[itemset] = chunk_counts.get(itemset, 0) + 1
    baskets = Baskets(make_baskets(spark, pairs).rows.repartition(n_partitions))
    mining = TwoPassMining(baskets, MinSupport(9), Chunking(3, hashed=False))
    expected = [
        (s, len(s), n, supports[s], supports[s] >= 9) for s, n in chunk_counts.items()
    ]
    assert_rows(mining.verified_candidates(), expected)


def test_hashed_chunks_find_all_frequent_itemsets(spark, long_baskets):
    pairs = make_random_pairs(seed=22, n_baskets=90)
    mining = TwoPassMining(make_baskets(spark, pairs), MinSupport(8), Chunking(2))
    assert collect_supports(
        mining.verified_candidates().where("is_frequent")
    ) == frequent(pairs, 8)


def test_chunk_thresholds_have_no_floating_point_error(spark):
    pairs = [(4 * n + (n >= 7), "x") for n in range(25)]
    mining = TwoPassMining(
        make_baskets(spark, pairs), MinSupport(25), Chunking(4, hashed=False)
    )
    assert collect_rows(mining.thresholds()) == [(0, 7, 7), (1, 18, 18)]


def test_undersized_chunk_raises_unsafe_split_error(spark):
    baskets = make_baskets(spark, [(2 * n, "x") for n in range(99)] + [(1, "x")])
    mining = TwoPassMining(baskets, MinSupport(100), Chunking(2, hashed=False))
    with pytest.raises(UnsafeSplitError, match="chunk 1 has only 1 of 100 baskets"):
        mining.candidates()


def test_export_mining_uses_the_first_safe_chunk_count(spark, tmp_path, caplog):
    pairs = [
        pair for pair in make_random_pairs(seed=23, n_baskets=90) if None not in pair
    ]
    with open(tmp_path / "pairs.csv", "w", newline="") as file:
        csv.writer(file).writerows([("key", "item"), *pairs])
    n_baskets, supports, candidates = (
        len(group_items_by_key(pairs)),
        compute_all_supports(pairs),
        set(),
    )
    for chunk in range(3):
        chunk_pairs = [
            pair for pair in pairs if zlib.crc32(str(pair[0]).encode()) % 3 == chunk
        ]
        candidates |= set(
            frequent(
                chunk_pairs, -(-9 * len(group_items_by_key(chunk_pairs)) // n_baskets)
            )
        )
    expected = [
        (
            ordinal,
            len(s),
            "('" + "', '".join(s) + "')",
            supports[s],
            supports[s] >= 9,
            3,
        )
        for ordinal, s in enumerate(sorted(candidates, key=lambda s: (len(s), s)), 1)
    ]
    args = (spark, f"{tmp_path}/pairs.csv", str(tmp_path), 9, (32, 3, 1))
    assert_rows(mine_exports_in_chunks(*args), expected)
    assert "refusing 32 chunks" in caplog.text
    assert mine_exports_in_chunks(*args, row_filter=99).isEmpty()


def test_report_content_is_independent_of_part_file_count(spark, tmp_path):
    chunking = Chunking(2, hashed=False)
    mining = TwoPassMining(make_baskets(spark, SMALL_PAIRS), MinSupport(3), chunking)
    candidates_df = mining.verified_candidates()
    for part_bytes, is_split in ((100, True), (10**6, False)):
        write_report(candidates_df, str(tmp_path), part_bytes=part_bytes)
        assert (len(list(tmp_path.glob("report/part-*"))) > 1) == is_split
        assert read_report_text(tmp_path) == SMALL_REPORT
        assert read_report_lines(spark, tmp_path) == SMALL_REPORT.split("\n")


@pytest.mark.parametrize(
    ("candidates", "gap", "expected"),
    [
        ({}, True, "Candidates:\n\n\nFrequent Itemsets:\n"),
        ({}, False, "Candidates:\n\nFrequent Itemsets:\n"),
        ({("é)",): False}, True, "Candidates:\n('é)')\n\nFrequent Itemsets:\n"),
        (
            {("a\n\r",): False, ("a!",): False},
            True,
            "Candidates:\n('a\\n\\r'),('a!')\n\nFrequent Itemsets:\n",
        ),
        (
            {("a b",): False, ("a",): True},
            False,
            "Candidates:\n('a'),('a b')\nFrequent Itemsets:\n('a')",
        ),
    ],
)
def test_report_formats_empty_sections_and_special_characters(
    spark, tmp_path, candidates, gap, expected
):
    (tmp_path / "notes.txt").write_text("kept")
    write_report(make_candidates_df(spark, candidates), str(tmp_path), gap)
    assert read_report_text(tmp_path) == expected
    assert read_report_lines(spark, tmp_path) == expected.splitlines()
    assert (tmp_path / "notes.txt").exists()


def test_mined_itemsets_are_numbered_by_size_then_item(spark, small_export, tmp_path):
    itemsets_df = mine_exports(spark, small_export, str(tmp_path), 3, transposed=True)
    assert [label for _, label in collect_rows(itemsets_df, "ordinal", "label")] == [
        "('1')",
        "('2')",
        "('3')",
        "('1', '2')",
        "('1', '3')",
        "('2', '3')",
        "('1', '2', '3')",
    ]


def test_report_is_empty_when_all_rows_are_filtered_out(spark, small_export, tmp_path):
    assert mine_exports(spark, small_export, str(tmp_path), 1, row_filter=4).isEmpty()
    assert read_report_text(tmp_path) == "Candidates:\n\nFrequent Itemsets:\n"
