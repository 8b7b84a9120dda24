"""Tests for reading CSV exports. The malformed lines are synthetic."""

import csv
from itertools import product

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cobasket import read_baskets
from cobasket.functions import csv_fields
from cobasket.sources import csv_exports
from tests.helpers import assert_rows, collect_rows

LINES_SCHEMA = "file_name string, line_no long, raw_line string"


def parse_csv_strict(line: str) -> list[str] | None:
    try:
        return next(csv.reader([line], strict=True))
    except csv.Error:
        return None


def test_parsing_matches_strict_csv_reader_for_all_short_lines(spark):
    texts = ["".join(chars) for n in range(1, 8) for chars in product('a,"', repeat=n)]
    texts += ['\\"a,b\\', ' "a",b', '"a" ,b', "🍐,é", "a\tb,c"]
    line = F.col("line")
    parsed_df = spark.createDataFrame(
        [(text,) for text in texts], "line string"
    ).select(
        line,
        csv_fields.has_valid_quoting(line),
        F.array(csv_fields.has_min_fields(line, 2), csv_fields.has_min_fields(line, 3)),
        F.array(csv_fields.field(line, 0), csv_fields.field(line, 1)),
        F.array(
            *(
                csv_fields.has_values(line, v)
                for v in (["a", ""], ['a"', ","], ['"', "a"])
            )
        ),
    )
    for (
        text,
        has_valid_quoting,
        has_min_fields,
        first_two,
        has_values,
    ) in parsed_df.collect():
        fields = parse_csv_strict(text)
        assert has_valid_quoting == (fields is not None), text
        if fields:
            assert has_min_fields == [len(fields) >= 2, len(fields) >= 3], text
            assert first_two[: len(fields)] == fields[:2], text
            assert has_values == [
                fields == v for v in (["a", ""], ['a"', ","], ['"', "a"])
            ], text
            assert csv_fields.parse_fields(text) == fields


@given(st.lists(st.text(), min_size=1, max_size=5))
def test_quoted_values_round_trip(values):
    line = ",".join('"' + value.replace('"', '""') + '"' for value in values)
    assert csv_fields.parse_fields(line) == values


def test_reader_keeps_edge_case_records_and_skips_malformed_lines(spark, tmp_path):
    long_item = 'x"' * 50_000
    lines = [
        "key,item",
        'u1,"b,c"',
        'u2,"say ""hi"""',
        "u2, a",
        "u3,",
        "u3,007,extra",
        '"key",item',
        "key,item,more",
        "",
        "u4",
        'u5,"open',
        'u5,fine,"open',
        "u6,a\rb",
        'u7,"' + long_item.replace('"', '""') + '"',
    ]
    (tmp_path / "export.csv").write_bytes("\r\n".join(lines).encode())
    assert_rows(
        read_baskets(spark, str(tmp_path)).rows,
        [
            ("u1", "b,c"),
            ("u2", 'say "hi"'),
            ("u2", " a"),
            ("u3", ""),
            ("u3", "007"),
            ("key", "item"),
            ("u6", "a\rb"),
            ("u7", long_item),
        ],
    )


def test_header_is_first_valid_record_in_file_order(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": 16})
    (tmp_path / "a [1].csv").write_text("")
    (tmp_path / "b b+.csv").write_text("junk\n" * 10 + "k,i\n1,x\n" + "2,y\n" * 10)
    (tmp_path / "b!.csv").write_text("other,header\nk,i\n")
    distinct_df = read_baskets(spark, str(tmp_path)).rows.distinct()
    assert_rows(distinct_df, [("1", "x"), ("2", "y"), ("other", "header")])
    headerless_baskets = read_baskets(spark, str(tmp_path / "b!.csv"), has_header=False)
    assert_rows(headerless_baskets.rows, [("other", "header"), ("k", "i")])


def test_empty_directory_yields_no_baskets(spark, tmp_path):
    assert read_baskets(spark, str(tmp_path)).count == 0


def test_audit_counts_each_line_once(spark):
    texts = [None, "", " ", '"x', "k,i", '"k","i"', "k,i,", "1,", ",2", '1,"a,b"']
    rows = [("a", line_no, text) for line_no, text in enumerate(texts, 1)] + [
        ("b", 1, "k,i")
    ]
    lines_df = spark.createDataFrame(rows[::-1], LINES_SCHEMA)
    audit_df = csv_exports.audit_lines(
        lines_df, csv_exports.read_header_from_lines(lines_df)
    )
    assert audit_df.columns[1:] == [
        f"n_{name}"
        for name in "lines blank broken header short pairs wide empty".split()
    ]
    assert collect_rows(audit_df) == [
        ("a", 10, 2, 1, 2, 1, 4, 1, 2),
        ("b", 1, 0, 0, 1, 0, 0, 0, 0),
    ]
