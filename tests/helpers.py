"""Small synthetic inputs and brute-force reference implementations for checking Spark results."""

import random
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from cobasket import Baskets
from cobasket.execution.constants import create_literal_df

# Items that a naive implementation would merge, split or sort incorrectly.
EDGE_CASE_ITEMS = [
    "100",
    "98",
    "",
    " 42",
    "042",
    "42",
    "a|b",
    "a",
    "b",
    "o'x",
    "Ｋ",
    "🍐",
    "A",
    "x,y",
]

SMALL_PAIRS = [
    (key, item)
    for key, items in {
        1: "98 100 101 98",
        2: "98 100 101 99",
        3: "98 100 101",
        4: "98 99",
        5: "100 100 100",
        6: "102",
    }.items()
    for item in items.split()
]


def make_random_pairs(seed: int, n_baskets: int = 40, n_long: int = 2) -> list[tuple]:
    """Generate skewed baskets with duplicates, negative keys and nulls, plus ``n_long`` long ones."""
    rng = random.Random(seed)
    weights = [1 / (rank + 1) for rank in range(len(EDGE_CASE_ITEMS))]
    pairs = [
        (key, item)
        for key in range(-3, n_baskets - 3)
        for item in rng.choices(EDGE_CASE_ITEMS, weights, k=rng.randint(1, 6))
    ]
    pairs += [
        (10_000 + key, item)
        for key in range(n_long)
        for item in rng.sample(EDGE_CASE_ITEMS, 10)
    ]
    pairs += [(None, "a"), (0, None), (99_999, None)]
    rng.shuffle(pairs)
    return pairs


def make_baskets(spark: SparkSession, pairs: Iterable[tuple]) -> Baskets:
    """Build baskets from (integer key, item) pairs."""
    return Baskets.of(
        create_literal_df(spark, pairs, "key long, item string"), "key", "item"
    )


def group_items_by_key(pairs: Iterable[tuple]) -> dict[object, set[str]]:
    """Return the distinct items for each key, ignoring nulls."""
    baskets = defaultdict(set)
    for key, item in pairs:
        if key is not None and item is not None:
            baskets[key].add(item)
    return dict(baskets)


def subsets(items: Iterable[str]) -> list[tuple[str, ...]]:
    """Return every non-empty subset as a sorted tuple."""
    items = sorted(items)
    return [
        subset for size in range(len(items)) for subset in combinations(items, size + 1)
    ]


def compute_all_supports(pairs: Iterable[tuple]) -> Counter:
    """Count the support of every itemset that occurs in a basket."""
    return Counter(
        subset
        for items in group_items_by_key(pairs).values()
        for subset in subsets(items)
    )


def frequent(pairs: Iterable[tuple], support: int) -> dict[tuple[str, ...], int]:
    """Return the itemsets that meet the minimum ``support``, with their counts."""
    return {
        itemset: n for itemset, n in compute_all_supports(pairs).items() if n >= support
    }


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) in deterministic order, with arrays as tuples."""
    return sort_rows(df.select(*columns or "*").collect())


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Sort rows by a null-safe key that ignores floats, so rounding cannot affect the order."""
    normalized = [
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    ]
    return sorted(
        normalized, key=lambda row: [repr(v) for v in row if not isinstance(v, float)]
    )


def collect_supports(
    df: DataFrame, column: str = "support"
) -> dict[tuple[str, ...], int]:
    """Collect ``column`` into a dict keyed by itemset, asserting that the itemsets are unique."""
    rows = collect_rows(df, "itemset", column)
    assert len(dict(rows)) == len(rows)
    return dict(rows)


def assert_rows(df: DataFrame, expected: Iterable[Iterable]) -> None:
    """Assert that the rows match in any order, with a relative tolerance of 1e-9 for floats."""
    assert collect_rows(df) == [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
        for row in sort_rows(expected)
    ]


def read_report_text(output_dir: Path) -> str:
    """Read and concatenate the report's part files under ``output_dir``."""
    return b"".join(
        map(Path.read_bytes, sorted(output_dir.glob("report/part-*")))
    ).decode()


def run_sql(data_dir: str, statement: str) -> duckdb.DuckDBPyConnection:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.execute(statement)


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB query result."""
    result = run_sql(data_dir, statement)
    assert df.columns == [column[0] for column in result.description]
    assert_rows(df, result.fetchall())


def get_physical_plan(df: DataFrame, capsys: pytest.CaptureFixture) -> str:
    """Return the DataFrame's physical plan as text."""
    df.explain()
    return capsys.readouterr().out
