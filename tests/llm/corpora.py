"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.execution.constants import create_literal_df
from tests.helpers import collect_rows

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi ta ne su ri po".split(),
    "bb": "schwer ung keit ich zu ber ö ach".split(),
    "cc": "да ми ро ко ст ве ны жу".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "12 + 34 = 46",
    "Ünï cödé İ ẞ ΣΑΣ 🍐🍐 é \x00 \x1c\x85 日本語",
    "\n  Two\twords \r\n",
    "x" * 300,
]

# Names the operators use for output or intermediate columns, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "key range route listed document others anchors block label rank weight count first start end "
    "doc_order text_hash _slot _salt _partition Score removed kept kept_text size shard n_words "
    "fingerprint token_ids n_items words a.b c`d"
).split()


def words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase only the ASCII letters in the text."""
    return (text or "").encode().lower().decode()


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    """Generate sentences and lines of synthetic words, with short words occurring most often."""
    text = ""
    for _ in range(n_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 1, 2, 3, 4])))
        starts_sentence = not text or text[-2] == "."
        text += word.capitalize() if starts_sentence else word
        text += rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
    return text.rstrip(" ,.\n") + "."


def with_edge_case_rows(rows: Iterable[tuple[int, str]]) -> list[tuple]:
    """Append edge-case texts, duplicate rows, and rows with null, negative or duplicate IDs."""
    rows = list(rows)
    (first_id, first_text), (_, second_text), (_, third_text) = rows[:3]
    edge_cases = [(9000 + index, text) for index, text in enumerate(EDGE_CASE_TEXTS)]
    duplicates = [
        (first_id, first_text),
        (first_id, second_text + " more"),
        (None, third_text),
        (None, None),
    ]
    return [*rows, *edge_cases, *duplicates, (-5, "a b")]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any columns in ``extra_schema``."""
    return create_literal_df(
        spark, rows, ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    )


def read_sample_rows(spark: SparkSession, data_dir: str) -> list[tuple]:
    """Collect ``doc_id`` and ``text`` from the sample documents table in ``data_dir``."""
    return collect_rows(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add a column with the sentinel value ``mine`` for each conflicting column name."""
    return docs.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_keeps_other_columns(result: DataFrame, replaced: Iterable[str]) -> None:
    """Assert that column names are unique and only ``replaced`` conflicting columns changed."""
    names = [name.lower() for name in result.columns]
    assert len(set(names)) == len(names)
    row = result.first().asDict()
    unchanged = {name for name, value in row.items() if value == "mine"}
    assert unchanged == {
        name for name in CONFLICTING_COLUMN_NAMES if name.lower() not in replaced
    }
