"""Column expressions for documents, and helpers that add result columns to any document schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobasket.execution.joins import lookup
from cobasket.execution.lineage import MaterializedFrame

# Word delimiters, escaped for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

# The columns that identify and order documents.
DOC_KEY_COLUMNS = ("doc_order", "text_hash")

# Sentinel sort key for null ids. This value is reserved and cannot be used as a document id.
NULL_ID_ORDER = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def extract_words(text: Column) -> Column:
    """Split text on ASCII whitespace into an ordered array of words."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def document_key() -> tuple[Column, Column]:
    """Return the expressions for the two :data:`DOC_KEY_COLUMNS`."""
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_ORDER))
    return order.alias("doc_order"), F.xxhash64(text_or_empty()).alias("text_hash")


def order_to_doc_id(order_col: str) -> Column:
    """Convert a sort key column back to document ids, mapping the sentinel to null."""
    return F.nullif(F.col(order_col), F.lit(NULL_ID_ORDER))


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``docs``."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, evaluating the struct once per row."""
    fields = F.inline(F.array(struct_col))
    return docs.drop(*docs.select(fields).columns).select("*", fields)


def join_by_key(docs: DataFrame, table: MaterializedFrame, how: str) -> DataFrame:
    """Join ``docs`` to ``table`` on :data:`DOC_KEY_COLUMNS` with a left, semi or anti join."""
    result_cols = table.frame.drop(*DOC_KEY_COLUMNS).columns if how == "left" else []
    keyed_docs = docs.drop(*result_cols).select(
        F.struct("*").alias("document"), *document_key()
    )
    return lookup(keyed_docs, table, DOC_KEY_COLUMNS, how).select(
        "document.*", *result_cols
    )
