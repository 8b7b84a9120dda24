"""SQL fragments for the jobs' DuckDB queries, written for clarity rather than performance."""

RECEIPT_ITEMS = "SELECT receipt_id, sku FROM till_scans"
CARD_ITEMS = "SELECT card_no, sku FROM till_scans"

WATCH_SETS = """
    SELECT set_id, list_sort(list_distinct(skus)) AS itemset
    FROM watch_sets WHERE len(list_distinct(skus)) > 0
"""

FORMATTED_ITEMSET = "array_to_string(itemset, '|') AS itemset"

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",][^,]*|)'


def parsed_lines(table: str) -> str:
    """Build a query that parses CSV lines into ``fields`` (null for blank or malformed lines)."""
    return f"""
        SELECT *, CASE WHEN raw_line != '' AND regexp_full_match(raw_line || ',', '({_CSV_FIELD_PATTERN},)*')
            THEN list_transform(
                regexp_extract_all(raw_line || ',', '({_CSV_FIELD_PATTERN}),'),
                lambda f: if(f[1] = '"', replace(f[2:-3], '""', '"'), f[:-2]))
            END AS fields
        FROM {table}
    """


def header_fields(table: str) -> str:
    """Build a scalar subquery for the fields of the table's first record."""
    return f"""(
        SELECT fields FROM ({parsed_lines(table)})
        WHERE len(fields) > 1 ORDER BY file_name, line_no LIMIT 1
    )"""


def csv_pairs(table: str, header_sql: str | None = None) -> str:
    """Build a ``(basket_id, item)`` query that skips the header (by default the first record)."""
    return f"""
        SELECT fields[1] AS basket_id, fields[2] AS item FROM ({parsed_lines(table)})
        WHERE len(fields) > 1 AND fields != {header_sql or header_fields(table)}
    """


def transposed(pairs_sql: str) -> str:
    """Build a query that swaps the two columns of ``pairs_sql``."""
    return f"SELECT b AS basket_id, a AS item FROM ({pairs_sql}) t(a, b)"


def qualified_pairs(pairs_sql: str, row_filter: int) -> str:
    """Build a query for the pairs whose key has more than ``row_filter`` rows."""
    return f"""
        SELECT * FROM ({pairs_sql}) t(basket_id, item) WHERE basket_id IS NOT NULL AND item IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY basket_id) > {row_filter}
    """


def mined(
    source_sql: str, support: str, grouped: bool = False, extend_if: str = "true"
) -> str:
    """Build a WITH clause that mines (key, item) rows, or (group, key, item) rows if ``grouped``.

    ``support`` is a SQL expression for the minimum support in terms of the group's basket count
    ``n``. An ``itemset`` is extended with an ``item`` only where ``extend_if`` is true. The clause
    defines these CTEs, each with a group column ``grp``: ``members``, ``sizes``, ``items`` (all
    items with their supports), ``occurrences`` and ``frequent``.
    """
    return f"""
        WITH RECURSIVE members AS MATERIALIZED (
            SELECT DISTINCT * FROM (SELECT {"" if grouped else "0,"} * FROM ({source_sql}))
                t(grp, basket_id, item)
            WHERE grp IS NOT NULL AND basket_id IS NOT NULL AND item IS NOT NULL
        ), sizes AS MATERIALIZED (
            SELECT *, {support} AS needed
            FROM (SELECT grp, count(DISTINCT basket_id) AS n FROM members GROUP BY grp)
        ), items AS MATERIALIZED (
            SELECT grp, item, count(*) AS support FROM members GROUP BY grp, item
        ), common AS MATERIALIZED (
            SELECT grp, basket_id, item, needed
            FROM members JOIN items USING (grp, item) JOIN sizes USING (grp) WHERE support >= needed
        ), occurrences AS (
            SELECT grp, basket_id, [item] AS itemset FROM common
            UNION ALL
            SELECT grp, basket_id, list_append(itemset, item)
            FROM occurrences JOIN common USING (grp, basket_id)
            WHERE item > itemset[-1] AND {extend_if}
            QUALIFY count(*) OVER (PARTITION BY grp, itemset, item) >= needed
        ), frequent AS MATERIALIZED (
            SELECT grp, itemset, len(itemset) AS size, count(*) AS support
            FROM occurrences GROUP BY grp, itemset
        )
    """


def receipt_mining_ctes(support_divisor: int, extend_if: str = "true") -> str:
    """Build the :func:`mined` CTEs for receipts at support ``max(n / support_divisor, 7)``."""
    return mined(
        RECEIPT_ITEMS, f"greatest(n / {support_divisor}, 7)", extend_if=extend_if
    )


def select_frequent_itemsets(with_clause: str) -> str:
    """Append a SELECT of all frequent itemsets to a :func:`mined` clause."""
    return f"{with_clause} SELECT {FORMATTED_ITEMSET}, size, support FROM frequent"


def containing_baskets(itemsets_table: str, members_table: str = "members") -> str:
    """Build a query with one row per distinct ``itemset`` and basket that contains it."""
    return f"""
        SELECT grp, itemset, basket_id
        FROM (SELECT itemset, unnest(itemset) AS item FROM (SELECT DISTINCT itemset FROM {itemsets_table}))
        JOIN {members_table} USING (item)
        GROUP BY grp, itemset, basket_id HAVING count(*) = len(itemset)
    """


def supports(itemsets_table: str, members_table: str = "members") -> str:
    """Build a query for the ``support`` of each ``itemset`` per group, omitting zero counts."""
    return f"SELECT grp, itemset, count(*) AS support FROM ({containing_baskets(itemsets_table, members_table)}) GROUP BY ALL"
