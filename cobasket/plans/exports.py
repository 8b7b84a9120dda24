"""Jobs that write, mine and ingest CSV exports, and run mining requests against them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.execution.lineage import new_temp_path
from cobasket.execution.ordering import with_global_row_number
from cobasket.functions.itemsets import label
from cobasket.mining.baskets import Baskets
from cobasket.mining.support import MinSupport
from cobasket.mining.two_pass import Chunking, TwoPassMining
from cobasket.operators.requests import run_requests
from cobasket.plans import sql_parts as sql
from cobasket.sources import csv_exports, retail
from cobasket.sources.itemset_table import publish_itemsets
from cobasket.sources.report import require_replaceable_report, write_report
from cobasket.stores.pair_export import PairExport
from cobasket.stores.pair_store import PairStore


def mine_exports(
    spark: SparkSession,
    exports_path: str,
    output: str,
    support: int,
    *,
    transposed: bool = False,
    row_filter: int | None = None,
    n_chunks: int = 1,
    has_header: bool = True,
) -> DataFrame:
    """Mine the CSV exports, write the report to ``output`` and return the frequent itemsets.

    :param support: minimum number of baskets that must contain an itemset for it to be frequent.
    :param transposed: key the baskets by the second field instead of the first.
    :param row_filter: mine only keys with more records than this. The report of a filtered run has
        no blank line between its sections.
    :param n_chunks: affects only the candidates in the report. A single chunk is fastest and still
        uses the whole cluster; its candidates are exactly the frequent itemsets. A chunk count
        that gives any chunk a support threshold of 1 is rejected.
    """
    min_support = MinSupport(support)
    chunking = Chunking(n_chunks)
    require_replaceable_report(spark, output)
    baskets = _read_export_baskets(
        spark, exports_path, has_header, transposed, row_filter
    )
    verified = TwoPassMining(baskets, min_support, chunking).verified_candidates()
    candidates = with_global_row_number(
        verified, [F.desc("is_frequent"), "size", "itemset"]
    )
    write_report(candidates, output, gap=row_filter is None)
    frequent = candidates.frame.where("is_frequent")
    return frequent.select(
        "ordinal", "size", label("itemset").alias("label"), "support"
    )


def mine_exports_in_chunks(
    spark: SparkSession,
    exports_path: str,
    output: str,
    support: int,
    chunk_counts: Sequence[int],
    *,
    transposed: bool = False,
    row_filter: int | None = None,
    has_header: bool = True,
) -> DataFrame:
    """Like :func:`mine_exports`, but use the first safe chunk count in ``chunk_counts``.

    Return every candidate with its exact support and the selected ``chunk_count``.
    """
    min_support = MinSupport(support)
    require_replaceable_report(spark, output)
    baskets = _read_export_baskets(
        spark, exports_path, has_header, transposed, row_filter
    )
    mining = TwoPassMining.first_safe(baskets, min_support, chunk_counts)
    candidates = with_global_row_number(
        mining.verified_candidates(), ["size", "itemset"]
    )
    write_report(candidates, output, gap=row_filter is None)
    chunk_count = F.lit(mining.chunking.n_chunks).cast("long").alias("chunk_count")
    return candidates.frame.select(
        "ordinal",
        "size",
        label("itemset").alias("label"),
        "support",
        "is_frequent",
        chunk_count,
    )


def _read_export_baskets(
    spark: SparkSession,
    exports_path: str,
    has_header: bool,
    transposed: bool,
    row_filter: int | None,
) -> Baskets:
    baskets = csv_exports.read_baskets(spark, exports_path, has_header).saved()
    if transposed:
        baskets = baskets.transposed()
    return baskets if row_filter is None else baskets.with_more_rows_than(row_filter)


def pairs_csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export till scans to CSV keyed by day and card, then read back each pair's row count."""
    export = PairExport(spark, output or new_temp_path(spark, "export"))
    export.write(retail.table(spark, data_dir, "till_scans"))
    return export.baskets().members()


CARD_DAY_PAIRS_SQL = r"""
    SELECT scanned_at::DATE || '-' || card_no AS basket_id, sku AS item,
        count(DISTINCT scan_id) AS n_rows
    FROM till_scans WHERE scanned_at IS NOT NULL AND NOT regexp_matches(card_no || sku, '[\n\r]')
    GROUP BY ALL
"""


def ingest_exports(spark: SparkSession, exports_path: str, output: str) -> DataFrame:
    """Ingest new export files into the store at ``output`` and return each stored pair's count."""
    store = PairStore(spark, output)
    store.load(exports_path)
    return store.pair_counts()


def mining_requests_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate and run mining requests on the visit exports, with a subdirectory per valid one."""
    requests = retail.table(spark, data_dir, "mining_requests")
    results = run_requests(
        requests, retail.read_visitor_baskets(spark, data_dir).saved()
    )
    empty_result_ids = results.summary.where("n_itemsets = 0").select("request_id")
    publish_itemsets(
        results.itemsets,
        output or new_temp_path(spark, "requests"),
        split_by="request_id",
        empty_parts=(request_id for (request_id,) in empty_result_ids.collect()),
    )
    return results.summary


_CHECKED_REQUESTS_SQL = """
    SELECT *, CASE
        WHEN coalesce(case_no, '') NOT IN ('1', '2') THEN 'bad_case'
        WHEN NOT regexp_full_match(coalesce(min_support, ''), '[0-9]{1,9}')
            OR regexp_full_match(min_support, '0+') THEN 'bad_support'
        WHEN NOT regexp_full_match(row_filter, '[0-9]{1,9}')
            OR (row_filter IS NOT NULL AND case_no = '2') THEN 'bad_filter'
        ELSE 'done' END AS status
    FROM mining_requests
"""

_REQUESTED_PAIRS_SQL = f"""
    SELECT request_id, if(case_no = '1', basket_id, item) AS k, if(case_no = '1', item, basket_id)
    FROM ({_CHECKED_REQUESTS_SQL}) JOIN ({sql.csv_pairs("visit_lines")}) ON status = 'done'
    QUALIFY count(*) OVER (PARTITION BY request_id, k) > coalesce(try_cast(row_filter AS INT), 0)
"""

_REQUESTED_SUPPORT_SQL = """
    (SELECT try_cast(min_support AS INT) FROM mining_requests WHERE request_id = grp)
"""

MINING_REQUESTS_RUN_SQL = f"""
    {sql.mined(_REQUESTED_PAIRS_SQL, _REQUESTED_SUPPORT_SQL, grouped=True)}
    SELECT request_id, status,
        if(status = 'done', coalesce(max(n), 0), NULL) AS n_baskets,
        if(status = 'done', count(itemset), NULL) AS n_itemsets,
        if(status = 'done', coalesce(max(size), 0), NULL) AS max_size
    FROM ({_CHECKED_REQUESTS_SQL})
    LEFT JOIN sizes ON sizes.grp = request_id LEFT JOIN frequent ON frequent.grp = request_id
    GROUP BY request_id, status
"""
