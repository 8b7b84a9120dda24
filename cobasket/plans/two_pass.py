"""Jobs that run two-pass mining on till scans, as individual steps and end to end."""

from pyspark.sql import DataFrame, SparkSession

from cobasket.execution.lineage import new_temp_path
from cobasket.mining.support import MinSupport
from cobasket.mining.two_pass import Chunking, TwoPassMining, compare_chunkings
from cobasket.plans import sql_parts as sql
from cobasket.plans.common import format_itemset_column
from cobasket.sources import retail
from cobasket.sources.report import read_report, write_report
from cobasket.stores.resumable import ResumableRun

_RECEIPT_SUPPORT = MinSupport.one_in(500, at_least=20)


def _mine_receipts_in_four_chunks(spark: SparkSession, data_dir: str) -> TwoPassMining:
    """Set up mining in four chunks regardless of skew, as these jobs report on this exact split."""
    receipts = retail.read_receipt_baskets(spark, data_dir)
    return TwoPassMining(
        receipts, _RECEIPT_SUPPORT, Chunking(4, hashed=False, guarded=False)
    )


_CHUNKS_SQL = sql.mined(
    "SELECT (receipt_id % 4 + 4) % 4, receipt_id, sku FROM till_scans",
    "(greatest(ceil(sum(n) OVER () / 500), 20)::BIGINT * n - 1) // sum(n) OVER () + 1",
    grouped=True,
)

_VERIFIED_SQL = f"""{_CHUNKS_SQL}, verified AS (
    SELECT itemset, len(itemset) AS size, n_chunks, count(*) AS support,
        count(*) >= (SELECT greatest(sum(n) / 500, 20) FROM sizes) AS is_frequent
    FROM (SELECT itemset, count(*) AS n_chunks FROM frequent GROUP BY itemset)
    JOIN ({sql.containing_baskets("frequent")}) USING (itemset) GROUP BY itemset, n_chunks
)"""


def chunk_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local support threshold for each of the four receipt chunks."""
    return _mine_receipts_in_four_chunks(spark, data_dir).thresholds()


CHUNK_THRESHOLDS_SQL = f"""{_CHUNKS_SQL}
    SELECT grp AS chunk, n AS n_baskets, needed::BIGINT AS threshold FROM sizes
"""


def chunk_local_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first pass: find the locally frequent itemsets in each chunk."""
    return format_itemset_column(
        _mine_receipts_in_four_chunks(spark, data_dir).local_itemsets()
    )


CHUNK_LOCAL_ITEMSETS_SQL = f"""{_CHUNKS_SQL}
    SELECT grp AS chunk, {sql.FORMATTED_ITEMSET}, size, support AS local_support FROM frequent
"""


def candidate_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the second pass: count each candidate's global support and flag false positives."""
    return format_itemset_column(
        _mine_receipts_in_four_chunks(spark, data_dir).verified_candidates()
    )


CANDIDATE_SUPPORT_SQL = f"""{_VERIFIED_SQL}
    SELECT {sql.FORMATTED_ITEMSET}, size, n_chunks, support, is_frequent FROM verified
"""


def report_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the report for both passes and read its lines back."""
    output = output or new_temp_path(spark, "report")
    write_report(
        _mine_receipts_in_four_chunks(spark, data_dir).verified_candidates(), output
    )
    return read_report(spark, output)


REPORT_TEXT_SQL = rf"""{_VERIFIED_SQL}, listed AS (
        SELECT section, size, string_agg(
            '(''' || array_to_string(itemset, ''', ''') || ''')', ',' ORDER BY itemset) AS line
        FROM verified JOIN (VALUES (1), (2)) t(section) ON section = 1 OR is_frequent
        GROUP BY section, size
    )
    SELECT row_number() OVER (ORDER BY section, place) AS line_no,
        replace(replace(line, chr(10), '\n'), chr(13), '\r') AS value
    FROM (
        SELECT section, 2 * size AS place, line FROM listed
        UNION ALL SELECT section, 2 * size - 1, '' FROM listed WHERE size > 1
        UNION ALL SELECT 1, 1, '' WHERE NOT EXISTS (FROM listed)
        UNION ALL VALUES (1, 0, 'Candidates:'), (2, -1, ''), (2, 0, 'Frequent Itemsets:')
    )
"""


def chunk_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count false-positive candidates for 1, 2, 4 and 8 chunks to help tune the chunk count."""
    receipts = retail.read_receipt_baskets(spark, data_dir)
    return compare_chunkings(receipts, _RECEIPT_SUPPORT, (2, 4, 8), hashed=False)


_ALL_CHUNKINGS_SQL = sql.mined(
    """
    SELECT [k, (receipt_id % k + k) % k], receipt_id, sku
    FROM till_scans, unnest([1, 2, 4, 8]) t(k)
    """,
    "(greatest(ceil(sum(n) OVER () / 4 / 500), 20)::BIGINT * n - 1) // (sum(n) OVER () // 4) + 1",
    grouped=True,
)

CHUNK_COUNT_SWEEP_SQL = f"""{_ALL_CHUNKINGS_SQL}
    SELECT n_chunks, size, count(*) AS n_candidates,
        count(*) FILTER (itemset NOT IN (SELECT itemset FROM frequent WHERE grp[1] = 1)) AS n_false,
        (SELECT needed::BIGINT FROM sizes WHERE grp[1] = 1) AS min_support
    FROM (SELECT DISTINCT grp[1] AS n_chunks, itemset, size FROM frequent) GROUP BY n_chunks, size
"""


def mining_resume_after_stop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mine card baskets in two runs, resuming only from the state saved in ``output``."""
    output = output or new_temp_path(spark, "resumable")

    def create_run() -> ResumableRun:
        card_baskets = retail.read_card_baskets(spark, data_dir)
        mining = TwoPassMining.first_safe(
            card_baskets, MinSupport.one_in(10, 20), chunk_counts=(2, 1)
        )
        return ResumableRun(mining, output)

    create_run().find_candidates()
    return format_itemset_column(create_run().finish())


CARD_ITEMSETS_SQL = sql.select_frequent_itemsets(
    sql.mined(sql.CARD_ITEMS, "greatest(n / 10, 20)")
)
