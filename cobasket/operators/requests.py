"""Batch execution of mining requests, given as raw string arguments, over the same input pairs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.execution.joins import lookup
from cobasket.execution.lineage import MaterializedFrame, save
from cobasket.mining.baskets import Baskets
from cobasket.mining.frequent import frequent_itemsets

_INTEGER_PATTERN = r"\A[0-9]{1,9}\z"

# Requests with equal values in these columns share the same baskets.
_VARIANT_COLUMNS = ["case_no", "row_filter"]


@dataclass(frozen=True)
class RequestResults:
    """The ``itemsets`` of every valid ``request_id``, and one ``summary`` row for every request."""

    itemsets: DataFrame
    summary: DataFrame


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse and validate the string columns ``case_no``, ``min_support`` and ``row_filter``.

    ``problem`` names the first failed check, or is null for a valid request. A null filter
    defaults to 0.
    """
    case_no, support, row_filter = map(F.col, ("case_no", "min_support", "row_filter"))
    checks = {
        "bad_case": case_no.isin("1", "2"),
        "bad_support": support.rlike(_INTEGER_PATTERN) & (support.try_cast("long") > 0),
        "bad_filter": row_filter.isNull()
        | (row_filter.rlike(_INTEGER_PATTERN) & (case_no == "1")),
    }
    errors = (
        F.when(is_valid, None).otherwise(name) for name, is_valid in checks.items()
    )
    return requests.select(
        "request_id",
        F.coalesce(*errors).alias("problem"),
        case_no.try_cast("int").alias("case_no"),
        support.try_cast("long").alias("min_support"),
        F.coalesce(row_filter.try_cast("int"), F.lit(0)).alias("row_filter"),
    )


def run_requests(requests: DataFrame, pairs: Baskets) -> RequestResults:
    """Run all valid requests in one batch. Case 1 uses the pairs as is; case 2 transposes them.

    Requests that share the same baskets are grouped and mined once at their lowest support.
    """
    parsed = save(validate_requests(requests))
    valid = parsed.frame.where("problem IS NULL")
    lowest_support = F.min("min_support").alias("min_support")
    variants = parsed.reduced_to(valid.groupBy(*_VARIANT_COLUMNS).agg(lowest_support))

    baskets = _build_variant_baskets(variants, pairs)
    mined = lookup(
        frequent_itemsets(baskets, variants), parsed.reduced_to(valid), _VARIANT_COLUMNS
    )
    frequent = mined.where("support >= min_support")
    itemsets = save(frequent.select("request_id", "itemset", "size", "support")).frame
    itemset_stats = itemsets.groupBy("request_id").agg(
        F.count("*").alias("n_itemsets"), F.max("size").alias("max_size")
    )
    metric_cols = ("n_baskets", "n_itemsets", "max_size")
    summary = (
        lookup(
            parsed.frame, parsed.reduced_to(baskets.counts()), _VARIANT_COLUMNS, "left"
        )
        .join(itemset_stats, "request_id", "left")
        .selectExpr(
            "request_id",
            "coalesce(problem, 'done') AS status",
            *(
                f"if(problem IS NULL, coalesce({name}, 0), NULL) AS {name}"
                for name in metric_cols
            ),
        )
    )
    return RequestResults(itemsets, summary)


def _build_variant_baskets(variants: MaterializedFrame, pairs: Baskets) -> Baskets:
    """Build each variant's baskets. Only filtered variants (always case 1) need row counts."""
    stack_expr = (
        "stack(2, 1, basket_id, item, 2, item, basket_id) AS (case_no, basket_id, item)"
    )
    stacked = pairs.rows.selectExpr(stack_expr)
    variants = variants.select(*_VARIANT_COLUMNS)
    unfiltered = lookup(stacked, variants.where("row_filter = 0"), "case_no")
    original = stacked.where("case_no = 1")
    keys = ["case_no", "basket_id"]
    counts = lookup(
        original.groupBy(*keys).count(), variants.where("row_filter > 0"), "case_no"
    )
    filtered = lookup(
        original, counts.where("count > row_filter").drop("count"), keys, reused=True
    )
    return Baskets(unfiltered.unionByName(filtered), _VARIANT_COLUMNS)
