"""Jobs that train, evaluate and apply association rules and predictive models on receipts."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.execution.lineage import new_temp_path, save
from cobasket.mining.baskets import Baskets
from cobasket.mining.support import MinSupport
from cobasket.models.completion import CompletionModel
from cobasket.models.response import ResponseModel, customer_baskets
from cobasket.operators import contrasts, rules
from cobasket.plans import sql_parts as sql
from cobasket.plans.common import format_itemset_column, receipt_min_support
from cobasket.sources import retail
from cobasket.stores.versioned import VersionedTable


def _learn_rules(receipts: Baskets) -> DataFrame:
    return rules.association_rules(
        receipts, receipt_min_support(500), min_confidence=Fraction(1, 2)
    )


def _rules_sql(min_confidence: float) -> str:
    return f"""rules AS MATERIALIZED (
        SELECT rest.itemset AS antecedent, consequent, whole.support,
            whole.support / rest.support AS confidence
        FROM (SELECT *, unnest(itemset) AS consequent FROM frequent) whole
        JOIN frequent rest ON rest.itemset = list_filter(whole.itemset, lambda i: i != consequent)
        WHERE confidence >= {min_confidence}
    )"""


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules with at least 50% confidence from receipts."""
    return format_itemset_column(
        _learn_rules(retail.read_receipt_baskets(spark, data_dir)), "antecedent"
    )


ASSOCIATION_RULES_SQL = f"""{sql.receipt_mining_ctes(500)}, {_rules_sql(0.5)}
    SELECT array_to_string(antecedent, '|') AS antecedent, consequent, rules.support, confidence,
        confidence * n / items.support AS lift
    FROM rules JOIN items ON item = consequent JOIN sizes USING (grp)
"""


def rule_interest_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's leverage, conviction, Kulczynski measure and imbalance for ranking."""
    receipts = retail.read_receipt_baskets(spark, data_dir)
    return format_itemset_column(
        rules.with_interest_measures(_learn_rules(receipts), receipts.count),
        "antecedent",
    )


RULE_INTEREST_MEASURES_SQL = f"""{sql.receipt_mining_ctes(500)}, {_rules_sql(0.5)}
    SELECT array_to_string(antecedent, '|') AS antecedent, consequent, r.support, confidence,
        confidence * n / c.support AS lift,
        r.support / n - (a.support / n) * (c.support / n) AS leverage,
        (1 - c.support / n) / nullif(1 - confidence, 0) AS conviction,
        (confidence + r.support / c.support) / 2 AS kulczynski,
        abs(a.support - c.support) / (a.support + c.support - r.support) AS imbalance
    FROM rules r JOIN items c ON item = consequent JOIN sizes USING (grp)
    JOIN frequent a ON a.itemset = r.antecedent
"""


def productive_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rules that improve on the confidence of every more general rule by at least 0.05."""
    receipts = retail.read_receipt_baskets(spark, data_dir)
    all_rules = rules.association_rules(
        receipts, receipt_min_support(500), min_confidence=Fraction(0)
    )
    scored_rules = rules.with_improvement(all_rules)
    return format_itemset_column(
        scored_rules.where("confidence >= 0.5 AND round(improvement, 9) >= 0.05"),
        "antecedent",
    )


PRODUCTIVE_RULES_SQL = f"""{sql.receipt_mining_ctes(500)}, {_rules_sql(0)}
    SELECT array_to_string(r.antecedent, '|') AS antecedent, r.consequent, r.support, r.confidence,
        r.confidence * n / items.support AS lift,
        r.confidence - greatest(max(simpler.confidence), items.support / n) AS improvement
    FROM rules r JOIN items ON item = r.consequent JOIN sizes USING (grp)
    LEFT JOIN rules simpler ON simpler.consequent = r.consequent
        AND simpler.antecedent != r.antecedent AND list_has_all(r.antecedent, simpler.antecedent)
    GROUP BY r.antecedent, r.consequent, r.support, r.confidence, n, items.support
    HAVING r.confidence >= 0.5 AND round(improvement, 9) >= 0.05
"""


def rule_model_cart_suggestions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save and reload the association rules, then recommend the top 3 products per open cart."""
    rules_table = VersionedTable(
        spark, output or new_temp_path(spark, "rules"), rules.RULE_SCHEMA
    )
    rules_table.write(_learn_rules(retail.read_receipt_baskets(spark, data_dir)))
    suggestions = rules.suggest_items(
        rules_table.latest(), retail.read_cart_baskets(spark, data_dir), 3
    )
    return suggestions.withColumnsRenamed({"basket_id": "cart_id", "item": "sku"})


CART_SUGGESTIONS_SQL = f"""{sql.receipt_mining_ctes(500)}, {_rules_sql(0.5)}
    SELECT cart_id, row_number() OVER (PARTITION BY cart_id ORDER BY score DESC, sku) AS ordinal,
        sku, score
    FROM (
        SELECT cart_id, consequent AS sku, max(confidence) AS score FROM open_carts JOIN rules
        ON list_has_all(skus, antecedent) AND NOT list_contains(skus, consequent) GROUP BY ALL
    ) QUALIFY ordinal <= 3
"""


def rule_holdout_validation(
    spark: SparkSession, data_dir: str, split_date: str = "2025-10-01"
) -> DataFrame:
    """Mine rules from receipts first received before ``split_date`` and validate on later ones."""
    scans = retail.table(spark, data_dir, "till_scans").dropna(
        subset=["receipt_id", "sku"]
    )
    is_early = F.min("received_at") < F.lit(split_date).cast("timestamp_ntz")
    split_keys = save(
        scans.groupBy("receipt_id").agg(is_early).toDF("basket_id", "is_early")
    )
    receipts = Baskets.of(scans, "receipt_id", "sku")
    training, holdout = (
        receipts.restricted_to(split_keys.where(predicate))
        for predicate in ("is_early", "NOT is_early")
    )
    validated_rules = rules.validate_rules(
        _learn_rules(training).drop("support", "lift"), holdout
    )
    return format_itemset_column(validated_rules, "antecedent")


_RECEIPTS_BY_ARRIVAL_SQL = """
    SELECT DISTINCT receipt_id AS basket_id, sku AS item FROM till_scans
    WHERE receipt_id IS NOT NULL AND sku IS NOT NULL
    QUALIFY min(received_at) OVER (PARTITION BY receipt_id) {} '2025-10-01'
"""

RULE_HOLDOUT_VALIDATION_SQL = f"""
    {sql.mined(_RECEIPTS_BY_ARRIVAL_SQL.format("<"), "greatest(n / 500, 7)")}, {_rules_sql(0.5)},
    held_out AS (
        SELECT list(item) AS skus FROM ({_RECEIPTS_BY_ARRIVAL_SQL.format(">=")}) GROUP BY basket_id
    )
    SELECT array_to_string(antecedent, '|') AS antecedent, consequent, confidence,
        count(skus) AS n_fired, count(*) FILTER (list_contains(skus, consequent)) AS n_hits,
        n_hits / nullif(n_fired, 0) AS test_confidence
    FROM rules LEFT JOIN held_out ON list_has_all(skus, antecedent)
    GROUP BY rules.antecedent, consequent, confidence
"""


def basket_completion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a completion model and make top-5 predictions for each cart's held-out last product."""
    receipts = retail.read_receipt_baskets(spark, data_dir)
    model = CompletionModel.fit(receipts, MinSupport.one_in(50_000, at_least=3))
    carts = retail.table(spark, data_dir, "open_carts")
    carts = carts.selectExpr("cart_id AS basket_id", "skus AS items")
    return model.test(carts, 5).withColumnsRenamed(
        {"basket_id": "cart_id", "item": "sku"}
    )


def itemset_response_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a response model on mailing wave 1, save it and score the cards in wave 2."""
    output = output or new_temp_path(spark, "response-model")
    scans = retail.table(spark, data_dir, "till_scans")
    receipts = customer_baskets(scans, "card_no", "receipt_id", "sku")
    cards = retail.table(spark, data_dir, "cards").withColumnRenamed(
        "card_no", "customer"
    )
    labels = (
        cards.where("wave = 1").selectExpr("customer", "responded AS label").dropna()
    )
    ResponseModel.fit(receipts, labels, receipt_min_support(500)).save(output)
    scores = ResponseModel.load(spark, output).score(receipts, cards.where("wave = 2"))
    return scores.withColumnRenamed("customer", "card_no")


def responder_contrast_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets whose support differs between mailing responders and non-responders."""
    mailed_cards = retail.table(spark, data_dir, "cards")
    labels = mailed_cards.selectExpr("card_no AS basket_id", "responded AS label")
    card_baskets = retail.read_card_baskets(spark, data_dir)
    min_support = MinSupport.one_in(10, at_least=20)
    return format_itemset_column(
        contrasts.contrast_itemsets(card_baskets, labels, min_support, risk=0.05)
    )
