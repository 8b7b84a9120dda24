"""Mining, evaluating and applying association rules with a single consequent."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.execution.joins import lookup
from cobasket.execution.lineage import save
from cobasket.execution.ordering import top_n_per_group
from cobasket.functions.arithmetic import exact_product
from cobasket.mining.baskets import Baskets
from cobasket.mining.containment import count_support, match
from cobasket.mining.frequent import frequent_itemsets
from cobasket.mining.support import MinSupport

RULE_SCHEMA = "antecedent array<string>, consequent string, support bigint, confidence double, lift double"


def association_rules(
    baskets: Baskets, support: MinSupport, min_confidence: Fraction
) -> DataFrame:
    """Generate rules by splitting frequent itemsets into an ``antecedent`` and one ``consequent``.

    ``confidence`` is the fraction of baskets containing the antecedent that also contain the
    consequent. ``lift`` is the confidence divided by the consequent's relative support.
    """
    itemsets = save(frequent_itemsets(baskets, support))
    candidate_rules = (
        itemsets.frame.where("size > 1")
        .selectExpr("*", "explode(itemset) AS consequent")
        .selectExpr(
            "array_remove(itemset, consequent) AS antecedent", "consequent", "support"
        )
    )
    antecedents = itemsets.selectExpr(
        "itemset AS antecedent", "support AS n_antecedent"
    )
    items = itemsets.where("size = 1").selectExpr(
        "itemset[0] AS consequent", "support AS n_item"
    )
    confident_rules = lookup(candidate_rules, antecedents, "antecedent").where(
        exact_product("support", min_confidence.denominator)
        >= exact_product("n_antecedent", min_confidence.numerator)
    )
    return lookup(confident_rules, items, "consequent").selectExpr(
        "antecedent",
        "consequent",
        "support",
        "support / n_antecedent AS confidence",
        f"support / n_antecedent * {baskets.count} / n_item AS lift",
    )


def with_interest_measures(rules: DataFrame, n_baskets: int) -> DataFrame:
    """Add interest measures that separate strong rules from those with just a frequent consequent.

    ``leverage`` is the observed relative support minus that expected under independence.
    ``conviction`` is the ratio of expected to observed rule failures, or null if the rule never
    fails. ``kulczynski`` is the mean confidence of both directions, and ``imbalance`` measures
    their asymmetry from 0 to 1. The last two are null-invariant: baskets containing neither side
    do not affect them (Wu, Chen and Han, 2010).
    """
    reverse_confidence = f"lift * support / confidence / {n_baskets}"
    measures = {
        "leverage": f"support / {n_baskets} * (1 - 1 / lift)",
        "conviction": "try_divide(1 - confidence / lift, 1 - confidence)",
        "kulczynski": "(confidence + backwards) / 2",
        "imbalance": "abs(confidence - backwards) / (1 - (1 - confidence) * (1 - backwards))",
    }
    return rules.withColumn("backwards", F.expr(reverse_confidence)).selectExpr(
        *rules.columns, *(f"{sql} AS {name}" for name, sql in measures.items())
    )


def with_improvement(rules: DataFrame) -> DataFrame:
    """Add each rule's ``improvement`` (Bayardo, Agrawal and Gunopulos, 1999).

    Improvement is the rule's confidence minus the highest confidence of any proper subset of its
    antecedent, including the empty set, for the same consequent. ``rules`` must therefore have
    been mined with a minimum confidence of 0.
    """
    materialized = save(rules)
    subsets = materialized.frame.selectExpr(
        "*", "explode(sequence(0, shiftleft(1, size(antecedent)) - 2)) AS mask"
    ).selectExpr(
        "*", "filter(antecedent, (item, place) -> getbit(mask, place) = 1) AS part"
    )
    subrules = materialized.selectExpr(
        "antecedent AS part", "consequent", "confidence AS simpler"
    )
    return (
        lookup(subsets, subrules, ["part", "consequent"], "left")
        .groupBy(*rules.columns)
        .agg(
            F.expr(
                "confidence - max(coalesce(simpler, confidence / lift)) AS improvement"
            )
        )
    )


def validate_rules(rules: DataFrame, baskets: Baskets) -> DataFrame:
    """Evaluate rules on holdout baskets.

    Adds ``n_fired`` (baskets containing the antecedent), ``n_hits`` (those that also contain the
    consequent) and their ratio ``test_confidence``, which is null for a rule that never fires.
    """
    rule_itemset = F.expr("sort_array(array_append(antecedent, consequent))")
    evaluated = save(rules.withColumn("whole_set", rule_itemset)).frame
    itemsets = evaluated.selectExpr(
        "explode(array(antecedent, whole_set)) AS itemset"
    ).distinct()
    counts = save(count_support(baskets, itemsets))
    for itemset_col, count_col in (("antecedent", "n_fired"), ("whole_set", "n_hits")):
        evaluated = lookup(
            evaluated, counts.renamed(itemset_col, count_col), itemset_col
        )
    test_confidence = F.try_divide("n_hits", "n_fired").alias("test_confidence")
    return evaluated.select(*rules.columns, "n_fired", "n_hits", test_confidence)


def suggest_items(rules: DataFrame, baskets: Baskets, n: int) -> DataFrame:
    """Recommend the top ``n`` items not in each basket, by highest matching rule confidence."""
    matches = match(
        baskets, rules.selectExpr("antecedent AS itemset", "consequent", "confidence")
    )
    scored = (
        matches.hits_with("consequent", "confidence")
        .groupBy("basket_id", F.col("consequent").alias("item"))
        .agg(F.max("confidence").alias("score"))
        .join(baskets.members(), ["basket_id", "item"], "anti")
    )
    ranked = top_n_per_group(scored, ["basket_id"], [F.desc("score"), "item"], n)
    return ranked.select("basket_id", "ordinal", "item", "score")
