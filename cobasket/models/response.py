"""Customer response classifier that uses purchased frequent itemsets as features."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.execution.constants import create_literal_df
from cobasket.execution.joins import lookup
from cobasket.execution.lineage import save
from cobasket.mining.baskets import Baskets
from cobasket.mining.containment import Matches, match, match_frequent
from cobasket.mining.support import MinSupport
from cobasket.stores.versioned import VersionedTable

# Store weights as decimals so that scores do not depend on summation order.
_WEIGHT_TYPE = "decimal(8, 4)"
_MODEL_SCHEMA = f"itemset array<string>, weight {_WEIGHT_TYPE}"

# Finite log-odds that represent certainty when all labels belong to one class.
_SATURATED_LOG_ODDS = 20.0


def customer_baskets(
    df: DataFrame, customer_col: str, visit_col: str, item_col: str
) -> Baskets:
    """Build one basket per customer and visit, with the key :class:`ResponseModel` expects."""
    key = F.struct(
        F.col(customer_col).alias("customer"), F.col(visit_col).alias("visit")
    )
    return Baskets.of(df.where(F.col(customer_col).isNotNull()), key, item_col)


@dataclass(frozen=True)
class ResponseModel:
    """A logistic regression with one ``weight`` per ``itemset``; the empty set is the intercept.

    A feature is active for a customer if any one of their baskets contains the whole itemset.
    """

    weights: DataFrame

    @classmethod
    def fit(
        cls,
        baskets: Baskets,
        labels: DataFrame,
        support: MinSupport,
        reg_param: float = 0.3,
    ) -> Self:
        """Mine all baskets and train on ``labels``, which has a boolean ``label`` per ``customer``.

        An itemset and its subsets are highly correlated features, so ``reg_param`` defaults to
        strong L2 regularisation.
        """
        matches = match_frequent(baskets, support, min_size=1).ranked("size", "itemset")
        features = (
            _deduplicate_customer_matches(matches)
            .ranks_per_basket()
            .toDF("customer", "patterns")
        )
        coefs = _fit_logistic_regression(
            labels.join(features, "customer", "left"), matches.sets.n_rows, reg_param
        )
        rank_weights = create_literal_df(
            labels.sparkSession, enumerate(coefs), "rank long, weight double"
        )
        weights = lookup(rank_weights, matches.sets, "rank", "left").selectExpr(
            "coalesce(itemset, array()) AS itemset",
            f"cast(weight AS {_WEIGHT_TYPE}) AS weight",
        )
        return cls(weights)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model version from ``path``."""
        return cls(VersionedTable(spark, path, _MODEL_SCHEMA).latest())

    def save(self, path: str) -> None:
        """Write the itemsets and their weights together as a new version under ``path``."""
        VersionedTable(self.weights.sparkSession, path, _MODEL_SCHEMA).write(
            self.weights
        )

    def score(self, baskets: Baskets, customers: DataFrame) -> DataFrame:
        """Predict the response probability of each given ``customer``, even without purchases."""
        matches = match(baskets, self.weights.where("size(itemset) > 0"))
        weight_sums = (
            _deduplicate_customer_matches(matches)
            .hits_with("weight")
            .groupBy(F.col("basket_id").alias("customer"))
            .agg(F.sum("weight").alias("evidence"))
        )
        intercept = self.weights.where("size(itemset) = 0").select("weight").scalar()
        log_odds = intercept + F.coalesce("evidence", F.lit(0))
        scored = customers.join(weight_sums, "customer", "left")
        return scored.select("customer", (1 / (1 + F.exp(-log_odds))).alias("score"))


def _deduplicate_customer_matches(matches: Matches) -> Matches:
    """Keep one match per customer and itemset, however many of their baskets contain it."""
    hits = matches.hits.selectExpr("basket_id.customer AS basket_id", "set_no")
    return Matches(matches.sets, hits.distinct())


def _fit_logistic_regression(
    examples: DataFrame, n_patterns: int, reg_param: float
) -> list[float]:
    """Fit on ``label`` and ``patterns``; return the intercept, then the weights in rank order."""
    tokens_expr = "cast(coalesce(patterns, array()) AS array<string>) AS names"
    training_data = save(examples.selectExpr("double(label) AS label", tokens_expr))
    if not training_data.n_rows:
        return [0.0]
    vocabulary = [str(rank) for rank in range(1, max(n_patterns, 1) + 1)]
    vectoriser = CountVectorizerModel.from_vocabulary(vocabulary, "names", "features")
    estimator = LogisticRegression(regParam=reg_param, family="binomial")
    model = estimator.fit(vectoriser.transform(training_data.frame))
    intercept = max(-_SATURATED_LOG_ODDS, min(model.intercept, _SATURATED_LOG_ODDS))
    return [intercept, *model.coefficients.toArray()[:n_patterns].tolist()]
