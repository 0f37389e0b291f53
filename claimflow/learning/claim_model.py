"""Predict claim outcomes from features available at submission time.

Provider, diagnosis and member have too high a cardinality for one coefficient per value, so they
are target encoded. Each value is represented by its historical deviation from the global mean,
shrunk towards zero when it has few claims. The encoding statistics are stored as tables, so they
scale with the data. A small generalised linear model combines them with the billed amount.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.claims import is_high_value
from claimflow.functions.money import zero_if_null
from claimflow.operators.joins import lookup_join
from claimflow.schemas import CLAIM_LOADS_SCHEMA
from claimflow.session import run_concurrently
from claimflow.sources.files import RecordLog
from claimflow.sources.scratch import materialize

# Smoothing strength per categorical column: the weight of the global mean, in number of claims.
PRIOR_CLAIMS = {"provider_id": 8, "diagnosis": 20, "member_id": 40}
FEATURES = [
    *(f"{name}_effect" for name in PRIOR_CLAIMS),
    "log_amount",
    "unbilled",
    "high_value",
]

# Minimal L2 penalty to keep the fit well defined with constant features or perfect separation.
_RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class ClaimModel:
    """A model persisted in ``folder``. Once fitted, any Spark session can use it for scoring."""

    spark: SparkSession
    folder: str

    def fit(self, claims: DataFrame, family: str) -> None:
        """Fit to the ``label`` column: 0 or 1 for ``binomial``, any number for ``gaussian``.

        ``claims`` is scanned several times, so it should be materialized. The folder must not
        already contain a model. If all labels are equal, the model predicts that value. If there
        are no claims, it predicts 0.
        """
        label = F.col("label")
        train_df = claims.select(*PRIOR_CLAIMS, "amount", label.cast("double"))
        mean, has_variance = train_df.agg(
            zero_if_null(F.avg(label)), F.min(label) < F.max(label)
        ).first()
        parameters = {"family": family, "mean": mean}
        if has_variance:
            train_df = train_df.withColumn("own", label - mean)
            store_stats = partial(self._store_statistics, train_df)
            run_concurrently(
                self.spark, [partial(store_stats, factor) for factor in PRIOR_CLAIMS]
            )
            parameters |= _fit_regression(
                self._with_features(train_df, leave_own_out=True), family
            )
        self._parameters.write(1, parameters)

    def score(self, claims: DataFrame) -> DataFrame:
        """Add a ``prediction`` column that is never null, even for unseen or null input values."""
        parameters = self._parameters.read(1)
        if "weights" not in parameters:
            return claims.withColumn("prediction", F.lit(parameters["mean"]))
        terms = [F.col(name) * weight for name, weight in parameters["weights"].items()]
        linear = sum(terms, F.lit(parameters["intercept"]))
        prediction = (
            1 / (1 + F.exp(-linear)) if parameters["family"] == "binomial" else linear
        )
        return self._with_features(claims).select(
            *claims.columns, prediction.alias("prediction")
        )

    @property
    def _parameters(self) -> RecordLog:
        return RecordLog(self.spark, f"{self.folder}/parameters")

    def _store_statistics(self, train_df: DataFrame, factor: str) -> None:
        aggregates = F.count("*").alias("seen"), F.sum("own").alias("deviation")
        train_df.groupBy(factor).agg(*aggregates).write.parquet(
            f"{self.folder}/{factor}"
        )

    def _with_features(
        self, claims: DataFrame, leave_own_out: bool = False
    ) -> DataFrame:
        """Add the feature columns. Training uses leave-one-out encoding to avoid target leakage."""
        num_claims = zero_if_null("seen")
        deviation = zero_if_null("deviation")
        if leave_own_out:
            num_claims = num_claims - 1
            deviation = deviation - F.col("own")
        for factor, prior_weight in PRIOR_CLAIMS.items():
            schema = (
                f"{factor} {CLAIM_LOADS_SCHEMA[factor]}, seen bigint, deviation double"
            )
            statistics = self.spark.read.schema(schema).parquet(
                f"{self.folder}/{factor}"
            )
            claims = (
                lookup_join(claims, statistics, [factor])
                .withColumn(f"{factor}_effect", deviation / (num_claims + prior_weight))
                .drop("seen", "deviation")
            )
        log_amount = F.log("amount")
        return claims.withColumns(
            {
                "log_amount": zero_if_null(log_amount),
                "unbilled": log_amount.isNull().cast("double"),
                "high_value": is_high_value().cast("double"),
            }
        )


def _fit_regression(train_df: DataFrame, family: str) -> dict:
    """Fit the generalised linear model and return its intercept and feature weights."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    regression = GeneralizedLinearRegression(
        family=family, regParam=_RIDGE_PENALTY, tol=1e-3
    )
    if family != "gaussian":
        # Non-Gaussian fits make multiple passes over the data, so materialize the features.
        train_df = materialize(train_df.select(*FEATURES, "label"), "features")
    model = regression.fit(assembler.transform(train_df))
    weights = dict(zip(FEATURES, model.coefficients.toArray().tolist(), strict=True))
    return {"intercept": model.intercept, "weights": weights}
