"""Log-linear regression in which each categorical feature contributes a multiplicative factor."""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    exp,
    expr,
    lit,
    log,
)

from forecourt.operators.skew import skew_safe_join
from forecourt.workspace import materialize, materialize_if_large

# Number of most frequent categories whose factors are fitted jointly, in a single pass.
_JOINT_FACTORS = 2_000
# Shrink each factor towards 1 with this many neutral pseudo-observations to avoid overfitting rare categories.
_PRIOR_EXAMPLES = 1.0


@dataclass(frozen=True)
class LogLinearModel:
    """A fitted model with one factor per category of each feature in `traits`, regardless of cardinality.

    `pipeline` covers the most frequent categories. If there are more, `corrections` holds a lookup table per feature.
    """

    traits: Mapping[str, Column]
    pipeline: PipelineModel | None
    default: float
    corrections: Mapping[str, DataFrame]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Mapping[str, Column],
        target_col: str,
        default: float,
    ) -> "LogLinearModel":
        """Fit a model of `target_col`, which must be positive. If `df` is empty, the model predicts `default`.

        Rows with identical features are first aggregated into one weighted example, which does not change the fit.
        """
        examples = materialize(
            df.groupBy(
                *(feature.alias(name) for name, feature in features.items())
            ).agg(avg(log(target_col)).alias("label"), count("*").alias("weight"))
        )
        total_weight = examples.agg(F.sum("weight")).first()[0]
        if not total_weight:
            return cls(features, None, default, {})
        encoder = CountVectorizer(
            inputCol="_terms", outputCol="_features", vocabSize=_JOINT_FACTORS
        )
        regression = LinearRegression(
            featuresCol="_features",
            predictionCol="_logarithm",
            weightCol="weight",
            regParam=_PRIOR_EXAMPLES / total_weight,
            standardization=False,
            solver="normal",
        )
        training_df = examples.withColumn(
            "_terms", _terms({name: col(name) for name in features})
        )
        pipeline = Pipeline(stages=[encoder, regression]).fit(training_df)
        if pipeline.stages[1].numFeatures < _JOINT_FACTORS:
            return cls(features, pipeline, default, {})
        fitted_counts = Counter(
            term.partition("=")[0] for term in pipeline.stages[0].vocabulary
        )
        terms = (_term(name, col(name)).alias(name) for name in features)
        residuals = pipeline.transform(training_df).select(
            *terms, "weight", expr("label - _logarithm AS residual")
        )
        return cls(
            features,
            pipeline,
            default,
            _backfit(materialize(residuals), list(features), fitted_counts),
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as `output_col`. Unseen categories get a factor of 1."""
        if self.pipeline is None:
            return df.withColumn(output_col, lit(float(self.default)))
        predictions = self.pipeline.transform(
            df.withColumn("_terms", _terms(self.traits))
        )
        predictions = predictions.select(*df.columns, "_logarithm")
        for feature, offsets in self.corrections.items():
            with_term = materialize_if_large(predictions).withColumn(
                "_term", _term(feature, self.traits[feature])
            )
            corrected = expr("_logarithm + coalesce(_shift, 0) AS _logarithm")
            predictions = skew_safe_join(with_term, offsets, ["_term"]).select(
                *df.columns, corrected
            )
        return predictions.select(*df.columns, exp("_logarithm").alias(output_col))


def _backfit(
    residuals: DataFrame, features: list[str], fitted_counts: Counter
) -> dict[str, DataFrame]:
    """Backfit one feature at a time, moving the regularised mean residual of each `_term` into its `_shift`.

    Features with out-of-vocabulary terms are fitted first, then refitted after the others have been updated.
    """
    cardinalities = residuals.agg(*map(count_distinct, features)).first()
    partially_fitted = [
        feature
        for feature, cardinality in zip(features, cardinalities)
        if cardinality > fitted_counts[feature]
    ]
    mean_residual = expr(
        f"sum(weight * residual) / (sum(weight) + {_PRIOR_EXAMPLES}) AS _shift"
    )
    corrections = {}
    for feature in [
        *partially_fitted,
        *(feature for feature in features if feature not in partially_fitted),
        *partially_fitted,
    ]:
        residuals = materialize_if_large(residuals).withColumn("_term", col(feature))
        offsets = materialize(residuals.groupBy("_term").agg(mean_residual))
        residuals = skew_safe_join(residuals, offsets, ["_term"]).selectExpr(
            *features, "weight", "residual - _shift AS residual"
        )
        if feature in corrections:
            offsets = materialize(
                offsets.union(corrections[feature])
                .groupBy("_term")
                .agg(F.sum("_shift").alias("_shift"))
            )
        corrections[feature] = offsets
    return corrections


def _term(name: str, feature: Column) -> Column:
    return concat_ws("=", lit(name), feature.cast("string"))


def _terms(features: Mapping[str, Column]) -> Column:
    return array(*(_term(name, feature) for name, feature in features.items()))
