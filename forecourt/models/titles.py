"""Predict brand and model from a title, using a decision list trained on the clean table.

Each unigram and bigram maps to the model it most often co-occurs with, along with a confidence score. A title
gets the model of its highest-confidence phrase. Storing one model per phrase keeps prediction to a single join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lower,
    max_by,
    posexplode_outer,
    split,
    struct,
    xxhash64,
)

from forecourt.functions.text import plain_words
from forecourt.operators.sizing import repartition_across_cores
from forecourt.operators.skew import skew_safe_join
from forecourt.schemas import MODEL_KEYS
from forecourt.workspace import materialize, materialize_if_large

# Added to the confidence denominator so that rare phrases can't get a high score.
_SMOOTHING_COUNT = 3
_MIN_CONFIDENCE = 0.25


def _extract_phrases(df: DataFrame, title: Column, *keep_cols: str) -> DataFrame:
    """Return the hash of each unigram and bigram in the title, with its starting word position as `place`."""
    tokens = repartition_across_cores(df.select(*keep_cols, "title")).select(
        *keep_cols, split(lower(title), " ").alias("words")
    )
    # With a non-outer posexplode, Spark would add a filter on the size of `words` and clean each title twice.
    return (
        tokens.select(
            *keep_cols, "words", posexplode_outer("words").alias("place", "word")
        )
        .where("word != ''")
        .selectExpr(
            *keep_cols,
            "place",
            "stack(2, xxhash64(word), xxhash64(word, ' ', get(words, place + 1))) AS phrase",
        )
    )


def learn_phrases(cars: DataFrame) -> DataFrame:
    """Return one row per predictive `phrase`, with its most frequent `model_id` and a `strength` score."""
    # Pack the confidence and a model ID tie-breaker into one integer, so the best phrase is found without a sort.
    strength_sql = (
        "shiftleft(bigint(confidence * 1e9), 32) + shiftrightunsigned(model_id, 32)"
    )
    return (
        _extract_phrases(cars.select("title", _model_id()), col("title"), "model_id")
        .groupBy("phrase", "model_id")
        .count()
        .groupBy("phrase")
        .agg(
            F.max(struct("count", "model_id")).alias("best"),
            F.sum("count").alias("uses"),
        )
        .selectExpr(
            "phrase",
            "best.model_id",
            f"best.count / (uses + {_SMOOTHING_COUNT}) AS confidence",
        )
        .where(col("confidence") >= _MIN_CONFIDENCE)
        .selectExpr("phrase", "model_id", f"{strength_sql} AS strength")
    )


def predict_models_from_titles(raw: DataFrame, cars: DataFrame) -> DataFrame:
    """Predict a brand and model for each raw row with a title, using the most frequent model if no phrase matches."""
    models = materialize_if_large(
        cars.groupBy(*MODEL_KEYS).count().select("*", _model_id())
    )
    fallback_model_id = models.agg(
        max_by("model_id", struct("count", *MODEL_KEYS))
    ).scalar()
    predictions = (
        skew_safe_join(
            _extract_phrases(raw, plain_words("title"), "row_id"),
            materialize(learn_phrases(cars)),
            ["phrase"],
        )
        .where("model_id IS NOT NULL OR place = 0")
        .groupBy("row_id")
        .agg(max_by("model_id", "strength").alias("model_id"))
        .withColumn("model_id", coalesce("model_id", fallback_model_id))
    )
    with_model_names = skew_safe_join(predictions, models, ["model_id"])
    return with_model_names.selectExpr(
        "row_id", "brand AS predicted_brand", "model AS predicted_model"
    )


def _model_id() -> Column:
    return xxhash64(*MODEL_KEYS).alias("model_id")
