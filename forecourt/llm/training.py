"""Shared training utilities: bounded sampling of labelled documents and an optimiser."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, pmod, xxhash64

from forecourt.llm.documents import doc_id, text

_SAMPLE_HASH_RANGE = 1 << 40


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_ids: int
) -> DataFrame:
    """Sample up to `max_ids` labelled ids and return their documents' `text`, `label` and `lot` (a hash sort key).

    Sampling by id hash makes reruns deterministic. Null ids and labels other than 0 and 1 are ignored, and
    conflicting labels resolve to 1. The sampled ids are broadcast to avoid shuffling the documents.
    """
    valid_labels = labels.select(
        doc_id(), col(label_col).try_cast("int").alias("label")
    )
    valid_labels = valid_labels.where(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    ).withColumn("lot", pmod(xxhash64("doc_id"), _SAMPLE_HASH_RANGE))
    # Pre-filter so that only about twice the sample size reaches the task that selects the lowest hashes.
    candidates = valid_labels.where(
        col("lot")
        < min(
            _SAMPLE_HASH_RANGE,
            2 * max_ids * _SAMPLE_HASH_RANGE // max(1, valid_labels.count()),
        )
    )
    sample = (
        candidates.groupBy("lot", "doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy("lot", "doc_id")
        .limit(max_ids)
    )
    return (
        docs.select(doc_id(), text().alias("text"))
        .join(broadcast(sample), "doc_id")
        .drop("doc_id")
    )


def minimise(
    grad_fn: Callable[[np.ndarray, int], np.ndarray],
    initial_params: np.ndarray,
    n_steps: int,
    learning_rate: float,
) -> np.ndarray:
    """Run Adam (Kingma and Ba, 2015) on `grad_fn(params, step)`, decaying the learning rate linearly to zero."""
    params = initial_params.astype(float)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(n_steps):
        grad = grad_fn(params, step)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.999 * second_moment + 0.001 * grad**2
        direction = (
            first_moment
            / (1 - 0.9 ** (step + 1))
            / (np.sqrt(second_moment / (1 - 0.999 ** (step + 1))) + 1e-9)
        )
        params -= learning_rate * (1 - step / n_steps) * direction
    return params
