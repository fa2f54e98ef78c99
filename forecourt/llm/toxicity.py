"""Toxicity scores from a factorization machine over hashed terms (Rendle, "Factorization Machines", 2010).

Each term has a linear weight and a small latent vector. A document's logit is the sum of a bias, its term weights
and the pairwise dot products of their latent vectors. These interactions let an insult score higher alongside the
mention of a group than on its own.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8

from forecourt.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    offsets_to_segment_ids,
    sum_segments,
)
from forecourt.llm.documents import doc_id, text
from forecourt.llm.staging import stage
from forecourt.llm.tasks import map_texts
from forecourt.llm.training import sample_labelled_documents, minimise
from forecourt.llm.words import Words
from forecourt.operators.sizing import repartition_across_cores

_IS_IN_TERM = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
_OTHER_SEPARATORS = r"[^\x00-\x7F\pL\pN\pM]"
_STEPS, _RATE, _BATCH_ROWS = 500, 0.1, 1024


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting a toxicity model.

    Training uses at most `sample_rows` untruncated labelled documents and hashes all their terms into
    2 ** `table_bits` buckets. Together these bound memory use on the machine that fits the model. A term whose
    G statistic is at least `least_evidence` has feature value 1. A document's remaining terms are scaled to unit
    L2 norm, so their weights and interactions can be learned without their sheer number causing overfitting.
    `weight_penalty` is the L1 penalty on the weights and `vector_penalty` the squared L2 penalty on the vectors.
    """

    sample_rows: int = 50_000
    table_bits: int = 18
    least_evidence: float = 7.0
    factors: int = 4
    weight_penalty: float = 0.05
    vector_penalty: float = 0.5


DEFAULT_TRAINING_CONFIG = TrainingConfig()


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted `bias` plus, per term hash, a `table` row (weight, then vector) and an `is_telling` significance flag."""

    bias: float
    table: np.ndarray
    is_telling: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and a `score` from 0 to 1 per document. Texts with no known terms use only the bias."""
        texts = repartition_across_cores(docs.select(doc_id(), "text"))
        return texts.select(
            "doc_id",
            map_texts(self._scores, "double", _valid_utf8_text()).alias("score"),
        )

    def _scores(self, texts: pa.Array) -> pa.Array:
        offsets, terms = _hash_terms(texts, len(self.table))
        term_params = self.table.take(terms, axis=0) * _compute_feature_values(
            self.is_telling[terms], offsets
        )
        return pa.array(_forward(self.bias, term_params, offsets)[0])


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    training: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in `labels`, using only their text as input.

    If either class is missing, training is skipped and every text scores the smoothed positive rate.
    """
    sample = repartition_across_cores(
        sample_labelled_documents(docs, labels, label_col, training.sample_rows)
    )
    n_buckets = 1 << training.table_bits
    terms_col = map_texts(
        lambda texts: pa.ListArray.from_arrays(*_hash_terms(texts, n_buckets)),
        "array<int>",
        _valid_utf8_text(),
    )
    rows = (
        stage(sample.select("lot", "label", terms_col.alias("terms")))
        .orderBy("lot", "terms")
        .toArrow()
    )
    offsets = lengths_to_offsets(pc.list_value_length(rows["terms"]).to_numpy())
    terms = pc.list_flatten(rows["terms"]).to_numpy()
    targets = rows["label"].to_numpy()
    is_significant = (
        _compute_g_statistics(offsets, terms, targets, n_buckets)
        >= training.least_evidence
    )
    is_seen = np.bincount(terms, minlength=n_buckets) > 0
    table = np.zeros((n_buckets, 1 + training.factors), np.float32)
    features = (is_seen.cumsum(dtype=np.int32) - 1)[terms]
    bias, table[is_seen] = _fit_parameters(
        offsets, features, targets, is_significant[is_seen], training
    )
    return ToxicityModel(bias, table, is_significant)


def _valid_utf8_text() -> Column:
    return make_valid_utf8(text())


def _hash_terms(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and the hashes of each text's distinct alphanumeric terms."""
    words = Words(
        pc.utf8_lower(pc.replace_substring_regex(texts, _OTHER_SEPARATORS, " ")),
        _IS_IN_TERM.take,
    )
    keys = np.sort(
        offsets_to_segment_ids(words.offsets) * n_buckets
        + (words.hashes % np.uint64(n_buckets)).view(np.int64)
    )
    doc_idx, terms = np.divmod(keys[run_start_mask(keys)], n_buckets)
    return doc_idx.searchsorted(np.arange(len(texts) + 1)).astype(
        np.int32
    ), terms.astype(np.int32)


def _compute_g_statistics(
    offsets: np.ndarray, terms: np.ndarray, labels: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Compute the G-test statistic of each term hash against the label."""

    def log_likelihood(positives: np.ndarray, totals: np.ndarray) -> np.ndarray:
        return sum(
            n * np.log(np.maximum(n, 1) / np.maximum(totals, 1))
            for n in (positives, totals - positives)
        )

    doc_freq = np.bincount(terms, minlength=n_buckets)
    positives = np.bincount(
        terms[np.repeat(labels == 1, np.diff(offsets))], minlength=n_buckets
    )
    split_loglik = log_likelihood(positives, doc_freq) + log_likelihood(
        labels.sum() - positives, len(labels) - doc_freq
    )
    return 2 * (split_loglik - log_likelihood(labels.sum(), len(labels)))


def _compute_feature_values(
    is_significant: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each term's feature value in its document, as a column vector."""
    scales = np.maximum(sum_segments(~is_significant, offsets - offsets[0]), 1) ** -0.5
    return np.where(is_significant, 1, np.repeat(scales, np.diff(offsets)))[:, None]


def _sum_by_group(
    values: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, column, n_groups) for column in values.T]
    )


def _forward(
    bias: float, term_params: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's score and latent vector sum, which gives all pairwise interactions in linear time."""
    unary = term_params[:, 0] - (term_params[:, 1:] ** 2).sum(axis=1) / 2
    totals = _sum_by_group(
        np.column_stack([unary, term_params[:, 1:]]),
        offsets_to_segment_ids(offsets),
        len(offsets) - 1,
    )
    log_odds = bias + totals[:, 0] + (totals[:, 1:] ** 2).sum(axis=1) / 2
    return np.exp(-np.logaddexp(0, -log_odds)), totals[:, 1:]


def _fit_parameters(
    offsets: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    is_significant: np.ndarray,
    training: TrainingConfig,
) -> tuple[float, np.ndarray]:
    """Fit the bias and parameter table by minimising the regularised log loss."""
    n_terms = len(is_significant)
    shape = (n_terms, 1 + training.factors)
    n_batches = -(-len(labels) // _BATCH_ROWS)
    prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    if not n_terms or labels.min() == labels.max():
        return prior, np.zeros(shape)

    def compute_gradient(params: np.ndarray, step: int) -> np.ndarray:
        start, end = (len(labels) * (step % n_batches + i) // n_batches for i in (0, 1))
        table = params[1:].reshape(shape)
        batch_features = features[offsets[start] : offsets[end]]
        values = _compute_feature_values(
            is_significant[batch_features], offsets[start : end + 1]
        )
        term_params = table.take(batch_features, axis=0) * values
        doc_idx = offsets_to_segment_ids(offsets[start : end + 1])
        scores, vector_sums = _forward(params[0], term_params, offsets[start : end + 1])
        errors = (scores - labels[start:end]) * n_batches
        grads = np.column_stack(
            [np.ones(len(batch_features)), vector_sums[doc_idx] - term_params[:, 1:]]
        ) * (errors[doc_idx, None] * values)
        penalty_grads = [
            training.weight_penalty * np.sign(table[:, 0]),
            2 * training.vector_penalty * table[:, 1:],
        ]
        return np.append(
            errors.sum(),
            _sum_by_group(grads, batch_features, n_terms)
            + np.column_stack(penalty_grads),
        )

    initial_params = np.append(prior, np.random.default_rng(0).normal(0, 0.01, shape))
    fitted_params = minimise(compute_gradient, initial_params, _STEPS, _RATE)
    return float(fitted_params[0]), fitted_params[1:].reshape(shape)
