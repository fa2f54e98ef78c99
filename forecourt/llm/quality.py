"""Quality filters: count-based rules for short and repetitive documents, and a line classifier for boilerplate.

Words are delimited by ASCII whitespace. Lines are delimited by line feeds and must contain at least one word.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, make_valid_utf8, struct

from forecourt.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    split_at_offsets,
    sum_segments,
)
from forecourt.llm.documents import doc_id, text
from forecourt.llm.line_crf import LineCrf
from forecourt.llm.memory import use_small_batches
from forecourt.llm.staging import stage
from forecourt.llm.tasks import explode_texts, map_texts
from forecourt.llm.training import sample_labelled_documents
from forecourt.llm.words import Words, combined_hash, sliding_hash, sort_hashes
from forecourt.operators.sizing import repartition_across_cores

_IS_SYMBOL = np.array([chr(byte) in "#*$%&|<>" for byte in range(256)])

# Line features and their weights before training; positive indicates content. Shares are fractions of a line's words.
_PRIOR_WEIGHTS = {
    "always": 1.5,
    "log_words": 0.0,
    "ends_a_sentence": 0.5,
    "is_duplicate": -2.0,
    "share_with_symbols": -6.0,
    "share_without_letters": -3.0,
    "share_in_capitals": -3.0,
    "share_ending_in_several_marks": -3.0,
    "share_like_the_word_before": -6.0,
    "share_in_repeated_windows": -1.0,
}
DEFAULT_LINE_MODEL = LineCrf(np.array(list(_PRIOR_WEIGHTS.values())), np.eye(2))

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "content_words",
)
_METRICS_SCHEMA = f"struct<{', '.join(f'{name}: bigint' for name in _COUNT_COLUMNS)}, boilerplate_lines: array<bigint>>"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to be kept.

    It needs at least `fewest_words` words, with at most `most_repeated` percent of them in repeated word trigrams
    and at least the fraction `least_content` of them in content lines.
    """

    fewest_words: int = 50
    most_repeated: int = 50
    least_content: float = 0.5


DEFAULT_RULES = QualityRules()


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_rows: int = 5_000,
    most_lines: int = 250_000,
) -> LineCrf:
    """Fit the line classifier on up to `sample_rows` documents that `labels` marks as good (1) or bad (0).

    Lines inherit their document's label, except that if the prior weights already flag some lines of a bad document,
    its remaining lines are labelled as content. Documents are concatenated in hash order so that the model sees
    transitions between content and boilerplate. Returns `DEFAULT_LINE_MODEL` unless both classes are present.

    `most_lines` bounds driver memory: the sample is truncated after the document that reaches that many lines.
    """
    sample = repartition_across_cores(
        sample_labelled_documents(docs, labels, label_col, sample_rows)
    )
    texts = sample.select("lot", "label", make_valid_utf8("text").alias("text"))
    examples = stage(
        explode_texts(
            texts, _extract_line_features, "place int, features array<double>"
        )
    )
    line_counts = examples.groupBy("lot").count().toArrow().sort_by("lot")
    within_limit = lengths_to_offsets(line_counts["count"].to_numpy())[:-1] < most_lines
    max_sample_key = int(line_counts["lot"].to_numpy()[within_limit].max(initial=-1))
    lines = (
        examples.where(col("lot") <= max_sample_key)
        .orderBy("lot", "place", "features")
        .toArrow()
    )
    if len(lines["label"].unique()) < 2:
        return DEFAULT_LINE_MODEL
    features = pc.list_flatten(lines["features"]).to_numpy().reshape(len(lines), -1)
    sample_keys = lines["lot"].to_numpy()
    passes_prior = features @ DEFAULT_LINE_MODEL.weights > 0
    return DEFAULT_LINE_MODEL.refitted(
        features,
        lines["label"].to_numpy()
        | (passes_prior & np.isin(sample_keys, sample_keys[~passes_prior])),
    )


def assess_quality(
    docs: DataFrame, model: LineCrf, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return each document's `doc_id`, quality metrics and filter decisions, in one pass without a shuffle.

    The counts are `n_words`, `word_chars` (code points in words), `n_symbols` (any of #*$%&|<>), `n_dup_lines`
    (duplicates of an earlier line) and `n_repeat_words`. `base_failed` is true if the counts violate the rules, and
    `kept` is true if they pass and `content_share` meets the threshold. `boilerplate_lines` holds zero-based line
    numbers, counting blank lines. A text with no words has zero for every count and the share, and is not kept.
    """
    use_small_batches(docs.sparkSession)
    with_metrics = repartition_across_cores(docs.select(doc_id(), "text")).select(
        "doc_id", _compute_metrics(model).alias("measures")
    )
    metrics = col("measures")
    decisions = [
        decision.alias(name)
        for name, decision in _build_decision_columns(metrics, rules).items()
    ]
    counts = [metrics[name].alias(name) for name in _COUNT_COLUMNS[:-1]]
    return with_metrics.select(
        "doc_id", *counts, *decisions, "measures.boilerplate_lines"
    )


def drop_low_quality(
    docs: DataFrame, model: LineCrf, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows of `docs` that `assess_quality` marks as kept, unchanged."""
    use_small_batches(docs.sparkSession)
    rows = repartition_across_cores(docs.select(struct("*").alias("row"), "text"))
    return rows.where(
        _build_decision_columns(_compute_metrics(model), rules)["kept"]
    ).select("row.*")


def _build_decision_columns(metrics: Column, rules: QualityRules) -> dict[str, Column]:
    n_words = metrics.n_words
    base_failed = (n_words < rules.fewest_words) | (
        100 * metrics.n_repeat_words > rules.most_repeated * n_words
    )
    content_share = metrics.content_words / greatest(n_words, lit(1))
    return {
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= rules.least_content),
        "content_share": content_share,
    }


def _compute_metrics(model: LineCrf) -> Column:
    return map_texts(
        lambda texts: _Lines(texts).measures(model),
        _METRICS_SCHEMA,
        make_valid_utf8(text()),
    )


def _extract_line_features(texts: pa.Array) -> tuple:
    lines = _Lines(texts)
    return (
        offsets_to_segment_ids(lines.offsets),
        concat_ranges(0, np.diff(lines.offsets)),
        list(lines.features()),
    )


class _Lines:
    """The non-blank lines in a batch of texts. `offsets` marks the range of lines belonging to each text."""

    def __init__(self, texts: pa.Array):
        self._words = words = Words(texts)
        vocab_indices, self._ids = words.vocabulary()
        self._vocabulary = words.spelled(vocab_indices)
        line_starts, first_words = words.line_offsets()
        non_blank = np.flatnonzero(np.diff(first_words))
        self._word_offsets = np.append(first_words[non_blank], len(self._ids))
        first_lines = line_starts.searchsorted(words.text_offsets)
        self.offsets = non_blank.searchsorted(first_lines)
        text_indices = offsets_to_segment_ids(self.offsets)
        self._numbers = non_blank - first_lines[text_indices]
        line_codes = (
            split_at_offsets(words.data, line_starts)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
        self._is_duplicate = pd.Index(
            line_codes[non_blank] * len(texts) + text_indices
        ).duplicated()
        symbol_word_indices = words.ends.searchsorted(
            np.flatnonzero(_IS_SYMBOL.take(words.data)), side="right"
        )
        self._symbols = np.bincount(symbol_word_indices, minlength=len(self._ids))
        self._is_repeated = _in_repeated_windows(words)

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per line and columns in `_PRIOR_WEIGHTS` order."""
        vocabulary = self._vocabulary
        ids = self._ids
        n_words = np.diff(self._word_offsets)

        def share_per_line(word_mask: np.ndarray) -> np.ndarray:
            return sum_segments(word_mask, self._word_offsets) / n_words

        def map_to_words(vocab_values: pa.Array) -> np.ndarray:
            return vocab_values.to_numpy(zero_copy_only=False)[ids]

        n_trailing_marks = pc.subtract(
            pc.binary_length(vocabulary),
            pc.binary_length(pc.ascii_rtrim(vocabulary, "!?#*$%&")),
        )
        last_bytes = self._words.data[self._words.ends[self._word_offsets[1:] - 1] - 1]
        features = {
            "always": np.ones(len(n_words)),
            "log_words": np.log(n_words) / 5,
            "ends_a_sentence": np.isin(last_bytes, list(b'.!?"')),
            "is_duplicate": self._is_duplicate,
            "share_with_symbols": share_per_line(self._symbols > 0),
            "share_without_letters": share_per_line(
                ~map_to_words(pc.match_substring_regex(vocabulary, r"\pL"))
            ),
            "share_in_capitals": share_per_line(
                map_to_words(pc.utf8_is_upper(vocabulary))
            ),
            "share_ending_in_several_marks": share_per_line(
                map_to_words(pc.greater(n_trailing_marks, 1))
            ),
            "share_like_the_word_before": share_per_line(
                self._is_like_the_word_before()
            ),
            "share_in_repeated_windows": share_per_line(self._is_repeated),
        }
        return np.column_stack([features[name] for name in _PRIOR_WEIGHTS])

    def measures(self, model: LineCrf) -> pa.StructArray:
        """Return each text's counts and the line numbers that the model classifies as boilerplate."""
        words = self._words
        is_content = model.decode(self.features(), self.offsets)
        columns = [
            np.diff(words.offsets),
            sum_segments(
                pc.utf8_length(self._vocabulary).to_numpy()[self._ids], words.offsets
            ),
            sum_segments(self._symbols, words.offsets),
            sum_segments(self._is_duplicate, self.offsets),
            sum_segments(self._is_repeated, words.offsets),
            sum_segments(np.diff(self._word_offsets) * is_content, self.offsets),
            pa.ListArray.from_arrays(
                lengths_to_offsets(~is_content)[self.offsets],
                self._numbers[~is_content],
            ),
        ]
        return pa.StructArray.from_arrays(
            columns, [*_COUNT_COLUMNS, "boilerplate_lines"]
        )

    def _is_like_the_word_before(self) -> np.ndarray:
        equals_previous = np.diff(self._ids, prepend=-1) == 0
        equals_previous[self._word_offsets[:-1]] = False
        return equals_previous


def _in_repeated_windows(words: Words) -> np.ndarray:
    """Return a mask of the words covered by a trigram that occurs more than once in the same text."""
    text_indices = offsets_to_segment_ids(words.offsets)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    trigram_hashes, order = sort_hashes(
        combined_hash(text_indices[:-2], sliding_hash(words.hashes, 3))[starts]
    )
    duplicate_indices = np.flatnonzero(~run_start_mask(trigram_hashes))
    is_repeated = np.zeros(len(text_indices), bool)
    is_repeated[
        starts[order[np.append(duplicate_indices - 1, duplicate_indices)], None]
        + np.arange(3)
    ] = True
    return is_repeated
