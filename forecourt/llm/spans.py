"""Extract and remove byte ranges from texts. A span has an inclusive `start` and an exclusive `end`.

Only texts that pass a size-bounded Bloom filter are shuffled for the join with their spans. Span lists are never
broadcast: they compress so well that their on-disk size is a poor estimate of their memory usage.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, inline, struct
from pyspark.sql.types import StructType

from forecourt.llm.arrays import (
    concat_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    split_at_offsets,
)
from forecourt.llm.staging import stage
from forecourt.operators.bloom import apply_bloom_filter, split_by_bloom_filter

_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"


def extract_excerpts(texts: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Replace `document`, `start` and `end` in `spans_df` with the corresponding `excerpt` of `bytes` in `texts`.

    Spans are grouped by document, so each text is processed once regardless of how many spans it has.
    """
    extra_cols = [
        column
        for column in spans_df.columns
        if column not in ("document", "start", "end")
    ]
    span_lists = stage(
        spans_df.groupBy("document").agg(
            collect_list(struct("start", "end", *extra_cols)).alias("wanted")
        )
    )
    candidates = apply_bloom_filter(
        texts.select("document", "bytes"), span_lists, "document"
    )
    joined = candidates.join(span_lists.hint("merge"), "document").dropDuplicates(
        ["document"]
    )
    excerpt_expr = "substring(bytes, int(start) + 1, int(end - start)) AS excerpt"
    return joined.select("bytes", inline("wanted")).selectExpr(
        *extra_cols, excerpt_expr
    )


def remove_spans(texts: DataFrame, span_lists: DataFrame) -> DataFrame:
    """Remove spans from each text, returning `document`, `n_bytes`, the merged spans `removed` and the bytes `kept`.

    `span_lists` must have at most one row per `document`, holding the `spans` to remove, which may overlap. Its other
    columns are passed through, and are null for texts with no matching row.
    """
    span_lists = stage(span_lists)
    sized_texts = texts.selectExpr(
        "document", "bigint(length(bytes)) AS n_bytes", "bytes"
    )
    candidates, unmatched = split_by_bloom_filter(sized_texts, span_lists, "document")
    joined = candidates.join(span_lists.hint("merge"), "document", "left")
    joined = joined.select(
        *(column for column in joined.columns if column not in ("bytes", "spans")),
        "bytes",
        "spans",
    )
    schema = StructType(
        [
            *joined.schema.fields[:-2],
            *StructType.fromDDL(f"removed {_SPANS_SCHEMA}, kept binary"),
        ]
    )

    def remove_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for *extra_cols, contents, spans in (batch.columns for batch in batches):
            yield pa.record_batch(
                [*extra_cols, *_remove_spans_batch(contents, spans)], schema.names
            )

    unchanged = unmatched.selectExpr(
        "document",
        "n_bytes",
        f"CAST(array() AS {_SPANS_SCHEMA}) AS removed",
        "bytes AS kept",
    )
    return joined.mapInArrow(remove_from_batches, schema).unionByName(
        unchanged, allowMissingColumns=True
    )


def _remove_spans_batch(
    texts: pa.Array, spans: pa.ListArray
) -> tuple[pa.Array, pa.Array]:
    data, offsets = concat_texts(texts)
    # Pad the offsets so that spans from adjacent texts are never merged.
    padded_offsets = offsets + np.arange(len(offsets))
    shifts = np.repeat(padded_offsets[:-1], spans.value_lengths().fill_null(0))
    starts, ends = (
        np.sort(spans.flatten().field(name).to_numpy() + shifts)
        for name in ("start", "end")
    )
    is_gap = np.append(starts, padded_offsets[-1]) > np.append(-1, ends)
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]
    span_offsets = starts.searchsorted(padded_offsets)
    text_ids = offsets_to_segment_ids(span_offsets)
    merged = pa.StructArray.from_arrays(
        [starts - padded_offsets[text_ids], ends - padded_offsets[text_ids]],
        ["start", "end"],
    )

    lengths = np.diff(
        np.column_stack([starts - text_ids, ends - text_ids]).ravel(),
        prepend=0,
        append=len(data),
    )
    kept_bytes = data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
    kept_offsets = offsets - lengths_to_offsets(ends - starts)[span_offsets]
    return pa.ListArray.from_arrays(span_offsets, merged), split_at_offsets(
        kept_bytes, kept_offsets
    ).cast(texts.type)
