"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and exact search with vantage-point trees.

Fingerprints are deduplicated, then sharded by a tree built from a small sample. Each fingerprint has one home shard
and also probes any lower-numbered shards within its search radius. Each shard indexes its own fingerprints in a tree
and streams the probes through it. The sample only affects shard balance, not which pairs are found.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lower,
    lpad,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from forecourt.llm.arrays import lengths_to_offsets, concat_ranges
from forecourt.llm.documents import (
    apply_copy_counts,
    id_sort_fields,
    document_key,
    text_bytes,
)
from forecourt.llm.memory import use_small_batches
from forecourt.llm.staging import stage
from forecourt.llm.tasks import as_list, chunks, map_texts, scan_groups
from forecourt.llm.vantage_trees import VantageTree, hamming_distances
from forecourt.operators.components import connected_components, spanning_edges
from forecourt.operators.sizing import repartition_across_cores
from forecourt.operators.skew import skew_safe_join

_SEED = 42
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_SAMPLED_PER_SHARD, _LARGEST_SAMPLE = 64, 1 << 20
_LEAF_SIZE, _QUERIES_AT_ONCE = 32, 1024

_PairArrays = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SimHash:
    """Matches documents whose fingerprints are within a Hamming distance of `max_distance`.

    Text is lowercased (A-Z only) and split on ASCII whitespace. Each shingle of `shingle_words` consecutive words is
    joined with spaces and hashed with XXH64. A fingerprint bit is set if it is set in more than half of the hashes.
    Shorter texts form a single shingle; null or blank text has fingerprint zero and is matched like any other.
    `shard_size` is the target number of fingerprints per shard, up to a limit of 16,384 shards.
    """

    shingle_words: int = 3
    max_distance: int = 2
    shard_size: int = 16_384

    def fingerprint(self, content: bytes) -> int:
        """Compute the fingerprint of a text as a signed 64-bit integer."""
        words = content.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        byte_counts = np.bincount(
            (hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)).ravel(),
            None,
            2048,
        )
        is_set = 2 * (byte_counts.reshape(8, 256) @ _BITS_OF_BYTE) > len(hashes)
        return int.from_bytes(
            np.packbits(is_set, bitorder="little"), "little", signed=True
        )

    def pairs_in_shard(self, rows: Iterator[tuple]) -> Iterator[_PairArrays]:
        """Yield matches among (shard, visits, fingerprint) rows. Home rows must come first; only they are buffered."""
        tree = None
        for is_probe, group in groupby(rows, itemgetter(1)):
            fingerprints = map(itemgetter(2), group)
            if not is_probe:
                fingerprints = np.fromiter(fingerprints, np.int64)
                tree = VantageTree(fingerprints.view(np.uint64), _LEAF_SIZE)
                indexed = np.concatenate(tree.leaves)
                sizes = np.fromiter(map(len, tree.leaves), np.int64)
                offsets = lengths_to_offsets(sizes)
            for chunk in chunks(fingerprints, _QUERIES_AT_ONCE) if tree else ():
                queries = np.array(chunk, np.int64).view(np.uint64)
                query_ids, leaves = tree.reach(queries, self.max_distance)
                left = np.repeat(queries[query_ids], sizes[leaves])
                right = indexed[concat_ranges(offsets[leaves], sizes[leaves])]
                is_match = (hamming_distances(left, right) <= self.max_distance) & (
                    is_probe or left < right
                )
                yield left[is_match], right[is_match]


def find_near_duplicates(docs: DataFrame, simhash: SimHash) -> DataFrame:
    """Return each document's `doc_id`, hex `fingerprint` and `component_id` (its connected component's minimum id).

    `kept` is true for exactly one row with that id per component, even if the input has duplicate rows.
    """
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return _compute_dedup_decisions(docs, simhash).select(
        "document.doc_id", fingerprint, "component_id", "kept"
    )


def drop_near_duplicates(docs: DataFrame, simhash: SimHash) -> DataFrame:
    """Return the rows of `docs` that `find_near_duplicates` marks as `kept`."""
    return apply_copy_counts(
        docs,
        _compute_dedup_decisions(docs, simhash).selectExpr(
            "document", "int(kept) AS copies"
        ),
    )


def find_near_pairs(fingerprints: DataFrame, simhash: SimHash) -> DataFrame:
    """Return each matching pair of distinct values in the bigint column `fingerprint` once, as `low` and `high`."""
    distinct_df = stage(fingerprints.select("fingerprint").dropna().distinct())
    pairs = _search_pairs(distinct_df, simhash, lambda left, right: (left, right))
    return pairs.selectExpr("least(one, other) AS low", "greatest(one, other) AS high")


def _compute_dedup_decisions(docs: DataFrame, simhash: SimHash) -> DataFrame:
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(map(simhash.fingerprint, as_list(texts)), pa.int64())

    use_small_batches(docs.sparkSession)
    # Row ids distinguish duplicate rows. They are stable once the table is materialized.
    row_id = monotonically_increasing_id().alias("row")
    fingerprint = map_texts(compute_fingerprints, "bigint", col("bytes")).alias(
        "fingerprint"
    )
    texts = repartition_across_cores(
        docs.select(document_key(), text_bytes().alias("bytes"))
    )
    hashed_docs = stage(texts.select("document", fingerprint, row_id))
    sort_key = struct(*id_sort_fields("document.doc_id"), "document.content", "row")
    distinct_df = stage(
        hashed_docs.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("n")
        )
    )

    edges = _search_pairs(distinct_df, simhash, spanning_edges)
    roots = stage(
        connected_components(
            edges.selectExpr("greatest(one, other) node", "least(one, other) root")
        )
    )
    members = roots.union(roots.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )
    duplicates = distinct_df.join(members, "fingerprint", "left").where(
        "n > 1 OR root IS NOT NULL"
    )
    duplicates = stage(duplicates.withColumn("root", coalesce("root", "fingerprint")))
    canonical_docs = stage(
        duplicates.groupBy("root").agg(F.min("first").alias("winner"))
    )
    canonical_lookup = stage(
        skew_safe_join(duplicates, canonical_docs, ["root"]).select(
            "fingerprint", "winner"
        )
    )
    return skew_safe_join(hashed_docs, canonical_lookup, ["fingerprint"]).selectExpr(
        "document",
        "fingerprint",
        "IF(winner IS NULL, document.doc_id, winner.doc_id) AS component_id",
        "coalesce(winner.row = row, true) AS kept",
    )


def _search_pairs(
    distinct_df: DataFrame,
    simhash: SimHash,
    reduce_fn: Callable[[np.ndarray, np.ndarray], _PairArrays],
) -> DataFrame:
    """Return matching fingerprints as `one` and `other`, applying `reduce_fn` to the pairs within each task."""
    tree = distinct_df.sparkSession.sparkContext.broadcast(
        _build_shard_tree(distinct_df, simhash)
    )

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            query_ids, shards = tree.value.reach(
                fingerprints.view(np.uint64), simhash.max_distance
            )
            home_shards = tree.value.home(fingerprints.view(np.uint64))[query_ids]
            rows = pa.record_batch(
                {
                    "shard": shards,
                    "visits": shards != home_shards,
                    "fingerprint": fingerprints[query_ids],
                }
            )
            yield rows.filter(shards <= home_shards)

    def search_shards(shards: Iterator[Iterator[tuple]]) -> Iterator[tuple]:
        for pairs in chain.from_iterable(map(simhash.pairs_in_shard, shards)):
            yield from zip(
                *(side.view(np.int64).tolist() for side in reduce_fn(*pairs))
            )

    sharded = distinct_df.select("fingerprint").mapInArrow(
        route_to_shards, "shard bigint, visits boolean, fingerprint bigint"
    )
    return scan_groups(
        sharded, search_shards, "one bigint, other bigint", "visits", "fingerprint"
    )


def _build_shard_tree(distinct_df: DataFrame, simhash: SimHash) -> VantageTree:
    stride = max(
        simhash.shard_size // _SAMPLED_PER_SHARD,
        distinct_df.count() // _LARGEST_SAMPLE + 1,
    )
    sample = distinct_df.select("fingerprint").where(
        pmod(xxhash64("fingerprint"), stride) == 0
    )
    points = sample.limit(2 * _LARGEST_SAMPLE).toArrow()["fingerprint"].to_numpy()
    return VantageTree(
        np.sort(points).view(np.uint64), min(simhash.shard_size, _SAMPLED_PER_SHARD)
    )
