"""Mix sources to target weights, interleaving them so that the weights hold over any range of the output.

Each source is shuffled once per epoch and split into blocks with a fixed word count. The unit interval is divided
among the sources in proportion to their targets, and each output slot is assigned to the source whose interval
contains the next van der Corput point. A source's k-th slot receives its k-th block.

Only built-in DataFrame functions are used, so no Python runs on executors. Texts are scanned once, to count words.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from forecourt.llm.documents import WORD_PATTERN, apply_copy_counts, document_key, text
from forecourt.llm.staging import stage


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    `weights` must be positive. A mapping sets the weight per source and excludes unlisted sources; a sequence is
    assigned round-robin to the sources in code point order, nulls last. The total word budget is `share` times the
    input word count. Each source is capped at `epochs` times its own word count, and the excess is redistributed to
    the others by weight. `sources_per_task` limits how many sources are broadcast or sorted in a single task; it
    does not affect the result.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    epochs: int = 1
    block_words: int = 2048
    seed: int = 0
    sources_per_task: int = 100_000


class DataMix:
    """A weighted mix of `docs` by their `source` column. Null is a valid source; documents with no words are skipped.

    All shuffling is hash-based, so results are deterministic regardless of input partitioning.
    """

    def __init__(self, docs: DataFrame, config: MixConfig):
        self._docs, self._recipe = docs, config
        size = regexp_count(text(), lit(WORD_PATTERN)).cast("bigint").alias("size")
        # Row IDs distinguish duplicate rows. They are stable once the table is staged.
        row_id = monotonically_increasing_id().alias("row")
        # Wrap the source in a struct to make it a null-safe join key.
        source = struct(col("source").cast("string").alias("name")).alias("source")
        doc_sizes = stage(docs.select(document_key("source"), source, size, row_id))
        sources = stage(
            doc_sizes.groupBy("source").agg(
                F.sum("size").alias("source_size"), count("*").alias("n_docs")
            )
        )
        self._n_sources = sources.count()
        self._sources = stage(
            self._with_blocks(self._with_targets(self._with_weights(sources)))
        )
        self._sized = doc_sizes.join(self._joinable(self._sources), "source")

    def schedule(self) -> DataFrame:
        """Return the mix schedule: one row per run of `n_words` words of a document, beginning at word `start`.

        The run is placed at `offset` in output block `slot`. Also returns `doc_id`, `source` and `epoch`. Only the
        last block of a source can be partial, so that the source meets its target word count exactly.
        """
        columns = (
            "document.doc_id",
            "source.name AS source",
            "epoch",
            "start",
            "n_words",
        )
        return self._runs().selectExpr("slot", "offset", *columns)

    def usage(self) -> DataFrame:
        """Return each document's `doc_id`, `size` and words `taken`, with its `source`, `source_size` and `target`."""
        words_taken = self._runs().groupBy("row").agg(F.sum("n_words").alias("taken"))
        columns = (
            "document.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
        )
        return self._sized.join(words_taken, "row", "left").selectExpr(
            *columns, "source.name AS source"
        )

    def documents(self) -> DataFrame:
        """Return each input row in full, once per epoch in which at least half of its words are sampled."""
        epoch_usage = (
            self._runs()
            .groupBy("row", "epoch", "size")
            .agg(F.sum("n_words").alias("taken"))
        )
        row_copies = epoch_usage.groupBy("row").agg(
            count_if(2 * col("taken") >= col("size")).alias("copies")
        )
        copy_counts = self._sized.join(row_copies, "row", "left").selectExpr(
            "document", "coalesce(copies, 0) AS copies"
        )
        return apply_copy_counts(self._docs, copy_counts, "source")

    def _with_weights(self, sources: DataFrame) -> DataFrame:
        weights = self._recipe.weights
        name = col("source.name")
        if isinstance(weights, Mapping):
            weight_cases = (
                when(name.eqNullSafe(source), float(weight))
                for source, weight in weights.items()
            )
            return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
        ranked = self._with_earlier_sums(sources, [name.isNull(), name], rank=lit(1))
        return ranked.withColumn(
            "weight", lit(list(map(float, weights)))[col("rank") % len(weights)]
        )

    def _with_targets(self, sources: DataFrame) -> DataFrame:
        """Add each source's `target` by water-filling. Sources saturate in order of capacity per weight. Assuming that
        only the first k are saturated gives a lower bound on the level (words per unit of weight) that is exact for
        the true k, so the level is the maximum over all k.
        """
        weight = col("weight")
        capacity = when(weight > 0, col("source_size") * self._recipe.epochs).otherwise(
            0
        )
        total_words, total_weight = (
            total or 0
            for total in sources.agg(F.sum("source_size"), F.sum(weight)).first()
        )
        order_by = [try_divide(capacity, weight), col("source")]
        cumulative = self._with_earlier_sums(
            sources.where(weight > 0), order_by, full_words=capacity, full_weight=weight
        )
        level = try_divide(
            total_words * self._recipe.share - col("full_words"),
            total_weight - col("full_weight"),
        )
        return sources.withColumn(
            "target",
            least(capacity, weight * (cumulative.agg(F.max(level)).first()[0] or 0.0)),
        )

    def _with_blocks(self, sources: DataFrame) -> DataFrame:
        n_blocks = expr(
            f"(quota + {self._recipe.block_words - 1}) DIV {self._recipe.block_words}"
        )
        block_counts = sources.withColumn(
            "quota", F.round("target").cast("bigint")
        ).withColumn("n_blocks", n_blocks)
        return self._with_earlier_sums(
            block_counts, [col("source")], first_block=col("n_blocks")
        )

    def _slots(self) -> DataFrame:
        """Map each `slot` to its `block`, with blocks numbered globally across sources.

        Scaling the van der Corput points by a power of two turns them into bit-reversed integers; points beyond the
        last block are skipped. The number of preceding points below any bound then has a closed form, so a slot can
        be ranked within its source without a window function, regardless of source size.
        """
        n_blocks = self._sources.agg(F.sum("n_blocks")).first()[0] or 0
        bits = max(1, (n_blocks - 1).bit_length())
        point_sql = " | ".join(
            f"(((id >> {bit}) & 1) << {bits - 1 - bit})" for bit in range(bits)
        )

        def count_preceding_below(bound: str) -> Column:
            # Clearing a set bit of `id` and letting the lower bits vary gives points spaced 2^step apart.
            counts = (
                f"((id >> {bits - step}) & 1) * (({bound} - point % {1 << step - 1}L + {(1 << step) - 1}L) >> {step})"
                for step in range(1, bits + 1)
            )
            return expr(" + ".join(counts))

        # Match points to sources with a binned range join, using about one bin per source.
        bin_size = n_blocks // max(1, self._n_sources) + 1
        block_ranges = self._sources.where("n_blocks > 0").selectExpr(
            "first_block",
            "first_block + n_blocks AS end_block",
            f"explode(sequence(first_block DIV {bin_size}, (first_block + n_blocks - 1) DIV {bin_size})) AS cell",
        )
        points = self._docs.sparkSession.range(1 << bits).selectExpr(
            "id", f"{point_sql} AS point"
        )
        rank = count_preceding_below("end_block") - count_preceding_below("first_block")
        return (
            points.withColumn("cell", expr(f"point DIV {bin_size}"))
            .join(self._joinable(block_ranges), "cell")
            .where("first_block <= point AND point < end_block")
            .select(
                count_preceding_below(f"{n_blocks}L").alias("slot"),
                (col("first_block") + rank).alias("block"),
            )
        )

    def _shuffled(self) -> DataFrame:
        """Return one row per document and started epoch, with its word offset in the shuffled source as `before`.

        The running sum over an epoch of n documents is split into sqrt(n) buckets of about sqrt(n) documents, so no
        single task processes a whole source.
        """
        epochs = expr("explode(sequence(0, int((quota - 1) DIV source_size))) AS epoch")
        bucketed = (
            self._sized.where("size > 0 AND quota > 0")
            .select(
                "source",
                "document",
                "row",
                "size",
                "quota",
                "first_block",
                "n_docs",
                epochs,
            )
            .withColumn("lot", xxhash64(lit(self._recipe.seed), "epoch", "document"))
            .withColumn("pile", pmod("lot", ceil(sqrt("n_docs"))))
        )
        bucket_keys = ["source", "epoch", "pile"]
        buckets = bucketed.groupBy(*bucket_keys).agg(F.sum("size").alias("size"))
        buckets = buckets.select(
            *bucket_keys,
            _exclusive_running_sum(col("size"), ["source"], ["epoch", "pile"]).alias(
                "before"
            ),
        )
        offset_in_bucket = _exclusive_running_sum(
            col("size"), bucket_keys, ["lot", "document", "row"]
        )
        return bucketed.join(buckets, bucket_keys).withColumn(
            "before", col("before") + offset_in_bucket
        )

    def _runs(self) -> DataFrame:
        block_words = self._recipe.block_words
        return (
            self._shuffled()
            .where("before < quota")
            .withColumn("reach", least(col("before") + col("size"), "quota"))
            .selectExpr(
                "*",
                f"explode(sequence(before DIV {block_words}, (reach - 1) DIV {block_words})) AS rank",
            )
            .withColumns(
                {
                    "block": expr("first_block + rank"),
                    "begin": expr(f"greatest(before, rank * {block_words})"),
                }
            )
            .withColumn(
                "n_words", expr(f"least(reach, (rank + 1) * {block_words}) - begin")
            )
            .withColumns(
                {"start": expr("begin - before"), "offset": col("begin") % block_words}
            )
            .join(self._slots().hint("merge"), "block")
        )

    def _joinable(self, per_source: DataFrame) -> DataFrame:
        return (
            broadcast(per_source)
            if self._n_sources <= self._recipe.sources_per_task
            else per_source
        )

    def _with_earlier_sums(
        self, sources: DataFrame, order_by: list[Column], **values: Column
    ) -> DataFrame:
        """Add an exclusive running sum of each value, ordered by `order_by` and computed per range partition."""
        n_partitions = self._n_sources // self._recipe.sources_per_task + 1
        partitioned = (
            sources.repartitionByRange(n_partitions, *order_by)
            if n_partitions > 1
            else sources.coalesce(1)
        )
        partitioned = partitioned.withColumns({"range": spark_partition_id(), **values})
        local_sums = {
            name: _exclusive_running_sum(col(name), ["range"], order_by)
            for name in values
        }
        if n_partitions == 1:
            return partitioned.withColumns(local_sums)
        partitioned = stage(partitioned)
        totals = partitioned.groupBy("range").agg(
            *(F.sum(name).alias(name) for name in values)
        )
        offsets = struct(
            *(
                _exclusive_running_sum(col(name), [], ["range"]).alias(name)
                for name in values
            )
        ).alias("carried")
        global_sums = {
            name: local_sum + col("carried")[name]
            for name, local_sum in local_sums.items()
        }
        return (
            partitioned.join(totals.select("range", offsets), "range")
            .withColumns(global_sums)
            .drop("carried")
        )


def _exclusive_running_sum(
    value: Column, partition_by: list[str], order_by: list
) -> Column:
    preceding_rows = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(preceding_rows), lit(0))
