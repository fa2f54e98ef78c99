"""Deduplicate paragraphs with MinHash LSH (Broder, 1997; Leskovec et al., "Mining of Massive Datasets").

Each line is a paragraph. Exact duplicates are collapsed first. The remaining paragraphs become candidate pairs if
their MinHash signatures share a band, and are linked if the exact Jaccard similarity of their shingles meets the
threshold. Only the first paragraph of each connected component is kept.

Line-level comparison misses passages copied into the middle of a line or spread over short lines. To catch these,
content-defined excerpts are also treated as paragraphs (closed syncmers; Edgar, 2021). They must match exactly, and
each match is then extended word by word to the boundaries of its passage.

Lines of any length are compared, but short lines such as headings can repeat without having been copied. They are
removed only as part of a duplicate run that is at least as long as an excerpt or covers the whole document.
"""

from collections.abc import Iterator
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    first,
    floor,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    least,
    length,
    lit,
    map_from_entries,
    max_by,
    min_by,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from forecourt.llm.documents import (
    WORD_PATTERN,
    id_sort_fields,
    document_key,
    text_bytes,
)
from forecourt.llm.minhash import (
    PARAGRAPH_COLUMNS,
    SEGMENT_COLUMNS,
    WINDOW_COLUMNS,
    MinHash,
)
from forecourt.llm.spans import remove_spans, extract_excerpts
from forecourt.llm.staging import stage, stage_and_cleanup
from forecourt.llm.tasks import explode_texts, scan_groups
from forecourt.operators.bloom import apply_bloom_filter, split_by_bloom_filter
from forecourt.operators.components import connected_components
from forecourt.operators.sizing import repartition_across_cores
from forecourt.operators.skew import skew_safe_join

DEFAULT_MINHASH = MinHash()

# Minimum size counted per paragraph in a block, so that blocks are bounded in row count as well as in bytes.
_MIN_WEIGHT = 2048
_BLOCK_COUNT_THRESHOLD = 8


def find_duplicate_paragraphs(
    docs: DataFrame, minhash: MinHash = DEFAULT_MINHASH
) -> DataFrame:
    """Return each duplicated paragraph's `doc_id`, `start` and `end` (UTF-8 byte offsets), and whether it is `kept`.

    `keep_id` and `keep_start` identify its component by the retained paragraph, the first by ID and position. A short
    line is included only if it is removed or is the retained copy of a removed line.
    """
    duplicates = _find_duplicate_spans(minhash, _select_text_bytes(docs)).where(
        "is_paragraph"
    )
    return duplicates.select(
        "document.doc_id", "start", "end", "keep_id", "keep_start", "kept"
    )


def remove_duplicate_paragraphs(
    docs: DataFrame, minhash: MinHash = DEFAULT_MINHASH
) -> DataFrame:
    """Return each document's `doc_id`, its deduplicated `text` and the byte spans that were `removed`.

    `n_duplicates` counts its paragraphs that have a duplicate, `n_removed` counts the bytes removed, and `keep_ids`
    lists the documents holding the retained copies. Duplicate rows count as one document and get the same result.
    """
    texts = _select_text_bytes(docs)
    is_removed = ~col("kept")
    span = struct("start", "end")
    n_duplicates = (
        size(collect_set(when(col("is_paragraph"), span)))
        .cast("bigint")
        .alias("n_duplicates")
    )
    spans = collect_set(when(is_removed, span)).alias("spans")
    keep_ids = sort_array(collect_set(when(is_removed, col("keep_id")))).alias(
        "keep_ids"
    )
    duplicates_by_doc = (
        _find_duplicate_spans(minhash, texts)
        .groupBy("document")
        .agg(n_duplicates, spans, keep_ids)
    )
    return remove_spans(texts, duplicates_by_doc).selectExpr(
        "document.doc_id",
        "coalesce(n_duplicates, 0) AS n_duplicates",
        "bigint(n_bytes - length(kept)) AS n_removed",
        "removed",
        "coalesce(keep_ids, array()) AS keep_ids",
        "string(kept) AS text",
    )


def _select_text_bytes(docs: DataFrame) -> DataFrame:
    return docs.select(document_key(), text_bytes().alias("bytes"))


def _find_duplicate_spans(minhash: MinHash, texts: DataFrame) -> DataFrame:
    """Return the paragraphs and match extensions to remove, along with the paragraphs `kept` in their place."""
    matches = stage_and_cleanup(
        lambda: _find_matching_paragraphs(minhash, texts)
    ).withColumn("is_paragraph", lit(True))
    extensions = stage_and_cleanup(lambda: _edges(minhash, texts, matches)).withColumn(
        "is_paragraph", lit(False)
    )
    duplicates = matches.where("NOT kept").select(extensions.columns).union(extensions)
    short_removed = stage(_filter_to_long_runs(minhash, duplicates))
    removed = (
        duplicates.where(col("n_words") >= minhash.fewest_words)
        .select(short_removed.columns)
        .union(short_removed)
    )
    short_originals = (
        removed.where(col("first.n_words") < minhash.fewest_words)
        .select("first")
        .distinct()
    )
    doc_key = struct("first.doc_id", "first.content")
    short_kept = short_originals.select(
        doc_key, "first.start", "first.end", "first", lit(True), lit(True)
    )
    long_kept = matches.where(
        col("kept") & (col("n_words") >= minhash.fewest_words)
    ).select(removed.columns)
    spans = removed.union(short_kept).union(long_kept)
    return spans.withColumns(
        {"keep_id": col("first.doc_id"), "keep_start": col("first.start")}
    )


def _edges(minhash: MinHash, texts: DataFrame, matches: DataFrame) -> DataFrame:
    """Extend matches by finding runs of repeated windows next to the outermost matched excerpts of each passage.

    Windows are compared around every occurrence of such an excerpt, since the first may contain only part of the
    passage. A window starts at every word, so windows are shuffled as segments (`stretch`), and only the first of a
    set of identical segments is expanded into windows.
    """
    seeds = matches.where("before + after > 0")
    doc_window = Window.partitionBy("document").orderBy("word")

    def is_extendable(neighbour: Column) -> Column:
        has_gap = F.abs(neighbour.over(doc_window) - col("word")) > minhash.fewest_words
        return col("is_periodic") | coalesce(has_gap, lit(True))

    sides = {
        "leftward": is_extendable(lag("word")),
        "rightward": is_extendable(lead("word")),
    }
    outermost = (
        seeds.where("NOT kept").withColumns(sides).where("leftward OR rightward")
    )
    to_extend = stage(
        outermost.groupBy("root").agg(*(F.max(side).alias(side) for side in sides))
    )
    extend_left, extend_right = (
        (col(side) | col("is_periodic")).cast("int") for side in sides
    )
    start = (col("start") - extend_left * col("before")).alias("start")
    end = (col("end") + extend_right * col("after")).alias("end")
    word = greatest(col("word") - extend_left * minhash.context_words, lit(0)).alias(
        "word"
    )
    contexts = skew_safe_join(seeds, to_extend, ["root"], "inner").select(
        "document", "text_words", start, end, word
    )
    bounds = (
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("word").alias("word"),
    )
    merged = (
        _assign_run_ids(contexts, col("start"), col("end"))
        .groupBy("document", "text_words", "run")
        .agg(*bounds)
    )
    context_spans = merged.selectExpr(
        "document",
        "start",
        "end",
        "struct(document, start, word, text_words) AS context",
    )

    exploded = explode_texts(
        extract_excerpts(texts, context_spans), minhash.stretches, SEGMENT_COLUMNS
    )
    position_columns = (
        "context.document",
        *_to_document_offsets("context.start", "context.word"),
        "context.text_words",
    )
    segments = stage(
        exploded.select(
            "stretch", "n_words", "anchor", "anchor_uses", *position_columns
        )
    )
    repeated_runs = stage_and_cleanup(
        lambda: _find_repeated_runs(minhash, texts, segments)
    )
    matched_segments = skew_safe_join(segments, repeated_runs, ["stretch"], "inner")
    runs = matched_segments.select(
        "document", "start", "word", "text_words", inline("runs")
    )
    extensions = runs.select(
        "document",
        *_to_document_offsets("start", "word"),
        "n_words",
        "text_words",
        "first",
    )
    return extensions.where(~_is_in_first_copy(minhash)).withColumn("kept", lit(False))


def _find_repeated_runs(
    minhash: MinHash, texts: DataFrame, segments: DataFrame
) -> DataFrame:
    """Return the `runs` of potentially repeated windows per distinct segment, each with its `first` occurrence.

    Identical windows share an anchor, so a segment with the only use of its anchor repeats in full or not at all.
    """
    position = struct(
        *id_sort_fields("document.doc_id"),
        "document.content",
        "start",
        "end",
        "word",
        "n_words",
    )
    grouped = segments.groupBy("stretch", "anchor", "anchor_uses")
    distinct_segments = stage(
        grouped.agg(F.min(position).alias("origin"), count("*").alias("copies"))
    )
    shared_anchors = (
        distinct_segments.groupBy("anchor")
        .agg(F.sum("anchor_uses").alias("uses"))
        .where("uses > 1")
    )
    candidates, isolated = split_by_bloom_filter(
        distinct_segments, stage(shared_anchors.select("anchor")), "anchor"
    )
    full_run_sql = "0 AS from_byte, origin.end - origin.start AS to_byte, 0 AS from_word, origin.n_words, origin AS first"
    exact_duplicates = isolated.where("copies > 1").selectExpr(
        "stretch", f"array(struct({full_run_sql})) AS runs"
    )
    return _find_runs_by_window(
        minhash, texts, candidates.select("stretch", "origin", "copies")
    ).union(exact_duplicates)


def _find_runs_by_window(
    minhash: MinHash, texts: DataFrame, distinct_segments: DataFrame
) -> DataFrame:
    """Compute the `_find_repeated_runs` result for `distinct_segments` by comparing their individual windows."""
    doc_key = struct("origin.doc_id", "origin.content").alias("document")
    excerpts = extract_excerpts(
        texts, distinct_segments.select("*", doc_key, "origin.start", "origin.end")
    )
    exploded = explode_texts(excerpts, minhash.windows, WINDOW_COLUMNS)
    window_size = lit(minhash.fewest_words).alias("n_words")
    position = struct(
        "origin.no_id",
        "origin.doc_id",
        "origin.content",
        *_to_document_offsets("origin.start", "origin.word"),
        window_size,
    )
    windows = stage(exploded.withColumn("place", position).drop("origin")).withColumn(
        "key", xxhash64("root")
    )

    # A window that appears only once across the distinct segments is its own first occurrence.
    candidates, singletons = split_by_bloom_filter(
        windows,
        stage(windows.groupBy("key").count().where("count > 1").select("key")),
        "key",
    )
    first_occurrences = stage(
        candidates.groupBy("root").agg(F.min("place").alias("first"))
    )
    columns = "stretch", "from_byte", "to_byte", "from_word"
    matched = skew_safe_join(
        candidates.select("root", *columns), first_occurrences, ["root"], "inner"
    ).drop("root")
    resolved = matched.union(singletons.where("copies > 1").select(*columns, "place"))

    # All windows in a segment overlap, so any subset of them forms one contiguous span.
    aligned = resolved.groupBy(
        "stretch",
        "first.doc_id",
        "first.content",
        expr("first.word - from_word AS shift"),
    )
    min_aggs = (F.min(name).alias(name) for name in ("from_byte", "from_word", "first"))
    n_words = (F.max("from_word") - F.min("from_word") + minhash.fewest_words).alias(
        "n_words"
    )
    runs = aligned.agg(*min_aggs, F.max("to_byte").alias("to_byte"), n_words)
    run = struct("from_byte", "to_byte", "from_word", "n_words", "first")
    return runs.groupBy("stretch").agg(collect_list(run).alias("runs"))


def _to_document_offsets(start_col: str, word_col: str) -> list[Column]:
    """Convert excerpt-relative offsets to document-level `start`, `end` and `word`, given the excerpt's position."""
    expressions = (
        f"{start_col} + from_byte AS start",
        f"{start_col} + to_byte AS end",
        f"{word_col} + from_word AS word",
    )
    return list(map(expr, expressions))


def _filter_to_long_runs(minhash: MinHash, duplicates: DataFrame) -> DataFrame:
    """Return the short `duplicates` whose contiguous run covers at least `fewest_words` or the whole document."""
    is_removable = (col("n_words") < minhash.fewest_words) & ~_is_in_first_copy(minhash)
    line = when(
        is_removable, struct("start", "end", "first", "kept", "is_paragraph")
    ).alias("line")
    spans = duplicates.select("document", "word", "n_words", "text_words", line)
    run_window = Window.partitionBy("document", "run")
    end = col("word") + col("n_words")
    run_words = F.max(end).over(run_window) - F.min("word").over(run_window)
    with_run_words = _assign_run_ids(spans, col("word"), end).withColumn(
        "run_words", run_words
    )
    is_long = col("run_words") >= least(lit(minhash.fewest_words), "text_words")
    return with_run_words.where(is_long & isnotnull("line")).select(
        "document", "line.*"
    )


def _assign_run_ids(spans: DataFrame, start: Column, end: Column) -> DataFrame:
    """Assign the same `run` ID to adjacent or overlapping `spans` within a document (gaps and islands)."""
    doc_window = Window.partitionBy("document").orderBy(start)
    prev_max_end = F.max(end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return spans.withColumn("opens", start > prev_max_end).withColumn(
        "run", count_if("opens").over(doc_window)
    )


def _is_in_first_copy(minhash: MinHash) -> Column:
    """Check if a span starts in the retained copy, the first `fewest_words`, since periodic text overlaps itself."""
    is_same_document = col("document") == struct("first.doc_id", "first.content")
    return is_same_document & (col("word") < col("first.word") + minhash.fewest_words)


def _find_matching_paragraphs(minhash: MinHash, texts: DataFrame) -> DataFrame:
    """Return paragraphs that have an exact or near duplicate, with their component's `root` and `first` occurrence."""
    paragraphs = stage(
        explode_texts(
            repartition_across_cores(texts), minhash.paragraphs, PARAGRAPH_COLUMNS
        )
    )
    components = _find_components(minhash, texts, paragraphs.where("size(bands) > 0"))
    # Find candidate duplicates with a compact join key, then confirm them using the full digest.
    key = xxhash64("digest").alias("key")
    roots = map_from_entries(collect_list(struct(F.hex("digest"), "root")))
    duplicate_keys = paragraphs.groupBy(key).count().where("count > 1")
    candidate_keys = stage(
        duplicate_keys.join(
            components.groupBy(key).agg(roots.alias("roots")), "key", "full"
        )
    )
    candidates = apply_bloom_filter(
        paragraphs.select("*", key), candidate_keys, "key"
    ).join(candidate_keys, "key")
    members = candidates.withColumn(
        "root", expr("coalesce(roots[hex(digest)], digest)")
    )
    return _with_first_occurrence(
        stage(members.select("root", *paragraphs.drop("digest", "bands").columns))
    )


def _with_first_occurrence(members: DataFrame) -> DataFrame:
    """Return `members` whose `root` occurs at multiple positions, adding the `first` one and flagging it as `kept`."""
    position = struct(
        *id_sort_fields("document.doc_id"),
        "document.content",
        "start",
        "end",
        "word",
        "n_words",
    )
    bounds = members.groupBy("root").agg(
        F.min(position).alias("first"), F.max(position).alias("last")
    )
    first_occurrences = stage(bounds.where("first != last").drop("last"))
    return skew_safe_join(members, first_occurrences, ["root"], "inner").withColumn(
        "kept", position == col("first")
    )


def _find_components(minhash: MinHash, texts: DataFrame, lines: DataFrame) -> DataFrame:
    """Map the `digest` of each line that has a near duplicate to the `root` of its connected component.

    Lines that collide in a band form an LSH bucket. Large buckets are split into blocks that are verified
    independently. With few blocks, each line also probes every later block. With many, the bucket's shortest line
    acts as a hub and probes them all; lines still outside the largest component then probe the blocks that may
    contain a match. In both cases, no link between colliding lines is lost.
    """
    weight = greatest(col("end") - col("start"), lit(_MIN_WEIGHT))
    distinct_lines = lines.groupBy("digest").agg(first("bands").alias("bands"))
    buckets = distinct_lines.select(explode("bands").alias("bucket"))
    shared_buckets = stage(
        buckets.groupBy("bucket").count().where("count > 1").select("bucket")
    )
    candidates = apply_bloom_filter(
        lines.select(explode("bands").alias("bucket"), "digest"),
        shared_buckets,
        "bucket",
    )
    collisions = stage(
        candidates.distinct().join(shared_buckets, "bucket", "left_semi")
    )

    example = F.min(struct("document", "start", "end", weight.alias("weight"))).alias(
        "example"
    )
    examples = (
        apply_bloom_filter(lines, collisions, "digest").groupBy("digest").agg(example)
    )
    colliding_examples = examples.join(collisions.select("digest").distinct(), "digest")
    excerpts = stage(
        extract_excerpts(texts, colliding_examples.select("digest", "example.*"))
    )
    with_sizes = collisions.join(
        excerpts.select("digest", "weight", length("excerpt").alias("size")), "digest"
    )
    n_blocks = least(ceil(F.sum("weight") / minhash.block_bytes), count("*")).alias(
        "n_blocks"
    )
    hub = min_by("digest", struct("size", "digest")).alias("hub")
    large_buckets = stage(
        with_sizes.groupBy("bucket").agg(n_blocks, hub).where("n_blocks > 1")
    )
    block = pmod(xxhash64("bucket", "digest"), coalesce("n_blocks", lit(1)))
    members = skew_safe_join(collisions, large_buckets, ["bucket"]).withColumn(
        "block", block
    )

    has_many_blocks = col("n_blocks") > _BLOCK_COUNT_THRESHOLD
    hub_probes = large_buckets.where(has_many_blocks).selectExpr(
        "bucket", "explode(sequence(0, n_blocks - 1)) AS block", "hub AS digest"
    )
    probing_members = members.where(
        ~has_many_blocks & (col("block") < col("n_blocks") - 1)
    )
    probes = hub_probes.union(
        probing_members.selectExpr(
            "bucket", "explode(sequence(block + 1, n_blocks - 1))", "digest"
        )
    )
    roots = stage(
        connected_components(
            _build_similarity_edges(
                minhash, members, probes, excerpts, among_residents=True
            )
        )
    )
    if not hub_probes.isEmpty():
        skewed_members = stage(
            members.where(has_many_blocks).select("bucket", "block", "digest")
        )
        probes = stage(
            _find_cross_block_candidates(minhash, skewed_members, roots, excerpts)
        )
        probed_members = skewed_members.join(probes, ["bucket", "block"], "left_semi")
        cross_block_edges = _build_similarity_edges(
            minhash, probed_members, probes, excerpts, among_residents=False
        )
        roots = stage(connected_components(roots.union(cross_block_edges)))
    return roots.union(roots.select("root", "root").distinct()).toDF("digest", "root")


def _build_similarity_edges(
    minhash: MinHash,
    members: DataFrame,
    probes: DataFrame,
    excerpts: DataFrame,
    among_residents: bool,
) -> DataFrame:
    """Build edges between similar lines in each block. Identical blocks from different bands are verified once."""
    member_entries, probe_entries = (
        df.select(
            "bucket",
            "block",
            struct(lit(is_probe).alias("visits"), "digest").alias("seat"),
        )
        for df, is_probe in ((members, False), (probes, True))
    )
    blocks = member_entries.groupBy("bucket", "block").agg(
        sort_array(collect_list("seat")).alias("seats")
    )
    blocks = blocks.withColumn("cell", xxhash64("seats"))
    entries = blocks.dropDuplicates(["cell", "seats"]).select("cell", inline("seats"))
    entries = entries.union(
        probe_entries.join(blocks.drop("seats"), ["bucket", "block"]).select(
            "cell", "seat.*"
        )
    )

    def verify_groups(
        groups: Iterator[Iterator[tuple]],
    ) -> Iterator[tuple[bytes, bytes]]:
        return chain.from_iterable(
            minhash.verify(group, among_residents) for group in groups
        )

    rows = entries.join(excerpts, "digest").select(
        "cell", "visits", "digest", "weight", "excerpt"
    )
    edges = scan_groups(
        rows, verify_groups, "one binary, other binary", "visits", "digest"
    ).where("one != other")
    return edges.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    ).distinct()


def _find_cross_block_candidates(
    minhash: MinHash, members: DataFrame, roots: DataFrame, excerpts: DataFrame
) -> DataFrame:
    """Find the other blocks to probe for each line outside its bucket's largest component.

    Similar lines must share one of their rarest shingles (prefix filtering; Chaudhuri et al., 2006), so lines that
    collide only on a very common passage generate no probes.
    """
    labelled = members.join(roots.toDF("digest", "root"), "digest", "left")
    labelled = labelled.withColumn("root", coalesce("root", "digest"))
    component_sizes = labelled.groupBy("bucket", "root").count()
    largest_components = component_sizes.groupBy("bucket").agg(
        max_by("root", struct("count", "root")).alias("root")
    )
    outside_largest = skew_safe_join(
        stage(labelled), stage(largest_components), ["bucket", "root"], "left_anti"
    )

    shingle_starts = sequence(lit(1), size("words") - minhash.shingle_words + 1)
    shingle_hashes = transform(
        shingle_starts,
        lambda start: xxhash64(F.slice("words", start, minhash.shingle_words)),
    )
    shingles = stage(
        excerpts.join(members, "digest", "left_semi")
        .select(
            "digest",
            explode(array(regexp_extract_all("excerpt", lit(WORD_PATTERN), 0))).alias(
                "words"
            ),
        )
        .select("digest", explode(array_distinct(shingle_hashes)).alias("shingle"))
    )
    line_window = Window.partitionBy("digest")
    max_missing = floor(count("*").over(line_window) * (1 - minhash.similarity) + 1e-6)
    is_rare = (
        row_number().over(line_window.orderBy("count", "shingle")) <= max_missing + 1
    )
    with_counts = skew_safe_join(
        shingles, stage(shingles.groupBy("shingle").count()), ["shingle"]
    ).withColumn("rare", is_rare)
    prefix_shingles = stage(
        with_counts.where("rare AND count > 1").select("digest", "shingle")
    )

    inverted_index = (
        members.join(prefix_shingles, "digest")
        .select("bucket", "shingle", "block")
        .distinct()
    )
    queries = outside_largest.withColumnRenamed("block", "home").join(
        prefix_shingles, "digest"
    )
    probes = queries.join(inverted_index, ["bucket", "shingle"]).where("block != home")
    return probes.select("bucket", "block", "digest").distinct()
