"""Test the skew-safe operators against plain Python, on data where one hot key holds a third of the rows."""

from collections import Counter
from itertools import accumulate
from random import Random
from statistics import median_low

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from forecourt.operators import ordered
from forecourt.operators.as_of import as_of_join
from forecourt.operators.bloom import split_by_bloom_filter
from forecourt.operators.components import connected_components
from forecourt.operators.counts import count_distinct_by_group
from forecourt.operators.medians import (
    value_band,
    medians,
    compute_medians_by_bands,
    compute_running_medians,
)
from forecourt.operators.picks import (
    first_per_key,
    last_per_key,
    top_with_ties,
    deduplicate,
)
from forecourt.operators.skew import (
    BROADCAST_CUTS_SETTING,
    CHUNK,
    CHUNK_ROWS_SETTING,
    HotKeys,
    skew_safe_join,
)
from forecourt.sources.literals import create_literal_df
from tests.support import assert_rows_equal, parametrize_sizes, collect_tuples

pytestmark = pytest.mark.concurrent

SCHEMA = "key string, place bigint, value bigint"

parametrize_all_sizes = pytest.mark.parametrize(
    "size", ["as_small", "as_large", "as_huge"]
)


def make_skewed_rows(seed, count=600):
    rng = Random(seed)
    keys = (
        rng.choice(["hot", f"k{rng.randrange(40)}", f"k{rng.randrange(400)}"])
        for _ in range(count)
    )
    positions = rng.sample(range(-count, count), count)
    return [
        (key, position, rng.randrange(50)) for key, position in zip(keys, positions)
    ]


def group_by_key(rows):
    return {key: sorted(row for row in rows if row[0] == key) for key, *_ in rows}


def test_hot_key_is_split_into_small_ordered_chunks(sessions):
    df = create_literal_df(sessions["as_large"], make_skewed_rows(1), SCHEMA)
    chunked_df = HotKeys.find(df, ["key"], ["place"]).cut(df)
    chunks = [
        chunk
        for _, chunk in collect_tuples(chunked_df.where("key = 'hot'"), "place", CHUNK)
    ]
    assert chunks == sorted(chunks)
    assert max(Counter(chunks).values()) < len(chunks) / 5


@pytest.mark.parametrize("n_cuts", [31, 32, 35])
def test_stored_boundaries_assign_sequential_ids_to_all_chunks(spark, n_cuts):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(CHUNK_ROWS_SETTING, "1")
    session.conf.set(BROADCAST_CUTS_SETTING, "8")
    df = create_literal_df(
        session, [("hot", position, 0) for position in range(n_cuts)], SCHEMA
    )
    chunked_df = HotKeys.find(df, ["key"], ["place"]).cut(df)
    assert collect_tuples(chunked_df, "place", CHUNK) == [
        (position, position + 1) for position in range(n_cuts)
    ]


def test_skew_safe_join_keeps_hot_key_spread_across_partitions(sessions):
    spark = sessions["as_large"]
    df = spark.range(600, numPartitions=6).selectExpr("IF(id % 3 = 0, 0, id) AS id")
    joined_df = skew_safe_join(df, spark.range(600), ["id"]).select(
        "id", spark_partition_id()
    )
    assert max(Counter(collect_tuples(joined_df)).values()) <= 34


def test_uniform_distribution_has_no_hot_keys(sessions):
    assert (
        HotKeys.find(
            sessions["as_large"].range(600).selectExpr("id % 300 AS key"), ["key"]
        )
        is None
    )


@parametrize_all_sizes
@pytest.mark.parametrize("copies", [0, 300])
def test_window_functions_match_unchunked_results(sessions, size, copies):
    rows = make_skewed_rows(2)
    value_col = col("value")
    input_df = create_literal_df(
        sessions[size], rows + rows[:50] + rows[:1] * copies, SCHEMA
    )
    result = ordered.OrderedGroups(input_df, ["key"], ["place"], distinct=True).measure(
        number=ordered.row_number(),
        so_far=ordered.running_sum(value_col),
        total=ordered.group_sum(value_col),
        high=ordered.preceding_max(value_col),
        low=ordered.preceding_min(value_col),
        last_rare=ordered.lag_non_null(when(value_col < 3, col("place"))),
        next=ordered.lead_value(value_col),
    )
    expected = []
    for group in group_by_key(rows).values():
        values = [row[2] for row in group]
        for i, (row, running_total) in enumerate(zip(group, accumulate(values))):
            extremes = max(values[:i], default=None), min(values[:i], default=None)
            last_rare = max(
                (position for _, position, prior_value in group[:i] if prior_value < 3),
                default=None,
            )
            window_values = (
                i + 1,
                running_total,
                sum(values),
                *extremes,
                last_rare,
                [*values, None][i + 1],
            )
            expected.append(
                dict(
                    zip(
                        [*input_df.columns, *result.rows.columns[3:]],
                        row + window_values,
                    )
                )
            )
    assert_rows_equal(result.rows, expected)


@parametrize_all_sizes
def test_neighbours_span_chunk_boundaries(sessions, size):
    rows = make_skewed_rows(3)
    groups = ordered.OrderedGroups(
        create_literal_df(sessions[size], rows, SCHEMA), ["key"], ["place"]
    )
    neighbours = dict(
        collect_tuples(groups.neighbours(col("place"), 3, "nearby"), "place", "nearby")
    )
    assert len(neighbours) == len(rows)
    for group in group_by_key(rows).values():
        positions = [row[1] for row in group]
        for i, position in enumerate(positions):
            assert set(neighbours[position]) - {None} == set(
                positions[max(0, i - 3) : i + 4]
            ) - {position}


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_safe_join_matches_regular_join(sessions, how):
    spark = sessions["as_large"]
    df = create_literal_df(
        spark,
        make_skewed_rows(4) + [(None, 0, 0)] * 100 + [("unknown", 0, 0)] * 100,
        SCHEMA,
    )
    lookup_df = create_literal_df(
        spark,
        [(key, len(key)) for key in ["hot", "k1", "k2", "unused"]],
        "key string, extra int",
    )
    assert collect_tuples(
        skew_safe_join(df, lookup_df, ["key"], how)
    ) == collect_tuples(df.join(lookup_df, "key", how))


@parametrize_sizes
def test_as_of_join_matches_latest_fact_at_or_before_each_time(sessions, size):
    rows = make_skewed_rows(5)
    facts = [(key, position // 3, position) for key, position, _ in make_skewed_rows(6)]
    facts_df = create_literal_df(
        sessions[size], facts, "key string, since bigint, serial bigint"
    )
    joined_df = as_of_join(
        create_literal_df(sessions[size], rows, SCHEMA),
        facts_df,
        ["key"],
        "place",
        ["since", "serial"],
        "fact",
    )
    assert dict(collect_tuples(joined_df, "place", "fact.serial")) == {
        position: max(
            (
                serial
                for fact_key, since, serial in facts
                if fact_key == key and since <= position
            ),
            default=None,
        )
        for key, position, _ in rows
    }


@parametrize_sizes
def test_medians_return_lower_middle_value(sessions, size):
    rows = [(key, position // 2, value) for key, position, value in make_skewed_rows(7)]
    expected = [
        (key, len(group), median_low(row[1] for row in group))
        for key, group in group_by_key(rows).items()
    ]
    assert collect_tuples(
        medians(create_literal_df(sessions[size], rows, SCHEMA), ["key"], "place")
    ) == sorted(expected)


@parametrize_sizes
@pytest.mark.parametrize("offset", [0, 1_000, 10**9])
def test_medians_by_bands_are_exact_regardless_of_band_boundaries(
    sessions, size, offset
):
    rows = [
        (None if value < 20 else key[:2], offset + position // 2, 0)
        for key, position, value in make_skewed_rows(7)
    ]
    counts_df = create_literal_df(sessions[size], rows, SCHEMA).withColumn(
        "count", lit(1)
    )
    medians_df = compute_medians_by_bands(
        counts_df.select("*", value_band("place")), counts_df, ["key"], "place"
    )
    expected = (
        (key, len(group), median_low(row[1] for row in group))
        for key, group in group_by_key(rows).items()
    )
    assert Counter(collect_tuples(medians_df)) == Counter(expected)


@parametrize_all_sizes
def test_running_medians_reflect_inserts_and_deletes(sessions, size):
    inserts = [
        (key, value // 5, position, 1) for key, position, value in make_skewed_rows(8)
    ]
    changes = inserts + [
        (key, step + 2, position, -1) for key, step, position, _ in inserts[::3]
    ]
    expected = []
    for key, group in group_by_key(changes).items():
        for current_step in {step for _, step, _, _ in group}:
            change_counts = Counter(
                value for _, step, value, _ in group if step <= current_step
            )
            if active_values := [
                value for value, count in change_counts.items() if count == 1
            ]:
                expected.append(
                    (key, current_step, len(active_values), median_low(active_values))
                )
    changes_df = create_literal_df(
        sessions[size], changes, "key string, step int, value bigint, delta bigint"
    )
    assert collect_tuples(compute_running_medians(changes_df, ["key"])) == sorted(
        expected
    )


@parametrize_sizes
def test_per_key_selection_preserves_full_rows_and_ties(sessions, size):
    rows = make_skewed_rows(9)
    df = create_literal_df(sessions[size], rows, SCHEMA)
    groups = group_by_key(rows).values()
    assert collect_tuples(first_per_key(df, ["key"], ["place"])) == sorted(
        group[0] for group in groups
    )
    assert collect_tuples(last_per_key(df, ["key"], ["place"])) == sorted(
        group[-1] for group in groups
    )
    assert collect_tuples(deduplicate(df.union(df), ["place"])) == sorted(rows)
    ranked_rows = (
        (*row, 1 + sum(other[2] > row[2] for other in group))
        for group in groups
        for row in group
    )
    top_df = top_with_ties(df, ["key"], "value", 3, "rank")
    assert collect_tuples(top_df, *df.columns, "rank") == sorted(
        row for row in ranked_rows if row[3] <= 3
    )


def test_count_distinct_ignores_duplicates_across_full_bigint_range(spark):
    rows = make_skewed_rows(11) + [
        ("hot", serial, 0)
        for serial in (-(2**63), 2**63 - 1, 2**63 - 64, 2**32, 0, 63, 64)
    ]
    counts_df = count_distinct_by_group(
        create_literal_df(spark, rows + rows[::2], SCHEMA), ["key"], ["value", "place"]
    )
    assert dict(collect_tuples(counts_df)) == Counter(key for key, _, _ in set(rows))


@parametrize_sizes
def test_connected_components_resolve_chains_of_any_length(sessions, size):
    nodes = Random(10).sample(range(1_000), 130)
    chains = [nodes[:90], nodes[90:125], nodes[125:128], nodes[128:]]
    edges = [
        (n // 2, max(pair), min(pair))
        for n, chain in enumerate(chains)
        for pair in zip(chain, chain[1:])
    ]
    roots_df = connected_components(
        create_literal_df(
            sessions[size], edges, "block bigint, node bigint, root bigint"
        )
    )
    assert collect_tuples(roots_df) == sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )


@pytest.mark.parametrize("n_rows", [2_000, 40_000])
def test_per_task_group_size_stays_bounded_as_table_grows(sessions, n_rows):
    """Running medians and connected components collect a whole chunk; trimming collects a whole non-hot key."""
    df = (
        sessions["as_huge"]
        .range(n_rows)
        .selectExpr("IF(id % 3 = 0, -1, IF(id < 90, -id, id DIV 300)) AS key", "id")
    )
    hot_keys = HotKeys.find(df, ["key"], ["id"])
    chunked_rows = collect_tuples(hot_keys.cut(df), "key", "id", CHUNK)
    assert (
        len(chunked_rows) == n_rows
        and max(Counter((key, chunk) for key, _, chunk in chunked_rows).values()) < 60
    )
    assert (
        sum(
            len(boundaries) for (boundaries,) in hot_keys.cuts.select("_cuts").collect()
        )
        <= 8
    )
    hot_df, non_hot_df = HotKeys.find(df, ["key"]).separate(df)
    group_sizes = Counter(collect_tuples(non_hot_df, "key"))
    assert (
        max(group_sizes.values()) < 100
        and hot_df.count() + group_sizes.total() == n_rows
    )


@parametrize_all_sizes
def test_nulls_in_different_key_columns_form_separate_groups(sessions, size):
    key_exprs = "IF(id % 2 = 0, 'x', NULL) AS a", "IF(id % 2 = 1, 'x', NULL) AS b"
    df = sessions[size].range(400).selectExpr(*key_exprs, "id")
    numbered_df = (
        ordered.OrderedGroups(df, ["a", "b"], ["id"])
        .measure(number=ordered.row_number())
        .rows
    )
    assert collect_tuples(numbered_df, "id", "number") == [
        (n, n // 2 + 1) for n in range(400)
    ]


def test_bloom_filter_split_is_disjoint_and_has_no_false_negatives(spark):
    df = create_literal_df(
        spark, zip([-(2**63), -1, 0, 63, 63, 64, 2**27 + 63, None]), "serial bigint"
    )
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, create_literal_df(spark, zip([-1, 63, None]), "serial bigint"), "serial"
    )
    assert collect_tuples(candidates_df) == [(-1,), (63,), (63,)]
    assert Counter(row.serial for row in unmatched_df.collect()) == Counter(
        [-(2**63), 0, 64, 2**27 + 63, None]
    )


@pytest.mark.parametrize(
    ("n_wanted", "pages", "most_strays"),
    [(0, 1, 0), (20_000, 1000, 800), (20_000, 1, 80_000)],
)
def test_bloom_filter_limits_false_positives_and_keeps_all_matches_when_saturated(
    spark, n_wanted, pages, most_strays
):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(100_000), spark.range(n_wanted), "id", pages
    )
    assert candidates_df.where(col("id") < n_wanted).count() == n_wanted
    assert (
        candidates_df.count()
        == 100_000 - unmatched_df.count()
        <= n_wanted + most_strays
    )
