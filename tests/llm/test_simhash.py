"""Test SimHash fingerprints, vantage-point tree search and connected components against all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from forecourt.llm import queries
from forecourt.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    find_near_duplicates,
    find_near_pairs,
)
from forecourt.llm.vantage_trees import VantageTree
from forecourt.sources.literals import create_literal_df
from tests.llm.corpus import (
    documents,
    replace_words,
    find_connected_components,
    id_order,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import parametrize_sizes, read_table, collect_tuples

pytestmark = pytest.mark.concurrent


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_clusters(rows: list[tuple]) -> Counter:
    fingerprints = [fingerprint(row[1]) for row in rows]
    components = find_connected_components(
        len(rows), lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2
    )
    min_ids = [
        min((rows[member][0] for member in component), key=id_order)
        for component in components
    ]
    return Counter(
        (rows[n][0], f"{fingerprints[n]:016x}", min_id)
        for component, min_id in zip(components, min_ids)
        for n in component
    )


def make_near_duplicates() -> list[tuple]:
    return [
        (100 + n, replace_words(generate_prose(n % 3, 150), n, word=f"v{n}"))
        for n in range(120)
    ]


@parametrize_sizes
def test_components_match_brute_force_on_edge_cases_and_near_duplicates(sessions, size):
    rows = make_edge_case_rows() + make_near_duplicates()
    actual = collect_tuples(
        find_near_duplicates(documents(sessions[size], rows), SimHash(shard_size=8))
    )
    assert Counter(row[:3] for row in actual) == brute_force_clusters(rows)
    assert all(
        doc_id == component_id for doc_id, _, component_id, is_kept in actual if is_kept
    )


def test_components_match_brute_force_on_sample_data(spark, sample_folder):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table(sample_folder, "documents")
    ]
    assert Counter(
        collect_tuples(queries.near_duplicate_groups(spark, sample_folder).drop("kept"))
    ) == brute_force_clusters(rows)


@pytest.mark.parametrize(
    ("max_distance", "shard_size"), [(2, 20), (2, 200), (3, 10_000), (0, 50)]
)
def test_sharded_search_finds_all_near_pairs_in_random_walks(
    spark, max_distance, shard_size
):
    rng, walks = Random(1), []
    for _ in range(25):
        point = rng.getrandbits(64)
        walks += [point := point ^ 1 << rng.randrange(64) for _ in range(40)]
    signed_fingerprints = sorted(
        set(np.array(walks, np.uint64).view(np.int64).tolist())
    )
    expected = [
        pair
        for pair in combinations(signed_fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    ]
    fingerprints_df = create_literal_df(
        spark,
        zip([*signed_fingerprints, *signed_fingerprints[:9], None]),
        "fingerprint bigint",
    )
    assert (
        collect_tuples(
            find_near_pairs(
                fingerprints_df,
                SimHash(max_distance=max_distance, shard_size=shard_size),
            )
        )
        == expected
    )


def test_triangle_inequality_prunes_nearly_all_leaves():
    points = np.unique(np.random.default_rng(1).integers(0, 2**64, 30_000, np.uint64))
    tree = VantageTree(points, 32)
    assert len(tree.reach(points[:500], 2)[0]) / 500 < len(tree.leaves) / 30
    assert all(
        point in tree.leaves[leaf]
        for point, leaf in zip(points, tree.home(points[:500]))
    )


def test_keeps_one_row_per_component(spark):
    text = generate_prose(1, 300)
    rows = [
        (5, text),
        (3, text.replace("a", "A")),
        (None, text),
        (7, "x"),
        (7, "x"),
        (9, None),
        (8, ""),
    ]
    docs_df = documents(spark, rows)
    assert collect_tuples(drop_near_duplicates(docs_df, SimHash()), "doc_id") == [
        (3,),
        (7,),
        (8,),
    ]


def test_empty_input_returns_no_components(spark):
    assert collect_tuples(find_near_duplicates(documents(spark, []), SimHash())) == []
