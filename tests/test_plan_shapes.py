"""Tests for the physical plan properties that determine whether a query scales to large inputs."""

import re
from unittest.mock import Mock

import pytest
from forecourt.operators.skew import HotKeys
from forecourt.streaming.spells import ListingSpells
from tests.support import (
    make_timestamp,
    make_input_df,
    make_link,
    get_physical_plan,
    get_shuffle_row_counts,
    collect_tuples,
)

pytestmark = pytest.mark.concurrent


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_hot_key_boundaries_stay_within_join_codegen_stage(sessions):
    df = sessions["as_large"].range(4_000).selectExpr("0 AS key", "id")
    chunked_df = HotKeys.find(df, ["key"], ["id"]).cut(df)
    chunked_df.collect()
    final_plan = get_physical_plan(chunked_df).split("Initial Plan")[0]
    plan_lines = final_plan[: final_plan.index("BroadcastQueryStage")].splitlines()
    assert (
        len(
            {
                re.search(r"\*\(\d+\)", line)[0]
                for line in plan_lines
                if "_cuts" in line or "Join" in line
            }
        )
        == 1
    )


def run_sessions_batch(
    spark, folder, positions, batch_label="slice-0"
) -> ListingSpells:
    """Process a batch of one link's ads at `positions` and return the job, with spies recording its table writes."""
    ads = (
        {
            "scan_id": 1,
            "pos": pos,
            "seen_at": make_timestamp(minutes=pos),
            "link": make_link("promoted"),
        }
        for pos in positions
    )
    job = ListingSpells(spark, str(folder))
    for table in (job.sightings, job.spells):
        table._folder = Mock(wraps=table._folder)
    job.absorb(job.prepare(make_input_df(spark, "scanned_ads", ads)), batch_label)
    return job


def get_last_written_df(table):
    return table._folder.write.call_args.args[0]._df


def test_sessionization_shuffles_links_once_for_sightings_and_once_for_periods(
    spark, tmp_path
):
    job = run_sessions_batch(spark, tmp_path, range(20))
    assert "link" not in get_physical_plan(get_last_written_df(job.sightings))
    assert count_shuffles(get_physical_plan(get_last_written_df(job.spells))) == 2


def test_processed_sighting_ids_are_not_broadcast(spark, tmp_path):
    run_sessions_batch(spark, tmp_path, range(20))
    job = run_sessions_batch(spark, tmp_path, range(10, 30), "slice-1")
    assert "Broadcast" not in get_physical_plan(get_last_written_df(job.sightings))
    assert collect_tuples(job.result(), "sightings") == [(30,)]


@pytest.mark.parametrize("size", ["as_large", "as_huge"])
def test_hot_link_is_aggregated_in_chunks(sessions, tmp_path, size):
    job = run_sessions_batch(sessions[size], tmp_path, [*range(450)] * 2)
    n_periods, n_sightings = sorted(
        get_shuffle_row_counts(get_last_written_df(job.spells))
    )
    assert 10 < n_periods < 450 and n_sightings == 900
    assert collect_tuples(job.result()) == [
        (
            make_link("promoted"),
            make_timestamp(minutes=0),
            make_timestamp(minutes=449),
            450,
        )
    ]


def test_heavily_duplicated_sighting_is_deduplicated_before_shuffle(sessions, tmp_path):
    job = run_sessions_batch(sessions["as_large"], tmp_path, [0] * 2_000)
    for table in (job.sightings, job.spells):
        assert (
            max(get_shuffle_row_counts(get_last_written_df(table)))
            <= job.spark.sparkContext.defaultParallelism
        )
    assert collect_tuples(job.result(), "sightings") == [(1,)]
