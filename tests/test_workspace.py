"""Tests for the storage location and cleanup of materialized intermediate results."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from forecourt import workspace
from tests.support import collect_tuples


@pytest.fixture
def session(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    return session


def stages(folder: Path) -> set[Path]:
    return set(folder.glob("forecourt-*/stage-*"))


def test_materialize_computes_once_and_writes_to_checkpoint_dir(session, tmp_path):
    materialized_df = workspace.materialize(session.range(5).selectExpr("uuid() AS id"))
    assert len(stages(tmp_path)) == 1
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())
    assert len(set(collect_tuples(materialized_df.union(materialized_df)))) == 5


def test_short_lived_stages_are_cleaned_up_even_on_error(session, tmp_path):
    workspace.materialize(session.range(1))
    existing_stages = stages(tmp_path)
    with pytest.raises(KeyError), workspace.short_lived_stages():
        assert workspace.materialize(session.range(3)).count() == 3
        raise KeyError
    assert stages(tmp_path) == existing_stages
    workspace.materialize(session.range(1))
    assert len(stages(tmp_path)) == 2


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(cluster_session)
