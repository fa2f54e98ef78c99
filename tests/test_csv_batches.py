"""Tests for CSV batch serialization and the supported crawl state file formats."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forecourt.crawl.state import load_state
from forecourt.plans.crawl import state_load
from tests.support import make_link, collect_tuples

pytestmark = pytest.mark.concurrent


def test_state_load_handles_missing_table_or_price_column(spark, tmp_path):
    assert state_load(spark, str(tmp_path)).isEmpty()
    pq.write_table(
        pa.table({"line_no": [1], "link": ["a"]}), tmp_path / "listing_state.parquet"
    )
    assert collect_tuples(state_load(spark, str(tmp_path))) == [("a", None, 1)]
