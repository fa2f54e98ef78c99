"""Test that parser batches stay within a few megabytes however many pages a task reads. The pages are synthetic."""

import tracemalloc

import pyarrow as pa
import pytest

from forecourt.jobs import handover
from forecourt.jobs.lake import Lake
from forecourt.operators.batches import BATCH_BYTES_SETTING
from tests.odd_tables import render_result_page
from tests.support import (
    make_timestamp,
    make_input_df,
    make_link,
    format_price,
    collect_tuples,
)

NAMES = [f"car-{n}" for n in range(60)]
EXPECTED_PRICES = sorted((make_link(name), format_price(400)) for name in NAMES)
PADDING = f"<!-- {'x' * 100_000} -->"
MAX_BATCH_BYTES = 3 << 20
MAX_OBJECT_BYTES = 8 << 20


@pytest.fixture
def lake(spark, tmp_path, monkeypatch) -> Lake:
    """Return a lake in a new session where a single task parses all pages and fails on an oversized batch."""
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > MAX_BATCH_BYTES:
            raise MemoryError(f"A batch has {batch.nbytes} bytes.")
        return batch

    def map_in_single_task(df, func, schema):
        return map_in_arrow(
            df.coalesce(1), lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(df_class, "mapInArrow", map_in_single_task)
    return Lake(spark.newSession(), str(tmp_path))


@pytest.fixture
def frugal_lake(spark, tmp_path, monkeypatch) -> Lake:
    """Return a lake in a new session where a single task parses all pages and fails above a Python memory limit."""
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow

    def check_peak_memory(batches):
        # A worker's first Arrow array imports pandas. Trigger that now so it isn't counted as parser memory.
        pa.array([0])
        tracemalloc.start()
        try:
            yield from batches
            _, peak = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
        if peak > MAX_OBJECT_BYTES:
            raise MemoryError(f"The parser held {peak} bytes.")

    def map_in_single_task(df, func, schema):
        # Load the input batches before tracing starts so that only the parser's allocations are counted.
        return map_in_arrow(
            df.coalesce(1),
            lambda batches: check_peak_memory(func(list(batches))),
            schema,
        )

    monkeypatch.setattr(df_class, "mapInArrow", map_in_single_task)
    return Lake(spark.newSession(), str(tmp_path))


def make_padded_pages_df(spark, table_name, pages):
    response_fields = {"fetched_at": make_timestamp(hours=1), "http_status": 200}
    return make_input_df(
        spark,
        table_name,
        [page | response_fields | {"html": PADDING + page["html"]} for page in pages],
    )


def listing_pages(spark):
    pages = (render_result_page([(name, format_price(400))]) for name in NAMES)
    return make_padded_pages_df(
        spark,
        "listing_pages",
        ({"scan_id": n, "page_num": 1, "html": html} for n, html in enumerate(pages)),
    )


def test_enqueue_links_parses_all_pages_in_small_batches(lake):
    assert (
        sorted(
            collect_tuples(
                handover.enqueue_links(lake, listing_pages(lake.spark)),
                "link",
                "price_raw",
            )
        )
        == EXPECTED_PRICES
    )


def test_enqueue_links_uses_bounded_memory_with_large_batches(frugal_lake):
    frugal_lake.spark.conf.set(BATCH_BYTES_SETTING, "64m")
    shared_ads = [(name, format_price(400)) for name in NAMES]
    unique_ads = [(f"own-{n}", format_price(n + 1)) for n in range(1000)]
    response_fields = {
        "page_num": 1,
        "fetched_at": make_timestamp(hours=1),
        "http_status": 200,
    }
    pages = (
        response_fields | {"scan_id": n, "html": render_result_page([*shared_ads, ad])}
        for n, ad in enumerate(unique_ads)
    )
    links_df = handover.enqueue_links(
        frugal_lake, make_input_df(frugal_lake.spark, "listing_pages", pages)
    )
    expected = [(*ad, 0) for ad in EXPECTED_PRICES] + [
        (make_link(name), price, n) for n, (name, price) in enumerate(unique_ads)
    ]
    assert sorted(collect_tuples(links_df, "link", "price_raw", "scan_id")) == sorted(
        expected
    )
