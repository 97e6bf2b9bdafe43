"""How many pages a task holds as Python objects. The pages are made up for the tests."""

import tracemalloc

import pyarrow as pa

from advertmart.functions import xpath
from advertmart.functions.markup import VISIBLE, normalize_pages
from advertmart.operators.pages import Selector, extract_fields
from tests.support.tables import assert_rows, frame


def to_arrow_columns(pages):
    return (
        pa.array(pages),
        pa.array([VISIBLE] * len(pages)),
        pa.nulls(len(pages), pa.int32()),
    )


def test_batch_is_normalized_in_bounded_slices(monkeypatch):
    monkeypatch.setattr(xpath, "HTML_BYTES_AT_ONCE", 100)
    pages = ["<p>" + "a" * 60, None, "<p>" + "é" * 30, "<p>" + "b" * 500, "", "<p>c"]
    slices = list(xpath.normalize_page_batches(to_arrow_columns(pages), None))
    assert list(map(len, slices)) == [3, 1, 2]
    assert pa.concat_arrays(slices).to_pylist() == normalize_pages(
        (p, VISIBLE, None) for p in pages
    )


def test_peak_memory_does_not_scale_with_batch_size():
    def measure_peak_memory(page_count):
        columns = to_arrow_columns(["<p>" + "word " * 20_000] * page_count)
        tracemalloc.start()
        try:
            assert (
                sum(map(len, xpath.normalize_page_batches(columns, None))) == page_count
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    small_batch_peak = measure_peak_memory(12)
    large_batch_peak = measure_peak_memory(120)
    assert large_batch_peak < 1.5 * small_batch_peak


def test_extracted_fields_stay_aligned_with_pages_across_slices(spark):
    rows = [
        (n, f"<h1>{n}</h1><p>" + "x" * (xpath.HTML_BYTES_AT_ONCE // 3))
        for n in range(10)
    ]
    pages_df = frame(spark, "page_id bigint, html string", rows).coalesce(1)
    fields_df = extract_fields(pages_df, {"heading": Selector("//h1")}).select(
        "page_id", "heading"
    )
    assert_rows(fields_df, [(n, str(n)) for n in range(10)])
