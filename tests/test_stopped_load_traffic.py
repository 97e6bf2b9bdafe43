"""Tests for wasted work when a load fails while writing dimensions."""

import pytest

from advertmart.jobs import load
from advertmart.sources.warehouse import Warehouse
from tests.support.warehouses import make_loader, postings_with_urls


class FailingWarehouse(Warehouse):
    def append(self, name, df):
        raise OSError("a failure made up for the test")


def test_facts_are_not_built_before_dimensions_are_written(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        load, "fact_rows", lambda *_, **__: pytest.fail("facts were built")
    )
    with pytest.raises(OSError, match="made up"):
        make_loader(FailingWarehouse(spark, str(tmp_path))).load(
            postings_with_urls(spark, "a")
        )
