"""Test shuffle behaviour when importing a warehouse export and appending a batch to it."""

import re
from uuid import UUID
from advertmart.sources.warehouse import Warehouse
from tests.support.plans import get_executed_plan
from tests.support.tables import assert_rows, frame
from tests.support.warehouses import make_loader, postings_with_urls


def test_appended_facts_are_read_back_by_binary_ids(spark, tmp_path):
    appended_df = make_loader(Warehouse(spark, str(tmp_path))).append(
        postings_with_urls(spark, *"aba")
    )
    assert_rows(
        appended_df.select("ingest_seq", "job_url_id"), [(0, 1), (1, 2), (2, 1)]
    )
    assert len({UUID(row.unique_id) for row in appended_df.collect()}) == 3
    assert re.search(
        r"unhex\(", get_executed_plan(appended_df).partition("Exchange")[2]
    )
