"""Reprocess quarantined postings after increasing the column widths they exceeded."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertmart.jobs.load import Loader
from advertmart.operators.keys import verify_keys
from advertmart.operators.ordering import with_row_number
from advertmart.operators.validation import (
    get_validation_errors,
    filter_valid_rows,
    filter_invalid_rows,
)
from advertmart.scratch import materialize, scratch_scope
from advertmart.sources.warehouse import QUARANTINE, RowChange

log = logging.getLogger(__name__)


def release_quarantine(
    loader: Loader, widths: Mapping[str, int], name: str | None = None
) -> int:
    """Increase column ``widths``, load quarantined rows that are now valid and return their count.

    The released rows form a separate load called ``name``, in their original ingestion order. The
    rest stay quarantined with updated validation errors. Rows are removed only after their facts
    are written, so a rerun completes an interrupted release and is otherwise a no-op.
    """
    warehouse = loader.warehouse
    warehouse.prepare()
    warehouse.raise_widths(widths)
    schema = warehouse.posting_schema()
    quarantined = warehouse.scan_with_file(QUARANTINE)

    def filter_still_invalid(df: DataFrame) -> DataFrame:
        return filter_invalid_rows(df.drop("misfits"), schema)

    with scratch_scope(warehouse.spark):
        # Renumber the rows, because ingest_seq is not unique across loads.
        ranked = with_row_number(
            filter_valid_rows(quarantined, schema), "place", ["ingest_seq", "record_id"]
        )
        released = materialize(ranked.withColumn("ingest_seq", F.col("place")))
        if released_count := released.count():
            loader.add_to_star(released, name)
    stale_rows = quarantined.filter(
        F.col("misfits") != get_validation_errors(quarantined, schema)
    )
    warehouse.change_rows({QUARANTINE: RowChange(stale_rows, filter_still_invalid)})
    if not loader.unrepaired:
        verify_keys(warehouse.tables())
    log.info(
        "Released %d rows from the quarantine of %s", released_count, warehouse.path
    )
    return released_count
