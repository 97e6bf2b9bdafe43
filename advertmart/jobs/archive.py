"""Split a stored warehouse into self-contained archive and live stores."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertmart.operators.joins import join_null_safe, stack
from advertmart.schema import DATE, TEXT_DIMENSIONS
from advertmart.scratch import materialize, scratch_scope
from advertmart.session import run_concurrently
from advertmart.sources.key_export import KeyExport
from advertmart.sources.tables import write_input_table

_DATE_KEYS = ("date_uuid", DATE.id_column)

# ``users`` is a bitmask of the stores whose facts reference a row. Unreferenced rows stay live.
_ARCHIVED, _LIVE = 1, 2
_STORE_FILTERS = {
    "archive": f"users & {_ARCHIVED} > 0",
    "live": f"users != {_ARCHIVED}",
}


def archive_export(
    export: KeyExport, cutoff: datetime, target_dir: str
) -> dict[str, KeyExport]:
    """Write ``archive`` and ``live`` exports to ``target_dir``, then read back and return them.

    A fact is archived if its latest date is before the wall-clock time ``cutoff``; undated facts
    stay live. Members and dates are written to every store whose facts reference them.
    """
    spark = export.facts.sparkSession
    with scratch_scope(spark):
        facts = materialize(_assign_store(export, cutoff))
        foreign_keys = stack(
            "dim_name", "member_id", {d.table: d.id_column for d in TEXT_DIMENSIONS}
        )
        members = export.members.withColumn("users", F.lit(0))
        dates = export.dates.withColumn("users", F.lit(0))
        members = _merge_store_flags(members, facts.select(foreign_keys, "users"))
        for key in _DATE_KEYS:
            dates = _merge_store_flags(dates, facts.select(key, "users"))
        members, dates = run_concurrently(
            spark, *(partial(materialize, df) for df in (members, dates))
        )
        tables = {
            "stored_facts": facts,
            "stored_members": members,
            "stored_dates": dates,
        }
        writes = (
            partial(
                write_input_table,
                df.filter(store_filter),
                f"{target_dir}/{store}",
                name,
            )
            for store, store_filter in _STORE_FILTERS.items()
            for name, df in tables.items()
        )
        run_concurrently(spark, *writes)
    return {
        store: KeyExport.read(spark, f"{target_dir}/{store}")
        for store in _STORE_FILTERS
    }


def _assign_store(export: KeyExport, cutoff: datetime) -> DataFrame:
    facts = export.facts
    for key in _DATE_KEYS:
        latest = (
            export.dates.groupBy(key).agg(F.max(DATE.field).alias(f"by_{key}")).dropna()
        )
        facts = join_null_safe(facts, latest, [key], "left")
    latest = F.greatest(*(f"by_{key}" for key in _DATE_KEYS))
    is_before_cutoff = latest < F.lit(cutoff.isoformat()).cast("timestamp_ntz")
    store_flag = F.when(is_before_cutoff, _ARCHIVED).otherwise(_LIVE)
    return facts.select(*export.facts.columns, store_flag.alias("users"))


def _merge_store_flags(df: DataFrame, references: DataFrame) -> DataFrame:
    join_keys = references.drop("users").columns
    store_flags = (
        references.dropna().groupBy(*join_keys).agg(F.bit_or("users").alias("more"))
    )
    joined = join_null_safe(df, store_flags, join_keys, "left")
    return joined.withColumn("users", F.expr("users | coalesce(more, 0)")).drop("more")
