"""Primary and foreign key checks.

Primary keys and their fact references are counted in a single aggregation instead of a join, so
skewed keys are partially aggregated before the shuffle. Validation first runs a block-level check
that never misses a violation, and falls back to per-key counts only if a block is flagged.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertmart.functions.identity import pack_key, unpack_key
from advertmart.operators.joins import stack, union_by_name
from advertmart.schema import FACT, FOREIGN_KEYS, PRIMARY_KEYS

_KEY = ("table_name", "key_value")
_PRIMARY_KEY_VIOLATION = "(holders > 1 OR (holders > 0 AND key_value IS NULL))"
_ORPHAN = "(holders = 0 AND key_value IS NOT NULL)"
_NULL_BLOCK = "(block IS NULL AND text IS NULL)"
_BLOCK_KEY_VIOLATION = f"(holders > bit_count(held) OR {_NULL_BLOCK})"
_ORPHAN_IN_BLOCK = f"(used & ~held != 0 AND NOT {_NULL_BLOCK})"
_NUMERIC_KEY_PATTERN = r"\A(0|[1-9][0-9]{0,17})\z"
_MAX_ERROR_EXAMPLES = 10


class KeyViolation(ValueError):
    """A primary key is null or duplicated, or a fact references a missing dimension row."""


def extract_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and a string ``key_value`` per row of each table with a primary key."""
    return union_by_name(
        tables[name].selectExpr(
            f"'{name}' AS table_name", f"string({column}) AS key_value"
        )
        for name, column in PRIMARY_KEYS.items()
        if name in tables
    )


def extract_foreign_keys(facts: DataFrame) -> DataFrame:
    """Return ``table_name`` and a string ``key_value`` for each foreign key of each fact."""
    return facts.select(
        stack(*_KEY, {name: f"string({c})" for name, c in FOREIGN_KEYS.items()})
    )


def find_primary_key_violations(keys: DataFrame) -> DataFrame:
    """Return null or duplicate keys with the ``row_count`` of each."""
    counts = keys.groupBy(*_KEY).agg(F.count("*").alias("row_count"))
    return counts.filter("row_count > 1 OR key_value IS NULL")


def build_foreign_key_report(facts: DataFrame, keys: DataFrame) -> DataFrame:
    """Report referential integrity per foreign key. Nulls are counted but are not violations."""
    counts = (
        _aggregate_key_usage(facts, keys)
        .groupBy(F.col("table_name").alias("dim_name"))
        .agg(
            F.expr("sum(facts) FILTER (WHERE key_value IS NOT NULL) AS checked_rows"),
            F.expr("sum(facts) FILTER (WHERE key_value IS NULL) AS null_rows"),
            F.expr(f"sum(facts) FILTER (WHERE {_ORPHAN}) AS orphan_rows"),
            F.expr(f"count_if({_ORPHAN}) AS orphan_keys"),
        )
    )
    names = stack(
        "fact_column",
        "dim_name",
        {c: f"'{table}'" for table, c in FOREIGN_KEYS.items()},
    )
    report = (
        facts.sparkSession.range(1)
        .select(names)
        .join(counts, "dim_name", "left")
        .fillna(0)
    )
    return report.selectExpr("fact_column", *counts.columns, "orphan_rows = 0 AS holds")


def verify_keys(tables: Mapping[str, DataFrame]) -> None:
    """Raise ``KeyViolation`` unless all eight primary and seven foreign keys are valid."""
    facts = tables[FACT]
    keys = extract_primary_keys(tables)
    is_suspect_block = f"(holders > 0 AND {_BLOCK_KEY_VIOLATION}) OR {_ORPHAN_IN_BLOCK}"
    if _aggregate_block_usage(facts, keys).filter(is_suspect_block).count():
        _raise_on_violations(
            _aggregate_key_usage(facts, keys).filter(
                f"{_PRIMARY_KEY_VIOLATION} OR {_ORPHAN}"
            )
        )


def verify_new_facts(
    facts: DataFrame, dimension_keys: DataFrame, unrepaired: bool = False
) -> None:
    """Raise ``KeyViolation`` unless each fact has a unique key and references exactly one row of
    every dimension. In an ``unrepaired`` warehouse, null or duplicate dimension keys are allowed.
    """

    def build_violation_predicate(
        is_referenced: str, is_invalid: str, is_orphan: str
    ) -> str:
        must_be_valid = (
            f"table_name = '{FACT}' OR ({is_referenced} AND NOT {unrepaired})"
        )
        return f"(({must_be_valid}) AND ({is_invalid})) OR {is_orphan}"

    keys = dimension_keys.union(extract_primary_keys({FACT: facts}))
    is_suspect_block = build_violation_predicate(
        "used != 0", _BLOCK_KEY_VIOLATION, _ORPHAN_IN_BLOCK
    )
    if _aggregate_block_usage(facts, keys).filter(is_suspect_block).count():
        is_violation = build_violation_predicate(
            "facts > 0", "holders > 1 OR key_value IS NULL", _ORPHAN
        )
        _raise_on_violations(_aggregate_key_usage(facts, keys).filter(is_violation))


def _raise_on_violations(violations: DataFrame) -> None:
    unpacked = violations.withColumn("key_value", unpack_key(F.col("key_value")))
    if examples := unpacked.orderBy(*_KEY).take(_MAX_ERROR_EXAMPLES):
        raise KeyViolation(
            "; ".join(
                f"key {row.key_value} of {row.table_name} is held by {row.holders} rows"
                for row in examples
            )
        )


def _aggregate_block_usage(facts: DataFrame, keys: DataFrame) -> DataFrame:
    """Aggregate keys into blocks, each with a row count (``holders``) and bitmasks of the keys
    that exist (``held``) and the keys that facts reference (``used``).

    A ``block`` covers 64 consecutive integers. Any other key forms its own block, packed into
    ``text``. Fact keys are never referenced, so they are grouped by hash: a collision only triggers
    the per-key check.
    """
    key = F.col("key_value")
    number = F.col("number")
    is_fact = F.col("table_name") == FACT
    block = F.when(is_fact & key.isNotNull(), F.xxhash64(key)).otherwise(
        F.shiftright(number, 6)
    )
    packed_key = F.when(~is_fact & number.isNull(), pack_key(key))
    bitmask = "shiftleft(1L, int(ifnull(number, 0) & 63))"
    return (
        union_by_name(
            [keys.withColumn("is_held", F.lit(True)), extract_foreign_keys(facts)]
        )
        .withColumn(
            "number", F.when(key.rlike(_NUMERIC_KEY_PATTERN), key.cast("bigint"))
        )
        .groupBy("table_name", block.alias("block"), packed_key.alias("text"))
        .agg(
            F.count("is_held").alias("holders"),
            F.expr(f"bit_or(IF(is_held, {bitmask}, 0)) AS held"),
            F.expr(f"bit_or(IF(is_held, 0, {bitmask})) AS used"),
        )
    )


def _aggregate_key_usage(facts: DataFrame, keys: DataFrame) -> DataFrame:
    """Count the rows with each primary key (``holders``) and the ``facts`` that reference it.

    The returned ``key_value`` is encoded with ``pack_key``.
    """
    return (
        union_by_name(
            [keys.withColumn("is_held", F.lit(True)), extract_foreign_keys(facts)]
        )
        .withColumn("key_value", pack_key(F.col("key_value")))
        .groupBy(*_KEY)
        .agg(
            F.count("is_held").alias("holders"),
            F.expr("count_if(is_held IS NULL) AS facts"),
        )
    )
