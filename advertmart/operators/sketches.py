"""Distinct counts and frequent values from fixed-size sketches, to avoid shuffling every value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertmart.operators.joins import union_by_name

SKETCHED_FIELDS = {
    "adverts": "job_url",
    "companies": "company_name",
    "descriptions": "job_description",
}

# 2**14 registers: at most 16 KB per sketch and a standard error of 0.8 percent.
_LOG_REGISTERS = 14


def build_monthly_sketches(postings: DataFrame) -> DataFrame:
    """Count sightings and build a HyperLogLog sketch per field for each ``load_date`` month."""
    sketches = [
        F.hll_sketch_agg(c, _LOG_REGISTERS).alias(n) for n, c in SKETCHED_FIELDS.items()
    ]
    return (
        postings.groupBy(F.trunc("load_date", "month").alias("period"))
        .agg(F.count("*").alias("sightings"), *sketches)
        .withColumn("period", F.date_format("period", "yyyy-MM"))
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per ``period`` and overall, as period 'all'.

    ``sketches`` holds the ``build_monthly_sketches`` output of any number of loads.
    """
    aggregations = [
        F.expr("coalesce(sum(sightings), 0) AS sightings"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in SKETCHED_FIELDS
        ),
    ]
    overall = sketches.agg(F.lit("all").alias("period"), *aggregations)
    return sketches.groupBy("period").agg(*aggregations).union(overall)


def find_frequent_values(
    df: DataFrame, fields: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return the values that account for at least ``min_share`` of each field's non-null rows.

    The first pass selects ``2 / min_share`` candidates (Misra and Gries, 1982), which include every
    frequent value. The second pass counts only those, so both passes shuffle only candidates.
    """

    def count_candidates(field: str) -> DataFrame:
        values = df.select(F.col(field).alias("value")).dropna()
        summary = values.stat.freqItems(["value"], support=min_share / 2)
        candidates = summary.select(F.explode("value_freqItems").alias("field_value"))
        counts = (
            values.join(
                F.broadcast(candidates), F.col("value") == F.col("field_value"), "left"
            )
            .groupBy("field_value")
            .agg(F.count("*").alias("estimated_rows"))
        )
        return counts.agg(
            F.collect_list(F.struct(*counts.columns)).alias("counts"),
            F.sum("estimated_rows").alias("total_rows"),
        ).select(F.lit(field).alias("field_name"), F.inline("counts"), "total_rows")

    share = F.col("estimated_rows") / F.col("total_rows")
    return (
        union_by_name(map(count_candidates, fields)).dropna().filter(share >= min_share)
    )
