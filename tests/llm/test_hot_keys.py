"""Test that salted joins match unsalted joins while distributing hot keys across tasks."""

import pytest
from pyspark.sql import functions as F

from advertmart.llm.hot_keys import HotKeys
from tests.llm.corpora import max_rows_per_task
from tests.support.tables import assert_rows, settings

NO_AQE_OR_BROADCAST = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_hot_and_null_keys_are_distributed_across_tasks(spark, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    skewed_df = spark.range(0, 9000, 1, 16).selectExpr(key_expr, "id")
    lookup_df = spark.range(0, 9000, 2).selectExpr("id AS key", "-id AS value")
    with settings(spark, NO_AQE_OR_BROADCAST):
        unsalted_df = skewed_df.join(lookup_df, "key", how)
        salted_df = HotKeys.find(skewed_df, ["key"], slice_rows=100).join(
            skewed_df, lookup_df, how
        )
        assert salted_df.columns == unsalted_df.columns
        assert_rows(salted_df, [tuple(row) for row in unsalted_df.collect()])
        assert (
            max_rows_per_task(salted_df) < 2000 < 3000 <= max_rows_per_task(unsalted_df)
        )


def test_uniform_keys_are_not_salted_regardless_of_table_size(spark):
    df, load = spark.range(200_000), F.lit(10**9)
    assert not HotKeys.find(df, ["id"], load=load).slices
    skewed_load = F.when(F.col("id") == 5, 10**14).otherwise(load)
    assert list(HotKeys.find(df, ["id"], load=skewed_load).slices.values()) == [1366]


def test_empty_table(spark):
    assert (
        HotKeys.find(spark.range(0), ["id"])
        .join(spark.range(0), spark.range(3))
        .isEmpty()
    )
