"""Test that results stay correct when executor loss drops shuffle files and cached blocks midway through a read."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.operators.ordering import with_row_number, with_running_totals
from starloom.operators.skew import HOT_KEY_MIN_ROWS, skew_join
from starloom.operators.versions import close_intervals
from tests.support import collect_multiset

OPERATORS = {
    "salted join": lambda df: skew_join(df, df.groupBy("key").count(), "key", "left"),
    "intervals": lambda df: close_intervals(df, ["key"], "day", ["id"], "end"),
    "row numbers": lambda df: with_row_number(df.select("key"), ["key"], "n"),
    "running totals": lambda df: with_running_totals(
        df, ["id"], {"sum": "id"}, ["key"]
    ),
}


def collect_with_executor_loss(df: DataFrame) -> Counter:
    """Collect half of the partitions, drop all shuffle outputs and cached blocks, then collect the other half."""
    sc = df.sparkSession.sparkContext
    rdd = df.rdd.map(tuple)
    partition_ids = list(range(rdd.getNumPartitions()))
    assert len(partition_ids) > 1
    rows_before_loss = sc.runJob(rdd, list, partition_ids[::2])
    spark_env = sc._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in sc._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    return Counter(rows_before_loss + sc.runJob(rdd, list, partition_ids[1::2]))


@pytest.mark.parametrize("name", OPERATORS)
def test_recomputed_partitions_are_consistent_after_executor_loss(
    spark, as_if_large, name
):
    shuffled_df = spark.range(4 * HOT_KEY_MIN_ROWS, numPartitions=5).repartition("id")
    key = expr("IF(id % 2 = 0, 7, id % 999)")
    day = expr("date_add(DATE '2024-01-01', int(id % 5))")
    df = shuffled_df.withColumns({"key": key, "day": day})
    assert collect_with_executor_loss(OPERATORS[name](df)) == collect_multiset(
        OPERATORS[name](df)
    )
