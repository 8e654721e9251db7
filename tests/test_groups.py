"""Tests that running aggregates match a Python reference, whether or not groups are split across partitions."""

from itertools import groupby

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.building import table, values
from touchline.operators.groups import (
    GroupedRows,
    latest,
    split_by_group_size,
    tail,
    top_n_per_group,
    total,
)

SCHEMA = "id int, key string, amount int, letter string"
KEYS = st.sampled_from(["hot", "hot", "hot", "a", None])
ROWS = st.lists(
    st.tuples(KEYS, st.none() | st.integers(-5, 5), st.sampled_from("WDL")), max_size=60
)


def reference_window_results(rows):
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[1]), -row[0])), key=lambda row: row[1]
    ):
        running_total, last_amount, letters = 0, None, ""
        for row_number, (row_id, _, amount, letter) in enumerate(group, 1):
            letters = (letters + letter)[-3:]
            yield row_id, row_number, running_total, last_amount, letters
            running_total = running_total + (amount or 0)
            last_amount = last_amount if amount is None else amount


@pytest.mark.parametrize("kind", ["ordinary", "hot"])
@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(ROWS)
@example([])
@example([("hot", 1, "W")] + [("hot", None, "L")] * 40)
@example([(None, n, "WDL"[n % 3]) for n in range(9)])
def test_running_aggregates_match_reference(spark, kind, generated_rows):
    rows = [(row_id, *row) for row_id, row in enumerate(generated_rows)]
    order_by = [F.desc("id")]
    result = (
        GroupedRows(["key"], **{kind: table(spark, SCHEMA, rows)})
        .before(order_by, summed=total("amount"), last=latest("amount"))
        .through(order_by, number=total(F.lit(1)), letters=tail("letter", 3))
    )
    assert values(result.rows, "id", "number", "summed", "last", "letters") == sorted(
        reference_window_results(rows)
    )


@pytest.fixture
def skewed(spark):
    return table(
        spark,
        SCHEMA,
        [(n, None if n < 30 else f"key {n // 3}", 1, "W") for n in range(90)],
    )


def test_key_is_hot_only_above_group_size_limit(skewed, limit_groups):
    assert GroupedRows.of(skewed, ["key"]).hot is None
    limit_groups(3)
    assert values(GroupedRows.of(skewed, ["key"]).hot, "key") == [(None,)] * 30
    assert GroupedRows.of(skewed.dropna(), ["key"]).hot is None


def test_size_estimation_isolates_all_rows_of_hot_key(spark, limit_groups):
    limit_groups(20_000)
    df = spark.range(150_000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id") % 100).otherwise(-1)
    )
    groups = GroupedRows.of(df, ["key"])
    assert values(groups.hot.groupBy("key").count()) == [(-1, 50_000)]
    assert groups.ordinary.count() == 100_000


def test_whole_group_aggregates_treat_null_as_a_key(skewed, either_plan):
    result_df = GroupedRows.of(skewed, ["key"]).overall(size=F.count("*")).rows
    assert values(result_df, "id", "size") == [
        (n, 30 if n < 30 else 3) for n in range(90)
    ]


def test_hot_key_row_numbering_is_distributed_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(30_000).withColumn("key", F.lit("hot"))
    numbered_df = GroupedRows(["key"], hot=df).numbered("number", ["id"]).rows
    partition_counts_df = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("number") == F.col("id") + 1).alias("right")
    )
    correct_counts = [row.right for row in partition_counts_df.collect()]
    assert sum(correct_counts) == 30_000
    assert max(correct_counts) < 15_000


def test_split_by_group_size_preserves_all_rows(skewed, limit_groups):
    assert split_by_group_size(skewed, ["key"], 3)[1] is None
    limit_groups(3)
    assert split_by_group_size(skewed, ["key"], 30)[1] is None
    within_limit_df, oversized_df = split_by_group_size(skewed, ["key"], 3)
    assert values(oversized_df, "id") + values(within_limit_df, "id") == [
        (n,) for n in range(90)
    ]
    assert oversized_df.count() == 30


def test_top_n_rows_are_ranked_per_group(skewed):
    top_df = top_n_per_group(
        skewed.filter("id < 33"), ["key"], [F.desc("id")], 2, "place"
    )
    assert values(top_df, "id", "place") == [(28, 2), (29, 1), (31, 2), (32, 1)]
