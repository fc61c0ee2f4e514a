"""Regression tests for the query plan properties that scalability depends on."""

import contextlib
import io
import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from packetloom.plans import components, ordering, skew
from packetloom.queries import dashboard, feed, network
from packetloom.sources import pcap
from packetloom.storage import shipping
from packetloom.storage.scratch import store
from tests.comparison import assert_same_rows


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_nodes(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}", plan, re.MULTILINE))


def get_max_partition_fraction(df, partition_col) -> float:
    sizes = [
        row["count"]
        for row in df.select(partition_col.alias("group"))
        .groupBy("group")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark, as_at_scale):
    """Return a skewed DataFrame in which about 90% of the rows have key 0."""
    key = when(col("id") % 10 == 0, col("id") % 700).otherwise(0)
    return spark.range(8000, numPartitions=8).select(
        "id", key.alias("key"), (F.hash("id") % 50).alias("value")
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_with_row_number_matches_window_function(skewed, keys):
    order_by = [desc("value"), "id"]
    expected_df = skewed.withColumn(
        "n", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    assert_same_rows(ordering.with_row_number(skewed, keys, order_by, "n"), expected_df)


def test_running_aggregates_match_window_functions_when_hot_key_is_split(skewed):
    blocks_df = ordering.assign_balanced_blocks(skewed, ["key"], ["id"])
    assert get_max_partition_fraction(blocks_df, col(ordering.BLOCK)) < 0.4
    aggs = {
        "total": ordering.sum_before("value"),
        "least": ordering.min_before("value"),
    }
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_same_rows(
        ordering.with_running_aggregates(
            blocks_df, ["key"], ["id"], ordering.BLOCK, **aggs
        ).select("id", *aggs),
        skewed.select(
            "id",
            coalesce(F.sum("value").over(preceding_window), lit(0)),
            F.min("value").over(preceding_window),
        ),
    )


def test_lookup_too_large_to_broadcast_uses_salted_join(spark, skewed):
    lookup = store(spark.range(300).selectExpr("id AS key", "id * 2 AS doubled"))
    joined_df = skew.lookup_join(skewed, lookup, ["key"], "left")
    assert "Broadcast" not in get_query_plan(joined_df)
    assert get_max_partition_fraction(joined_df, spark_partition_id()) < 0.75
    assert_same_rows(joined_df, skewed.join(lookup.rows, "key", "left"))


def test_main_chart_prunes_columns_and_shuffles_once(spark, odd_dir):
    plan = get_query_plan(dashboard.bytes_by_second_and_flag(spark, odd_dir))
    assert (
        "ReadSchema: struct<capture_date:date,time_of_day:string,flags:string,length:string>"
        in plan
    )
    assert count_nodes(plan, "Exchange") == 1


def test_flag_filter_is_pushed_down(spark, odd_dir):
    assert "EqualTo(flags,S)" in get_query_plan(
        network.port_scan_detection(spark, odd_dir)
    )


def test_required_rules_are_evaluated_once_and_unused_rules_are_pruned(spark, odd_dir):
    plan = get_query_plan(feed.first_packets(spark, odd_dir))
    assert plan.count("regexp_extract(line") == 3
    assert "Partial" in plan and "Python" not in plan


@pytest.mark.parametrize(
    "report", [feed.dns_lookups, feed.tcp_handshake_latency, network.beacon_detection]
)
def test_reused_input_is_scanned_once(spark, odd_dir, report):
    result_df = report(spark, odd_dir)
    result_df.collect()
    final_plan = get_query_plan(result_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1


@pytest.mark.parametrize(
    "task", [pcap.split_records, pcap.trace_splits, components._local_representatives]
)
def test_executors_need_only_the_shipped_archive(tmp_path, task):
    (tmp_path / "shipped.zip").write_bytes(shipping._zipped_sources())
    code = "import pickle, sys; sys.path.insert(0, 'shipped.zip'); pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-I", "-c", code],
        input=cloudpickle.dumps(task),
        cwd=tmp_path,
        check=True,
    )
