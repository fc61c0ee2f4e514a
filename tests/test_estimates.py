"""Tests that sketches and samples match exact results within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from packetloom.operators.hosts import conversation_sizes, sample_conversations
from packetloom.operators.packets import parse_packet_fields
from packetloom.operators.sketches import heavy_hitter_endpoints
from packetloom.queries import network
from packetloom.sources.tables import read_table


@pytest.fixture(params=["sample", "odd"], scope="module")
def data_dir(request, sample_data, odd_dir):
    return str(sample_data / "sf0.1") if request.param == "sample" else odd_dir


@pytest.fixture(scope="module")
def packets(spark, data_dir):
    return (
        parse_packet_fields(read_table(spark, data_dir, "packet_records"))
        .toArrow()
        .to_pylist()
    )


def test_heavy_hitters_are_within_error_bounds(spark, data_dir, packets):
    rows = network.approx_heavy_endpoints(spark, data_dir).collect()
    for side in ("source", "destination"):
        exact_counts = Counter(
            packet[side] for packet in packets if packet[side] is not None
        )
        total, approx_counts = exact_counts.total(), {
            row.endpoint: row.approx_packets for row in rows if row.side == side
        }
        assert {
            endpoint
            for endpoint, count in exact_counts.items()
            if count >= 0.005 * total
        } <= approx_counts.keys()
        for endpoint, estimate in approx_counts.items():
            assert exact_counts[endpoint] >= 0.004 * total
            assert abs(estimate - exact_counts[endpoint]) <= 0.001 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    source = (
        when(bucket < 5, "heavy")
        .when(bucket < 8, "light")
        .otherwise(col("id").cast("string"))
    )
    records_df = spark.range(1_000_000).select(
        source.alias("source"), lit(None).cast("string").alias("destination")
    )
    ((side, endpoint, estimate),) = heavy_hitter_endpoints(records_df).collect()
    assert (side, endpoint) == ("source", "heavy") and abs(estimate - 5000) <= 1000


def test_length_quantiles_are_within_error_bounds(spark, data_dir, packets):
    lengths_by_group = defaultdict(list)
    for packet in packets:
        if packet["length"] is not None:
            lengths_by_group[packet["sensor"], packet["flag_group"]].append(
                packet["length"]
            )
    rows = network.approx_length_quantiles(spark, data_dir).collect()
    assert len(rows) == len(lengths_by_group)
    for row in rows:
        lengths = lengths_by_group[row.sensor, row.flag_group]
        assert row.packets == len(lengths) and row.p50 <= row.p90 <= row.p99
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in lengths
            assert sum(length < value for length in lengths) <= (
                quantile + 0.005
            ) * len(lengths)
            assert sum(length <= value for length in lengths) >= (
                quantile - 0.005
            ) * len(lengths)


def test_sampling_is_independent_of_direction_and_partitioning(spark, odd_dir):
    records_df = read_table(spark, odd_dir, "packet_records")
    reversed_df = records_df.selectExpr(
        "destination AS source", "source AS destination"
    ).repartition(3)
    samples = (sample_conversations(df, 0.1) for df in (records_df, reversed_df))
    original_sizes, reversed_sizes = (
        set(conversation_sizes(sample_df).collect()) for sample_df in samples
    )
    assert original_sizes == reversed_sizes
