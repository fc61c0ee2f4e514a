"""Tests for throughput computed from flow reports. The reports, including their invalid values, are synthetic."""

from datetime import datetime, timedelta

import pytest
from packetloom.operators import flows
from packetloom.session import default_settings
from packetloom.sources.flow_csv import normalize_columns, read_flows_csv
from tests.comparison import assert_same_rows
from tests.tables import frame, write_files

NINE_AM = datetime(2017, 3, 7, 9)
HALF_HOUR_WINDOW = NINE_AM, NINE_AM + timedelta(minutes=30)
CSV_REPORTS = {
    "a.csv": """Flow ID, Timestamp, Flow Duration,Flow Bytes/s
f1,03/07/2017 09:00:00,2000,300
f2,03/07/2017 09:00:01,500,100
f4,03/07/2017 09:00:02,0,Infinity
f5,03/07/2017 09:00:03,9000,NaN
f6,03/07/2017 09:00:04,-1,10
f7,03/07/2017 08:59:59,5000,1000
f8,03/07/2017 09:30:00,1000,1000
f9,03/07/2017 09:00:06,1000,abc
""",
    "other/b.csv": "flow bytes/s ,FLOW DURATION,flow id,timestamp\r\n40,1500,f3,2017-03-07 09:00:05\r\n",
    "other/c.csv": "Flow ID,Timestamp\nf10,03/07/2017 09:20:00\n",
}


def make_flows_df(spark, rows):
    return frame(
        spark,
        "flow_timestamp STRING, flow_duration BIGINT, flow_bytes_per_s STRING",
        rows,
    )


def test_csv_split_across_partitions_preserves_header_and_line_numbers(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        {"a.csv": "Label,Flow Duration\n" + "".join(f"x,{n}\n" for n in range(2, 500))},
    )
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        flows_df = read_flows_csv(spark, input_dir).select("line_no", "flow_duration")
    assert_same_rows(flows_df, [(n, n) for n in range(2, 500)])


def test_normalizes_column_names(spark):
    df = spark.range(1).selectExpr("id AS ` Flow Bytes/s`", "id AS `Fwd.Packets/S\t`")
    assert normalize_columns(df).columns == ["flow_bytes_per_s", "fwd.packets/s"]


@pytest.mark.parametrize("unit, duration", [("s", 2), ("ms", 2_000), ("us", 2_000_000)])
def test_duration_units_and_day_first_dates(spark, unit, duration):
    validated_df = flows.validate_flows(
        make_flows_df(spark, [("7/3/2017 9:00", duration, "30")]), unit, day_first=True
    )
    per_second_df = flows.explode_flows_by_second(validated_df).select(
        "second", "bytes"
    )
    assert_same_rows(
        per_second_df, [(NINE_AM + timedelta(seconds=n), 20.0) for n in range(3)]
    )


def test_large_flow_does_not_cause_precision_loss_in_small_flow(spark):
    rows = [
        ("3/7/2017 9:00", 2000, "99999999999.9"),
        ("3/7/2017 9:00", 9000, "0.000001"),
    ]
    load_rows = (
        flows.load_per_second(flows.validate_flows(make_flows_df(spark, rows)))
        .filter("active_flows = 1")
        .collect()
    )
    assert [row.flow_bytes for row in load_rows] == pytest.approx(
        [9e-7] * 7, rel=1e-11, abs=0
    )


def test_series_is_empty_when_all_durations_are_negative(spark):
    validated_df = flows.validate_flows(
        make_flows_df(
            spark, [("3/7/2017 9:00", -1, "5"), ("3/7/2017 9:01", -(2**63), "5")]
        )
    )
    assert flows.bytes_per_second(validated_df, *HALF_HOUR_WINDOW).isEmpty()
