import pytest

from packetloom.operators import dashboard
from packetloom.operators.packets import filter_packets
from tests.comparison import assert_same_rows
from tests.tables import frame

RECORDS = [
    (1, "10.0.0.1.22", "10.0.0.2.5000"),
    (2, "10.0.0.2.022", "10.0.0.1.5000"),
    (3, "10.0.0.10.122", "10.0.0.22"),
    (4, "10.0.0.1", None),
    (5, None, None),
]


@pytest.fixture
def records(spark):
    return frame(spark, "id INT, source STRING, destination STRING", RECORDS)


def ids(df):
    return sorted(row.id for row in df.collect())


@pytest.mark.parametrize(
    "host, port, matching",
    [("10.0.0.1", None, [1, 2, 4]), (None, 22, [1, 2]), ("10.0.0.10", 22, [])],
)
def test_include_and_exclude_filters_are_complementary(records, host, port, matching):
    assert ids(filter_packets(records, host, port)) == matching
    assert ids(filter_packets(records, host, port, exclude=True)) == sorted(
        {1, 2, 3, 4, 5} - set(matching)
    )


def test_filter_requires_host_or_port(records):
    with pytest.raises(ValueError):
        filter_packets(records)


def test_filter_by_selection(records):
    assert ids(dashboard.filter_by_selection(records, [], None)) == [1, 2, 3, 4, 5]
    assert ids(dashboard.filter_by_selection(records, ["10.0.0.1.22", None])) == [1, 5]
    assert ids(
        dashboard.filter_by_selection(records, ["10.0.0.1.22", "10.0.0.1"], [None])
    ) == [4]


def test_top_endpoints(records):
    top_df = dashboard.rank_endpoints(
        dashboard.packets_by_endpoint(records, "source"), "source", top=2
    )
    assert_same_rows(top_df, [("10.0.0.1", 1, 1), ("10.0.0.1.22", 1, 2)])
