import random
from collections import defaultdict
from datetime import datetime, timedelta
from unittest.mock import Mock

import pytest

from packetloom.operators import graph
from packetloom.operators.packets import parse_packet_fields
from packetloom.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.tables import frame

EDGES_SCHEMA = "src_ip STRING, dst_ip STRING, flags STRING, ts TIMESTAMP_NTZ"
START_TIME = datetime(2017, 3, 1, 9)


def make_graph_edges():
    """Build edges covering a long shuffled chain, a hub, small components, a self-loop, a cycle and invalid rows."""
    rng = random.Random(5)
    chain = rng.sample([f"10.1.{n // 200}.{n % 200}" for n in range(300)], 300)
    pairs = list(zip(chain, chain[1:]))
    pairs += [(f"10.2.0.{n}", "9.9.9.9") for n in range(150)] + [
        ("9.9.9.9", f"10.3.0.{n}") for n in range(40)
    ]
    pairs += [
        (f"10.4.0.{rng.randrange(60)}", f"10.4.0.{rng.randrange(60)}")
        for _ in range(40)
    ]
    pairs += [
        ("0.0.0.0", "0.0.0.0"),
        ("010.5.0.1", "10.5.0.2"),
        ("10.5.0.1", "255.255.255.255"),
        ("10.6.0.1", None),
    ]
    pairs += [("10.7.0.1", "10.7.0.2"), ("10.7.0.2", "10.7.0.1")] * 2
    return [(*pair, rng.choice(["S"] * 9 + [None]), START_TIME) for pair in pairs]


@pytest.fixture(params=["sample", "odd"])
def packets(request, spark, sample_data):
    if request.param == "sample":
        return parse_packet_fields(
            read_table(spark, str(sample_data / "sf0.01"), "packet_records")
        )
    request.getfixturevalue("as_at_scale")
    return frame(spark, EDGES_SCHEMA, make_graph_edges())


def collect_ip_pairs(packets_df):
    return {
        tuple(row) for row in packets_df.select("src_ip", "dst_ip").dropna().collect()
    }


def test_connected_components_match_reference_implementation(packets):
    components = {}
    for pair in collect_ip_pairs(packets):
        merged = set(pair).union(*(components.get(host, ()) for host in pair))
        components.update(dict.fromkeys(merged, merged))
    assert_same_rows(
        graph.host_components(packets),
        [(host, min(members), len(members)) for host, members in components.items()],
    )


def test_pagerank_matches_reference_implementation(packets):
    adjacency = defaultdict(list)
    for source, destination in collect_ip_pairs(packets.filter("flags = 'S'")):
        if source != destination:
            adjacency[source].append(destination)
    hosts = set(adjacency).union(*adjacency.values())
    scores = dict.fromkeys(hosts, 1 / len(hosts))
    for _ in range(20):
        contributions = dict.fromkeys(hosts, 0.0)
        for host, score in scores.items():
            for target in adjacency[host] or hosts:
                contributions[target] += score / len(adjacency[host] or hosts)
        scores = {
            host: 0.15 / len(hosts) + 0.85 * contribution
            for host, contribution in contributions.items()
        }
    assert_same_rows(graph.host_pagerank(packets), scores.items())


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize("stretch", [3, 100])
def test_compromise_reach_revisits_host_when_longer_path_arrives_earlier(
    spark, monkeypatch, stretch
):
    monkeypatch.setattr(graph, "_CONTACTS_PER_STRETCH", stretch)
    edges = [(1, 2, 50), (2, 5, 30), (1, 3, 10), (3, 4, 11), (4, 2, 12)]
    edges += [(5, 6, 30), (5, 1, 31), (10, 5, 30), (1, 10, 0)]
    rows = [
        (f"10.0.0.{src}", f"10.0.0.{dst}", "S", START_TIME + timedelta(hours=hours))
        for src, dst, hours in edges
    ]
    expected = [(2, 12, 4), (3, 10, 1), (4, 11, 3), (5, 30, 10), (10, 0, 1)]
    assert_same_rows(
        graph.compromise_reach(frame(spark, EDGES_SCHEMA, rows), "10.0.0.1"),
        [
            (f"10.0.0.{host}", START_TIME + timedelta(hours=hours), f"10.0.0.{via}")
            for host, hours, via in expected
        ],
    )


@pytest.mark.parametrize("split", [False, True])
def test_compromise_reach_traverses_long_chain_in_few_passes(
    spark, request, monkeypatch, split
):
    if split:
        request.getfixturevalue("as_at_scale")
    monkeypatch.setattr(
        graph,
        "_first_contacts",
        first_contacts_spy := Mock(wraps=graph._first_contacts),
    )
    hosts = [f"10.1.{n // 200}.{n % 200}" for n in range(3000)]
    chain = [
        (*pair, "S", START_TIME + timedelta(minutes=n))
        for n, pair in enumerate(zip(hosts, hosts[1:]))
    ]
    reached_df = graph.compromise_reach(
        frame(spark, EDGES_SCHEMA, chain[::-1]), hosts[0]
    )
    assert first_contacts_spy.call_count == (3 if split else 1)
    assert_same_rows(reached_df, [(host, ts, via) for via, host, _, ts in chain])


def test_empty_graph_returns_no_hosts(spark):
    empty_df = frame(spark, EDGES_SCHEMA, [])
    assert graph.host_components(empty_df).isEmpty()
    assert graph.host_pagerank(empty_df, iterations=2).isEmpty()
    assert graph.compromise_reach(empty_df, "10.0.0.1").isEmpty()
