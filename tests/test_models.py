"""Test model quality on held-out days and scoring of edge-case rows."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from packetloom.functions.flow_fields import clean_label
from packetloom.models import flow_models
from packetloom.models.common import EmptyTrainingSetError
from packetloom.models.host_clusters import BEHAVIOUR_FEATURES, cluster_hosts
from packetloom.queries import models, network
from packetloom.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.tables import frame, write_tables


@pytest.fixture(scope="module")
def data_dir(sample_data):
    return str(sample_data / "sf0.01")


def compute_roc_auc(is_positive: pd.Series, scores: pd.Series) -> float:
    pairwise_diffs = (
        scores[is_positive].to_numpy()[:, None] - scores[~is_positive].to_numpy()
    )
    return ((pairwise_diffs > 0) + (pairwise_diffs == 0) / 2).mean()


def join_labels(spark, data_dir, scores_df) -> pd.DataFrame:
    labels_df = read_table(spark, data_dir, "flow_records").select(
        "row_id", clean_label("label").alias("label")
    )
    return scores_df.join(labels_df.dropna(), "row_id").toPandas()


def make_edge_case_flows(held_out_label: str) -> list[dict]:
    train_rows = [
        (
            {"flow_timestamp": "3/8/2017 9:00", "fwd_bytes": 9000 + n, "label": " Bot"}
            if n % 2
            else {"flow_timestamp": "3/7/2017 9:00", "fwd_bytes": n, "label": "BENIGN"}
        )
        for n in range(60)
    ]
    features = [
        {},
        {},
        {"flow_bytes_per_s": "Infinity", "flow_iat_max": math.nan},
        {"flow_bytes_per_s": "junk"},
    ]
    features += [
        {
            "flow_iat_max": -math.inf,
            "flow_duration": -(2**63),
            "fwd_packets": 0,
            "fwd_bytes": 9001,
        }
    ]
    held_out_rows = [
        {"flow_timestamp": "3/9/2017 0:00", "label": held_out_label, **values}
        for values in features
    ]
    return [
        {"row_id": n, **row}
        for n, row in enumerate(
            [*held_out_rows, {"flow_timestamp": "unreadable"}, *train_rows]
        )
    ]


def test_attack_classifier_recall(spark, data_dir):
    report = flow_models.precision_and_recall(
        models.flow_attack_classifier(spark, data_dir)
    ).toPandas()
    assert report[report.flows >= 20].recall.mean() >= 0.85


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path):
    first, second = (
        models.flow_attack_classifier(
            spark,
            write_tables(tmp_path / label, flow_records=make_edge_case_flows(label)),
        )
        .drop("label")
        .collect()
        for label in ("benign", "unseen")
    )
    assert_same_rows(first, second)
    assert dict(first).keys() == set(range(5)) and dict(first)[4] == "bot"


def test_precision_and_recall(spark):
    rows = [("a", "a"), ("a", "b"), ("b", "b"), ("c", "d"), (None, "a")]
    assert_same_rows(
        flow_models.precision_and_recall(
            frame(spark, "label STRING, predicted STRING", rows)
        ),
        [
            ("a", 2, 1.0, 0.5),
            ("b", 1, 0.5, 1.0),
            ("c", 1, None, 0.0),
            ("d", 0, 0.0, None),
        ],
    )


def test_classifier_handles_high_cardinality_labels(spark):
    rows = [{"row_id": n, "fwd_bytes": 10**6, "label": f"typo {n}"} for n in range(120)]
    rows += [{"row_id": n, "fwd_bytes": 1, "label": "benign"} for n in range(120, 200)]
    flows_df = flow_models.featurize_flows(frame(spark, "flow_records", rows))
    predictions = flow_models.classify_flows(
        flow_models.train_attack_classifier(flows_df), flows_df
    ).collect()
    assert len(predictions) == 200 and all(
        (row.predicted == "benign") == (row.label == "benign") for row in predictions
    )


def test_training_without_labels_raises(spark):
    with pytest.raises(EmptyTrainingSetError):
        flow_models.train_attack_detector(
            flow_models.featurize_flows(frame(spark, "flow_records", [{"row_id": 1}]))
        )


def test_streaming_scores_separate_attacks(spark, data_dir):
    scores_df = models.stream_flow_scoring(spark, data_dir)
    assert scores_df.count() == read_table(spark, data_dir, "flow_records").count()
    held_out = join_labels(spark, data_dir, scores_df.where("held_out"))
    assert compute_roc_auc(held_out.label != "benign", held_out.score) >= 0.95
    assert (held_out.alert == (held_out.score >= 0.5)).all()


def test_anomaly_scores_separate_attacks(spark, data_dir):
    scored = join_labels(spark, data_dir, models.flow_anomaly_scores(spark, data_dir))
    assert compute_roc_auc(scored.label != "benign", scored.score) >= 0.85


def test_edge_case_flows_get_finite_and_consistent_scores(spark, tmp_path):
    data_dir = write_tables(tmp_path, flow_records=make_edge_case_flows("benign"))
    streamed = {
        row.row_id: row for row in models.stream_flow_scoring(spark, data_dir).collect()
    }
    assert len(streamed) == 66 and all(0 <= row.score <= 1 for row in streamed.values())
    assert {row_id for row_id, row in streamed.items() if row.held_out} == set(range(5))
    anomaly_scores = dict(
        models.flow_anomaly_scores(spark, data_dir).drop("start_ts").collect()
    )
    ids_after_first_day = {*range(5), *range(7, 66, 2)}
    assert anomaly_scores.keys() == ids_after_first_day and all(
        map(math.isfinite, anomaly_scores.values())
    )
    assert (
        streamed[0].score == streamed[1].score
        and anomaly_scores[0] == anomaly_scores[1]
    )


def test_exploit_classifier_on_held_out_captures(spark, sample_data):
    scored = (
        models.payload_exploit_classifier(spark, str(sample_data / "sf0.1"))
        .dropna()
        .toPandas()
    )
    assert compute_roc_auc(scored.is_exploit.astype(bool), scored.score) >= 0.9


def test_exploit_classifier_uses_full_payload_and_ignores_other_lines(spark, tmp_path):
    # The attack payload is synthetic.
    attack = "\tGET /?id=1%27+union+select+pass-- HTTP/1.1"
    benign = "\tGET /index HTTP/1.1"
    texts = [[benign], [attack]] * 10 + [
        [],
        [None, attack.strip()],
        [benign] * 500 + [attack],
        [benign],
    ]
    data_dir = write_tables(
        tmp_path,
        verbose_lines=[
            (n, line_no, line)
            for n, lines in enumerate(texts)
            for line_no, line in enumerate(lines, 1)
        ],
        captures=[
            (n, "core", date(2017, 3, 10), ["benign", "sql injection"][n % 2])
            for n in range(20)
        ]
        + [(n, "core", date(2017, 3, 11), None) for n in range(20, 24)],
    )
    scores = dict(
        models.payload_exploit_classifier(spark, data_dir).drop("is_exploit").collect()
    )
    assert scores[20] == scores[21] and scores[22] > 0.5 > scores[23]


def test_host_clusters_have_low_within_cluster_variance(spark, data_dir):
    profiles_df = network.host_traffic_profile(spark, data_dir)
    hosts = profiles_df.join(
        models.host_behavior_clusters(spark, data_dir), "host", "left"
    ).toPandas()
    points = np.log1p(hosts[list(BEHAVIOUR_FEATURES)])
    centroids = points.groupby(hosts.cluster).mean()
    assert set(centroids.index) <= set(range(5))
    assert np.allclose(
        hosts.distance,
        np.linalg.norm(
            points.to_numpy() - centroids.loc[hosts.cluster].to_numpy(), axis=1
        ),
    )
    assert (hosts.distance**2).sum() <= 0.15 * (
        (points - points.mean()) ** 2
    ).to_numpy().sum()
    min_distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).min(axis=1)
    assert np.isclose(min_distances, hosts.distance).mean() >= 0.95


@pytest.mark.parametrize("hosts", [0, 1, 3])
def test_identical_hosts_share_a_cluster(spark, hosts):
    schema = "host STRING, " + ", ".join(
        f"{name} BIGINT" for name in BEHAVIOUR_FEATURES
    )
    rows = cluster_hosts(
        frame(spark, schema, [(str(n), 1, 0, 1, 0, 1) for n in range(hosts)]), starts=1
    ).collect()
    assert len(rows) == hosts and len({row.cluster for row in rows}) <= 1
    assert all(row.distance < 1e-12 for row in rows)
