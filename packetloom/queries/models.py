"""ML reports that use a time-based split: train on a table's earlier days and score the later ones."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from packetloom.functions.clock import timestamp_ntz_literal
from packetloom.models import flow_models, payload_model
from packetloom.models.common import load_model, save_model
from packetloom.models.host_clusters import cluster_hosts
from packetloom.queries.network import host_traffic_profile
from packetloom.sources.tables import read_table, stream_table
from packetloom.storage.exports import export_csv
from packetloom.storage.scratch import scratch_folder, store
from packetloom.streaming.scoring import FlowScoringStream

log = logging.getLogger(__name__)

FIRST_DAY_WITH_ATTACKS = datetime(2017, 3, 8)
FIRST_HELD_OUT_FLOW_DAY = datetime(2017, 3, 9)
FIRST_HELD_OUT_CAPTURE_DAY = date(2017, 3, 11)


def _starts_on_or_after(day: datetime) -> Column:
    return col("start_ts") >= timestamp_ntz_literal(day)


def flow_attack_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the attack type of each held-out flow, and save the model with its precision and recall."""
    flows = flow_models.featurize_flows(read_table(spark, data_dir, "flow_records"))
    is_held_out = _starts_on_or_after(FIRST_HELD_OUT_FLOW_DAY)
    folder = scratch_folder(spark, "attack-classifier")
    model = flow_models.train_attack_classifier(flows.filter(~is_held_out))
    save_model(spark, model, folder)
    predictions = store(
        flow_models.classify_flows(model, flows.filter(is_held_out)).drop("start_ts")
    ).rows
    export_csv(
        flow_models.precision_and_recall(predictions), folder, "precision_and_recall"
    )
    log.info("model and its precision and recall are in %s", folder)
    return predictions


def stream_flow_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an attack detector, then use it to score all flows as a stream."""
    flows = flow_models.featurize_flows(read_table(spark, data_dir, "flow_records"))
    is_held_out = _starts_on_or_after(FIRST_HELD_OUT_FLOW_DAY)
    folder = scratch_folder(spark, "flow-scoring")
    model_path = save_model(
        spark, flow_models.train_attack_detector(flows.filter(~is_held_out)), folder
    )
    scores = FlowScoringStream(spark, folder, model_path).drain(
        stream_table(spark, data_dir, "flow_records")
    )
    return scores.select(
        "row_id", is_held_out.eqNullSafe(True).alias("held_out"), "score", "alert"
    )


def flow_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score later flows for anomalies against a baseline fitted on the attack-free day. Labels are not used."""
    flows = flow_models.featurize_flows(
        read_table(spark, data_dir, "flow_records").drop("label")
    )
    is_held_out = _starts_on_or_after(FIRST_DAY_WITH_ATTACKS)
    return flow_models.score_anomalies(
        flow_models.fit_traffic_baseline(flows.filter(~is_held_out)),
        flows.filter(is_held_out),
    )


def payload_exploit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a payload-based exploit classifier, then score the held-out captures."""
    lines, capture_metadata = (
        read_table(spark, data_dir, name) for name in ("verbose_lines", "captures")
    )
    captures = store(payload_model.tokenise_captures(lines, capture_metadata)).rows
    is_held_out = col("capture_date") >= FIRST_HELD_OUT_CAPTURE_DAY
    model = payload_model.train_exploit_classifier(captures.filter(~is_held_out))
    model_path = save_model(spark, model, scratch_folder(spark, "exploit-classifier"))
    return payload_model.score_captures(
        load_model(model_path), captures.filter(is_held_out)
    )


def host_behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hosts into five clusters by traffic profile."""
    return cluster_hosts(host_traffic_profile(spark, data_dir))
