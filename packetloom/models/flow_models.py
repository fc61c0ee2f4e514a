"""Models over flow records. Features describe the flow itself and exclude IP addresses and timestamps."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    isnotnull,
    lit,
    log,
    log1p,
    posexplode,
    signum,
    transform,
    try_divide,
    when,
    xxhash64,
)

from packetloom.functions.columns import zero_if_null
from packetloom.functions.flow_fields import clean_label, parse_flow_time, parse_rate
from packetloom.models.common import (
    repartition_for_training,
    positive_class_probability,
)
from packetloom.plans.projection import select_with_barrier
from packetloom.plans.skew import lookup_join
from packetloom.storage.scratch import MaterializedFrame, store

BENIGN = "benign"
ALERT_THRESHOLD = 0.5

_MEASURES = (
    *(
        "destination_port",
        "protocol",
        "flow_duration",
        "fwd_packets",
        "bwd_packets",
        "fwd_bytes",
        "bwd_bytes",
    ),
    *("flow_iat_max", "syn_count", "rst_count", "init_window"),
)
_RATIOS = {
    "fwd_packet_size": ("fwd_bytes", "fwd_packets"),
    "bwd_packet_size": ("bwd_bytes", "bwd_packets"),
    "pause_share": ("flow_iat_max", "flow_duration"),
}
FEATURES = (*_MEASURES, "rate", *_RATIOS)
# Sentinel below any plausible log-scaled value, so trees can split off missing values.
_MISSING_FEATURE_VALUE = -50.0

# Features that together characterize a traffic type. The anomaly model builds one joint histogram per group.
_HISTOGRAM_FEATURE_GROUPS = (
    ("destination_port", "init_window"),
    ("destination_port", "flow_duration"),
    ("destination_port", "fwd_packet_size", "bwd_packet_size"),
    ("protocol", "syn_count", "rst_count"),
    ("fwd_packets", "bwd_packets"),
    ("fwd_bytes", "bwd_bytes"),
    ("flow_duration", "rate"),
    ("flow_iat_max", "fwd_packets"),
)


def flow_features() -> Column:
    """Return a flow's log-scaled ``FEATURES``, replacing null and non-finite values with a sentinel."""
    raw_features = array(
        *(col(name).cast("double") for name in _MEASURES),
        parse_rate("flow_bytes_per_s"),
        *(try_divide(*operands) for operands in _RATIOS.values()),
    )
    return transform(
        raw_features,
        lambda x: when(F.abs(x) < math.inf, signum(x) * log1p(F.abs(x))).otherwise(
            _MISSING_FEATURE_VALUE
        ),
    )


def featurize_flows(flows: DataFrame) -> DataFrame:
    """Return ``row_id``, ``start_ts`` and ``features``, plus the cleaned ``label`` if the input has that column."""
    timestamped = flows.select(
        "*", explode(array(parse_flow_time("flow_timestamp"))).alias("start_ts")
    )
    label_cols = (
        [clean_label("label").alias("label")] if "label" in flows.columns else []
    )
    return timestamped.select(
        "row_id", "start_ts", flow_features().alias("features"), *label_cols
    )


def _as_vectors(features_df: DataFrame) -> DataFrame:
    return features_df.withColumn("features", array_to_vector(col("features")))


def _fit_forest(
    features_df: DataFrame, label: Column, labels: list | None = None
) -> tuple[Transformer, list]:
    """Fit a random forest with balanced class weights, because attacks are rare."""
    examples = store(
        select_with_barrier(
            features_df, "row_id", "features", label.alias("label")
        ).dropna(subset="label")
    ).rows
    class_counts = dict(examples.groupBy("label").count().collect())
    repartitioned = repartition_for_training(examples, "row_id")
    labels = labels or sorted(class_counts)
    label_index = array_position(lit(labels), col("label")).cast("int") - 1
    class_weights = lit(
        [sum(class_counts.values()) / class_counts.get(name, 1) for name in labels]
    )
    # Spark infers at most 100 classes, but accepts any number declared in the column metadata.
    class_col = label_index.alias(
        "class",
        metadata={"ml_attr": {"type": "nominal", "num_vals": max(len(labels), 2)}},
    )
    training_df = _as_vectors(repartitioned).select(
        "features", class_col, get(class_weights, label_index).alias("weight")
    )
    forest = RandomForestClassifier(
        labelCol="class",
        weightCol="weight",
        numTrees=24,
        maxDepth=9,
        maxBins=64,
        minInstancesPerNode=3,
        seed=1,
    )
    training_df.persist()
    try:
        return forest.fit(training_df), labels
    finally:
        training_df.unpersist()


def train_attack_classifier(features_df: DataFrame) -> PipelineModel:
    """Train a multiclass attack-type classifier on the labelled flows."""
    forest, labels = _fit_forest(features_df, col("label"))
    return PipelineModel(
        [
            forest,
            IndexToString(inputCol="prediction", outputCol="predicted", labels=labels),
        ]
    )


def classify_flows(model: Transformer, features_df: DataFrame) -> DataFrame:
    """Replace the features with the ``predicted`` label."""
    return model.transform(_as_vectors(features_df)).select(
        *features_df.drop("features").columns, "predicted"
    )


def precision_and_recall(predictions: DataFrame) -> DataFrame:
    """Compute per-label precision and recall over flows with a known true label."""
    is_actual = col("role") == 0
    is_correct = col("label") == col("predicted")
    support = count_if(is_actual)
    true_positives = count_if(is_actual & is_correct)
    return (
        predictions.filter(isnotnull("label"))
        .select("*", posexplode(array("label", "predicted")).alias("role", "name"))
        .groupBy("name")
        .agg(
            support.alias("flows"),
            try_divide(true_positives, count_if(~is_actual)).alias("precision"),
            try_divide(true_positives, support).alias("recall"),
        )
        .withColumnRenamed("name", "label")
    )


def train_attack_detector(features_df: DataFrame) -> Transformer:
    """Train a binary classifier that treats every non-benign label as an attack."""
    return _fit_forest(features_df, col("label") != BENIGN, [False, True])[0]


def score_flows(detector: Transformer, features_df: DataFrame) -> DataFrame:
    """Replace the features with a ``score`` from 0 to 1 and an ``alert`` flag. Supports streaming DataFrames."""
    scored = detector.transform(_as_vectors(features_df)).withColumn(
        "score", positive_class_probability()
    )
    return scored.select(
        *features_df.drop("features").columns,
        "score",
        (col("score") >= ALERT_THRESHOLD).alias("alert"),
    )


def _assign_histogram_bins(features_df: DataFrame, *columns: str) -> DataFrame:
    """Assign each flow one histogram ``cell`` per feature group. Each bin spans a factor of two."""
    bins = transform("features", lambda value: floor(value / math.log(2)))
    cells = (
        xxhash64(
            lit(group_index),
            *(col("bins")[FEATURES.index(name)] for name in feature_group),
        )
        for group_index, feature_group in enumerate(_HISTOGRAM_FEATURE_GROUPS)
    )
    return features_df.withColumn("bins", bins).select(
        *columns, explode(array(*cells)).alias("cell")
    )


def fit_traffic_baseline(features_df: DataFrame) -> MaterializedFrame:
    """Build joint histograms of normal flows in one unsupervised pass. Size is bounded regardless of flow count."""
    return store(
        _assign_histogram_bins(features_df)
        .groupBy("cell")
        .agg(count("*").alias("seen"))
    )


def score_anomalies(baseline: MaterializedFrame, features_df: DataFrame) -> DataFrame:
    """Score flows by the rarity of their cells in the baseline (based on Goldstein and Dengel's HBOS, 2012)."""
    max_cell_count = baseline.rows.select(zero_if_null(F.max("seen"))).scalar()
    rarity = log((max_cell_count + 1) / (zero_if_null("seen") + 1))
    # Decimal addition is order-independent, so identical flows get identical scores.
    score = avg(rarity.cast("decimal(8, 6)")).cast("double")
    cells = _assign_histogram_bins(features_df, "row_id", "start_ts")
    return (
        lookup_join(cells, baseline, ["cell"], "left")
        .groupBy("row_id", "start_ts")
        .agg(score.alias("score"))
    )
