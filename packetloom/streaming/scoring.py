"""Score incoming flows with a saved attack detection model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from packetloom.models.common import load_model
from packetloom.models.flow_models import featurize_flows, score_flows
from packetloom.streaming.job import FileSinkJob


class FlowScoringStream(FileSinkJob):
    """Append a score and an alert flag for each flow, exactly once."""

    def __init__(self, spark: SparkSession, folder: str, model_path: str):
        super().__init__(
            spark,
            folder,
            "row_id BIGINT, start_ts TIMESTAMP_NTZ, score DOUBLE, alert BOOLEAN",
        )
        self._detector = load_model(model_path)

    def writer(self, flows: DataFrame) -> DataStreamWriter:
        return super().writer(
            score_flows(self._detector, featurize_flows(flows.drop("label")))
        )
