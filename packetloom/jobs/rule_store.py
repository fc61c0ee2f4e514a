"""Storage for capture lines and their extracted fields, with support for adding rules to an existing store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType, StringType, StructType

from packetloom.operators.extraction import extract_fields
from packetloom.operators.rules import ERRORS, InvalidRules, Rule
from packetloom.storage.tables import SnapshotTable

_BASE_SCHEMA = "load_no BIGINT, line_id BIGINT, line STRING"


class RuleStore:
    """A table partitioned by load, whose metadata records each load's id range and extraction rules.

    Loads extracted with older rules have nulls in the newer columns until :meth:`backfill` rewrites them.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: Sequence[Rule]):
        schema = StructType.fromDDL(_BASE_SCHEMA)
        if conflicting_names := [
            rule.name for rule in rules if rule.name.lower() in schema.names
        ]:
            raise InvalidRules(
                f"the store uses these names itself: {conflicting_names}"
            )
        for rule in rules:
            schema.add(rule.name, StringType())
        self._rules = rules
        self._table = SnapshotTable(
            spark, folder, schema.add(ERRORS, ArrayType(StringType())), "load_no"
        )

    def append(self, name: str, lines_df: DataFrame) -> None:
        """Apply the current rules to new lines and store them. Do nothing if a load called ``name`` already exists."""
        loads = self._table.notes.get("loads", [])
        if any(load["name"] == name for load in loads):
            return
        min_id, max_id = (
            bound or 0
            for bound in lines_df.agg(F.min("line_id"), F.max("line_id")).first()
        )
        overlapping_loads = [
            load_no
            for load_no, load in enumerate(loads)
            if load["low"] <= max_id and min_id <= load["high"]
        ]
        existing_df = self._table.read(overlapping_loads).filter(
            col("line_id").between(min_id, max_id)
        )
        new_df = (
            lines_df.select("line_id", "line")
            .distinct()
            .join(existing_df, "line_id", "left_anti")
        )
        extracted_df = extract_fields(
            new_df.withColumn("load_no", lit(len(loads))), self._rules
        )
        load_metadata = {
            "name": name,
            "rules": self._rules,
            "low": min_id,
            "high": max_id,
        }
        self._table.replace(
            extracted_df, partition_count=1, loads=[*loads, load_metadata]
        )

    def backfill(self) -> int:
        """Reprocess loads whose rules differ from the current ones, and return the number of loads rewritten."""
        loads = self._table.notes.get("loads", [])
        stale_loads = [
            load_no
            for load_no, load in enumerate(loads)
            if load["rules"] != list(map(list, self._rules))
        ]
        if stale_loads:
            lines_df = self._table.read(stale_loads).select(
                "load_no", "line_id", "line"
            )
            updated_loads = [{**load, "rules": self._rules} for load in loads]
            self._table.replace(
                extract_fields(lines_df, self._rules),
                partition_count=len(stale_loads),
                loads=updated_loads,
            )
        return len(stale_loads)

    def read(self) -> DataFrame:
        return self._table.read().drop("load_no")
