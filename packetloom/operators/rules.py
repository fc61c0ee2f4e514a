"""Extraction rules: named Java regular expressions whose first capture group becomes a column."""

from __future__ import annotations

import json
import string
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    count,
    isnotnull,
    lit,
    regexp_replace,
    translate,
    try_reflect,
    when,
)

from packetloom.storage.paths import SharedPath


class Rule(NamedTuple):
    name: str
    regex: str


class InvalidRules(ValueError):
    """Raised when a rule set is malformed or fails validation."""


# The five standard fields of a one-line tcpdump packet.
PACKET_RULES = (
    Rule("time", r"(\d{2}:\d{2}:\d{2}.\d+)\s"),
    Rule("source", r"\s([\d\.]+)\s>"),
    Rule("destination", r">\s([\d\.]+):"),
    Rule("flags", r"Flags \[([^\]]+)\]"),
    Rule("length", r"length\s(\d*)"),
)
ERRORS = "errors"

_CAPTURE_GROUP_START_REGEX = r"\((?!\?)|\(\?<[A-Za-z][A-Za-z0-9]*>"


def _is_valid_regex(regex: Column) -> Column:
    return try_reflect(
        lit("java.util.regex.Pattern"), lit("compile"), regex
    ).isNotNull()


def _has_capture_group(regex: Column) -> Column:
    """Check whether ``regex`` has a capture group, using Java's regex compiler.

    Every apparent capture group opening is rewritten with a duplicate group name. If it is escaped, quoted or
    inside a character class, this only adds literal text; a real group makes the pattern fail to compile.
    """
    return ~_is_valid_regex(
        concat(
            lit("(?<taken>)"),
            regexp_replace(regex, _CAPTURE_GROUP_START_REGEX, "(?<taken>!"),
        )
    )


def validate_rules(rules: DataFrame) -> DataFrame:
    """Validate ``rule_set, field_name, regex`` rows, adding ``problem`` (first error, if any) and ``set_valid``."""
    name = translate("field_name", string.ascii_uppercase, string.ascii_lowercase)
    regex = col("regex")
    validation_error = (
        when(name.isNull() | (name == ""), "no_name")
        .when(name == ERRORS, "reserved_name")
        .when(
            count("*").over(Window.partitionBy("rule_set", name)) > 1, "duplicate_name"
        )
        .when(regex.isNull() | ~_is_valid_regex(regex), "bad_regex")
        .when(~_has_capture_group(regex), "no_group")
    )
    return rules.withColumn("problem", validation_error).withColumn(
        "set_valid", count("problem").over(Window.partitionBy("rule_set")) == 0
    )


def valid_rule_sets(rules: DataFrame) -> dict[str, list[Rule]]:
    """Collect valid rule sets to the driver for building query expressions, each in ``rule_no, rule_id`` order."""
    valid_df = (
        validate_rules(rules.coalesce(1))
        .filter("set_valid")
        .sortWithinPartitions("rule_no", "rule_id")
    )
    rule_sets: dict[str, list[Rule]] = {}
    for row in valid_df.collect():
        rule_sets.setdefault(row.rule_set, []).append(Rule(row.field_name, row.regex))
    return rule_sets


def load_rules(spark: SparkSession, path: str | None) -> list[Rule]:
    """Load and validate a JSON list of ``{"name": ..., "regex": ...}``. Without a path, return the standard rules."""
    if path is None:
        return list(PACKET_RULES)
    try:
        entries = json.loads(SharedPath(spark, path).read_text())
        rules = [Rule(entry.get("name"), entry.get("regex")) for entry in entries]
        names, regexes = (pa.array(values, pa.string()) for values in zip(*rules))
    except (ValueError, TypeError, AttributeError) as error:
        raise InvalidRules(
            f"{path} is not a JSON list of name and regex entries"
        ) from error
    table = pa.table(
        {"rule_no": range(1, len(rules) + 1), "field_name": names, "regex": regexes}
    )
    validated_df = validate_rules(
        spark.createDataFrame(table).coalesce(1).withColumn("rule_set", lit(path))
    )
    invalid_rows = (
        validated_df.filter(isnotnull("problem")).orderBy("rule_no").collect()
    )
    if invalid_rows:
        raise InvalidRules(
            f"{path}: "
            + "; ".join(f"rule {row.rule_no}: {row.problem}" for row in invalid_rows)
        )
    return rules


def save_rules(
    spark: SparkSession, path: str, rules: Iterable[Rule] = PACKET_RULES
) -> str:
    """Write a new rule file for users to edit, and return its path."""
    SharedPath(spark, path).write_text(
        json.dumps([rule._asdict() for rule in rules], indent=2) + "\n"
    )
    return path
