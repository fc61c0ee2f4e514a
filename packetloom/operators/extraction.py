"""Extract fields from the ``line`` column of a table or stream. Lines that fail a rule are never dropped."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat,
    create_map,
    inline,
    lit,
    regexp_extract,
    struct,
    when,
)

from packetloom.functions.columns import named
from packetloom.operators.rules import ERRORS, PACKET_RULES, Rule, load_rules

NO_MATCH = "no match"
# More rules than this would make one stage's generated code too large to compile.
_RULES_PER_SCAN = 200


def _add_match_columns(
    lines: DataFrame, rules: Sequence[Rule]
) -> tuple[DataFrame, dict[str, Column]]:
    """Add a temporary column per distinct regex and return the DataFrame with a regex-to-column mapping.

    ``regexp_extract`` returns an empty string both for no match and for an empty group. Only in that case is
    the regex evaluated a second time, to distinguish the two.
    """
    column_names = {
        regex: f"_match_{n}"
        for n, regex in enumerate(dict.fromkeys(rule.regex for rule in rules))
    }
    line = col("line")
    matched_df = lines.withColumns(
        {name: regexp_extract(line, regex, 1) for regex, name in column_names.items()}
    )
    values = {
        name: when(col(name) != "", col(name)).when(line.rlike(regex), "")
        for regex, name in column_names.items()
    }
    return matched_df.withColumns(values), {
        regex: col(name) for regex, name in column_names.items()
    }


def _failed_rule_names(rules: Sequence[Rule], values: Sequence[Column]) -> Column:
    names = (
        when(value.isNull(), rule.name).otherwise("")
        for rule, value in zip(rules, values)
    )
    return array_remove(array(*names), "")


def extract_fields(lines: DataFrame, rules: Sequence[Rule] = PACKET_RULES) -> DataFrame:
    """Add a column per rule with group 1 of its first match, or null. ``errors`` lists the rules that failed."""
    matched_df, match_columns = _add_match_columns(lines, rules)
    fields = {rule.name: match_columns[rule.regex] for rule in rules}
    errors = _failed_rule_names(rules, list(fields.values()))
    return matched_df.withColumns({**fields, ERRORS: errors}).drop(
        *match_columns.values()
    )


def extract_with_rule_file(lines: DataFrame, path: str) -> DataFrame:
    """Run :func:`extract_fields` with rules from a file. An invalid file is rejected before any line is read."""
    return extract_fields(lines, load_rules(lines.sparkSession, path))


def extract_values(lines: DataFrame, rules: Sequence[Rule] = PACKET_RULES) -> DataFrame:
    """Add ``field_values``, an array of the extracted values in rule order, with null for each failed rule."""
    matched_df, match_columns = _add_match_columns(lines, rules)
    field_values = array(*(match_columns[rule.regex] for rule in rules))
    return matched_df.withColumn("field_values", field_values).drop(
        *match_columns.values()
    )


def error_messages(rules: Sequence[Rule]) -> Column:
    """Build an array with one ``{rule: message}`` map per failed rule from the output of :func:`extract_fields`."""
    entries = (
        when(
            named(rule.name).isNull(), array(create_map(lit(rule.name), lit(NO_MATCH)))
        )
        for rule in rules
    )
    return concat(*(entry.otherwise(array()) for entry in entries))


def extract_with_rule_sets(
    lines: DataFrame, rule_sets: Mapping[str, Sequence[Rule]]
) -> DataFrame:
    """Return one row per ``line_id`` and ``rule_set``, with ``field_values`` and ``errors``.

    Any number of rule sets is supported. They are processed in batches, with one table scan per batch.
    """
    batches, rule_count = {0: {}}, 0
    for name, rules in rule_sets.items():
        batches.setdefault(rule_count // _RULES_PER_SCAN, {})[name] = rules
        rule_count += len(rules)
    return reduce(
        lambda left, right: left.union(right),
        (_extract_rule_set_group(lines, batch) for batch in batches.values()),
    )


def _extract_rule_set_group(
    lines: DataFrame, rule_sets: Mapping[str, Sequence[Rule]]
) -> DataFrame:
    """Apply a batch of rule sets, deduplicating after extraction to shuffle the values instead of the raw text."""
    matched_df, match_columns = _add_match_columns(
        lines, [rule for rules in rule_sets.values() for rule in rules]
    )
    matched_df = matched_df.select("line_id", *match_columns.values()).distinct()
    results = []
    for name, rules in rule_sets.items():
        field_values = [match_columns[rule.regex] for rule in rules]
        results.append(
            struct(
                lit(name), array(*field_values), _failed_rule_names(rules, field_values)
            )
        )
    result_schema = "ARRAY<STRUCT<rule_set: STRING, field_values: ARRAY<STRING>, errors: ARRAY<STRING>>>"
    return matched_df.select("line_id", inline(array(*results).cast(result_schema)))
