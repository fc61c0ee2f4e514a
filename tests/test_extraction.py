"""Tests for extraction rules and rule validation. The capture lines and invalid rules are synthetic."""

import re

import pytest

from packetloom.operators.extraction import (
    extract_fields,
    extract_values,
    extract_with_rule_file,
)
from packetloom.operators.rules import (
    PACKET_RULES,
    InvalidRules,
    Rule,
    load_rules,
    save_rules,
)
from packetloom.queries import feed
from packetloom.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.odd_tables import make_edge_case_tables
from tests.tables import frame, write_files, write_tables

LINE_CASES = {
    "09:00:00.999999 IP 192.0.2.1.40000 > 198.51.100.7.80: Flags [P.], seq 1:76, length 75: HTTP: GET /a": [
        *("09:00:00.999999", "192.0.2.1.40000", "198.51.100.7.80", "P.", "75")
    ],
    "09:00:01.1 IP 192.0.2.1.4 > 203.0.113.9.53: 77+ A? a.test. (27)": [
        *("09:00:01.1", "192.0.2.1.4", "203.0.113.9.53", None, None)
    ],
    "09:00:02.0 ARP, Request who-has 192.0.2.9 tell 192.0.2.1, length 28": [
        "09:00:02.0",
        None,
        None,
        None,
        "28",
    ],
    "09:00:03.0 IP6 2001:db8::2.40002 > 2001:db8::1.80: Flags [.], length 0": [
        "09:00:03.0",
        None,
        "2001",
        ".",
        "0",
    ],
    "bad length ?": [None, None, None, None, ""],
    "": [None] * 5,
    None: [None] * 5,
}

REGEX_VALIDATION_CASES = {
    r"(a)": None,
    r"()": None,
    r"(?<name>a)\k<name>": None,
    r"\\(a)": None,
    r"(?i)(?:x(?=(a)))": None,
    r"\p{Alpha}++(\h)": None,
    r"": "no_group",
    r"\(a\)": "no_group",
    r"(?:a)(?<=a)(?<!b)(?>c)": "no_group",
    r"[(-)][a[(]]": "no_group",
    r"\Q(a)\E\(*": "no_group",
    "(?x) a # (comment)": "no_group",
    r"(a": "bad_regex",
    r"(?P<name>a)": "bad_regex",
    r"(a){": "bad_regex",
    None: "bad_regex",
}


def test_default_rules_extract_packet_fields(spark):
    lines_df = frame(spark, "line STRING", [(line,) for line in LINE_CASES])
    assert dict(extract_values(lines_df).collect()) == LINE_CASES
    for line, *values, errors in extract_fields(lines_df).collect():
        assert values == LINE_CASES[line]
        assert errors == [
            rule.name for rule, value in zip(PACKET_RULES, values) if value is None
        ]


def test_regex_validation_uses_java_syntax(spark, tmp_path):
    rules = [
        (n, f"set {n}", 1, "field", regex)
        for n, regex in enumerate(REGEX_VALIDATION_CASES)
    ]
    assert_same_rows(
        feed.rule_set_validation(spark, write_tables(tmp_path, extraction_rules=rules)),
        [
            (n, f"set {n}", error, error is None)
            for n, error in enumerate(REGEX_VALIDATION_CASES.values())
        ],
    )


def test_name_errors_take_precedence_over_regex_errors(spark, tmp_path):
    names = [None, "", "ERRORS", "errors", "Port", "port", "port ", "É", "é"]
    expected_errors = [
        *["no_name"] * 2,
        *["reserved_name"] * 2,
        *["duplicate_name"] * 2,
        *["bad_regex"] * 3,
    ]
    data_dir = write_tables(
        tmp_path,
        extraction_rules=[(n, "set", n, name, "(") for n, name in enumerate(names)],
    )
    assert_same_rows(
        feed.rule_set_validation(spark, data_dir).select("rule_id", "problem"),
        enumerate(expected_errors),
    )


def test_rule_set_extraction_matches_python_regex_search(spark, sample_data, tmp_path):
    rules = read_table(
        spark, str(sample_data / "sf0.001"), "extraction_rules"
    ).collect()
    rules += [
        (31, "optional", 1, "b", r"length( 1\d)?"),
        (30, "optional", 1, "a", r"win (\d+)"),
    ]
    lines = make_edge_case_tables()["packet_lines"]
    expected = []
    for name in ("tcp_detail", "names", "web", "optional"):
        sorted_rules = sorted(
            (rule for rule in rules if rule[1] == name),
            key=lambda rule: (rule[2], rule[0]),
        )
        for line_id, _, _, line in set(lines):
            matches = {
                rule[3]: line is not None and re.search(rule[4], line, re.ASCII)
                for rule in sorted_rules
            }
            values = [(match[1] or "") if match else None for match in matches.values()]
            expected.append(
                (
                    name,
                    line_id,
                    values,
                    [field for field, match in matches.items() if not match],
                )
            )
    data_dir = write_tables(tmp_path, extraction_rules=rules, packet_lines=lines)
    assert_same_rows(feed.extract_with_rule_sets(spark, data_dir), expected)


def test_extraction_is_empty_without_valid_rule_sets(spark, tmp_path):
    rules = [(1, "set", 1, "field", "no group")]
    lines = [{"line_id": 1, "line": "no group"}]
    data_dir = write_tables(tmp_path, extraction_rules=rules, packet_lines=lines)
    assert feed.extract_with_rule_sets(spark, data_dir).isEmpty()


def test_rule_file_produces_named_columns(spark, tmp_path):
    path = save_rules(
        spark,
        str(tmp_path / "rules.json"),
        [Rule("back`slash", r"(\\+)"), Rule("größe", r"(\d+)")],
    )
    extracted_df = extract_with_rule_file(
        frame(spark, "line STRING", [("a\\b",)]), path
    )
    assert extracted_df.first().asDict() == {
        "line": "a\\b",
        "back`slash": "\\",
        "größe": None,
        "errors": ["größe"],
    }


@pytest.mark.parametrize(
    "content",
    ["", "[]", "{}", '["a"]', '[{"name": 1, "regex": "(a)"}]', '[{"name": "a"}]'],
)
def test_rejects_malformed_rule_files(spark, tmp_path, content):
    with pytest.raises(InvalidRules):
        load_rules(
            spark, write_files(tmp_path, {"rules.json": content}) + "/rules.json"
        )
