"""Check that every report with reference SQL returns the same columns and rows as DuckDB."""

import pytest

from packetloom.queries.catalogue import all_reports, get_reference_sql
from tests.comparison import assert_matches_sql

WITH_SQL = [
    pytest.param(report, id=name)
    for name, report in all_reports().items()
    if get_reference_sql(report)
]


@pytest.mark.parametrize("report", WITH_SQL)
def test_report_matches_sql_on_sample_tables(spark, sample_data, report):
    data_dir = str(sample_data / "sf0.001")
    assert_matches_sql(report(spark, data_dir), get_reference_sql(report), data_dir)


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize("report", WITH_SQL)
def test_report_matches_sql_on_edge_case_tables(spark, odd_dir, report):
    result_df = report(spark, odd_dir)
    assert assert_matches_sql(result_df, get_reference_sql(report), odd_dir) > 0
