"""Test that plans with a reference SQL statement match its result in DuckDB."""

import duckdb
import pytest

from flowgauge.llm import plans, statements
from flowgauge.sources.tables import table_path
from tests.compare import assert_tables_equal


@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        pytest.param(plans.quality_verdicts, statements.QUALITY_VERDICTS, id="quality"),
        pytest.param(plans.warc_round_trip, statements.WARC_ROUND_TRIP, id="warc"),
    ],
)
def test_plan_matches_reference_sql(spark, small_dir, plan, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(table_path(small_dir, name)).create_view(name)
        expected = connection.sql(statement).to_arrow_table()
    assert_tables_equal(plan(spark, small_dir).toArrow(), expected)
