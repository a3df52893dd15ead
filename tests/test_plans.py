"""Test each plan against its reference SQL statement, run by DuckDB on the same tables."""

import pytest

from salestrata.plans.catalog import discover_plans
from salestrata.plans.statements import has_statement
from tests.support import assert_matches_statement

PLANS = discover_plans()
PLANS_WITH_SQL = [name for name in PLANS if has_statement(name)]


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_sample_tables(spark, data_root, name):
    input_dir = str(data_root / "sf0.001")
    assert_matches_statement(PLANS[name](spark, input_dir), name, input_dir)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_edge_case_tables_on_large_data_code_paths(
    spark, awkward_dir, as_if_large, new_york_zone, name
):
    assert_matches_statement(PLANS[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize("name", PLANS)
def test_empty_tables(spark, empty_dir, name):
    result_df = PLANS[name](spark, empty_dir)
    if name in PLANS_WITH_SQL:
        assert_matches_statement(result_df, name, empty_dir)
    elif name == "bronze_column_profile":
        assert [tuple(row)[1:] for row in result_df.collect()] == [(0, 0, None, 0)] * 8
    elif name == "dropped_files_to_gold":
        assert [tuple(row)[1:] for row in result_df.collect()] == [
            (0, 0, None, None)
        ] * 5
    elif name == "warehouse_catalog_publish":
        assert [tuple(row)[-2:] for row in result_df.collect()] == [(0, 0)] * 72
    else:
        assert result_df.collect() == []
