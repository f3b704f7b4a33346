"""Test each predefined plan against its equivalent DuckDB query and on empty tables."""

import pytest

from changetide.plans.catalog import PLANS, equivalent_sql
from tests.support import assert_matches_sql, write_tables

STATED_IN_SQL = [name for name in PLANS if equivalent_sql(name)]


@pytest.fixture(scope="module")
def data_dirs(sample_dir, awkward_dir):
    return {"sample": sample_dir, "awkward": awkward_dir}


@pytest.fixture(scope="module")
def result_of(spark, side_by_side, data_dirs):
    return side_by_side(
        test_plan_matches_its_sql,
        lambda name, tables: PLANS[name](spark, data_dirs[tables]).toArrow(),
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", STATED_IN_SQL)
def test_plan_matches_its_sql(result_of, data_dirs, name, tables):
    assert (
        assert_matches_sql(
            result_of(name=name, tables=tables), data_dirs[tables], equivalent_sql(name)
        )
        > 0
    )


@pytest.fixture(scope="module")
def result_without_input(spark, side_by_side, tmp_path_factory):
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"), {})
    return side_by_side(
        test_plan_gives_no_rows_for_empty_tables,
        lambda name: PLANS[name](spark, empty_dir).collect(),
    )


@pytest.mark.parametrize("name", PLANS)
def test_plan_gives_no_rows_for_empty_tables(result_without_input, name):
    assert result_without_input(name=name) == []
