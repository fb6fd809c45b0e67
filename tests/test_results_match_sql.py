"""Check that each job with a reference SQL query returns the same columns, types and rows as that query."""

import pytest

from tests.awkward_data import EdgeCaseTables
from tests.support import SQL_FILES, assert_matches_sql, land, run_job, run_sql
from tickspark.files import EmptyBatchError
from tickspark.schemas import TABLE_SCHEMAS

ORDERED_JOBS = {
    "cap_distribution_today",
    "largest_moves_of_day",
    "latest_prices",
    "latest_prices_for_symbols",
    "price_history",
    "price_volatility",
    "run_metrics_history",
    "top_movers_latest",
    "top_movers_today",
}
JOBS_REJECTING_EMPTY_INPUT = {"json_export", "lake_batch_load"}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    tables = {
        **dict.fromkeys(TABLE_SCHEMAS, []),
        "job_settings": EdgeCaseTables(seed=1).job_settings(),
    }
    return land(tmp_path_factory.mktemp("empty"), **tables)


@pytest.mark.parametrize("name", SQL_FILES)
def test_matches_sql_on_collected_data(spark, data_root, name):
    data_dir = data_root / "sf0.01"
    assert_matches_sql(
        run_job(spark, name, data_dir), name, data_dir, name in ORDERED_JOBS
    )


@pytest.mark.parametrize("name", SQL_FILES)
def test_matches_sql_on_edge_cases(spark, awkward_dir, name):
    assert run_sql(SQL_FILES[name].read_text(), awkward_dir).num_rows > 0
    assert_matches_sql(
        run_job(spark, name, awkward_dir), name, awkward_dir, name in ORDERED_JOBS
    )


@pytest.mark.parametrize("name", SQL_FILES)
def test_matches_sql_or_raises_on_empty_tables(spark, empty_dir, name):
    if name in JOBS_REJECTING_EMPTY_INPUT:
        with pytest.raises(EmptyBatchError):
            run_job(spark, name, empty_dir)
    else:
        assert_matches_sql(run_job(spark, name, empty_dir), name, empty_dir)
