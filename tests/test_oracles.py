"""Every job that has a DuckDB statement of its result must match it."""

import os

import pytest

from tests.oracle import assert_same, duck
from cellcast.plans import registry
from cellcast.plans.submissions import ChecksFailed

CASES = sorted(registry.ORACLES)


def _export_must_fail(con) -> bool:
    """The export refuses a run that holds some Index twice."""
    sql = "SELECT count(*) - count(DISTINCT Index) FROM submissions WHERE run = 'ensemble_v1'"
    return con.sql(sql).fetchall()[0][0] > 0


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_matches_duckdb(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    job, sql = registry.ORACLES[name]
    con = duck(data_dir)
    if name == "prediction_export" and _export_must_fail(con):
        with pytest.raises(ChecksFailed):
            job(spark, data_dir)
        return
    assert_same(job(spark, data_dir), con, sql)
