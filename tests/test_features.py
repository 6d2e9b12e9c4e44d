import os
import re
import tempfile

from cellcast.plans import cleaning

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns_with_filters_pushed(spark, data_root):
    from cellcast.plans import profiles

    plan = _plan(profiles.cell_daily_demand(spark, os.path.join(data_root, "sf0.001")))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert scans
    for line in scans:
        assert "ReadSchema: struct<geohash:string,day:int,demand:double>" in line
        assert "IsNotNull(geohash)" in line and "IsNotNull(day)" in line


def test_column_profile_counts_by_number_and_value_alone(spark, sf001):
    plan = _plan(cleaning.column_profile(spark, sf001))
    assert re.search(r"HashAggregate\(keys=\[place#\d+, value#\d+\], functions=\[partial_count", plan)
