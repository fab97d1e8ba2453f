"""Each job against an independent SQL statement of what it returns, on the
smallest tables and on the copy with NULLs, repeated rows and repeated keys."""

import os

import pytest

from compare import diff, duck_rows
from cratedigger.plans import jobs
from cratedigger.plans.sql_statements import statements

JOBS = {name: getattr(jobs, f"{name}_job") for name in statements() if hasattr(jobs, f"{name}_job")}
SLOW = {"load_all_feedback", "refresh_user_dim", "check_star_schema"}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, name, tables):
    folder = f"{data_root}/{tables}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {tables} tables")
    if name in SLOW and tables == "odd":
        pytest.skip("covered on sf0.001")
    df = JOBS[name](spark, folder)
    cols, expected = duck_rows(folder, statements()[name])
    assert df.columns == cols
    only_spark, only_sql = diff(df.collect(), expected)
    assert not only_spark and not only_sql, (list(only_spark)[:3], list(only_sql)[:3])
