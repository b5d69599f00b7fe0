"""Every job that reference SQL can state, against that SQL on DuckDB.

Run on the odd tables (nulls, repeated rows, repeated keys) and the
smallest scale.
"""

import os

import pytest

from areapanel import jobs
from areapanel.plans import county_sql, quality_sql, state_sql, study_sql
from areapanel.streaming import feed_sql
from compare import assert_same_rows

MODULES = (state_sql, county_sql, quality_sql, study_sql, feed_sql)


def sql_for(name):
    const = name.upper() + "_SQL"
    for m in MODULES:
        if hasattr(m, const):
            return getattr(m, const)
    return None


JOB_NAMES = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
                   and sql_for(n) is not None and n not in {"Tables", "StudyWindow"})


def test_most_jobs_have_sql():
    assert len(JOB_NAMES) >= 50


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_matches_sql(spark, data_root, folder, name):
    data = os.path.join(data_root, folder)
    assert_same_rows(getattr(jobs, name)(spark, data), sql_for(name), data)
