"""Test that every job runs on an empty landing zone."""

import pytest

from mailcellar.plans import get_jobs
from tests.builders import write_landing

JOBS = get_jobs()


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_no_rows(spark, tmp_path, name):
    assert not JOBS[name](spark, write_landing(tmp_path)).collect()
