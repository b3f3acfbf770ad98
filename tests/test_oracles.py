"""Each report with an SQL statement returns exactly what the statement returns."""

import os

import pytest

from support import assert_same
from vigilo import jobs
from vigilo.plans import sql as oracle

REPORTS = [n for n in oracle.names() if hasattr(jobs, n)]


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_matches_sql(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    assert_same(getattr(jobs, name)(spark, path), oracle.load(name), path)
