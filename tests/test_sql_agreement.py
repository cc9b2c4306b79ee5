"""Every job with a SQL statement agrees with it, on the small tables and the odd ones."""

from __future__ import annotations

import os

import pytest

import oracle
from rxcycle.plans import jobs, reports
from rxcycle.plans.sql import sql_statements
from rxcycle.streaming import claims as streams

STATEMENTS = sql_statements()


def job(name):
    return getattr(jobs, name, None) or getattr(reports, name, None) or getattr(streams, name)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, oracle.duck(folder)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, tables, name):
    folder, con = tables
    oracle.assert_same_rows(job(name)(spark, folder), con, STATEMENTS[name])
