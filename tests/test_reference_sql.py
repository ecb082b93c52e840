"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from conftest import data_root
from tessera.jobs import JOBS
from tessera.plans.sql import reference_names, reference_sql

CASES = [(name, sf) for sf in ("sf0.001", "odd") for name in reference_names()]


@pytest.mark.parametrize("name,sf", CASES, ids=[f"{n}-{s}" for n, s in CASES])
def test_matches_reference_sql(spark, name, sf):
    root = data_root(sf)
    assert_same(JOBS[name](spark, root), duck(root), reference_sql(name))


def test_every_job_is_registered():
    assert set(reference_names()) <= set(JOBS)
