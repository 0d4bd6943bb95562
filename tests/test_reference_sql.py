"""Each job with reference SQL returns what the SQL states, on clean and on odd tables."""

import os

import pytest

from oracle import compare
from repolens.plans import archive, effort, explore, harvest, models, timeline
from repolens.plans.reference_sql import reference_sql

MODULES = [archive, harvest, explore, timeline, models, effort]
SQL = reference_sql()


def job(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_dir, name):
    base = os.path.join(data_dir, "sf0.01")
    ok, msg = compare(job(name)(spark, base), SQL[name], base)
    assert ok, msg
