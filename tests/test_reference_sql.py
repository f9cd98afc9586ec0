"""Every job with reference SQL returns the rows DuckDB computes from the same files."""

import inspect
import os

import pytest

from shopflow.plans import jobs
from shopflow.plans.reference_sql import reference_sql
from tests import support

JOBS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and reference_sql(name) is not None
)
SAMPLES = ["sf0.001", "odd"]


@pytest.mark.parametrize("sample", SAMPLES)
@pytest.mark.parametrize("name", JOBS)
def test_matches_reference(spark, data_root, sample, name):
    root = os.path.join(data_root, sample)
    if not os.path.isdir(root):
        pytest.skip(f"no {sample} tables")
    df = getattr(jobs, name)(spark, root)
    names, expected = support.duck_rows(support.duck_for(root), reference_sql(name))
    assert df.columns == names
    problem = support.same_rows(support.spark_rows(df), expected)
    assert problem is None, problem
