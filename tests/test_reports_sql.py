"""Every report and run with reference SQL returns exactly the rows DuckDB computes from it."""

from __future__ import annotations

import pytest

from tableflow.plans import reports, runs
from tableflow.plans.sql import reference_sql, reference_sql_names

from .conftest import assert_same_rows, duck


def _query(name: str):
    return getattr(reports, name, None) or getattr(runs, name)


@pytest.mark.parametrize("name", reference_sql_names())
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_query_matches_reference_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    df = _query(name)(spark, path)
    got = [tuple(r) for r in df.collect()]
    rel = duck(path).sql(reference_sql(name))
    assert df.columns == rel.columns
    assert_same_rows(got, rel.fetchall())
