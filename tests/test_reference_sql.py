"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from compare import diff, duckdb_rows
from velora.plans import catalog, reference_sql


@pytest.mark.parametrize("name", reference_sql.names())
def test_query_matches_reference_sql(spark, sf001, name):
    df = getattr(catalog, name)(spark, sf001)
    rows = df.collect()
    cols, expected = duckdb_rows(sf001, reference_sql.load(name))
    assert list(df.columns) == list(cols)
    assert diff(rows, expected) == []


@pytest.mark.parametrize("name", reference_sql.names())
def test_query_matches_reference_sql_on_irregular_rows(spark, data_root, name):
    """The same check on a copy of the tables with NULLs, repeated rows and repeated keys."""
    import os

    d = f"{data_root}/odd"
    if not os.path.isdir(d):
        pytest.skip("no irregular copy of the tables next to the scale folders")
    df = getattr(catalog, name)(spark, d)
    cols, expected = duckdb_rows(d, reference_sql.load(name))
    assert diff(df.collect(), expected) == []
