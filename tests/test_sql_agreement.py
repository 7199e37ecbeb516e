"""The parsing and catalogue queries agree with their plain SQL statements.

Each query is run on Spark and its statement on DuckDB over the same tables,
at the smallest scale and over the copy with nulls, repeats and repeated keys.
"""

import os

import pytest

from helpers import duck_connection, duck_rows, spark_rows
from wallclock.plans import queries as q
from wallclock.plans.oracle import ORACLE_SQL
from wallclock.sources.tables import TABLE_NAMES

QUERIES = {name: getattr(q, name) for name in ORACLE_SQL}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql(spark, folder, name):
    df = QUERIES[name](spark, folder)
    con = duck_connection(folder, TABLE_NAMES)
    got = spark_rows(df)
    want = duck_rows(con, ORACLE_SQL[name], df.columns)
    assert len(got) == len(want)
    assert got == want
