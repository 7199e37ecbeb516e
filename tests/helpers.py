"""Comparison of DataFrames with expected rows, order-free."""

import math

import pandas as pd


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float):
        return round(v, 6)
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(v, (list, dict)) and pd.isna(v)) else v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x) for x in r))


def spark_rows(df, columns=None) -> list[tuple]:
    columns = columns or df.columns
    return sorted(
        (tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()),
        key=lambda r: tuple((x is None, str(type(x)), x) for x in r),
    )


def duck_rows(con, sql: str, columns) -> list[tuple]:
    return rows_of(con.sql(sql).df(), columns)


def duck_connection(folder: str, names):
    import os

    import duckdb

    con = duckdb.connect()
    for n in names:
        path = os.path.join(folder, f"{n}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{path}/**/*.parquet')"
                    if os.path.isdir(path) else f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{path}')")
    return con
