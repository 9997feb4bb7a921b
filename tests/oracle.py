"""Compares a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter


def duckdb_rows(sql: str, tables_root: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table().to_pandas()


def norm(v):
    if v is None:
        return None
    try:
        import pandas as pd

        if v is pd.NaT:
            return None
        if isinstance(v, pd.Timestamp):
            v = v.to_pydatetime()
    except ImportError:
        pass
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float, int)):
        return ("n", float(f"{float(v):.10g}"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("t", dt.datetime(v.year, v.month, v.day).isoformat())
    if hasattr(v, "asDict"):
        return ("l", repr([norm(x) for x in v]))
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        if v and all(isinstance(x, tuple) and len(x) == 2 for x in v) and not any(hasattr(x, "asDict") for x in v):
            return ("m", repr(sorted((repr(norm(k)), repr(norm(x))) for k, x in v)))
        return ("l", repr([norm(x) for x in v]))
    if isinstance(v, dict):
        return ("l", repr([norm(x) for x in v.values()]))
    return ("s", str(v))


def assert_same(df, sql: str, tables_root: str) -> None:
    from pyspark.sql.types import MapType

    got = df.toPandas()
    for f in df.schema.fields:
        if isinstance(f.dataType, MapType):
            got[f.name] = got[f.name].map(lambda d: sorted(d.items()) if isinstance(d, dict) else d)
    want = duckdb_rows(sql, tables_root)
    cols = list(df.columns)
    assert [c.lower() for c in want.columns] == [c.lower() for c in cols]
    want.columns = cols
    a = Counter(tuple(norm(x) for x in r) for r in got[cols].itertuples(index=False))
    b = Counter(tuple(norm(x) for x in r) for r in want[cols].itertuples(index=False))
    only_spark = list((a - b).elements())[:3]
    only_sql = list((b - a).elements())[:3]
    assert a == b, f"spark={sum(a.values())} sql={sum(b.values())} only spark={only_spark} only sql={only_sql}"
