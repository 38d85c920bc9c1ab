"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pandas as pd


def _cell(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        # DuckDB hands its decimals to pandas as floats.
        v = float(v)
    if isinstance(v, float):
        if v != v:
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo is not None else v
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _cell(v.item())
    return v


def normalise(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df = df[columns].astype(object).where(df[columns].notna(), None)
    rows = [tuple(_cell(v) for v in row) for row in df.itertuples(index=False, name=None)]
    return sorted(rows, key=repr)


def assert_same_rows(spark_df, duck_df: pd.DataFrame) -> None:
    columns = list(spark_df.columns)
    got = normalise(spark_df.toPandas(), columns)
    want = normalise(duck_df, columns)
    assert len(got) == len(want), f"{len(got)} rows, reference has {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
