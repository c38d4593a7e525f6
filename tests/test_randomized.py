"""Randomised brute-force checks of the skew-safe building blocks against numpy/pandas,
on built rows with NULLs, repeated values and one key holding most rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoptrail.operators.quantiles import exact_quantiles
from shoptrail.operators.windows import file_order_features
from shoptrail.sources.tables import ORDER_LINES_SCHEMA

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

values = st.one_of(st.none(), st.integers(-5, 5).map(float), st.floats(-1e6, 1e6, allow_nan=False))


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from([0, 0, 0, 0, 1, 2]), values), min_size=1, max_size=80),
       bucket=st.integers(1, 6))
def test_bucketed_quantiles_match_numpy(spark, rows, bucket):
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: (r.q25, r.q50, r.q75) for r in
           exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], ["q25", "q50", "q75"], bucket_values=bucket,
                           direct=False).collect()}
    want = {}
    for g in {g for g, _ in rows}:
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        if len(vals):
            want[g] = tuple(np.percentile(vals, [25, 50, 75]))
    assert set(got) == set(want)
    for g in want:
        assert np.allclose(got[g], want[g], rtol=1e-9, atol=1e-6)


@SETTINGS
@given(data=st.lists(st.tuples(st.sampled_from([7, 7, 7, 7, 8, 9, None]), st.sampled_from(["A", "A", "B", "C"]),
                               st.sampled_from(["o1", "o2", "o3"]), st.integers(-3, 9),
                               st.one_of(st.none(), st.floats(0, 50, allow_nan=False))),
                     min_size=1, max_size=60),
       block=st.integers(1, 7))
def test_block_split_running_sums_and_lags_match_pandas(spark, data, block):
    base = dt.datetime(2011, 1, 1)
    rows = [(o, p, None, q, pr, None if pr is None else q * pr, base + dt.timedelta(hours=i), c, i)
            for i, (c, p, o, q, pr) in enumerate(data)]
    df = spark.createDataFrame(rows, ORDER_LINES_SCHEMA)
    got = file_order_features(df, block_rows=block, split=True).toPandas().set_index("row_seq").sort_index()
    pdf = pd.DataFrame(rows, columns=ORDER_LINES_SCHEMA.names).set_index("row_seq").sort_index()
    for tag, key in (("cust", "customer_id"), ("prod", "product_id"), ("order", "order_id")):
        for v in ("total", "quantity", "price"):
            want = pdf.groupby(pdf[key].fillna(-1) if key == "customer_id" else pdf[key])[v].transform(
                lambda s: s.expanding().sum())
            if key == "customer_id":
                want = want.where(pdf[key].notna())
            col = got[f"cum_{v}_by_{tag}"].astype(float)
            both_na = col.isna() & want.isna()
            assert (both_na | np.isclose(col.fillna(0), want.fillna(0))).all(), (tag, v)
    prev_q = pdf.groupby(pdf["customer_id"].fillna(-1))["quantity"].shift(1)
    want_q = (pdf["quantity"] - prev_q).where(pdf["customer_id"].notna())
    col = got["quantity_diff"].astype(float)
    assert ((col.isna() & want_q.isna()) | np.isclose(col.fillna(0), want_q.fillna(0))).all()
