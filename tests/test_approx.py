"""Approximate summaries stay inside their stated error."""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow.parquet as pq

from rarewatch.plans import profiles
from rarewatch.schema import FEATURES


def test_quantile_ranks_within_bound(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "address_days.parquet")).to_pandas()
    out = profiles.feature_quantiles_approx(spark, sf001).collect()
    assert len(out) == 40
    for f in FEATURES:
        vals = np.sort(table[f].dropna().astype(float).to_numpy())
        vals = vals[~np.isnan(vals)]
        n = len(vals)
        rows = sorted((r for r in out if r.feature == f), key=lambda r: r.q)
        assert [r.value for r in rows] == sorted(r.value for r in rows)
        for r in rows:
            lo = np.searchsorted(vals, r.value, side="left") + 1
            hi = np.searchsorted(vals, r.value, side="right")
            target = r.q * n
            dist = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert hi >= lo and dist <= 0.001 * n + 1, (f, r.q, r.value)


def test_distinct_addresses_within_error(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "address_days.parquet")).to_pandas()
    safe = table["label"] == "white"
    exact = {"safe": table[safe]["address"].dropna().nunique(), "threat": table[~safe]["address"].dropna().nunique()}
    rows = {"safe": int(safe.sum()), "threat": int((~safe).sum())}
    for r in profiles.distinct_addresses_approx(spark, sf001).collect():
        assert r.n_rows == rows[r.side]
        e = exact[r.side]
        assert abs(r.approx_addresses - e) <= (2 if e < 40 else math.ceil(0.05 * e))
