"""The boosting replay against a plain Python replay of the same rounds."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from flowlearn.functions.classes import CLASS_NAMES
from flowlearn.jobs import learning


def clamp(e: float) -> float:
    return min(max(e, 1e-10), 1 - 1e-10)


def _replay(data_dir: str) -> list[tuple]:
    members = pd.read_parquet(os.path.join(data_dir, "members.parquet"))
    votes = pd.read_parquet(os.path.join(data_dir, "member_votes.parquet")).drop_duplicates(["row_id", "member_id"])
    samples = pd.read_parquet(os.path.join(data_dir, "flow_samples.parquet"), columns=["row_id", "label_name"])
    code = {n: i for i, n in enumerate(CLASS_NAMES)}
    samples["label"] = samples.label_name.map(code)
    boost = members[members.run_kind == "boosting"].sort_values(["position", "member_id"])
    bv = votes[votes.member_id.isin(boost.member_id)]
    rows = samples[samples.row_id.isin(bv.row_id) & samples.label.notna()].sort_values("row_id")
    ids, label = rows.row_id.values, rows.label.values.astype(int)
    n = len(ids)
    w = np.full(n, 1.0 / n)
    totals = np.full((n, 6), np.nan)
    out = []
    for t, mid in enumerate(boost.member_id):
        mv = bv[bv.member_id == mid].set_index("row_id").prediction
        pred = pd.Series(ids).map(mv).values
        right = np.array([p == p and p is not None and int(p) == y for p, y in zip(pred, label)])
        eps = clamp(w[~right].sum() / w.sum())
        beta = eps / (1 - eps)
        alpha = math.log(1 / beta)
        for i, p in enumerate(pred):
            if p == p and p is not None:
                c = int(p)
                totals[i, c] = (0.0 if np.isnan(totals[i, c]) else totals[i, c]) + alpha
        rounded = np.round(totals, 6)
        ens = np.array([int(np.nanargmax(r)) if not np.all(np.isnan(r)) else 0 for r in rounded])
        ok = ens == label
        e_raw = w[~ok].sum() / w.sum()
        e = clamp(e_raw)
        b = e / (1 - e)
        w = np.where(ok, w * b, w)
        w = w / w.sum()
        out.append((t, int(mid), eps, beta, alpha, e_raw, right.mean(), ok.mean()))
        if e_raw == 0:
            break
    return out


def test_boosting_replay_matches_python(spark, sf_small):
    got = learning.boosting_replay(spark, sf_small).orderBy("round").collect()
    want = _replay(sf_small)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert (g["round"], g["member_id"]) == w[:2]
        for field, value in zip(["epsilon", "beta", "vote_weight", "ensemble_error", "member_accuracy",
                                 "ensemble_accuracy"], w[2:]):
            assert g[field] == pytest.approx(value, rel=1e-9, abs=1e-12), field
