"""Customer maps, preview replay and kept neighbours, against plain versions on small made-up rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from folders import data_root

from pointmap.operators.knn import knn_graph
from pointmap.plans.orders import map_customers
from pointmap.plans.previews import preview_log, replay_event_log, replay_requests

START = dt.datetime(2025, 3, 1)


def plain_replay(events):
    """One event after another, as a single store would see them."""
    known = {(int(u // 10), kind, ts) for ts, u, kind in events if None not in (ts, u, kind)}
    changes = {}
    for resource, kind, ts in known:
        if kind == "error":
            changes.setdefault(resource, []).append(ts)
    stored, out = {}, {}
    for resource, kind, ts in sorted((k for k in known if k[1] != "error"), key=lambda k: k[2]):
        last = stored.get((resource, kind))
        live = last is not None and ts < last + dt.timedelta(hours=1) and not any(last <= c <= ts for c in changes.get(resource, []))
        if not live:
            stored[resource, kind] = last = ts
        out[resource, kind, ts] = (live, last)
    return out


def replayed(frame):
    return {(r.resource, r.settings, r.requested_at): (r.reused, r.stored_at) for r in frame.collect()}


@pytest.mark.parametrize("spread", [60, 4000, 40_000])
def test_replay_equals_plain_store(spark, spread):
    rng = np.random.default_rng(spread)
    events = [(START + dt.timedelta(seconds=int(rng.integers(spread)) * 30), int(rng.choice([3, 5, 12])), str(rng.choice(["view", "click", "error"], p=[0.6, 0.38, 0.02])))
              for _ in range(1500)]
    events += [(None, 1, "view"), (START, None, "view"), (START, 1, None), (START, -5, "view"), *events[:20]]
    frame = spark.createDataFrame(events, "ts timestamp_ntz, user_id long, event_type string")
    assert replayed(replay_requests(*preview_log(frame))) == plain_replay(events)
    assert replay_requests(*preview_log(frame.where("false"))).count() == 0


def test_replay_of_the_event_log(spark):
    root = data_root("odd")
    events = spark.read.parquet(f"{root}/events.parquet").selectExpr("cast(ts as timestamp_ntz) ts", "user_id", "event_type").collect()
    assert replayed(replay_event_log(spark, root)) == plain_replay([tuple(r) for r in events])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customer_map(spark, folder):
    root = data_root(folder)
    got = map_customers(spark, root).toPandas().set_index("c_custkey").sort_index()
    orders, customers = (pd.read_parquet(f"{root}/{t}.parquet") for t in ("orders", "customer"))
    price = orders["o_totalprice"].astype(float).replace([np.inf, -np.inf], np.nan)
    groups = orders.assign(price=price)[orders["o_custkey"].isin(customers["c_custkey"])].groupby("o_custkey")["price"]
    x = pd.DataFrame({"n": groups.size(), "sum": groups.sum(min_count=1), "mean": groups.mean(), "max": groups.max()}).sort_index()
    assert got.index.tolist() == x.index.tolist()
    x = x.fillna(x.mean())
    z = ((x - x.mean()) / x.std(ddof=0)).to_numpy()
    axes = np.linalg.eigh(z.T @ z)[1][:, ::-1][:, :2]
    want = z @ axes
    for i, axis in enumerate(("x", "y")):
        assert min(np.abs(got[axis] - want[:, i]).max(), np.abs(got[axis] + want[:, i]).max()) < 2e-3
    labels = customers.set_index("c_custkey")["c_mktsegment"].reindex(got.index)
    assert (labels.fillna("-") == got["label"].fillna("-")).all()
