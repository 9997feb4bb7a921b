"""Jobs whose results are approximate or model-based, checked against exact brute force."""

import numpy as np
from pyspark.sql import functions as F

from strata.operators.graph import connected_components
from strata.operators.quantiles import exact_percentiles
from strata.plans import gold, gold_jobs, segments
from strata.plans.silver import Silver


def test_exact_percentiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.integers(0, 50, 3000), np.full(500, 7), rng.normal(100, 30, 2000).round(2)])
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    probs = [0.2, 0.4, 0.5, 0.6, 0.8, 0.99]
    got = exact_percentiles(df, "x", probs)
    assert np.allclose(got, np.percentile(values, [p * 100 for p in probs]), atol=1e-9)


def test_connected_components_match_union_find(spark):
    rng = np.random.default_rng(5)
    n = 400
    keys = [(int(u), f"k{int(k)}") for u in range(n) for k in rng.integers(0, 300, rng.integers(0, 3))]
    parent = list(range(n))

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    by_key = {}
    for u, k in keys:
        by_key.setdefault(k, []).append(u)
    for members in by_key.values():
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for u in range(n):
        groups.setdefault(find(u), []).append(u)
    want = {u: min(g) for g in groups.values() for u in g}
    nodes = spark.createDataFrame([(u,) for u in range(n)], "id long")
    links = spark.createDataFrame(keys, "id long, key string")
    got = {r.id: r.component for r in connected_components(nodes, links).collect()}
    assert got == want


def test_campaign_reach_within_tolerance(spark, tables):
    touches = Silver(spark, tables).touches()
    exact = {
        r.campaign_id: r.n
        for r in touches.groupBy("campaign_id").agg(F.count_distinct(gold.recipient()).alias("n")).collect()
    }
    for r in gold_jobs.approx_campaign_reach(spark, tables).collect():
        assert abs(r.reach - exact[r.campaign_id]) <= 0.1 * exact[r.campaign_id]


def test_order_total_quantiles_rank_within_one_percent(spark, tables):
    orders = Silver(spark, tables).orders().where(
        ~F.coalesce(F.col("status") == "cancelled", F.lit(False)) & F.col("total_amount").isNotNull()
    )
    by_channel = {}
    for r in orders.select("channel", "total_amount").collect():
        by_channel.setdefault(r.channel, []).append(r.total_amount)
    for r in gold_jobs.order_total_quantiles(spark, tables).collect():
        values = sorted(by_channel[r.channel])
        n = len(values)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = int(np.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_churn_model_ranks_churners(spark, tables):
    s = Silver(spark, tables)
    feats = gold.churn_features(s.users(), s.orders())
    scored = gold.churn_probability(gold.train_churn_model(feats), feats).join(feats, "user_id")
    rows = scored.select("churn_probability", "churned").collect()
    pos = [r[0] for r in rows if r[1] == 1]
    neg = [r[0] for r in rows if r[1] == 0]
    auc = np.mean([(p > q) + 0.5 * (p == q) for p in pos for q in neg])
    assert auc >= 0.6
    pred = gold_jobs.churn_prediction(spark, tables)
    probs = [r.churn_probability for r in pred.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
    assert pred.count() == pred.select("user_id").distinct().count()


def test_segments_are_a_k_means_fixed_point(spark, tables):
    seg = segments.customer_segments(spark, tables)
    s = Silver(spark, tables)
    pts = segments.standardised(gold.rfm_scores(gold.purchase_behavior(s.users(), s.orders())))
    rows = pts.join(seg, "user_id").collect()
    assert {r.segment for r in rows} == set(range(5))
    feats = np.array([[r[c] for c in segments.FEATURES] for r in rows])
    labels = np.array([r.segment for r in rows])
    centers = np.array([feats[labels == k].mean(axis=0) for k in range(5)])
    dists = np.linalg.norm(feats[:, None, :] - centers[None, :, :], axis=2)
    own = dists[np.arange(len(rows)), labels]
    assert np.all(own <= dists.min(axis=1) + 1e-9)
    assert np.allclose(own, [r.distance for r in rows], atol=1e-9)
