"""Models checked against brute force (k-means assignment, least squares) and held-out
accuracy on made-up lines whose refunds follow a known rule."""

from __future__ import annotations

import datetime as dt

import numpy as np

from ordermart.operators import cleaning, learning
from rows import line, raw_frame


def _cleaned(spark, rows):
    return cleaning.clean_orders(raw_frame(spark, rows))


def _customers(n: int):
    rows = []
    for c in range(n):
        orders = 1 + (c % 5) * 3
        for o in range(orders):
            day = 1 + (c * 7 + o) % 28
            rows.append(line(order_id=str(1000 * c + o), item_id="1", cust_id=str(c), total=f"{15 + c % 7}.00",
                             value=f"{20 + c % 7}.00", order_date=f"{1 + o % 12}/{day}/2020"))
    return rows


def test_kmeans_segments_cover_every_customer_with_nearest_centre(spark):
    cleaned = _cleaned(spark, _customers(40))
    segments = learning.customer_kmeans_segments(cleaned, k=3, seed=3)
    rows = segments.collect()
    assert len(rows) == 40 and len({r.customer_id for r in rows}) == 40
    assert {r.segment for r in rows} <= {0, 1, 2}
    feats = np.array([[r.recency_days, np.log1p(r.orders), np.log1p(max(r.revenue, 0))] for r in rows], dtype=float)
    z = (feats - feats.mean(axis=0)) / np.where(feats.std(axis=0, ddof=1) == 0, 1, feats.std(axis=0, ddof=1))
    labels = np.array([r.segment for r in rows])
    centres = {s: z[labels == s].mean(axis=0) for s in set(labels)}
    for point, label in zip(z, labels):
        nearest = min(centres, key=lambda s: np.sum((point - centres[s]) ** 2))
        assert np.isclose(np.sum((point - centres[nearest]) ** 2), np.sum((point - centres[label]) ** 2), atol=1e-6)


def test_forecast_matches_least_squares(spark):
    rows = []
    for m in range(1, 7):
        amount = 100 + 10 * m + (3 if m % 2 else -3)
        rows.append(line(order_id=str(m), order_date=f"{m}/5/2021", value=f"{amount}.00",
                         discount_amount="0.00", total=f"{amount}.00", qty_ordered="1", price=f"{amount}.00"))
    forecast = learning.category_revenue_forecast(_cleaned(spark, rows), horizon=2).orderBy("month").collect()
    t = np.arange(-5, 1, dtype=float)
    y = np.array([100 + 10 * m + (3 if m % 2 else -3) for m in range(1, 7)], dtype=float)
    slope, intercept = np.polyfit(t, y, 1)
    assert [r.month for r in forecast] == [dt.date(2021, 7, 1), dt.date(2021, 8, 1)]
    assert np.allclose([r.forecast_revenue for r in forecast], [round(intercept + slope * s, 2) for s in (1, 2)])


def test_refund_model_learns_a_known_rule_on_held_out_orders(spark):
    # made-up rule: lines paid by voucher are refunded, others are not
    rows = []
    for i in range(600):
        method = "voucher" if i % 3 == 0 else "card"
        base = line(order_id=str(10_000 + i), item_id=str(i % 17), payment_method=method)
        rows.append(base)
        if method == "voucher":
            rows.append(dict(base, status="refund"))
    raw = raw_frame(spark, rows)
    scored = learning.refund_propensity_model(cleaning.clean_orders(raw), raw)
    auc = scored.select("holdout_auc").first()[0]
    assert auc is not None and auc > 0.9
    assert scored.count() == 600
