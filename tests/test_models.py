"""Queries without exact SQL: sketches, sampling, generation and models, checked
against brute-force computations, laws and held-out accuracy."""

from __future__ import annotations

import contextlib
import io
import math
import os

import numpy as np
from pyspark.sql import functions as F

from orderlens import queries as q
from orderlens.operators import  sketches
from orderlens.sources import tables


def _raw_pandas(spark, small_dir):
    return tables.sales_raw(spark, small_dir).toPandas()


def test_approx_percentiles_are_actual_values_near_the_exact_rank(spark, small_dir):
    pdf = _raw_pandas(spark, small_dir).dropna(subset=["category", "total_value"])
    out = q.approx_order_value_percentiles(spark, small_dir).collect()
    assert len(out) == pdf["category"].nunique()
    for r in out:
        values = np.sort(pdf.loc[pdf.category == r.category, "total_value"].to_numpy())
        n = len(values)
        assert r.n == n
        for qv, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_rank = math.ceil(qv * n)
            ranks = np.nonzero(values == got)[0] + 1
            assert len(ranks) > 0
            assert min(abs(ranks - exact_rank)) <= 0.01 * n + 1


def test_approx_distinct_within_five_percent(spark, small_dir):
    exact = {(r.year, r.month): r.n for r in q.order_date_parts(spark, small_dir)
             .join(tables.sales_raw(spark, small_dir).select("order_id").distinct(), "order_id")
             .groupBy("year", "month").agg(F.countDistinct("order_id").alias("n")).collect()}
    for r in q.approx_distinct_orders_by_month(spark, small_dir).collect():
        assert abs(r.distinct_orders - exact[(r.year, r.month)]) <= 0.05 * exact[(r.year, r.month)] + 1
        assert r.distinct_orders <= r.records * 1.05 + 1


def test_sample_is_reproducible_and_within_error_bound(spark, small_dir):
    raw = tables.sales_raw(spark, small_dir)
    f = 0.2
    a = sketches.sample_records(raw.repartition(1), f, 11).collect()
    b = sketches.sample_records(raw.repartition(7), f, 11).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    pdf = _raw_pandas(spark, small_dir)
    est = {(r.year, r.month): r.estimated_revenue for r in sketches.sampled_revenue_estimate(raw, f, 11).collect()}
    parts = q.order_date_parts(spark, small_dir).toPandas()
    pdf = pdf.assign(year=parts.year, month=parts.month)
    for (y, m), e in est.items():
        sel = pdf[(pdf.year == y) & (pdf.month == m)] if y is not None and not math.isnan(y) else pdf[pdf.year.isna()]
        tv = sel.total_value.fillna(0.0)
        bound = 4 * math.sqrt((1 - f) / f * float((tv ** 2).sum()))
        assert abs(e - float(tv.sum())) <= bound + 1e-6


def _irls_poisson(X, y, w, iters=100):
    beta = np.zeros(X.shape[1])
    beta[0] = math.log(max((w * y).sum() / w.sum(), 1e-9))
    for _ in range(iters):
        mu = np.exp(X @ beta)
        grad = X.T @ (w * (y - mu))
        hess = X.T @ (X * (w * mu)[:, None])
        step = np.linalg.solve(hess, grad)
        beta += step
        if np.max(np.abs(step)) < 1e-13:
            break
    return beta


def test_preview_rows_come_from_the_table(spark, small_dir):
    rows = q.preview_rows(spark, small_dir).collect()
    everything = set(map(tuple, tables.sales_raw(spark, small_dir).collect()))
    assert len(rows) == 5 and all(tuple(r) in everything for r in rows)


def test_sample_does_not_depend_on_files(spark, small_dir, scratch):
    raw = tables.sales_raw(spark, small_dir)
    raw.repartition(3).write.parquet(f"{scratch}/same-rows-in-other-files")
    again = spark.read.parquet(f"{scratch}/same-rows-in-other-files")
    assert sorted(map(str, sketches.sample_records(raw, 0.2, 9).collect())) == sorted(map(str, sketches.sample_records(again, 0.2, 9).collect()))
