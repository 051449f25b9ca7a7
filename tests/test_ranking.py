"""Global ranks and exact quantiles against brute force."""

import numpy as np

from terraloom.operators import ranking


def test_global_rank_is_a_permutation_in_key_order(spark):
    rng = np.random.default_rng(3)
    vals = [(f"k{int(v):06d}",) for v in rng.integers(0, 5000, 3000)]  # repeated keys included
    df = spark.createDataFrame(vals, "k string")
    got = ranking.with_global_rank(df, "k", "r", rows_per_bucket=200).collect()
    ranks = sorted(r.r for r in got)
    assert ranks == list(range(1, len(vals) + 1))
    by_rank = [r.k for r in sorted(got, key=lambda r: r.r)]
    assert by_rank == sorted(v[0] for v in vals)


def test_exact_quantiles_match_interpolation_formula(spark):
    rng = np.random.default_rng(5)
    v = np.round(rng.normal(145, 3, 2001), 8)
    v[:50] = 140.0  # a run of equal values
    df = spark.createDataFrame([(float(x),) for x in v], "x double")
    probs = [k / 100 for k in range(1, 100)]
    got = ranking.exact_quantiles(df, "x", probs, rows_per_bucket=150)
    s = np.sort(v)
    n = len(s)
    for k, q in zip(range(1, 100), got):
        h = (n - 1) * k / 100
        lo = int(np.floor(h))
        want = s[lo] + (h - lo) * (s[min(lo + 1, n - 1)] - s[lo])
        assert abs(q - want) < 1e-9


def test_quantiles_of_one_value_and_of_none(spark):
    same = spark.range(1000).selectExpr("2.5D AS x")
    assert ranking.exact_quantiles(same, "x", [0.0, 0.3, 1.0], rows_per_bucket=10) == [2.5, 2.5, 2.5]
    assert ranking.exact_quantiles(same.where("x > 3"), "x", [0.5]) == [None]
