import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.operators import approx
from ledgerline.operators.quantiles import exact_quantiles, iqr_filter, iqr_filter_sequential


def test_exact_quantiles_match_numpy_with_a_hot_group(spark):
    rng = np.random.default_rng(7)
    rows = [("hot", float(x)) for x in rng.lognormal(5, 2, 6000).round(2)]
    rows += [("hot", 0.0)] * 500  # many repeats of one value
    rows += [(f"g{i % 37}", float(x)) for i, x in enumerate(rng.normal(100, 30, 1500).round(2))]
    rows += [("single", 42.0), ("pair", 1.0), ("pair", 3.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    probs = [0.25, 0.5, 0.75]
    got = {r["g"]: r for r in exact_quantiles(df, "v", probs, by=["g"], names=["a", "b", "c"], accuracy=200).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        expect = np.quantile(np.array(vals), probs)
        assert got[g]["n"] == len(vals)
        assert [got[g][k] for k in "abc"] == pytest.approx(list(expect), rel=1e-12, abs=1e-9)


def test_exact_quantiles_overall(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    row = exact_quantiles(df, "v", [0.25, 0.75]).first()
    assert (row["q0"], row["q1"]) == (1.75, 4.75)


def test_iqr_filter_keeps_bounds(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (7.0,)], "v double")
    assert sorted(r[0] for r in iqr_filter(df, "v").collect()) == [1.0, 2.0, 3.0, 7.0]


def test_sequential_rounds_differ_from_one_pass(spark):
    pairs = [(1, 1), (2, 2), (3, 3), (4, 4), (5, 9), (100, 20)]
    df = spark.createDataFrame([(0, float(a), float(b)) for a, b in pairs], "k int, a double, b double")
    kept, rounds = iqr_filter_sequential(df, ["k", "a", "b"])
    assert kept.count() == 4
    assert [r["rows_in"] for r in rounds] == [6, 6, 5] and rounds[-1]["rows_out"] == 4


def test_empty_input(spark):
    df = spark.createDataFrame([], "v double")
    assert iqr_filter(df, "v").count() == 0
    assert exact_quantiles(df, "v", [0.5]).count() == 0


def test_approx_operators_within_bounds(spark):
    rng = np.random.default_rng(3)
    n = 20000
    locs = rng.choice(["A", "B", "C"] + [f"L{i}" for i in range(200)], size=n, p=None)
    locs[: n // 3] = "HOT"
    rows = [(str(l), f"C{int(c)}", float(a)) for l, c, a in zip(locs, rng.integers(0, 3000, n), rng.exponential(500, n).round(2))]
    df = spark.createDataFrame(rows, "loc string, cust string, amt double")
    exact = {r["loc"]: r["d"] for r in df.groupBy("loc").agg(F.count_distinct("cust").alias("d")).collect()}
    for r in approx.approx_distinct_by(df, "loc", "cust").collect():
        assert abs(r["approx_customers"] - exact[r["loc"]]) <= 0.05 * exact[r["loc"]] + 1
    hh = {r["loc"]: r["approx_rows"] for r in approx.heavy_hitters(df, "loc", 0.01).collect()}
    assert "HOT" in hh and all(v >= 0.009 * n for v in hh.values())
    q = approx.approx_quantiles_by(df, "loc", "amt", [0.5], ["median"]).where(F.col("loc") == "HOT").first()
    vals = np.sort(np.array([a for l, _, a in rows if l == "HOT"]))
    rank = np.searchsorted(vals, q["median"], side="right")
    assert abs(rank - 0.5 * len(vals)) <= 0.01 * len(vals) + 1


def test_sample_is_deterministic_and_stratified(spark):
    df = spark.range(0, 50000).select(F.col("id"), (F.col("id") % 5).alias("s"))
    a = approx.bernoulli_sample(df, 0.01, seed=11)
    b = approx.bernoulli_sample(df.repartition(13), 0.01, seed=11)
    assert sorted(a.collect()) == sorted(b.collect())
    for r in a.groupBy("s").count().collect():
        m = 10000
        assert abs(r["count"] - 0.01 * m) <= 4 * (0.0099 * m) ** 0.5 + 1


def test_global_quantiles_match_numpy(spark):
    from ledgerline.operators.quantiles import global_quantiles

    rng = np.random.default_rng(11)
    vals = np.concatenate([rng.lognormal(3, 2, 5000).round(2), np.zeros(3000), [1e9]])
    df = spark.createDataFrame([(float(v),) for v in vals], "v double").repartition(6)
    n, qs = global_quantiles(df, "v", [0.25, 0.5, 0.75, 0.999], accuracy=100)
    assert n == len(vals)
    assert qs == pytest.approx(list(np.quantile(vals, [0.25, 0.5, 0.75, 0.999])), rel=1e-12)


def test_missed_brackets_are_widened(spark, monkeypatch):
    from ledgerline.operators import quantiles

    # Brackets with no margin miss their ranks; the result must still be exact.
    monkeypatch.setattr(quantiles, "_bracket_probs", lambda probs, accuracy: [p for p in probs for _ in (0, 1)])
    seen = []
    real = quantiles.materialize_observed

    def spy(df, **metrics):
        staged, values = real(df, **metrics)
        seen.append(values)
        return staged, values

    monkeypatch.setattr(quantiles, "materialize_observed", spy)
    rng = np.random.default_rng(5)
    rows = [(f"g{i % 3}", float(x)) for i, x in enumerate(rng.normal(0, 1, 3000).round(6))]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["q0"], r["q1"]) for r in quantiles.exact_quantiles(df, "v", [0.3, 0.9], by=["g"], accuracy=50).collect()}
    n, overall = quantiles.global_quantiles(df, "v", [0.3, 0.9], accuracy=50)
    assert overall == pytest.approx(list(np.quantile([v for _, v in rows], [0.3, 0.9])))
    for g in got:
        vals = [v for k, v in rows if k == g]
        assert got[g] == pytest.approx(tuple(np.quantile(vals, [0.3, 0.9])))
    assert any(v.get("missed", 0) > 0 for v in seen)


def test_small_groups_are_not_copied(spark, capsys):
    rows = [(f"g{i % 500}", float(i)) for i in range(3000)]
    found = exact_quantiles(spark.createDataFrame([*rows, (None, 1.0)], "g string, v double"), "v", [0.5], by=["g"])
    found.explain()
    # Only a large group's brackets go to several places; for small ones the copies would outweigh the values.
    assert "Generate" not in capsys.readouterr().out
    assert {r["g"]: r["q0"] for r in found.collect()} == {f"g{i}": i + 1250.0 for i in range(500)}
