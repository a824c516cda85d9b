"""Strict reading, customer history, velocity, the spending cube and customer scores, on rows made up here."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from helpers import landing_rows
from ledgerline.operators.quantiles import part_bounds
from ledgerline.plans.cube import spend_cube
from ledgerline.plans.customer_scores import customer_churn_scores, customer_rfm
from ledgerline.plans.history import customer_history
from ledgerline.plans.pipelines import run_curated
from ledgerline.plans.strict import UnreadableValues, unreadable_values
from ledgerline.plans.velocity import transaction_velocity
from ledgerline.sources.sinks import FolderWarehouse

D = dt.date
FACT = "TransactionID string, TransactionDate date, TransactionTime bigint, TransactionAmount double, CustomerID string"
CUSTOMER = "CustomerID string, Age bigint, CustGender string, CustLocation string, CustAccountBalance double"


def test_unreadable_values_stop_a_strict_load(spark, scratch):
    good = [{"CustomerID": f"C{i}"} for i in range(3)]
    bad = [
        {"CustAccountBalance": "1,250.00"}, {"CustAccountBalance": "1,250.00", "CustGender": None}, {"CustAccountBalance": " 5"},
        {"CustAccountBalance": "nan"}, {"TransactionAmountINR": ""}, {"TransactionDate": "31/2/80"}, {"TransactionTime": "x"},
        {"CustomerDOB": "31/2/80"}, {"CustomerDOB": "31/2/80", "CustGender": "T"}, {"CustomerDOB": "soon", "CustLocation": " NA "},
    ]
    found = unreadable_values(landing_rows(spark, good + bad)).collect()
    assert sorted((r["column_name"], r["value"], r["lines"]) for r in found) == [
        ("CustAccountBalance", " 5", 1), ("CustAccountBalance", "1,250.00", 2), ("CustomerDOB", "31/2/80", 1),
    ]
    wh = FolderWarehouse(scratch)
    run_curated(landing_rows(spark, good), wh, strict=True)
    before = {name: wh.read(spark, name).count() for name in ("staging", "customer", "transaction", "time")}
    with pytest.raises(UnreadableValues, match="CustAccountBalance '1,250.00' in 2 line"):
        run_curated(landing_rows(spark, good + bad), wh, strict=True)
    assert {name: wh.read(spark, name).count() for name in before} == before == {"staging": 3, "customer": 3, "transaction": 3, "time": 1}


def test_history_has_a_version_for_each_run_of_equal_states(spark):
    t = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    rows = [
        ("C1", D(2024, 1, 1), 10, "T1", "F", "Zarvik", t), ("C1", D(2024, 1, 3), 10, "T2", "F", " ZARVIK ", t),
        ("C1", D(2024, 1, 5), 10, "T3", "F", "Olm", t), ("C1", D(2024, 1, 5), 10, "T4", "F", "Éda", t),  # the greater id counts
        ("C1", D(2024, 1, 9), 10, "T5", "F", "Éda", t), ("C1", D(2024, 2, 1), 10, "T6", "F", "zarvik", t), ("C1", D(2024, 2, 2), 9, "T7", "M", "zarvik", t),
        ("C2", D(2024, 1, 1), 10, "T8", "M", "Olm", t), ("C2", D(2024, 1, 1), 10, "T8", "M", "Kev", t + dt.timedelta(1)),
    ]
    made = customer_history(spark.createDataFrame(rows, "CustomerID string, TransactionDate date, TransactionTime bigint, TransactionID string, CustGender string, CustLocation string, landed_at timestamp"))
    assert sorted(map(tuple, made.collect())) == [
        ("C1", 1, "F", "ZARVIK", D(2024, 1, 1), D(2024, 1, 5)), ("C1", 2, "F", "ÉDA", D(2024, 1, 5), D(2024, 2, 1)),
        ("C1", 3, "F", "ZARVIK", D(2024, 2, 1), D(2024, 2, 2)), ("C1", 4, "M", "ZARVIK", D(2024, 2, 2), None), ("C2", 1, "M", "KEV", D(2024, 1, 1), None),
    ]


def test_velocity_equals_brute_force(spark):
    choose = random.Random(4)
    start = dt.datetime(2024, 1, 1)
    moments = [start + dt.timedelta(seconds=choose.randrange(12 * 86400)) for _ in range(150)]
    moments += [start + dt.timedelta(days=d) for d in range(12)] + [start + dt.timedelta(days=d, seconds=s) for d in (3, 4, 7) for s in (-1, 0, 0, 1)]
    rows = [(f"T{i}", choose.choice(["C1", "C1", "C2"]), m.date(), m.hour * 10000 + m.minute * 100 + m.second, choose.randrange(-500, 9999) / 100) for i, m in enumerate(moments)]
    odd = [("X1", "C1", D(2024, 1, 2), 246100, 5.0), ("X2", "C1", D(2024, 1, 2), -5, 5.0)]
    schema = "TransactionID string, CustomerID string, TransactionDate date, TransactionTime bigint, TransactionAmountINR double"
    expected = []
    for (tid, customer, *_), moment in zip(rows, moments, strict=True):
        near = [r[4] for r, m in zip(rows, moments, strict=True) if r[1] == customer and moment - dt.timedelta(days=1) < m <= moment]
        expected.append((tid, customer, len(near), round(sum(near), 2)))
    found = transaction_velocity(spark.createDataFrame(rows + odd, schema)).collect()
    assert sorted((*r[:3], round(r[3], 2)) for r in found) == sorted(expected)


def test_cube_adds_up(spark):
    customer = spark.createDataFrame([("C1", 20, "M", "X", 1.0), ("C2", 50, "F", "X", 1.0), ("C3", 50, "F", "Y", 1.0)], CUSTOMER)
    fact = [("T1", D(2023, 12, 31), 1, 0.1, "C1"), ("T2", D(2024, 1, 1), 1, 0.2, "C1"), ("T3", D(2024, 4, 1), 1, 4.0, "C1"), ("T4", D(2024, 1, 2), 1, 8.0, "C2"), ("T4", D(2024, 1, 2), 1, 8.0, "C2"), ("T5", D(2024, 1, 3), 1, 1.0, "C3")]
    cube = {tuple(r)[:5]: tuple(r)[5:] for r in spend_cube(customer, spark.createDataFrame(fact, FACT)).collect()}
    assert cube[(None,) * 5] == (6, 3, 21.3, pytest.approx(21.3 / 6))
    assert cube[2024, None, None, None, None] == (5, 3, 21.2, pytest.approx(21.2 / 5))
    assert cube[2024, 1, "F", None, None] == (3, 2, 17.0, pytest.approx(17 / 3))
    assert cube[2024, None, "M", "Young Adult", "X"] == (2, 1, 4.2, pytest.approx(2.1))
    assert (2023, None, "F", None, None) not in cube
    for place in range(2, 5):
        whole = [key for key in cube if key[place] is None]
        for key in whole:
            parts = [value for other, value in cube.items() if other[place] is not None and all(a == b for i, (a, b) in enumerate(zip(key, other, strict=True)) if i != place)]
            assert sum(value[0] for value in parts) == cube[key][0]


def test_rfm_scores_count_those_strictly_worse(spark):
    choose = random.Random(2)
    fact = [(f"T{i}", D(2024, 1, 1) + dt.timedelta(choose.randrange(9)), 1, choose.choice([1.0, 2.5, 7.25]), f"C{int(choose.random() ** 2 * 23)}") for i in range(90)]
    found = customer_rfm(spark.createDataFrame(fact, FACT)).collect()
    n = len(found)
    for row in found:
        for name, worse in (("recency", lambda o, r: o["recency_days"] > r["recency_days"]), ("frequency", lambda o, r: o["frequency"] < r["frequency"]), ("monetary", lambda o, r: o["monetary"] < r["monetary"])):
            assert row[f"{name}_score"] == 1 + 5 * sum(worse(other, row) for other in found) // n
    assert customer_rfm(spark.createDataFrame([], FACT)).count() == 0


@pytest.mark.parametrize("n", [1, 4, 5, 6, 99])
def test_part_bounds(spark, n):
    values = sorted(random.Random(n).choices(range(40), k=n))
    made = spark.createDataFrame([(float(v),) for v in values], "v double")
    assert part_bounds(made, "v", 5, accuracy=10) == [values[-(-k * n // 5) - 1] for k in range(1, 5)]


def test_churn_scores_learn_nothing_from_held_out_outcomes(spark):
    choose = random.Random(7)
    fact = []
    for i in range(400):
        loyal = choose.random() < 0.5
        fact += [(f"T{i}-{k}", D(2024, 1, 1) + dt.timedelta(choose.randrange(180)), 1, 5.0, f"C{i}") for k in range(12 if loyal else 1)]
        if choose.random() < (0.9 if loyal else 0.1):
            fact.append((f"L{i}", D(2024, 7, 5), 1, 5.0, f"C{i}"))
    scores = {r["CustomerID"]: r for r in customer_churn_scores(spark.createDataFrame(fact, FACT)).collect()}
    assert len(scores) == 400 and all(0 < r["score"] < 1 for r in scores.values())
    held_out = [r for r in scores.values() if r["held_out"]]
    assert 0.1 < len(held_out) / 400 < 0.3
    assert sum((r["score"] > 0.5) == r["inactive"] for r in held_out) / len(held_out) > 0.7
    changed = [row for row in fact if row[0][0] == "T" or not scores[row[4]]["held_out"]]
    again = customer_churn_scores(spark.createDataFrame(changed, FACT))
    assert {r["CustomerID"]: round(r["score"], 9) for r in again.collect()} == {c: round(r["score"], 9) for c, r in scores.items()}
    alike = customer_churn_scores(spark.createDataFrame(fact, FACT).where(F.col("TransactionID").startswith("T") | (F.col("CustomerID") == "new")))
    assert all(0 < r["score"] < 1 for r in alike.collect())
