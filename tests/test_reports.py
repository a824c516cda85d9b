import datetime as dt

from ledgerline.plans import analytics, reports
from ledgerline.plans.star import dim_time

D = dt.date


def star(spark, customers, facts):
    c = spark.createDataFrame(customers, "CustomerID string, Age bigint, CustGender string, CustLocation string, CustAccountBalance double")
    f = spark.createDataFrame(
        facts, "TransactionID string, TransactionDate date, TransactionTime bigint, TransactionAmount double, CustomerID string"
    )
    return c, f, dim_time(f)


def test_balance_segments_nulls_are_not_zero(spark):
    c, f, t = star(
        spark,
        [("A", 30, "M", "X", 500.0), ("B", 30, "F", "X", 600.0), ("C", 30, "F", "X", 700.0)],
        [("1", D(2024, 1, 1), 100000, 10.0, "A"), ("2", D(2024, 1, 2), 100000, 20.0, "B"), ("3", D(2024, 1, 3), 100000, 40.0, "B")],
    )
    row = reports.report_balance_segments(c, f).first()
    assert row["customer_count"] == 3
    assert row["avg_transactions_per_customer"] == 1.0
    assert row["avg_transaction_value"] == 20.0
    assert row["total_amount_spent"] == 70.0
    freq = {r["CustGender"]: r for r in reports.report_frequency(c, f).collect() if r["frequency_category"] == "No Transactions"}
    assert freq["F"]["customer_count"] == 1 and freq["F"]["avg_total_amount"] is None


def test_quarterly_growth(spark):
    days = [D(2023, 2, 1), D(2023, 5, 1), D(2023, 8, 1), D(2023, 11, 1)]
    amounts = [100.0, 150.0, 0.0, 50.0]
    facts = [(str(i), d, 100000, a, "A") for i, (d, a) in enumerate(zip(days, amounts))]
    c, f, t = star(spark, [("A", 30, "M", "X", 1.0)], facts)
    rows = reports.report_quarterly_growth(f, t).collect()
    assert [r["quarter_over_quarter_growth"] for r in rows] == [None, 50.0, -100.0, None]
    assert [r["prev_quarter_amount"] for r in rows] == [None, 100.0, 150.0, 0.0]


def test_top_locations_ties_and_cut(spark):
    customers = [(f"C{i}", 30, "M", f"L{i:02d}", 1.0) for i in range(12)]
    facts = [(f"T{i}", D(2024, 3, 1), 100000, 100.0 if i < 3 else float(i), f"C{i}") for i in range(12)]
    c, f, t = star(spark, customers, facts)
    rows = reports.report_top_locations(c, f, t).collect()
    assert len(rows) == 10
    assert [r["CustLocation"] for r in rows[:3]] == ["L00", "L01", "L02"]


def test_age_groups_and_time_of_day(spark):
    c, f, t = star(
        spark,
        [("A", 24, "M", "X", 1.0), ("B", 61, "F", "Y", 1.0)],
        [("1", D(2024, 1, 1), 70000, 10.0, "A"), ("1", D(2024, 1, 1), 70000, 20.0, "A"), ("2", D(2024, 1, 1), 230000, 5.0, "B")],
    )
    ag = {r["age_group"]: r for r in reports.report_age_groups(c, f, t).collect()}
    assert ag["Young Adult"]["total_transactions"] == 1 and ag["Young Adult"]["total_amount"] == 30.0
    tod = {(r["time_of_day"], r["age_group"]): r["transaction_count"] for r in reports.report_time_of_day(c, f).collect()}
    assert tod == {("Morning", "Young Adult"): 2, ("Night", "Senior"): 1}
    lit = reports.report_time_of_day(c, f, literal=True).collect()
    assert {r["time_of_day"] for r in lit} == {"Night"} and sum(r["transaction_count"] for r in lit) == 3


def test_customer_360_and_monthly_new(spark):
    c, f, t = star(
        spark,
        [("A", 30, "M", "X", 12000.0), ("B", 50, "F", "Y", 10.0)],
        [("1", D(2024, 1, 5), 1, 10.0, "A"), ("2", D(2024, 1, 9), 1, 5.0, "A"), ("3", D(2024, 2, 1), 1, 1.0, "A")],
    )
    rows = {r["CustomerID"]: r for r in analytics.customer_360(c, f).collect()}
    assert rows["A"]["transaction_count"] == 3 and rows["A"]["total_amount"] == 16.0
    assert rows["A"]["first_date"] == D(2024, 1, 5) and rows["A"]["frequency_category"] == "Medium Frequency"
    assert rows["B"]["transaction_count"] == 0 and rows["B"]["total_amount"] is None
    assert rows["B"]["frequency_category"] == "No Transactions"
    m = analytics.monthly_new_customers(f).collect()
    assert [(r["Year"], r["Month"], r["new_customers"], r["first_month_amount"]) for r in m] == [(2024, 1, 1, 15.0)]


def test_time_table(spark):
    f = spark.createDataFrame([(D(2024, 3, 5),), (D(2024, 3, 5),), (D(2023, 12, 31),)], "TransactionDate date")
    rows = sorted(dim_time(f).collect())
    assert [tuple(r) for r in rows] == [(D(2023, 12, 31), 2023, 12, "December", 4, 20231231), (D(2024, 3, 5), 2024, 3, "March", 1, 20240305)]
