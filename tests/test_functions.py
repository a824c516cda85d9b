import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import bands, dates
from ledgerline.functions.dates import DatePolicy, age_exact, age_years, parse_date, repair_century
from ledgerline.functions.money import money_sum
from ledgerline.functions.nulls import null_tokens_to_null
from ledgerline.functions.numbers import is_decimal_text, is_integer_text

D = dt.date


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"c {typ}")
    return [r[0] for r in df.select(expr(F.col("c"))).collect()]


@pytest.mark.parametrize(
    "dob,txn,orders,expected_dob,expected_txn,age",
    [
        ("10/1/94", "2/8/16", ("dmy",), D(1994, 1, 10), D(2016, 8, 2), 22),
        ("10/1/94", "2/8/16", ("mdy", "dmy"), D(1994, 10, 1), D(2016, 2, 8), 22),
        ("26/11/96", "21/10/16", ("mdy", "dmy"), D(1996, 11, 26), D(2016, 10, 21), 20),
        ("4/4/57", "2/8/16", ("dmy",), D(1957, 4, 4), D(2016, 8, 2), 59),
        ("31/12/98", "1/1/16", ("dmy",), D(1998, 12, 31), D(2016, 1, 1), 18),
        ("1/1/99", "31/12/16", ("dmy",), D(1999, 1, 1), D(2016, 12, 31), 17),
        ("2/8/16", "2/8/16", ("dmy",), D(1916, 8, 2), D(2016, 8, 2), 100),
        ("29/2/00", "1/1/00", ("dmy",), D(1900, 2, 28), D(2000, 1, 1), 100),
    ],
)
def test_date_policies_repair_and_age(spark, dob, txn, orders, expected_dob, expected_txn, age):
    policy = DatePolicy(orders, (2, 4))
    df = spark.createDataFrame([(dob, txn)], "dob string, txn string")
    t = policy.parse(F.col("txn"))
    d = repair_century(policy.parse(F.col("dob")), t)
    row = df.select(d.alias("d"), t.alias("t")).select("d", "t", age_years("t", "d").alias("a")).first()
    assert (row["d"], row["t"], row["a"]) == (expected_dob, expected_txn, age)


def test_strict_repair_keeps_equal_dates(spark):
    df = spark.createDataFrame([(D(2016, 8, 2), D(2016, 8, 2))], "d date, t date")
    row = df.select(repair_century("d", "t", inclusive=False).alias("x")).first()
    assert row["x"] == D(2016, 8, 2)


def test_invalid_and_four_digit_dates(spark):
    vals = ["31/2/80", "2/8/2016", "0/0/00", "15/13/77", "unknown", "1/1/1800", "2024-12-20", " 1/1/23", None]
    two = one_col(spark, vals, lambda c: parse_date(c, ("dmy",), (2,)))
    assert two == [None] * len(vals)
    lake = one_col(spark, vals, lambda c: dates.LAKE.parse(c))
    assert lake == [None, D(2016, 8, 2), None, None, None, D(1800, 1, 1), D(2024, 12, 20), None, None]


def test_two_digit_year_pivot(spark):
    got = one_col(spark, ["1/1/68", "1/1/69", "1/1/99", "1/1/00"], lambda c: parse_date(c, ("dmy",), (2,)))
    assert [d.year for d in got] == [2068, 1969, 1999, 2000]


def test_exact_age_and_leap_birthday(spark):
    df = spark.createDataFrame(
        [(D(1998, 12, 31), D(2016, 1, 1)), (D(2000, 2, 29), D(2021, 2, 28)), (D(2000, 2, 29), D(2021, 3, 1))],
        "d date, t date",
    )
    got = [r[0] for r in df.select(age_exact("d", "t")).collect()]
    assert got == [17, 20, 21]


def test_hour_of_day(spark):
    got = one_col(spark, [143207, 1112, 235959, 126100, 240000, -5, 125960], bands.hour_of_day, "bigint")
    assert got == [14, 0, 23, None, None, None, None]


def test_bands(spark):
    assert one_col(spark, [24, 25, 39, 40, 59, 60, None], bands.age_group, "bigint") == [
        "Young Adult", "Adult", "Adult", "Middle Age", "Middle Age", "Senior", "Senior"]
    assert one_col(spark, [999.99, 1000.0, 5000.0, 10000.0, None], bands.balance_category, "double") == [
        "Low Balance", "Medium Balance", "High Balance", "Very High Balance", "Very High Balance"]
    assert one_col(spark, [0, 1, 2, 3, 5, 6], bands.frequency_category, "bigint") == [
        "No Transactions", "Low Frequency", "Low Frequency", "Medium Frequency", "Medium Frequency", "High Frequency"]
    hours = [5, 6, 11, 12, 16, 17, 21, 22, None]
    assert one_col(spark, hours, bands.time_of_day, "bigint") == [
        "Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening", "Evening", "Night", "Night"]
    assert set(one_col(spark, hours, bands.time_of_day_literal, "bigint")) == {"Night"}


def test_percent_change(spark):
    df = spark.createDataFrame([(150.0, 100.0), (0.0, 150.0), (50.0, 0.0), (100.0, None)], "c double, p double")
    got = [r[0] for r in df.select(bands.percent_change("c", "p")).collect()]
    assert got == [50.0, -100.0, None, None]


def test_null_tokens_and_numbers(spark):
    # Made-up field values covering every null token, padded and not.
    vals = ["", " ", "nan", "NaN", "NA", " N/A ", "NULL", "null", "None", "none", "x", " M"]
    got = one_col(spark, vals, null_tokens_to_null)
    assert got == [None] * 9 + ["none", "x", " M"]
    nums = ["1.50", "-3", "1,250.00", "INR 300", "12.5.0", "1e5", " 1", "1.", ".5"]
    assert one_col(spark, nums, is_decimal_text) == [True, True, False, False, False, False, False, False, False]
    assert one_col(spark, ["12", "-5", "12:30:00", "99999999999999999999"], is_integer_text) == [
        True, True, False, False]


def test_money_sum_is_exact(spark):
    df = spark.createDataFrame([(0.1,)] * 10 + [(0.2,)] * 10, "a double").repartition(7)
    assert df.agg(money_sum("a")).first()[0] == 3.0
    empty = spark.createDataFrame([(None,)], "a double")
    assert empty.agg(money_sum("a")).first()[0] is None


def test_month_name_and_key(spark):
    df = spark.createDataFrame([(D(2024, 3, 5),)], "d date")
    row = df.select(dates.month_name("d"), dates.date_key("d")).first()
    assert tuple(row) == ("March", 20240305)


def test_utc_helpers_ignore_session_zone(spark):
    prev = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        ts = dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(ts,)], "t timestamp")
        row = df.select(dates.utc_date("t"), F.unix_seconds(dates.hour_start_utc("t"))).first()
        assert row[0] == D(2024, 1, 1)
        assert row[1] == int(dt.datetime(2024, 1, 1, 23, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)


def test_cutoff_and_strict_cast(spark):
    from ledgerline.functions.dates import cutoff_date
    from ledgerline.functions.numbers import cast_numeric

    df = spark.createDataFrame([(D(2016, 8, 2), "1.5"), (D(2016, 8, 2), "abc")], "t date, x string")
    assert [r[0] for r in df.select(cutoff_date("t")).collect()] == [D(1916, 1, 1)] * 2
    assert [r[0] for r in df.select(cast_numeric("x")).collect()] == [1.5, None]
    with pytest.raises(Exception):
        df.select(cast_numeric("x", strict=True)).collect()
