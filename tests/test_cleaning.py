import datetime as dt

from pyspark.sql import functions as F

from helpers import T0, landing_rows
from ledgerline.plans import cleaning
from ledgerline.plans.pipelines import lake_clean
from ledgerline.schemas import CLEAN_COLUMNS, RAW_FIELDS


def odd_landing(spark):
    # Made-up landing lines: one clean line and one of each kind of defect.
    return landing_rows(
        spark,
        [
            {"TransactionID": "T1"},  # accepted
            {"TransactionID": "T1", "landed_at": T0 + dt.timedelta(days=3), "source_file": "incoming/f2.csv"},  # repeat
            {"TransactionID": "T2", "CustLocation": " nan "},  # null token
            {"TransactionID": "T3", "CustGender": "m"},  # gender
            {"TransactionID": "T4", "CustAccountBalance": "1,250.00"},  # number
            {"TransactionID": "T5", "TransactionTime": "12:30:00"},  # time
            {"TransactionID": "T6", "TransactionDate": "2/8/2016"},  # four-digit transaction year
            {"TransactionID": "T7", "CustomerDOB": "31/2/80"},  # impossible date
            {"TransactionID": "T8", "CustomerDOB": "1/1/1800"},  # sentinel, age 216
            {"TransactionID": "T9", "CustomerDOB": "1/1/99", "TransactionDate": "31/12/16"},  # age 17
            {"TransactionID": "T10", "CustomerDOB": "4/4/57"},  # repaired to 1957, age 59
            {"TransactionID": None},  # missing id
            {"TransactionID": "T12", "CustLocation": "Zarvik,  north", "CustGender": "F"},  # odd but valid text
        ],
    )


def test_clean_landing_rules(spark):
    rows = {r["TransactionID"]: r for r in cleaning.clean_landing(odd_landing(spark)).collect()}
    assert sorted(rows) == ["T1", "T10", "T12"]
    assert rows["T10"]["CustomerDOB"] == dt.date(1957, 4, 4) and rows["T10"]["Age"] == 59
    assert rows["T12"]["CustLocation"] == "Zarvik,  north"
    assert rows["T1"]["TransactionTime"] == 143207 and rows["T1"]["TransactionAmountINR"] == 10.0


def test_clean_keeps_earliest_arrival(spark):
    rows = cleaning.clean_landing(odd_landing(spark), with_arrival=True).where(F.col("TransactionID") == "T1").collect()
    assert len(rows) == 1 and rows[0]["landed_at"].replace(tzinfo=None) == T0.replace(tzinfo=None)


def test_quarantine_reasons_and_law(spark):
    landing = odd_landing(spark)
    q = {(r["TransactionID"], r["reason"]) for r in cleaning.quarantine(landing).collect()}
    assert q == {
        ("T1", "duplicate"), ("T2", "missing"), ("T3", "gender"), ("T4", "number"), ("T5", "number"),
        ("T6", "date"), ("T7", "date"), ("T8", "age"), ("T9", "age"), (None, "missing"),
    }
    # Lines not quarantined are exactly the rows the cleaning keeps.
    assert sorted(cleaning.accepted(landing).collect()) == sorted(cleaning.clean_landing(landing).collect())
    # The quarantined copy of T1 is the later arrival.
    dup = cleaning.quarantine(landing).where(F.col("reason") == "duplicate").first()
    assert dup["source_file"] == "incoming/f2.csv"


def test_stage_counts_never_grow(spark):
    counts = [r["rows"] for r in cleaning.stage_counts(odd_landing(spark)).orderBy("step_no").collect()]
    assert counts == [13, 12, 10, 9, 7, 5, 3]


def test_quality_by_file_adds_up(spark):
    rows = cleaning.quality_by_file(odd_landing(spark)).collect()
    for r in rows:
        assert r["lines"] == r["accepted"] + sum(r[k] for k in cleaning.REASONS)
    assert sum(r["lines"] for r in rows) == 13


def test_empty_input_keeps_schema(spark):
    empty = landing_rows(spark, []).limit(0)
    out = cleaning.clean_landing(empty)
    assert out.columns == CLEAN_COLUMNS and out.count() == 0


def test_lake_profile(spark):
    # Made-up lines: the lake reader keeps tokens such as nan as text and reads dates day-first.
    landing = landing_rows(
        spark,
        [
            {"TransactionID": "L1", "CustLocation": "nan"},
            {"TransactionID": "L2", "CustomerDOB": "2/8/16", "TransactionDate": "2/8/16"},  # strict: age 0, dropped
            {"TransactionID": "L3", "TransactionDate": "2016-08-02"},
            {"TransactionID": "L4", "CustGender": ""},
            {"TransactionID": "L5", "CustomerDOB": "10/01/94"},
            {"TransactionID": "L5", "CustomerDOB": "10/1/94"},  # same after parsing: one row
        ],
    )
    out = lake_clean(landing.select(*RAW_FIELDS))
    rows = {r["TransactionID"]: r for r in out.collect()}
    assert sorted(rows) == ["L1", "L3", "L5"]
    assert rows["L1"]["CustLocation"] == "nan" and rows["L1"]["CustAccountBalance"] == "1000.00"
    assert out.count() == 3
    assert dict(out.dtypes)["TransactionDate"] == "timestamp"
