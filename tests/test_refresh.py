"""Changes to several tables together, the nightly refresh and erasure. All rows are made up for the tests."""

import datetime as dt

import pytest

from helpers import T0, landing_rows
from ledgerline.plans import refresh
from ledgerline.plans.audits import customer_lookup
from ledgerline.plans.erasure import erase_customers
from ledgerline.plans.loads import LOAD_LOG_SCHEMA
from ledgerline.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA, CUSTOMER_COLUMNS
from ledgerline.sources.changes import Changes, unfinished
from ledgerline.sources.sinks import FolderWarehouse

D = dt.date


class Stop(Exception):
    """The job dies here."""


@pytest.fixture
def stop_at(monkeypatch):
    """Makes the job die at the n-th move of a folder; 0 lets all moves pass again."""
    move = Changes.move

    def arrange(n):
        moves = []

        def stopping(self, source, goal):
            moves.append(goal)
            if len(moves) == n:
                raise Stop
            move(self, source, goal)

        monkeypatch.setattr(Changes, "move", stopping if n else move)

    return arrange


def numbers(wh, spark, name):
    return sorted(r["id"] for r in wh.read(spark, name).collect())


def test_a_change_stopped_anywhere_is_finished_or_never_began(spark, tmp_path, stop_at):
    for n in range(1, 9):
        wh = FolderWarehouse(str(tmp_path / f"{n}"))
        for name in ("a", "b/part=1", "b/part=2"):
            wh.replace(name, spark.range(2))
        change = Changes(spark, wh.root)
        for name in ("a", "b/part=1", "c"):
            spark.range(5, 7).write.parquet(change.fresh(name))
        stop_at(n)
        # Eight moves make the change: one records it, six exchange folders and the last closes it.
        with pytest.raises(Stop):
            change.prepare(["a", "b/part=1", "b/part=2", "c"], {"rows": 2}).publish()
        stop_at(0)
        waiting = unfinished(spark, wh.root)
        if n == 1:
            assert not waiting and numbers(wh, spark, "a") == [0, 1]
            continue
        assert [left.publish() for left in waiting] == [{"rows": 2}]
        assert [numbers(wh, spark, name) for name in ("a", "b/part=1", "c")] == [[5, 6]] * 3
        assert not wh.exists(spark, "b/part=2") and not unfinished(spark, wh.root)


def test_a_reader_finishes_a_replacement_that_was_stopped(spark, tmp_path, stop_at):
    wh = FolderWarehouse(str(tmp_path))
    wh.replace("a", spark.range(2))
    stop_at(3)  # The old version is gone, the new one not yet in place.
    with pytest.raises(Stop):
        wh.replace("a", spark.range(5, 7))
    stop_at(0)
    assert numbers(wh, spark, "a") == [5, 6]


def staged(tid, customer, day, amount=1.0, place="OLD"):
    return (tid, customer, D(1990, 1, 1), "M", place, 5.0, day, 120000, amount, day.year - 1990)


def nightly(spark, root):
    """A warehouse with one loaded file, and the landing lines of three."""
    landing = landing_rows(spark, [
        {"TransactionID": "T1", "CustomerID": "C1", "source_file": "f1", "TransactionAmountINR": "10"},
        {"TransactionID": "T1", "CustomerID": "C1", "source_file": "f2", "TransactionAmountINR": "11", "TransactionDate": "5/9/16"},  # a correction
        {"TransactionID": "T2", "CustomerID": "C2", "source_file": "f2"},
        {"TransactionID": "T2", "CustomerID": "C2", "source_file": "f3"},  # a repeat
        {"TransactionID": "T3", "CustomerID": "C3", "source_file": "f3", "TransactionAmountINR": "x"},
        {"TransactionID": "nan", "CustomerID": "C3", "source_file": "f3"},
        {"TransactionID": "T4", "CustomerID": "C4", "source_file": "f2", "TransactionAmountINR": "1"},
        {"TransactionID": "T4", "CustomerID": "C4", "source_file": "f1", "TransactionAmountINR": "2"},  # lands later, but in a loaded file
    ])
    staging = [staged("T1", "C1", D(2016, 8, 2)), staged("T1", "C1", D(2016, 8, 2)), staged("T9", "C9", D(2016, 7, 1)), staged("T8", "C1", D(2016, 9, 9), place="NEWEST")]
    customers = spark.createDataFrame([("C1", 26, "M", "OLD", 5.0), ("C9", 26, "M", "OLD", 5.0)], "CustomerID string, Age long, CustGender string, CustLocation string, CustAccountBalance double")
    log = spark.createDataFrame([(4, "f1", 1, "SUCCEEDED", T0, T0, None), (5, "f3", 1, "FAILED", T0, T0, "made up")], LOAD_LOG_SCHEMA)
    wh = FolderWarehouse(str(root))
    refresh.create_warehouse(wh, spark.createDataFrame(staging, CLEAN_SCHEMA), customers, log)
    return landing, wh


def tables(spark, wh):
    read = {
        "txn_staging": CLEAN_COLUMNS, "customer_dim_prev": CUSTOMER_COLUMNS, "dim_time": ["Date"],
        "quarantine": ["TransactionID", "source_file", "reason"], "load_log": ["run_id", "source_file", "attempt", "status"],
    }
    return {name: sorted((tuple(r) for r in wh.read(spark, name).select(*columns).collect()), key=str) for name, columns in read.items()}


def check_refreshed(found):
    assert [(r[0], r[6], r[8]) for r in found["txn_staging"]] == [
        ("T1", D(2016, 9, 5), 11.0), ("T2", D(2016, 8, 2), 10.0), ("T8", D(2016, 9, 9), 1.0), ("T9", D(2016, 7, 1), 1.0),
    ]
    assert [(r[0], r[3]) for r in found["customer_dim_prev"]] == [("C1", "NEWEST"), ("C2", "ZARVIK"), ("C9", "OLD")]
    assert found["quarantine"] == [("T2", "f3", "duplicate"), ("T3", "f3", "number"), ("nan", "f3", "missing")]
    assert found["load_log"] == [(4, "f1", 1, "SUCCEEDED"), (5, "f3", 1, "FAILED"), (6, "f2", 1, "SUCCEEDED"), (7, "f3", 2, "SUCCEEDED")]
    assert [r[0] for r in found["dim_time"]] == [D(2016, 7, 1), D(2016, 8, 2), D(2016, 9, 5), D(2016, 9, 9)]


def test_refresh_applies_pending_files_once(spark, tmp_path):
    landing, wh = nightly(spark, tmp_path)
    report = {r[0]: tuple(r)[1:] for r in refresh.refresh_warehouse(spark, landing, wh).collect()}
    assert report == {"txn_staging": (4, 1, 1, 4), "customer_dim_prev": (2, 1, 1, 3), "quarantine": (0, 3, 0, 3), "load_log": (2, 2, 0, 4)}
    found = tables(spark, wh)
    check_refreshed(found)
    again = refresh.refresh_warehouse(spark, landing, wh).collect()
    assert all((r["inserted"], r["updated"]) == (0, 0) and r["rows_before"] == r["rows_after"] for r in again)
    assert tables(spark, wh) == found


@pytest.mark.parametrize("move", [1, 7])
def test_refresh_stopped_and_restarted_ends_like_an_uninterrupted_run(spark, tmp_path, stop_at, move):
    landing, wh = nightly(spark, tmp_path)
    stop_at(move)
    with pytest.raises(Stop):
        refresh.refresh_warehouse(spark, landing, wh)
    stop_at(0)
    refresh.refresh_warehouse(spark, landing, wh)
    check_refreshed(tables(spark, wh))


def test_erasure(spark, tmp_path, monkeypatch):
    wh = FolderWarehouse(str(tmp_path))
    wh.replace("lines", landing_rows(spark, [{"CustomerID": c} for c in ("C1", "C1", "c1", "C1 ", None, "nan", "C2", "C2")]))
    wh.replace("customers", spark.createDataFrame([("C3", 1), ("C4", 2)], "CustomerID string, n int"))
    with monkeypatch.context() as broken:
        broken.setattr("ledgerline.plans.erasure.write_counted", lambda df, write: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            erase_customers(spark, wh, ["lines", "customers"], ["C1"])
    assert wh.read(spark, "lines").count() == 8
    first = erase_customers(spark, wh, ["lines", "customers"], ["C1", "C9"])
    assert sorted(map(tuple, first.collect())) == [("customers", 2, 0, 2), ("lines", 8, 2, 6)]
    assert customer_lookup(wh.read(spark, "lines"), "C1").count() == 0
    assert sorted(str(r["CustomerID"]) for r in wh.read(spark, "lines").collect()) == ["C1 ", "C2", "C2", "None", "c1", "nan"]
    assert {r["rows_erased"] for r in erase_customers(spark, wh, ["lines", "customers"], ["C1", "C9"]).collect()} == {0}
