import os

from pyspark.sql import functions as F

from ledgerline.operators.transform import apply_mapping, custom_transform, select_from_collection
from ledgerline.plans.pipelines import run_lake
from ledgerline.sources.landing import read_csv_inferred, read_raw_csv
from ledgerline.sources.sinks import CatalogWarehouse, FolderWarehouse, write_csv_snappy

HEADER = "TransactionID,CustomerID,CustomerDOB,CustGender,CustLocation,CustAccountBalance,TransactionDate,TransactionTime,TransactionAmountINR"


def write_csv(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write(HEADER + "\n" + "\n".join(lines) + "\n")


def test_csv_null_tokens_and_quotes(spark, scratch):
    # Made-up delivered lines with null tokens, an empty field and an escaped quote.
    write_csv(os.path.join(scratch, "in", "day1"), "a.csv", [
        'T1,C1,10/1/94,M,"x ""y"", z",nan,2/8/16,143207,10.00',
        "T2,C2,10/1/94,F,ZARVIK,NA,2/8/16,143207,",
    ])
    df = read_raw_csv(spark, [os.path.join(scratch, "in")])
    rows = {r["TransactionID"]: r for r in df.collect()}
    assert rows["T1"]["CustLocation"] == 'x "y", z'
    assert rows["T1"]["CustAccountBalance"] is None and rows["T2"]["CustAccountBalance"] is None
    assert rows["T2"]["TransactionAmountINR"] is None
    assert rows["T1"]["source_file"].endswith("a.csv")
    typed = read_csv_inferred(spark, [os.path.join(scratch, "in")])
    assert dict(typed.dtypes)["TransactionTime"] == "bigint"
    assert dict(typed.dtypes)["TransactionAmountINR"] == "double"
    assert dict(typed.dtypes)["CustomerDOB"] == "string"


def test_csv_inference_keeps_integers_beyond_64_bits(spark, scratch):
    write_csv(scratch, "a.csv", [f"{'9' * 25},C1,10/1/94,M,ZARVIK,1,2/8/16,143207,10.00", "7,C2,10/1/94,F,ZARVIK,2,2/8/16,143207,1"])
    typed = read_csv_inferred(spark, [scratch])
    assert sorted(r["TransactionID"] for r in typed.collect()) == ["7", "9" * 25]
    assert dict(typed.dtypes)["CustAccountBalance"] == "bigint"


def test_lake_job_round_trip(spark, scratch):
    write_csv(os.path.join(scratch, "in", "a"), "1.csv", ["T1,C1,10/1/94,M,ZARVIK,5.00,2/8/16,143207,10.00"])
    write_csv(os.path.join(scratch, "in", "b", "c"), "2.csv", ["T2,C2,4/4/57,F,ZARMOOR,6.00,2/8/16,101010,11.00",
                                                            "T3,C3,1/1/99,F,ZARMOOR,6.00,31/12/16,101010,11.00"])
    raw = read_raw_csv(spark, [os.path.join(scratch, "in")], null_tokens=False, with_source=False)
    catalog = CatalogWarehouse("lake_test", os.path.join(scratch, "catalog"))
    out = run_lake(raw, os.path.join(scratch, "csv"), catalog)
    assert out["csv:customer"] == 2 and out["catalog:transaction"] == 2
    back = spark.read.option("header", True).csv(os.path.join(scratch, "csv", "transaction"))
    assert sorted(r["TransactionID"] for r in back.collect()) == ["T1", "T2"]
    assert catalog.read(spark, "time").count() == 1
    # Appending again doubles the catalog table, as an append should.
    catalog.append("time", catalog.read(spark, "time"))
    assert catalog.read(spark, "time").count() == 2


def test_empty_result_keeps_schema(spark, scratch):
    write_csv(os.path.join(scratch, "in"), "1.csv", ["T1,C1,1/1/99,M,ZARVIK,5.00,31/12/16,143207,10.00"])
    raw = read_raw_csv(spark, [os.path.join(scratch, "in")], null_tokens=False, with_source=False)
    out = run_lake(raw, os.path.join(scratch, "csv"), FolderWarehouse(os.path.join(scratch, "tables")))
    assert out["cleaned"].count() == 0 and "Age" in out["cleaned"].columns


def test_snappy_csv_partitioned(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    assert write_csv_snappy(df, os.path.join(scratch, "o"), partition_by=["v"]) == 2
    assert {"v=a", "v=b"} <= set(os.listdir(os.path.join(scratch, "o")))
    part = os.listdir(os.path.join(scratch, "o", "v=a"))
    assert any(name.endswith(".csv.snappy") for name in part)


def test_mapping_and_custom_steps(spark):
    df = spark.createDataFrame([("1", "x", 2)], "`a b` string, c string, d int")
    out = apply_mapping(df, [("a b", "a", "int"), ("c", "c", None)])
    assert out.dtypes == [("a", "int"), ("c", "string")]
    coll = custom_transform(df, lambda d: {"kept": d.where(F.col("d") > 1), "dropped": d.where(F.col("d") <= 1)})
    assert select_from_collection(coll, 0).count() == 1 and select_from_collection(coll, "dropped").count() == 0


def test_lake_job_reads_and_writes_where_it_is_told(spark, scratch):
    from ledgerline import jobs

    line = "{},C1,1/1/90,M,ZARVIK,5.00,31/12/16,143207,10.00"
    for folder, name in (("in/2016", "T1"), ("in/2017/late", "T2"), ("more", "T3")):
        write_csv(os.path.join(scratch, folder), "1.csv", [line.format(name)])
    sources = [os.path.join(scratch, "in"), os.path.join(scratch, "more")]
    for _ in range(2):
        rows = jobs.lake_etl(spark, None, sources, os.path.join(scratch, "csv"), "told_lake")
        assert sorted(r["TransactionID"] for r in rows.collect()) == ["T1", "T2", "T3"]
    csv = spark.read.option("header", True).csv(os.path.join(scratch, "csv", "transaction"))
    assert sorted(r["TransactionID"] for r in csv.collect()) == ["T1", "T2", "T3"]
    # A second run replaces the files and appends to the catalog.
    assert spark.table("told_lake.transaction").count() == 6
