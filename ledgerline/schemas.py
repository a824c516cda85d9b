"""Column names and schemas of the feed, the cleaned rows and the star tables."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The nine fields every delivered CSV line carries, in delivery order.
RAW_FIELDS = [
    "TransactionID",
    "CustomerID",
    "CustomerDOB",
    "CustGender",
    "CustLocation",
    "CustAccountBalance",
    "TransactionDate",
    "TransactionTime",
    "TransactionAmountINR",
]

# Columns the landing process adds to each line.
LANDING_EXTRA = ["source_file", "landed_at"]

RAW_SCHEMA = StructType([StructField(c, StringType(), True) for c in RAW_FIELDS])

LANDING_SCHEMA = StructType(
    RAW_SCHEMA.fields
    + [StructField("source_file", StringType(), True), StructField("landed_at", TimestampType(), True)]
)

# Typed, cleaned transaction rows (also the staging table's shape).
CLEAN_SCHEMA = StructType(
    [
        StructField("TransactionID", StringType(), True),
        StructField("CustomerID", StringType(), True),
        StructField("CustomerDOB", DateType(), True),
        StructField("CustGender", StringType(), True),
        StructField("CustLocation", StringType(), True),
        StructField("CustAccountBalance", DoubleType(), True),
        StructField("TransactionDate", DateType(), True),
        StructField("TransactionTime", LongType(), True),
        StructField("TransactionAmountINR", DoubleType(), True),
        StructField("Age", LongType(), True),
    ]
)
CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]

# Star tables of the curated profile.
CUSTOMER_COLUMNS = ["CustomerID", "Age", "CustGender", "CustLocation", "CustAccountBalance"]
FACT_COLUMNS = ["TransactionID", "TransactionDate", "TransactionTime", "TransactionAmount", "CustomerID"]
TIME_COLUMNS = ["Date", "Year", "Month", "MonthName", "Quarter", "DateID"]

# Star tables of the basic and lake profiles (customer rows keep the birth date).
WIDE_CUSTOMER_COLUMNS = ["CustomerID", "CustomerDOB", "CustGender", "CustLocation", "CustAccountBalance", "Age"]
LAKE_FACT_COLUMNS = ["TransactionID", "CustomerID", "TransactionDate", "TransactionTime", "TransactionAmount", "Age"]

AMOUNT = "TransactionAmountINR"
FACT_AMOUNT = "TransactionAmount"
