"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each constant computes one job's result from the raw tables, registered as views under their
table names (``txn_landing``, ``txn_staging``, ``load_log``, ``customer_dim_prev``). The tests run
them in DuckDB and compare with the Spark jobs. They are written independently of the Spark
code: dates are validated by a cast of the zero-padded text, quantiles by ``quantile_cont``.
"""

_NULL_TOKENS = "('', 'nan', 'NaN', 'NA', 'N/A', 'NULL', 'null', 'None')"
_RAW = [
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
_RAW_LIST = ", ".join(_RAW)


def _nullify(c: str) -> str:
    return f"CASE WHEN trim({c}, ' ') IN {_NULL_TOKENS} THEN NULL ELSE {c} END AS {c}"


def _year4(part: str) -> str:
    return (
        f"CASE WHEN length({part}) = 2 THEN (CASE WHEN CAST({part} AS INT) >= 69 THEN 1900 ELSE 2000 END)"
        f" + CAST({part} AS INT) ELSE CAST({part} AS INT) END"
    )


def _ymd(y: str, m: str, d: str) -> str:
    return f"TRY_CAST(printf('%04d-%02d-%02d', {y}, CAST({m} AS INT), CAST({d} AS INT)) AS DATE)"


def _slash_date(c: str, orders, years: str) -> str:
    """Date from a/b/y text; orders is a list of 'dmy'/'mdy'; years a regex for the year part."""
    p1, p2, p3 = (f"split_part({c}, '/', {i})" for i in (1, 2, 3))
    y = _year4(p3)
    tries = [_ymd(y, p2, p1) if o == "dmy" else _ymd(y, p1, p2) for o in orders]
    body = tries[0] if len(tries) == 1 else f"coalesce({', '.join(tries)})"
    return f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/({years})') THEN {body} END"


_NUM = r"'-?[0-9]+(\.[0-9]+)?'"

# Landing lines with null tokens as NULL.
NORMALIZED_LANDING_CTE = f"""normalized AS (
  SELECT {", ".join(_nullify(c) for c in _RAW)}, source_file, landed_at
  FROM txn_landing
)"""


def _parsed_cte(dob_orders=("mdy", "dmy"), txn_orders=("dmy",), txn_years="[0-9]{2}", dob_years="[0-9]{2}|[0-9]{4}",
                gender=True, inclusive=True) -> str:
    gender_rule = "AND CustGender IN ('M', 'F')" if gender else ""
    cmp = ">=" if inclusive else ">"
    return f"""distinct_lines AS (
  SELECT {_RAW_LIST}, min(landed_at) AS landed_at
  FROM normalized GROUP BY ALL
),
typed AS (
  SELECT *,
    CAST(CustAccountBalance AS DOUBLE) AS bal,
    CAST(TransactionAmountINR AS DOUBLE) AS amt,
    CAST(TransactionTime AS BIGINT) AS tm,
    {_slash_date("TransactionDate", txn_orders, txn_years)} AS txn,
    {_slash_date("CustomerDOB", dob_orders, dob_years)} AS dob_read
  FROM distinct_lines
  WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _RAW)} {gender_rule}
    AND regexp_full_match(CustAccountBalance, {_NUM})
    AND regexp_full_match(TransactionAmountINR, {_NUM})
    AND regexp_full_match(TransactionTime, '-?[0-9]+')
),
parsed AS (
  SELECT *,
    CASE WHEN dob_read {cmp} txn THEN CAST(dob_read - INTERVAL 100 YEAR AS DATE) ELSE dob_read END AS dob
  FROM typed WHERE txn IS NOT NULL AND dob_read IS NOT NULL
),
aged AS (SELECT *, CAST(year(txn) - year(dob) AS BIGINT) AS age FROM parsed)"""


_CLEAN_SELECT = """TransactionID, CustomerID, dob AS CustomerDOB, CustGender, CustLocation,
    bal AS CustAccountBalance, txn AS TransactionDate, tm AS TransactionTime,
    amt AS TransactionAmountINR, age AS Age"""

# The rows the fullest cleaning keeps (plus landed_at) as CTE ``clean``.
CLEAN_CTES = f"""{NORMALIZED_LANDING_CTE},
{_parsed_cte()},
clean AS (SELECT {_CLEAN_SELECT}, landed_at FROM aged WHERE age BETWEEN 18 AND 100)"""


def _fence_round(name: str, source: str, column: str) -> str:
    return f"""{name}_q AS (
  SELECT quantile_cont({column}, 0.25) AS q1, quantile_cont({column}, 0.75) AS q3 FROM {source}
),
{name} AS (
  SELECT s.* FROM {source} s, {name}_q q
  WHERE s.{column} BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)
)"""


# Survivors of the three sequential outlier rounds as CTE ``survivors``.
SURVIVOR_CTES = f"""{CLEAN_CTES},
{_fence_round("r1", "clean", "CustAccountBalance")},
{_fence_round("r2", "r1", "TransactionAmountINR")},
{_fence_round("survivors", "r2", "Age")}"""

# The reporting star: fact, customer (latest row per customer) and time tables.
STAR_CTES = f"""{SURVIVOR_CTES},
fact AS (
  SELECT TransactionID, TransactionDate, TransactionTime, TransactionAmountINR AS TransactionAmount, CustomerID
  FROM survivors
),
customer AS (
  SELECT CustomerID, Age, CustGender, CustLocation, CustAccountBalance FROM (
    SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY TransactionDate DESC, TransactionTime DESC,
      TransactionID DESC, TransactionAmountINR DESC, CustAccountBalance DESC, CustLocation DESC, CustGender DESC,
      CustomerDOB DESC, Age DESC) AS rn
    FROM survivors) WHERE rn = 1
),
time AS (
  SELECT d AS Date, CAST(year(d) AS BIGINT) AS Year, CAST(month(d) AS BIGINT) AS Month,
    monthname(d) AS MonthName, CAST(quarter(d) AS BIGINT) AS Quarter,
    CAST(year(d) * 10000 + month(d) * 100 + day(d) AS BIGINT) AS DateID
  FROM (SELECT DISTINCT TransactionDate AS d FROM fact)
)"""

_AGE_GROUP = """CASE WHEN Age < 25 THEN 'Young Adult' WHEN Age < 40 THEN 'Adult'
    WHEN Age < 60 THEN 'Middle Age' ELSE 'Senior' END"""
_BALANCE = """CASE WHEN CustAccountBalance < 1000 THEN 'Low Balance' WHEN CustAccountBalance < 5000 THEN 'Medium Balance'
    WHEN CustAccountBalance < 10000 THEN 'High Balance' ELSE 'Very High Balance' END"""
_HOUR = """CASE WHEN TransactionTime >= 0 AND TransactionTime // 10000 <= 23 AND (TransactionTime // 100) % 100 <= 59
    AND TransactionTime % 100 <= 59 THEN TransactionTime // 10000 END"""
_MONEY = "CAST(round(sum(CAST({c} AS DECIMAL(38, 6))), 2) AS DOUBLE)"

LANDING_CLEAN_SQL = f"WITH {CLEAN_CTES} SELECT * EXCLUDE (landed_at) FROM clean"

DIM_TRANSACTION_BUILD_SQL = f"""WITH {CLEAN_CTES}
SELECT TransactionID, TransactionDate, TransactionTime, TransactionAmountINR AS TransactionAmount, CustomerID FROM clean"""

IQR_FILTER_SQL = f"""WITH {CLEAN_CTES}, {_fence_round("kept", "clean", "TransactionAmountINR")}
SELECT * EXCLUDE (landed_at) FROM kept"""

IQR_FILTER_SEQUENTIAL_SQL = f"WITH {SURVIVOR_CTES} SELECT * EXCLUDE (landed_at) FROM survivors"

CURATED_KEEP_HISTORY_FACT_SQL = f"WITH {STAR_CTES} SELECT * FROM fact"
DIM_CUSTOMER_LATEST_SQL = f"WITH {STAR_CTES} SELECT * FROM customer"
DIM_TIME_SQL = f"WITH {STAR_CTES} SELECT * FROM time"

CURATED_LATEST_ROWS_SQL = f"""WITH {SURVIVOR_CTES}
SELECT * EXCLUDE (rn, landed_at) FROM (
  SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY TransactionDate DESC, TransactionTime DESC,
    TransactionID DESC, TransactionAmountINR DESC, CustAccountBalance DESC, CustLocation DESC, CustGender DESC,
    CustomerDOB DESC, Age DESC) AS rn
  FROM survivors) WHERE rn = 1"""

REPORT_AGE_GROUPS_SQL = f"""WITH {STAR_CTES}
SELECT {_AGE_GROUP} AS age_group, count(DISTINCT f.TransactionID) AS total_transactions,
  avg(f.TransactionAmount) AS avg_transaction_amount, {_MONEY.format(c="f.TransactionAmount")} AS total_amount,
  count(DISTINCT f.CustomerID) AS unique_customers
FROM fact f JOIN customer c USING (CustomerID) JOIN time t ON f.TransactionDate = t.Date
GROUP BY 1 ORDER BY total_amount DESC"""

REPORT_GENDER_QUARTER_SQL = f"""WITH {STAR_CTES}
SELECT t.Year, t.Quarter, c.CustGender, count(f.TransactionID) AS transaction_count,
  avg(f.TransactionAmount) AS avg_transaction_value, {_MONEY.format(c="f.TransactionAmount")} AS total_amount,
  max(f.TransactionAmount) AS highest_transaction, min(f.TransactionAmount) AS lowest_transaction
FROM fact f JOIN customer c USING (CustomerID) JOIN time t ON f.TransactionDate = t.Date
GROUP BY 1, 2, 3 ORDER BY 1, 2"""

REPORT_LOCATION_HOUR_SQL = f"""WITH {STAR_CTES}
SELECT c.CustLocation, {_HOUR} AS hour_of_day, count(*) AS transaction_count, avg(TransactionAmount) AS avg_amount,
  {_MONEY.format(c="TransactionAmount")} AS total_amount
FROM fact f JOIN customer c USING (CustomerID) GROUP BY 1, 2 ORDER BY 1, 2"""

_PER_CUSTOMER = """per_customer AS (
  SELECT c.*, count(f.TransactionID) AS n, avg(f.TransactionAmount) AS mean_amount,
    sum(CAST(f.TransactionAmount AS DECIMAL(38, 6))) AS total
  FROM customer c LEFT JOIN fact f USING (CustomerID)
  GROUP BY ALL
)"""

REPORT_BALANCE_SEGMENTS_SQL = f"""WITH {STAR_CTES}, {_PER_CUSTOMER}
SELECT {_BALANCE} AS balance_category, count(*) AS customer_count, avg(n) AS avg_transactions_per_customer,
  avg(mean_amount) AS avg_transaction_value, CAST(round(sum(total), 2) AS DOUBLE) AS total_amount_spent
FROM per_customer GROUP BY 1"""

REPORT_TOP_LOCATIONS_SQL = f"""WITH {STAR_CTES},
totals AS (
  SELECT t.Month, c.CustLocation, count(*) AS transaction_count, {_MONEY.format(c="f.TransactionAmount")} AS total_amount,
    avg(f.TransactionAmount) AS avg_transaction_value
  FROM fact f JOIN customer c USING (CustomerID) JOIN time t ON f.TransactionDate = t.Date GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Month ORDER BY total_amount DESC, CustLocation) AS rk FROM totals
)
SELECT Month, CustLocation, transaction_count, total_amount, avg_transaction_value FROM ranked
WHERE rk <= 10 ORDER BY Month, rk"""


def _time_of_day(literal: bool) -> str:
    h = f"({_HOUR})"
    if literal:
        return (f"CASE WHEN {h} BETWEEN 60000 AND 110000 THEN 'Morning' WHEN {h} BETWEEN 120000 AND 160000 "
                f"THEN 'Afternoon' WHEN {h} BETWEEN 170000 AND 210000 THEN 'Evening' ELSE 'Night' END")
    return (f"CASE WHEN {h} BETWEEN 6 AND 11 THEN 'Morning' WHEN {h} BETWEEN 12 AND 16 THEN 'Afternoon' "
            f"WHEN {h} BETWEEN 17 AND 21 THEN 'Evening' ELSE 'Night' END")


REPORT_TIME_OF_DAY_SQL = f"""WITH {STAR_CTES}
SELECT {_time_of_day(False)} AS time_of_day, {_AGE_GROUP} AS age_group, count(*) AS transaction_count,
  avg(TransactionAmount) AS avg_amount
FROM fact f JOIN customer c USING (CustomerID) GROUP BY 1, 2"""

REPORT_TIME_OF_DAY_LITERAL_SQL = f"""WITH {STAR_CTES}
SELECT {_time_of_day(True)} AS time_of_day, {_AGE_GROUP} AS age_group, count(*) AS transaction_count,
  avg(TransactionAmount) AS avg_amount
FROM fact f JOIN customer c USING (CustomerID) GROUP BY 1, 2"""

_FREQUENCY = """CASE WHEN n = 0 THEN 'No Transactions' WHEN n <= 2 THEN 'Low Frequency'
    WHEN n <= 5 THEN 'Medium Frequency' ELSE 'High Frequency' END"""

REPORT_FREQUENCY_SQL = f"""WITH {STAR_CTES}, {_PER_CUSTOMER}
SELECT CustGender, CustLocation, {_FREQUENCY} AS frequency_category, count(*) AS customer_count,
  avg(CAST(total AS DOUBLE)) AS avg_total_amount
FROM per_customer GROUP BY 1, 2, 3"""

REPORT_QUARTERLY_GROWTH_SQL = f"""WITH {STAR_CTES},
q AS (
  SELECT t.Year, t.Quarter, count(*) AS transaction_count, {_MONEY.format(c="f.TransactionAmount")} AS total_amount
  FROM fact f JOIN time t ON f.TransactionDate = t.Date GROUP BY 1, 2
)
SELECT *, lag(total_amount) OVER (ORDER BY Year, Quarter) AS prev_quarter_amount,
  CASE WHEN lag(total_amount) OVER (ORDER BY Year, Quarter) <> 0 THEN
    (total_amount - lag(total_amount) OVER (ORDER BY Year, Quarter)) / lag(total_amount) OVER (ORDER BY Year, Quarter) * 100
  END AS quarter_over_quarter_growth
FROM q ORDER BY Year, Quarter"""

CUSTOMER_360_SQL = f"""WITH {STAR_CTES}, {_PER_CUSTOMER.replace("sum(CAST", "min(f.TransactionDate) AS first_date, max(f.TransactionDate) AS last_date, sum(CAST")}
SELECT CustomerID, Age, {_AGE_GROUP} AS age_group, CustGender, CustLocation, CustAccountBalance,
  {_BALANCE} AS balance_category, n AS transaction_count, CAST(round(total, 2) AS DOUBLE) AS total_amount,
  mean_amount AS avg_amount, first_date, last_date, {_FREQUENCY} AS frequency_category
FROM per_customer"""

AGE_BALANCE_MATRIX_SQL = f"""WITH c360 AS ({CUSTOMER_360_SQL})
SELECT age_group, balance_category, count(*) AS customers, CAST(sum(transaction_count) AS BIGINT) AS transactions,
  {_MONEY.format(c="total_amount")} AS total_amount
FROM c360 GROUP BY 1, 2"""

LOCATION_MONTH_RANKING_SQL = f"""WITH {STAR_CTES},
totals AS (
  SELECT t.Year, t.Month, c.CustLocation, count(*) AS transaction_count,
    {_MONEY.format(c="f.TransactionAmount")} AS total_amount, avg(f.TransactionAmount) AS avg_transaction_value
  FROM fact f JOIN customer c USING (CustomerID) JOIN time t ON f.TransactionDate = t.Date GROUP BY 1, 2, 3
)
SELECT *, CAST(row_number() OVER (PARTITION BY Year, Month ORDER BY total_amount DESC, CustLocation) AS INT) AS ranking
FROM totals"""

HOUR_PROFILE_BY_AGE_GROUP_SQL = f"""WITH {STAR_CTES},
counts AS (
  SELECT {_AGE_GROUP} AS age_group, {_HOUR} AS hour_of_day, count(*) AS transactions
  FROM fact f JOIN customer c USING (CustomerID) GROUP BY 1, 2
)
SELECT *, transactions / sum(transactions) OVER (PARTITION BY age_group) AS share FROM counts"""


def _growth_by(column: str) -> str:
    return f"""WITH {STAR_CTES},
q AS (
  SELECT c.{column}, t.Year, t.Quarter, count(*) AS transaction_count,
    {_MONEY.format(c="f.TransactionAmount")} AS total_amount
  FROM fact f JOIN customer c USING (CustomerID) JOIN time t ON f.TransactionDate = t.Date GROUP BY 1, 2, 3
),
p AS (SELECT *, lag(total_amount) OVER (PARTITION BY {column} ORDER BY Year, Quarter) AS prev_quarter_amount FROM q)
SELECT *, CASE WHEN prev_quarter_amount <> 0 THEN (total_amount - prev_quarter_amount) / prev_quarter_amount * 100 END
  AS growth
FROM p"""


QUARTERLY_GROWTH_BY_LOCATION_SQL = _growth_by("CustLocation")
QUARTERLY_GROWTH_BY_GENDER_SQL = _growth_by("CustGender")

MONTHLY_NEW_CUSTOMERS_SQL = f"""WITH {STAR_CTES},
firsts AS (SELECT CustomerID, min(TransactionDate) AS d FROM fact GROUP BY 1)
SELECT CAST(year(x.d) AS BIGINT) AS Year, CAST(month(x.d) AS BIGINT) AS Month, count(DISTINCT x.CustomerID) AS new_customers,
  {_MONEY.format(c="f.TransactionAmount")} AS first_month_amount
FROM firsts x JOIN fact f ON f.CustomerID = x.CustomerID
  AND year(f.TransactionDate) = year(x.d) AND month(f.TransactionDate) = month(x.d)
GROUP BY 1, 2"""

DAILY_ACTIVITY_SQL = f"""WITH {STAR_CTES}
SELECT t.DateID, t.Date, count(*) AS transactions, count(DISTINCT f.CustomerID) AS customers,
  {_MONEY.format(c="f.TransactionAmount")} AS total_amount
FROM time t JOIN fact f ON f.TransactionDate = t.Date GROUP BY 1, 2"""

AMOUNT_QUARTILES_BY_LOCATION_SQL = f"""WITH {CLEAN_CTES}
SELECT CustLocation, count(*) AS rows, quantile_cont(TransactionAmountINR, 0.25) AS q1,
  quantile_cont(TransactionAmountINR, 0.5) AS median, quantile_cont(TransactionAmountINR, 0.75) AS q3
FROM clean GROUP BY 1"""

AMOUNT_OUTLIERS_BY_LOCATION_SQL = f"""WITH {CLEAN_CTES},
f AS (
  SELECT CustLocation, quantile_cont(TransactionAmountINR, 0.25) AS q1, quantile_cont(TransactionAmountINR, 0.75) AS q3
  FROM clean GROUP BY 1
)
SELECT c.CustLocation, count(*) AS rows, any_value(q1 - 1.5 * (q3 - q1)) AS lower, any_value(q3 + 1.5 * (q3 - q1)) AS upper,
  count(*) FILTER (WHERE TransactionAmountINR < q1 - 1.5 * (q3 - q1) OR TransactionAmountINR > q3 + 1.5 * (q3 - q1)) AS outliers
FROM clean c JOIN f USING (CustLocation) GROUP BY 1"""

AMOUNT_OUTLIERS_BY_CUSTOMER_SQL = f"""WITH {CLEAN_CTES},
f AS (
  SELECT CustomerID, quantile_cont(TransactionAmountINR, 0.25) AS q1, quantile_cont(TransactionAmountINR, 0.75) AS q3
  FROM clean GROUP BY 1 HAVING count(*) >= 4
)
SELECT TransactionID, CustomerID, TransactionAmountINR AS amount, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM clean JOIN f USING (CustomerID)
WHERE TransactionAmountINR < q1 - 1.5 * (q3 - q1) OR TransactionAmountINR > q3 + 1.5 * (q3 - q1)"""

CUSTOMER_ATTRIBUTE_CONFLICTS_SQL = f"""WITH {CLEAN_CTES}
SELECT CustomerID, count(*) AS rows, count(DISTINCT CustomerDOB) AS dob_values, count(DISTINCT CustGender) AS gender_values,
  count(DISTINCT CustLocation) AS location_values
FROM clean GROUP BY 1
HAVING count(DISTINCT CustomerDOB) > 1 OR count(DISTINCT CustGender) > 1 OR count(DISTINCT CustLocation) > 1"""

MODE_PER_KEY_SQL = f"""WITH {CLEAN_CTES},
loc AS (
  SELECT CustomerID, CustLocation FROM (
    SELECT CustomerID, CustLocation, row_number() OVER (PARTITION BY CustomerID ORDER BY count(*) DESC, CustLocation) AS rn
    FROM clean GROUP BY 1, 2) WHERE rn = 1
),
dob AS (
  SELECT CustomerID, CustomerDOB FROM (
    SELECT CustomerID, CustomerDOB, row_number() OVER (PARTITION BY CustomerID ORDER BY count(*) DESC, CustomerDOB) AS rn
    FROM clean GROUP BY 1, 2) WHERE rn = 1
)
SELECT CustomerID, loc.CustLocation, dob.CustomerDOB, n.rows
FROM loc JOIN dob USING (CustomerID) JOIN (SELECT CustomerID, count(*) AS rows FROM clean GROUP BY 1) n USING (CustomerID)"""

MODE_FILL_SQL = f"""WITH {CLEAN_CTES},
loc AS (
  SELECT CustomerID, CustLocation AS mode_loc FROM (
    SELECT CustomerID, CustLocation, row_number() OVER (PARTITION BY CustomerID ORDER BY count(*) DESC, CustLocation) AS rn
    FROM clean GROUP BY 1, 2) WHERE rn = 1
)
SELECT TransactionID, CustomerID, CustomerDOB, CustGender, mode_loc AS CustLocation, CustAccountBalance, TransactionDate,
  TransactionTime, TransactionAmountINR, Age
FROM clean JOIN loc USING (CustomerID)"""

AGE_EXACT_SQL = f"""WITH {CLEAN_CTES}
SELECT TransactionID, CustomerID, CustomerDOB, TransactionDate, Age,
  CAST(Age - CASE WHEN (month(TransactionDate), day(TransactionDate)) < (month(CustomerDOB), day(CustomerDOB))
    THEN 1 ELSE 0 END AS BIGINT) AS age_exact
FROM clean"""

WRAP_NEGATIVE_AGE_SQL = f"""WITH {NORMALIZED_LANDING_CTE}, {_parsed_cte()}
SELECT TransactionID, CustomerID, CAST(year(txn) - year(dob_read) AS BIGINT) AS naive_age,
  CAST(CASE WHEN year(txn) - year(dob_read) < 0 THEN year(txn) - year(dob_read) + 100 ELSE year(txn) - year(dob_read) END
    AS BIGINT) AS age
FROM parsed"""

CENTURY_REPAIR_AUDIT_SQL = f"""WITH {NORMALIZED_LANDING_CTE}, {_parsed_cte()}
SELECT CAST(year(dob_read) AS BIGINT) AS birth_year_read, CAST(year(dob_read) - 100 AS BIGINT) AS birth_year_repaired,
  count(*) AS rows, count(*) FILTER (WHERE age BETWEEN 18 AND 100) AS kept_rows
FROM aged WHERE dob_read >= txn GROUP BY 1, 2"""

AGE_RULE_AUDIT_SQL = f"""WITH {NORMALIZED_LANDING_CTE}, {_parsed_cte()},
bad AS (SELECT * FROM aged WHERE age NOT BETWEEN 18 AND 100)
SELECT 'Age' AS column_name, count(age) AS count, avg(age) AS mean, CAST(min(age) AS DOUBLE) AS min,
  CAST(max(age) AS DOUBLE) AS max FROM bad
UNION ALL SELECT 'CustAccountBalance', count(bal), avg(bal), min(bal), max(bal) FROM bad
UNION ALL SELECT 'TransactionAmountINR', count(amt), avg(amt), min(amt), max(amt) FROM bad"""


def _policy_counts(column: str) -> str:
    v = f"CASE WHEN trim({column}, ' ') IN {_NULL_TOKENS} THEN NULL ELSE {column} END"
    d = _slash_date("v", ["dmy"], "[0-9]{2}|[0-9]{4}")
    m = _slash_date("v", ["mdy"], "[0-9]{2}|[0-9]{4}")
    return f"""SELECT '{column}' AS column_name, count(*) AS values,
  count(*) FILTER (WHERE d IS NOT NULL AND m IS NOT NULL AND d = m) AS both_same,
  count(*) FILTER (WHERE d IS NOT NULL AND m IS NOT NULL AND d <> m) AS both_differ,
  count(*) FILTER (WHERE d IS NOT NULL AND m IS NULL) AS day_first_only,
  count(*) FILTER (WHERE d IS NULL AND m IS NOT NULL) AS month_first_only,
  count(*) FILTER (WHERE d IS NULL AND m IS NULL) AS neither
FROM (SELECT {d} AS d, {m} AS m FROM (SELECT {v} AS v FROM txn_landing) WHERE v IS NOT NULL)"""


DATE_POLICY_DISAGREEMENTS_SQL = f"{_policy_counts('CustomerDOB')} UNION ALL {_policy_counts('TransactionDate')}"

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL OR trim({c}, ' ') IN {_NULL_TOKENS}) AS null_count, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS raw_null_count FROM txn_landing"
    for c in _RAW
)

VALUE_COUNTS_SQL = f"""WITH {NORMALIZED_LANDING_CTE}
SELECT * FROM (
  SELECT 'CustGender' AS column_name, CustGender AS value, count(*) AS count FROM normalized WHERE CustGender IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'TransactionDate', TransactionDate, count(*) FROM normalized WHERE TransactionDate IS NOT NULL GROUP BY 2
) ORDER BY column_name, count DESC, value"""

PROFILE_CATEGORICAL_SQL = f"WITH {NORMALIZED_LANDING_CTE} " + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, count(DISTINCT {c}) AS unique,
  (SELECT {c} FROM normalized WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, {c} LIMIT 1) AS top,
  (SELECT count(*) FROM normalized WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY 1 DESC LIMIT 1) AS freq
FROM normalized"""
    for c in _RAW
)

DUPLICATE_COUNT_SQL = f"""WITH {NORMALIZED_LANDING_CTE}
SELECT 'txn_landing' AS table_name, count(*) AS rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_RAW_LIST} FROM normalized)) AS duplicate_rows FROM normalized
UNION ALL
SELECT 'txn_staging', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM txn_staging)) FROM txn_staging"""

STAGING_DEDUPE_SQL = "SELECT DISTINCT * FROM txn_staging"

STAGING_ORPHAN_CUSTOMERS_SQL = """SELECT CustomerID, count(*) AS rows, min(TransactionDate) AS first_date,
  max(TransactionDate) AS last_date
FROM txn_staging WHERE CustomerID NOT IN (SELECT CustomerID FROM customer_dim_prev) GROUP BY 1"""

LOAD_LOG_ORPHANS_SQL = """SELECT run_id, source_file, status, started_at FROM load_log
WHERE source_file NOT IN (SELECT DISTINCT source_file FROM txn_landing)"""

PENDING_FILES_SQL = """WITH last AS (
  SELECT source_file, status AS last_status FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY attempt DESC, started_at DESC, run_id DESC) AS rn
    FROM load_log) WHERE rn = 1
),
runs AS (SELECT source_file, count(*) AS attempts FROM load_log GROUP BY 1),
files AS (SELECT source_file, count(*) AS lines, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
  FROM txn_landing GROUP BY 1)
SELECT f.source_file, f.lines, coalesce(r.attempts, 0) AS attempts, l.last_status, f.first_landed_at, f.last_landed_at
FROM files f LEFT JOIN last l USING (source_file) LEFT JOIN runs r USING (source_file)
WHERE l.last_status IS NULL OR l.last_status <> 'SUCCEEDED' ORDER BY f.first_landed_at"""

DUPLICATE_TRANSACTION_IDS_SQL = f"""WITH v AS (
  SELECT {_RAW_LIST}, count(*) AS n, min(landed_at) AS a, max(landed_at) AS b
  FROM txn_landing WHERE TransactionID IS NOT NULL GROUP BY ALL
)
SELECT TransactionID, count(*) AS versions, sum(n) AS lines, min(a) AS first_landed_at, max(b) AS last_landed_at
FROM v GROUP BY 1 HAVING count(*) >= 2"""

CUSTOMER_LOOKUP_SQL = "SELECT * FROM txn_landing WHERE CustomerID = 'C1000042'"

LATE_ARRIVALS_REPORT_SQL = f"""WITH {CLEAN_CTES},
x AS (SELECT *, CAST(timezone('UTC', landed_at) AS DATE) - TransactionDate AS days_late FROM clean)
SELECT CAST(year(TransactionDate) AS BIGINT) AS Year, CAST(month(TransactionDate) AS BIGINT) AS Month, count(*) AS rows,
  count(*) FILTER (WHERE days_late > 2) AS late_rows, CAST(max(days_late) AS BIGINT) AS max_days_late
FROM x GROUP BY 1, 2"""

BALANCE_BAND_MIGRATION_SQL = f"""WITH {STAR_CTES}
SELECT {_BALANCE.replace("CustAccountBalance", "p.CustAccountBalance")} AS old_band,
  {_BALANCE.replace("CustAccountBalance", "c.CustAccountBalance")} AS new_band, count(*) AS customers
FROM customer_dim_prev p JOIN customer c USING (CustomerID) GROUP BY 1, 2"""

CUSTOMER_DIM_UPSERT_SQL = f"""WITH {STAR_CTES}
SELECT coalesce(n.CustomerID, o.CustomerID) AS CustomerID,
  CASE WHEN n.CustomerID IS NOT NULL THEN n.Age ELSE o.Age END AS Age,
  CASE WHEN n.CustomerID IS NOT NULL THEN n.CustGender ELSE o.CustGender END AS CustGender,
  CASE WHEN n.CustomerID IS NOT NULL THEN n.CustLocation ELSE o.CustLocation END AS CustLocation,
  CASE WHEN n.CustomerID IS NOT NULL THEN n.CustAccountBalance ELSE o.CustAccountBalance END AS CustAccountBalance,
  CASE WHEN n.CustomerID IS NULL THEN 'kept' WHEN o.CustomerID IS NULL THEN 'inserted'
    WHEN n.Age IS DISTINCT FROM o.Age OR n.CustGender IS DISTINCT FROM o.CustGender
      OR n.CustLocation IS DISTINCT FROM o.CustLocation OR n.CustAccountBalance IS DISTINCT FROM o.CustAccountBalance
    THEN 'updated' ELSE 'unchanged' END AS change_kind
FROM customer n FULL JOIN customer_dim_prev o ON n.CustomerID = o.CustomerID"""

MEAN_AMOUNT_BY_AGE_SQL = f"""WITH {NORMALIZED_LANDING_CTE},
{_parsed_cte(dob_orders=("mdy", "dmy"), txn_orders=("mdy", "dmy"), txn_years="[0-9]{2}|[0-9]{4}", gender=False)}
SELECT age AS Age, avg(amt) AS avg_amount, count(*) AS transactions FROM aged WHERE age BETWEEN 18 AND 100
GROUP BY 1 ORDER BY 1"""

BASIC_ETL_CUSTOMER_SQL = f"""WITH {NORMALIZED_LANDING_CTE},
{_parsed_cte(dob_orders=("mdy", "dmy"), txn_orders=("mdy", "dmy"), txn_years="[0-9]{2}|[0-9]{4}", gender=False)}
SELECT CustomerID, dob AS CustomerDOB, CustGender, CustLocation, bal AS CustAccountBalance, age AS Age
FROM aged WHERE age BETWEEN 18 AND 100"""

STAGING_APPEND_NEW_ONLY_SQL = f"""WITH latest AS ({CURATED_LATEST_ROWS_SQL})
SELECT * FROM latest WHERE TransactionID NOT IN (SELECT TransactionID FROM txn_staging)"""

STAGING_LANDING_RECONCILE_SQL = f"""WITH {CLEAN_CTES},
s AS (SELECT DISTINCT * FROM txn_staging),
f AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM clean),
sv AS (SELECT TransactionID, count(*) AS staging_versions FROM s GROUP BY 1),
fv AS (SELECT TransactionID, count(*) AS feed_versions FROM f GROUP BY 1),
m AS (SELECT DISTINCT s.TransactionID FROM s JOIN f ON s.TransactionID = f.TransactionID AND s.CustomerID = f.CustomerID
  AND s.CustomerDOB = f.CustomerDOB AND s.CustGender = f.CustGender AND s.CustLocation = f.CustLocation
  AND s.CustAccountBalance = f.CustAccountBalance AND s.TransactionDate = f.TransactionDate
  AND s.TransactionTime = f.TransactionTime AND s.TransactionAmountINR = f.TransactionAmountINR AND s.Age = f.Age)
SELECT sv.TransactionID, staging_versions, feed_versions, m.TransactionID IS NOT NULL AS matches
FROM sv JOIN fv USING (TransactionID) LEFT JOIN m USING (TransactionID)"""

# Every landing line with the first rule it breaks (NULL when accepted), as CTE ``judged``.
JUDGED_LINES_CTES = f"""{NORMALIZED_LANDING_CTE},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY {_RAW_LIST} ORDER BY landed_at, source_file{{raw_order}}) AS copy_no,
    CASE WHEN regexp_full_match(CustAccountBalance, {_NUM}) THEN CAST(CustAccountBalance AS DOUBLE) END AS bal,
    CASE WHEN regexp_full_match(TransactionAmountINR, {_NUM}) THEN CAST(TransactionAmountINR AS DOUBLE) END AS amt,
    CASE WHEN regexp_full_match(TransactionTime, '-?[0-9]+') THEN TRY_CAST(TransactionTime AS BIGINT) END AS tm,
    {_slash_date("TransactionDate", ["dmy"], "[0-9]{2}")} AS txn,
    {_slash_date("CustomerDOB", ["mdy", "dmy"], "[0-9]{2}|[0-9]{4}")} AS dob_read
  FROM normalized
),
judged AS (
  SELECT *,
    CASE WHEN copy_no > 1 THEN 'duplicate'
      WHEN {" OR ".join(f"{c} IS NULL" for c in _RAW)} THEN 'missing'
      WHEN CustGender NOT IN ('M', 'F') THEN 'gender'
      WHEN bal IS NULL OR amt IS NULL OR tm IS NULL THEN 'number'
      WHEN txn IS NULL OR dob_read IS NULL THEN 'date'
      WHEN year(txn) - year(CASE WHEN dob_read >= txn THEN CAST(dob_read - INTERVAL 100 YEAR AS DATE) ELSE dob_read END)
        NOT BETWEEN 18 AND 100 THEN 'age'
    END AS reason
  FROM numbered
)"""

LANDING_QUARANTINE_SQL = f"""WITH {JUDGED_LINES_CTES.replace(
    "source_file, landed_at\n  FROM txn_landing",
    "source_file, landed_at, " + ", ".join(f"{c} AS raw_{c}" for c in _RAW) + "\n  FROM txn_landing",
).replace("{raw_order}", "".join(f", raw_{c} NULLS FIRST" for c in _RAW))}
SELECT {", ".join(f"raw_{c} AS {c}" for c in _RAW)}, source_file, landed_at, reason
FROM judged WHERE reason IS NOT NULL"""

DATA_QUALITY_BY_FILE_SQL = f"""WITH {JUDGED_LINES_CTES.replace("{raw_order}", "")}
SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS accepted,
  {", ".join(f"count(*) FILTER (WHERE reason = '{r}') AS {r}" for r in ("duplicate", "missing", "gender", "number", "date", "age"))}
FROM judged GROUP BY 1"""

STREAM_QUALITY_MONITOR_SQL = f"""WITH {JUDGED_LINES_CTES.replace("{raw_order}", "")}
SELECT time_bucket(INTERVAL 1 HOUR, landed_at) AS window_start, count(*) AS lines,
  count(*) FILTER (WHERE reason IS NULL) AS accepted, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
  count(*) FILTER (WHERE reason = 'duplicate') AS duplicate, count(*) FILTER (WHERE reason = 'missing') AS missing,
  count(*) FILTER (WHERE reason NOT IN ('duplicate', 'missing')) AS other_rejected
FROM judged GROUP BY 1"""

STREAM_DAILY_SPEND_SQL = f"""WITH {CLEAN_CTES}
SELECT TransactionDate, count(*) AS transactions, {_MONEY.format(c="TransactionAmountINR")} AS total_amount
FROM clean WHERE landed_at < CAST(TransactionDate + INTERVAL 4 DAY AS TIMESTAMP) AT TIME ZONE 'UTC'
GROUP BY 1"""

STREAM_LATEST_CUSTOMER_STATE_SQL = f"""WITH {CLEAN_CTES}
SELECT CustomerID, Age, CustGender, CustLocation, CustAccountBalance, landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY landed_at DESC, TransactionDate DESC,
    TransactionTime DESC, TransactionID DESC) AS rn FROM clean) WHERE rn = 1"""

STREAM_LOCATION_HOURLY_COUNTS_SQL = f"""WITH {CLEAN_CTES}
SELECT time_bucket(INTERVAL 1 HOUR, landed_at) AS window_start, CustLocation, count(*) AS lines,
  {_MONEY.format(c="TransactionAmountINR")} AS amount
FROM clean GROUP BY 1, 2"""

PROFILE_NUMERIC_SQL = f"WITH {CLEAN_CTES} " + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean,
  CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, CAST(min({c}) AS DOUBLE) AS min,
  quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75,
  CAST(max({c}) AS DOUBLE) AS max
FROM clean"""
    for c in ("CustAccountBalance", "TransactionTime", "TransactionAmountINR", "Age")
)

_INT_RE = "'[+-]?[0-9]+'"
_DBL_RE = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"

INFER_COLUMN_TYPES_SQL = f"WITH {NORMALIZED_LANDING_CTE} " + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, {i + 1} AS position,
  CASE WHEN count({c}) = 0 THEN 'string'
    WHEN count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, {_INT_RE})) = 0 THEN 'bigint'
    WHEN count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, {_DBL_RE})) = 0 THEN 'double'
    ELSE 'string' END AS inferred_type,
  CASE WHEN count({c}) = 0 THEN 0
    WHEN count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, {_INT_RE})) = 0 THEN 0
    WHEN count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, {_DBL_RE})) = 0
      THEN count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, {_INT_RE}))
    ELSE count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, {_DBL_RE})) END AS bad_values
FROM normalized"""
    for i, c in enumerate(_RAW)
)

STRICT_LOAD_CHECK_SQL = f"""WITH {NORMALIZED_LANDING_CTE},
checked AS (
  SELECT 'CustAccountBalance' AS column_name, CustAccountBalance AS value, landed_at FROM normalized
  WHERE NOT regexp_full_match(CustAccountBalance, {_NUM})
  UNION ALL
  SELECT 'TransactionAmountINR', TransactionAmountINR, landed_at FROM normalized
  WHERE NOT regexp_full_match(TransactionAmountINR, {_NUM})
  UNION ALL
  SELECT 'CustomerDOB', CustomerDOB, landed_at FROM normalized
  WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _RAW)} AND CustGender IN ('M', 'F')
    AND {_slash_date("CustomerDOB", ["mdy", "dmy"], "[0-9]{2}|[0-9]{4}")} IS NULL
)
SELECT column_name, value, count(*) AS lines, min(landed_at) AS first_landed_at FROM checked GROUP BY ALL"""

# Each TransactionID's winning version with its arrival as CTE ``winners``.
WINNER_CTES = f"""{JUDGED_LINES_CTES.replace("{raw_order}", "")},
accepted AS (
  SELECT TransactionID, CustomerID,
    CASE WHEN dob_read >= txn THEN CAST(dob_read - INTERVAL 100 YEAR AS DATE) ELSE dob_read END AS CustomerDOB,
    CustGender, CustLocation, bal AS CustAccountBalance, txn AS TransactionDate, tm AS TransactionTime,
    amt AS TransactionAmountINR, source_file, landed_at
  FROM judged WHERE reason IS NULL
),
winners AS (
  SELECT * FROM accepted QUALIFY row_number() OVER (PARTITION BY TransactionID ORDER BY landed_at DESC,
    source_file DESC, TransactionAmountINR DESC, CustomerID DESC, CustomerDOB DESC, CustGender DESC,
    CustLocation DESC, CustAccountBalance DESC, TransactionDate DESC, TransactionTime DESC) = 1
)"""

TRANSACTION_VELOCITY_SQL = f"""WITH {WINNER_CTES},
timed AS (
  SELECT *, epoch(TransactionDate) + {_HOUR} * 3600 + TransactionTime // 100 % 100 * 60 + TransactionTime % 100 AS moment
  FROM winners WHERE ({_HOUR}) IS NOT NULL
)
SELECT t.TransactionID, t.CustomerID, count(*) AS count_24h, {_MONEY.format(c="e.TransactionAmountINR")} AS amount_24h
FROM timed t JOIN timed e ON e.CustomerID = t.CustomerID AND e.moment > t.moment - 86400 AND e.moment <= t.moment
GROUP BY ALL"""

CUSTOMER_DIM_HISTORY_SQL = f"""WITH {SURVIVOR_CTES},
days AS (
  SELECT *, trim(regexp_replace(upper(nfc_normalize(CustLocation)), '\\s+', ' ', 'g')) AS location_key
  FROM survivors
  QUALIFY row_number() OVER (PARTITION BY CustomerID, TransactionDate ORDER BY TransactionTime DESC,
    TransactionID DESC, landed_at DESC, location_key DESC, CustGender DESC) = 1
),
starts AS (
  SELECT * FROM days
  QUALIFY (lag(CustGender || location_key) OVER (PARTITION BY CustomerID ORDER BY TransactionDate))
    IS DISTINCT FROM CustGender || location_key
)
SELECT CustomerID, row_number() OVER w AS version, CustGender, location_key, TransactionDate AS valid_from,
  lead(TransactionDate) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY CustomerID ORDER BY TransactionDate)"""

SPEND_CUBE_SQL = f"""WITH {STAR_CTES},
t AS (
  SELECT year(TransactionDate) AS Year, quarter(TransactionDate) AS Quarter, CustGender, {_AGE_GROUP} AS age_group,
    CustLocation, TransactionAmount, CustomerID
  FROM fact JOIN customer USING (CustomerID)
)
SELECT Year, Quarter, CustGender, age_group, CustLocation, count(*) AS transactions,
  count(DISTINCT CustomerID) AS customers, {_MONEY.format(c="TransactionAmount")} AS total_amount,
  avg(TransactionAmount) AS avg_amount
FROM t GROUP BY ROLLUP (Year, Quarter), CUBE (CustGender, age_group, CustLocation)"""

CUSTOMER_RFM_SQL = f"""WITH {STAR_CTES},
v AS (
  SELECT CustomerID, date_diff('day', max(TransactionDate), (SELECT max(TransactionDate) FROM fact)) AS recency_days,
    count(*) AS frequency, {_MONEY.format(c="TransactionAmount")} AS monetary
  FROM fact GROUP BY CustomerID
)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
  1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS frequency_score,
  1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS monetary_score
FROM v"""

CUSTOMER_ERASURE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE CustomerID = 'C1000042') AS rows_erased,
  count(*) FILTER (WHERE CustomerID IS DISTINCT FROM 'C1000042') AS rows_after FROM {table}"""
    for table in ("txn_landing", "txn_staging", "customer_dim_prev")
)

WAREHOUSE_REFRESH_SQL = f"""WITH {WINNER_CTES},
pending AS (SELECT source_file FROM ({PENDING_FILES_SQL})),
applied AS (SELECT * FROM winners WHERE source_file IN (FROM pending)),
rejected AS (SELECT * FROM judged WHERE reason IS NOT NULL AND source_file IN (FROM pending)),
counts AS (
  SELECT 'txn_staging' AS table_name, (SELECT count(*) FROM txn_staging) AS rows_before,
    (SELECT count(*) FROM applied WHERE TransactionID NOT IN (SELECT TransactionID FROM txn_staging)) AS inserted,
    (SELECT count(*) FROM applied WHERE TransactionID IN (SELECT TransactionID FROM txn_staging)) AS updated,
    (SELECT count(*) FROM txn_staging WHERE TransactionID NOT IN (SELECT TransactionID FROM applied))
      + (SELECT count(*) FROM applied) AS rows_after
  UNION ALL
  SELECT 'customer_dim_prev', (SELECT count(*) FROM customer_dim_prev), count(DISTINCT a.CustomerID) FILTER (WHERE c.CustomerID IS NULL),
    count(DISTINCT c.CustomerID), (SELECT count(*) FROM customer_dim_prev) + count(DISTINCT a.CustomerID) FILTER (WHERE c.CustomerID IS NULL)
  FROM applied a LEFT JOIN customer_dim_prev c USING (CustomerID)
  UNION ALL
  SELECT 'quarantine', 0, count(*), 0, count(*) FROM rejected
  UNION ALL
  SELECT 'load_log', (SELECT count(*) FROM load_log), count(*), 0, (SELECT count(*) FROM load_log) + count(*) FROM pending
)
SELECT * FROM counts"""

# Only queries whose whole result SQL states are listed.
BY_QUERY = {
    "landing_clean": LANDING_CLEAN_SQL,
    "dim_transaction_build": DIM_TRANSACTION_BUILD_SQL,
    "iqr_filter": IQR_FILTER_SQL,
    "iqr_filter_sequential": IQR_FILTER_SEQUENTIAL_SQL,
    "curated_etl_keep_history": CURATED_KEEP_HISTORY_FACT_SQL,
    "dim_customer_latest": DIM_CUSTOMER_LATEST_SQL,
    "dedupe_by_key": DIM_CUSTOMER_LATEST_SQL,
    "dim_time_build": DIM_TIME_SQL,
    "curated_etl": CURATED_LATEST_ROWS_SQL,
    "report_age_groups": REPORT_AGE_GROUPS_SQL,
    "report_gender_quarter": REPORT_GENDER_QUARTER_SQL,
    "report_location_hour": REPORT_LOCATION_HOUR_SQL,
    "report_balance_segments": REPORT_BALANCE_SEGMENTS_SQL,
    "report_top_locations": REPORT_TOP_LOCATIONS_SQL,
    "report_time_of_day": REPORT_TIME_OF_DAY_SQL,
    "report_time_of_day_literal": REPORT_TIME_OF_DAY_LITERAL_SQL,
    "report_frequency": REPORT_FREQUENCY_SQL,
    "report_quarterly_growth": REPORT_QUARTERLY_GROWTH_SQL,
    "customer_360": CUSTOMER_360_SQL,
    "age_balance_matrix": AGE_BALANCE_MATRIX_SQL,
    "location_month_ranking": LOCATION_MONTH_RANKING_SQL,
    "hour_profile_by_age_group": HOUR_PROFILE_BY_AGE_GROUP_SQL,
    "quarterly_growth_by_location": QUARTERLY_GROWTH_BY_LOCATION_SQL,
    "quarterly_growth_by_gender": QUARTERLY_GROWTH_BY_GENDER_SQL,
    "monthly_new_customers": MONTHLY_NEW_CUSTOMERS_SQL,
    "daily_activity": DAILY_ACTIVITY_SQL,
    "amount_quartiles_by_location": AMOUNT_QUARTILES_BY_LOCATION_SQL,
    "amount_outliers_by_location": AMOUNT_OUTLIERS_BY_LOCATION_SQL,
    "amount_outliers_by_customer": AMOUNT_OUTLIERS_BY_CUSTOMER_SQL,
    "customer_attribute_conflicts": CUSTOMER_ATTRIBUTE_CONFLICTS_SQL,
    "mode_per_key": MODE_PER_KEY_SQL,
    "mode_fill": MODE_FILL_SQL,
    "age_exact": AGE_EXACT_SQL,
    "wrap_negative_age": WRAP_NEGATIVE_AGE_SQL,
    "century_repair_audit": CENTURY_REPAIR_AUDIT_SQL,
    "age_rule_audit": AGE_RULE_AUDIT_SQL,
    "date_policy_disagreements": DATE_POLICY_DISAGREEMENTS_SQL,
    "null_counts": NULL_COUNTS_SQL,
    "value_counts": VALUE_COUNTS_SQL,
    "profile_categorical": PROFILE_CATEGORICAL_SQL,
    "duplicate_count": DUPLICATE_COUNT_SQL,
    "staging_dedupe": STAGING_DEDUPE_SQL,
    "staging_orphan_customers": STAGING_ORPHAN_CUSTOMERS_SQL,
    "load_log_orphans": LOAD_LOG_ORPHANS_SQL,
    "pending_files": PENDING_FILES_SQL,
    "duplicate_transaction_ids": DUPLICATE_TRANSACTION_IDS_SQL,
    "customer_lookup": CUSTOMER_LOOKUP_SQL,
    "late_arrivals_report": LATE_ARRIVALS_REPORT_SQL,
    "balance_band_migration": BALANCE_BAND_MIGRATION_SQL,
    "customer_dim_upsert": CUSTOMER_DIM_UPSERT_SQL,
    "mean_amount_by_age": MEAN_AMOUNT_BY_AGE_SQL,
    "basic_etl": BASIC_ETL_CUSTOMER_SQL,
    "staging_append_new_only": STAGING_APPEND_NEW_ONLY_SQL,
    "staging_landing_reconcile": STAGING_LANDING_RECONCILE_SQL,
    "landing_quarantine": LANDING_QUARANTINE_SQL,
    "data_quality_by_file": DATA_QUALITY_BY_FILE_SQL,
    "profile_numeric": PROFILE_NUMERIC_SQL,
    "infer_column_types": INFER_COLUMN_TYPES_SQL,
    "strict_load_check": STRICT_LOAD_CHECK_SQL,
    "warehouse_refresh": WAREHOUSE_REFRESH_SQL,
    "customer_dim_history": CUSTOMER_DIM_HISTORY_SQL,
    "transaction_velocity": TRANSACTION_VELOCITY_SQL,
    "customer_erasure": CUSTOMER_ERASURE_SQL,
    "spend_cube": SPEND_CUBE_SQL,
    "customer_rfm": CUSTOMER_RFM_SQL,
}


def all_sql() -> dict[str, str]:
    return dict(BY_QUERY)
