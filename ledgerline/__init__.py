"""ledgerline: Spark-native cleaning, star-schema modelling and reporting for bank transaction feeds.

The package is organised by layer:

* ``ledgerline.sources``   - readers for the raw feed (CSV or Parquet landing tables) and the sinks
  (files, catalog tables, JDBC) that the load jobs write to.
* ``ledgerline.functions`` - Column -> Column building blocks: null tokens, number checks, date
  parsing policies, century repair, age, calendar parts and the report bands.
* ``ledgerline.operators`` - DataFrame -> DataFrame operators: de-duplication, latest row per key,
  exact and approximate quantiles, interquartile filters, profiling, modes, segmentation.
* ``ledgerline.plans``     - whole jobs: landing validation, the curated / basic / lake cleaning
  profiles, the customer / transaction / time star, the reports and the load bookkeeping.
* ``ledgerline.streaming`` - Structured Streaming versions of the landing jobs.

Every function takes and returns Spark DataFrames and runs distributed; nothing collects a table
to the driver.
"""

__version__ = "0.1.0"
