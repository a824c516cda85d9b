"""How much a customer moved in the hours up to each transaction, for fraud screening."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.bands import hour_of_day

DAY = 86_400
BLOCK_DAYS = 4
_MONEY = "decimal(38,6)"


def transaction_velocity(rows: DataFrame, span: int = DAY, block: int = BLOCK_DAYS * DAY) -> DataFrame:
    """Transactions and their total of the same customer in the ``span`` seconds up to each one.

    ``rows`` has one row per transaction. Those without a valid clock time are left out and count
    nowhere. Columns TransactionID, CustomerID, count_24h and amount_24h (exact to the cent). The
    transaction itself and all of the same second count; one exactly ``span`` seconds earlier does not.

    Each transaction adds itself at its moment and takes itself away ``span`` seconds later; a running sum
    over these events is the total at any moment, at the same cost however many transactions the span
    holds. Time is cut into blocks, each of which also gets the last ``span`` seconds of the one before,
    so the busiest customer is spread over as many tasks as there are blocks.
    """
    clock = F.col("TransactionTime")
    seconds = F.floor(clock / 10000) * 3600 + F.floor(clock / 100) % 100 * 60 + clock % 100
    moment = (F.unix_date("TransactionDate").cast("bigint") * DAY + seconds).alias("moment")
    timed = rows.where(hour_of_day("TransactionTime").isNotNull())
    timed = timed.select("TransactionID", "CustomerID", F.col("TransactionAmountINR").cast(_MONEY).alias("amount"), moment)

    own = F.floor(F.col("moment") / block)
    until = F.floor((F.col("moment") + span - 1) / block)
    dealt = timed.select("*", own.alias("own"), F.explode(F.sequence(own, until)).alias("block"))
    comes = F.struct(F.col("moment").alias("at"), F.lit(1).alias("n"), F.col("amount").alias("moved"), (F.col("own") == F.col("block")).alias("asks"))
    goes = F.struct((F.col("moment") + span).alias("at"), F.lit(-1).alias("n"), (-F.col("amount")).cast(_MONEY).alias("moved"), F.lit(False).alias("asks"))
    events = dealt.select("TransactionID", "CustomerID", "block", F.inline(F.array(comes, goes)))
    upto = Window.partitionBy("CustomerID", "block").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    summed = events.withColumns({"count_24h": F.sum("n").over(upto), "total": F.sum("moved").over(upto)})
    return summed.where("asks").select(
        "TransactionID", "CustomerID", F.col("count_24h").cast("bigint").alias("count_24h"), F.round("total", 2).cast("double").alias("amount_24h")
    )
