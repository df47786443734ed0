"""What restaurants and drivers are owed each day, booked in a ledger that is only ever added to.

An order owes its value to the restaurant and its tip to the driver while it stands as delivered.
When a later record changes the order, the day of that record gets counter-entries; entries of
booked days stay as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import tables
from ..functions.normalize import is_status, money_sum, utc_day
from ..functions.payload import decode_orders
from ..operators.first_arrival import ARRIVAL_ORDER
from ..session import cut_lineage, work_path
from ..streaming.ingest import partition_ids, path_exists

_PAYEES = (("restaurant", "RestaurantID", "OrderValue"), ("driver", "DriverID", "TipAmount"))
_ENTRY = "OrderID bigint, day date, role string, payee bigint, amount decimal(18,2)"
_EPOCH = dt.date(1970, 1, 1)


def _owed_at_day_end(records: DataFrame) -> DataFrame:
    """For each order, day with records of it, and role: the payee and the amount owed at the day's end."""
    decoded = decode_orders(records, keep=ARRIVAL_ORDER).withColumn("day", utc_day("arrival_ts"))
    fields = [c for _, payee, amount in _PAYEES for c in (payee, amount)]
    last = decoded.groupBy("OrderID", "day").agg(
        F.max(F.struct(*ARRIVAL_ORDER, "OrderStatus", *fields)).alias("last"), F.count("OrderID").alias("_keyed")
    ).where("_keyed > 0")  # a filter on the key itself would make Spark parse payloads twice
    delivered = is_status("delivered", F.col("last.OrderStatus"))
    owed = [
        F.struct(F.lit(role).alias("role"), F.col(f"last.{payee}").alias("payee"),
                 F.coalesce(F.when(delivered, F.col(f"last.{amount}")), F.lit(0)).cast("decimal(18,2)").alias("amount"))
        for role, payee, amount in _PAYEES
    ]
    return last.select("OrderID", "day", F.inline(F.array(*owed)))


def _entries(owed: DataFrame, booked: DataFrame) -> DataFrame:
    """The change of each order's debts from day to day, starting from what is booked."""
    balance = booked.join(owed.select("OrderID"), "OrderID", "left_semi").groupBy("OrderID", "role", "payee").agg(money_sum("amount").alias("amount"))
    opening = balance.where("amount != 0").select("OrderID", F.lit(None).cast("date").alias("day"), "role", "payee", "amount")
    # an order has one row for each day at most
    before = F.lag(F.struct("payee", "amount")).over(Window.partitionBy("OrderID", "role").orderBy(F.col("day").asc_nulls_first()))
    known = owed.unionByName(opening).withColumn("before", before).where("day is not null")

    def entry(payee, amount):
        return F.struct(payee.alias("payee"), amount.cast("decimal(18,2)").alias("amount"))

    paid = F.coalesce("before.amount", F.lit(0).cast("decimal(18,2)"))
    same = F.col("payee").eqNullSafe(F.col("before.payee"))
    changes = F.when(same, F.array(entry(F.col("payee"), F.col("amount") - paid))).otherwise(
        F.array(entry(F.col("payee"), F.col("amount")), entry(F.col("before.payee"), -paid)))
    return known.select("OrderID", "day", "role", F.inline(changes)).where("amount != 0")


def _bookings(spark: SparkSession, ledger: str) -> list[int]:
    """Last days, counted from 1970, of the bookings that were written whole."""
    return sorted(n for n in partition_ids(spark, ledger, "through") if path_exists(spark, f"{ledger}/through={n}/_SUCCESS"))


def ledger_entries(spark: SparkSession, ledger: str) -> DataFrame:
    """All booked entries: OrderID, day, role, payee and amount."""
    folders = [f"{ledger}/through={n}" for n in _bookings(spark, ledger)]
    return spark.read.schema(_ENTRY).parquet(*folders) if folders else spark.createDataFrame([], _ENTRY)


def book_payouts(spark: SparkSession, records: DataFrame, ledger: str, through: dt.date | None = None) -> None:
    """Book all days after the last booked one, up to ``through`` (default: the last day with records).

    Days are UTC days of arrival and have to be over. Only records of the days to book are read. Booked days
    are never touched again, so booking a day twice adds nothing; a booking that crashed is done anew.
    """
    booked = _bookings(spark, ledger)

    def midnight_after(day: int):
        return F.timestamp_micros(F.lit((day + 1) * 86_400_000_000))

    if booked:
        records = records.where(F.col("arrival_ts") >= midnight_after(booked[-1]))
    if through is not None:
        records = records.where(F.col("arrival_ts") < midnight_after((through - _EPOCH).days))
    last = records.agg(F.max(utc_day("arrival_ts"))).first()[0]
    if last is not None:
        owed = cut_lineage(_owed_at_day_end(records.where("arrival_ts is not null")))
        _entries(owed, ledger_entries(spark, ledger)).write.mode("overwrite").parquet(f"{ledger}/through={(last - _EPOCH).days}")


def daily_payout_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Entries and their sum for each day, role and payee, after booking every day of the record log."""
    ledger = work_path(spark, "payouts")
    book_payouts(spark, tables.order_records(spark, root), ledger)
    return ledger_entries(spark, ledger).groupBy("day", "role", "payee").agg(
        F.count(F.lit(1)).alias("entries"), money_sum("amount").alias("amount"))
