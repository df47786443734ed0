"""How many intervals run at the same time: a sweep over starts and ends that no single task has to make."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MICROS = 1_000_000
_MINUTE, _HOUR = 60 * _MICROS, 3600 * _MICROS


def hourly_peaks(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """For each UTC hour in which an interval starts: ``started``, the greatest number of intervals that run at
    one moment (``peak``), and the earliest such moment (``peak_at``).

    An interval holds its start but not its end. Starts and ends of one moment are added up before anything
    is sorted. Moments are swept within minutes and minutes within hours; what still runs is then carried from hour to hour,
    over one row for each hour.
    """
    begins, ends = F.unix_micros(start), F.unix_micros(end)
    hour = F.floor(begins / _HOUR) * _HOUR
    # the first moment of the hour counts too, whether anything happens then or not
    steps = F.array(*[F.struct(at.cast("bigint").alias("at"), F.lit(change).alias("change"), F.lit(new).alias("new"))
                      for at, change, new in ((begins, 1, 1), (ends, -1, 0), (hour, 0, 0))])
    moments = (
        intervals.where(begins < ends).select(F.explode(steps).alias("step")).select("step.*")
        .groupBy("at").agg(F.sum("change").alias("change"), F.sum("new").alias("new"))
        .withColumns({"minute": F.floor(F.col("at") / _MINUTE), "hour": F.floor(F.col("at") / _HOUR)})
    )
    so_far = Window.partitionBy("hour", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = moments.withColumn("running", F.sum("change").over(so_far))
    minutes = running.groupBy("hour", "minute").agg(
        F.max(F.struct("running", (-F.col("at")).alias("before"))).alias("top"), F.sum("change").alias("change"), F.sum("new").alias("new"))
    earlier = Window.partitionBy("hour").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = minutes.withColumn("carried", F.coalesce(F.sum("change").over(earlier), F.lit(0)))
    top = F.struct((F.col("top.running") + F.col("carried")).alias("running"), F.col("top.before").alias("before"))
    hours = carried.groupBy("hour").agg(F.max(top).alias("top"), F.sum("change").alias("change"), F.sum("new").alias("started"))
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    return hours.withColumn("carried", F.coalesce(F.sum("change").over(before), F.lit(0))).where("started > 0").select(
        F.timestamp_micros(F.col("hour") * _HOUR).alias("hour"), "started", (F.col("top.running") + F.col("carried")).alias("peak"),
        F.timestamp_micros(-F.col("top.before")).alias("peak_at"))
