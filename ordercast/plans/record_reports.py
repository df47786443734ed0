"""Reports over the raw record log: decoding, repeats, ordering promises, lateness and skew.

These read every record, repeats included. Per-order and per-key summaries are grouped
aggregations whose partial (map-side) phase collapses a retry storm on one key inside each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import tables
from ..functions.normalize import utc_day
from ..functions.payload import decode_for_quarantine, decode_orders, payload_fields, payload_text
from ..operators.first_arrival import ARRIVAL_ORDER, first_arrival_orders
from ..operators.ordered import global_row_number
from ..operators.versions import order_versions
from ..session import work_path
from ..spec import FACT_COLUMNS

_MICROS = 1_000_000


def decode_order_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Every record's payload decoded into typed order fields with a corrupt-record flag."""
    return decode_orders(tables.order_records(spark, root))


def first_arrival_orders_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per order from its first-arriving record (the batch view of the fact table)."""
    return first_arrival_orders(tables.order_records(spark, root))


def quarantine(records: DataFrame) -> DataFrame:
    """Records whose payload cannot yield a usable order, with the text and the first reason."""
    return decode_for_quarantine(records).where(F.col("reason").isNotNull()).select(
        "shard", "sequence", "partition_key", "arrival_ts", "payload", "reason"
    )


def order_payload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Unusable records with raw text and reason, written to a quarantine table and read back."""
    path = work_path(spark, "quarantine")
    quarantine(tables.order_records(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def _keyed(records: DataFrame) -> DataFrame:
    """Decoded records with their payload bytes.

    Callers group by OrderID and drop the keyless group with a filter on an aggregate
    (``count(OrderID) > 0``); a filter on the key itself would be pushed below the aggregation
    and parse every payload a second time.
    """
    return decode_orders(records, keep=ARRIVAL_ORDER + ("data",))


def status_conflicts(records: DataFrame) -> DataFrame:
    """Orders whose records carry two or more distinct statuses (null counted as a value)."""
    decoded = _keyed(records)
    order = [F.col(c) for c in ARRIVAL_ORDER]
    packed = F.struct(*order, F.col("OrderStatus").alias("s"), F.col("TipAmount").alias("t"))
    per = decoded.groupBy("OrderID").agg(
        F.count(F.lit(1)).alias("records"),
        F.min(packed).alias("_first"),
        F.max(packed).alias("_last"),
        (F.count_distinct("OrderStatus") + F.max(F.col("OrderStatus").isNull().cast("int"))).alias("statuses"),
        F.count("OrderID").alias("_keyed"),
    )
    return per.where((F.col("_keyed") > 0) & (F.col("statuses") >= 2)).select(
        "OrderID", "records",
        F.col("_first.s").alias("first_status"), F.col("_last.s").alias("last_status"),
        F.col("_first.t").alias("first_tip"), F.col("_last.t").alias("last_tip"),
        F.col("statuses").cast("bigint").alias("statuses"),
    )


def status_change_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose later records changed the status, which first-arrival facts lose."""
    return status_conflicts(tables.order_records(spark, root))


def latest_state(records: DataFrame) -> DataFrame:
    """Per order the fields of its last record in arrival order, with the number of updates."""
    decoded = _keyed(records)
    packed = F.struct(*[F.col(c) for c in ARRIVAL_ORDER], *[F.col(c) for c in FACT_COLUMNS if c != "OrderID"])
    per = decoded.groupBy("OrderID").agg(
        F.max(packed).alias("_last"), F.count(F.lit(1)).alias("_n"), F.count("OrderID").alias("_keyed")
    )
    return per.where(F.col("_keyed") > 0).select(
        "OrderID", *[F.col(f"_last.{c}").alias(c) for c in FACT_COLUMNS if c != "OrderID"],
        (F.col("_n") - 1).alias("updates"), F.col("_last.arrival_ts").alias("last_arrival"),
    )


def duplicates(records: DataFrame) -> DataFrame:
    """Orders received more than once: copies, distinct payloads, statuses and arrival span."""
    decoded = _keyed(records)
    per = decoded.groupBy("OrderID").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("data").alias("distinct_payloads"),
        F.count_distinct("OrderStatus").alias("statuses"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
        F.count("OrderID").alias("_keyed"),
    )
    span = F.floor((F.unix_micros("last_arrival") - F.unix_micros("first_arrival")) / F.lit(_MICROS)).cast("bigint")
    return per.where((F.col("_keyed") > 0) & (F.col("records") > 1)).drop("_keyed").withColumn("span_seconds", span)


def duplicate_record_report(spark: SparkSession, root: str) -> DataFrame:
    """Orders received more than once, with copies, distinct payloads and arrival span."""
    return duplicates(tables.order_records(spark, root))


def hot_keys(records: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` partition keys with the most records, their shard, share and payload variety."""
    total = records.select(F.count(F.lit(1))).scalar()
    per = records.groupBy("partition_key").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("shard").alias("shard"),
        F.count_distinct("data").alias("distinct_payloads"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
    )
    order = [F.col("records").desc(), F.col("partition_key").asc()]
    top = per.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "partition_key", "shard", "records", (F.col("records") / total).alias("share"),
        "distinct_payloads", "first_arrival", "last_arrival",
    )


def hot_partition_keys(spark: SparkSession, root: str) -> DataFrame:
    """Top 20 partition keys by record count, exposing retry storms and shard skew."""
    return hot_keys(tables.order_records(spark, root))


def shard_audit(records: DataFrame) -> DataFrame:
    """Per shard: counts, sequence range, repeated sequences, arrival regressions, key spread, bytes.

    The predecessor of a record is found by global position in (shard, sequence) order, so a hot
    shard is spread over range partitions instead of one window task.
    """
    slim = records.select("shard", "sequence", "arrival_ts")
    # one row per distinct (shard, sequence); copies share arrival order by promise
    per_seq = slim.groupBy("shard", "sequence").agg(F.count(F.lit(1)).alias("_copies"), F.min("arrival_ts").alias("_first"), F.max("arrival_ts").alias("_last"))
    positioned = global_row_number(per_seq, [F.col("shard").asc(), F.col("sequence").asc()], "_pos")
    prev = positioned.select(
        F.col("shard").alias("_pshard"), (F.col("_pos") + 1).alias("_pos"), F.col("_last").alias("_prev_last")
    )
    linked = positioned.join(prev, "_pos", "left").withColumn(
        "_regress",
        F.when(
            F.col("_pshard") == F.col("shard"),
            F.when(F.col("_first") < F.col("_prev_last"), F.col("_copies")).otherwise(F.lit(0)),
        ).otherwise(F.lit(0)),
    )
    seq_stats = linked.groupBy("shard").agg(
        F.sum("_copies").alias("records"),
        F.min("sequence").alias("min_sequence"),
        F.max("sequence").alias("max_sequence"),
        F.count_if(F.col("_copies") > 1).alias("repeated_sequences"),
        F.sum("_regress").alias("arrival_regressions"),
    )
    key_shards = records.groupBy("partition_key", "shard").agg(F.sum(F.length("data")).alias("_bytes"))
    spread = key_shards.withColumn("_nshards", F.count(F.lit(1)).over(Window.partitionBy("partition_key")))
    key_stats = spread.groupBy("shard").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("_nshards") > 1).alias("foreign_keys"),
        F.sum("_bytes").alias("bytes"),
    )
    return seq_stats.join(key_stats, "shard", "left").select(
        "shard", F.col("records").cast("bigint").alias("records"), "min_sequence", "max_sequence",
        "repeated_sequences", F.col("arrival_regressions").cast("bigint").alias("arrival_regressions"),
        "keys", "foreign_keys", F.col("bytes").cast("bigint").alias("bytes"),
    )


def shard_sequence_audit(spark: SparkSession, root: str) -> DataFrame:
    """Check per shard: repeated sequences, arrival-time regressions and key-to-shard consistency."""
    return shard_audit(tables.order_records(spark, root))


def _lags(records: DataFrame) -> DataFrame:
    decoded = decode_orders(records, keep=("shard", "arrival_ts"))
    lag = (F.unix_micros("arrival_ts") - F.unix_micros("OrderDate")) / F.lit(float(_MICROS))
    return decoded.select("shard", "arrival_ts", "OrderDate", lag.alias("lag"))


def lateness_by_day(records: DataFrame) -> DataFrame:
    """Per UTC arrival day: records, undated, beyond 10 minutes / 1 day, clock-ahead, worst lag."""
    lags = _lags(records)
    return lags.groupBy(utc_day("arrival_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("OrderDate").isNull()).alias("undated"),
        F.count_if(F.col("lag") > 600).alias("late_10m"),
        F.count_if(F.col("lag") > 86400).alias("late_1d"),
        F.count_if(F.col("lag") < 0).alias("ahead"),
        F.max(
            F.when(
                F.col("OrderDate").isNotNull(),
                ((F.unix_micros("arrival_ts") - F.unix_micros("OrderDate")) / F.lit(_MICROS)).cast("bigint"),
            )
        ).alias("max_lag_seconds"),
    )


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily view of how late records reach the stream."""
    return lateness_by_day(tables.order_records(spark, root))


def lag_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per shard: dated records, approximate lag quantiles and the exact count beyond 10 minutes."""
    lags = _lags(records)
    # lag is null for undated records; the aggregates skip nulls, so no filter (and no second parse)
    return lags.groupBy("shard").agg(
        F.count("lag").alias("records"),
        F.percentile_approx("lag", 0.5, accuracy).alias("p50"),
        F.percentile_approx("lag", 0.9, accuracy).alias("p90"),
        F.percentile_approx("lag", 0.99, accuracy).alias("p99"),
        F.percentile_approx("lag", 0.999, accuracy).alias("p999"),
        F.count_if(F.col("lag") > 600).alias("over_10_minutes"),
    )


def arrival_lag_quantiles_by_shard(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distribution of order-to-arrival lag per shard."""
    return lag_quantiles(tables.order_records(spark, root))


def pick_records(records: DataFrame, shards: list[int] | None = None, after: dict[int, int] | None = None) -> DataFrame:
    """Records of the chosen shards beyond each shard's cursor; both filters reach the scan."""
    picked = records
    if shards is not None:
        picked = picked.where(F.col("shard").isin(list(shards)))
    if after:
        cond = None
        for shard, seq in after.items():
            c = (F.col("shard") == shard) & (F.col("sequence") <= seq)
            cond = c if cond is None else (cond | c)
        picked = picked.where(~cond)
    return picked


def first_of_shards(records: DataFrame, limit: int) -> DataFrame:
    """The first ``limit`` records of each shard. Each task keeps its own first ones, so few payloads are moved."""
    place = F.row_number().over(Window.partitionBy("shard").orderBy("sequence"))
    return records.withColumn("_place", place).where(F.col("_place") <= limit).drop("_place")


def replay(records: DataFrame, shards: list[int] | None = None, after: dict[int, int] | None = None,
           limit: int | None = None, page_size: int = 10) -> DataFrame:
    """Retained records of the chosen shards in sequence order from a cursor, paged.

    Shard and cursor filters are pushed to the scan; rank is the 0-based position within the
    shard after the cursor, found by global positions so a hot shard is not one task.
    """
    picked = pick_records(records, shards, after)
    if limit is not None:
        picked = first_of_shards(picked, limit)
    positioned = global_row_number(picked, [F.col("shard").asc(), F.col("sequence").asc()], "_pos")
    starts = positioned.groupBy("shard").agg(F.min("_pos").alias("_start"))
    ranked = positioned.join(F.broadcast(starts), "shard").withColumn("rank", F.col("_pos") - F.col("_start"))
    return ranked.select(
        "shard", "sequence", "rank", F.floor(F.col("rank") / page_size).cast("bigint").alias("page"),
        "partition_key", "arrival_ts", payload_text("data").alias("payload"),
    )


def replay_shard_pages(spark: SparkSession, root: str, shards: list[int] | None = None,
                       after: dict[int, int] | None = None, limit: int | None = None) -> DataFrame:
    """Debug reader: records of chosen shards in sequence order from a cursor, in pages of ten."""
    return replay(tables.order_records(spark, root), shards, after, limit)


# DuckDB statement of hot_partition_keys over the order_records table, used to check the job.
HOT_PARTITION_KEYS_SQL = """
WITH per AS (
    SELECT partition_key, min(shard) AS shard, count(*) AS records,
           count(DISTINCT data) AS distinct_payloads,
           min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
    FROM order_records GROUP BY partition_key
)
SELECT CAST(row_number() OVER (ORDER BY records DESC, partition_key) AS INTEGER) AS rank,
       partition_key, shard, records,
       records / (SELECT count(*) FROM order_records)::DOUBLE AS share,
       distinct_payloads, first_arrival, last_arrival
FROM per
ORDER BY records DESC, partition_key
LIMIT 20
"""

# DuckDB statement of shard_sequence_audit over the order_records table.
SHARD_SEQUENCE_AUDIT_SQL = """
WITH seqs AS (
    SELECT shard, sequence, count(*) AS copies, min(arrival_ts) AS first_a, max(arrival_ts) AS last_a
    FROM order_records GROUP BY shard, sequence
), linked AS (
    SELECT *, lag(last_a) OVER (PARTITION BY shard ORDER BY sequence) AS prev_last FROM seqs
), seq_stats AS (
    SELECT shard, sum(copies) AS records, min(sequence) AS min_sequence, max(sequence) AS max_sequence,
           count(*) FILTER (WHERE copies > 1) AS repeated_sequences,
           coalesce(sum(CASE WHEN first_a < prev_last THEN copies ELSE 0 END), 0) AS arrival_regressions
    FROM linked GROUP BY shard
), key_shards AS (
    SELECT partition_key, shard, sum(octet_length(data)) AS bytes FROM order_records GROUP BY partition_key, shard
), spread AS (
    SELECT *, count(*) OVER (PARTITION BY partition_key) AS nshards FROM key_shards
), key_stats AS (
    SELECT shard, count(*) AS keys, count(*) FILTER (WHERE nshards > 1) AS foreign_keys, sum(bytes) AS bytes
    FROM spread GROUP BY shard
)
SELECT s.shard, CAST(s.records AS BIGINT) AS records, s.min_sequence, s.max_sequence, s.repeated_sequences,
       CAST(s.arrival_regressions AS BIGINT) AS arrival_regressions, k.keys, k.foreign_keys,
       CAST(k.bytes AS BIGINT) AS bytes
FROM seq_stats s LEFT JOIN key_stats k USING (shard)
"""


def shard_minute_load(records: DataFrame) -> DataFrame:
    """Records and payload bytes per shard and UTC arrival minute, with the minute's hottest key share."""
    minute = F.date_trunc("minute", "arrival_ts")
    per_key = records.groupBy("shard", minute.alias("minute"), "partition_key").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.length("data")).alias("_bytes")
    )
    return per_key.groupBy("shard", "minute").agg(
        F.sum("_n").cast("bigint").alias("records"),
        F.sum("_bytes").cast("bigint").alias("bytes"),
        F.count(F.lit(1)).alias("keys"),
        (F.max("_n") / F.sum("_n")).alias("top_key_share"),
    )


def shard_minute_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Per shard and arrival minute: records, bytes, distinct keys and the hottest key's share."""
    return shard_minute_load(tables.order_records(spark, root))


def payload_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Field names and JSON types that producers really send, and whether the order schema declares the name.

    A producer that renames a field or changes its type shows up here with the time it began, while the
    decoder would only give nulls. Names come from the payloads, so new fields appear by themselves.
    """
    seen = payload_fields(tables.order_records(spark, root)).groupBy("field", "json_type").agg(
        F.count(F.lit(1)).alias("records"), F.min("arrival_ts").alias("first_arrival"), F.max("arrival_ts").alias("last_arrival"))
    return seen.select("field", "json_type", F.col("field").isin(FACT_COLUMNS).alias("declared"), "records", "first_arrival", "last_arrival")


def order_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every state an order was in, with the time span in which it was the latest known and its records.

    The fact table keeps an order's first record only; here, later changes of status or tip can be followed.
    """
    return order_versions(decode_orders(tables.order_records(spark, root), keep=ARRIVAL_ORDER))
