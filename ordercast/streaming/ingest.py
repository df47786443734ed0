"""The streaming ingest: decode the record stream, drop late and repeated orders, append facts.

Semantics (per arrival slice, the unit a five-second processing-time trigger would cut):

* Records are cut into slices ``floor((arrival_ts - first arrival) / slice_seconds)``; non-empty
  slices are numbered 0, 1, 2, ... in arrival order. That number is the fact row's ``batch_id``.
* ``W(b)`` = greatest OrderDate over slices ``0 .. b-2``, truncated to milliseconds, minus the
  allowed lateness. A record of slice ``b`` whose OrderDate is ``<= W(b)`` is late and dropped;
  a null OrderDate is never late. Late and repeated records still raise ``W``.
* Of the rest, each OrderID (null is one value) is emitted once, from its earliest slice
  (default), or again once its previous emitted copy has expired (``bounded=True``, the
  ``dropDuplicatesWithinWatermark`` rule).

The job is a Structured Streaming query whose micro-batches may hold any number of slices: each
micro-batch is handled by ``foreachBatch`` with DataFrame operations only. Everything carried
between micro-batches (the first arrival, the last slices' maxima, the seen keys) is written under
the query's checkpoint folder, one sub-folder per micro-batch id, so a restart or a replayed
micro-batch recomputes and overwrites exactly its own outputs. Sinks are partitioned by
micro-batch id and written with dynamic partition overwrite: delivering a batch again replaces
its rows instead of doubling them. Each fact row also records ``batch_id``, its slice number.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.payload import decode_for_quarantine
from ..operators.first_arrival import first_per_key
from ..operators.ordered import global_row_number
from ..spec import FACT_COLUMNS

_MICROS = 1_000_000
_MB = "mb"  # micro-batch id partition column
_ORDINAL_BLOCK = 4096  # slices per block of the running watermark maximum


@dataclass(frozen=True)
class IngestOptions:
    slice_seconds: int = 5
    lateness_seconds: int = 600
    bounded: bool = False
    compact_every: int = 20  # micro-batches between compactions of the seen-key state
    broadcast_keys: int = 2_000_000  # most candidate keys of one micro-batch sent to every task
    single_task_slices: int = 1_000_000  # up to this many slices per micro-batch, number them in one task


@dataclass(frozen=True)
class IngestPaths:
    """Where the fact table, its side outputs and the query's checkpoint live."""

    fact: str
    checkpoint: str
    late: str | None = None
    metrics: str | None = None
    quarantine: str | None = None

    @property
    def state(self) -> str:
        return f"{self.checkpoint.rstrip('/')}/ordercast-state"

    @classmethod
    def under(cls, folder: str, checkpoint: str | None = None) -> "IngestPaths":
        folder = folder.rstrip("/")
        return cls(
            fact=f"{folder}/fact",
            checkpoint=checkpoint or f"{folder}/checkpoint",
            late=f"{folder}/late",
            metrics=f"{folder}/metrics",
            quarantine=f"{folder}/quarantine",
        )


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def partition_ids(spark: SparkSession, path: str, name: str) -> list[int]:
    """Integer values of the ``name=<int>`` sub-folders of ``path`` (a folder listing, no data read)."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    ids = []
    for status in fs.listStatus(p):
        child = status.getPath().getName()
        if status.isDirectory() and child.startswith(f"{name}="):
            ids.append(int(child.split("=", 1)[1]))
    return ids


def _read_before(spark: SparkSession, path: str, mb: int) -> DataFrame | None:
    """Rows of the micro-batch-partitioned table at ``path`` written by micro-batches before ``mb``."""
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).where(F.col(_MB) < mb)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def deliver(rows: DataFrame, fact_path: str) -> None:
    """Write rows (with their ``mb`` column) to the fact folder, replacing what those micro-batch
    ids delivered before. A retried or replayed delivery therefore never doubles rows."""
    overwrite_partitions(rows, fact_path, [_MB])


def deliver_batch(rows: DataFrame, fact_path: str, batch_id: int) -> None:
    """Write the fact rows of one batch id, replacing what that batch delivered before.

    Rows of other batches stay as they are, also those of the same micro-batch. A batch may reach over
    the end of a micro-batch, so every micro-batch folder that holds rows of it is written anew. The new
    folders are first written whole beside the table. After a crash at any point, either the old rows are
    still there, or ``finish_deliveries`` completes the new ones; the next delivery begins with that.
    """
    spark = rows.sparkSession
    finish_deliveries(spark, fact_path)
    held = spark.read.parquet(fact_path)
    own = F.col("batch_id").eqNullSafe(F.lit(batch_id))
    # a handful of values: the micro-batches that one batch reaches into
    homes = sorted(r[0] for r in held.where(own).select(_MB).distinct().collect())
    homes = homes or [held.agg(F.max(_MB)).first()[0] or 0]
    deliveries = _deliveries(fact_path)
    new = f"{deliveries}/delivery={max(partition_ids(spark, deliveries, 'delivery'), default=0) + 1}"
    for home in homes:
        part = held.where((F.col(_MB) == home) & ~own).drop(_MB)
        if home == homes[0]:
            part = part.unionByName(rows.select(part.columns))
        part.write.parquet(f"{new}/{_MB}={home}")
    _mark(spark, f"{new}/_whole")
    finish_deliveries(spark, fact_path)


def finish_deliveries(spark: SparkSession, fact_path: str) -> None:
    """Move deliveries into the fact table that were written whole but not yet moved."""
    deliveries = _deliveries(fact_path)
    for number in sorted(partition_ids(spark, deliveries, "delivery")):
        new = f"{deliveries}/delivery={number}"
        if path_exists(spark, f"{new}/_whole/_SUCCESS") and not path_exists(spark, f"{new}/_moved/_SUCCESS"):
            for home in partition_ids(spark, new, _MB):
                spark.read.parquet(f"{new}/{_MB}={home}").write.mode("overwrite").parquet(f"{fact_path}/{_MB}={home}")
            _mark(spark, f"{new}/_moved")


def _deliveries(fact_path: str) -> str:
    return f"{fact_path}/_deliveries"  # Spark's readers pass over names with an underscore


def _mark(spark: SparkSession, path: str) -> None:
    spark.range(1).write.mode("overwrite").parquet(path)


def decode_stream_records(records: DataFrame) -> DataFrame:
    """Envelopes with decoded fact fields, quarantine reason and event time in microseconds."""
    flagged = decode_for_quarantine(records)
    # the text is only needed for quarantined records; keeping it for all would bloat the cache
    return flagged.withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload"))).withColumn(
        "_ev", F.unix_micros("OrderDate")
    ).withColumn("_arr", F.unix_micros("arrival_ts"))


class _Carry:
    """What one micro-batch hands to the next about slices and the watermark (a handful of values)."""

    def __init__(self, origin: int, last_slice: int, last_ordinal: int, tail: list[tuple[int, int, int | None]],
                 prefix_max: int | None):
        self.origin = origin
        self.last_slice = last_slice
        self.last_ordinal = last_ordinal
        self.tail = tail  # (slice, ordinal, max event micros) for the last two slices
        self.prefix_max = prefix_max  # max event micros over ordinals <= last_ordinal - 2

    def to_row(self, mb: int) -> tuple:
        return (mb, self.origin, self.last_slice, self.last_ordinal,
                [list(t) for t in self.tail], self.prefix_max)

    @staticmethod
    def schema() -> str:
        return "mb bigint, origin bigint, last_slice bigint, last_ordinal bigint, tail array<array<bigint>>, prefix_max bigint"


class OrderIngest:
    """The foreachBatch body of the ingest query, with its state folders."""

    def __init__(self, spark: SparkSession, paths: IngestPaths, options: IngestOptions = IngestOptions()):
        self.spark = spark
        self.paths = paths
        self.options = options
        self._cached: list[DataFrame] = []

    # ------------------------------------------------------------------ cached intermediates

    def _keep(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` for the rest of this micro-batch (released when the batch ends)."""
        cached = df.cache()
        self._cached.append(cached)
        return cached

    def _release(self) -> None:
        for df in self._cached:
            df.unpersist()
        self._cached = []

    # ------------------------------------------------------------------ state

    def _carry_path(self) -> str:
        return f"{self.paths.state}/carry"

    def _seen_path(self) -> str:
        return f"{self.paths.state}/seen"

    def _seen_base_path(self) -> str:
        return f"{self.paths.state}/seen-base"

    def _load_carry(self, mb: int) -> _Carry | None:
        earlier = [i for i in partition_ids(self.spark, self._carry_path(), _MB) if i < mb]
        if not earlier:
            return None
        r = self.spark.read.parquet(f"{self._carry_path()}/{_MB}={max(earlier)}").first()
        return _Carry(r.origin, r.last_slice, r.last_ordinal, [tuple(t) for t in r.tail], r.prefix_max)

    def _save_carry(self, carry: _Carry, mb: int) -> None:
        df = self.spark.createDataFrame([carry.to_row(mb)], _Carry.schema())
        overwrite_partitions(df, self._carry_path(), [_MB])

    # ------------------------------------------------------------------ slices and watermark

    def _slice_table(self, decoded: DataFrame, carry: _Carry | None, origin: int,
                     slice_bound: int) -> tuple[DataFrame, _Carry]:
        """Per slice of this micro-batch: ordinal and watermark; plus the carry for the next one.

        The table has one row per non-empty slice of the micro-batch (its size is bounded by the
        micro-batch's arrival span divided by the slice length, not by the number of records) and
        every step over it is distributed: no window runs over all slices in one task.
        """
        last_slice = carry.last_slice if carry else -1
        last_ordinal = carry.last_ordinal if carry else -1
        stats = decoded.groupBy("_slice").agg(F.max("_ev").alias("mx"))
        small = slice_bound <= self.options.single_task_slices
        new_slices = stats.where(F.col("_slice") > last_slice)
        if small:
            # at most ``single_task_slices`` rows (checked from the arrival span): one window suffices
            fresh = new_slices.withColumn("_rn", F.row_number().over(Window.orderBy("_slice")))
        else:
            # longer backlogs are numbered by a distributed sort instead of a global window
            fresh = global_row_number(new_slices, [F.col("_slice").asc()], "_rn")
        rows = fresh.select("_slice", (F.lit(last_ordinal) + F.col("_rn")).cast("bigint").alias("ordinal"), "mx")
        history = []
        if carry:
            for s, o, mx in carry.tail:
                history.append((s, o, mx))
            if carry.prefix_max is not None:
                history.append((None, carry.last_ordinal - 2, carry.prefix_max))
        if history:
            hist = self.spark.createDataFrame(history, "_slice bigint, ordinal bigint, mx bigint")
            # a slice continued from the previous micro-batch keeps its ordinal; maxima merge
            cont = stats.where(F.col("_slice") == last_slice).select(
                "_slice", F.lit(last_ordinal).cast("bigint").alias("ordinal"), "mx"
            )
            rows = rows.unionByName(hist).unionByName(cont)
        merged = rows.groupBy("ordinal").agg(F.max("_slice").alias("_slice"), F.max("mx").alias("mx"))
        # inclusive running maximum P(o) in blocks of ordinals: within each block by a window, across
        # blocks by one row per block; W(b) then comes from P(b - 2) through an equi-join
        blk = F.floor(F.col("ordinal") / F.lit(_ORDINAL_BLOCK if not small else 1 << 40))
        within = merged.withColumn("_blk", blk).withColumn(
            "_pin", F.max("mx").over(Window.partitionBy("_blk").orderBy("ordinal").rowsBetween(Window.unboundedPreceding, 0))
        )
        blocks = merged.groupBy(blk.alias("_blk")).agg(F.max("mx").alias("_bmx")).withColumn(
            "_before", F.max("_bmx").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1))
        )
        running = within.join(blocks.select("_blk", "_before"), "_blk").select(
            (F.col("ordinal") + 2).alias("ordinal"), F.greatest(F.col("_pin"), F.col("_before")).alias("_src")
        )
        lateness = self.options.lateness_seconds * _MICROS
        table = merged.join(running, "ordinal", "left").withColumn(
            "_wm", F.when(F.col("_src").isNotNull(), F.floor(F.col("_src") / 1000) * 1000 - F.lit(lateness))
        ).drop("_src")
        table = self._keep(table)
        this = table.where(F.col("_slice") >= F.lit(last_slice)).where(F.col("_slice").isNotNull()).select(
            "_slice", F.col("ordinal").alias("batch"), "_wm"
        )
        # the next carry: last two slices and the maximum over everything before them
        top = table.where(F.col("_slice").isNotNull()).orderBy(F.col("ordinal").desc()).limit(2).collect()
        new_last = top[0]
        tail = sorted([(r["_slice"], r["ordinal"], r["mx"]) for r in top], key=lambda t: t[1])
        prefix = table.where(F.col("ordinal") <= new_last["ordinal"] - 2).agg(F.max("mx")).collect()[0][0]
        nxt = _Carry(origin, new_last["_slice"], new_last["ordinal"], tail, prefix)
        return this, nxt

    def _seen_before(self, mb: int) -> DataFrame | None:
        """Seen keys (k, d) written before micro-batch ``mb``: the latest compacted base plus the
        per-micro-batch partitions written after it (pruned by folder, so older ones are not read)."""
        bases = [i for i in partition_ids(self.spark, self._seen_base_path(), "upto") if i < mb]
        base_upto = max(bases) if bases else -1
        parts = []
        if bases:
            parts.append(self.spark.read.parquet(f"{self._seen_base_path()}/upto={base_upto}").select("k", "d"))
        recent = _read_before(self.spark, self._seen_path(), mb)
        if recent is not None:
            parts.append(recent.where(F.col(_MB) > base_upto).select("k", "d"))
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def _compact_seen(self, mb: int, nxt: "_Carry") -> None:
        """Fold the seen keys up to ``mb`` into one base folder: one row per key with its latest
        emitted event time; with bounded state, keys already expired for every later slice are dropped."""
        seen = self._seen_before(mb + 1)
        if seen is None:
            return
        folded = seen.groupBy("k").agg(F.max("d").alias("d"))
        if self.options.bounded:
            known = [m for _, o, m in nxt.tail if o <= nxt.last_ordinal - 1 and m is not None]
            if nxt.prefix_max is not None:
                known.append(nxt.prefix_max)
            if known:
                w_next = max(known) // 1000 * 1000 - self.options.lateness_seconds * _MICROS
                folded = folded.where(F.col("d") + F.lit(self.options.lateness_seconds * _MICROS) > F.lit(w_next))
        folded.write.mode("overwrite").parquet(f"{self._seen_base_path()}/upto={mb}")

    # ------------------------------------------------------------------ dedup policies

    def _emit_first(self, candidates: DataFrame, mb: int) -> DataFrame:
        order = ("batch", "arrival_ts", "shard", "sequence")
        first = first_per_key(candidates, "OrderID", order, FACT_COLUMNS + ["batch"])
        seen = self._seen_before(mb)
        if seen is None:
            return first
        first = self._keep(first)
        keys = seen.select(F.col("k"))
        if first.count() <= self.options.broadcast_keys:
            # the micro-batch's keys are few: broadcast them into the scan of the seen keys, so the
            # (large) state is filtered where it lies instead of being shuffled
            fresh = F.broadcast(first.select(F.col("OrderID").alias("_key")))
            hits = keys.join(fresh, keys["k"].eqNullSafe(fresh["_key"]), "left_semi")
            return first.join(hits, first["OrderID"].eqNullSafe(hits["k"]), "left_anti")
        return first.join(keys, first["OrderID"].eqNullSafe(keys["k"]), "left_anti")

    def _emit_bounded(self, candidates: DataFrame, mb: int) -> DataFrame:
        """Emit a key unless an earlier emitted copy's OrderDate + lateness exceeds W of this slice."""
        lateness = self.options.lateness_seconds * _MICROS
        rows = candidates.where(F.col("OrderID").isNotNull() & F.col("_ev").isNotNull())
        # one candidate per (key, slice) suffices: at most one copy per key and slice is emitted
        order = ("arrival_ts", "shard", "sequence")
        per_slice = rows.groupBy("OrderID", "batch").agg(
            F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in FACT_COLUMNS if c != "OrderID"],
                           F.col("_ev"), F.col("_wm"))).alias("_r")
        ).select("OrderID", "batch", "_r.*").drop(*order)
        per_slice = self._keep(per_slice)
        seen = self._seen_before(mb)
        if seen is not None:
            state = seen.groupBy(F.col("k").alias("OrderID")).agg(F.max("d").alias("_state"))
            pending = per_slice.join(state, "OrderID", "left")
        else:
            pending = per_slice.withColumn("_state", F.lit(None).cast("bigint"))
        emitted_parts = []
        while True:
            eligible = pending.where(
                F.col("_state").isNull() | ((F.col("_state") + F.lit(lateness)) <= F.col("_wm"))
            )
            chosen = eligible.groupBy("OrderID").agg(F.min(F.struct("batch", "_ev")).alias("_c"))
            chosen = self._keep(chosen.select("OrderID", F.col("_c.batch").alias("_cb"), F.col("_c._ev").alias("_cev")))
            if chosen.limit(1).count() == 0:
                break
            picked = pending.join(chosen, "OrderID").where(F.col("batch") == F.col("_cb"))
            emitted_parts.append(picked.drop("_cb", "_cev", "_state"))
            pending = (
                pending.join(chosen, "OrderID", "left")
                .where(F.col("_cb").isNull() | (F.col("batch") > F.col("_cb")))
                .withColumn("_state", F.greatest(F.col("_state"), F.col("_cev")))
                .drop("_cb", "_cev")
            )
            pending = self._keep(pending)
        if not emitted_parts:
            return per_slice.limit(0).select(*FACT_COLUMNS, "batch", "_ev")
        out = emitted_parts[0]
        for p in emitted_parts[1:]:
            out = out.unionByName(p)
        return out.select(*FACT_COLUMNS, "batch", "_ev")

    # ------------------------------------------------------------------ the micro-batch

    def process(self, batch: DataFrame, mb: int) -> None:
        """foreachBatch body: judge, deduplicate and write one micro-batch (see the module notes)."""
        try:
            self._process(batch, mb)
        finally:
            self._release()

    def _process(self, batch: DataFrame, mb: int) -> None:
        spark = self.spark
        carry = self._load_carry(mb)
        # the batch's arrival span (one envelope column) fixes slice 0 on the first batch and bounds
        # the number of slices this batch can hold
        first, last = batch.agg(F.min(F.unix_micros("arrival_ts")), F.max(F.unix_micros("arrival_ts"))).first()
        if first is None:
            return
        origin = int(first) if carry is None else carry.origin
        s_micros = self.options.slice_seconds * _MICROS
        last_slice = carry.last_slice if carry else -1
        sliced = self._keep(decode_stream_records(batch).withColumn(
            "_slice", F.greatest(F.floor((F.col("_arr") - F.lit(origin)) / F.lit(s_micros)), F.lit(last_slice))
        ))
        slice_bound = (int(last) - origin) // s_micros - last_slice + 1
        slices, nxt = self._slice_table(sliced, carry, origin, slice_bound)
        # few slices (see ``_slice_table``) are sent to the records, which then stay where they are cached
        few = slice_bound <= self.options.single_task_slices
        judged = sliced.join(F.broadcast(slices) if few else slices, "_slice").withColumn(
            "_late", F.col("_ev").isNotNull() & F.col("_wm").isNotNull() & (F.col("_ev") <= F.col("_wm"))
        )
        if not few:
            judged = self._keep(judged)
        candidates = judged.where(~F.col("_late"))
        emitted = self._emit_bounded(candidates, mb) if self.options.bounded else self._emit_first(candidates, mb)

        fact = emitted.select(F.col("batch").alias("batch_id"), *FACT_COLUMNS).withColumn(_MB, F.lit(mb).cast("bigint"))
        deliver(fact, self.paths.fact)
        written = spark.read.parquet(self.paths.fact).where(F.col(_MB) == mb)
        outputs = [(
            written.select(F.col("OrderID").alias("k"), F.unix_micros("OrderDate").alias("d")),
            self._seen_path(),
        )]
        if self.paths.late:
            late = judged.where(F.col("_late")).select(
                "shard", "sequence", "batch", "OrderID", "OrderDate",
                F.timestamp_micros("_wm").alias("watermark"),
                ((F.col("_arr") - F.col("_ev")) / F.lit(float(_MICROS))).cast("bigint").alias("lag_seconds"),
            )
            outputs.append((late, self.paths.late))
        if self.paths.quarantine:
            bad = judged.where(F.col("reason").isNotNull()).select(
                "shard", "sequence", "partition_key", "arrival_ts", "payload", "reason"
            )
            outputs.append((bad, self.paths.quarantine))
        if self.paths.metrics:
            appended = written.groupBy(F.col("batch_id").alias("batch")).agg(F.count(F.lit(1)).alias("appended"))
            per = judged.groupBy("batch").agg(
                F.count(F.lit(1)).alias("records"),
                F.count_if("_late").alias("late"),
                F.first("_wm").alias("_wm"),
                F.min("arrival_ts").alias("first_arrival"),
                F.max("arrival_ts").alias("last_arrival"),
            )
            metrics = per.join(appended, "batch", "left").select(
                "batch", "records", "late", F.coalesce("appended", F.lit(0)).alias("appended"),
                F.timestamp_micros("_wm").alias("watermark"), "first_arrival", "last_arrival",
            )
            outputs.append((metrics, self.paths.metrics))
        # the seen keys and side outputs are independent: submit their jobs together
        with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
            done = [
                pool.submit(overwrite_partitions, df.withColumn(_MB, F.lit(mb).cast("bigint")), path, [_MB])
                for df, path in outputs
            ]
            for job in done:
                job.result()
        if self.options.compact_every and (mb + 1) % self.options.compact_every == 0:
            self._compact_seen(mb, nxt)
        # the carry is written last: a micro-batch without it is replayed from its start
        self._save_carry(nxt, mb)

    # ------------------------------------------------------------------ running

    def start(self, stream: DataFrame, trigger: dict | None = None):
        """Start the query; ``trigger`` as for ``DataStreamWriter.trigger`` (default: 5-second cadence)."""
        trigger = trigger or {"processingTime": f"{self.options.slice_seconds} seconds"}
        return (
            stream.writeStream.foreachBatch(self.process)
            .outputMode("append")
            .option("checkpointLocation", self.paths.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def run_available(self, stream: DataFrame) -> None:
        """Process everything available now, then stop."""
        query = self.start(stream, {"availableNow": True})
        query.awaitTermination()
        if query.exception():
            raise query.exception()


def read_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The fact table written by the ingest: the ten fact columns plus batch_id."""
    return spark.read.parquet(fact_path).select("batch_id", *FACT_COLUMNS)


def read_side(spark: SparkSession, path: str) -> DataFrame:
    """A side output (late records, metrics, quarantine) without its micro-batch column."""
    return spark.read.parquet(path).drop(_MB)


def batch_metrics(spark: SparkSession, metrics_path: str) -> DataFrame:
    """Per slice number: records, late, repeats, appended, watermark, first and last arrival.

    A slice split over two micro-batches has one metrics row per part; they are combined here.
    """
    m = read_side(spark, metrics_path)
    per = m.groupBy("batch").agg(
        F.sum("records").alias("records"),
        F.sum("late").alias("late"),
        F.sum("appended").alias("appended"),
        F.max("watermark").alias("watermark"),
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
    )
    return per.select(
        F.col("batch").cast("bigint").alias("batch"),
        F.col("records").cast("bigint").alias("records"),
        F.col("late").cast("bigint").alias("late"),
        (F.col("records") - F.col("late") - F.col("appended")).cast("bigint").alias("repeats"),
        F.col("appended").cast("bigint").alias("appended"),
        "watermark", "first_arrival", "last_arrival",
    )
