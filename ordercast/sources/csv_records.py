"""Records of quoted CSV files whose fields may hold line breaks, read by many tasks.

Spark can split a large CSV file only where lines and records are the same. Here, tasks read lines, and
one number for each split tells whether it begins inside a quoted field: the quotes before it are odd.
With that, each task puts its lines together to records by itself. Only the pieces of records that
reach over the end of a split meet afterwards.

A record keeps all its fields, however many there are, so one with missing or extra fields is neither
filled up nor cut, and its neighbours stay as they are.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_RECORDS = "file string, split bigint, part int, opens boolean, whole boolean, text string, fields array<string>"


def _fields(record: str) -> list[str | None]:
    csv.field_size_limit(2**31 - 1)
    row = next(csv.reader(io.StringIO(record, newline="")), [])
    return [field or None for field in row]


def _assembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of splits, in order, as whole records and the pieces at the splits' ends."""
    place, lines, inside, opens, part = None, [], False, True, 0

    def piece() -> dict:
        return {"file": place[0], "split": place[1], "part": part, "opens": opens, "whole": False, "text": "\n".join(lines), "fields": None}

    for batch in batches:
        out = []
        for file, split, odd, line in zip(*(batch.column(name).to_pylist() for name in ("file", "split", "odd", "value")), strict=True):
            if place != (file, split):
                if lines:
                    out.append(piece())
                # a split that begins inside a field continues a record of an earlier one
                place, lines, inside, opens, part = (file, split), [], odd, not odd, 0
            lines.append(line)
            inside ^= line.count('"') % 2 == 1
            if not inside:
                if opens:
                    out.append({"file": file, "split": split, "part": part, "opens": True, "whole": True, "text": None, "fields": _fields("\n".join(lines))})
                else:
                    out.append(piece())
                lines, opens, part = [], True, part + 1
        yield pa.RecordBatch.from_pylist(out, _schema())
    if lines:
        yield pa.RecordBatch.from_pylist([piece()], _schema())


def _schema() -> pa.Schema:
    return pa.schema([("file", pa.string()), ("split", pa.int64()), ("part", pa.int32()), ("opens", pa.bool_()), ("whole", pa.bool_()),
                      ("text", pa.string()), ("fields", pa.list_(pa.string()))])


def read_csv_records(spark: SparkSession, path: str, columns: int) -> DataFrame:
    """One row per record after each file's header: ``fields``, as text in file order, and ``status``:
    'ok' with ``columns`` fields, or else 'missing_fields' or 'extra_fields'.

    Fields are separated by commas and may stand in double quotes, with inner quotes doubled; a field with
    quotes or line breaks must. Empty fields are null. All other text is kept as it is. Empty lines between
    records are ignored.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file", "split").agg(F.sum(quotes).alias("quotes")).select(
        "file", "split", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("odd"))
    # one short row for each split of the files; a shuffled join would lose the order of lines
    found = lines.join(F.broadcast(splits), ["file", "split"]).select("file", "split", "odd", "value").mapInArrow(_assembled, _RECORDS)

    whole = found.where("whole").select("file", "split", "part", "fields")
    order = Window.partitionBy("file").orderBy("split", "part")
    pieces = found.where("not whole").withColumn("record", F.sum(F.col("opens").cast("int")).over(order))
    joined = pieces.groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("split", "part", "text"))).alias("pieces")).select(
        "file", F.get("pieces", 0)["split"].alias("split"), F.get("pieces", 0)["part"].alias("part"), F.array_join("pieces.text", "\n").alias("text"))
    parsed = F.arrow_udf(lambda texts: pa.array([_fields(text) for text in texts.to_pylist()], pa.list_(pa.string())), "array<string>")
    records = whole.unionByName(joined.select("file", "split", "part", parsed("text").alias("fields")))
    header = (F.col("split") == 0) & (F.col("part") == 0)
    size = F.size("fields")
    return records.where(~header & (size > 0)).select(
        "fields", F.when(size < columns, "missing_fields").when(size > columns, "extra_fields").otherwise("ok").alias("status"))
