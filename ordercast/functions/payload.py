"""Decoding stream payloads into typed order fields, entirely with JVM-side expressions.

A payload is UTF-8 JSON. Most payloads hold all order fields in their usual form, which one parse shows.
The others are parsed twice: into the fixed order schema (the typed values; a field that does not fit
becomes null while the others survive), and into a map of its top-level fields, which keeps every name
and the kind of every value. The parser stops at the end of the first value and ignores what follows, so
one parse reads the text inside an array and the other inside an object: text that follows the payload
breaks at least one of them.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..spec import FACT_COLUMNS, FACT_ORDERS
from ..tables import spread


def payload_text(data: Column | str = "data") -> Column:
    """Payload bytes as text; invalid UTF-8 sequences become U+FFFD."""
    col = F.col(data) if isinstance(data, str) else data
    return F.make_valid_utf8(col.cast("string"))


_STRICT = {"allowSingleQuotes": "false", "timeZone": "UTC"}
_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?"
_OFFSET = r"(Z|[+-]\d{2}(:?\d{2})?)$"


def _typed_schema() -> str:
    # the kind of value matters where text and numbers are read differently
    types = {c.name: c.spark_type.simpleString() for c in FACT_ORDERS.columns} | {"OrderDate": "variant", "OrderStatus": "variant"}
    return ", ".join(f"`{name}` {kind}" for name, kind in types.items())


def utc_time(text: Column) -> Column:
    """ISO date-time text as a timestamp; without an offset it is UTC. Any other text gives null."""
    known = F.when(F.rlike(text, F.lit(_DATE_TIME + _OFFSET)), text).when(F.rlike(text, F.lit(_DATE_TIME + "$")), F.concat(text, F.lit("Z")))
    return known.try_cast("timestamp")


def value_kind(value: Column) -> Column:
    """JSON type of a parsed value: string, number, boolean, null, object or array."""
    named = F.substring_index(F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1)
    return (
        F.when(F.is_variant_null(value), "null")
        .when(named.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), F.lower(named))
        .when(value.isNotNull(), "number")
    )


def _order_date(value: Column) -> Column:
    """A JSON integer is epoch seconds, a JSON string a date-time."""
    kind, text = value_kind(value), value.cast("string")
    seconds = F.when(F.rlike(text, F.lit(r"^-?\d{1,11}$")), F.timestamp_seconds(text.try_cast("bigint")))
    return F.when(kind == "number", seconds).when(kind == "string", utc_time(text))


def parsed_payload(text: Column, value_type: str = "string") -> Column:
    """The ten order fields (case-sensitive names, bad values null) and ``fields``, a map of all top-level
    fields to values of ``value_type``; null when the text is not exactly one JSON object."""
    orders = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<struct<{_typed_schema()}>>", _STRICT)
    wrapped = F.from_json(F.concat(F.lit('{"payload":'), text, F.lit("}")), f"map<string,map<string,{value_type}>>", _STRICT)

    def decoded(both: Column) -> Column:
        order, fields = F.get(both["orders"], 0), both["wrapped"]["payload"]
        status = F.when(value_kind(order["OrderStatus"]) == "string", order["OrderStatus"].cast("string"))
        values = {name: order[name] for name in FACT_COLUMNS} | {"OrderDate": _order_date(order["OrderDate"]), "OrderStatus": status}
        whole = (F.size(both["orders"]) == 1) & (F.size(both["wrapped"]) == 1) & order.isNotNull() & fields.isNotNull()
        return F.when(whole, F.struct(*[value.alias(name) for name, value in values.items()], fields.alias("fields")))

    # within the function of an array, parsed values are variables, so the text is parsed once for each form
    return F.get(F.transform(F.array(F.struct(orders.alias("orders"), wrapped.alias("wrapped"))), decoded), 0)


def with_order(rows: DataFrame, text: str, name: str) -> DataFrame:
    """``rows`` with what ``parsed_payload`` gives for the column ``text``, as the column ``name``.

    Its ``fields`` are null where all order fields were read in their usual form. Each step is a projection of
    its own, so what later steps refer to several times is computed once.
    """
    types = {c.name: c.spark_type.simpleString() for c in FACT_ORDERS.columns} | {"OrderDate": "string", "OrderStatus": "string"}
    schema = ", ".join(f"`{field}` {kind}" for field, kind in types.items())
    read = rows.select("*", F.from_json(F.concat(F.lit("["), F.col(text), F.lit("]")), f"array<struct<{schema}>>", _STRICT).alias("_read"))
    order = F.get("_read", 0)
    dated = read.select("*", utc_time(order["OrderDate"]).alias("_date"))
    status = order["OrderStatus"]
    # a value that isn't a JSON string never reads as a date-time, and as a word only if it is one of these
    worded = F.rlike(status, F.lit(r"^[A-Za-z]")) & ~F.lower(status).isin("true", "false", "nan", "inf", "infinity")
    values = {field: order[field] for field in FACT_COLUMNS} | {"OrderDate": F.col("_date")}
    # only a bracket in the text could end the array before the text does
    usual = [F.size("_read") == 1, *[value.isNotNull() for value in values.values()], worded, ~F.contains(text, F.lit("]"))]
    quick = F.struct(*[value.alias(field) for field, value in values.items()], F.lit(None).cast("map<string,string>").alias("fields"))
    return dated.select(*rows.columns, F.when(reduce(and_, usual), quick).otherwise(parsed_payload(F.col(text))).alias(name))


def _lost(order: str) -> Column:
    """Whether a field that the payload gives a non-null value became null."""
    return reduce(or_, [F.col(f"{order}.fields").getItem(name).isNotNull() & F.col(f"{order}.{name}").isNull() for name in FACT_COLUMNS])


def decode_orders(records: DataFrame, keep: tuple[str, ...] = ("shard", "sequence", "arrival_ts")) -> DataFrame:
    """One row per record: the ``keep`` columns, the ten fact fields as decoded, and ``corrupt``.

    ``corrupt`` is true when the payload is not a JSON object, or when a field that is present
    with a non-null value could not be converted to its declared type.
    """
    staged = with_order(spread(records).select(*keep, payload_text("data").alias("_text")), "_text", "_o")
    return staged.select(*keep, *[F.col(f"_o.{name}").alias(name) for name in FACT_COLUMNS], (F.col("_o").isNull() | F.coalesce(_lost("_o"), F.lit(False))).alias("corrupt"))


def decode_for_quarantine(records: DataFrame) -> DataFrame:
    """Records with the payload text, decoded fields and the reason why they cannot yield a usable order
    (null if they can)."""
    staged = with_order(
        spread(records).select("shard", "sequence", "partition_key", "arrival_ts", payload_text("data").alias("payload")), "payload", "_o")
    reason = F.when(F.col("_o").isNull(), "not_object").when(_lost("_o"), "bad_field").when(F.col("_o.OrderID").isNull(), "no_key")
    return staged.select("*", *[F.col(f"_o.{n}").alias(n) for n in FACT_COLUMNS], reason.alias("reason")).drop("_o")


def payload_fields(records: DataFrame) -> DataFrame:
    """One row per record and top-level payload field: ``arrival_ts``, the name as sent, and its JSON type.

    A name that a payload repeats gives one row for each type. Payloads that are not objects give none.
    """
    fields = F.map_entries(parsed_payload(payload_text("data"), "variant")["fields"])
    named = F.array_distinct(F.transform(fields, lambda f: F.struct(f["key"].alias("field"), value_kind(f["value"]).alias("json_type"))))
    return spread(records).select("arrival_ts", F.explode(named).alias("_f")).select("arrival_ts", "_f.*")
