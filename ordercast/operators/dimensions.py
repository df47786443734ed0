"""Typing, validating and resolving dimension extracts.

An extract arrives as text fields in header order (from CSV or Parquet). Loading converts each
field to its declared type, sends rows that break a type or a declared length to a quarantine with
a reason, and keeps one copy of exact repeats. Keys are declared, not enforced: differing rows of
one key all load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.normalize import category_key
from ..sources.extracts import MALFORMED
from ..spec import Column as SpecColumn
from ..spec import TableSpec

_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
_DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)$"


def _text(name: str) -> Column:
    return F.col(name).cast("string")


def converted(col: SpecColumn) -> Column:
    """The field converted to its declared type; null for empty input or when it does not fit."""
    raw = _text(col.name)
    if col.kind == "id":
        return F.expr(f"try_cast(trim(cast(`{col.name}` as string)) as bigint)")
    if col.kind == "text":
        return F.when(F.length(raw) > 0, raw)
    if col.kind == "date":
        t = F.trim(raw)
        return F.when(t.rlike(_DATE_TEXT), F.try_to_date(t, "yyyy-MM-dd"))
    if col.kind == "rating":
        t = F.trim(raw)
        return F.when(t.rlike(_DECIMAL_TEXT), F.expr(f"try_cast(trim(`{col.name}`) as decimal(3,1))"))
    raise ValueError(f"no extract conversion for {col.kind}")


def empty_input(col: SpecColumn) -> Column:
    """True when the field is null, or empty (for typed fields, empty after trimming blanks)."""
    raw = _text(col.name)
    if col.kind == "text":
        return raw.isNull() | (F.length(raw) == 0)
    return raw.isNull() | (F.length(F.trim(raw)) == 0)


def violation(col: SpecColumn) -> Column | None:
    """Reason text when the field breaks its declared type or length, else null."""
    if col.kind == "text" and col.length:
        return F.when(F.char_length(_text(col.name)) > col.length, F.lit(f"{col.name} longer than {col.length}"))
    if col.kind in ("date", "rating", "id"):
        return F.when(~empty_input(col) & converted(col).isNull(), F.lit(f"{col.name} not a valid {col.kind}"))
    return None


def validate_extract(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """All extract rows typed per ``spec`` plus ``reason`` (null for conforming rows)."""
    checks = [v for v in (violation(c) for c in spec.columns) if v is not None]
    if MALFORMED in raw.columns:
        checks.insert(0, F.when(F.col(MALFORMED).isNotNull(), F.lit("malformed line")))
    reason = F.concat_ws("; ", *checks) if checks else F.lit("")
    typed = raw.select(
        *[converted(c).alias(c.name) for c in spec.columns],
        *[_text(c.name).alias(f"_raw_{c.name}") for c in spec.columns],
        reason.alias("_reason"),
    )
    return typed.withColumn("reason", F.when(F.length("_reason") > 0, F.col("_reason"))).drop("_reason")


def load_dimension(raw: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """(loaded rows, quarantined rows) for one extract.

    Loaded: distinct conforming rows in the declared types. Quarantine: the raw text of every
    rejected row with the reason.
    """
    checked = validate_extract(raw, spec)
    loaded = checked.where(F.col("reason").isNull()).select(*spec.names).distinct()
    quarantined = checked.where(F.col("reason").isNotNull()).select(
        *[F.col(f"_raw_{c.name}").alias(c.name) for c in spec.columns], "reason"
    )
    return loaded, quarantined


def smallest_category(loaded: DataFrame, key: str, col: str, alias: str) -> DataFrame:
    """Per key, the smallest non-null value of ``col`` after trimming and lower-casing."""
    return loaded.groupBy(key).agg(F.min(category_key(col)).alias(alias))


def restaurant_cuisine(loaded_restaurants: DataFrame) -> DataFrame:
    """RestaurantID -> cuisine (trimmed, lower-cased, smallest of the key's rows)."""
    return smallest_category(loaded_restaurants, "RestaurantID", "CuisineType", "cuisine")


def driver_vehicle(loaded_drivers: DataFrame) -> DataFrame:
    """DriverID -> vehicle_type (trimmed, lower-cased, smallest of the key's rows)."""
    return smallest_category(loaded_drivers, "DriverID", "DriverVehicleType", "vehicle_type")


def customer_registration(loaded_customers: DataFrame) -> DataFrame:
    """CustomerID -> earliest non-null RegistrationDate among the key's rows."""
    return (
        loaded_customers.where(F.col("RegistrationDate").isNotNull())
        .groupBy("CustomerID")
        .agg(F.min("RegistrationDate").alias("RegistrationDate"))
    )


def quality_profile(raw: DataFrame, spec: TableSpec, table_name: str) -> DataFrame:
    """Per column of an extract: rows, nulls, empties, over-long, unparseable and distinct values.

    Computed in one aggregation pass over the extract (plus one distinct count per column, which
    Spark plans as a single expand-and-aggregate).
    """
    aggs = []
    for c in spec.columns:
        raw_col = _text(c.name)
        nonempty = raw_col.isNotNull() & (F.length(F.trim(raw_col)) > 0)
        over = F.char_length(raw_col) > F.lit(c.length) if (c.kind == "text" and c.length) else F.lit(False)
        if c.kind in ("date", "rating"):
            invalid = nonempty & converted(c).isNull()
        elif c.kind == "id":
            invalid = nonempty & converted(c).isNull()
        else:
            invalid = F.lit(False)
        aggs += [
            F.count_if(raw_col.isNull()).alias(f"{c.name}__nulls"),
            F.count_if(raw_col.isNotNull() & (F.length(F.trim(raw_col)) == 0)).alias(f"{c.name}__empties"),
            F.count_if(F.coalesce(over, F.lit(False))).alias(f"{c.name}__over"),
            F.count_if(F.coalesce(invalid, F.lit(False))).alias(f"{c.name}__invalid"),
            F.count_distinct(raw_col).alias(f"{c.name}__distinct"),
        ]
    wide = raw.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c.name).alias("column_name"),
                    F.col(f"{c.name}__nulls").alias("nulls"),
                    F.col(f"{c.name}__empties").alias("empties"),
                    F.col(f"{c.name}__over").alias("over_length"),
                    F.col(f"{c.name}__invalid").alias("invalid"),
                    F.col(f"{c.name}__distinct").alias("distinct_values"),
                )
                for c in spec.columns
            ]
        )
    )
    return wide.select(F.lit(table_name).alias("table_name"), "rows", stacked.alias("p")).select(
        "table_name", "p.column_name", "rows", "p.nulls", "p.empties", "p.over_length", "p.invalid",
        "p.distinct_values",
    )


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows fitted to a table: spec column order and types, money and ratings at their scale.

    Adds ``violations``: the names of text columns longer than their declared length (empty
    when the row fits). Inserting a violating row into the catalog table would fail, so callers
    route such rows elsewhere first.
    """
    cols = []
    checks = []
    for c in spec.columns:
        value = F.col(c.name) if c.name in df.columns else F.lit(None)
        cols.append(value.cast(c.spark_type).alias(c.name))
        if c.kind == "text" and c.length:
            checks.append(F.when(F.char_length(F.col(c.name)) > c.length, F.lit(c.name)))
    fitted = df.select(*cols)
    return fitted.withColumn("violations", F.filter(F.array(*checks), lambda x: x.isNotNull()) if checks else F.array())
