"""One declaration of the star schema, from which DDL, Spark schemas and checks are derived.

The warehouse tables are declared once here; loaders, the streaming decoder, key checks and the
JDBC sink all read from these specs instead of repeating column lists.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    kind: str  # "id", "int", "text", "date", "timestamp", "money", "rating"
    length: int | None = None  # declared varchar length for text columns

    @property
    def spark_type(self) -> T.DataType:
        return {
            "id": T.LongType(),
            "int": T.IntegerType(),
            "text": T.StringType(),
            "date": T.DateType(),
            "timestamp": T.TimestampType(),
            "money": T.DecimalType(8, 2),
            "rating": T.DecimalType(3, 1),
        }[self.kind]

    @property
    def sql_type(self) -> str:
        if self.kind == "text":
            return f"VARCHAR({self.length})" if self.length else "STRING"
        return {
            "id": "BIGINT",
            "int": "INT",
            "date": "DATE",
            "timestamp": "TIMESTAMP",
            "money": "DECIMAL(8,2)",
            "rating": "DECIMAL(3,1)",
        }[self.kind]


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    primary_key: str
    foreign_keys: dict[str, str] = field(default_factory=dict)  # column -> dimension table name
    event_time: str | None = None

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.spark_type, True) for c in self.columns])

    def column(self, name: str) -> Column:
        return next(c for c in self.columns if c.name == name)

    def ddl_columns(self) -> str:
        return ", ".join(f"{c.name} {c.sql_type}" for c in self.columns)


DIM_CUSTOMERS = TableSpec(
    "dimCustomers",
    (
        Column("CustomerID", "id"),
        Column("CustomerName", "text", 255),
        Column("CustomerEmail", "text", 255),
        Column("CustomerPhone", "text", 50),
        Column("CustomerAddress", "text", 500),
        Column("RegistrationDate", "date"),
    ),
    primary_key="CustomerID",
)

DIM_RESTAURANTS = TableSpec(
    "dimRestaurants",
    (
        Column("RestaurantID", "id"),
        Column("RestaurantName", "text", 255),
        Column("CuisineType", "text", 100),
        Column("RestaurantAddress", "text", 500),
        Column("RestaurantRating", "rating"),
    ),
    primary_key="RestaurantID",
)

DIM_DRIVERS = TableSpec(
    "dimDeliveryDrivers",
    (
        Column("DriverID", "id"),
        Column("DriverName", "text", 255),
        Column("DriverPhone", "text", 50),
        Column("DriverVehicleType", "text", 50),
        Column("VehicleID", "text", 50),
        Column("DriverRating", "rating"),
    ),
    primary_key="DriverID",
)

FACT_ORDERS = TableSpec(
    "factOrders",
    (
        Column("OrderID", "id"),
        Column("CustomerID", "id"),
        Column("RestaurantID", "id"),
        Column("DriverID", "id"),
        Column("OrderDate", "timestamp"),
        Column("DeliveryTime", "int"),
        Column("OrderValue", "money"),
        Column("DeliveryFee", "money"),
        Column("TipAmount", "money"),
        Column("OrderStatus", "text", 50),
    ),
    primary_key="OrderID",
    foreign_keys={"CustomerID": "dimCustomers", "RestaurantID": "dimRestaurants", "DriverID": "dimDeliveryDrivers"},
    event_time="OrderDate",
)

DIMENSIONS = (DIM_CUSTOMERS, DIM_RESTAURANTS, DIM_DRIVERS)
STAR = DIMENSIONS + (FACT_ORDERS,)

FACT_COLUMNS = FACT_ORDERS.names

# Raw extract table names (the dimension extracts as delivered, one text field per CSV column).
EXTRACT_OF = {"dimCustomers": "dim_customers", "dimRestaurants": "dim_restaurants", "dimDeliveryDrivers": "dim_drivers"}

# The envelope of a record on the order stream.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("sequence", T.LongType(), True),
        T.StructField("shard", T.IntegerType(), True),
        T.StructField("partition_key", T.StringType(), True),
        T.StructField("data", T.BinaryType(), True),
        T.StructField("arrival_ts", T.TimestampType(), True),
    ]
)

# Order statuses the producer emits, in its own spelling.
ORDER_STATUSES = ("Delivered", "Cancelled", "Processing", "On the way")
