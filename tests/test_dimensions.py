"""Dimension extracts: CSV dialect, typing, quarantine, key checks and the star refresh."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from ordercast.operators import dimensions as dims
from ordercast.operators.identity import duplicate_pairs, identity_clusters
from ordercast.operators.keys import primary_key_violations
from ordercast.sources.extracts import read_extract_csv
from ordercast.spec import DIM_CUSTOMERS, DIM_DRIVERS, DIM_RESTAURANTS

# made-up customer extract lines: a doubled quote, an empty field, bad dates, an over-long name,
# a repeated key with a changed field, an exact repeat, and lines with too few and too many fields
CUSTOMER_CSV = "\n".join([
    "CustomerID,CustomerName,CustomerEmail,CustomerPhone,CustomerAddress,RegistrationDate",
    '1,"Ann ""Annie"" Lee",ann@example.test,0123-555-0100,"1 Elm St, Town, ST 00001",2023-01-05',
    '2,Bo,,555.010.0199,"2 Oak St, Town, ST 00002", 2022-12-31 ',
    '3,Cy,cy@example.test,(555) 010-0142,"3 Ash St, Town, ST 00003",2023-02-30',
    '4,Di,di@example.test,555-010-0111,"4 Fir St, Town, ST 00004",14/12/2023',
    f'5,{"N" * 256},en@example.test,555-010-0122,"5 Yew St, Town, ST 00005",2021-04-07',
    '6,Ed,ed@example.test,555-010-0133,"6 Elm St, Town, ST 00006",2024-04-01',
    '6,Ed (upd),ed@example.test,555-010-0133,"6 Elm St, Town, ST 00006",2024-04-01',
    '6,Ed,ed@example.test,555-010-0133,"6 Elm St, Town, ST 00006",2024-04-01',
    "7,Flo,flo@example.test",
    '8,Gus,gus@example.test,555-010-0144,"8 Elm St, Town, ST 00008",2024-04-01,surplus',
])


def test_customer_csv_load_and_quarantine(spark, scratch):
    path = os.path.join(scratch, "customers.csv")
    with open(path, "w") as fh:
        fh.write(CUSTOMER_CSV)
    raw = read_extract_csv(spark, path, DIM_CUSTOMERS)
    loaded, rejected = dims.load_dimension(raw, DIM_CUSTOMERS)
    rows = sorted(loaded.collect(), key=lambda r: (r.CustomerID, r.CustomerName))
    assert [r.CustomerID for r in rows] == [1, 2, 6, 6]
    assert rows[0].CustomerName == 'Ann "Annie" Lee'
    assert rows[0].CustomerPhone == "0123-555-0100"
    assert rows[1].CustomerEmail is None and rows[1].RegistrationDate == dt.date(2022, 12, 31)
    reasons = {r.CustomerID: r.reason for r in rejected.collect()}
    assert set(reasons) == {"3", "4", "5", "7", "8"}
    assert reasons["7"] == reasons["8"] == "malformed line"
    assert "longer than 255" in reasons["5"]


def test_ratings_round_half_up_and_reject_garbage(spark):
    rows = [(1, "A", "Italian", "x, y", "4.95"), (2, "B", "italian ", "x, y", " 10 "), (3, "C", "Thai", "x, y", "n/a"),
            (4, "D", None, "x, y", ""), (5, "E", "Mexican", "x, y", "-1.0"), (6, "F", "Mexican", "x, y", "100")]
    raw = spark.createDataFrame(rows, "RestaurantID bigint, RestaurantName string, CuisineType string, RestaurantAddress string, RestaurantRating string")
    loaded, rejected = dims.load_dimension(raw, DIM_RESTAURANTS)
    got = {r.RestaurantID: r.RestaurantRating for r in loaded.collect()}
    assert got == {1: Decimal("5.0"), 2: Decimal("10.0"), 4: None, 5: Decimal("-1.0")}
    assert sorted(r.RestaurantID for r in rejected.collect()) == ["3", "6"]
    cuisine = {r.RestaurantID: r.cuisine for r in dims.restaurant_cuisine(loaded).collect()}
    assert cuisine[2] == "italian" and cuisine[4] is None


def test_key_violations(spark):
    rows = [(1, "a", "Car", "ABC-1234", "4.0", "p"), (1, "a", "Car", "ABC-1234", "4.0", "p"),
            (2, "b", "Bike", "ABC-1235", "4.1", "p"), (2, "b (upd)", "Bike", "ABC-1235", "4.1", "p"),
            (3, "c", "Car", "ABC-1236", "4.2", "p")]
    raw = spark.createDataFrame(rows, "DriverID bigint, DriverName string, DriverVehicleType string, VehicleID string, DriverRating string, DriverPhone string")
    got = {r.key_value: (r.rows, r.distinct_rows) for r in primary_key_violations(raw, DIM_DRIVERS, "dim_drivers").collect()}
    assert got == {1: (2, 1), 2: (2, 2)}


def test_identity_matches_union_find(spark):
    # made-up accounts: 1-2 share an email (case and blank differ), 2-3 a phone, 4 alone, 5-6 both
    rows = [(1, "a@x.test", "555-010-0001"), (2, " A@X.test", "(555) 010-0002"), (3, "c@x.test", "1-555-010-0002"),
            (4, "d@x.test", "555-010-0004x12"), (5, "e@x.test", "5550100005"), (6, "E@x.test", "555.010.0005"),
            (7, "", "12345"), (8, None, None)]
    raw = spark.createDataFrame(rows, "CustomerID bigint, CustomerEmail string, CustomerPhone string")
    pairs = {(r.id_a, r.id_b): r.match_on for r in duplicate_pairs(raw).collect()}
    assert pairs == {(1, 2): "email", (2, 3): "phone", (5, 6): "both"}
    clusters = {r.CustomerID: (r.cluster_id, r.cluster_size) for r in identity_clusters(raw).collect()}
    assert clusters == {1: (1, 3), 2: (1, 3), 3: (1, 3), 5: (5, 2), 6: (5, 2)}


def test_identity_on_extract(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    raw = spark.read.parquet(os.path.join(root, "dim_customers.parquet"))
    pairs = [(r.id_a, r.id_b) for r in duplicate_pairs(raw).collect()]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        parent[find(a)] = find(b)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), set()).add(x)
    want = {x: (min(g), len(g)) for g in groups.values() if len(g) > 1 for x in g}
    got = {r.CustomerID: (r.cluster_id, r.cluster_size) for r in identity_clusters(raw).collect()}
    assert got == want


def test_conform_orders_columns_and_flags_lengths(spark):
    from ordercast.operators.dimensions import conform
    from ordercast.spec import FACT_ORDERS

    df = spark.createDataFrame([(7, "x" * 51, 12.345), (8, "ok", None)], "OrderID int, OrderStatus string, OrderValue double")
    rows = {r.OrderID: r for r in conform(df, FACT_ORDERS).collect()}
    assert list(conform(df, FACT_ORDERS).columns) == FACT_ORDERS.names + ["violations"]
    assert rows[7].violations == ["OrderStatus"] and rows[8].violations == []
    assert rows[7].OrderValue == Decimal("12.35")
