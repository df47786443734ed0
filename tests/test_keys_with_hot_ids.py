"""Joins and key checks against plain-Python versions, with one customer who places most of the orders."""

import datetime as dt
from decimal import Decimal

import pytest

from ordercast.operators.keys import foreign_key_orphans, join_dimensions
from ordercast.spec import DIM_CUSTOMERS, DIM_DRIVERS, DIM_RESTAURANTS, FACT_ORDERS


@pytest.fixture(scope="module")
def star():
    """Made-up rows: customer 1 is hot and has two dimension rows; some ids are null or have no row."""
    day = dt.date(2025, 1, 1)
    customers = [(1, "a", "a@x", "1", "street", day), (1, "a (upd)", "a@x", "1", "street", None)] + [(k, f"c{k}", None, None, None, day) for k in range(2, 50)]
    restaurants = [(k, f"r{k}", "Indian", None, Decimal("4.5")) for k in range(1, 10)]
    drivers = [(k, f"d{k}", None, "Bike", None, None) for k in range(1, 5)]
    orders = []
    for k in range(4000):
        customer = 1 if k % 4 else [None, k % 60, 99][k % 3]
        orders.append((k, customer, k % 11, None if k % 7 == 0 else k % 6, dt.datetime(2026, 3, 1), 30, Decimal("9.99"), Decimal("2.00"), None, "Delivered"))
    return orders, customers, restaurants, drivers


@pytest.fixture(scope="module")
def tables(spark, star):
    return [spark.createDataFrame(rows, spec.schema).repartition(6) for rows, spec in zip(star, (FACT_ORDERS, DIM_CUSTOMERS, DIM_RESTAURANTS, DIM_DRIVERS))]


def test_join_dimensions(tables, star):
    orders, customers, restaurants, drivers = star

    def of(rows, key, columns):
        return [[row[c] for c in columns] for row in rows if row[0] == key] or [[None] * len(columns)]

    expected = [(*order, *c, *r, *d) for order in orders for c in of(customers, order[1], (1, 2, 5))
                for r in of(restaurants, order[2], (1, 2, 4)) for d in of(drivers, order[3], (1, 3, 5))]
    found = join_dimensions(*tables).collect()
    assert sorted(map(repr, (tuple(r) for r in found))) == sorted(map(repr, expected))


def test_foreign_key_orphans(tables, star):
    keys = {"CustomerID": 1, "RestaurantID": 2, "DriverID": 3}
    expected = {(order[0], name, order[at]) for order in star[0] for name, at in keys.items()
                if order[at] is not None and order[at] not in {row[0] for row in star[at]}}
    found = foreign_key_orphans(tables[0], dict(zip(keys, tables[1:]))).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
