from datetime import datetime

from ordercast.operators.learning import delivery_time_model


def test_range_of_delivery_times_can_be_set(spark):
    # made-up orders that all take longer than the default range allows
    rows = [(f"o{k}", k % 3, k % 4, 300 + k % 2, datetime(2024, 1, 1, k % 24), 10.0 + k % 5) for k in range(200)]
    facts = spark.createDataFrame(
        rows, "OrderID string, RestaurantID int, DriverID int, DeliveryTime int, OrderDate timestamp, OrderValue double")
    restaurants = spark.createDataFrame([(k, "thai") for k in range(3)], "RestaurantID int, CuisineType string")
    drivers = spark.createDataFrame([(k, "bike") for k in range(4)], "DriverID int, DriverVehicleType string")
    scored = delivery_time_model(facts, restaurants, drivers, plausible_minutes=(1, 600)).collect()
    assert scored and all(299 <= r.predicted_delivery_time <= 302 for r in scored)
