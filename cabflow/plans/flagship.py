"""The flagship job: which rides stayed inside the city, and what did each cost?

Cleansed START events joined to their fares on ``ride_id``.  The box filter
reaches the Parquet scan, only the needed fare columns are read, and the join
is a single shuffle on the ride id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators import joins, rides as ride_ops
from cabflow.sources.tables import read_fares, read_rides


def city_rides_with_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed START events with their fares, flattened."""
    rides = ride_ops.cleanse(read_rides(spark, data_dir))
    pairs = joins.rides_with_fares(rides, read_fares(spark, data_dir))
    return pairs.select("ride_id", "event_time", "start_lon", "start_lat", "end_lon", "end_lat",
                        "passenger_cnt", "driver_id", "payment_type", "tip", "tolls", "total_fare",
                        F.col("fare_ingest_time"))
