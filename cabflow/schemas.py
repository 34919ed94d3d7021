"""Declared schemas of the feeds and tables.

Readers always pass these to Spark: no inference, so a malformed file fails
loudly instead of silently changing a column's type.
"""

from pyspark.sql import types as T

RIDE_COLUMNS = [
    "ride_id", "is_start", "event_time", "start_lon", "start_lat", "end_lon", "end_lat",
    "passenger_cnt", "taxi_id", "driver_id", "ingest_time",
]

FARE_COLUMNS = [
    "ride_id", "taxi_id", "driver_id", "start_time", "payment_type", "tip", "tolls",
    "total_fare", "ingest_time",
]

TAXI_RIDES = T.StructType([
    T.StructField("ride_id", T.LongType()),
    T.StructField("is_start", T.BooleanType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("start_lon", T.FloatType()),
    T.StructField("start_lat", T.FloatType()),
    T.StructField("end_lon", T.FloatType()),
    T.StructField("end_lat", T.FloatType()),
    T.StructField("passenger_cnt", T.ShortType()),
    T.StructField("taxi_id", T.LongType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("ingest_time", T.TimestampType()),
])

TAXI_FARES = T.StructType([
    T.StructField("ride_id", T.LongType()),
    T.StructField("taxi_id", T.LongType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("tip", T.FloatType()),
    T.StructField("tolls", T.FloatType()),
    T.StructField("total_fare", T.FloatType()),
    T.StructField("ingest_time", T.TimestampType()),
])

PERSONS = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("name", T.StringType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("value", T.StringType()),
])

# data_words and control_words share one layout.
KEYED_WORDS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("ingest_time", T.TimestampType()),
])

ACCOUNT_TRANSACTIONS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("txn_time", T.TimestampType()),
    T.StructField("amount", T.DoubleType()),
])

TABLES = {
    "taxi_rides": TAXI_RIDES,
    "taxi_fares": TAXI_FARES,
    "persons": PERSONS,
    "text_lines": TEXT_LINES,
    "data_words": KEYED_WORDS,
    "control_words": KEYED_WORDS,
    "account_transactions": ACCOUNT_TRANSACTIONS,
}

# Output of pairing a START event with its fare: the ride's columns, then the
# fare's, with the fare's copies of shared names renamed.
PAIR_COLUMNS = RIDE_COLUMNS + [
    "fare_taxi_id", "fare_driver_id", "start_time", "payment_type", "tip", "tolls",
    "total_fare", "fare_ingest_time",
]

PAIRS = T.StructType([*TAXI_RIDES.fields] + [
    T.StructField({"taxi_id": "fare_taxi_id", "driver_id": "fare_driver_id", "ingest_time": "fare_ingest_time"}
                  .get(f.name, f.name), f.dataType) for f in TAXI_FARES.fields if f.name != "ride_id"])

# How far each feed of a stream has got.
ARRIVED = T.StructType([T.StructField("side", T.IntegerType()), T.StructField("ingest_time", T.TimestampType())])
