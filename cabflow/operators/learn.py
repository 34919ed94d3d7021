"""Models over rides: pick-up clusters, tip and duration predictors.

Clustering runs on Spark MLlib's distributed k-means.  Tips and durations
are predicted by medians: that of the most specific feature bin with enough
rides, corrected by the median error of each further feature's bins.  Examples are complete rides: latest START and
END of a ride plus its latest fare.  Models learn from rides that start
before a cut-off time and predict the rest, so evaluation is on a held-out,
later period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.functions import geo
from cabflow.functions.time import seconds_between, utc_hour_of_day
from cabflow.operators.cells import route_trips
from cabflow.operators.fares import latest_fares, normalized_payment_type
from cabflow.operators.joins import checked_broadcast
from cabflow.operators.rides import latest_events
from cabflow.session import run_dir
from cabflow.sources.sinks import materialize

SPLIT_TIME = dt.datetime(2020, 1, 22, tzinfo=dt.timezone.utc)


def pickup_clusters(rides: DataFrame, k: int = 20, seed: int = 7) -> DataFrame:
    """Group cleansed pick-up points into ``k`` clusters with k-means.

    One point per ride (its latest-arriving cleansed START).  Returns
    ``ride_id, cluster, center_lon, center_lat``: each ride's cluster and that
    cluster's centre.
    """
    trips = route_trips(rides).select(
        "ride_id", F.col("start_lon").cast("double").alias("lon"), F.col("start_lat").cast("double").alias("lat"))
    points = VectorAssembler(inputCols=["lon", "lat"], outputCol="features").transform(trips)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=40).fit(points)
    centers = model.clusterCenters()
    spark = rides.sparkSession
    center_df = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(centers)],
        "cluster int, center_lon double, center_lat double")
    assigned = model.transform(points).select("ride_id", F.col("cluster").cast("int").alias("cluster"))
    # At most k centre rows: a broadcast with a fixed size bound.
    return assigned.join(F.broadcast(center_df), "cluster").select(
        "ride_id", "cluster", "center_lon", "center_lat")


# Bins that the first estimate comes from, most specific first, and features
# whose median error is then taken out one after the other.
TIP_LEVELS = [["f_payment", "f_minutes"], ["f_payment"]]
TIP_FEATURES = ["f_km", "f_passengers", "f_hour", "f_from"]
DURATION_LEVELS = [["f_km_fine"], ["f_km"], ["f_km_coarse"]]
DURATION_FEATURES = ["f_from", "f_to", "f_hour", "f_passengers"]


def complete_rides(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Complete rides with their latest fare and model inputs, written once to
    the shared folder, as models read them several times.

    Columns: ride_id, start_time, the labels ``minutes`` and ``tip``, ``usable``
    (all four coordinates present and not NaN), and the features: ``f_km_fine``,
    ``f_km`` and ``f_km_coarse`` (distance in steps of 0.25, 1 and 5 km, null
    when unusable), ``f_minutes`` (duration in steps of ten), ``f_payment``
    (normalised payment type), ``f_hour`` and ``f_passengers``, and ``f_from``
    and ``f_to`` (squares of about one kilometre that hold the two points).
    """
    points = ["start_lon", "start_lat", "end_lon", "end_lat"]
    ev = latest_events(rides, ["event_time", "passenger_cnt", *points])
    ev = ev.where(F.col("s").isNotNull() & F.col("e").isNotNull()).select(
        "ride_id", F.col("s.event_time").alias("start_time"), F.col("s.passenger_cnt").alias("f_passengers"),
        (seconds_between(F.col("s.event_time"), F.col("e.event_time")) / 60.0).alias("minutes"),
        *[F.col(f"s.{c}").alias(c) for c in points])
    km = geo.distance_km(*points, corrected=True)

    def square(lon: str, lat: str):
        place = F.concat_ws(":", F.floor(F.col(lon).cast("double") * 80), F.floor(F.col(lat).cast("double") * 100))
        return F.when(geo.usable_point(lon, lat), place)

    examples = ev.join(latest_fares(fares, ["tip", "payment_type"]), "ride_id").select(
        "ride_id", "start_time", "minutes", F.col("tip").cast("double").alias("tip"),
        (geo.usable_point("start_lon", "start_lat") & geo.usable_point("end_lon", "end_lat")).alias("usable"),
        F.floor(km / 0.25).alias("f_km_fine"), F.floor(km).alias("f_km"), F.floor(km / 5).alias("f_km_coarse"),
        F.floor(F.col("minutes") / 10).alias("f_minutes"), normalized_payment_type().alias("f_payment"),
        utc_hour_of_day("start_time").alias("f_hour"), "f_passengers",
        square("start_lon", "start_lat").alias("f_from"), square("end_lon", "end_lat").alias("f_to"))
    spark = rides.sparkSession
    return materialize(spark, examples, f"{run_dir(spark, 'examples')}/rides")


def median_model(examples: DataFrame, learn: Column, label: str, levels: list[list[str]], features: list[str],
                 out_col: str, min_count: int = 20, accuracy: int = 10_000) -> DataFrame:
    """``examples`` with a prediction of ``label`` learned from the rows where
    ``learn`` holds.

    The first estimate is the median label of the most specific bin of
    ``levels`` with at least ``min_count`` rows, else the overall median.  Then
    the median error that is left in each bin of one feature after the other is
    added.  A median minimises the mean absolute error within its bin.  Nulls
    are a bin of their own.  Medians come from sketches that combine map-side;
    there is a row per bin, joined after a size check.
    """
    known = learn & F.col(label).isNotNull()
    overall = examples.where(known).agg(F.percentile_approx(label, 0.5, accuracy)).first()[0]

    def medians(rows: DataFrame, keys: list[str], value: Column, least: int, name: str) -> DataFrame:
        bins = [F.coalesce(F.col(k).cast("string"), F.lit("")).alias(f"_{k}") for k in keys]
        return (rows.where(known).groupBy(*bins)
                .agg(F.percentile_approx(value, 0.5, accuracy).alias(name), F.count("*").alias("_rows"))
                .where(F.col("_rows") >= least).drop("_rows"))

    def look_up(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
        rows = rows.withColumns({f"_{k}": F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys})
        return rows.join(checked_broadcast(table), [f"_{k}" for k in keys], "left").drop(*[f"_{k}" for k in keys])

    rows, names = examples, []
    for i, keys in enumerate(levels):
        names.append(f"_median{i}")
        rows = look_up(rows, medians(examples, keys, F.col(label), min_count, names[-1]), keys)
    first = F.coalesce(*names, F.lit(float(overall if overall is not None else 0.0)))
    rows = rows.withColumn(out_col, first.cast("double")).drop(*names)
    for feature in features:
        left = medians(rows, [feature], F.col(label) - F.col(out_col), 5 * min_count, "_left")
        rows = look_up(rows, left, [feature])
        rows = rows.withColumn(out_col, F.col(out_col) + F.coalesce("_left", F.lit(0.0))).drop("_left")
    return rows


def tip_model(rides: DataFrame, fares: DataFrame, split_time: dt.datetime = SPLIT_TIME) -> DataFrame:
    """Predict each later ride's tip (rides starting at or after ``split_time``)
    from its payment type, duration, distance, passengers, hour and pick-up
    place, learned from the rides before.  Neither the tip nor the total is a
    feature.  Returns ``ride_id, predicted_tip``.
    """
    before = F.col("start_time") < F.lit(split_time)
    found = median_model(complete_rides(rides, fares), before, "tip", TIP_LEVELS, TIP_FEATURES, "predicted_tip")
    return found.where(~before).select("ride_id", "predicted_tip")


def duration_model(rides: DataFrame, fares: DataFrame, split_time: dt.datetime = SPLIT_TIME) -> DataFrame:
    """Predict each later ride's duration in minutes from its pick-up and
    drop-off points (their distance and places), start hour and passengers,
    learned from the rides before ``split_time``.  Only rides with usable
    coordinates take part.  Returns ``ride_id, predicted_minutes``.
    """
    before = F.col("start_time") < F.lit(split_time)
    found = median_model(complete_rides(rides, fares).where("usable"), before, "minutes", DURATION_LEVELS,
                         DURATION_FEATURES, "predicted_minutes")
    return found.where(~before).select("ride_id", "predicted_minutes")
