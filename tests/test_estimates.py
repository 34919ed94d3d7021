"""Queries without reference SQL, checked against brute force or the error
bounds they promise."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabflow.operators import learn
from cabflow.plans import batch
from compare import duckdb_rows

BOX = ("NOT isnan(CAST({lo} AS DOUBLE)) AND NOT isnan(CAST({la} AS DOUBLE)) AND CAST({lo} AS DOUBLE) "
       "BETWEEN -74.05e0 AND -73.7e0 AND CAST({la} AS DOUBLE) BETWEEN 40.5e0 AND 41.0e0")
CLEAN = BOX.format(lo="start_lon", la="start_lat") + " AND " + BOX.format(lo="end_lon", la="end_lat")
CELL = ("CAST(CAST(floor((74.05e0 - abs(CAST({lo} AS DOUBLE))) / 0.0014e0) AS BIGINT) + "
        "250 * CAST(floor((41e0 - CAST({la} AS DOUBLE)) / 0.00125e0) AS BIGINT) AS INTEGER)")


def _within(est, exact, rel=0.05, small=40, abs_small=2):
    return abs(est - exact) <= (abs_small if exact < small else rel * exact)


def test_distinct_drivers_per_cell_within_bounds(spark, sf_small):
    got = {r["cell"]: r["drivers"] for r in batch.approx_distinct_drivers_per_cell(spark, sf_small).collect()}
    _, exact = duckdb_rows(sf_small, f"SELECT {CELL.format(lo='start_lon', la='start_lat')}, count(DISTINCT driver_id) "
                                     f"FROM taxi_rides WHERE is_start AND {CLEAN} GROUP BY 1")
    assert len(got) == len(exact)
    assert all(_within(got[c], n) for c, n in exact)


def test_distinct_accounts_per_hour_within_bounds(spark, sf_small):
    got = {r["hour_start"].timestamp(): (r["txns"], r["accounts"])
           for r in batch.approx_distinct_accounts_per_hour(spark, sf_small).collect()}
    _, exact = duckdb_rows(sf_small, "SELECT epoch(to_timestamp(floor(epoch_us(txn_time) / 3600000000) * 3600)), "
                                     "count(*), count(DISTINCT account_id) FROM account_transactions GROUP BY 1")
    assert len(got) == len(exact)
    for h, txns, accounts in exact:
        assert got[h][0] == txns and _within(got[h][1], accounts)


def test_top_words_within_bounds(spark, sf_small):
    got = {r["value"]: r["est_count"] for r in batch.approx_top_words(spark, sf_small).collect()}
    _, exact = duckdb_rows(sf_small, "SELECT value, count(*) FROM data_words WHERE value IS NOT NULL GROUP BY 1 "
                                     "ORDER BY 2 DESC")
    total = duckdb_rows(sf_small, "SELECT count(*) FROM data_words")[1][0][0]
    counts = dict(exact)
    assert len(got) == min(100, len(counts))
    assert all(abs(c - counts[v]) <= 0.001 * total for v, c in got.items())
    hundredth = exact[min(99, len(exact) - 1)][1]
    assert all(v in got for v, c in exact if c > hundredth + 0.002 * total)


def test_duration_quantiles_within_rank_error(spark, sf_small):
    got = {r["hour"]: r for r in batch.trip_duration_quantiles(spark, sf_small).collect()}
    durations = batch.ride_durations(spark, sf_small).withColumn("hour", F.hour("start_time")).toPandas()
    assert set(got) == set(durations["hour"].unique())
    for hour, grp in durations.groupby("hour"):
        values = np.sort(grp["minutes"].to_numpy())
        n = len(values)
        assert got[hour]["rides"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = np.searchsorted(values, got[hour][col], side="left")
            hi = np.searchsorted(values, got[hour][col], side="right")
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_cell_flow_rank_matches_dense_power_iteration(spark, sf_tiny):
    got = {r["cell"]: r["rank"] for r in batch.cell_flow_rank(spark, sf_tiny).collect()}
    _, edges = duckdb_rows(sf_tiny, f"""
        WITH t AS (SELECT ride_id, arg_max_null({CELL.format(lo='start_lon', la='start_lat')}, ingest_time) AS s,
                          arg_max_null({CELL.format(lo='end_lon', la='end_lat')}, ingest_time) AS d
                   FROM taxi_rides WHERE is_start AND {CLEAN} GROUP BY ride_id)
        SELECT s, d, count(*) FROM t GROUP BY 1, 2""")
    nodes = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    src = np.array([idx[s] for s, _, _ in edges])
    dst = np.array([idx[d] for _, d, _ in edges])
    w = np.array([c for _, _, c in edges], dtype=float)
    out = np.bincount(src, weights=w, minlength=n)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        nr = 0.15 / n + 0.85 * (np.bincount(dst, weights=r[src] * w / out[src], minlength=n) + r[out == 0].sum() / n)
        if np.abs(nr - r).sum() < 1e-15:
            break
        r = nr
    assert sorted(got) == nodes
    assert max(abs(got[v] - r[idx[v]]) for v in nodes) < 1e-9
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)


def test_pickup_clusters_assign_each_ride_to_its_nearest_centre(spark, sf_small):
    df = batch.pickup_clusters(spark, sf_small).toPandas()
    from cabflow.operators.cells import route_trips
    from cabflow.sources.tables import read_rides
    trips = route_trips(read_rides(spark, sf_small)).select("ride_id", "start_lon", "start_lat").toPandas()
    assert df["ride_id"].is_unique and len(df) == len(trips)
    assert df["cluster"].nunique() == 20
    centres = df.groupby("cluster")[["center_lon", "center_lat"]].first().sort_index().to_numpy()
    m = df.merge(trips, on="ride_id")
    pts = m[["start_lon", "start_lat"]].to_numpy(dtype=float)
    d2 = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    best = d2.min(axis=1)
    chosen = d2[np.arange(len(m)), m["cluster"].to_numpy()]
    assert np.all(chosen <= best + 1e-12)


def _mae_law(spark, data_dir, query, label_sql, factor):
    pred = getattr(batch, query)(spark, data_dir).toPandas()
    _, rows = duckdb_rows(data_dir, label_sql)
    import pandas as pd
    labels = pd.DataFrame(rows, columns=["ride_id", "split", "label"])
    train = labels[labels["split"] == "train"]["label"].dropna()
    test = labels[labels["split"] == "test"].merge(pred, on="ride_id", how="left")
    assert test[pred.columns[1]].notna().all() and len(test) == len(pred)
    scored = test.dropna(subset=["label"])
    mae = (scored[pred.columns[1]] - scored["label"]).abs().mean()
    baseline = (train.median() - scored["label"]).abs().mean()
    assert mae <= factor * baseline, (mae, baseline)


LATEST = """WITH s AS (SELECT ride_id, arg_max_null(event_time, ingest_time) st, arg_max_null(start_lon, ingest_time) a,
                  arg_max_null(start_lat, ingest_time) b, arg_max_null(end_lon, ingest_time) c,
                  arg_max_null(end_lat, ingest_time) d FROM taxi_rides WHERE is_start GROUP BY 1),
e AS (SELECT ride_id, arg_max_null(event_time, ingest_time) et FROM taxi_rides WHERE NOT is_start GROUP BY 1),
f AS (SELECT ride_id, arg_max_null(tip, ingest_time) tip FROM taxi_fares GROUP BY 1)"""


def test_tip_model_beats_the_median_on_later_rides(spark, sf_small):
    sql = LATEST + """ SELECT ride_id, CASE WHEN st < TIMESTAMPTZ '2020-01-22 00:00:00+00' THEN 'train' ELSE 'test' END,
                      CAST(tip AS DOUBLE) FROM s JOIN e USING (ride_id) JOIN f USING (ride_id)"""
    _mae_law(spark, sf_small, "tip_model", sql, 0.9)


def test_duration_model_beats_the_median_on_later_rides(spark, sf_small):
    usable = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in "abcd")
    sql = LATEST + f""" SELECT ride_id, CASE WHEN st < TIMESTAMPTZ '2020-01-22 00:00:00+00' THEN 'train' ELSE 'test' END,
                       (epoch_us(et) - epoch_us(st)) / 60e6 FROM s JOIN e USING (ride_id) JOIN f USING (ride_id)
                       WHERE {usable}"""
    _mae_law(spark, sf_small, "duration_model", sql, 0.97)


def test_sample_locations_are_uniform(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    pts = batch.sample_locations(spark, data, seed=42).select("sample_lon", "sample_lat").toPandas()
    assert len(pts) >= 100_000
    lon_strip = np.floor((pts["sample_lon"].astype(float) + 74.05) / 0.035).clip(0, 9)
    lat_strip = np.floor((pts["sample_lat"].astype(float) - 40.5) / 0.05).clip(0, 9)
    for strips in (lon_strip, lat_strip):
        shares = strips.value_counts(normalize=True)
        assert len(shares) == 10 and (shares - 0.1).abs().max() <= 0.01


def _walk(trip):
    """Cells of the established walk, from its rules: with ``i`` columns and
    ``k`` rows done of ``across`` and ``down``, the line's height over the next
    column decides between a column, a row, and both; on rising rows "both" goes
    two columns on."""
    column = [math.floor((74.05 - abs(trip[c])) / 0.0014) for c in ("start_lon", "end_lon")]
    row = [math.floor((41.0 - trip[c]) / 0.00125) for c in ("start_lat", "end_lat")]
    west = int(column[1] < column[0])
    across, down = abs(column[1] - column[0]), row[1 - west] - row[west]
    step = 1 if down > 0 else -1
    i = k = 0
    visited = [(0, 0)]
    while i < across or k != abs(down):
        ahead = (i + 0.5) * abs(down) / (across + 1e-8) - 0.5 - k
        if abs(ahead) < 0.05:
            i, k = i + (1 if down > 0 else 2), k + 1
        elif ahead < 0:
            i += 1
        else:
            k += 1
        visited.append((i, k))
    return [column[west] + i + 250 * (row[west] + step * k) for i, k in visited]


def test_route_walk_matches_a_plain_step_by_step_walk(spark, sf_small):
    from cabflow.operators.cells import route_trips
    from cabflow.sources.tables import read_rides
    trips = {r["ride_id"]: r for r in route_trips(read_rides(spark, sf_small)).collect()}
    routes = batch.route_cells(spark, sf_small).toPandas().sort_values(["ride_id", "step"])
    got = routes.groupby("ride_id")["cell"].apply(list).to_dict()
    assert set(got) == set(trips)
    for rid, t in trips.items():
        assert got[rid] == _walk(t), rid


def _java_float_text(x: float) -> str:
    """Shortest round-trip text of a float32 in the JVM's layout."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    sci = np.format_float_scientific(np.float32(x), unique=True, trim="-")
    mant, exp = sci.split("e")
    exp = int(exp)
    sign = "-" if mant.startswith("-") else ""
    digits = mant.lstrip("-").replace(".", "")
    if 1e-3 <= abs(x) < 1e7:
        point = exp + 1
        if point <= 0:
            return f"{sign}0.{'0' * (-point)}{digits}"
        if point >= len(digits):
            return f"{sign}{digits}{'0' * (point - len(digits))}.0"
        return f"{sign}{digits[:point]}.{digits[point:]}"
    frac = digits[1:] or "0"
    return f"{sign}{digits[0]}.{frac}E{exp}"


def test_fare_lines_print_floats_as_shortest_text(spark, sf_small):
    lines = batch.export_fare_lines(spark, sf_small).toPandas()
    fares = spark.read.parquet(f"{sf_small}/taxi_fares.parquet").toPandas()
    assert len(lines) == len(fares)
    for line, (_, f) in zip(lines.sort_values("ride_id", kind="stable")["line"],
                            fares.sort_values("ride_id", kind="stable").iterrows()):
        parts = line.split(",")
        assert len(parts) == 8
        for text, value in zip(parts[5:], (f["tip"], f["tolls"], f["total_fare"])):
            if value is None or (isinstance(value, float) and math.isnan(value) and text == "null"):
                continue
            assert text == _java_float_text(float(value)), (text, value)


@pytest.mark.parametrize("levels,features", [(learn.TIP_LEVELS, learn.TIP_FEATURES),
                                             (learn.DURATION_LEVELS, learn.DURATION_FEATURES)])
def test_every_feature_reaches_the_model(spark, levels, features):
    every = sorted({k for keys in levels for k in keys} | set(features))
    for chosen in every:
        # A level only counts where the finer ones before it have too few rows.
        level = next((i for i, keys in enumerate(levels) if chosen in keys), 0)
        finer = {k for keys in levels[:level] for k in keys} - set(levels[level])
        rows = [(i, i < 400, 10.0 * (i % 2) + i % 5,
                 *[str(i % 2) if f == chosen else str(i) if f in finer else "same" for f in every])
                for i in range(500)]
        examples = spark.createDataFrame(rows, ["ride_id", "before", "label", *every])
        found = learn.median_model(examples, F.col("before"), "label", levels, features, "guess").where("not before")
        assert {r["ride_id"] % 2: r["guess"] for r in found.collect()} == {0: 2.0, 1: 12.0}, chosen
