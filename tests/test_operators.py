"""Operators on small inputs built here, including odd rows."""

import datetime as dt

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from cabflow import schemas
from cabflow.operators import fares as fare_ops, joins, records, rides as ride_ops, sessions, trips

UTC = dt.timezone.utc
EPOCH = dt.datetime(2020, 1, 1, 12, 0, tzinfo=UTC)


def ride(ride_id, is_start=True, t=EPOCH, lon1=0.0, lat1=0.0, lon2=0.0, lat2=0.0, pc=1, taxi=0, driver=0,
         ingest=None):
    return (ride_id, is_start, t, lon1, lat1, lon2, lat2, pc, taxi, driver, ingest or t)


def fare(ride_id, taxi=0, driver=0, t=EPOCH, pay="", tip=0.0, tolls=0.0, total=0.0, ingest=None):
    return (ride_id, taxi, driver, t, pay, tip, tolls, total, ingest or t)


def rides_df(spark, rows):
    return spark.createDataFrame(rows, schemas.TAXI_RIDES)


def fares_df(spark, rows):
    return spark.createDataFrame(rows, schemas.TAXI_FARES)


def test_cleansing_keeps_ride_inside_the_city(spark):
    df = rides_df(spark, [ride(1, lon1=-73.9947, lat1=40.750626, lon2=-73.9947, lat2=40.750626)])
    assert ride_ops.cleanse(df).count() == 1


def test_cleansing_drops_ride_starting_at_the_pole(spark):
    df = rides_df(spark, [ride(1, lon1=0.0, lat1=90.0, lon2=-73.9947, lat2=40.750626)])
    assert ride_ops.cleanse(df).count() == 0


def test_rides_and_fares_pair_whatever_arrives_first(spark):
    # Rides given as 1, 2, 3, 4 and fares as 3, 4, 2, 1; all outside the box.
    rs = rides_df(spark, [ride(n, driver=n, ingest=EPOCH + dt.timedelta(seconds=n)) for n in (1, 2, 3, 4)])
    fs = fares_df(spark, [fare(n, driver=n, ingest=EPOCH + dt.timedelta(seconds=i))
                          for i, n in enumerate((3, 4, 2, 1))])
    for out in (joins.rides_with_fares(rs, fs), joins.pair_once(rs, fs)):
        got = sorted((r["ride_id"], r["fare_driver_id"]) for r in out.collect())
        assert got == [(1, 1), (2, 2), (3, 3), (4, 4)]


def _sequence(spark, seq):
    """Records of ride 9 arriving in the order of ``seq`` (R1, F2, ...)."""
    rs, fs = [], []
    for i, tag in enumerate(seq):
        t = EPOCH + dt.timedelta(seconds=i)
        if tag[0] == "R":
            rs.append(ride(9, pc=int(tag[1:]), ingest=t))
        else:
            fs.append(fare(9, tip=float(tag[1:]), ingest=t))
    pairs = joins.pair_once(rides_df(spark, rs) if rs else rides_df(spark, [ride(0)]).limit(0),
                            fares_df(spark, fs) if fs else fares_df(spark, [fare(0)]).limit(0))
    return sorted((r["passenger_cnt"], int(r["tip"])) for r in pairs.collect())


def test_one_waiting_record_per_key(spark):
    assert _sequence(spark, ["R1", "R2", "F1", "F2"]) == [(2, 1)]
    assert _sequence(spark, ["F1", "F2", "R1"]) == [(1, 2)]
    assert _sequence(spark, ["R1", "F1", "F2", "R2"]) == [(1, 1), (2, 2)]
    assert _sequence(spark, ["R1", "F1", "R2", "F2"]) == [(1, 1), (2, 2)]
    assert _sequence(spark, ["R1"]) == []


def test_end_events_never_pair_and_a_tie_puts_the_start_first(spark):
    rs = rides_df(spark, [ride(5, is_start=False), ride(6, ingest=EPOCH)])
    fs = fares_df(spark, [fare(5), fare(6, ingest=EPOCH), fare(7)])
    assert [r["ride_id"] for r in joins.pair_once(rs, fs).collect()] == [6]
    assert [r["ride_id"] for r in joins.rides_with_fares(rs, fs).collect()] == [6]


def _pairing_model(events):
    """Plain-Python pairing: events are (ride, arrival, side, label)."""
    out, slot = [], {}
    for key, _, side, label in sorted(events, key=lambda e: (e[0], e[1], e[2])):
        held = slot.get(key)
        if held is None or held[0] == side:
            slot[key] = (side, label)
        else:
            out.append((key, held[1], label) if held[0] == 0 else (key, label, held[1]))
            slot.pop(key)
    return sorted(out)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 4), st.integers(0, 30), st.integers(0, 1)), max_size=25))
def test_pairing_matches_a_plain_state_machine(spark, raw):
    # Arrival times are unique per key and side, so the order is fully defined.
    seen, events = set(), []
    for i, (key, t, side) in enumerate(raw):
        if (key, t) in seen:
            continue
        seen.add((key, t))
        events.append((key, t, side, i))
    rs = [ride(k, pc=label, ingest=EPOCH + dt.timedelta(seconds=t)) for k, t, s, label in events if s == 0]
    fs = [fare(k, tip=float(label), ingest=EPOCH + dt.timedelta(seconds=t)) for k, t, s, label in events if s == 1]
    r_df = rides_df(spark, rs) if rs else rides_df(spark, [ride(0)]).limit(0)
    f_df = fares_df(spark, fs) if fs else fares_df(spark, [fare(0)]).limit(0)
    got = sorted((r["ride_id"], r["passenger_cnt"], int(r["tip"]))
                 for r in joins.pair_once(r_df.repartition(3), f_df.repartition(2)).collect())
    assert got == _pairing_model(events)


def _words(spark, rows):
    return spark.createDataFrame(rows, schemas.KEYED_WORDS)


def test_suppression_follows_arrival_order(spark):
    t = [EPOCH + dt.timedelta(seconds=i) for i in range(5)]
    data = _words(spark, [(1, "k", t[0]), (2, "k", t[1]), (3, "k", t[3]), (4, None, t[4]), (5, "", t[4]),
                          (6, "K", t[4]), (3, "k", t[3])])
    control = _words(spark, [(1, "k", t[2]), (2, None, t[0]), (3, "", t[4])])
    kept = sorted(r["seq"] for r in joins.suppress_blocked(data, control).collect())
    assert kept == [1, 2, 4, 6]
    fixed = sorted(r["seq"] for r in joins.suppress_fixed_list(data, control).collect())
    assert fixed == [4, 6]
    reg = {r["value"]: (r["controls"], r["suppressed"]) for r in joins.blocked_key_registry(data, control).collect()}
    assert reg == {"k": (1, 2), "": (1, 1)}


def test_suppression_demo_when_control_comes_first(spark):
    keys = ["DROP", "IGNORE"] + [str(i) for i in range(1, 17)]
    control = _words(spark, [(i, k, EPOCH) for i, k in enumerate(keys)])
    data_keys = [str(i) for i in range(1, 17)] + ["Alpha", "DROP", "Omega", "IGNORE"]
    data = _words(spark, [(i, k, EPOCH + dt.timedelta(seconds=1)) for i, k in enumerate(data_keys)])
    assert sorted(r["value"] for r in joins.suppress_blocked(data, control).collect()) == ["Alpha", "Omega"]


def test_adults_and_tokens_from_the_demo_inputs(spark):
    persons = spark.createDataFrame([(1, 10, "abc"), (2, 15, "def"), (3, 21, "ghi"), (4, 25, "jkl"), (5, 17, "x"),
                                     (6, 18, "y"), (7, None, "z"), (8, 150, None)], schemas.PERSONS)
    got = [r["line"] for r in records.filter_adults(persons).orderBy("person_id").collect()]
    assert got == ["Person{age=21, name='ghi'}", "Person{age=25, name='jkl'}", "Person{age=18, name='y'}",
                   "Person{age=150, name='null'}"]
    lines = spark.createDataFrame([(1, "good good study"), (2, "day day up")], schemas.TEXT_LINES)
    assert records.tokenize(lines).count() == 6
    counts = {r["word"]: r["count"] for r in records.word_counts(lines).collect()}
    assert counts == {"good": 2, "study": 1, "day": 2, "up": 1}


def test_alerts_keep_repeats(spark):
    txns = spark.createDataFrame([(1, EPOCH, 1.0), (1, EPOCH, 1.0), (2, EPOCH, None)], schemas.ACCOUNT_TRANSACTIONS)
    assert sorted(r["id"] for r in records.account_alerts(txns).collect()) == [1, 1, 2]


def test_order_puts_start_first_on_a_tie(spark):
    rs = rides_df(spark, [ride(2, is_start=False, t=EPOCH), ride(3, is_start=True, t=EPOCH),
                          ride(1, is_start=True, t=EPOCH - dt.timedelta(seconds=1))]).repartition(3)
    out = ride_ops.order_events(spark, rs, num_partitions=2).orderBy("pos").collect()
    assert [(r["ride_id"], r["pos"]) for r in out] == [(1, 1), (3, 2), (2, 3)]


def test_order_positions_are_dense_over_many_partitions(spark, sf_small):
    from cabflow.sources.tables import read_rides
    rs = read_rides(spark, sf_small)
    out = ride_ops.order_events(spark, rs, num_partitions=7)
    stats = out.agg(F.min("pos"), F.max("pos"), F.countDistinct("pos"), F.count(F.lit(1))).first()
    assert tuple(stats) == (1, rs.count(), rs.count(), rs.count())
    bad = out.alias("a").join(out.alias("b"), F.col("a.pos") + 1 == F.col("b.pos")).where(
        (F.col("a.event_time") > F.col("b.event_time"))
        | ((F.col("a.event_time") == F.col("b.event_time")) & ~F.col("a.is_start") & F.col("b.is_start")))
    assert bad.count() == 0


def test_trip_upsert_is_idempotent_and_order_free(spark, sf_small):
    from cabflow.sources.tables import read_rides
    rs = read_rides(spark, sf_small)
    first, second = rs.where(F.col("ingest_time") < "2020-01-15"), rs.where(F.col("ingest_time") >= "2020-01-15")
    whole = trips.assemble_trips(rs)
    in_order = trips.upsert_trips(trips.upsert_trips(None, first), second)
    reversed_ = trips.upsert_trips(trips.upsert_trips(None, second), first)
    again = trips.upsert_trips(whole, rs)
    cols = trips.TRIP_COLUMNS
    for other in (in_order, reversed_, again):
        assert whole.select(*cols).exceptAll(other.select(*cols)).count() == 0
        assert other.count() == whole.count()


def test_sessions_split_on_long_gaps_across_midnight(spark):
    base = dt.datetime(2020, 1, 1, 23, 30, tzinfo=UTC)
    offs = [0, 40, 70, 200, 201, 400]  # minutes; gaps 40, 30, 130, 1, 199
    rs = rides_df(spark, [ride(i, t=base + dt.timedelta(minutes=m), driver=7) for i, m in enumerate(offs)]
                  + [ride(0, t=base, driver=7)])
    got = sorted((r["session_start"].replace(tzinfo=None), r["rides"])
                 for r in sessions.driver_sessions(rs).collect())
    assert got == [(dt.datetime(2020, 1, 1, 23, 30), 3), (dt.datetime(2020, 1, 2, 2, 50), 2),
                   (dt.datetime(2020, 1, 2, 6, 10), 1)]


def test_exact_copies_count_as_separate_arrivals(spark):
    t = [EPOCH + dt.timedelta(seconds=i) for i in range(4)]
    r1, r2 = ride(4, pc=1, ingest=t[0]), ride(4, pc=2, ingest=t[2])
    f1 = fare(4, tip=1.0, ingest=t[1])
    # R F F' R2: the copy of F waits and meets R2.
    got = joins.pair_once(rides_df(spark, [r1, r2]), fares_df(spark, [f1, f1]))
    assert sorted((r["passenger_cnt"], int(r["tip"])) for r in got.collect()) == [(1, 1), (2, 1)]
    # R F F F R2: still two pairs; the third copy only replaces the second.
    got = joins.pair_once(rides_df(spark, [r1, r2]), fares_df(spark, [f1, f1, f1]))
    assert got.count() == 2
    # Many copies of a START before one fare: one pair.
    got = joins.pair_once(rides_df(spark, [r1] * 50), fares_df(spark, [f1]))
    assert got.count() == 1
    # F, then two START copies, then F2: the first copy pairs with F, the
    # second waits and pairs with F2.
    f2 = fare(4, tip=2.0, ingest=t[3])
    r0 = ride(4, pc=3, ingest=t[1])
    got = joins.pair_once(rides_df(spark, [r0, r0]), fares_df(spark, [fare(4, tip=1.0, ingest=t[0]), f2]))
    assert sorted((r["passenger_cnt"], int(r["tip"])) for r in got.collect()) == [(3, 1), (3, 2)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "B", "", None]), st.integers(0, 20), st.booleans()),
                max_size=30))
def test_suppression_matches_a_plain_model(spark, raw):
    data, control = [], []
    for i, (key, t, is_control) in enumerate(raw):
        row = (i, key, EPOCH + dt.timedelta(seconds=t))
        (control if is_control else data).append(row)
    d = _words(spark, data) if data else _words(spark, [(0, "x", EPOCH)]).limit(0)
    c = _words(spark, control) if control else _words(spark, [(0, "x", EPOCH)]).limit(0)
    got = sorted(r["seq"] for r in joins.suppress_blocked(d.repartition(3), c).collect())
    expected = sorted(s for s, k, t in data
                      if k is None or not any(ck == k and ct <= t for _, ck, ct in control))
    assert got == expected


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 3000)), min_size=1, max_size=40))
def test_sessions_match_a_plain_model(spark, raw):
    base = dt.datetime(2020, 1, 1, tzinfo=UTC)
    rows = [ride(i, t=base + dt.timedelta(minutes=m), driver=d) for i, (d, m) in enumerate(raw)]
    got = sorted((r["driver_id"], r["session_start"].replace(tzinfo=None), r["session_end"].replace(tzinfo=None),
                  r["rides"]) for r in sessions.driver_sessions(rides_df(spark, rows))
                 .collect())
    expected = []
    for d in sorted({d for d, _ in raw}):
        times = sorted((m, i) for i, (dd, m) in enumerate(raw) if dd == d)
        cur = [times[0]]
        for m, i in times[1:]:
            if m - cur[-1][0] > 60:
                expected.append((d, cur))
                cur = []
            cur.append((m, i))
        expected.append((d, cur))
    want = sorted((d, (base + dt.timedelta(minutes=s[0][0])).replace(tzinfo=None),
                   (base + dt.timedelta(minutes=s[-1][0])).replace(tzinfo=None), len({i for _, i in s}))
                  for d, s in expected)
    assert got == want


def test_join_results_do_not_depend_on_the_broadcast_check(spark, sf_small):
    from cabflow.sources.tables import read_control_words, read_data_words
    data, control = read_data_words(spark, sf_small), read_control_words(spark, sf_small)
    for op in (joins.suppress_blocked, joins.suppress_fixed_list, joins.blocked_key_registry):
        broadcast = op(data, control)
        shuffled = op(data, control, max_broadcast_rows=0)
        assert broadcast.count() == shuffled.count()
        assert broadcast.exceptAll(shuffled).count() == 0


def test_order_splits_a_group_of_identical_rows(spark):
    rs = rides_df(spark, [ride(1)] * 3000 + [ride(2, t=EPOCH + dt.timedelta(seconds=1))])
    out = ride_ops.order_events(spark, rs.repartition(4), num_partitions=4)
    per_partition = out.withColumn("p", F.spark_partition_id()).groupBy("p").count().collect()
    assert len(per_partition) > 1 and max(r["count"] for r in per_partition) < 3000
    stats = out.agg(F.min("pos"), F.max("pos"), F.countDistinct("pos")).first()
    assert tuple(stats) == (1, 3001, 3001)
    assert out.where(F.col("ride_id") == 2).first()["pos"] == 3001


def test_ingest_splits_every_row_into_table_or_quarantine(spark, odd_dir):
    import tempfile
    from cabflow.plans import batch
    for job, table, bad in (
            (batch.ingest_ride_events, "taxi_rides",
             "start_lon IS NULL OR isnan(start_lon) OR start_lat IS NULL OR isnan(start_lat) OR "
             "end_lon IS NULL OR isnan(end_lon) OR end_lat IS NULL OR isnan(end_lat)"),
            (batch.ingest_fares, "taxi_fares",
             "tip IS NULL OR isnan(tip) OR tolls IS NULL OR isnan(tolls) OR "
             "total_fare IS NULL OR isnan(total_fare)")):
        out = tempfile.mkdtemp(prefix="ingest-")
        kept = job(spark, odd_dir, out_dir=out)
        quarantine = spark.read.parquet(f"{out}/quarantine")
        raw = spark.read.parquet(f"{odd_dir}/{table}.parquet")
        assert kept.count() + quarantine.count() == raw.count()
        assert quarantine.exceptAll(raw.where(bad)).count() == 0
        assert raw.where(bad).exceptAll(quarantine).count() == 0


def test_upsert_jobs_merge_into_their_table(spark, sf_tiny, tmp_path):
    """Running again changes nothing, part of a feed changes only its own
    partitions, and batches in any order give the same table."""
    import os
    from cabflow.plans import batch
    from cabflow.sources.tables import read_table
    for job, name in ((batch.latest_fare_per_ride, "taxi_fares"), (batch.assemble_trips, "taxi_rides")):
        feed, cut = read_table(spark, sf_tiny, name), "2020-01-15"
        parts = {"old": feed.where(F.col("ingest_time") < cut), "new": feed.where(F.col("ingest_time") >= cut),
                 "one": feed.where(F.col("ride_id") == feed.first()["ride_id"])}
        for part, rows in parts.items():
            rows.write.parquet(str(tmp_path / part / f"{name}.parquet"))
        whole = job(spark, sf_tiny)
        out = str(tmp_path / name)
        for part in ("new", "old", "new"):
            got = job(spark, str(tmp_path / part), out_dir=out)
        assert got.count() == whole.count() and got.exceptAll(whole).count() == 0

        def files():
            return {os.path.join(d, f) for d, _, names in os.walk(out) for f in names if f.endswith(".parquet")}

        before = files()
        again = job(spark, str(tmp_path / "one"), out_dir=out)
        assert again.exceptAll(whole).count() == 0 and again.count() == whole.count()
        assert len({os.path.dirname(f) for f in files() ^ before}) == 1


def test_latest_row_reports_read_only_their_columns(spark, sf_tiny):
    from cabflow.plans import batch
    for job, unused in ((batch.trip_duration_quantiles, ["start_lon", "taxi_id"]),
                        (batch.hourly_tips, ["payment_type", "tolls", "taxi_id"])):
        plan = job(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
        read = plan[plan.index("ReadSchema"):]
        assert not any(c in read for c in unused)


def test_fare_history_is_the_same_for_batches_in_any_order(spark):
    # Tip 1 arrives at 0 and 2, tip 5 between them, and a copy of it at 3.
    rows = [fare(1, tip=tip, ingest=EPOCH + dt.timedelta(hours=h)) for h, tip in ((0, 1.0), (2, 1.0), (1, 5.0))]
    rows += [fare(2, pay=None, tip=float("nan"), ingest=EPOCH + dt.timedelta(hours=h)) for h in (0, 3)]
    first, last = fares_df(spark, [rows[0], rows[1], rows[3]]), fares_df(spark, [rows[2], rows[4]])

    def history(*batches):
        table = None
        for rows in batches:
            table = fare_ops.merge_fare_history(table, rows)
        return [(r["ride_id"], r["valid_from"].hour, r["valid_to"] and r["valid_to"].hour)
                for r in table.where("changed").orderBy("ride_id", "valid_from").collect()]

    whole = history(first.union(last))
    assert [(ride_id, to is None) for ride_id, _, to in whole] == [(1, False), (1, False), (1, True), (2, True)]
    assert whole == history(first, last) == history(last, first) == history(first, last, first)


def test_idle_gaps_reach_over_hours_and_belong_to_the_day_they_begin(spark):
    def at(hours):
        return EPOCH + dt.timedelta(hours=hours)

    rows = [ride(1, True, at(0), driver=7), ride(1, False, at(0.2), driver=7),
            ride(2, True, at(0.5), driver=7), ride(2, False, at(11), driver=7),
            ride(3, True, at(14), driver=7), ride(3, False, at(14), driver=7),      # over midnight; no time at all
            ride(4, False, at(1), driver=8)]
    got = sessions.longest_idle_gaps(rides_df(spark, rows + rows[:3])).collect()
    assert [(r["driver_id"], r["day"].day, r["minutes"]) for r in got] == [(7, 1, 180.0)]


def test_a_ride_is_under_way_until_the_minute_it_ends(spark):
    def at(seconds):
        return EPOCH + dt.timedelta(seconds=seconds)

    rows = [ride(1, True, at(0), taxi=1), ride(1, False, at(120), taxi=1),
            ride(2, True, at(30), taxi=1), ride(2, False, at(61), taxi=1),
            ride(3, True, at(90), taxi=2), ride(3, False, at(10), taxi=2), ride(4, True, at(0), taxi=3)]
    got = trips.rides_under_way(rides_df(spark, rows)).orderBy("minute").collect()
    assert [(r["rides"], r["cabs"]) for r in got] == [(1, 1), (2, 1)]
