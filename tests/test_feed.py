"""Upload merging, redelivery removal, lateness and sketches, against brute force."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from mise.functions.days import utc_day
from mise.operators import approx, uploads
from mise.sources.recipes import read_recipes, read_uploads

T0 = dt.datetime(2026, 1, 1)


def _feed(spark, rows):
    return spark.createDataFrame(
        rows, "upload_id long, id long, cuisine string, ingredients string, event_time timestamp, arrival_time timestamp"
    )


def _upload(uid, rid, cuisine, event_hours, delay_hours=0.0):
    """A made-up upload row for the tests."""
    event = T0 + dt.timedelta(hours=event_hours)
    return (uid, rid, cuisine, f"['{cuisine}']" if cuisine else None, event, event + dt.timedelta(hours=delay_hours))


def test_merge_latest_event_wins_and_is_idempotent(spark):
    recipes = spark.createDataFrame(
        [(0, 1, "a", "['x']"), (1, 1, "b", "['y']"), (2, 2, "c", "['z']")], "_c0 long, id long, cuisine string, ingredients string"
    )
    feed = _feed(spark, [
        _upload(10, 1, "late", 5),
        _upload(11, 1, "early", 1),
        _upload(12, 3, "new", 2),
        _upload(13, 3, "tie_high", 2),
        _upload(14, 2, None, 0),
    ])
    base = uploads.export_table(recipes)
    merged = uploads.merge_uploads(base, feed)
    got = {r.id: (r.cuisine, r.source, r.upload_id) for r in merged.collect()}
    assert got == {1: ("late", "upload", 10), 2: (None, "upload", 14), 3: ("tie_high", "upload", 13)}
    twice = uploads.merge_uploads(merged, feed)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, merged.collect()))
    in_batches = uploads.merge_uploads(uploads.merge_uploads(base, feed.where("upload_id >= 12")), feed.where("upload_id < 12"))
    assert sorted(map(tuple, in_batches.collect())) == sorted(map(tuple, merged.collect()))
    export_only = {r.id: r.cuisine for r in base.collect()}
    assert export_only == {1: "b", 2: "c"}


def test_late_report_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for uid in range(300):
        event = rnd.uniform(0, 24 * 20)
        delay = rnd.choice([0.01, 0.2, 2.0, 30.0, 200.0])
        rows.append(_upload(uid, uid % 17, "x", event, delay))
    rows += rows[:20]
    report = {r.day: r for r in uploads.late_upload_report(_feed(spark, rows).repartition(5)).collect()}
    distinct = {r[0]: r for r in rows}
    expected = {}
    max_event_before = None
    for uid in sorted(distinct):
        _, _, _, _, event, arrival = distinct[uid]
        day = arrival.date()
        e = expected.setdefault(day, [0, 0, 0.0, 0])
        delay = (arrival - event).total_seconds()
        e[0] += 1
        e[1] += delay > 3600
        e[2] = max(e[2], delay)
        e[3] += max_event_before is not None and event < max_event_before
        max_event_before = event if max_event_before is None else max(max_event_before, event)
    assert set(report) == set(expected)
    for day, (n, late, biggest, out_of_order) in expected.items():
        r = report[day]
        assert (r.uploads, r.late, r.out_of_order) == (n, late, out_of_order)
        assert abs(r.max_delay_seconds - biggest) < 1e-3


def test_dedupe_keeps_one_row_per_upload(spark, small_tables):
    feed = read_uploads(spark, small_tables)
    deduped = uploads.dedupe_redeliveries(feed)
    assert deduped.count() == feed.select("upload_id").distinct().count()


def test_heavy_hitters_within_bounds(spark, small_tables):
    from mise.operators.records import with_tokens

    parsed = with_tokens(read_recipes(spark, small_tables))
    exploded = parsed.select(F.explode("tokens").alias("t"))
    total = exploded.count()
    exact = {r.t: r["count"] for r in exploded.groupBy("t").count().collect()}
    found = {r.ingredient: r.estimated_occurrences for r in approx.heavy_hitters(parsed).collect()}
    for token, n in exact.items():
        if n > 0.01 * total:
            assert token in found
    for token, estimate in found.items():
        assert exact[token] >= 0.009 * total
        assert abs(estimate - exact[token]) <= 0.001 * total


def test_distinct_and_quantiles_within_bounds(spark, small_tables):
    from mise.operators.records import labelled_records, with_tokens

    parsed = with_tokens(read_recipes(spark, small_tables))
    est = {r.cuisine: r.distinct_ingredients for r in approx.approx_distinct_tokens(parsed).collect()}
    exact_all = parsed.select(F.explode("tokens")).distinct().count()
    assert abs(est[None] - exact_all) <= 0.05 * exact_all
    records = labelled_records(read_recipes(spark, small_tables))
    lengths = {}
    for r in records.select("cuisine", F.size("tokens").alias("n")).collect():
        lengths.setdefault(r.cuisine, []).append(r.n)
    for r in approx.approx_length_quantiles(records).collect():
        values = sorted(lengths[r.cuisine])
        n = len(values)
        below = sum(v < r.items for v in values)
        at_most = sum(v <= r.items for v in values)
        assert below - 0.01 * n <= r.q * n <= at_most + 0.01 * n + 1


def test_days_are_utc_in_any_session(spark):
    frame = spark.sql("SELECT timestamp_micros(1767225600000000) AS t")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert str(frame.select(utc_day("t")).first()[0]) == "2026-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
