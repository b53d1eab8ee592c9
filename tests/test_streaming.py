"""Streaming jobs over small feeds made up for these tests, started anew for each arrival."""

import datetime as dt
import os

import pytest

from mise.operators.uploads import MERGED_COLUMNS, merge_uploads
from mise.session import materialize, scratch_tables
from mise.sources.recipes import UPLOADS_SCHEMA
from mise.streaming import uploads as streams
from oracle_support import normalized

DAY = dt.datetime(2024, 3, 1)


def upload(upload_id, recipe, day, cuisine="thai"):
    at = DAY + dt.timedelta(days=day)
    return (upload_id, recipe, cuisine, "['rice']", at, at)


@pytest.fixture
def feed(spark, tmp_path):
    source = str(tmp_path / "source")

    def arrive(rows, *starts):
        spark.createDataFrame(rows, UPLOADS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        for start in starts:
            query = start(streams.read_upload_stream(spark, source))
            query.processAllAvailable()
            query.stop()

    return arrive


def test_first_deliveries_that_come_too_late_are_found(spark, tmp_path, feed):
    once, late = str(tmp_path / "once"), str(tmp_path / "late")

    def dedupe(stream):
        return streams.start_dedupe(stream, once, str(tmp_path / "c1"))

    def log(stream):
        return streams.start_late_log(stream, late, str(tmp_path / "c2"))

    feed([upload(1, 1, 0), upload(2, 2, 5)], dedupe, log)
    feed([upload(3, 3, 6)], dedupe, log)
    # Upload 4 was never seen before; upload 1 was.
    feed([upload(4, 4, 1), upload(4, 4, 1), upload(1, 1, 0), upload(5, 5, 6)], dedupe, log)
    feed([], dedupe, log)
    stored = spark.read.parquet(once)
    assert sorted(r.upload_id for r in stored.collect()) == [1, 2, 3, 5]
    missed = streams.missed_uploads(streams.read_appended_epochs(spark, os.path.join(late, "rows")), stored)
    assert [r.upload_id for r in missed.collect()] == [4]


def test_a_batch_rewrites_only_the_buckets_it_changes(spark, tmp_path, feed):
    table = str(tmp_path / "table")
    rows = [(i, "thai", "['rice']", "export", None, None) for i in [None, *range(100)]]
    types = "id bigint, cuisine string, ingredients string, source string, upload_id bigint, event_time timestamp"
    base = spark.createDataFrame(rows, types)

    def upsert(stream):
        return streams.start_upsert(stream, base, table, str(tmp_path / "checkpoint"), buckets=16)

    batches = [[upload(1, 7, 1, "greek")], [upload(2, 7, 0, "late"), upload(3, 500, 1)], [], [upload(4, 7, 1, "irish")]]
    for batch in batches:
        feed(batch, upsert)
    expected = merge_uploads(base, spark.createDataFrame(sum(batches, []), UPLOADS_SCHEMA))
    found = streams.read_merged_table(spark, table)
    assert found.columns == MERGED_COLUMNS
    assert normalized(found.collect()) == normalized(expected.collect())
    written = [len([b for b in os.listdir(os.path.join(table, e)) if b.startswith("bucket=")]) for e in sorted(os.listdir(table))]
    assert written[0] > 10 and all(n <= 2 for n in written[1:])


def test_tables_needed_on_the_way_are_deleted(spark):
    kept = materialize(spark.range(3), "kept")
    with scratch_tables(spark):
        outer = materialize(spark.range(4), "outer")
        with scratch_tables(spark):
            inner = materialize(spark.range(5), "inner").inputFiles()
        assert outer.count() == 4
        outer = outer.inputFiles()
    assert kept.count() == 3
    assert not any(os.path.exists(f.removeprefix("file://")) for f in [*inner, *outer])
