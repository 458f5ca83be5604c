import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tabforge.plans import streams, words
from tabforge.streaming.jobs import (ingested_models, published_word_counts, run_listing_ingest,
                                     run_word_count)


def _write_parts(df, folder, parts):
    for i, part in enumerate(parts):
        df.where(part).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))


def test_word_count_stream_resumes_without_double_counting(spark, sf0001):
    lines = spark.read.parquet(os.path.join(sf0001, "text_lines.parquet"))
    files = [r.file_name for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    half = files[: len(files) // 2]
    work = tempfile.mkdtemp(prefix="wc-stream-")
    src = os.path.join(work, "in")
    os.makedirs(src)
    ckpt, pub = os.path.join(work, "ckpt"), os.path.join(work, "pub")
    _write_parts(lines, os.path.join(src, "a"), [F.col("file_name").isin(half)])
    run_word_count(spark, os.path.join(src, "*", "*"), ckpt, pub, files_per_batch=1)
    _write_parts(lines, os.path.join(src, "b"), [~F.col("file_name").isin(half)])
    run_word_count(spark, os.path.join(src, "*", "*"), ckpt, pub, files_per_batch=1)
    # A restart with nothing new must not change anything.
    run_word_count(spark, os.path.join(src, "*", "*"), ckpt, pub, files_per_batch=1)
    got = {r.word: r["count"] for r in published_word_counts(spark, pub).collect()}
    want = {r.word: r["count"] for r in words.word_counts(lines).collect()}
    assert got == want


def test_listing_stream_keeps_first_arrival(spark):
    t0 = dt.datetime(2024, 1, 1)
    # Made-up feed lines for the test: the same model arrives in three files;
    # the earliest arrival must win even though a later file sorts first.
    rows = [
        ("z.csv", "csv", 1, t0, "car_model,year_of_manufacture,price,fuel"),
        ("z.csv", "csv", 2, t0, "Alpha,2001,1.015,Petrol"),
        ("z.csv", "csv", 3, t0, "Beta,2002,2.675,Diesel"),
        ("a.json", "json", 1, t0 + dt.timedelta(days=1), '{"car_model": "Alpha", "price": 9.0}'),
        ("a.json", "json", 2, t0 + dt.timedelta(days=1), '{"car_model": "Gamma", "price": 3.0}'),
        ("a.json", "json", 3, t0 + dt.timedelta(days=1), '{"car_model": "Trunc'),
        ("b.xml", "xml", 1, t0 + dt.timedelta(days=2), "<cars>"),
        ("b.xml", "xml", 2, t0 + dt.timedelta(days=2), "<car><car_model>Gamma</car_model><price>1</price></car>"),
        ("b.xml", "xml", 3, t0 + dt.timedelta(days=2), "<car><car_model/><price>4</price></car>"),
        ("b.xml", "xml", 4, t0 + dt.timedelta(days=2), "</cars>"),
    ]
    feed = spark.createDataFrame(rows, "feed_file string, fmt string, line_no int, landed_at timestamp, record string")
    work = tempfile.mkdtemp(prefix="car-stream-")
    src, ckpt, table, rej = (os.path.join(work, p) for p in ("in", "ckpt", "table", "rejects"))
    _write_parts(feed, os.path.join(src, "f1"), [F.col("feed_file") == "z.csv"])
    run_listing_ingest(spark, os.path.join(src, "*", "*"), ckpt, table, rej, files_per_batch=1)
    _write_parts(feed, os.path.join(src, "f2"), [F.col("feed_file") == "a.json"])
    _write_parts(feed, os.path.join(src, "f3"), [F.col("feed_file") == "b.xml"])
    run_listing_ingest(spark, os.path.join(src, "*", "*"), ckpt, table, rej, files_per_batch=1)
    got = {r.car_model: (r.price, r.fuel) for r in ingested_models(spark, table).collect()}
    assert got == {"Alpha": (1.01, "Petrol"), "Beta": (2.68, "Diesel"), "Gamma": (3.0, None), None: (4.0, None)}
    bad = spark.read.parquet(rej).collect()
    assert [(r.feed_file, r.line_no) for r in bad] == [("a.json", 3)]


def test_listing_stream_waits_for_late_headers(spark):
    t0 = dt.datetime(2024, 1, 1)
    # Made-up feed lines for the test: one file's header comes before its lines, one's after them, one's never.
    batches = [
        [("early.csv", "csv", 1, t0, "price,car_model,year_of_manufacture,fuel"), ("late.csv", "csv", 2, t0, "Beta,2002,2.5,Diesel"),
         ("never.csv", "csv", 2, t0, "Delta,2002,2.5,Diesel"), ("bad.json", "json", 1, t0, "{")],
        [("early.csv", "csv", 2, t0, "1.5,Alpha,2001,Petrol"), ("late.csv", "csv", 3, t0, "too,short")],
        [("late.csv", "csv", 1, t0, "car_model,year_of_manufacture,price,fuel")],
    ]
    work = tempfile.mkdtemp(prefix="car-stream-")
    src, ckpt, table, rej = (os.path.join(work, p) for p in ("in", "ckpt", "table", "rejects"))
    for i, rows in enumerate(batches):
        feed = spark.createDataFrame(rows, "feed_file string, fmt string, line_no int, landed_at timestamp, record string")
        feed.coalesce(1).write.parquet(os.path.join(src, f"f{i}"))
        run_listing_ingest(spark, os.path.join(src, "*"), ckpt, table, rej)
    assert {r.car_model: r.price for r in ingested_models(spark, table).collect()} == {"Alpha": 1.5, "Beta": 2.5}
    assert {(r.feed_file, r.line_no) for r in spark.read.parquet(rej).collect()} == {("bad.json", 1), ("late.csv", 3)}
    assert [r.feed_file for r in spark.read.parquet(f"{ckpt}/waiting/batch=2").collect()] == ["never.csv"]


def test_named_runs_resume(spark, sf0001):
    base = tempfile.mkdtemp(prefix="tables-")
    tables = {"text_lines": ("value", streams.word_count_stream), "car_feed_records": ("record", streams.car_feed_stream_ingest)}
    for name, (column, query) in tables.items():
        rows = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        for half in range(2):
            part = rows.where(F.pmod(F.hash(column), F.lit(2)) == half).coalesce(1)
            part.write.mode("append").parquet(os.path.join(base, f"{name}.parquet"))
            resumed = query(spark, base, run="nightly")
        key = resumed.columns[0] if name == "car_feed_records" else "*"
        assert sorted(map(str, resumed.select(key).collect())) == sorted(map(str, query(spark, base).select(key).collect()))
