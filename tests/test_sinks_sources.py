import io
import os
import tracemalloc

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType
from colonyframe.sinks.tables import write_table
from colonyframe.sources import files as file_sources
from colonyframe.sources import storage


def test_scan_and_list(spark, scratch):
    for rel in ("a/1.json", "a/1.jpg", "a/._2.jpg", "b/c/3.JPG", "b/c/3.json.bak"):
        os.makedirs(os.path.dirname(os.path.join(scratch, rel)), exist_ok=True)
        with open(os.path.join(scratch, rel), "wb") as f:
            f.write(b"x")
    rows = [("file:" + os.path.join(scratch, r), None, 1, b"x") for r in
            ("a/1.json", "a/1.jpg", "a/._2.jpg", "b/c/3.JPG", "b/c/3.json.bak")]
    listing = spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")
    names = sorted(r.path.rsplit("/", 1)[1] for r in file_sources.scan_files(listing, "*.jpg").collect())
    assert names == ["._2.jpg", "1.jpg"]
    assert [r.path.rsplit("/", 1)[1] for r in file_sources.list_files(listing).collect()] == ["1.json"]
    scanned = file_sources.read_collection(spark, "file:" + scratch, "*.json")
    assert [r.path.rsplit("/", 1)[1] for r in scanned.select("path").collect()] == ["1.json"]


def test_store_round_trip_lists_hidden_and_empty_files(spark, scratch):
    rows = [("file:/data/plates/a/._1.jpg", None, 3, b"abc"), ("file:/data/plates/.DS_Store", None, 0, b""),
            ("file:/data/plates/b/_x/2.json", None, 2, b"{}")]
    files = spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")
    got = {r.key: (r.length, r.same) for r in
           storage.round_trip(files, "file:" + scratch, "file:/data/plates/").collect()}
    assert got == {"a/._1.jpg": (3, True), ".DS_Store": (0, True), "b/_x/2.json": (2, True)}
    opts = storage.storage_options("http://store:9000", page_size=500)
    assert opts["fs.s3a.endpoint"] == "http://store:9000" and opts["fs.s3a.paging.maximum"] == "500"
    assert opts["fs.s3a.path.style.access"] == "true"


def test_write_jobs_under_configured_root(spark, scratch, data_dir):
    from colonyframe import jobs

    spark.conf.set("spark.colonyframe.outputRoot", scratch)
    try:
        written = {r.key: r.written for r in jobs.write_files(spark, f"{data_dir}/sf0.01").collect()}
        for key, n in written.items():
            assert n is not None and os.path.getsize(os.path.join(scratch, "mirror", key)) == n
        notes = jobs.write_annotations(spark, f"{data_dir}/sf0.01").collect()
        for r in notes:
            with open(os.path.join(scratch, "annotations", r.key), encoding="utf-8") as f:
                assert f.read() == r.text
    finally:
        spark.conf.unset("spark.colonyframe.outputRoot")
