import json
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

import collection
from colonyframe.operators import labels, records
from colonyframe.plans import reports


def rel(p):
    return p[len(collection.ROOT):]


def test_json_round_trip_is_lossless(spark):
    originals = {p: c for p, _, _, c in collection.rows() if p.endswith(".json")}
    for r in labels.json_round_trip(collection.frame(spark)).collect():
        try:
            expected = json.loads(originals[r.path].decode("utf-8"))
            ok = isinstance(expected, dict)
        except (UnicodeDecodeError, json.JSONDecodeError):
            ok = False
        assert r.ok == ok
        if ok:
            assert json.loads(r.text) == expected
        else:
            assert r.text is None


def test_box_level_views(spark):
    files = collection.frame(spark)
    boxes = {(rel(r.path), r.position): r for r in labels.explode_annotation_labels(files).collect()}
    assert boxes[("bright/1.json", 3)].y == 2.5 and boxes[("dark/5.json", 1)].x is None
    corners = {(rel(r.path), r.position): r for r in labels.box_corners(files).collect()}
    c = corners[("bright/1.json", 2)]
    assert (c.left, c.top, c.right, c.bottom) == (60, 40, 70, 50)
    assert corners[("dark/5.json", 1)].right is None and corners[("dark/5.json", 1)].bottom == 3
    keys = {(rel(r.path), r.position): r for r in labels.output_keys(files).collect()}
    k = keys[("lower/15.json", 1)]
    assert (k.crop_key, k.image_key, k.label_key) == ("crops/E.coli/99_1.jpg", "segmentation/images/15.jpg",
                                                      "segmentation/labels/15.json")
    states = {rel(r.path): (r.labels_state, r.n_labels) for r in labels.labels_or_empty(files).collect()}
    assert states["vague/rescan 2.json.d/2.json"] == ("absent", 0) and states["dark/4.json"] == ("null", 0)
    assert states["dark/3.json"] == ("empty", 0) and "bright/7.json" not in states


def test_collection_reports(spark):
    files = collection.frame(spark)
    inv = {rel(r.folder + "/") if r.folder.startswith(collection.ROOT) else r.folder: r
           for r in reports.collection_inventory(files).collect()}
    bright = inv["bright/"]
    assert (bright.json_files, bright.image_files, bright.other_files, bright.empty_files) == (8, 7, 1, 1)
    late = {rel(r.path): r.lag_seconds for r in reports.late_images(files).collect()}
    assert late == {"lower/15.json": 480.0}
    dups = {r.key: r.n for r in reports.duplicate_output_keys(files).collect()}
    assert dups == {}
    sizes = {(rel(r.folder + "/"), r.image_width, r.image_height): r.images
             for r in reports.image_size_profile(files).collect()}
    assert sizes[("bright/", 64, 48)] == 1 and sizes[("bright/", None, None)] == 2
    per_class = {r["class"]: (r.boxes, r.plates) for r in reports.class_box_summary(files, (32, 24)).collect()}
    # class text is counted as is, including a class that would be unsafe as a folder name
    assert per_class == {"E.coli": (3, 2), "S.aureus": (1, 1), "../x": (1, 1)}
    profile = {r["class"]: r for r in reports.box_size_profile(files).collect()}
    assert profile["E.coli"].tiny == 1 and profile["E.coli"].non_square == 1
    pct = {r["class"]: r for r in reports.box_size_percentiles(files).collect()}
    assert pct["S.aureus"].p50_width == 10.0
    msgs = {rel(r.path): r.message for r in reports.status_message(files).collect()}
    assert msgs["bright/1.json"] == "OK: 1" and msgs["dark/4.json"].startswith("ERROR en 4: ")


def test_map_records_turns_failures_into_rows(spark):
    files = collection.frame(spark).select("path", "length", "content")
    schema = T.StructType([T.StructField("kind", T.StringType()), T.StructField("boxes", T.IntegerType())])
    out = {rel(r.path): r for r in records.map_records(files, records.annotation_box_count, schema, "path").collect()}
    assert out["bright/1.json"].boxes == 3 and out["bright/1.json"].error is None
    assert out["bright/7.json"].kind is None and "JSONDecodeError" in out["bright/7.json"].error
    assert out["bright/1.jpg"].kind == "image"
    views = {"plates": collection.frame(spark)}
    n = records.sql_query(spark, "SELECT count(*) AS n FROM plates WHERE path LIKE '%.json'", views).first().n
    assert n == files.filter(F.col("path").endswith(".json")).count()


def test_reports_share_a_saved_decode(spark, scratch):
    from colonyframe.operators import samples

    files = collection.frame(spark)
    status = samples.save_image_status(files, os.path.join(scratch, "status"))
    for report in (reports.run_summary, reports.split_outcomes, reports.background_summary,
                   reports.validate_dataset, reports.boxes_out_of_bounds):
        assert sorted(report(files, status=status).collect()) == sorted(report(files).collect())
    assert sorted(reports.class_box_summary(files, status=status).collect()) == \
        sorted(reports.class_box_summary(files).collect())
