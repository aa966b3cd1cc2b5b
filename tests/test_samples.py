import os

import collection
from colonyframe.operators import labels, samples
from colonyframe.plans import reports

EXPECTED = {
    "bright/1.json": (None, 3), "vague/rescan 2.json.d/2.json": (None, 0), "dark/3.json": (None, 0),
    "dark/4.json": ("null_labels", 0), "dark/5.json": ("missing_field", 0),
    "dark/6.json": ("unsafe_class", 0), "bright/7.json": ("bad_json", 0),
    "bright/8.json": ("bad_json", 0), "bright/9.json": ("bad_json", 0),
    "bright/10.json": ("bad_image", 0), "bright/11.json": ("bad_image", 0),
    "bright/12.json": ("missing_image", 0), "bright/14.json": ("missing_image", 0),
    "lower/15.json": (None, 1),
}


def rel(p):
    return p[len(collection.ROOT):]


def test_outcomes_follow_reason_order(spark):
    got = {rel(r.path): (r.reason, r.boxes)
           for r in samples.sample_outcomes(collection.frame(spark)).collect()}
    assert got == EXPECTED


def test_pairing_is_exact_and_anchored(spark):
    files = collection.frame(spark)
    pairs = {rel(r.json_path): rel(r.image_path) for r in samples.pair_samples(files).collect()}
    assert pairs["vague/rescan 2.json.d/2.json"] == "vague/rescan 2.json.d/2.jpg"
    assert "bright/14.json" not in pairs and "bright/12.json" not in pairs
    missing = {rel(r.path) for r in samples.missing_images(files).collect()}
    assert missing == {"bright/12.json", "bright/14.json"}
    orphans = {rel(r.path) for r in samples.orphan_images(files).collect()}
    assert orphans == {"bright/13.jpg", "lower/._16.jpg"}


def test_rescale_truncates_each_field_toward_zero(spark):
    rows = {(rel(r.path), r.position): r for r in labels.rescale_boxes(collection.frame(spark), (32, 24)).collect()}
    one = rows[("bright/1.json", 1)]
    assert (one.x, one.y, one.width, one.height) == (2, 2, 4, 4)
    third = rows[("bright/1.json", 3)]
    # x = -3 halves to -1 (not -2), width 1 halves to 0, y = 2.5 halves to 1
    assert (third.x, third.y, third.width, third.height) == (-1, 1, 0, 2)


def test_replaced_document_keeps_keys_and_layout(spark):
    docs_ = {rel(r.path): r.document for r in labels.replace_labels(collection.frame(spark), (32, 24)).collect()}
    text = docs_["bright/1.json"]
    assert '"note": "caf\\u00e9"' in text and text.startswith("{\n    \"background\"")
    assert '"labels": [\n        {\n            "id": 1,\n            "class": "E.coli",' in text
    assert not text.endswith("\n")
    assert '"labels": []' in docs_["vague/rescan 2.json.d/2.json"]


def test_reports_on_made_up_collection(spark):
    files = collection.frame(spark)
    summary = reports.run_summary(files).first()
    assert (summary.planned, summary.succeeded, summary.failed) == (14, 4, 10)
    top = reports.error_sample(files).collect()
    assert [r.rank for r in top] == [1, 2, 3, 4, 5]
    assert [rel(r.path) for r in top] == sorted(rel(p) for p, v in
                                                 [(collection.ROOT + k, v) for k, v in EXPECTED.items()]
                                                 if v[0])[:5]
    issues = {(rel(r.path), r.issue): r.n for r in reports.validate_dataset(files).collect()}
    assert issues[("bright/1.json", "out_of_bounds")] == 2
    assert issues[("bright/1.json", "undeclared_class")] == 1
    assert issues[("lower/15.json", "sample_id_mismatch")] == 1
    assert issues[("bright/13.jpg", "orphan_image")] == 1
    # colonies_number -1 agrees with an empty box list
    assert ("dark/3.json", "count_mismatch") not in issues
    oob = {(rel(r.path), r.position): r.outside for r in reports.boxes_out_of_bounds(files).collect()}
    # box 3 spans x = -3..-2: it shares no pixel with the image
    assert oob == {("bright/1.json", 2): "partly", ("bright/1.json", 3): "wholly"}


def test_outcomes_do_not_depend_on_partitioning(spark):
    files = collection.frame(spark)
    base = sorted(samples.sample_outcomes(files).select("path", "reason", "boxes").collect())
    for parts in (1, 3, 11):
        again = samples.sample_outcomes(files.repartition(parts)).select("path", "reason", "boxes")
        assert sorted(again.collect()) == base


def test_duplicate_keys_are_reported_before_writing(spark):
    rows = collection.rows() + [
        # the same stem in a second folder, and a second sample claiming sample_id 1
        (collection.ROOT + "copy/1.json", collection.T0, 10, collection.doc(1, [collection.box(1, 0, 0, 2, 2)])),
    ]
    files = spark.createDataFrame(rows, collection.SCHEMA)
    dups = {r.key: r.n for r in reports.duplicate_output_keys(files).collect()}
    assert dups == {"segmentation/labels/1.json": 2, "crops/E.coli/1_1.jpg": 2}
    issues = {(rel(r.path), r.issue) for r in reports.validate_dataset(files).collect()}
    assert ("copy/1.json", "duplicate_stem") in issues and ("bright/1.json", "duplicate_stem") in issues
