import math
from pyspark.sql import functions as F

from colonyframe.functions import documents, paths
from colonyframe.sources.files import glob_regex


def test_path_functions(spark):
    rows = [("file:/d/rescan 2.json.d/7.json",), ("file:/d/a.json.bak",), ("/plain/x.jpg",),
            ("file:/d/name.JSON",)]
    df = spark.createDataFrame(rows, "path string").select(
        "path", paths.path_stem("path").alias("stem"), paths.sibling_path("path").alias("img"),
        paths.strip_scheme("path").alias("local"), paths.folder("path").alias("folder"))
    got = {r.path: r for r in df.collect()}
    a = got["file:/d/rescan 2.json.d/7.json"]
    assert (a.stem, a.img, a.local, a.folder) == ("7", "file:/d/rescan 2.json.d/7.jpg",
                                                  "/d/rescan 2.json.d/7.json", "file:/d/rescan 2.json.d")
    assert got["file:/d/a.json.bak"].stem == "a.json.bak" and got["file:/d/a.json.bak"].img is None
    assert got["/plain/x.jpg"].local == "/plain/x.jpg"
    assert got["file:/d/name.JSON"].stem == "name.JSON"


def test_output_keys_are_null_when_a_part_is_missing(spark):
    df = spark.createDataFrame([("E.coli", 7, 1), (None, 7, 1), ("E.coli", None, 1)],
                               "cls string, sid bigint, id int")
    keys = [r.k for r in df.select(paths.crop_key("cls", "sid", "id").alias("k")).collect()]
    assert keys == ["crops/E.coli/7_1.jpg", None, None]


def test_glob_matches_names_case_sensitively():
    import re

    rx = re.compile(glob_regex("*.jpg").replace(r"\z", r"\Z").replace("^(?s)", "(?s)^"))
    assert rx.match("._810004.jpg") and rx.match("1.jpg") and not rx.match("1.JPG")
    assert not rx.match("1.jpg.bak")


def test_document_checks(spark):
    # made-up annotation texts, some deliberately broken, for the parser checks
    texts = [b'{"labels": [{"id": 1, "class": "A", "x": 1.5, "y": 2, "width": 3, "height": 4}]}',
             b'{"labels": null}', b'{"sample_id": 1}', b'{"labels": []}', b'[1, 2]', b'',
             b'\xef\xbb\xbf{"a": 1}', b'{"a": ', b'{"a": "\xff"}', b'{"a": NaN}',
             b'{"labels": [{"id": 1, "class": "A", "y": 2, "width": 3, "height": 4}]}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, content binary")
    doc = documents.parse_document("content")
    got = df.select("i", doc.alias("d")).select(
        "i", F.col("d").isNotNull().alias("ok"), documents.labels_state(F.col("d")).alias("state"),
        F.coalesce(documents.lacks_field(documents.labels(F.col("d"))), F.lit(False)).alias("lacks")
    ).orderBy("i").collect()
    assert [r.ok for r in got] == [True, True, True, True, False, False, False, False, False, False, True]
    assert [r.state for r in got][:4] == ["present", "null", "absent", "empty"]
    assert [r.lacks for r in got] == [False] * 10 + [True]


def test_rewrite_document_layout():
    text = '{"b": 1, "a": "\u00e9", "labels": [{"x": 1}]}'
    out = documents.rewrite_document(text, '[{"id":1,"class":"A","x":0,"y":0,"width":1,"height":1}]')
    assert out.startswith('{\n    "b": 1,\n    "a": "\\u00e9",\n    "labels": [\n        {\n            "id": 1,')
    assert not out.endswith("\n")
