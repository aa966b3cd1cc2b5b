"""A small plate collection built by the tests: made-up annotations and synthetic images,
including the defects a real collection has."""

import datetime as dt
import json

from conftest import png

ROOT = "file:/data/plates/"
T0 = dt.datetime(2026, 2, 2, 12, 0, 0)


def doc(sample_id, labels, background="bright", classes=None, **extra):
    d = {"background": background, "classes": classes or ["E.coli"], "colonies_number": len(labels),
         "labels": labels, "sample_id": sample_id}
    d.update(extra)
    return json.dumps(d, indent=4, sort_keys=True).encode()


def box(i, x, y, w, h, cls="E.coli"):
    return {"class": cls, "height": h, "id": i, "width": w, "x": x, "y": y}


def rows():
    """(path, modification_time, length, content) rows of the made-up collection."""
    files = []

    def add(rel, content, minutes=0):
        files.append((ROOT + rel, T0 + dt.timedelta(minutes=minutes), len(content), content))

    # a good sample: 64 x 48 RGB image, boxes inside, partly outside, fractional
    add("bright/1.jpg", png(64, 48), 0)
    add("bright/1.json", doc(1, [box(1, 4, 4, 8, 8), box(2, 60, 40, 10, 10, "S.aureus"),
                                 box(3, -3, 2.5, 1, 5)], note="café"), 5)
    # good sample without labels key, grayscale image, in a folder named like a file
    add("vague/rescan 2.json.d/2.jpg", png(32, 32, 1), 0)
    add("vague/rescan 2.json.d/2.json",
        json.dumps({"background": "vague", "classes": [], "colonies_number": -1, "sample_id": 2}).encode(), 1)
    # empty labels, alpha image
    add("dark/3.jpg", png(40, 30, 4), 0)
    add("dark/3.json", doc(3, [], background="dark", colonies_number=-1), 1)
    # labels null
    add("dark/4.jpg", png(16, 16), 0)
    add("dark/4.json", b'{"labels": null, "sample_id": 4}', 1)
    # label without x
    add("dark/5.jpg", png(16, 16), 0)
    add("dark/5.json", json.dumps({"labels": [{"id": 1, "class": "E.coli", "y": 1, "width": 2,
                                               "height": 2}], "sample_id": 5}).encode(), 1)
    # unsafe class
    add("dark/6.jpg", png(16, 16), 0)
    add("dark/6.json", doc(6, [box(1, 1, 1, 4, 4, "../x")]), 1)
    # broken JSON, BOM, empty
    add("bright/7.jpg", png(16, 16), 0)
    add("bright/7.json", b'{"labels": [', 1)
    add("bright/8.jpg", png(16, 16), 0)
    add("bright/8.json", b"\xef\xbb\xbf" + doc(8, []), 1)
    add("bright/9.jpg", png(16, 16), 0)
    add("bright/9.json", b"", 1)
    # image that does not decode (truncated), an HTML error page
    add("bright/10.jpg", png(16, 16)[:-20], 0)
    add("bright/10.json", doc(10, [box(1, 1, 1, 2, 2)]), 1)
    add("bright/11.jpg", b"<html><body>503</body></html>", 0)
    add("bright/11.json", doc(11, []), 1)
    # annotation without image; image without annotation; upper-case extension
    add("bright/12.json", doc(12, []), 1)
    add("bright/13.jpg", png(8, 8), 0)
    add("bright/14.JPG", png(8, 8), 0)
    add("bright/14.json", doc(14, []), 1)
    # late image; sample_id differing from the stem; stray files
    add("lower/15.json", doc(99, [box(1, 0, 0, 4, 4)], background="lower-resolution"), 1)
    add("lower/15.jpg", png(20, 20), 9)
    add("lower/15.json.bak", doc(15, []), 1)
    add("lower/._16.jpg", b"\x00\x01garbage", 0)
    return files


SCHEMA = "path string, modification_time timestamp, length bigint, content binary"


def frame(spark):
    return spark.createDataFrame(rows(), SCHEMA)
