import json

import numpy as np
import pytest

from colonyframe.plans import crops
from colonyframe.streaming.samples import LISTING_SCHEMA
from conftest import png


def _box(number, kind, x, y, width, height):
    return {"id": number, "class": kind, "x": x, "y": y, "width": width, "height": height}


@pytest.fixture()
def plates(spark):
    """Made-up plates: one filed twice, one gray, one with a broken image."""
    first = {"sample_id": 1, "labels": [_box(1, "A", -1, 0, 3, 2), _box(2, "B ", 1.5, 0.5, 2, 2), _box(3, "A", 50, 50, 2, 2)]}
    second = {"labels": [_box(1, "A", 0, 0, 2, 2), _box(2, "A", 0, 0, 0, 5)]}
    broken = {"sample_id": 3, "labels": [_box(1, "C", 0, 0, 1, 1)]}
    colour = png(6, 5)
    rows = []
    for name, note, image in (("a/1", first, colour), ("a/copy/1", first, colour), ("a/2", second, png(4, 4, 1)),
                              ("a/3", broken, colour[:60]), ("a/4", {"sample_id": 4, "labels": None}, colour)):
        text = json.dumps(note).encode()
        rows += [(f"file:/p/{name}.json", None, len(text), text), (f"file:/p/{name}.jpg", None, len(image), image)]
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def test_class_balance_counts_files(plates):
    got = {r["class"]: (r.crops, r.weight) for r in crops.class_balance(plates).collect()}
    assert got == {"A": (2, 0.75), "B ": (1, 1.5)}  # the copy shares its files; plate 2 has no sample_id
    assert crops.class_balance(plates.limit(0)).count() == 0


def test_crop_statistics_equal_plain_pixels(plates):
    def value(x, y, c, width, height):
        return (7 * x + 13 * y + 31 * c) % 256 if 0 <= x < width and 0 <= y < height else 0

    def pixels(size, channels, x, y, width, height):
        return [[value(i, j, c, *size) for c in channels] for j in range(y, y + height) for i in range(x, x + width)]

    rgb, gray = (0, 1, 2), (0, 0, 0)
    expected = {
        "A": 2 * (pixels((6, 5), rgb, -1, 0, 3, 2) + pixels((6, 5), rgb, 50, 50, 2, 2)) + pixels((4, 4), gray, 0, 0, 2, 2),
        "B ": 2 * pixels((6, 5), rgb, 2, 0, 2, 2)}
    got = {r["class"]: r for r in crops.crop_statistics(plates).collect()}
    assert got.keys() == expected.keys()
    for kind, listed in expected.items():
        r = got[kind]
        assert r.pixels == len(listed)
        assert np.allclose([r.red_mean, r.green_mean, r.blue_mean], np.mean(listed, axis=0))
        assert np.allclose([r.red_std, r.green_std, r.blue_std], np.std(listed, axis=0))
    assert crops.crop_statistics(plates.limit(0)).count() == 0
