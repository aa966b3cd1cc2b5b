import numpy as np

import collection
from colonyframe.plans import recognition
from conftest import png


def plate(spark_rows, folder, stem, kinds):
    """A made-up plate: each colony is a square of its class's colour."""
    colours = {"red": (250, 10, 10), "blue": (10, 10, 250), "pale": (200, 200, 200)}
    boxes = [collection.box(i, 10 * i, 2, 8, 8, kind) for i, kind in enumerate(kinds)]

    def pixel(x, y, c):
        i = x // 10
        inside = i < len(kinds) and 2 <= y < 10 and x % 10 < 8
        return colours[kinds[i]][c] - (x + y) % 3 if inside else 90

    path, content = f"{collection.ROOT}{folder}/{stem}", collection.doc(1, boxes)
    spark_rows += [(f"{path}.jpg", collection.T0, 9, png(40, 12, 3, pixel)), (f"{path}.json", collection.T0, len(content), content)]


def test_colonies_are_judged_by_models_of_other_plates(spark):
    rows = []
    for i in range(9):
        plate(rows, "p", i, [("red", "blue", "pale")[(i + k) % 3] for k in range(4)])
    plate(rows, "q", 0, ["red"])  # a second file of plate 0
    found = recognition.recognise_colonies(spark.createDataFrame(rows, collection.SCHEMA), num_trees=10)
    assert found.columns == ["class", "crops", "correct", "accuracy"]
    assert sorted(map(tuple, found.collect())) == [("blue", 12, 12, 1.0), ("pale", 12, 12, 1.0), ("red", 13, 13, 1.0)]


def test_a_single_plate_cannot_be_judged(spark):
    rows = []
    plate(rows, "p", 1, ["red", "blue"])
    plate(rows, "q", 1, ["red"])
    found = recognition.recognise_colonies(spark.createDataFrame(rows, collection.SCHEMA))
    assert sorted(map(tuple, found.collect())) == [("blue", 1, 0, 0.0), ("red", 2, 0, 0.0)]
    plate(rows, "p", 2, ["red"])  # now each plate has another: red is all that plate 2 can teach
    found = recognition.recognise_colonies(spark.createDataFrame(rows, collection.SCHEMA))
    assert {r["class"]: r.correct for r in found.collect()}["red"] >= 2
    assert recognition.recognise_colonies(spark.createDataFrame(rows[:1], collection.SCHEMA)).count() == 0


def test_features_read_only_what_lies_inside():
    image = np.full((10, 20, 3), 100, np.uint8)
    whole = dict(zip(recognition.FEATURES, recognition.crop_features(image, 0, 0, 20, 10), strict=True))
    assert whole["red_mean"] == whole["blue_0"] == whole["green_15"] == 100 and whole["red_spread"] == 0
    half = dict(zip(recognition.FEATURES, recognition.crop_features(image[:, :, :1], 10, 0, 20, 10), strict=True))
    assert half["red_mean"] == 50 and half["blue_0"] == 100 and half["blue_3"] == 0
    assert recognition.crop_features(image, -10**9, -10**9, 2 * 10**9, 2 * 10**9)[2:5] != [100] * 3
    assert not any(recognition.crop_features(image, 50, 50, 4, 4)[2:])
