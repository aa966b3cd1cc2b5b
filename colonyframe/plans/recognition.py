"""Recognises colonies: a forest over the pixels of their crops, judged on plates that it has not seen."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colonyframe import codec
from colonyframe.functions import paths
from colonyframe.operators import images, pixels
from colonyframe.operators.ml import forest_model
from colonyframe.plans.datasets import usable_and_rejected
from colonyframe.session import checkpoint_dir, ship_package

#: A crop is seen as so many cells a side.
GRID = 4
_COLOURS = ("blue", "green", "red")
FEATURES = ("width", "height", *(f"{c}_{i}" for i in range(GRID * GRID) for c in _COLOURS),
            *(f"{c}_{kind}" for kind in ("mean", "spread") for c in _COLOURS))


def crop_features(image: np.ndarray, x: int, y: int, width: int, height: int) -> list[float]:
    """Size of a box, mean colour of each cell of a grid over it, and mean and spread of the whole.

    Only the part inside the image is read, however large the box. Outside it counts as black.
    """
    part = image[max(y, 0):max(y + height, 0), max(x, 0):max(x + width, 0), :3].astype(np.float64)
    if part.shape[2] == 1:
        part = np.repeat(part, 3, axis=2)
    rows = (np.arange(part.shape[0]) + max(y, 0) - y) * GRID // max(height, 1)
    columns = (np.arange(part.shape[1]) + max(x, 0) - x) * GRID // max(width, 1)
    cell = (rows[:, None] * GRID + columns).ravel()
    flat = part.reshape(-1, 3)
    area = max(width, 0) * max(height, 0) or 1
    sums = np.stack([np.bincount(cell, flat[:, c], GRID * GRID) for c in range(3)], axis=1)
    mean = flat.sum(axis=0) / area
    spread = np.sqrt(np.maximum((flat * flat).sum(axis=0) / area - mean * mean, 0))
    down, across = (np.diff(-(-np.arange(GRID + 1) * max(side, 0) // GRID)) for side in (height, width))
    sizes = np.maximum(np.outer(down, across), 1).reshape(-1, 1)
    return [width, height, *(sums / sizes).ravel(), *mean, *spread]


def _features_of_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            if row["data"] is None or not row["labels"]:
                continue
            image = pixels.from_bytes(row["data"], row["width"], row["height"], row["n_channels"])
            found = [crop_features(image, *(int(np.floor(b[k])) for k in ("x", "y", "width", "height"))) for b in row["labels"]]
            n = len(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["path"]] * n), pa.array(range(1, n + 1), pa.int32()), pa.array([b["class"] for b in row["labels"]]),
                 *(pa.array(c, pa.float64()) for c in zip(*found, strict=True))], ["path", "position", "class", *FEATURES])


def colony_features(files: DataFrame) -> DataFrame:
    """``path, position, class`` and ``FEATURES`` of every label of the good samples. Images are decoded where
    they are scanned, and only the features leave the task."""
    spark = files.sparkSession
    ship_package(spark)
    codec.register(spark)
    images.limit_arrow_batches(spark)
    usable, _ = usable_and_rejected(files, check_unsafe_class=True)

    def features(stretch: images.Stretch | None) -> DataFrame:
        joined = images.join_images(usable.select("path", "labels", "image_path"), files, stretch)
        decoded = joined.select("path", "labels", codec.decode_image(F.col("content")).alias("image")).select(
            "path", "labels", "image.width", "image.height", "image.n_channels", "image.data")
        return decoded.mapInArrow(_features_of_labels, ", ".join(
            ["path string", "position int", "class string", *(f"`{f}` double" for f in FEATURES)]))

    return images.by_stretch(files, features)


def _fold(crops: DataFrame, seed: int, folds: int) -> Column:
    """The fold of a crop's plate: which of ``folds`` equal parts of all plates' hashes it lies in. So two
    plates or more never share one fold."""
    place = F.xxhash64(F.lit(seed), paths.path_stem("path"))
    parts = F.percentile_approx("place", [i / folds for i in range(1, folds)], 10_000)
    cuts = crops.select(place.alias("place")).distinct().agg(parts).first()[0] or []
    return reduce(Column.__add__, [(place > cut).cast("int") for cut in cuts], F.lit(0))


def recognise_colonies(files: DataFrame, folds: int = 3, num_trees: int = 20, max_depth: int = 6, seed: int = 42) -> DataFrame:
    """``class, crops, correct, accuracy`` over all crops of good samples.

    Plates are dealt into ``folds``; each fold is judged by a model trained on the others, so no model sees a
    crop of a plate that it is judged on. Files of one name are one plate, whatever their folder. Where there
    is no other plate, every crop counts as wrong.
    """
    checkpoint_dir(files.sparkSession)
    # equal partitions in equal order, so that an equal seed draws the same rows for each tree
    n = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    features = colony_features(files).repartition(n, "path").sortWithinPartitions("path", "position").checkpoint()
    crops = features.withColumn("fold", _fold(features, seed, folds))
    judged = []
    for fold in range(folds):
        own, others = crops.where(F.col("fold") == fold), crops.where(F.col("fold") != fold)
        if own.isEmpty():
            continue
        if others.isEmpty():
            judged.append(own.select("class", F.lit(None).cast("string").alias("prediction")))
        else:
            model = forest_model(others, FEATURES, "class", num_trees, max_depth, seed)
            judged.append(model.transform(own).select("class", "prediction"))
    if not judged:
        judged = [crops.select("class", F.lit(None).cast("string").alias("prediction"))]
    counted = reduce(DataFrame.union, judged).groupBy("class").agg(
        F.count("*").alias("crops"), F.count_if(F.col("class") == F.col("prediction")).alias("correct"))
    return counted.withColumn("accuracy", F.col("correct") / F.col("crops"))
