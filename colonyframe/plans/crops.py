"""What a classification training needs to know about the crops: how many each class has, and their colours."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colonyframe import codec
from colonyframe.operators import images, pixels
from colonyframe.operators.samples import good_samples
from colonyframe.plans.datasets import usable_and_rejected
from colonyframe.session import ship_package

#: Channels in the order of decoded pixels.
_CHANNELS = ("blue", "green", "red")
_SUM_TYPE = pa.decimal128(28)
_SUMS = ("pixels", *(f"{c}_{kind}" for kind in ("sum", "squares") for c in _CHANNELS))


def class_balance(files: DataFrame) -> DataFrame:
    """``class, crops, weight``: the crop files each class has after a build, and its inverse-frequency weight.

    Labels with the same class, ``sample_id`` and ``id`` share a file; those that lack one of them have none.
    Weights of all files add up to the number of files. A class without files has no row.
    """
    named = good_samples(files, check_unsafe_class=True).select("sample_id", F.explode("labels").alias("label"))
    keys = named.select("label.class", "sample_id", "label.id").dropna().distinct()
    counts = keys.groupBy("class").agg(F.count("*").alias("crops"))
    everything = Window.partitionBy()  # one row a class by now
    return counts.select("class", "crops", (F.sum("crops").over(everything) / (F.count("*").over(everything) * F.col("crops")))
                         .cast("double").alias("weight"))


def box_sums(image: np.ndarray, x: int, y: int, width: int, height: int) -> list[int]:
    """Pixels of a box, then sums and sums of squares of its channels. Outside the image all is black."""
    part = image[max(y, 0):max(y + height, 0), max(x, 0):max(x + width, 0), :3].astype(np.int64)
    sums = [*part.sum(axis=(0, 1)), *(part * part).sum(axis=(0, 1))]
    if len(sums) == 2:  # gray
        sums = [sums[0]] * 3 + [sums[1]] * 3
    return [width * height, *map(int, sums)]


def _crop_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            if row["data"] is None:
                continue
            image = pixels.from_bytes(row["data"], row["width"], row["height"], row["n_channels"])
            found = []
            for label in row["labels"] or []:
                box = [round(label[k]) for k in ("x", "y", "width", "height")]
                if 0 < min(box[2:]):
                    found.append((label["class"], *map(Decimal, box_sums(image, *box))))
            columns = zip(*found, strict=True) if found else [[]] * (len(_SUMS) + 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, _SUM_TYPE if i else pa.string()) for i, c in enumerate(columns)], ["class", *_SUMS])


def crop_statistics(files: DataFrame) -> DataFrame:
    """``class, pixels`` and mean and standard deviation of red, green and blue over all crops of each class.

    Boxes are rounded to whole pixels; what lies outside the image is black and counts. Boxes without pixels
    give nothing.
    """
    ship_package(files.sparkSession)
    codec.register(files.sparkSession)
    usable, _ = usable_and_rejected(files, check_unsafe_class=True)

    def sums(stretch: images.Stretch | None) -> DataFrame:
        joined = images.join_images(usable.select("path", "labels", "image_path"), files, stretch)
        decoded = joined.select("labels", codec.decode_image(F.col("content")).alias("image")).select(
            "labels", "image.width", "image.height", "image.n_channels", "image.data")
        found = decoded.mapInArrow(_crop_sums, ", ".join(["class string", *(f"{c} decimal(28,0)" for c in _SUMS)]))
        return found.where("class is not null").groupBy("class").agg(*(F.sum(c).alias(c) for c in _SUMS))

    total = images.by_stretch(files, sums).groupBy("class").agg(*(F.sum(c).alias(c) for c in _SUMS))
    n = F.col("pixels")

    def spread(channel: str):  # from whole numbers, so that flat colours give 0
        return F.sqrt((n * F.col(f"{channel}_squares") - F.col(f"{channel}_sum") * F.col(f"{channel}_sum")).cast("double")) / n.cast("double")

    order = _CHANNELS[::-1]
    return total.select("class", n.cast("bigint").alias("pixels"),
                        *((F.col(f"{c}_sum").cast("double") / n.cast("double")).alias(f"{c}_mean") for c in order),
                        *(spread(c).alias(f"{c}_std") for c in order))
