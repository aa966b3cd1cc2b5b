"""Image operators: decode, resize, crop and encode, distributed over the image rows.

Decoding and JPEG encoding run in the JVM (``colonyframe.codec``); resizing and cropping run in
``mapInArrow`` tasks with NumPy (``colonyframe.operators.pixels``). Images are processed one at a
time inside a task and Arrow batches are kept small, so a 4000 x 4000 plate (48 MB decoded) never
sits in memory next to thousands of others. Image bytes are never shuffled, decoded or not: the
annotations are broadcast to the scan of the images. Their total size is measured first, and a
collection with more than a broadcast may hold is worked through in stretches of its paths
(``stretches``), one broadcast after the other. A listing stored in few splits can be spread over
more tasks first (``spread``).
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from colonyframe import codec
from colonyframe.functions import documents as docs
from colonyframe.functions import paths
from colonyframe.operators import pixels
from colonyframe.session import ship_package, split_finely, work_dir
from colonyframe.sources.files import annotation_files, image_files

DEFAULT_SIZE = (1024, 1024)
DEFAULT_QUALITY = 75
# Largest Arrow batch handed to a pixel kernel (or one row, if that is larger); a decoded plate can be tens of megabytes.
ARROW_BATCH_BYTES = 16 * 1024 * 1024
# A sample with a larger crop fails: its pixels would not fit a task.
MAX_CROP_BYTES = 512 * 1024 * 1024
# Longest side that a JPEG file can have.
MAX_JPEG_SIDE = 65_500


def limit_arrow_batches(spark: SparkSession) -> None:
    """Caps Arrow batches for pixel kernels unless the session already sets a byte limit."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    current = spark.conf.get(key, None)
    if current in (None, "", str(2 ** 31 - 1), "2147483647"):
        spark.conf.set(key, str(ARROW_BATCH_BYTES))


def limit_parquet_buffers(spark: SparkSession) -> None:
    """Lets Parquet writers look at the size of their pages from the first row on, unless the session says
    otherwise. By default they hold at least 100 rows, which is several hundred megabytes of pixels a task."""
    for key in ("parquet.page.size.row.check.min", "parquet.block.size.row.check.min"):
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, "1")


def _prepare(spark: SparkSession) -> None:
    codec.register(spark)
    ship_package(spark)
    split_finely(spark)
    limit_arrow_batches(spark)
    limit_parquet_buffers(spark)


def _image_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one at a time; their ``data`` stays in the Arrow batch instead of being copied."""
    for batch in batches:
        data, others = batch.column("data"), batch.drop_columns(["data"])
        for i in range(batch.num_rows):
            yield others.slice(i, 1).to_pylist()[0] | {"data": data[i].as_buffer()}


def read_images(files: DataFrame) -> DataFrame:
    """Every ``.jpg`` file decoded in the JVM: valid, width, height, n_channels (never fails)."""
    codec.register(files.sparkSession)
    info = codec.image_info(F.col("content"))
    return image_files(files).select("path", info.alias("_i")).select(
        "path", F.col("_i").isNotNull().alias("valid"),
        F.col("_i.width").alias("width"), F.col("_i.height").alias("height"),
        F.col("_i.n_channels").alias("n_channels"))


def decoded_images(files: DataFrame) -> DataFrame:
    """``.jpg`` files that decode: path, width, height, n_channels, data (BGR rows)."""
    codec.register(files.sparkSession)
    px = codec.decode_image(F.col("content"))
    # inline() keeps the decode in one place; a null filter would be pushed down and decode twice
    return spread(image_files(files).select("path", "content")).select(
        "path", F.inline(F.array_compact(F.array(px))))


PIXELS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("n_channels", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
])


def _resize_batches(size: tuple[int, int]):
    tw, th = size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _image_rows(batches):
            img = pixels.from_bytes(row["data"], row["width"], row["height"], row["n_channels"])
            out = pixels.resize(img, tw, th)
            yield pa.RecordBatch.from_pylist(
                [{"path": row["path"], "width": tw, "height": th,
                  "n_channels": row["n_channels"], "data": out.tobytes()}],
                schema=pa.schema([("path", pa.string()), ("width", pa.int32()),
                                  ("height", pa.int32()), ("n_channels", pa.int32()),
                                  ("data", pa.binary())]))
    return run


def resize_images(files: DataFrame, size: tuple[int, int] = DEFAULT_SIZE) -> DataFrame:
    """Every decodable image resized to ``size`` (cubic, aspect ratio not kept), raw BGR bytes."""
    _prepare(files.sparkSession)
    return decoded_images(files).mapInArrow(_resize_batches(size), PIXELS_SCHEMA)


def encode_images(files: DataFrame, quality: int = DEFAULT_QUALITY) -> DataFrame:
    """Every decodable image as baseline JPEG bytes (alpha dropped), all in the JVM."""
    codec.register(files.sparkSession)
    dec = decoded_images(files)
    return dec.select(
        "path",
        codec.encode_jpeg(F.col("width"), F.col("height"), F.col("n_channels"), F.col("data"),
                          quality).alias("jpeg"),
        "width", "height")


# One output of the fused sample kernel: a file to write (image, labels or crop) or the
# sample's own outcome row ("sample").
ITEM_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("stem", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("class", T.StringType()),
    T.StructField("sample_id", T.LongType()),
    T.StructField("id", T.IntegerType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("n_channels", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("source_width", T.IntegerType()),
    T.StructField("source_height", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("boxes", T.IntegerType()),
])

_ITEM_ARROW = pa.schema([
    ("path", pa.string()), ("stem", pa.string()), ("kind", pa.string()), ("key", pa.string()),
    ("class", pa.string()), ("sample_id", pa.int64()), ("id", pa.int32()),
    ("position", pa.int32()), ("width", pa.int32()), ("height", pa.int32()),
    ("n_channels", pa.int32()), ("data", pa.binary()), ("source_width", pa.int32()),
    ("source_height", pa.int32()), ("status", pa.string()), ("error", pa.string()),
    ("boxes", pa.int32()),
])


def _trunc_scale(v, target: int, source: int) -> int:
    if 0 <= v < 2 ** 53 and v == int(v):
        return int(v) * target // source
    return math.trunc(Fraction(str(v)) * target / source)  # the digits as printed, like the column expression


def _pixel_edge(v) -> int:
    return math.floor(v)


def _checked_boxes(labels: list[dict], channels: int, longest: int) -> list[tuple[int, int, int, int]]:
    """Whole pixel edges of every box; raises for one whose crop cannot be made."""
    boxes = [tuple(_pixel_edge(b[k]) for k in ("x", "y", "width", "height")) for b in labels]
    for b, (_, _, width, height) in zip(labels, boxes, strict=True):
        if max(abs(width), abs(height)) > longest or max(width, 0) * max(height, 0) * channels > MAX_CROP_BYTES:
            raise ValueError(f"the crop of label {b['id']} would be too large: {width} x {height}")
    return boxes


def sample_items(row: dict, target: tuple[int, int], segmentation: bool, crops: bool,
                 longest: int = MAX_JPEG_SIDE) -> Iterator[dict]:
    """All outputs of one sample from one decoded image, one after the other; a sample row last.

    Whatever can fail is done before the first of them. On a failure there is only an error sample row,
    so a failed sample writes nothing. ``longest`` is the longest side that a crop may have.
    """
    base = {"path": row["path"], "stem": row["stem"], "sample_id": row["sample_id"]}
    labels = row["labels"] or []
    if row["data"] is None:
        yield dict(base, kind="sample", status="error", error="image does not decode", boxes=0)
        return
    w, h, c = row["width"], row["height"], row["n_channels"]
    items = []
    try:
        img = pixels.from_bytes(row["data"], w, h, c)
        boxes = _checked_boxes(labels, c, longest) if crops else []
        if segmentation:
            tw, th = target
            resized = pixels.resize(img, tw, th)
            items.append(dict(base, kind="image", key=f"segmentation/images/{row['stem']}.jpg",
                              width=tw, height=th, n_channels=c, data=resized.tobytes()))
            new_labels = [{"id": b["id"], "class": b["class"],
                           "x": _trunc_scale(b["x"], tw, w), "y": _trunc_scale(b["y"], th, h),
                           "width": _trunc_scale(b["width"], tw, w),
                           "height": _trunc_scale(b["height"], th, h)} for b in labels]
            text = docs.rewrite_document(row["text"], json.dumps(new_labels))
            items.append(dict(base, kind="labels", key=f"segmentation/labels/{row['stem']}.json",
                              data=text.encode("utf-8")))
    except Exception as exc:  # a bad sample becomes an error row; the job goes on
        yield dict(base, kind="sample", status="error", error=f"{type(exc).__name__}: {exc}", boxes=0)
        return
    yield from items
    for pos, (b, (x, y, bw, bh)) in enumerate(zip(labels, boxes, strict=False), start=1):
        named = None not in (b["class"], row["sample_id"], b["id"])  # else there is no file
        key = f"crops/{paths.folder_name(b['class'])}/{row['sample_id']}_{b['id']}.jpg" if named else None
        yield dict(base, kind="crop", key=key, **{"class": b["class"]}, id=b["id"], position=pos, width=bw, height=bh,
                   n_channels=c, data=pixels.crop(img, x, y, bw, bh).tobytes())
    yield dict(base, kind="sample", status="ok", boxes=len(labels), source_width=w, source_height=h)


def _item_batches(target: tuple[int, int], segmentation: bool, crops: bool, longest: int = MAX_JPEG_SIDE):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _image_rows(batches):
            items, size = [], 0
            for item in sample_items(row, target, segmentation, crops, longest):
                items.append(item)
                size += len(item.get("data") or b"")
                if size >= ARROW_BATCH_BYTES:  # a plate's crops may be many times the plate
                    yield pa.RecordBatch.from_pylist(items, schema=_ITEM_ARROW)
                    items, size = [], 0
            if items:
                yield pa.RecordBatch.from_pylist(items, schema=_ITEM_ARROW)
    return run


def spread(image_rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """Image rows over ``tasks`` tasks, else over ``spark.colonyframe.imagePartitions``, if that is set.

    A collection is normally scanned in many splits and needs no shuffle. A listing kept in one Parquet
    row group is a single task otherwise.
    """
    partitions = tasks or image_rows.sparkSession.conf.get("spark.colonyframe.imagePartitions", None)
    return image_rows.repartition(int(partitions), image_rows.columns[0]) if partitions else image_rows


def broadcast_limit(spark: SparkSession) -> int:
    """Largest total annotation size, in bytes, that is broadcast to the image scan at a time."""
    return int(spark.conf.get("spark.colonyframe.annotationBroadcastBytes", str(128 * 1024 * 1024)))


class Stretch(NamedTuple):
    """The samples whose image path lies from ``first`` to ``last``, and the highest path of their annotations."""

    first: str
    last: str
    end: str

    def samples(self, rows: DataFrame) -> DataFrame:
        """Annotations (``path``, ``image_path``) of this stretch; the first condition prunes their scan."""
        return rows.filter(F.col("path").between(self.first, self.end) & F.col("image_path").between(self.first, self.last))

    def images(self, files: DataFrame) -> DataFrame:
        return files.filter(F.col("path").between(self.first, self.last))


def stretches(files: DataFrame) -> list[Stretch | None]:
    """The collection in stretches whose annotations fit a broadcast, or one ``None`` if all of them do.

    A single annotation above the limit has a stretch to itself. Reads only names and lengths. The number of
    stretches grows with the collection, at one for every ``broadcast_limit`` bytes of annotations.
    """
    limit = broadcast_limit(files.sparkSession)
    if annotation_bytes(files) <= limit:
        return [None]
    image = paths.sibling_path("path")
    sized = (annotation_files(files.select("path", "length")).groupBy(image.alias("image"))
             .agg(F.sum("length").alias("size"), F.max("path").alias("path")))
    within = Window.partitionBy("part").orderBy("image").rowsBetween(Window.unboundedPreceding, -1)
    cut = (sized.repartitionByRange("image").withColumn("part", F.spark_partition_id())
           .withColumn("piece", F.floor(F.coalesce(F.sum("size").over(within), F.lit(0)) / limit)))
    bounds = cut.groupBy("part", "piece").agg(F.min("image"), F.max("image"), F.max("path"))
    return sorted(Stretch(*row[2:]) for row in bounds.collect())


def by_stretch(files: DataFrame, compute: Callable[[Stretch | None], DataFrame]) -> DataFrame:
    """``compute`` for every stretch. Unless there is only one, each result is stored in the shared working
    folder before the next begins, so that one broadcast is held at a time."""
    found = stretches(files)
    if len(found) == 1:
        return compute(found[0])
    folder = work_dir(files.sparkSession, "stretches")
    for i, stretch in enumerate(found):
        result = compute(stretch)
        result.write.parquet(f"{folder}/stretch={i}")
    return files.sparkSession.read.schema(result.schema).parquet(folder).select(result.columns)


def join_images(samples: DataFrame, files: DataFrame, stretch: Stretch | None = None, tasks: int | None = None) -> DataFrame:
    """Samples of a stretch joined to their image bytes on ``image_path``; the images stay where they are, unless
    they are few enough to be dealt over ``tasks`` tasks."""
    if stretch:
        samples, files = stretch.samples(samples), stretch.images(files)
    imgs = image_files(files).select(F.col("path").alias("image_path"), "content")
    return spread(imgs.join(F.broadcast(samples), "image_path", "inner"), tasks)


def render_samples(samples: DataFrame, files: DataFrame, stretch: Stretch | None = None,
                   target: tuple[int, int] = DEFAULT_SIZE, segmentation: bool = True,
                   crops: bool = True, quality: int = DEFAULT_QUALITY, tasks: int | None = None) -> DataFrame:
    """Fused build: each image is decoded once, then resized, cropped and encoded.

    ``samples`` holds usable annotations (path, stem, sample_id, labels, text, image_path).
    Returns ITEM_SCHEMA rows plus ``content``: JPEG bytes for images and crops, UTF-8 text for
    label documents, null for sample rows.
    """
    _prepare(files.sparkSession)
    items = _decoded_samples(samples, files, stretch, tasks).mapInArrow(_item_batches(target, segmentation, crops), ITEM_SCHEMA)
    jpeg = codec.encode_jpeg(F.col("width"), F.col("height"), F.col("n_channels"), F.col("data"),
                             quality)
    content = (F.when(F.col("kind").isin("image", "crop"), jpeg)
               .when(F.col("kind") == "labels", F.col("data")))
    return items.withColumn("content", content).drop("data")


def _decoded_samples(samples: DataFrame, files: DataFrame, stretch: Stretch | None, tasks: int | None = None) -> DataFrame:
    columns = ["path", "stem", "sample_id", "labels", "text"]
    joined = join_images(samples.select(*columns, "image_path"), files, stretch, tasks)
    return joined.select(*columns, codec.decode_image(F.col("content")).alias("_px")).select(
        *columns, "_px.width", "_px.height", "_px.n_channels", "_px.data")


def crop_boxes(samples: DataFrame, files: DataFrame) -> DataFrame:
    """Raw crops of every box of the given samples: path, position, id, class, width, height,
    n_channels, data (BGR rows; black outside the image).

    A class may hold any text, since no files are written. A sample with a crop of over ``MAX_CROP_BYTES``
    has none.
    """
    _prepare(files.sparkSession)

    def crops(stretch: Stretch | None) -> DataFrame:
        items = _decoded_samples(samples, files, stretch).mapInArrow(
            _item_batches(DEFAULT_SIZE, False, True, longest=2 ** 31 - 1), ITEM_SCHEMA)
        return items.filter(F.col("kind") == "crop").select(
            "path", "position", "id", "class", "width", "height", "n_channels", "data")

    return by_stretch(files, crops)


def annotation_bytes(files: DataFrame) -> int:
    """Total size of the ``.json`` files, read from the listing's ``length`` column only."""
    total = (files.select("path", "length").filter(paths.has_suffix("path", paths.ANNOTATION_SUFFIX))
             .agg(F.coalesce(F.sum("length"), F.lit(0)).alias("n")).first())
    return int(total["n"])
