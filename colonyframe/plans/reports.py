"""Reports on a plate collection: outcomes, profiles and checks, all without writing images.

Every report is built from the annotation parse and the per-image decode status, so it is a
handful of scans, one equi-join on metadata and partial/final aggregations; no image bytes move.
Reports that need the decode status accept ``status``, a table saved once with
``operators.samples.save_image_status``, so several reports over a large collection share one
decode of every image.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from colonyframe.functions import boxes as bx
from colonyframe.functions import documents as docs
from colonyframe.functions import paths
from colonyframe.operators.labels import explode_labels, rescaled_labels
from colonyframe.operators.samples import (image_status, parse_annotations, sample_outcomes)
from colonyframe.sources.files import annotation_files, image_files

TARGET_SIZE = (1024, 1024)


def run_summary(files: DataFrame, status: DataFrame | None = None) -> DataFrame:
    """planned, succeeded and failed annotation files of the dataset build (one row)."""
    o = sample_outcomes(files, status=status)
    return o.agg(F.count(F.lit(1)).alias("planned"),
                 F.count_if(F.col("status") == "ok").alias("succeeded"),
                 F.count_if(F.col("status") == "error").alias("failed"))


def split_outcomes(files: DataFrame, status: DataFrame | None = None) -> DataFrame:
    """Each annotation file with failed and the first failure reason (null when ok)."""
    return sample_outcomes(files, status=status).select(
        "path", F.col("reason").isNotNull().alias("failed"), "reason")


def status_message(files: DataFrame, status: DataFrame | None = None) -> DataFrame:
    """The build's per-sample message: 'OK: <stem>' or 'ERROR en <stem>: <description>'."""
    o = sample_outcomes(files, status=status)
    msg = F.when(F.col("status") == "ok", F.concat(F.lit("OK: "), F.col("stem"))).otherwise(
        F.concat(F.lit("ERROR en "), F.col("stem"), F.lit(": "), F.col("error")))
    return o.select("path", msg.alias("message"), (F.col("status") == "error").alias("failed"))


def error_sample(files: DataFrame, n: int = 5, status: DataFrame | None = None) -> DataFrame:
    """The first ``n`` failed files by path, ranked 1..n, with their error messages (top-k)."""
    failed = sample_outcomes(files, status=status).filter(F.col("status") == "error").select("path", "error")
    top = failed.orderBy(F.col("path").cast("binary")).limit(n)
    w = Window.orderBy(F.col("path").cast("binary"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "path", "error")


def class_box_summary(files: DataFrame, target: tuple[int, int] = TARGET_SIZE,
                      status: DataFrame | None = None) -> DataFrame:
    """Per class: boxes, plates, sum of scaled x and of scaled area after resizing to ``target``."""
    good = sample_outcomes(files, check_unsafe_class=False, status=status).filter(F.col("status") == "ok")
    boxes = good.select("path", F.explode(rescaled_labels(target)).alias("b"))
    return boxes.groupBy(F.col("b.class").alias("class")).agg(
        F.count(F.lit(1)).alias("boxes"),
        F.countDistinct("path").alias("plates"),
        F.sum("b.x").cast("bigint").alias("sum_x"),
        F.sum(F.col("b.width") * F.col("b.height")).cast("bigint").alias("sum_area"))


def background_summary(files: DataFrame, status: DataFrame | None = None) -> DataFrame:
    """Per background of accepted samples: plates, boxes, empty plates, boxes per plate."""
    good = sample_outcomes(files, status=status).filter(F.col("status") == "ok")
    return good.groupBy("background").agg(
        F.count(F.lit(1)).alias("plates"),
        F.sum("boxes").cast("bigint").alias("boxes"),
        F.count_if(F.col("boxes") == 0).alias("empty_plates"),
        (F.sum("boxes") / F.count(F.lit(1))).cast("double").alias("avg_boxes"))


def collection_inventory(files: DataFrame) -> DataFrame:
    """Per folder: annotation, image and other files, empty files and total bytes."""
    f = files.select("path", "length")
    is_json = paths.has_suffix("path", paths.ANNOTATION_SUFFIX)
    is_img = paths.has_suffix("path", paths.IMAGE_SUFFIX)
    return f.groupBy(paths.folder("path").alias("folder")).agg(
        F.count_if(is_json).alias("json_files"),
        F.count_if(is_img).alias("image_files"),
        F.count_if(~is_json & ~is_img).alias("other_files"),
        F.count_if(F.col("length") == 0).alias("empty_files"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes"))


def _readable_boxes(files: DataFrame) -> DataFrame:
    return explode_labels(parse_annotations(files), "path")


def box_size_profile(files: DataFrame) -> DataFrame:
    """Per class, in original pixels: count, min/max/avg width, avg height, non-square, tiny."""
    b = _readable_boxes(files).filter(F.col("width").isNotNull() & F.col("height").isNotNull())
    return b.groupBy("class").agg(
        F.count(F.lit(1)).alias("boxes"),
        F.min("width").alias("min_width"), F.max("width").alias("max_width"),
        F.avg("width").alias("avg_width"), F.avg("height").alias("avg_height"),
        F.count_if(F.col("width") != F.col("height")).alias("non_square"),
        F.count_if((F.col("width") < 2) | (F.col("height") < 2)).alias("tiny"))


def box_size_percentiles(files: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per class: exact box count and approximate median and 90th percentile of box width.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error 1 / accuracy),
    so it scales to any number of boxes and is merged map-side like any other aggregate.
    """
    b = _readable_boxes(files).filter(F.col("width").isNotNull())
    return b.groupBy("class").agg(
        F.count(F.lit(1)).alias("boxes"),
        F.percentile_approx("width", 0.5, accuracy).alias("p50_width"),
        F.percentile_approx("width", 0.9, accuracy).alias("p90_width"))


def late_images(files: DataFrame) -> DataFrame:
    """Pairs whose image was written after its annotation, with the lag in seconds."""
    ann = annotation_files(files.select("path", "modification_time")).select(
        "path", paths.sibling_path("path").alias("image_path"),
        F.col("modification_time").alias("_json_time"))
    img = image_files(files.select("path", "modification_time")).select(
        F.col("path").alias("image_path"), F.col("modification_time").alias("_image_time"))
    lag = (F.unix_micros(F.col("_image_time")) - F.unix_micros(F.col("_json_time"))) / F.lit(1e6)
    return (ann.join(img, "image_path").filter(F.col("_image_time") > F.col("_json_time"))
            .select("path", "image_path", lag.cast("double").alias("lag_seconds")))


def duplicate_output_keys(files: DataFrame) -> DataFrame:
    """Output keys that two samples or boxes would both write, with how many times."""
    parsed = parse_annotations(files).filter(F.col("parse_ok"))
    labels_keys = parsed.select(paths.segmentation_label_key(F.col("stem")).alias("key"))
    crop_keys = explode_labels(parsed, "sample_id").select(
        paths.crop_key(F.col("class"), F.col("sample_id"), F.col("id")).alias("key")
    ).filter(F.col("key").isNotNull())
    return (labels_keys.unionByName(crop_keys).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1))


def boxes_out_of_bounds(files: DataFrame, status: DataFrame | None = None) -> DataFrame:
    """Boxes not wholly inside their decoded image: 'partly' or 'wholly' outside."""
    good = sample_outcomes(files, check_unsafe_class=False, status=status).filter(F.col("status") == "ok")
    b = explode_labels(good, "path", "image_width", "image_height")
    x, y, w, h = F.col("x"), F.col("y"), F.col("width"), F.col("height")
    W, H = F.col("image_width"), F.col("image_height")
    return b.filter(bx.outside(x, y, w, h, W, H)).select(
        "path", "position", "id", "image_width", "image_height",
        F.when(bx.wholly_outside(x, y, w, h, W, H), F.lit("wholly")).otherwise(F.lit("partly"))
        .alias("outside"))


def _issue(name: str, cond, n=None):
    return F.when(cond, F.struct(F.lit(name).alias("issue"),
                                 (n if n is not None else F.lit(1)).cast("int").alias("n")))


def validate_dataset(files: DataFrame, status: DataFrame | None = None) -> DataFrame:
    """Every problem of the collection, one row per file and issue, with the boxes concerned.

    Per-annotation issues are computed in one projection (an array of candidate issues, exploded),
    so annotations are parsed and images decoded once; duplicate stems use a window partitioned by
    stem and orphan images an anti-join on paths.
    """
    parsed = parse_annotations(files)
    imgs = image_status(files) if status is None else status
    ann = parsed.drop("doc").join(imgs.withColumn("_present", F.lit(True)), "image_path", "left")
    labels = F.coalesce(F.col("labels"), F.array().cast(docs.LABELS_TYPE))
    readable = F.col("parse_ok")
    W, H = F.col("image_width"), F.col("image_height")
    classes = F.coalesce(F.col("classes"), F.array().cast("array<string>"))

    def lacks(b):
        return reduce(lambda a, c: a | c, [b[f].isNull() for f in docs.REQUIRED_LABEL_FIELDS])

    def off(b):
        return F.coalesce(bx.outside(b["x"], b["y"], b["width"], b["height"], W, H), F.lit(False))

    def tiny(b):
        return F.coalesce((b["width"] < 2) | (b["height"] < 2), F.lit(False))

    def undeclared(b):
        return b["class"].isNull() | ~F.coalesce(F.array_contains(classes, b["class"]), F.lit(False))

    def unsafe(b):
        return F.coalesce(b["class"].contains("/"), F.lit(False))

    def count(pred):
        return F.size(F.filter(labels, pred))

    n_labels = F.size(labels)
    cn = F.col("colonies_number")
    candidates = F.array(
        _issue("bad_json", ~readable),
        _issue("null_labels", readable & (F.col("labels_state") == "null")),
        _issue("missing_field", readable & (count(lacks) > 0), count(lacks)),
        _issue("missing_image", F.col("_present").isNull()),
        _issue("bad_image", F.col("_present") & ~F.col("decodes")),
        _issue("out_of_bounds", readable & F.coalesce(F.col("decodes"), F.lit(False))
               & (count(off) > 0), count(off)),
        _issue("tiny_box", readable & (count(tiny) > 0), count(tiny)),
        _issue("undeclared_class", readable & (count(undeclared) > 0), count(undeclared)),
        _issue("count_mismatch", readable & (F.col("labels_state") != "null")
               & (cn.isNull() | ((cn != n_labels) & ~((cn == -1) & (n_labels == 0))))),
        _issue("sample_id_mismatch", readable & (F.col("sample_id").isNull()
                                                 | (F.col("sample_id").cast("string") != F.col("stem")))),
        _issue("unsafe_class", readable & (count(unsafe) > 0), count(unsafe)),
    )
    per_file = ann.select("path", F.inline(F.filter(candidates, lambda i: i.isNotNull())))
    stems = annotation_files(files.select("path")).select("path", paths.path_stem("path").alias("stem"))
    dup = (stems.withColumn("_uses", F.count(F.lit(1)).over(Window.partitionBy("stem")))
           .filter(F.col("_uses") > 1)
           .select("path", F.lit("duplicate_stem").alias("issue"), F.lit(1).alias("n")))
    orphans = (image_files(files.select("path"))
               .select("path", paths.sibling_path("path", paths.IMAGE_SUFFIX,
                                                  paths.ANNOTATION_SUFFIX).alias("_json"))
               .join(annotation_files(files.select("path")).select(F.col("path").alias("_json")),
                     "_json", "left_anti")
               .select("path", F.lit("orphan_image").alias("issue"), F.lit(1).alias("n")))
    return per_file.unionByName(dup).unionByName(orphans)


# Expected-result SQL (DuckDB dialect) for collection_inventory over the listing table ``plate_files``.
FOLDER_INVENTORY_SQL = """
SELECT left(path, length(path) - length(regexp_extract(path, '[^/]*$')) - 1) AS folder,
       count(*) FILTER (WHERE ends_with(path, '.json')) AS json_files,
       count(*) FILTER (WHERE ends_with(path, '.jpg')) AS image_files,
       count(*) FILTER (WHERE NOT ends_with(path, '.json') AND NOT ends_with(path, '.jpg')) AS other_files,
       count(*) FILTER (WHERE length = 0) AS empty_files,
       CAST(coalesce(sum(length), 0) AS BIGINT) AS bytes
FROM plate_files
GROUP BY 1
"""


def image_size_profile(files: DataFrame, status: DataFrame | None = None) -> DataFrame:
    """Decoded image sizes per folder: how many images of each width, height and channel count,
    and how many do not decode, to check the fixed-size assumption before rescaling boxes."""
    imgs = (image_status(files) if status is None else status).join(
        image_files(files.select("path", "length")).select(F.col("path").alias("image_path"), "length"),
        "image_path")
    return imgs.groupBy(paths.folder("image_path").alias("folder"), "image_width", "image_height",
                        F.col("image_channels").alias("n_channels")).agg(
        F.count(F.lit(1)).alias("images"),
        F.sum("length").cast("bigint").alias("bytes"))
