"""Samples: an annotation file paired with the image beside it.

A sample is ``<folder>/<stem>.json`` plus ``<folder>/<stem>.jpg``. Pairing is an equi-join on the
image path derived from the annotation path (only the final ``.json`` is replaced), so folders
whose names contain ``.json`` or spaces pair like any other.

Images are decoded where they are scanned (``image_status``) and only their size travels to the
join, so image bytes are never shuffled for the checks and reports built here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colonyframe import codec
from colonyframe.functions import documents as docs
from colonyframe.functions import paths
from colonyframe.session import split_finely
from colonyframe.sources.files import annotation_files, image_files

# Failure reasons of the dataset build, in the order they are tested.
REASONS = ("bad_json", "null_labels", "missing_field", "unsafe_class", "missing_image", "bad_image")

_MESSAGES = {
    "bad_json": "content is not a UTF-8 JSON object",
    "null_labels": "labels is null",
    "missing_field": "a label lacks id, class, x, y, width or height",
    "unsafe_class": "a label class contains '/'",
    "missing_image": "image not found",
    "bad_image": "image does not decode",
}


def reason_message(reason: Column) -> Column:
    """Readable description of a failure reason."""
    expr = F.lit(None).cast("string")
    for key, text in reversed(list(_MESSAGES.items())):
        expr = F.when(reason == key, F.lit(text)).otherwise(expr)
    return expr


def parse_annotations(files: DataFrame) -> DataFrame:
    """One row per ``.json`` file with its document parsed.

    Columns: path, modification_time, length, sample_key, stem, image_path, parse_ok, text, doc
    (VARIANT, null unless parse_ok), labels_state, labels, background, classes, colonies_number,
    sample_id.
    """
    docs.accept_repeated_keys(files.sparkSession)
    text = docs.content_text("content")
    staged = annotation_files(files).select(
        "path", "modification_time", "length",
        paths.sample_key("path").alias("sample_key"),
        paths.path_stem("path").alias("stem"),
        paths.sibling_path("path").alias("image_path"),
        docs.is_json_object_text(text).alias("_object_text"),
        docs.parse_closed(text).alias("_closed"),
        text.alias("text"),
    )
    staged = staged.select(
        *[c for c in staged.columns if not c.startswith("_")],
        F.when(F.col("_object_text"), docs.only_document(F.col("_closed"))).alias("doc"))
    staged = staged.withColumn("parse_ok", F.col("doc").isNotNull())
    d = F.col("doc")
    return staged.select(
        "*",
        docs.labels_state(d).alias("labels_state"),
        docs.labels(d).alias("labels"),
        docs.field(d, "background", "string").alias("background"),
        docs.field(d, "classes", "array<string>").alias("classes"),
        docs.field(d, "colonies_number", "int").alias("colonies_number"),
        docs.field(d, "sample_id", "bigint").alias("sample_id"),
    )


def json_reason(parsed: DataFrame, check_unsafe_class: bool = True) -> Column:
    """First failure found in the annotation alone, or null when the document is usable."""
    labels = F.col("labels")
    reason = (F.when(~F.col("parse_ok"), F.lit("bad_json"))
              .when(F.col("labels_state") == "null", F.lit("null_labels"))
              .when(F.coalesce(docs.lacks_field(labels), F.lit(False)), F.lit("missing_field")))
    if check_unsafe_class:
        reason = reason.when(F.coalesce(docs.unsafe_class(labels), F.lit(False)), F.lit("unsafe_class"))
    return reason


def image_status(files: DataFrame) -> DataFrame:
    """One row per ``.jpg`` file: image_path, image_width, image_height, image_channels, decodes.

    Each image is fully decoded once, in the task that scanned it; only the size leaves the task.
    """
    codec.register(files.sparkSession)
    split_finely(files.sparkSession)
    info = codec.image_info(F.col("content"))
    return image_files(files).select(
        F.col("path").alias("image_path"), info.alias("_info")
    ).select(
        "image_path",
        F.col("_info.width").alias("image_width"),
        F.col("_info.height").alias("image_height"),
        F.col("_info.n_channels").alias("image_channels"),
        F.col("_info").isNotNull().alias("decodes"),
    )


def image_paths(files: DataFrame) -> DataFrame:
    """Paths of ``.jpg`` files only (no content read)."""
    return image_files(files.select("path")).select(F.col("path").alias("image_path"))


def save_image_status(files: DataFrame, location: str) -> DataFrame:
    """Decodes every image once and keeps the result as a Parquet table at ``location``.

    Several reports over one large collection can then share the decode (pass the returned
    table as ``status``) instead of each decoding every image again.
    """
    image_status(files).write.mode("overwrite").parquet(location)
    return files.sparkSession.read.parquet(location)


def sample_outcomes(files: DataFrame, check_unsafe_class: bool = True,
                    parsed: DataFrame | None = None, status: DataFrame | None = None) -> DataFrame:
    """One row per annotation file with the dataset build's outcome.

    Columns: every column of ``parse_annotations`` except ``doc``, plus image_width, image_height,
    image_channels, image_present, reason (null when ok), status ('ok' / 'error'), error, boxes.
    ``status`` is an ``image_status`` table computed earlier (for instance by
    ``save_image_status``); without it the images are decoded here.
    """
    parsed = parse_annotations(files) if parsed is None else parsed
    ann = parsed.drop("doc").withColumn("_json_reason", json_reason(parsed, check_unsafe_class))
    imgs = (image_status(files) if status is None else status).withColumn("image_present", F.lit(True))
    joined = ann.join(imgs, "image_path", "left")
    reason = F.coalesce(
        F.col("_json_reason"),
        F.when(F.col("image_present").isNull(), F.lit("missing_image")),
        F.when(~F.col("decodes"), F.lit("bad_image")),
    )
    return (joined
            .withColumn("reason", reason)
            .withColumn("image_present", F.coalesce(F.col("image_present"), F.lit(False)))
            .drop("_json_reason", "decodes")
            .withColumn("status", F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("error")))
            .withColumn("error", reason_message(F.col("reason")))
            .withColumn("boxes", F.when(F.col("reason").isNull(),
                                        F.coalesce(F.size(F.col("labels")), F.lit(0)))
                        .otherwise(F.lit(0)).cast("int")))


def good_samples(files: DataFrame, check_unsafe_class: bool = False) -> DataFrame:
    """Samples the segmentation build accepts, with their decoded image size."""
    return sample_outcomes(files, check_unsafe_class).filter(F.col("status") == "ok")


def pair_samples(files: DataFrame) -> DataFrame:
    """Annotation files that have an image beside them (contents not checked)."""
    ann = annotation_files(files.select("path")).select(
        paths.sample_key("path").alias("sample_key"), F.col("path").alias("json_path"),
        paths.sibling_path("path").alias("image_path"))
    imgs = image_files(files.select("path", "length")).select(
        F.col("path").alias("image_path"), F.col("length").alias("image_length"))
    return ann.join(imgs, "image_path", "inner").select(
        "sample_key", "json_path", "image_path", "image_length")


def missing_images(files: DataFrame) -> DataFrame:
    """Annotation files whose image is not in the collection."""
    ann = annotation_files(files.select("path")).select(
        "path", paths.sibling_path("path").alias("image_path"))
    return ann.join(image_paths(files), "image_path", "left_anti").select("path", "image_path")


def orphan_images(files: DataFrame) -> DataFrame:
    """Image files that have no annotation beside them."""
    imgs = image_files(files.select("path")).select(
        "path", paths.sibling_path("path", paths.IMAGE_SUFFIX, paths.ANNOTATION_SUFFIX).alias("json_path"))
    anns = annotation_files(files.select("path")).select(F.col("path").alias("json_path"))
    return imgs.join(anns, "json_path", "left_anti").select("path", "json_path")


# Expected-result SQL (DuckDB dialect) for pairing over the listing table ``plate_files``.

SAMPLE_PAIRS_SQL = """
SELECT left(a.path, length(a.path) - 5) AS sample_key, a.path AS json_path,
       i.path AS image_path, i.length AS image_length
FROM plate_files a
JOIN plate_files i ON i.path = left(a.path, length(a.path) - 5) || '.jpg'
WHERE ends_with(a.path, '.json')
"""

MISSING_IMAGES_SQL = """
SELECT a.path, left(a.path, length(a.path) - 5) || '.jpg' AS image_path
FROM plate_files a
WHERE ends_with(a.path, '.json')
  AND NOT EXISTS (SELECT 1 FROM plate_files i
                  WHERE i.path = left(a.path, length(a.path) - 5) || '.jpg')
"""

ORPHAN_IMAGES_SQL = """
SELECT i.path, left(i.path, length(i.path) - 4) || '.json' AS json_path
FROM plate_files i
WHERE ends_with(i.path, '.jpg')
  AND NOT EXISTS (SELECT 1 FROM plate_files a
                  WHERE a.path = left(i.path, length(i.path) - 4) || '.json')
"""
