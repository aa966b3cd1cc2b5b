"""Label (box) operators on parsed annotations, all as column expressions.

Boxes are exploded with ``posexplode`` so each keeps its position in the document (from 1), and
rescaled with a higher-order ``transform``; nothing here leaves the JVM except the final
re-indentation of written documents, a vectorised pandas UDF.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from colonyframe.session import ship_package
from colonyframe.functions import boxes as bx
from colonyframe.functions import documents as docs
from colonyframe.functions import paths
from colonyframe.operators.samples import parse_annotations, sample_outcomes

TARGET_SIZE = (1024, 1024)


def read_annotations(files: DataFrame) -> DataFrame:
    """Typed columns of every annotation file; unreadable files are kept with parse_ok false."""
    return parse_annotations(files).select(
        "path", "parse_ok", "background", "classes", "colonies_number", "sample_id", "labels")


def explode_labels(parsed: DataFrame, *keep: str) -> DataFrame:
    """One row per box of readable documents: the kept columns, position (from 1) and box fields.

    Absent, null or empty label lists give no rows; repeated boxes stay repeated.
    """
    return (parsed.filter(F.col("parse_ok"))
            .select(*keep, F.posexplode("labels").alias("_pos", "_box"))
            .select(*keep, (F.col("_pos") + 1).cast("int").alias("position"),
                    *[F.col("_box")[f].alias(f) for f in docs.REQUIRED_LABEL_FIELDS]))


def explode_annotation_labels(files: DataFrame) -> DataFrame:
    """Every box of every readable annotation, with the file and its sample_id."""
    return explode_labels(parse_annotations(files), "path", "sample_id").select(
        "path", "position", "sample_id", "id", "class", "x", "y", "width", "height")


def rescale_boxes(files: DataFrame, target: tuple[int, int] = TARGET_SIZE) -> DataFrame:
    """Boxes of good samples rescaled from the decoded image size to ``target``."""
    tw, th = target
    good = sample_outcomes(files, check_unsafe_class=False).filter(F.col("status") == "ok")
    boxes = explode_labels(good, "path", "image_width", "image_height")
    w, h = F.col("image_width"), F.col("image_height")
    return boxes.select(
        "path", "position", "id", "class",
        bx.scale_coordinate("x", tw, w).alias("x"),
        bx.scale_coordinate("y", th, h).alias("y"),
        bx.scale_coordinate("width", tw, w).alias("width"),
        bx.scale_coordinate("height", th, h).alias("height"))


def rescale_boxes_fixed_source(files: DataFrame, source: tuple[int, int] = (2048, 2048),
                               target: tuple[int, int] = TARGET_SIZE) -> DataFrame:
    """Boxes rescaled as if every image had size ``source``, without reading any image.

    ``off_canvas`` flags boxes that do not fit wholly inside the target canvas.
    """
    (sw, sh), (tw, th) = source, target
    parsed = parse_annotations(files)
    usable = parsed.filter(F.col("parse_ok") & (F.col("labels_state") != "null")
                           & ~F.coalesce(docs.lacks_field(F.col("labels")), F.lit(False)))
    scaled = explode_labels(usable, "path").select(
        "path", "position", "id", "class",
        bx.scale_coordinate("x", tw, sw).alias("x"),
        bx.scale_coordinate("y", th, sh).alias("y"),
        bx.scale_coordinate("width", tw, sw).alias("width"),
        bx.scale_coordinate("height", th, sh).alias("height"))
    return scaled.withColumn(
        "off_canvas", bx.outside(F.col("x"), F.col("y"), F.col("width"), F.col("height"), tw, th))


def rescaled_labels(target: tuple[int, int] = TARGET_SIZE):
    """Column: the labels array rescaled to ``target`` from image_width x image_height."""
    tw, th = target
    return bx.rescale_labels(bx.labels_or_empty(F.col("labels"), docs.LABEL_STRUCT), tw, th,
                             F.col("image_width"), F.col("image_height"))


@pandas_udf(T.StringType())
def _rewrite_documents(text: pd.Series, new_labels: pd.Series) -> pd.Series:
    return pd.Series([docs.rewrite_document(t, n) for t, n in zip(text, new_labels)], dtype=object)


def rewrite_documents(text, new_labels_json):
    """Column: annotation text with labels replaced, indented 4 spaces (vectorised pandas UDF)."""
    return _rewrite_documents(text, new_labels_json)


def corrected_documents(files: DataFrame, target: tuple[int, int] = TARGET_SIZE) -> DataFrame:
    """Good samples with their annotation rewritten: labels rescaled to ``target``.

    Columns: path, stem, document (original key order, 4 spaces per level, ASCII escapes).
    """
    ship_package(files.sparkSession)
    good = sample_outcomes(files, check_unsafe_class=False).filter(F.col("status") == "ok")
    return good.select(
        "path", "stem",
        rewrite_documents(F.col("text"), F.to_json(rescaled_labels(target))).alias("document"))


def replace_labels(files: DataFrame, target: tuple[int, int] = TARGET_SIZE) -> DataFrame:
    """path and document: the corrected annotation of each good sample."""
    return corrected_documents(files, target).select("path", "document")


def annotation_anomalies(files: DataFrame) -> DataFrame:
    """Known inconsistencies of each readable annotation, one row per file."""
    parsed = parse_annotations(files).filter(F.col("parse_ok"))
    labels = bx.labels_or_empty(F.col("labels"), docs.LABEL_STRUCT)
    n = F.size(labels).cast("int")
    classes = F.coalesce(F.col("classes"), F.array().cast("array<string>"))
    undeclared = F.size(F.filter(labels, lambda b: b["class"].isNull()
                                 | ~F.coalesce(F.array_contains(classes, b["class"]), F.lit(False)))).cast("int")
    cn = F.col("colonies_number")
    mismatch = cn.isNull() | ((cn != n) & ~((cn == -1) & (n == 0)))
    id_mismatch = F.col("sample_id").isNull() | (F.col("sample_id").cast("string") != F.col("stem"))
    return parsed.select(
        "path", n.alias("n_labels"), (n == 0).alias("no_boxes"), mismatch.alias("count_mismatch"),
        undeclared.alias("undeclared"), id_mismatch.alias("id_mismatch"))


def labels_or_empty(files: DataFrame) -> DataFrame:
    """labels_state and n_labels of each readable annotation."""
    parsed = parse_annotations(files).filter(F.col("parse_ok"))
    return parsed.select(
        "path", "labels_state",
        F.size(bx.labels_or_empty(F.col("labels"), docs.LABEL_STRUCT)).cast("int").alias("n_labels"))


def box_corners(files: DataFrame) -> DataFrame:
    """left, top, right, bottom of every box (right and bottom exclusive)."""
    boxes = explode_labels(parse_annotations(files), "path")
    c = bx.box_corners(F.col("x"), F.col("y"), F.col("width"), F.col("height"))
    return boxes.select("path", "position", c.alias("_c")).select("path", "position", "_c.*")


def output_keys(files: DataFrame) -> DataFrame:
    """The crop, segmentation image and segmentation label keys of every box."""
    boxes = explode_labels(parse_annotations(files), "path", "stem", "sample_id")
    return boxes.select(
        "path", "position",
        paths.crop_key(F.col("class"), F.col("sample_id"), F.col("id")).alias("crop_key"),
        paths.segmentation_image_key(F.col("stem")).alias("image_key"),
        paths.segmentation_label_key(F.col("stem")).alias("label_key"))


def json_round_trip(files: DataFrame) -> DataFrame:
    """Each annotation parsed and written back as JSON text (null when not a JSON object)."""
    parsed = parse_annotations(files)
    return parsed.select("path", F.col("parse_ok").alias("ok"),
                         docs.document_text(F.col("doc")).alias("text"))
