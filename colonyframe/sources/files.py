"""File collections as DataFrames.

A collection is what a recursive ``binaryFile`` scan returns, one row per file::

    path string, modification_time timestamp, length bigint, content binary

``read_collection`` scans a directory or bucket prefix; ``load_listing`` reads the same rows from
a Parquet snapshot of such a scan. Listings that only need names select ``path`` (and sizes), so
column pruning keeps ``content`` out of the scan.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colonyframe.functions import paths

LISTING_COLUMNS = ("path", "modification_time", "length", "content")


def read_collection(spark: SparkSession, root: str, pattern: str | None = None,
                    options: dict[str, str] | None = None) -> DataFrame:
    """Recursive binary scan of ``root`` (any Hadoop file system URI), optionally filtered by a
    file-name glob at listing time."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(root).select(
        "path", F.col("modificationTime").alias("modification_time"), "length", "content")


def load_listing(spark: SparkSession, location: str) -> DataFrame:
    """A stored listing (Parquet) with the collection columns."""
    return spark.read.parquet(location).select(*LISTING_COLUMNS)


def glob_regex(pattern: str) -> str:
    """Anchored Java regex for a file-name glob: ``*`` any run, ``?`` one character, ``[..]`` sets."""
    out = []
    i = 0
    while i < len(pattern):
        c = pattern[i]
        if c == "*":
            out.append(".*")
        elif c == "?":
            out.append(".")
        elif c == "[":
            j = pattern.find("]", i + 1)
            if j < 0:
                out.append(re.escape(c))
            else:
                body = pattern[i + 1:j]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        else:
            out.append(re.escape(c))
        i += 1
    return "^(?s)" + "".join(out) + r"\z"


def name_matches(path: Column | str, pattern: str) -> Column:
    """True when the file name (text after the last '/') matches the glob, case-sensitively."""
    return F.regexp_like(paths.file_name(path), F.lit(glob_regex(pattern)))


def scan_files(files: DataFrame, pattern: str = "*.jpg") -> DataFrame:
    """Metadata (path, length, modification_time) of files whose name matches ``pattern``,
    at any folder depth, empty files included; no content is read."""
    return (files.select("path", "length", "modification_time")
            .filter(name_matches("path", pattern)))


def list_files(files: DataFrame, suffix: str = ".json") -> DataFrame:
    """Paths ending with ``suffix`` (case-sensitive, whole path).

    Raises ``FileNotFoundError`` when nothing matches: an empty dataset build is a mistake, not a
    result. The check is a ``limit 1`` job, so it costs one small scan.
    """
    listed = files.select("path").filter(paths.has_suffix("path", suffix))
    if listed.isEmpty():
        raise FileNotFoundError(f"no file ends with {suffix!r}")
    return listed


def annotation_files(files: DataFrame) -> DataFrame:
    """Rows whose path ends in ``.json``."""
    return files.filter(paths.has_suffix("path", paths.ANNOTATION_SUFFIX))


def image_files(files: DataFrame) -> DataFrame:
    """Rows whose path ends in ``.jpg``."""
    return files.filter(paths.has_suffix("path", paths.IMAGE_SUFFIX))


# Expected-result SQL (DuckDB dialect): annotation paths of the listing table ``plate_files``.
ANNOTATION_PATHS_SQL = """
SELECT path FROM plate_files WHERE ends_with(path, '.json')
"""
