"""Path expressions for a file collection listed as ``path`` URIs.

All suffix handling is anchored and case-sensitive: only a *final* ``.json`` is replaced, so a
folder named ``rescan 2.json.d`` or a file ``a.json.bak`` keeps its text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ANNOTATION_SUFFIX = ".json"
IMAGE_SUFFIX = ".jpg"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_suffix(path: Column | str, suffix: str) -> Column:
    """True when the whole path ends with ``suffix`` (case-sensitive)."""
    return _col(path).endswith(F.lit(suffix))


def drop_suffix(text: Column | str, suffix: str) -> Column:
    """``text`` without a final ``suffix``; unchanged when it does not end with it."""
    t = _col(text)
    n = len(suffix)
    return F.when(t.endswith(F.lit(suffix)), t.substr(F.lit(1), F.length(t) - F.lit(n))).otherwise(t)


def replace_suffix(path: Column | str, old: str, new: str) -> Column:
    """``path`` with only its final ``old`` suffix replaced by ``new``; null when it lacks ``old``."""
    p = _col(path)
    return F.when(p.endswith(F.lit(old)), F.concat(p.substr(F.lit(1), F.length(p) - F.lit(len(old))),
                                                   F.lit(new)))


def file_name(path: Column | str) -> Column:
    """Text after the last ``/``."""
    return F.substring_index(_col(path), "/", -1)


def folder(path: Column | str) -> Column:
    """Path up to, not including, its last ``/`` (empty when there is none)."""
    p = _col(path)
    return p.substr(F.lit(1), F.greatest(F.length(p) - F.length(file_name(p)) - F.lit(1), F.lit(0)))


def path_stem(path: Column | str) -> Column:
    """File name without a final ``.json``."""
    return drop_suffix(file_name(path), ANNOTATION_SUFFIX)


def sample_key(path: Column | str) -> Column:
    """Annotation path without its final ``.json``: folder plus stem, the key of a sample."""
    return drop_suffix(path, ANNOTATION_SUFFIX)


def sibling_path(path: Column | str, old: str = ANNOTATION_SUFFIX, new: str = IMAGE_SUFFIX) -> Column:
    """Path of the file beside ``path`` with the same stem: final ``old`` replaced by ``new``."""
    return replace_suffix(path, old, new)


def strip_scheme(path: Column | str, scheme: str = "file:") -> Column:
    """Removes a leading URI scheme such as ``file:``; no percent-decoding."""
    p = _col(path)
    return F.when(p.startswith(F.lit(scheme)), p.substr(F.lit(len(scheme) + 1), F.length(p))) \
        .otherwise(p)


def relative_key(path: Column | str, root: str) -> Column:
    """Path relative to ``root`` (a prefix such as ``file:/data/plates/``); null outside it."""
    p = _col(path)
    prefix = root if root.endswith("/") else root + "/"
    return F.when(p.startswith(F.lit(prefix)), p.substr(F.lit(len(prefix) + 1), F.length(p)))


def folder_name(text: str) -> str:
    """``text`` as the name of a folder: one or two dots alone would mean another folder, so they are escaped."""
    return "%2E" * len(text) if text in (".", "..") else text


def crop_key(cls: Column | str, sample_id: Column | str, box_id: Column | str) -> Column:
    """``crops/<class>/<sample_id>_<id>.jpg``; null when any part is null."""
    return F.concat(F.lit("crops/"), _col(cls), F.lit("/"), _col(sample_id).cast("string"),
                    F.lit("_"), _col(box_id).cast("string"), F.lit(".jpg"))


def crop_file(cls: Column | str, sample_id: Column | str, box_id: Column | str) -> Column:
    """Where the crop of ``crop_key`` is filed: the same, unless the class is no folder name (``folder_name``)."""
    c = _col(cls)
    return crop_key(F.when(c.isin(".", ".."), F.replace(c, F.lit("."), F.lit("%2E"))).otherwise(c), sample_id, box_id)


def segmentation_image_key(stem: Column | str) -> Column:
    """``segmentation/images/<stem>.jpg``."""
    return F.concat(F.lit("segmentation/images/"), _col(stem), F.lit(".jpg"))


def segmentation_label_key(stem: Column | str) -> Column:
    """``segmentation/labels/<stem>.json``."""
    return F.concat(F.lit("segmentation/labels/"), _col(stem), F.lit(".json"))


# Expected-result SQL (DuckDB dialect) for the path expressions over the listing table ``plate_files``.

FILE_STEMS_SQL = """
SELECT path,
       regexp_extract(path, '[^/]*$') AS name,
       CASE WHEN ends_with(regexp_extract(path, '[^/]*$'), '.json')
            THEN left(regexp_extract(path, '[^/]*$'), length(regexp_extract(path, '[^/]*$')) - 5)
            ELSE regexp_extract(path, '[^/]*$') END AS stem
FROM plate_files
"""

IMAGE_PATHS_SQL = """
SELECT path, left(path, length(path) - 5) || '.jpg' AS image_path
FROM plate_files
WHERE ends_with(path, '.json')
"""

LOCAL_PATHS_SQL = """
SELECT path, CASE WHEN starts_with(path, 'file:') THEN substr(path, 6) ELSE path END AS local_path
FROM plate_files
"""
