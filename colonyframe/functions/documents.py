"""Annotation documents: JSON held as bytes in a column, parsed with Spark's VARIANT type.

An annotation is one UTF-8 JSON object::

    background       string
    classes          array<string>
    colonies_number  int
    labels           array<struct<id, class, x, y, width, height>>
    sample_id        bigint

plus any extra keys. ``try_parse_json`` is strict (no byte-order mark, no single quotes, no NaN,
no truncation) and keeps every key and number as written, so one parse serves the typed columns,
the presence test for ``labels`` and the lossless round trip back to text.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

LABEL_STRUCT = "struct<id:int,class:string,x:double,y:double,width:double,height:double>"
LABELS_TYPE = f"array<{LABEL_STRUCT}>"
REQUIRED_LABEL_FIELDS = ("id", "class", "x", "y", "width", "height")

_REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"

# Leading JSON white space, then the opening brace of an object.
_OBJECT_START = r"^[ \t\r\n]*\{"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def content_text(content: Column | str) -> Column:
    """Bytes reinterpreted as a string (no copy, no validation)."""
    return _col(content).cast("string")


def is_json_object_text(text: Column) -> Column:
    """Cheap checks on text before parsing: valid UTF-8 whose first non-blank character is '{'.

    A byte-order mark fails the second test.
    """
    return (F.coalesce(F.call_function("is_valid_utf8", text), F.lit(False))
            & F.coalesce(F.regexp_like(text, F.lit(_OBJECT_START)), F.lit(False)))


_END = "end-of-document"


def parse_closed(text: Column) -> Column:
    """The text parsed as the first element of an array that a marker closes; null if that fails.

    ``try_parse_json`` alone ignores whatever follows the first value.
    """
    return F.call_function("try_parse_json", F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))


def only_document(closed: Column) -> Column:
    """The document out of :func:`parse_closed`, or null when other text or values follow it."""
    second = F.call_function("try_variant_get", closed, F.lit("$[1]"), F.lit("string"))
    third = F.call_function("variant_get", closed, F.lit("$[2]"))
    return F.when((second == _END) & third.isNull(), F.call_function("variant_get", closed, F.lit("$[0]")))


def accept_repeated_keys(spark: SparkSession) -> None:
    """Lets a document repeat a key, the last value counting, unless the session already decides."""
    if spark.conf.get(_REPEATED_KEYS, "false") == "false":
        spark.conf.set(_REPEATED_KEYS, "true")


def parse_document(content: Column | str) -> Column:
    """The document as VARIANT, or null unless the bytes are exactly one UTF-8 JSON object."""
    text = content_text(content)
    return F.when(is_json_object_text(text), only_document(parse_closed(text)))


def field(doc: Column, name: str, type_: str) -> Column:
    """A top-level field cast to ``type_``; null when absent, JSON null or not castable."""
    return F.call_function("try_variant_get", doc, F.lit(f"$.{name}"), F.lit(type_))


def labels_state(doc: Column) -> Column:
    """'absent', 'null', 'empty' or 'present' for the ``labels`` key; null when doc is null.

    A ``labels`` value that is not an array counts as 'null': it holds no readable boxes.
    """
    raw = F.call_function("variant_get", doc, F.lit("$.labels"))
    arr = field(doc, "labels", LABELS_TYPE)
    return (F.when(doc.isNull(), F.lit(None).cast("string"))
            .when(raw.isNull(), F.lit("absent"))
            .when(F.call_function("is_variant_null", raw) | arr.isNull(), F.lit("null"))
            .when(F.size(arr) == 0, F.lit("empty"))
            .otherwise(F.lit("present")))


def labels(doc: Column) -> Column:
    """The label list with fields id, class, x, y, width, height (fractions kept, extras dropped)."""
    return field(doc, "labels", LABELS_TYPE)


def lacks_field(labels_col: Column) -> Column:
    """True when some label has a missing or null required field."""
    return F.exists(labels_col,
                    lambda b: reduce(lambda a, c: a | c, [b[f].isNull() for f in REQUIRED_LABEL_FIELDS]))


def unsafe_class(labels_col: Column) -> Column:
    """True when some label's class contains '/', which would leave the output folder."""
    return F.exists(labels_col, lambda b: F.coalesce(b["class"].contains("/"), F.lit(False)))


def document_text(doc: Column) -> Column:
    """Compact JSON text of a VARIANT document, equal to the original as parsed JSON."""
    return F.to_json(doc)


def labels_json(labels_col: Column) -> Column:
    """JSON array text of label structs, keys in struct order."""
    return F.to_json(labels_col)


def rewrite_document(text: str, new_labels: str) -> str:
    """The annotation ``text`` with ``labels`` replaced, laid out 4 spaces per level.

    Every other top-level key keeps its value and position; an absent ``labels`` key is added
    last. Non-ASCII characters are written as ``\\u`` escapes and there is no final newline.
    """
    doc = json.loads(text)
    doc["labels"] = json.loads(new_labels)
    return json.dumps(doc, indent=4)
