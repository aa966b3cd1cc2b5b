"""User code and SQL over distributed tables.

``map_records`` runs a user's Python function on every record inside ``mapInArrow`` tasks (Arrow
batches in and out), declares the result schema up front and turns a failure on one record into
an error row, so one bad record never stops the job. ``sql_query`` registers DataFrames as
temporary views and runs a statement through Spark SQL.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from colonyframe.session import ship_package


def map_records(df: DataFrame, func: Callable[[dict], dict], schema: T.StructType,
                key: str | None = None) -> DataFrame:
    """Applies ``func(record) -> dict`` to every row; returns ``schema`` plus ``error``.

    ``key`` names an input column copied to the output first, so error rows stay traceable.
    A record whose function raises yields nulls and the exception text in ``error``.
    """
    ship_package(df.sparkSession)
    fields = ([T.StructField(key, df.schema[key].dataType)] if key else []) + list(schema.fields) \
        + [T.StructField("error", T.StringType())]
    out_schema = T.StructType(fields)
    arrow_schema = to_arrow_schema(out_schema)
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for record in batch.to_pylist():
                row = {key: record[key]} if key else {}
                try:
                    result = func(record) or {}
                    row.update({n: result.get(n) for n in names})
                    row["error"] = None
                except Exception as exc:  # the record becomes an error row
                    row.update({n: None for n in names})
                    row["error"] = f"{type(exc).__name__}: {exc}"
                rows.append(row)
            yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    return df.mapInArrow(run, out_schema)


def sql_query(spark: SparkSession, statement: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Registers each table as a temporary view under its name and runs ``statement``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)


def annotation_box_count(record: dict) -> dict:
    """Example record function: kind of file and, for annotations, the number of boxes.

    An annotation that does not parse raises, which ``map_records`` reports as an error row.
    """
    path = record["path"]
    if path.endswith(".json"):
        content = record["content"] or b""
        doc = json.loads(content.decode("utf-8"))
        if not isinstance(doc, dict):
            raise ValueError("annotation is not a JSON object")
        return {"kind": "annotation", "boxes": len(doc.get("labels") or [])}
    if path.endswith(".jpg"):
        return {"kind": "image", "boxes": None}
    return {"kind": "other", "boxes": None}
