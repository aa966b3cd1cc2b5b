"""Table writers: Parquet, CSV and JSON lines to any file system or object store, and JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


#: How to read a CSV file of :func:`write_table`, so that text keeps its spaces, quotes and line breaks. No text
#: stands for null, so that an empty field is null and a quoted empty one an empty text.
CSV_READ_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "lineSep": "\n", "nullValue": "\0",
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                options: dict[str, str] | None = None) -> None:
    """Writes ``df`` in ``fmt`` ('parquet', 'csv' with a header, 'json' lines), replacing
    what was at ``path`` by default. CSV keeps surrounding spaces and line breaks in text and writes null as
    an empty unquoted field, so that reading it with ``CSV_READ_OPTIONS`` gives the same rows."""
    writer = df.write.mode(mode)
    if fmt == "csv":
        writer = (writer.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
                  .option("ignoreTrailingWhiteSpace", "false").option("escape", '"'))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.format(fmt).save(path)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               properties: dict[str, str] | None = None) -> None:
    """Writes ``df`` to a database table over JDBC (one connection per task)."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
