"""Everyday table operators on DataFrames: projection, filters, joins, aggregates, profiles.

They are thin, declarative compositions so Catalyst can push filters and column selections into
the scan and choose join strategies; each documents the semantics it guarantees (exact text
comparison, null handling, repeated rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from colonyframe.operators.ordering import rank_by


def select_columns(df: DataFrame, *names: str) -> DataFrame:
    """Keeps the named columns, in that order."""
    return df.select(*names)


def derive_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Adds (or replaces) one computed column."""
    return df.withColumn(name, expr)


def with_sepal_area(df: DataFrame) -> DataFrame:
    """Flowers with ``sepal_area = sepal_length * sepal_width`` (null when a factor is null)."""
    return derive_column(df, "sepal_area", F.col("sepal_length") * F.col("sepal_width"))


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Removes columns; names that do not exist are ignored."""
    return df.drop(*names)


def filter_rows(df: DataFrame, column: str = "sepal_length", threshold: float = 5.0,
                key_column: str = "species", key: str = "setosa") -> DataFrame:
    """Rows with ``column > threshold`` (strict) and ``key_column == key`` (exact text)."""
    return df.filter((F.col(column) > F.lit(threshold)) & (F.col(key_column) == F.lit(key)))


def filter_range(df: DataFrame, column: str, start: int, end: int) -> DataFrame:
    """Rows with ``start <= column < end`` (half-open, unlike ``between``)."""
    return df.filter((F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(end)))


def sort_rows(df: DataFrame, column: str = "sepal_length") -> DataFrame:
    """Every row with ``rank``: 1 + rows with a strictly greater ``column``; nulls rank last."""
    ranked = rank_by(df, column, descending=True)
    return ranked.select("rank", *df.columns)


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows, for a quick look (which rows is not specified)."""
    return df.limit(n)


def top_k(df: DataFrame, column: str = "sepal_length", k: int = 5) -> DataFrame:
    """The ``k`` rows with the largest ``column`` (nulls last), ranked 1..k.

    ``orderBy(...).limit(k)`` plans as a distributed top-k (each task keeps k rows); the final
    ranking runs over those k rows only.
    """
    order = [F.col(column).desc_nulls_last()] + [F.col(c).asc_nulls_last()
                                                 for c in df.columns if c != column]
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *df.columns)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def describe_table(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """count, mean, sample standard deviation, min and max per numeric column, as typed values.

    One aggregation pass computes every statistic; ``stack`` turns the single row into one row
    per column.
    """
    cols = columns or numeric_columns(df)
    stats = []
    for c in cols:
        x = F.col(c).cast("double")
        stats += [F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                  F.stddev_samp(x).alias(f"{c}__stddev"), F.min(x).alias(f"{c}__min"),
                  F.max(x).alias(f"{c}__max")]
    wide = df.agg(*stats)
    parts = ", ".join(f"'{c}', `{c}__count`, `{c}__mean`, `{c}__stddev`, `{c}__min`, `{c}__max`"
                      for c in cols)
    return wide.selectExpr(
        f"stack({len(cols)}, {parts}) as (column_name, count, mean, stddev, min, max)")


def schema_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The schema as rows: position (from 1), name, simple type name, nullable."""
    rows = [(i, f.name, f.dataType.simpleString(), f.nullable)
            for i, f in enumerate(df.schema.fields, start=1)]
    return spark.createDataFrame(rows, "position int, name string, type string, nullable boolean")


def group_average(df: DataFrame, keys: list[str] | str = "species", value: str = "petal_length",
                  alias: str = "avg_petal_length") -> DataFrame:
    """Mean of ``value`` per group (exact keys; null keys form their own group)."""
    keys = [keys] if isinstance(keys, str) else keys
    return df.groupBy(*keys).agg(F.avg(value).alias(alias))


def join_lookup(df: DataFrame, lookup: DataFrame, on: str = "species",
                columns: tuple[str, ...] = ("species", "common_name", "sepal_length",
                                            "petal_length")) -> DataFrame:
    """Inner equi-join on a shared column, which appears once; null keys never match.

    No hint is given: Catalyst broadcasts the lookup when its measured size is under the
    broadcast threshold and falls back to a sort-merge join otherwise.
    """
    return df.join(lookup, on=on, how="inner").select(*columns)


def species_profile(flowers: DataFrame, names: DataFrame) -> DataFrame:
    """Per known species: flowers, large ones (sepal_length > 5), mean sepal area, max petal.

    Flowers are aggregated per species first (map-side partial aggregation), then the small
    per-species result is joined to the lookup, so a dominant species costs nothing extra.
    """
    area = F.col("sepal_length") * F.col("sepal_width")
    per_species = flowers.filter(F.col("species").isNotNull()).groupBy("species").agg(
        F.count(F.lit(1)).alias("flowers"),
        F.count_if(F.col("sepal_length") > 5.0).alias("large"),
        F.avg(area).alias("avg_sepal_area"),
        F.max("petal_length").alias("max_petal_length"))
    return names.join(per_species, "species", "left").select(
        "species", "common_name",
        F.coalesce(F.col("flowers"), F.lit(0)).cast("bigint").alias("flowers"),
        F.coalesce(F.col("large"), F.lit(0)).cast("bigint").alias("large"),
        "avg_sepal_area", "max_petal_length")


def count_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table (repeated and all-null rows included)."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Expected-result SQL (DuckDB dialect) over ``flower_samples``, ``species_names`` and ``store_receipts``.

FLOWER_MEASURES_SQL = """
SELECT sepal_length, petal_length, species FROM flower_samples
"""

SEPAL_AREAS_SQL = """
SELECT *, sepal_length * sepal_width AS sepal_area FROM flower_samples
"""

FLOWERS_SQL = """
SELECT sepal_length, sepal_width, petal_length, petal_width, species FROM flower_samples
"""

LARGE_SETOSA_SQL = """
SELECT * FROM flower_samples WHERE sepal_length > 5.0 AND species = 'setosa'
"""

SEPAL_LENGTH_RANKS_SQL = """
SELECT rank() OVER (ORDER BY sepal_length DESC NULLS LAST) AS rank, *
FROM flower_samples
"""

FLOWER_COMMON_NAMES_SQL = """
SELECT f.species, n.common_name, f.sepal_length, f.petal_length
FROM flower_samples f JOIN species_names n ON f.species = n.species
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'plate_files' AS table_name, count(*) AS rows FROM plate_files
UNION ALL SELECT 'store_receipts', count(*) FROM store_receipts
UNION ALL SELECT 'flower_samples', count(*) FROM flower_samples
UNION ALL SELECT 'species_names', count(*) FROM species_names
"""

SALE_ID_RANGE_SQL = """
SELECT * FROM store_receipts WHERE sale_id >= 1000 AND sale_id < 2000
"""

SALE_LINES_SQL = """
SELECT sale_id, store, product, quantity FROM store_receipts
"""
