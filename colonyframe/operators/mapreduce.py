"""The sales example as map, shuffle and reduce steps, expressed as DataFrame operations.

``sum_by_key`` is one ``groupBy().agg(sum)``: Spark sums map-side (partial aggregation) before
the shuffle, so a product holding a tenth of all lines sends one partial sum per task. The
shuffle step ``group_values`` must return every value of a key in one row; it sorts values in
bounded sub-groups (key, sale-id bucket) first and only concatenates presorted chunks per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# sale ids per pre-sorted chunk in group_values
_CHUNK = 1 << 16


def emit_pairs(receipts: DataFrame, key: str = "product", value: str = "quantity") -> DataFrame:
    """Map step: one (key, value) pair per line, text and nulls as stored."""
    return receipts.select(F.col(key).alias("key"), F.col(value).alias("value"))


def group_values(receipts: DataFrame) -> DataFrame:
    """Shuffle step: per product, all sale ids ascending and their quantities in the same order."""
    chunk = F.floor(F.col("sale_id") / F.lit(_CHUNK))
    partial = (receipts.groupBy("product", chunk.alias("_chunk"))
               .agg(F.sort_array(F.collect_list(F.struct("sale_id", "quantity"))).alias("_items")))
    merged = partial.groupBy("product").agg(
        F.sort_array(F.collect_list(F.struct("_chunk", "_items"))).alias("_chunks"))
    items = F.flatten(F.transform("_chunks", lambda c: c["_items"]))
    return merged.select(
        "product",
        F.transform(items, lambda i: i["sale_id"]).alias("sale_ids"),
        F.transform(items, lambda i: i["quantity"]).alias("quantities"))


def sum_by_key(receipts: DataFrame) -> DataFrame:
    """Reduce step: total quantity per product (returns included; null when all are null)."""
    return receipts.groupBy("product").agg(F.sum("quantity").cast("bigint").alias("total"))


def store_product_totals(receipts: DataFrame) -> DataFrame:
    """Lines and total quantity per (store, product), both compared exactly."""
    return receipts.groupBy("store", "product").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("total"))


def product_key(product) -> F.Column:
    """Product name without surrounding white space, lower-cased (inner spaces kept)."""
    return F.lower(F.regexp_replace(product, r"^\s+|\s+$", ""))


def product_totals_clean(receipts: DataFrame) -> DataFrame:
    """Totals per cleaned product after dropping re-sent lines (equal sale_id).

    Re-sent lines are exact copies, so one ``dropDuplicates`` on sale_id (a shuffle on a
    near-unique key, no skew) removes them before the per-product aggregation.
    """
    once = receipts.dropDuplicates(["sale_id"])
    q = F.col("quantity")
    return once.groupBy(product_key(F.col("product")).alias("product_key")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(q).cast("bigint").alias("total"),
        F.count_if(q < 0).alias("returns"),
        F.coalesce(-F.sum(F.when(q < 0, q)), F.lit(0)).cast("bigint").alias("returned"))


# Expected-result SQL (DuckDB dialect) over the sale lines table ``store_receipts``.

PRODUCT_PAIRS_SQL = """
SELECT product AS key, quantity AS value FROM store_receipts
"""

PRODUCT_VALUES_SQL = """
SELECT product,
       list(sale_id ORDER BY sale_id) AS sale_ids,
       list(quantity ORDER BY sale_id, quantity NULLS LAST) AS quantities
FROM store_receipts
GROUP BY product
"""

PRODUCT_TOTALS_SQL = """
SELECT product, CAST(sum(quantity) AS BIGINT) AS total FROM store_receipts GROUP BY product
"""

STORE_PRODUCT_TOTALS_SQL = """
SELECT store, product, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS total
FROM store_receipts
GROUP BY store, product
"""

CLEAN_PRODUCT_TOTALS_SQL = """
WITH once AS (
  SELECT sale_id, any_value(product) AS product, any_value(quantity) AS quantity
  FROM store_receipts GROUP BY sale_id
)
SELECT lower(regexp_replace(product, '^\\s+|\\s+$', '', 'g')) AS product_key,
       count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS total,
       count(*) FILTER (WHERE quantity < 0) AS returns,
       CAST(coalesce(-sum(quantity) FILTER (WHERE quantity < 0), 0) AS BIGINT) AS returned
FROM once
GROUP BY 1
"""
