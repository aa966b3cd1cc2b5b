from colonyframe.operators import mapreduce

# the worked sales example: (sale id, store, product, quantity)
SALES = [(1, "Centro", "Manzana", 10), (2, "Norte", "Banana", 5), (3, "Centro", "Manzana", 15),
         (4, "Sur", "Manzana", 8), (5, "Norte", "Pera", 12), (6, "Sur", "Banana", 7),
         (7, "Centro", "Manzana", 10), (8, "Norte", "Pera", 6), (9, "Sur", "Pera", 9),
         (10, "Centro", "Banana", 11), (11, "Norte", "Banana", 4), (12, "Sur", "Manzana", 5),
         (13, "Centro", "Pera", 8), (14, "Norte", "Manzana", 12), (15, "Sur", "Banana", 6)]
SCHEMA = "sale_id bigint, store string, product string, quantity int"


def test_sales_example(spark):
    df = spark.createDataFrame(SALES, SCHEMA)
    totals = {r.product: r.total for r in mapreduce.sum_by_key(df).collect()}
    assert totals == {"Banana": 33, "Manzana": 60, "Pera": 35}
    grouped = {r.product: (r.sale_ids, r.quantities) for r in mapreduce.group_values(df).collect()}
    assert grouped["Banana"] == ([2, 6, 10, 11, 15], [5, 7, 11, 4, 6])
    assert grouped["Pera"] == ([5, 8, 9, 13], [12, 6, 9, 8])
    assert len(mapreduce.emit_pairs(df).collect()) == 15


def test_clean_totals_merge_names_and_drop_resent_lines(spark):
    rows = [(1, "A", "Kiwi ", 3), (1, "A", "Kiwi ", 3), (2, "B", "kiwi", -2), (3, "B", " KIWI", None),
            (4, "C", "mango organic", 1), (5, "C", "mango  organic", 2)]
    got = {r.product_key: r for r in mapreduce.product_totals_clean(spark.createDataFrame(rows, SCHEMA)).collect()}
    k = got["kiwi"]
    assert (k.lines, k.total, k.returns, k.returned) == (3, 1, 1, 2)
    assert "mango organic" in got and "mango  organic" in got
    by_pair = {(r.store, r.product): (r.lines, r.total)
               for r in mapreduce.store_product_totals(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert by_pair[("A", "Kiwi ")] == (2, 6) and by_pair[("B", " KIWI")] == (1, None)
