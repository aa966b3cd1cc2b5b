import math
import statistics

from pyspark.sql import functions as F

from colonyframe.operators import tables

SCHEMA = "sepal_length double, sepal_width double, petal_length double, petal_width double, species string"
# made-up flower rows with ties, exact 5.0, nulls, case and space variants
FLOWERS = [(5.0, 3.0, 1.4, 0.2, "setosa"), (5.1, 3.5, 1.4, 0.2, "setosa"), (5.1, 3.5, 1.4, 0.2, "setosa"),
           (6.2, 2.9, 4.3, 1.3, "versicolor"), (None, 3.0, 5.1, 1.8, "virginica"),
           (5.4, None, 1.5, 0.4, "Setosa"), (5.6, 3.0, None, 0.4, "setosa "), (7.7, 3.8, 6.7, 2.2, None),
           (4.9, 2.5, 4.5, 1.7, "hybrida")]
NAMES = [("setosa", "a"), ("versicolor", "b"), ("virginica", "c"), ("lutescens", "d")]


def test_filter_sort_top(spark):
    df = spark.createDataFrame(FLOWERS, SCHEMA)
    kept = tables.filter_rows(df).collect()
    assert len(kept) == 2 and all(r.sepal_length == 5.1 for r in kept)
    ranks = sorted((r.sepal_length is None, -(r.sepal_length or 0), r.rank) for r in tables.sort_rows(df).collect())
    assert [r[2] for r in ranks] == [1, 2, 3, 4, 5, 5, 7, 8, 9]
    top = tables.top_k(df, k=5).collect()
    assert [r.rank for r in top] == [1, 2, 3, 4, 5]
    assert [r.sepal_length for r in top] == [7.7, 6.2, 5.6, 5.4, 5.1]


def test_describe_matches_statistics(spark):
    df = spark.createDataFrame(FLOWERS, SCHEMA)
    got = {r.column_name: r for r in tables.describe_table(df).collect()}
    assert set(got) == {"sepal_length", "sepal_width", "petal_length", "petal_width"}
    values = [r[0] for r in FLOWERS if r[0] is not None]
    s = got["sepal_length"]
    assert s["count"] == len(values) and math.isclose(s.mean, statistics.mean(values))
    assert math.isclose(s.stddev, statistics.stdev(values)) and (s.min, s.max) == (4.9, 7.7)


def test_joins_and_profiles(spark):
    df = spark.createDataFrame(FLOWERS, SCHEMA)
    names = spark.createDataFrame(NAMES, "species string, common_name string")
    joined = tables.join_lookup(df, names).collect()
    assert sorted(r.species for r in joined) == ["setosa"] * 3 + ["versicolor", "virginica"]
    prof = {r.species: r for r in tables.species_profile(df, names).collect()}
    assert prof["lutescens"].flowers == 0 and prof["lutescens"].avg_sepal_area is None
    assert prof["setosa"].flowers == 3 and prof["setosa"].large == 2
    avg = {r.species: r.avg_petal_length for r in tables.group_average(df).collect()}
    assert avg["setosa "] is None and None in avg
    schema = tables.schema_table(spark, df).collect()
    assert [(r.position, r.name, r.type) for r in schema][-1] == (5, "species", "string")
    assert tables.drop_columns(tables.with_sepal_area(df), "sepal_area", "missing").columns == df.columns
    counts = {r.table_name: r.rows for r in tables.count_rows({"f": df, "n": names}).collect()}
    assert counts == {"f": 9, "n": 4}
    assert tables.preview(df, 3).count() == 3
    assert df.select(F.lit(1)).count() == 9


def test_rank_with_a_dominant_value_at_any_partitioning(spark):
    # a third of the rows share one value; ranks must not depend on how the input is split
    values = [5.0] * 300 + [float(i % 37) / 4 for i in range(600)] + [None] * 20
    df = spark.createDataFrame([(v,) for v in values], "sepal_length double")
    expected = {}
    for v in values:
        if v is not None and v not in expected:
            expected[v] = 1 + sum(1 for w in values if w is not None and w > v)
    nulls = 1 + sum(1 for w in values if w is not None)
    for parts in (1, 5, 13):
        got = tables.sort_rows(df.repartition(parts)).collect()
        assert len(got) == len(values)
        assert all(r["rank"] == (nulls if r.sepal_length is None else expected[r.sepal_length]) for r in got)
