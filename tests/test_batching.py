import math

from colonyframe.operators import tables


def test_filter_range_is_half_open(spark):
    df = spark.createDataFrame([(i,) for i in [9, 10, 11, 19, 20, 21]], "sale_id bigint")
    assert sorted(r.sale_id for r in tables.filter_range(df, "sale_id", 10, 20).collect()) == [10, 11, 19]
