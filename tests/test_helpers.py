from pyspark.sql import functions as F

from panelkit.functions import drop_suffix
from panelkit.operators.relational import select_by_position, union_all


def test_columns_by_position(spark):
    df = spark.range(1).select(*[F.lit(i).alias(c) for i, c in enumerate("abcdef")])
    assert select_by_position(df, 1, 5, drop=[2]).columns == ["b", "d", "e"]
    assert select_by_position(df, 4).columns == ["e", "f"]


def test_union_fills_missing_columns_with_null(spark):
    a = spark.createDataFrame([(1, "x")], "id int, only_a string")
    b = spark.createDataFrame([(2.5, 2)], "only_b double, id int")
    assert sorted(map(tuple, union_all([a, b], allow_missing=True).collect())) == [(1, "x", None), (2, None, 2.5)]


def test_drop_suffix_of_short_and_null_text(spark):
    df = spark.createDataFrame([("Curry (Tie)",), ("abc",), (None,)], "name string")
    assert [r[0] for r in df.select(drop_suffix("name", 6)).collect()] == ["Curry", "", None]
