"""Typed inputs: NULLs, NaN, signed zeros, separators inside values, lists."""

from helpers import fd_set
from pyspark.sql import functions as F

from tabledeps.operators.discover import candidate_keys, fd_discover
from tabledeps.operators.profile import distinct_count
from tabledeps.sources.feed import Field, convert, typed_scan


def test_nulls(spark):
    df = spark.createDataFrame([(1, "x"), (1, None), (None, "y"), (None, "y")], "a int, b string")
    assert fd_set(fd_discover(df), ["a", "b"]) == {(0b10, 0)}
    assert distinct_count(df, ["a", "b"]).collect()[0]["n_classes"] == 3


def test_separators_inside_values(spark):
    df = spark.createDataFrame(
        [("a,b", "c", 1), ("a", "b,c", 2), ("a", "c", 3), ("a,b", "b,c", 3)], "a string, b string, c int"
    )
    assert fd_set(fd_discover(df), ["a", "b", "c"]) == {(0b011, 2), (0b101, 1), (0b110, 0)}


def test_nan_and_signed_zero_are_equal_values(spark):
    df = spark.createDataFrame(
        [(float("nan"), "p"), (float("nan"), "p"), (0.0, "q"), (-0.0, "q"), (1.0, "q")], "x double, y string"
    )
    assert fd_set(fd_discover(df), ["x", "y"]) == {(0b01, 1)}


def test_list_column(spark):
    df = spark.createDataFrame(
        [(1, ["a"]), (2, ["a", "b"]), (3, ["b", "a"]), (4, []), (5, None), (5, None)], "k int, u array<string>"
    )
    assert fd_set(fd_discover(df), ["k", "u"]) == {(0b01, 1), (0b10, 0)}
    keys = {tuple(r["attrs"]) for r in candidate_keys(df).collect()}
    assert keys == {("k",), ("u",)}


def test_map_column_rejected(spark):
    import pytest

    df = spark.createDataFrame([(1, {"a": 1})], "k int, m map<string,int>")
    with pytest.raises(TypeError):
        fd_discover(df)


def test_pieces_of_a_feed_convert_only_as_a_whole(spark):
    times = ["2026-03-01T10:59:59Z", "2026-03-01T10:59:60Z", "2026-03-01 10:59:59", "2026-03-01 10:59:60", "2026-03-01T10:59:59Z\r"]
    numbers = ["12", "-7", "12\r", "12\n", "+1", "9999999999"]
    as_time = spark.createDataFrame([(t,) for t in times], "p string").select(convert(F.col("p"), "timestamp")).collect()
    assert [r[0] is not None for r in as_time] == [True, False, True, False, False]
    as_int = spark.createDataFrame([(n,) for n in numbers], "p string").select(convert(F.col("p"), "int")).collect()
    assert [r[0] for r in as_int] == [12, -7, None, None, None, None]


def test_lines_are_split_once_for_all_fields(spark):
    fields = [Field("t", "timestamp", False), Field("n", "int", True), Field("s", "string", True)]
    lines = ["2026-03-01 10:00:00,7,x", "2026-03-01T10:00:00Z,,", "t,n,s", "2026-03-01 10:00:00,y,x", ",1,x", "", "a,b,c,d"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id int, line string")
    kept, rejected = typed_scan(df, fields)
    assert [(r["line_id"], r["n"], r["s"]) for r in kept.orderBy("line_id").collect()] == [(0, 7, "x"), (1, None, None)]
    assert [tuple(r) for r in rejected.orderBy("line_id").collect()] == [
        (2, 3, "header", None), (3, 3, "bad_value", "n"), (4, 3, "bad_value", "t"), (5, 1, "short", None), (6, 4, "long", None)
    ]
    for out in (kept, rejected):
        assert out._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
