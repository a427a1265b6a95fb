"""Reference discovery on made-up nested records."""

from __future__ import annotations

from labcat.operators.references import discover_references

SCHEMA = (
    "id long, name string, plain struct<a:int>, owner struct<classname:string,id:long>, "
    "parts array<struct<classname:string,id:long,name:string,maker:struct<classname:string,id:long,town:string>>>"
)


def test_references_of_nested_records(spark):
    made = ("part", 5, "p5", ("firm", 9, None))
    rows = [
        (1, "a", (1,), ("user", 7), [made, ("part", 6, None, ("firm", 9, "X"))]),
        (2, "b", None, ("user", None), [made, ("part", 6, "p6", None)]),
        (3, "c", None, None, [("part", None, "no id", ("firm", 1, "Y"))]),
        (4, "d", None, None, []),
        (5, "e", None, None, [made, None]),
        (6, "f", None, None, None),
    ]
    got = discover_references(spark.createDataFrame(rows, SCHEMA), "thing")
    assert sorted(map(tuple, got.collect())) == [
        ("part", 5, "maker", 1, "firm", 9, True, False),
        ("part", 6, "maker", 1, "firm", 9, True, True),
        ("thing", 1, "owner", 1, "user", 7, True, False),
        ("thing", 1, "parts", 1, "part", 5, False, True),
        ("thing", 1, "parts", 2, "part", 6, False, True),
        ("thing", 2, "parts", 1, "part", 5, False, True),
        ("thing", 2, "parts", 2, "part", 6, False, True),
    ]
    assert discover_references(got.withColumnRenamed("source_id", "id"), "edge").collect() == []
