"""Dataset jobs against reference SQL, plus round trips through CSV files."""

from __future__ import annotations

import csv
import io
import os

import pytest
from pyspark.sql import functions as F

from labcat.operators import datasets as D
from labcat.plans import datasets as DS
from tests.compare import assert_same

CASES = [
    (DS.dataset_to_table, DS.DATASET_TO_TABLE_SQL),
    (DS.infer_dataset_column_types, DS.INFER_DATASET_COLUMN_TYPES_SQL),
    (DS.table_to_dataset, DS.TABLE_TO_DATASET_SQL),
    (DS.lint_dataset_cells, DS.LINT_DATASET_CELLS_SQL),
    (DS.dataset_resource_files, DS.DATASET_RESOURCE_FILES_SQL),
    (DS.samples_of_dataset, DS.SAMPLES_OF_DATASET_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_mid", "sf_odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), base, sql)


def test_cells_ignore_field_order(spark):
    schema = (
        "id long, attribute array<struct<name:string,position:string,type:string>>, "
        "item array<struct<field:array<struct<attributeposition:string,value:string>>>>"
    )
    attrs = [("Color", "1", "String"), ("Shape", "2", "String")]
    items = [([("1", "Red"), ("2", "Square")],), ([("2", "Circle"), ("1", "Blue")],), ([("1", None)],)]
    df = spark.createDataFrame([(1, attrs, items)], schema)
    rows = D.dataset_cells(df).orderBy("row_pos", "position").select("row_pos", "column_name", "value").collect()
    assert [tuple(r) for r in rows] == [
        (1, "Color", "Red"), (1, "Shape", "Square"), (2, "Color", "Blue"), (2, "Shape", "Circle"),
        (3, "Color", ""), (3, "Shape", ""),
    ]


def test_infer_column_types_of_wide_table(spark):
    df = spark.createDataFrame(
        [("a", 1, "1", "1", "3"), ("b", 2, "2", "2", "a")],
        "str string, int long, int_as_str string, Dataset string, resource string",
    )
    assert D.infer_column_types(df) == {
        "str": "String", "int": "Integer", "int_as_str": "String", "Dataset": "Dataset", "resource": "String",
    }


def test_table_to_cells_round_trip(spark):
    df = spark.createDataFrame([(2, "y"), (1, "x"), (3, None)], "a long, b string")
    columns, cells = D.table_to_cells(df, ["a"], dataset_id=7)
    assert [tuple(r) for r in columns.orderBy("position").collect()] == [(7, 1, "a", "Integer"), (7, 2, "b", "String")]
    got = sorted(tuple(r) for r in cells.select("row_pos", "column_name", "value").collect())
    assert got == [(1, "a", "1"), (1, "b", "x"), (2, "a", "2"), (2, "b", "y"), (3, "a", "3"), (3, "b", None)]


def test_csv_export_reads_back_exactly(spark, sf_odd, tmp_path):
    out = str(tmp_path / "csv")
    lines = DS.export_dataset_files(spark, sf_odd, out)
    expected = {(r["dataset_id"], r["row_pos"], r["position"]): r["value"] for r in DS.dataset_to_table(spark, sf_odd).collect()}
    # Python's csv reader on the written files gives the stored values back.
    seen = {}
    for root, _, files in os.walk(out):
        for name in files:
            if not name.startswith("part-"):
                continue
            ds = int(root.rsplit("dataset_id=", 1)[1])
            with open(os.path.join(root, name), newline="", encoding="utf-8") as fh:
                records = list(csv.reader(fh))
            for row_pos, rec in enumerate(records[1:], start=1):
                for pos, v in enumerate(rec, start=1):
                    seen[(ds, row_pos, pos)] = v
    assert seen == expected
    back = DS.import_table_files(spark, out)
    got = {(r["dataset_id"], r["row_pos"], r["position"]): r["value"] for r in back.collect()}
    assert got == expected
    assert lines.where(F.col("line_no") == 1).count() == spark.read.parquet(os.path.join(sf_odd, "datasets.parquet")).count()


def test_csv_field_quoting(spark):
    df = spark.createDataFrame([("a",), ("",), (" x",), ('say "hi"',), ("a,b",), ("l1\nl2",)], "v string")
    got = [r[0] for r in df.select(D.csv_field(F.col("v"))).collect()]
    assert got == ["a", '""', '" x"', '"say ""hi"""', '"a,b"', '"l1\nl2"']
    for raw, field in zip(["a", "", " x", 'say "hi"', "a,b", "l1\nl2"], got):
        assert next(csv.reader(io.StringIO(field))) in ([raw], []) and (raw == "" or next(csv.reader(io.StringIO(field))) == [raw])


def test_many_short_csv_files_are_written_by_many_tasks(spark, tmp_path):
    lines = spark.range(600).selectExpr("id % 200 AS workunit_id", "3 - id div 200 AS line_no", "concat('é,', 3 - id div 200) AS line")
    out = tmp_path / "csv"
    D.write_csv_files(lines, str(out), "workunit_id")
    files = [file for file in out.glob("*/*") if not file.name.startswith(".")]
    assert {file.parent.name for file in files} == {f"workunit_id={n}" for n in range(200)} and len(files) == 200
    assert {file.read_text(encoding="utf-8") for file in files} == {"é,1\né,2\né,3\n"}
    assert len({file.name for file in files}) >= 4
