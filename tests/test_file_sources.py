"""File-touching sources on small hand-made inputs: listings with checksums,
staging copies, zip members, base64 payloads and search-result texts."""

from __future__ import annotations

import base64
import hashlib
import io
import os
import tempfile
import zipfile

from labcat.sources import archives, payloads


def _tree(spec: dict[str, bytes]) -> str:
    root = tempfile.mkdtemp(prefix="labcat-tree-")
    for rel, data in spec.items():
        full = os.path.join(root, rel)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "wb") as fh:
            fh.write(data)
    return root


def _zip(entries: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in entries.items():
            zf.writestr(name, data)
    return buf.getvalue()


def test_archive_members_globs_and_root(spark):
    rows = [
        (1, _zip({"run/": b"", "run/a.raw": b"a", "run/sub/b.txt": b"b", "run/c.log": b"c"})),
        (2, _zip({"run/a.raw": b"a", "README.txt": b"r"})),
        (3, _zip({"../evil.raw": b"x", "ok.raw": b"y"})),
        (4, b"not a zip"),
    ]
    df = spark.createDataFrame(rows, "archive_id bigint, content binary")
    got = sorted(
        (r["archive_id"], r["member"], r["path"], r["reason"])
        for r in archives.archive_members(df, include=["*.raw", "*/sub/*"], exclude=["*c.log"], strip_root=True).collect()
    )
    assert got == sorted([
        (1, "run/a.raw", "a.raw", None),
        (1, "run/sub/b.txt", "sub/b.txt", None),
        (2, "run/a.raw", "run/a.raw", None),
        (3, "../evil.raw", None, "unsafe_path"),
        (3, "ok.raw", "ok.raw", None),
        (4, None, None, "bad_archive"),
    ], key=str)
    plain = {r["path"] for r in archives.archive_members(df.where("archive_id = 1")).collect()}
    assert plain == {"run/a.raw", "run/sub/b.txt", "run/c.log"}


def test_payload_decoding_and_round_trip(spark):
    text = "Grüße\nline two\n" * 20
    rows = [
        (1, base64.encodebytes(text.encode()).decode()),  # line-broken base64
        (2, base64.b64encode(b"\xff\xfe\x00").decode()),  # bytes that are not UTF-8
        (3, None),
        (4, "@@not base64@@"),
        (5, ""),
    ]
    df = payloads.encode_payloads(payloads.decode_payloads(spark.createDataFrame(rows, "id bigint, base64 string")), "content", "again")
    got = {r["id"]: r for r in df.collect()}
    assert got[1]["text"] == text and got[1]["md5"] == hashlib.md5(text.encode()).hexdigest() and got[1]["reason"] is None
    assert got[1]["again"] == base64.b64encode(text.encode()).decode()
    assert got[2]["reason"] == "not_utf8" and got[2]["size"] == 3
    assert got[3]["reason"] == "missing" and got[3]["content"] is None
    assert got[4]["reason"] == "invalid_base64"
    assert got[5]["size"] == 0 and got[5]["text"] == ""


def test_table_round_trip_keeps_text(spark):
    from labcat.sources import tables

    rows = [(1, "", "plain"), (2, None, " padded "), (3, 'say "hi"', "a,b\tc"), (4, "two\nlines", "x")]
    df = spark.createDataFrame(rows, "n int, a string, b string")
    for fmt in ("csv", "tsv"):
        out = os.path.join(tempfile.mkdtemp(prefix="labcat-table-"), f"t.{fmt}")
        tables.write_table(df, out)
        back = tables.read_table(spark, out)
        assert dict(back.dtypes)["n"] == "int"
        assert sorted(map(tuple, back.collect())) == sorted(rows, key=lambda r: r[0])
    pq_out = os.path.join(tempfile.mkdtemp(prefix="labcat-table-"), "t.parquet")
    tables.write_table(df, pq_out)
    assert sorted(map(tuple, tables.read_table(spark, pq_out).collect())) == rows


def test_record_exports_read_back(spark):
    from labcat.sources import tables

    recs = spark.createDataFrame(
        [(1, ("a", 2), [("resource", 5)], None), (2, ("b", None), [], "x")],
        "id bigint, app struct<name:string,n:int>, inputs array<struct<classname:string,id:bigint>>, note string",
    )
    base = tempfile.mkdtemp(prefix="labcat-records-")
    tables.write_records(recs, f"{base}/r.json")
    back = tables.read_records(spark, f"{base}/r.json")
    assert set(back.columns) == {"id", "app", "inputs", "note"}
    assert {r["id"]: r["note"] for r in back.collect()} == {1: None, 2: "x"}
    tables.write_records(recs, f"{base}/r.tsv")
    flat = tables.read_table(spark, f"{base}/r.tsv")
    assert flat.columns == ["id", "inputs", "note", "app_name", "app_n"]
    assert {r["id"]: r["inputs"] for r in flat.collect()} == {1: '[{"classname":"resource","id":5}]', 2: "[]"}
    tables.write_records(recs, f"{base}/r.xml", row_tag="workunit")
    xml = tables.read_records(spark, f"{base}/r.xml", row_tag="workunit", schema=recs.schema)
    assert {r["id"]: r["app"]["name"] for r in xml.collect()} == {1: "a", 2: "b"}


def test_archive_members_from_paths(spark):
    folder = tempfile.mkdtemp(prefix="labcat-zips-")
    with open(os.path.join(folder, "a.zip"), "wb") as fh:
        fh.write(_zip({"run/": b"", "run/x.raw": b"x" * 3_000_000, "run/y.txt": b"y"}))
    with open(os.path.join(folder, "bad.zip"), "wb") as fh:
        fh.write(b"junk")
    df = spark.createDataFrame(
        [(1, os.path.join(folder, "a.zip")), (2, os.path.join(folder, "bad.zip")), (3, os.path.join(folder, "none.zip"))],
        "archive_id bigint, path string",
    )
    got = sorted(
        ((r["archive_id"], r["path"], r["md5"], r["reason"]) for r in archives.archive_members(df, strip_root=True, path_col="path").collect()),
        key=str,
    )
    assert got == sorted([
        (1, "x.raw", hashlib.md5(b"x" * 3_000_000).hexdigest(), None),
        (1, "y.txt", hashlib.md5(b"y").hexdigest(), None),
        (2, None, None, "bad_archive"),
        (3, None, None, "bad_archive"),
    ], key=str)
