"""Streaming jobs over file events: results against reference SQL, restarts
and replays, and small hand-made feeds with the awkward cases."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from labcat.plans import streams as S
from labcat.session import scratch_path
from labcat.streaming.ingest import InstrumentRunIngest
from labcat.streaming.ready import ReadyRunsStream
from labcat.streaming.register_once import PathRegistry
from tests.compare import assert_same, norm


@pytest.mark.parametrize("job,sql", [
    (S.ready_runs, S.READY_RUNS_SQL),
    (S.register_paths_once, S.REGISTER_PATHS_ONCE_SQL),
    (S.ingest_instrument_runs, S.INGEST_INSTRUMENT_RUNS_SQL),
])
def test_stream_matches_sql(spark, sf_odd, job, sql):
    assert_same(job(spark, sf_odd), sf_odd, sql)


def _split_feed(src: str, parts: int) -> tuple[str, list[pa.Table]]:
    """The events of ``src`` cut into ``parts`` files by arrival time."""
    events = pq.read_table(src).sort_by([("observed_at", "ascending"), ("event_id", "ascending")])
    n = events.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    # Keep redelivered copies (same arrival) in one file.
    arrivals = events.column("observed_at").to_pylist()
    for i in range(1, parts):
        while 0 < bounds[i] < n and arrivals[bounds[i]] == arrivals[bounds[i] - 1]:
            bounds[i] += 1
    return tempfile.mkdtemp(prefix="labcat-feed-"), [events.slice(a, b - a) for a, b in zip(bounds, bounds[1:])]


def _rows(df, cols):
    return sorted(tuple(norm(r[c]) for c in cols) for r in df.collect())


def test_ingest_restarts_without_duplicates(spark, sf_small):
    feed, chunks = _split_feed(os.path.join(sf_small, "file_events.parquet"), 3)
    state = scratch_path(spark, "test-ingest-restart")
    resources = spark.read.parquet(os.path.join(sf_small, "resources.parquet"))
    workunits = spark.read.parquet(os.path.join(sf_small, "workunits.parquet"))
    held = resources.selectExpr("container_id", "filechecksum AS checksum")
    last = workunits.agg({"id": "max"}).first()[0]
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, os.path.join(feed, f"part-{i}.parquet"))
        InstrumentRunIngest(spark, state, held, last).run(feed, max_files_per_trigger=1)
    job = InstrumentRunIngest(spark, state, held, last)
    job.run(feed)
    once = S.ingest_instrument_runs(spark, sf_small)
    cols = ["folder", "name", "checksum", "size", "mtime", "container_id"]
    got = _rows(job.ingested(), cols)
    assert got == _rows(once, cols)
    assert len(got) == len(set(got))
    wus = job.workunits().collect()
    assert len({w["folder"] for w in wus}) == len(wus) == len({w["workunit_id"] for w in wus})
    assert min(w["workunit_id"] for w in wus) == last + 1


def test_ingest_compaction_between_runs(spark, sf_small):
    feed, chunks = _split_feed(os.path.join(sf_small, "file_events.parquet"), 3)
    state = scratch_path(spark, "test-ingest-compact")
    resources = spark.read.parquet(os.path.join(sf_small, "resources.parquet"))
    held = resources.selectExpr("container_id", "filechecksum AS checksum")
    last = spark.read.parquet(os.path.join(sf_small, "workunits.parquet")).agg({"id": "max"}).first()[0]
    held_before = None
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, os.path.join(feed, f"part-{i}.parquet"))
        job = InstrumentRunIngest(spark, state, held, last)
        job.run(feed)
        held_before = job.ledger.read("pending", "event_id bigint, folder string, bucket int").count()
        assert job.compact() == i
        assert job.ledger.read("pending", "event_id bigint, folder string, bucket int").count() <= held_before
    cols = ["folder", "name", "checksum", "size", "mtime", "container_id"]
    assert _rows(job.ingested(), cols) == _rows(S.ingest_instrument_runs(spark, sf_small), cols)
    folders = job.ledger.read("folders", "folder string, bucket int")
    assert folders.count() == folders.select("folder").distinct().count()


def test_register_and_ready_restart(spark, sf_small):
    feed, chunks = _split_feed(os.path.join(sf_small, "file_events.parquet"), 4)
    reg_state, ready_state = scratch_path(spark, "test-reg"), scratch_path(spark, "test-ready")
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, os.path.join(feed, f"part-{i}.parquet"))
        PathRegistry(spark, reg_state).run(feed)
        ReadyRunsStream(spark, ready_state).run(feed)
    reg_cols = ["path", "first_event_id", "checksum", "size", "registered_at"]
    assert _rows(PathRegistry(spark, reg_state).registered(), reg_cols) == _rows(
        S.register_paths_once(spark, sf_small), reg_cols
    )
    ready_cols = ["folder", "newest_mtime", "n_files"]
    assert _rows(ReadyRunsStream(spark, ready_state).ready(S.READY_AS_OF, 7), ready_cols) == _rows(
        S.ready_runs(spark, sf_small), ready_cols
    )


def test_replayed_batch_writes_nothing(spark, sf_small):
    registry = PathRegistry(spark, scratch_path(spark, "test-replay"))
    batch = spark.read.parquet(os.path.join(sf_small, "file_events.parquet"))
    registry._register(batch, 0)
    first = registry.registered().count()
    registry._register(batch, 0)
    registry._register(batch, 1)
    assert registry.registered().count() == first > 0


T0 = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
EVENT_SCHEMA = pa.schema([
    ("event_id", pa.int64()), ("folder", pa.string()), ("name", pa.string()), ("size", pa.int64()),
    ("mtime", pa.timestamp("us", tz="UTC")), ("checksum", pa.string()), ("observed_at", pa.timestamp("us", tz="UTC")),
])


def _event(eid, folder, name, minute, checksum, mtime_minute=None):
    mt = T0 + dt.timedelta(minutes=mtime_minute if mtime_minute is not None else minute)
    return (eid, folder, name, 10, mt, checksum, T0 + dt.timedelta(minutes=minute))


def _write_events(rows, folder):
    cols = list(zip(*rows))
    table = pa.Table.from_arrays([pa.array(c, type=f.type) for c, f in zip(cols, EVENT_SCHEMA)], schema=EVENT_SCHEMA)
    path = os.path.join(folder, f"part-{rows[0][0]}.parquet")
    pq.write_table(table, path)


def test_ingest_hand_made_feed(spark):
    a, b, c = "p7/Proteomics/X_1/u_20250601_a", "p7/Proteomics/X_1/u_20250601_b", "p8/Proteomics/X_1/u_20250601_c"
    rows_1 = [
        _event(1, a, "f1.raw", 1, "c1"),
        _event(1, a, "f1.raw", 1, "c1"),  # redelivered copy
        _event(2, a, "f2.raw", 2, "held"),  # content the container already has: first pass takes it anyway
        _event(3, "scratch/run", "x.raw", 2, "c9"),  # outside the layout
        _event(4, b, ".done", 3, None),  # marker alone: not ready
        _event(5, a, "f1.raw", 4, "c1b", mtime_minute=4),  # rewritten before the marker: latest version wins
        _event(6, a, ".done", 5, None),
        _event(14, c, ".done", 5, None),
    ]
    rows_2 = [
        _event(7, a, "f3.raw", 10, "c3"),  # new content after ready
        _event(8, a, "f4.raw", 11, "c3"),  # same content again: not new
        _event(9, a, "f5.raw", 12, "held"),  # held by a resource
        _event(10, a, "f6.raw", 13, "c1b"),  # ingested on the first pass
        _event(11, c, "g.raw", 14, "c3"),  # makes folder c (another container) ready
        _event(12, a, "f7.raw", 15, None),  # no checksum: matches nothing
        _event(13, b, "late.raw", 16, "c1"),  # makes folder b ready
    ]
    feed, state = tempfile.mkdtemp(prefix="labcat-feed-"), scratch_path(spark, "test-hand-ingest")
    held = spark.createDataFrame([(7, "held"), (7, None)], "container_id bigint, checksum string")
    _write_events(rows_1, feed)
    InstrumentRunIngest(spark, state, held, 100).run(feed)
    _write_events(rows_2, feed)
    job = InstrumentRunIngest(spark, state, held, 100)
    job.run(feed)
    got = sorted((r["folder"], r["name"], r["checksum"], r["pass"]) for r in job.ingested().collect())
    assert got == sorted([
        (a, "f1.raw", "c1b", "first"),
        (a, "f2.raw", "held", "first"),
        (a, "f3.raw", "c3", "later"),
        (a, "f7.raw", None, "later"),
        (b, "late.raw", "c1", "first"),
        (c, "g.raw", "c3", "first"),
    ])
    assert sorted((w["workunit_id"], w["folder"]) for w in job.workunits().collect()) == [(101, a), (102, c), (103, b)]
    assert job.pending().count() == 0


def test_ingest_is_the_same_in_one_batch_or_several(spark):
    run = "p7/Proteomics/X_1/u_20250601_a"
    unchecked = _event(5, run, "f3.raw", 7, None)
    at_ready = _event(3, run, "f2.raw", 5, "c2")
    batches = [
        [_event(1, run, "f1.raw", 1, "c1"), _event(2, run, ".done", 5, None)],  # ready at minute 5
        [at_ready, _event(4, run, "f1.raw", 5, "c1b"), unchecked],  # two files of minute 5 come after the first pass
        [_event(6, run, "f4.raw", 8, "c4"), at_ready, unchecked],  # two events delivered again
    ]
    held = spark.createDataFrame([], "container_id bigint, checksum string")

    def ingested(feeds):
        feed, state = tempfile.mkdtemp(prefix="labcat-feed-"), scratch_path(spark, "test-batches")
        for rows in feeds:
            _write_events(rows, feed)
            job = InstrumentRunIngest(spark, state, held, 100)
            job.run(feed)
        return sorted((r["name"], r["checksum"], r["event_id"], r["pass"]) for r in job.ingested().collect())

    several = ingested(batches)
    assert several == [
        ("f1.raw", "c1b", 4, "first"),
        ("f2.raw", "c2", 3, "first"),
        ("f3.raw", None, 5, "later"),
        ("f4.raw", "c4", 6, "later"),
    ]
    assert several == ingested([[event for rows in batches for event in rows]])


def test_register_once_retries_unchecksummed(spark):
    f = "p7/Proteomics/X_1/u_20250601_a"
    feed, state = tempfile.mkdtemp(prefix="labcat-feed-"), scratch_path(spark, "test-hand-reg")
    _write_events([_event(1, f, "s.raw", 1, None), _event(2, f, "s.RAW", 1, "x"), _event(3, f, "t.raw", 2, "t1")], feed)
    registry = PathRegistry(spark, state)
    registry.run(feed)
    assert [r["path"] for r in registry.pending().collect()] == [f + "/s.raw"]
    _write_events([_event(4, f, "s.raw", 3, "s1"), _event(5, f, "t.raw", 4, "t2"), _event(3, f, "t.raw", 2, "t1")], feed)
    registry.run(feed)
    got = sorted((r["path"], r["first_event_id"], r["checksum"]) for r in registry.registered().collect())
    assert got == [(f + "/s.raw", 4, "s1"), (f + "/t.raw", 3, "t1")]
    assert registry.pending().count() == 0


def test_ready_runs_hand_made_feed(spark):
    feed, state = tempfile.mkdtemp(prefix="labcat-feed-"), scratch_path(spark, "test-hand-ready")
    rows = [
        _event(1, "done_only", ".done", 1, None),
        _event(2, "ok", "a.raw", 1, "x"), _event(3, "ok", "a.raw", 2, "y"), _event(4, "ok", ".done", 3, None),
        _event(5, "ok", "b.raw", 3, "z"), _event(5, "ok", "b.raw", 3, "z"),
        _event(6, "too_new", "a.raw", 1, "x", mtime_minute=60 * 24 * 40), _event(7, "too_new", ".done", 2, None),
        _event(8, "no_marker", "a.raw", 1, "x"),
    ]
    _write_events(rows, feed)
    stream = ReadyRunsStream(spark, state)
    stream.run(feed)
    got = [(r["folder"], r["n_files"]) for r in stream.ready("2025-06-03T00:00:00Z", 7).collect()]
    assert got == [("ok", 2)]


def test_ledger_ignores_uncommitted_attempts_and_replays(spark):
    from labcat.streaming.ledger import BatchLedger

    root = scratch_path(spark, "test-ledger")
    ledger = BatchLedger(spark, root)
    schema = "k string, v bigint"
    rows = spark.createDataFrame([("a", 1), ("b", 2)], schema)
    # An attempt that wrote its rows but failed before committing.
    rows.write.parquet(f"{root}/t/batch_id=0/attempt=acrashed")
    assert ledger.read("t", schema).count() == 0 and not ledger.committed(0)
    assert ledger.write_batch(0, {"t": rows})
    assert not ledger.write_batch(0, {"t": rows})  # a replay writes nothing
    assert ledger.write_batch(1, {"t": spark.createDataFrame([("c", 3)], schema)})
    assert sorted(map(tuple, ledger.read("t", schema).select("k", "v", "batch_id").collect())) == [("a", 1, 0), ("b", 2, 0), ("c", 3, 1)]
    assert ledger.read("t", schema, before=1).count() == 2
    ledger.compact("t", schema, 0, lambda df: df.where("v > 1"))
    assert sorted(r["k"] for r in ledger.read("t", schema).collect()) == ["b", "c"]
    assert sorted(r["k"] for r in ledger.read("t", schema, before=1).collect()) == ["b"]
    assert ledger.last_committed() == 1


def test_any_split_of_a_feed_gives_the_same_result(spark):
    """Made-up events, dealt to batches in any order, redelivered ones included."""
    rng = random.Random(1)
    folders = [f"p{container}/Proteomics/X_1/u_20250601_{label}" for container in (7, 8) for label in "abc"]
    events = []
    for number in range(90):
        name = rng.choice([".done", "a.raw", "b.raw", "c.raw", "d.txt"])
        checksum = None if name == ".done" or rng.random() < 0.1 else f"c{rng.randrange(12)}"
        events.append(_event(number, rng.choice(folders), name, rng.randrange(60), checksum, rng.randrange(60)))
    held = spark.createDataFrame([(7, "c1"), (8, "c2")], "container_id bigint, checksum string")

    def results(batches):
        ingest = InstrumentRunIngest(spark, scratch_path(spark, "test-split"), held, 100)
        registry = PathRegistry(spark, scratch_path(spark, "test-split"))
        for number, rows in enumerate(batches):
            batch = spark.createDataFrame(rows, "event_id long, folder string, name string, size long, mtime timestamp, checksum string, observed_at timestamp")
            ingest.process_batch(batch, number)
            registry._register(batch, number)
        return (
            sorted((r["event_id"], r["pass"], r["folder"]) for r in ingest.ingested().collect()),
            sorted((r["folder"], r["ready_at"]) for r in ingest.workunits().collect()),
            sorted(map(tuple, registry.registered().collect())),
        )

    shuffled = rng.sample(events, len(events)) + rng.sample(events, 10)
    whole = results([events])
    assert len(whole[0]) > 10
    assert results([shuffled[start::3] for start in range(3)]) == whole
