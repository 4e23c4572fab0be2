"""Streams over small files written by the tests: restarts, replays, drift and late rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from larkspur.session import work_folder
from larkspur.streaming import counts, folders, ingest, upsert, windows


def _land(spark, path, text):
    folders.write_text(spark, path, text)


def _rows(df, *cols):
    rows = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted(rows, key=lambda t: tuple((x is not None, x if x is not None else 0) for x in t))


def test_complete_counts_across_restart(spark):
    base = work_folder(spark, "t-candy-complete")
    src, out, ckpt = f"{base}/in", f"{base}/out", f"{base}/ckpt"
    _land(spark, f"{src}/1.csv", "State,Color,Count\nCA,Red,5\nCA,Red,\nTX,Blue,1\n")
    counts.run_until_caught_up(counts.start_complete_snapshots(
        counts.candy_count_stream(spark, src), out, ckpt, every="60 seconds"), one_batch_takes_all=True)
    first = _rows(counts.read_latest_snapshot(spark, out), "State", "Color", "agg_count")
    assert first == [("CA", "Red", 1), ("TX", "Blue", 1)]
    _land(spark, f"{src}/2.csv", "State,Color,Count\nCA,Red,9\n")
    counts.run_until_caught_up(counts.start_complete_snapshots(
        counts.candy_count_stream(spark, src), out, ckpt, every="60 seconds"), one_batch_takes_all=True)
    assert _rows(counts.read_latest_snapshot(spark, out), "State", "Color", "agg_count") == [
        ("CA", "Red", 2), ("TX", "Blue", 1)]
    before = folders.committed(spark, out)
    counts.start_complete_snapshots(
        counts.candy_count_stream(spark, src), out, ckpt, every=None).awaitTermination()
    assert folders.committed(spark, out) == before


def test_update_counts_write_changed_groups_only(spark):
    base = work_folder(spark, "t-candy-update")
    src, out, ckpt = f"{base}/in", f"{base}/out", f"{base}/ckpt"
    _land(spark, f"{src}/1.csv", "State,Color,Count\nCA,Red,5\nCA,Red,\nTX,Blue,1\n")
    counts.start_update_batches(
        counts.candy_count_stream(spark, src), out, ckpt, every=None).awaitTermination()
    _land(spark, f"{src}/2.csv", "State,Color,Count\nCA,Red,9\n")
    counts.start_update_batches(
        counts.candy_count_stream(spark, src), out, ckpt, every=None).awaitTermination()
    batches = folders.committed(spark, out)
    assert len(batches) == 2
    second = spark.read.parquet(folders.committed_path(spark, out, batches[-1]))
    assert _rows(second, "State", "Color", "agg_count") == [("CA", "Red", 2)]
    assert _rows(counts.read_latest_updates(spark, out), "State", "Color", "agg_count") == [
        ("CA", "Red", 2), ("TX", "Blue", 1)]


def test_update_folders_are_brought_together(spark):
    base = work_folder(spark, "t-candy-compact")
    src, out, ckpt = f"{base}/in", f"{base}/out", f"{base}/ckpt"
    want = {}
    for n in range(7):
        color = ("Red", "Blue", "Green")[n % 3]
        _land(spark, f"{src}/{n}.csv", f"State,Color,Count\nCA,{color},5\n" + "TX,Red,1\n" * (n == 0))
        want["CA", color] = want.get(("CA", color), 0) + 1
        counts.start_update_batches(counts.candy_count_stream(spark, src), out, ckpt, every=None, most_folders=3).awaitTermination()
        assert len(folders.commit_note(spark, out, n)["current"]) <= 3
    assert _rows(spark.read.parquet(folders.committed_path(spark, out, 6)), "State", "Color", "agg_count") == [("CA", "Red", 3)]
    assert _rows(counts.read_latest_updates(spark, out), "State", "Color", "agg_count") == sorted(
        (*key, count) for key, count in (want | {("TX", "Red"): 1}).items())


# Call files made up for the tests; later ones drift in header order and columns.
FIRST = "caller_id,callee_id,duration\n1,2,30\n"
DRIFTED = "duration,caller_id,callee_id,tower\n45,3,4,007\n"


def _drift(spark, name):
    base = work_folder(spark, name)
    return f"{base}/in", f"{base}/out", f"{base}/state"


def test_add_new_columns_fails_once_then_widens(spark):
    src, out, state = _drift(spark, "t-ingest-add")
    _land(spark, f"{src}/a/1.csv", FIRST)
    ingest.ingest_available(spark, src, out, state)
    _land(spark, f"{src}/b/2.csv", DRIFTED)
    with pytest.raises(ingest.SchemaChanged):
        ingest.ingest_available(spark, src, out, state)
    assert ingest.stored_schema(spark, state)[-1] == ("tower", "string")
    ingest.ingest_available(spark, src, out, state)
    got = _rows(ingest.read_ingested(spark, out, state), "caller_id", "callee_id", "duration", "tower")
    assert got == [(1, 2, 30, None), (3, 4, 45, "007")]
    ingest.ingest_available(spark, src, out, state)  # nothing new: nothing added
    assert ingest.read_ingested(spark, out, state).count() == 2


def test_blank_lines_before_the_header_and_odd_names_lose_no_rows(spark):
    src, out, state = _drift(spark, "t-ingest-blank")
    _land(spark, f"{src}/1.csv", "\n" + FIRST)
    _land(spark, f"{src}/a b/50%20off é+.csv", " \n\t\n" + FIRST + "\n3,4,5\n")
    _land(spark, f"{src}/z.csv", "\n\n")  # no header, so no rows
    ingest.ingest_available(spark, src, out, state)
    got = _rows(ingest.read_ingested(spark, out, state), "caller_id", "callee_id", "duration")
    assert got == [(1, 2, 30), (1, 2, 30), (3, 4, 5)]


def test_headers_of_large_and_small_files(spark):
    src, _, _ = _drift(spark, "t-ingest-headers")
    _land(spark, f"{src}/large.csv", FIRST * 200_000)
    _land(spark, f"{src}/small.csv", DRIFTED)
    headers = ingest.file_headers(spark, [f"{src}/large.csv", f"{src}/small.csv"])
    assert sorted(headers.values()) == [FIRST.split("\n")[0], DRIFTED.split("\n")[0]]


def test_headers_of_a_few_files_need_no_job(spark, monkeypatch):
    src, _, _ = _drift(spark, "t-ingest-few")
    texts = {"a b.csv": "\ufeff" + FIRST, "b.csv": "\n  \r\n" + DRIFTED, "c.csv": "\n", "d.csv": "é,ü\r1,2\r"}
    for name, text in texts.items():
        _land(spark, f"{src}/{name}", text)
    paths = [f"{src}/{name}" for name in texts]
    spark.sparkContext.setJobGroup("few-headers", "headers")
    try:
        few = ingest.file_headers(spark, paths)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("few-headers")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    monkeypatch.setattr(ingest, "FEW_FILES", 0)
    by_name = lambda headers: {path.rpartition("/")[2]: header for path, header in headers.items()}
    assert by_name(few) == by_name(ingest.file_headers(spark, paths))
    assert by_name(few)["d.csv"] == "é,ü" and len(few) == 3


def test_headers_of_many_small_files_need_no_task_each(spark, monkeypatch):
    src, _, _ = _drift(spark, "t-ingest-many")
    texts = [FIRST, "\ufeff \n\n" + DRIFTED, "\n \n", "", " a,b\r\n1,2\r\n"] * 4
    for i, text in enumerate(texts):
        _land(spark, f"{src}/{i}.csv", text)

    def one_task_per_file(batches):
        raise AssertionError("only large files are read this way")
    paths = [f"{src}/{i}.csv" for i, text in enumerate(texts) if text.strip()]
    monkeypatch.setattr(ingest, "_first_lines", one_task_per_file)
    headers = ingest.file_headers(spark, paths)
    assert sorted(headers.values()) == sorted([FIRST.split("\n")[0], DRIFTED.split("\n")[0], " a,b"] * 4)


def test_headers_of_many_large_and_small_files(spark, monkeypatch):
    src, _, _ = _drift(spark, "t-ingest-mixed")
    monkeypatch.setattr(ingest, "SMALL_FILE", 100)
    monkeypatch.setattr(ingest, "FEW_FILES", 1)
    for i in range(6):
        _land(spark, f"{src}/{i}.csv", FIRST * 50 if i % 2 else DRIFTED)
    headers = ingest.file_headers(spark, [f"{src}/{i}.csv" for i in range(6)])
    assert sorted(headers.values()) == sorted([FIRST.split("\n")[0], DRIFTED.split("\n")[0]] * 3)


def test_new_files_are_listed_in_few_tasks(spark, monkeypatch):
    src, out, state = _drift(spark, "t-ingest-listing")
    for i in range(40):  # Spark lists over 32 files with a job
        _land(spark, f"{src}/{i}.csv", FIRST)
    monkeypatch.setattr(ingest, "LISTING", (ingest.LISTING[0], "5"))
    tasks, ingest_batch = [], ingest._ingest_batch

    def count_tasks(session, files, *rest):
        tracker, group = spark.sparkContext.statusTracker(), session.sparkContext.getLocalProperty("spark.jobGroup.id")
        stages = [stage for job in tracker.getJobIdsForGroup(group) for stage in tracker.getJobInfo(job).stageIds]
        tasks.extend(tracker.getStageInfo(stage).numTasks for stage in stages)
        return ingest_batch(session, files, *rest)
    monkeypatch.setattr(ingest, "_ingest_batch", count_tasks)
    ingest.ingest_available(spark, src, out, state)
    assert tasks == [5]
    assert ingest.read_ingested(spark, out, state).count() == 40


def _ingest_one_by_one(spark, name, texts, **how):
    """What is stored after two starts over files that landed together, and how these ended."""
    src, out, state = _drift(spark, name)
    for i, text in enumerate(texts):
        _land(spark, f"{src}/{i}.csv", text)
    ended = []
    for _ in range(2):
        try:
            ended.append(ingest.ingest_available(spark, src, out, state, one_by_one=True, **how))
        except ingest.IngestError as err:
            ended.append(type(err))
    rows = _rows(ingest.read_ingested(spark, out, state), "caller_id", "duration")
    return rows, ended, len(folders.committed(spark, out)), ingest.schema_versions(spark, state)


def test_files_before_one_with_new_columns_are_stored_together(spark):
    texts = [FIRST, FIRST, FIRST, DRIFTED, FIRST]
    got = _ingest_one_by_one(spark, "t-one-by-one-fail", texts, mode=ingest.FAIL_ON_NEW_COLUMNS)
    assert got == ([(1, 30)] * 3, [ingest.NewColumnsRejected] * 2, 1, [0])
    got = _ingest_one_by_one(spark, "t-one-by-one-add", texts, mode=ingest.ADD_NEW_COLUMNS)
    assert got == ([(1, 30)] * 4 + [(3, 45)], [ingest.SchemaChanged, None], 2, [0, 1])


def test_files_before_one_with_a_misfit_are_stored_together(spark):
    texts = [FIRST, FIRST, FIRST.replace("30", "abc") + "7,8,9\n", FIRST]
    got = _ingest_one_by_one(spark, "t-one-by-one-hint", texts, mode=ingest.IGNORE, hints={"duration": "bigint"})
    assert got == ([(1, 30)] * 2, [ingest.HintViolation] * 2, 1, [0])


def test_a_misfit_offered_again_fails_without_reading_later_files(spark, monkeypatch):
    src, out, state = _drift(spark, "t-ingest-misfit-again")
    for i, duration in enumerate(["30", "abc", "5", "6"]):
        _land(spark, f"{src}/{i}.csv", FIRST.replace("30", duration))
    read, parsed_fields = [], ingest.parsed_fields
    monkeypatch.setattr(ingest, "parsed_fields", lambda s, headers: (
        read.append([path[-5:] for path in headers]), parsed_fields(s, headers))[1])
    for _ in range(2):
        read.clear()
        with pytest.raises(ingest.HintViolation):
            ingest.ingest_available(spark, src, out, state, mode=ingest.IGNORE, hints={"duration": "bigint"}, one_by_one=True)
    assert read == [["1.csv"]]
    assert _rows(ingest.read_ingested(spark, out, state), "caller_id", "duration") == [(1, 30)]


def test_fail_on_new_columns_keeps_failing(spark):
    src, out, state = _drift(spark, "t-ingest-fail")
    _land(spark, f"{src}/1.csv", FIRST)
    ingest.ingest_available(spark, src, out, state, mode=ingest.FAIL_ON_NEW_COLUMNS)
    _land(spark, f"{src}/2.csv", DRIFTED)
    for _ in range(2):
        with pytest.raises(ingest.NewColumnsRejected):
            ingest.ingest_available(spark, src, out, state, mode=ingest.FAIL_ON_NEW_COLUMNS)
    assert ingest.schema_versions(spark, state) == [0]
    assert _rows(ingest.read_ingested(spark, out, state), "caller_id", "duration") == [(1, 30)]


def test_rescue_keeps_unknown_and_misfit_values(spark):
    src, out, state = _drift(spark, "t-ingest-rescue")
    _land(spark, f"{src}/1.csv", FIRST)
    _land(spark, f"{src}/2.csv", DRIFTED + "n/a,5,6,\n,7,8,010\n")
    ingest.ingest_available(spark, src, out, state, mode=ingest.RESCUE)
    got = _rows(ingest.read_ingested(spark, out, state, rescue=True),
                "caller_id", "callee_id", "duration", "_rescued_data")
    assert got == [(1, 2, 30, None), (3, 4, 45, '{"tower":"007"}'),
                   (5, 6, None, '{"duration":"n/a"}'), (7, 8, None, '{"tower":"010"}')]
    assert ingest.schema_versions(spark, state) == [0]


def test_ignore_drops_unknown_columns(spark):
    src, out, state = _drift(spark, "t-ingest-ignore")
    _land(spark, f"{src}/1.csv", FIRST)
    _land(spark, f"{src}/2.csv", DRIFTED)
    _land(spark, f"{src}/3.csv", "caller_id,callee_id,duration\n")  # header only
    ingest.ingest_available(spark, src, out, state, mode=ingest.IGNORE)
    df = ingest.read_ingested(spark, out, state)
    assert df.columns == ["caller_id", "callee_id", "duration"]
    assert _rows(df, "caller_id", "callee_id", "duration") == [(1, 2, 30), (3, 4, 45)]


def test_hint_violation_fails_before_writing(spark):
    src, out, state = _drift(spark, "t-ingest-hint")
    _land(spark, f"{src}/1.csv", FIRST)
    ingest.ingest_available(spark, src, out, state, mode=ingest.IGNORE, hints={"duration": "bigint"})
    _land(spark, f"{src}/2.csv", "caller_id,callee_id,duration\n5,6,abc\n7,8,\n")
    with pytest.raises(ingest.HintViolation):
        ingest.ingest_available(spark, src, out, state, mode=ingest.IGNORE, hints={"duration": "bigint"})
    assert ingest.read_ingested(spark, out, state).count() == 1


def test_stored_schema_inferred_from_earliest_file(spark):
    src, out, state = _drift(spark, "t-ingest-schema")
    _land(spark, f"{src}/1.csv", "caller_id,callee_id,tower\n1,2,007\n")
    ingest.ingest_available(spark, src, out, state, mode=ingest.IGNORE)
    rows = [tuple(r) for r in ingest.stored_schema_table(spark, state).collect()]
    assert rows == [(1, "caller_id", "bigint"), (2, "callee_id", "bigint"), (3, "tower", "bigint")]


CALL_COLS = "caller_id long, callee_id long, duration int, seq long, ts timestamp"
T0 = dt.datetime(2024, 3, 1, 0, 0)


def _land_records(spark, root, name, rows):
    spark.createDataFrame(rows, CALL_COLS).coalesce(1).write.parquet(f"{root}/{name}")


def test_upsert_latest_wins_and_replays_change_nothing(spark):
    base = work_folder(spark, "t-upsert")
    src, table = f"{base}/in", f"{base}/table"
    schema = spark.createDataFrame([], CALL_COLS).schema
    _land_records(spark, src, "1", [(1, 2, 30, 1, T0)])
    _land_records(spark, src, "2", [(1, 2, 99, 3, T0), (1, 2, 50, 2, T0), (5, 6, None, 4, T0)])
    stream = windows.parquet_stream(spark, f"{src}/*", schema, max_files_per_trigger=1)
    upsert.start_upsert(stream, table, f"{base}/ckpt").awaitTermination()
    first = _rows(upsert.read_table_version(spark, table), "caller_id", "callee_id", "duration", "seq")
    assert first == [(1, 2, 99, 3), (5, 6, None, 4)]
    replay = windows.parquet_stream(spark, f"{src}/*", schema)
    upsert.start_upsert(replay, table, f"{base}/ckpt-replay").awaitTermination()
    again = _rows(upsert.read_table_version(spark, table), "caller_id", "callee_id", "duration", "seq")
    assert again == first


def _simulate(batches, delay, size):
    """Brute force of the watermark rules, batch by batch.

    The watermark after batch k trails the newest event time of batches 0..k
    by ``delay``. Batch k drops rows older than the watermark in force one
    batch earlier (the late-event rule of chained stateful operators), drops
    repeated ids, and a window is emitted once the final watermark reaches
    its end.
    """
    marks = [None]
    newest = None
    for rows in batches:
        newest = max([r[4] for r in rows] + ([newest] if newest else []))
        marks.append(newest - delay)
    seen, kept = set(), []
    for k, rows in enumerate(batches):
        late = marks[k - 1] if k >= 1 else None
        for r in rows:
            if late is not None and r[4] < late:
                continue
            if r[3] in seen:
                continue
            seen.add(r[3])
            kept.append(r)
    final = marks[-1]
    out = {}
    for r in kept:
        start = r[4].replace(minute=0, second=0, microsecond=0)
        if start + size <= final:
            c, d = out.get(start, (0, None))
            out[start] = (c + 1, (d or 0) + r[2] if r[2] is not None else d)
    return sorted((s, s + size, c, d) for s, (c, d) in out.items())


def test_window_counts_append_closed_windows_and_drop_late_rows(spark):
    base = work_folder(spark, "t-windows")
    src = f"{base}/in"
    h = dt.timedelta(hours=1)
    batches = [
        [(1, 9, 10, 1, T0 + 0.2 * h), (1, 9, 20, 2, T0 + 1.5 * h)],
        [(2, 9, 5, 3, T0 + 4.1 * h), (1, 9, 10, 1, T0 + 0.2 * h)],      # replay of seq 1
        [(3, 9, 7, 4, T0 + 0.5 * h), (4, 9, None, 5, T0 + 3.2 * h)],    # late, still in time
        [(5, 9, 1, 6, T0 + 9.0 * h), (6, 9, 3, 7, T0 + 0.6 * h)],       # seq 7 is too late
        [(7, 9, 2, 8, T0 + 9.5 * h)],
    ]
    for i, rows in enumerate(batches):
        _land_records(spark, src, str(i), rows)
    schema = spark.createDataFrame([], CALL_COLS).schema
    stream = windows.parquet_stream(spark, f"{src}/*", schema, max_files_per_trigger=1)
    query = windows.start_append(windows.window_counts(stream, delay="2 hours"),
                                 f"{base}/out", f"{base}/ckpt")
    query.awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{base}/out").collect())
    assert got == _simulate(batches, 2 * h, h)
    assert got[0] == (T0, T0 + h, 2, 17)
    assert all(r[0] < T0 + 9 * h for r in got)  # the newest window is still open


def test_counts_run_on_the_cluster_state_store(spark):
    from larkspur.session import CLUSTER_SETTINGS

    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, CLUSTER_SETTINGS[key])
    try:
        base = work_folder(spark, "t-candy-rocksdb")
        src, out, ckpt = f"{base}/in", f"{base}/out", f"{base}/ckpt"
        _land(spark, f"{src}/1.csv", "State,Color,Count\nCA,Red,5\nCA,Red,\nTX,Blue,1\n")
        counts.start_complete_snapshots(
            counts.candy_count_stream(spark, src), out, ckpt, every=None).awaitTermination()
        assert _rows(counts.read_latest_snapshot(spark, out), "State", "Color", "agg_count") == [
            ("CA", "Red", 1), ("TX", "Blue", 1)]
    finally:
        spark.conf.set(key, before)


def test_csv_append_sink_and_batch_callback_resume(spark):
    from larkspur.streaming import sinks

    base = work_folder(spark, "t-sinks")
    src = f"{base}/in"
    _land(spark, f"{src}/1.csv", "State,Color,Count\nCA,Red,5\n")
    schema = "State string, Color string, Count string"
    seen = []

    def record(batch, batch_id):
        seen.append((batch_id, batch.count()))

    def run():
        stream = counts.csv_stream(spark, src, spark.createDataFrame([], schema).schema)
        sinks.start_csv_append(stream, f"{base}/out", f"{base}/ckpt").awaitTermination()
        stream = counts.csv_stream(spark, src, spark.createDataFrame([], schema).schema)
        sinks.start_batch_callback(stream, record, f"{base}/ckpt-cb").awaitTermination()

    run()
    _land(spark, f"{src}/2.csv", "State,Color,Count\nTX,Blue,1\nTX,Blue,\n")
    run()
    back = spark.read.schema(schema).option("header", True).csv(f"{base}/out")
    assert sorted(_rows(back, "State", "Color", "Count"), key=str) == sorted(
        [("CA", "Red", "5"), ("TX", "Blue", None), ("TX", "Blue", "1")], key=str)
    assert seen == [(0, 1), (1, 2)]


def test_merge_batch_is_idempotent_per_source_and_batch(spark):
    base = work_folder(spark, "t-merge-idem")
    table = f"{base}/table"
    rows = spark.createDataFrame([(1, 2, 10, 5, T0), (1, 2, 11, 4, T0), (3, 4, None, 1, T0)], CALL_COLS)
    upsert.merge_batch(rows, 0, table, ("caller_id", "callee_id"), "seq", "ckpt-a")
    first = _rows(upsert.read_table_version(spark, table), "caller_id", "callee_id", "duration", "seq")
    upsert.merge_batch(rows, 0, table, ("caller_id", "callee_id"), "seq", "ckpt-a")
    assert folders.committed(spark, table) == [0]  # the same micro-batch again: skipped
    upsert.merge_batch(rows, 7, table, ("caller_id", "callee_id"), "seq", "ckpt-b")
    assert folders.committed(spark, table) == [0, 1]  # same rows from another query: new version
    again = _rows(upsert.read_table_version(spark, table), "caller_id", "callee_id", "duration", "seq")
    assert first == again == [(1, 2, 10, 5), (3, 4, None, 1)]


def test_headers_never_become_rows_when_parallelism_changes(spark, monkeypatch):
    src, out, state = _drift(spark, "t-ingest-parallel")
    for i in range(20):
        _land(spark, f"{src}/{i}.csv", FIRST)
    headers = ingest.file_headers

    def then_more_executors(session, paths):
        found = headers(session, paths)
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", "32")
        return found
    monkeypatch.setattr(ingest, "file_headers", then_more_executors)
    try:
        ingest.ingest_available(spark, src, out, state)
        assert ingest.read_ingested(spark, out, state).count() == 20 * (FIRST.count("\n") - 1)
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")


def test_one_bad_file_among_many_writes_nothing(spark):
    src, out, state = _drift(spark, "t-ingest-bad-file")
    for i in range(30):
        _land(spark, f"{src}/{i}.csv", FIRST)
    _land(spark, f"{src}/z.csv", FIRST.replace("30", "abc"))
    with pytest.raises(ingest.HintViolation):
        ingest.ingest_available(spark, src, out, state, hints={"duration": "bigint"})
    assert folders.committed(spark, out) == []


def test_a_crash_while_writing_a_marker_leaves_the_table_readable(spark, monkeypatch):
    root = work_folder(spark, "t-marker")
    folders.commit(spark, root, 0, "first")
    real = folders._fs

    def no_rename(session, path):
        fs, p = real(session, path)

        class Dying:
            def __getattr__(self, name):
                return (lambda *a: False) if name == "rename" else getattr(fs, name)
        return Dying(), p
    with monkeypatch.context() as m:
        m.setattr(folders, "_fs", no_rename)
        with pytest.raises(FileExistsError):
            folders.commit(spark, root, 1, "second")
    assert folders.latest_committed(spark, root) == 0
    folders.commit(spark, root, 1, "second")
    assert folders.committed_path(spark, root, 1) == "second"


def test_upsert_recovers_from_a_failure_between_write_and_commit(spark, monkeypatch):
    base = work_folder(spark, "t-upsert-crash")
    src, table, ckpt = f"{base}/in", f"{base}/table", f"{base}/ckpt"
    schema = spark.createDataFrame([], CALL_COLS).schema
    _land_records(spark, src, "1", [(1, 2, 30, 1, T0), (3, 4, 5, 2, T0)])
    _land_records(spark, src, "2", [(1, 2, 99, 3, T0)])
    real_commit = folders.commit
    calls = {"n": 0}

    def failing_commit(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 2:  # the second batch's data is written, its marker is not
            raise RuntimeError("simulated executor loss")
        return real_commit(*args, **kwargs)

    monkeypatch.setattr(folders, "commit", failing_commit)
    stream = windows.parquet_stream(spark, f"{src}/*", schema, max_files_per_trigger=1)
    with pytest.raises(Exception):
        upsert.start_upsert(stream, table, ckpt).awaitTermination()
    assert folders.committed(spark, table) == [0]
    monkeypatch.setattr(folders, "commit", real_commit)
    stream = windows.parquet_stream(spark, f"{src}/*", schema, max_files_per_trigger=1)
    upsert.start_upsert(stream, table, ckpt).awaitTermination()
    assert folders.committed(spark, table) == [0, 1]
    got = _rows(upsert.read_table_version(spark, table), "caller_id", "callee_id", "duration", "seq")
    assert got == [(1, 2, 99, 3), (3, 4, 5, 2)]


def test_hint_types_a_column_added_by_evolution(spark):
    src, out, state = _drift(spark, "t-ingest-add-hinted")
    _land(spark, f"{src}/a/1.csv", FIRST)
    ingest.ingest_available(spark, src, out, state, hints={"tower": "bigint"})
    _land(spark, f"{src}/b/2.csv", DRIFTED)
    with pytest.raises(ingest.SchemaChanged):
        ingest.ingest_available(spark, src, out, state, hints={"tower": "bigint"})
    assert ingest.stored_schema(spark, state)[-1] == ("tower", "bigint")
    ingest.ingest_available(spark, src, out, state, hints={"tower": "bigint"})
    got = _rows(ingest.read_ingested(spark, out, state), "caller_id", "tower")
    assert got == [(1, None), (3, 7)]


def test_a_capped_stream_counts_every_file(spark):
    base = work_folder(spark, "t-capped")
    src, out, ckpt = f"{base}/in", f"{base}/out", f"{base}/ckpt"
    for i in range(5):
        _land(spark, f"{src}/{i}.csv", "State,Color,Count\nCA,Red,1\n")
    counts.run_until_caught_up(counts.start_update_batches(
        counts.candy_count_stream(spark, src, 1), out, ckpt, every="1 second"), poll_seconds=0.0005)
    assert _rows(counts.read_latest_updates(spark, out), "State", "Color", "agg_count") == [("CA", "Red", 5)]
