"""Stream jobs over several landed files, with stops, replays and shuffled arrival."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from support import assert_same, duck

from mixlens.streaming import energy_totals, realtime
from mixlens.streaming.sinks import BatchLogSink


def _land(src: str, folder, parts: int, shuffle: bool = False):
    """Splits the update table into ``parts`` files landing in ``folder``, in arrival order."""
    t = pq.read_table(src)
    order = sorted(range(t.num_rows), key=lambda i: (t["received_at"][i].as_py(), i))
    if shuffle:
        order = order[::-1]
    t = t.take(pa.array(order))
    size = -(-t.num_rows // parts)
    files = []
    for i in range(parts):
        chunk = t.slice(i * size, size)
        path = folder / f"part-{i:03d}.parquet"
        files.append((path, chunk))
    return files


def _report(name, report):
    def job(spark, source, work, files_per_batch):
        return report(realtime.deduplicated(spark, source, work, files_per_batch))
    job.__name__ = name
    return job


JOBS = [
    (_report("revision_stats", realtime.revision_stats), realtime.REALTIME_REVISION_STATS_SQL),
    (_report("publication_latency", realtime.publication_latency), realtime.PUBLICATION_LATENCY_SQL),
    (realtime.latest_values, realtime.REALTIME_LATEST_VALUES_SQL),
    (realtime.merge_readings, realtime.REALTIME_MERGE_READINGS_SQL),
    (realtime.hourly_consumption, realtime.STREAMING_HOURLY_CONSUMPTION_SQL),
    (realtime.late_updates, realtime.STREAMING_LATE_UPDATES_SQL),
    (realtime.deduplicated, realtime.STREAMING_DEDUP_SQL),
    (energy_totals.live_energy_mix, energy_totals.LIVE_ENERGY_MIX_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_stream_jobs_resume_across_runs(spark, sf0001, tmp_path, job, sql):
    landing = tmp_path / "landing"
    landing.mkdir()
    work = str(tmp_path / "work")
    files = _land(f"{sf0001}/realtime_updates.parquet", landing, 4)
    # Two runs: the second starts from the saved progress of the first.
    for path, chunk in files[:2]:
        pq.write_table(chunk, path)
    job(spark, str(landing), work, files_per_batch=1)
    for path, chunk in files[2:]:
        pq.write_table(chunk, path)
    out = job(spark, str(landing), work, files_per_batch=1)
    assert_same(out, duck(sf0001), sql)
    # A rerun with nothing new changes nothing.
    assert_same(job(spark, str(landing), work, files_per_batch=1), duck(sf0001), sql)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_final_state_does_not_depend_on_arrival_order(spark, sf0001, tmp_path, job, sql):
    landing = tmp_path / "landing"
    landing.mkdir()
    for path, chunk in _land(f"{sf0001}/realtime_updates.parquet", landing, 3, shuffle=True):
        pq.write_table(chunk, path)
    out = job(spark, str(landing), str(tmp_path / "work"), files_per_batch=1)
    assert_same(out, duck(sf0001), sql)


def test_replayed_batch_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "log")
    sink = BatchLogSink(path)
    a = spark.createDataFrame([(1, 10.0), (2, 20.0)], "k long, v double")
    b = spark.createDataFrame([(2, 25.0)], "k long, v double")
    sink(a, 0)
    sink(b, 1)
    sink(b, 1)
    from mixlens.streaming.sinks import latest_by_key, read_log

    got = sorted(tuple(r) for r in latest_by_key(read_log(spark, path, "k long, v double"), ["k"]).collect())
    assert got == [(1, 10.0), (2, 25.0)]


def test_wide_rows_are_compared_only_if_their_key_came_again(spark, tmp_path, capsys):
    from mixlens.streaming.sinks import read_log, resolved_table

    path, schema = str(tmp_path / "log"), "k long, v string"
    table = lambda: resolved_table(spark, path, ["k"], schema, mostly_once=True)
    sink = BatchLogSink(path)
    sink(spark.createDataFrame([(1, "a"), (2, "b")], schema), 0)
    sink(spark.createDataFrame([(3, "c")], schema), 1)
    assert sorted(tuple(r) for r in table().collect()) == [(1, "a"), (2, "b"), (3, "c")]
    table().explain()
    assert "Aggregate" not in capsys.readouterr().out
    sink(spark.createDataFrame([(2, "d"), (4, None)], schema), 2)
    assert read_log(spark, path, schema).count() == 5
    assert sorted(tuple(r) for r in table().collect()) == [(1, "a"), (2, "d"), (3, "c"), (4, None)]


def test_snapshots_keep_the_current_table(spark, tmp_path):
    from mixlens.streaming.sinks import current_table, latest_by_key, latest_snapshot, read_log, resolved_table

    path = str(tmp_path / "log")
    schema = "k long, v double"
    sink = BatchLogSink(path)
    for i in range(5):
        sink(spark.createDataFrame([(i % 3, float(i)), (10 + i, 1.0)], schema), i)
    full = sorted(tuple(r) for r in latest_by_key(read_log(spark, path, schema), ["k"]).collect())
    assert sorted(tuple(r) for r in resolved_table(spark, path, ["k"], schema, compact_every=2).collect()) == full
    assert latest_snapshot(spark, path) == 4
    sink(spark.createDataFrame([(0, 99.0)], schema), 5)
    now = sorted(tuple(r) for r in current_table(spark, path, ["k"], schema).collect())
    assert (0, 99.0) in now and len(now) == len(full)
    # An unfinished snapshot folder (no success marker) is ignored.
    (tmp_path / "log_snapshots" / "upto=9").mkdir()
    assert latest_snapshot(spark, path) == 4


def test_summed_counts_survive_snapshots_and_replays(spark, tmp_path):
    from mixlens.streaming.sinks import resolved_table, write_batch

    path = str(tmp_path / "counts")
    schema = "k long, tag string, n long"
    rows = [[(1, "a", 2), (2, "b", 1)], [(1, "a", 1)], [(3, "c", 5)], [(1, "a", 4), (3, "c", 1)]]
    for i, batch in enumerate(rows[:3]):
        write_batch(spark.createDataFrame(batch, schema), path, i)
    write_batch(spark.createDataFrame(rows[1], schema), path, 1)
    first = sorted(tuple(r) for r in resolved_table(spark, path, ["k"], schema, compact_every=2, sums=["n"]).collect())
    assert first == [(1, "a", 3), (2, "b", 1), (3, "c", 5)]
    write_batch(spark.createDataFrame(rows[3], schema), path, 3)
    after = sorted(tuple(r) for r in resolved_table(spark, path, ["k"], schema, compact_every=50, sums=["n"]).collect())
    assert after == [(1, "a", 7), (2, "b", 1), (3, "c", 6)]


def test_stream_jobs_start_over_when_their_table_was_replaced(spark, sf0001, tmp_path):
    from mixlens.plans import stream_jobs

    updates = spark.read.parquet(f"{sf0001}/realtime_updates.parquet")
    path = str(tmp_path / "realtime_updates.parquet")
    jobs = (stream_jobs.streaming_late_updates, stream_jobs.streaming_dedup)
    for part in (updates.filter("update_id % 3 = 0"), updates):
        part.coalesce(1).write.mode("overwrite").parquet(path)
        for job in jobs:
            fresh = job(spark, str(tmp_path)).count()
            assert job(spark, str(tmp_path)).count() == fresh  # nothing new: the run resumes
            expected = part.select("update_id").distinct().count() if job is jobs[1] else \
                part.filter("received_at > published_at + interval 1 hour").dropDuplicates(["update_id"]).count()
            assert fresh == expected


def test_changed_source_files_begin_a_new_run(spark, tmp_path):
    from mixlens.streaming.progress import resumable_dir

    source = tmp_path / "landing"
    source.mkdir()
    (source / "a").write_text("one")
    first = resumable_dir(spark, "progress_test", str(source))
    (source / "b").write_text("two")
    assert resumable_dir(spark, "progress_test", str(source)) == first
    (source / "a").unlink()
    assert resumable_dir(spark, "progress_test", str(source)) == first
    (source / "b").unlink()
    (source / "c").write_text("three")
    assert resumable_dir(spark, "progress_test", str(source)) == first
    (source / "c").write_text("other")
    assert resumable_dir(spark, "progress_test", str(source)) != first


def test_cleaned_landing_folder_keeps_what_was_loaded(spark, sf0001, tmp_path):
    from mixlens.plans import stream_jobs

    updates = spark.read.parquet(f"{sf0001}/realtime_updates.parquet")
    landing = tmp_path / "realtime_updates.parquet"
    for part in range(3):
        before = set(landing.glob("part-*"))
        updates.filter(f"update_id % 3 = {part}").coalesce(1).write.mode("append").parquet(str(landing))
        n = stream_jobs.streaming_dedup(spark, str(tmp_path)).count()
        assert n == updates.filter(f"update_id % 3 <= {part}").select("update_id").distinct().count()
        for path in before:  # all but the newest file
            path.unlink()


def test_last_publication_covers_measures_without_a_column(spark, tmp_path):
    """Made-up updates: the latest winner is of a measure that the wide table has no column for."""
    rows = [(1, 5, "2020-01-01", "00:00", "Gaz", 7.0, "2020-01-01 01:00:00"),
            (2, 5, "2020-01-01", "00:00", "Hydrogène", 1.0, "2020-01-02 00:00:00"),
            (3, 6, "2020-01-01", "00:30", "Hydrogène", 2.0, "2020-01-03 00:00:00")]
    updates = spark.createDataFrame(rows, "update_id long, zone_id long, reading_date string, slot_start string, "
                                          "measure string, value_mw double, published_at string")
    (updates.selectExpr("update_id", "zone_id", "CAST(reading_date AS date) AS reading_date", "slot_start",
                        "'Données temps réel' AS nature", "measure", "value_mw",
                        "CAST(published_at AS timestamp_ntz) AS published_at",
                        "CAST(published_at AS timestamp_ntz) AS received_at")
     .write.parquet(str(tmp_path / "landing")))
    got = realtime.merge_readings(spark, str(tmp_path / "landing"), str(tmp_path / "work"))
    assert sorted((r["zone_id"], r["gaz"], str(r["last_published_at"])) for r in got.collect()) == [
        (5, 7.0, "2020-01-02 00:00:00"), (6, None, "2020-01-03 00:00:00")]
