"""Dated runs survive restarts; streaming ingest equals batch ingest; fetch skips stored archives."""

import io
import zipfile
from pathlib import Path

from conftest import as_multiset
from quaylake.operators import events
from quaylake.plans import fetch, snapshot
from quaylake.plans.timetable import RunInputs
from quaylake.session import LANDING_RUN, session_conf
from quaylake.sinks.writers import read_partitioned
from quaylake.sources.lake import Lake
from quaylake.streaming import archive_stream

RUN = "2026-10-26"


def _outputs(spark, run):
    out = {"status": run.read("status"), "summary": run.read("summary"), "stops": run.read("stops")}
    for table in ("stops", "stop_times", "agency"):
        out[f"raw/{table}"] = read_partitioned(spark, run.path(f"raw/{table}"))
    return {k: as_multiset(v.collect()) for k, v in out.items()}


def test_resumed_run_equals_uninterrupted_run(spark, odd_dir, tmp_path):
    lake = Lake(spark, odd_dir)
    whole = snapshot.DatedRun(spark, RunInputs.from_lake(lake, RUN), str(tmp_path / "whole"), RUN)
    whole.run()
    stopped = snapshot.DatedRun(spark, RunInputs.from_lake(lake, RUN), str(tmp_path / "stopped"), RUN)
    stopped.run(stop_after="summary")
    assert stopped.log.done() == {"status", "summary"}
    # A second stop, then the restart that completes the run.
    snapshot.DatedRun(spark, RunInputs.from_lake(lake, RUN), str(tmp_path / "stopped"), RUN).run(stop_after="raw")
    resumed = snapshot.DatedRun(spark, RunInputs.from_lake(lake, RUN), str(tmp_path / "stopped"), RUN)
    resumed.run()
    resumed.run()
    assert _outputs(spark, resumed) == _outputs(spark, whole)


def test_stream_takes_stored_archives_together(spark, lake_dir, tmp_path):
    Lake(spark, lake_dir).archives.repartition(3).write.parquet(f"{tmp_path}/archives.parquet")
    archive_stream.archive_stream_ingest(spark, str(tmp_path))
    commits = Path(snapshot.output_root(spark, str(tmp_path), f"stream-{RUN}").removeprefix("file:")) / "checkpoint/commits"
    assert [path.name for path in commits.iterdir() if not path.name.startswith(".")] == ["0"]


def test_run_reads_packed_text_in_small_parts(spark, lake_dir, tmp_path, monkeypatch):
    parts = []
    monkeypatch.setattr(snapshot.DatedRun, "step_status", lambda run: parts.append(spark.conf.get("spark.sql.files.maxPartitionBytes")))
    monkeypatch.setattr(snapshot.DatedRun, "read", lambda run, name: None)
    snapshot.DatedRun(spark, None, str(tmp_path), RUN).run(stop_after="status")
    assert parts == ["8m"]


def test_fetch_downloads_missing_and_skips_stored(spark, tmp_path):
    source = tmp_path / "files"
    source.mkdir()
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("stops.txt", "stop_id\nS1\n")
    (source / "new.zip").write_bytes(buf.getvalue())
    catalog = spark.createDataFrame(
        [(1, "stored", "file:///nowhere/1.zip", None),
         (2, "fresh", f"file://{source}/missing.zip", f"file://{source}/new.zip"),
         (3, "gone", "file:///nowhere/3.zip", None)],
        "resources_id long, slug string, resources_url string, resources_original_url string",
    )
    stored = spark.createDataFrame([("1", "file:/lake/1/gtfs.zip", 10)], "dataset_id string, path string, length long")
    landing = str(tmp_path / "landing")
    got = {r.resources_id: (r.downloaded, r.stored_before) for r in
           fetch.fetch_archives(catalog, stored, landing).collect()}
    assert got == {1: (True, True), 2: (True, False), 3: (False, False)}
    assert (tmp_path / "landing" / "2" / "gtfs.zip").read_bytes() == buf.getvalue()
    assert not list((tmp_path / "landing").glob("*/*.part-*"))


def test_calls_are_not_sorted_to_join_few_trips(spark, lake_dir):
    """No side fits a broadcast here, but the parts of the running trips are small."""
    with session_conf(spark, LANDING_RUN | {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        inputs = RunInputs.from_lake(Lake(spark, lake_dir), RUN)
        counted = events._call_rows(inputs.stop_times, inputs.trips, inputs.routes, inputs.services).groupBy().count()
        assert counted.collect()[0]["count"] > 0
        plan = counted._jdf.queryExecution().executedPlan().toString()
    inputs.release()
    assert "ShuffledHashJoin" in plan.split("Initial Plan")[0]
