"""Keyed tables and visits on streams: any order and any micro-batches give the same table."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickstrand.operators import parse as P
from clickstrand.operators.lateness import with_prior_max
from clickstrand.operators.sessions import session_of_slot, session_pieces, summed_sessions
from clickstrand.streaming.sessions import ArrivalSessions
from clickstrand.streaming.sinks import LatestTable
from clickstrand.streaming.sources import line_stream
from clickstrand.streaming.windows import ArrivalWindowCounts

T0 = dt.datetime(2024, 3, 4)
RECORD = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
LINE = "seq bigint, file string, value string"


def land(spark, rows, schema, folder, files=1):
    """Add the rows to a landing folder in ``files`` batches of files, in order."""
    for part in np.array_split(np.arange(len(rows)), files):
        spark.createDataFrame([rows[i] for i in part], schema).coalesce(1).write.mode("append").parquet(folder)


def plain(rows):
    return sorted((tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in rows), key=repr)


def test_latest_table_merges_and_forgets(spark, tmp_path):
    table = LatestTable(str(tmp_path), ["k"], merge_every=3)
    for batch in range(10):
        table(spark.createDataFrame([("always", batch), (None, batch), (f"k{batch}", batch)], "k string, v int"), batch)
        if batch == 8:  # a repeated batch finds all it needs
            table(spark.createDataFrame([("always", 8), (None, 8), ("k8", 8)], "k string, v int"), 8)
    want = plain([("always", 9), (None, 9)] + [(f"k{i}", i) for i in range(10)])
    assert plain(table.current(spark).collect()) == want
    assert plain(LatestTable(str(tmp_path), ["k"]).current(spark).collect()) == want
    assert len([n for n in os.listdir(tmp_path / "changes") if n.startswith("batch_id")]) <= 6


def trail(user, minute, value, partition=0, offset=0, topic="trail"):
    return (user, value, topic, partition, offset, T0 + dt.timedelta(minutes=minute), 0)


def behavior_lines(n, days=1.0):
    """Made-up lines in order of arrival; some come up to two hours late."""
    draw, lines = np.random.default_rng(5), [(0, "f", "broken")]
    for i, minute in enumerate(np.sort(draw.uniform(0, days * 1440, n)), 1):
        behind = draw.choice([0, 0, 0, 5, 29, 31, 110])
        ms = 1_709_510_400_000 + int((minute - behind) * 60_000)
        lines.append((i, "f", f"u{int(draw.exponential(4))},i{draw.integers(5)},c,{draw.choice(['pv', 'buy'])},{ms}"))
    return lines


@pytest.mark.parametrize("files", [1, 7])
def test_visits_leave_once_they_are_over(spark, tmp_path, files):
    lines = behavior_lines(400)
    rows = with_prior_max(P.accepted(P.parse_behavior_csv(spark.createDataFrame(lines, LINE)), P.BEHAVIOR_COLUMNS))
    pieces = session_pieces(rows.where("max_before_ms IS NULL OR max_before_ms - unix_millis(ts) <= 1800000"))
    want = plain(summed_sessions(pieces.join(session_of_slot(pieces), ["user_id", "slot"])).collect())
    out, check, landing = (str(tmp_path / name) for name in ("out", "check", "in"))
    for half in (lines[:150], lines[150:]):
        land(spark, half, LINE, landing, files)
        job = ArrivalSessions(out)
        job.run(line_stream(spark, landing, 1), check).awaitTermination()
    early = job.table(spark, "sessions").count()
    assert 0 < early < len(want)
    job.finish(spark)
    assert plain(job.table(spark, "sessions").collect()) == want


def test_closed_hours_are_removed(spark, tmp_path):
    job = ArrivalWindowCounts(str(tmp_path / "out"), P.parse_behavior_csv, P.BEHAVIOR_COLUMNS, F.col("behavior") == "pv", ["item_id"], 60_000, 5_000)
    land(spark, behavior_lines(300), LINE, str(tmp_path / "in"), 8)
    job.run(line_stream(spark, str(tmp_path / "in"), 1), str(tmp_path / "check")).awaitTermination()
    hours = [n for n in os.listdir(tmp_path / "out" / "partials") if n.startswith("end_hour")]
    assert len(hours) <= 5  # of 24: those of the last batch and the one before
    job.finish(spark)
    assert job.table(spark, "windows").groupBy("window_start", "item_id").count().where("count > 1").count() == 0
