"""Ingest quarantine and reconciliation, and streaming restarts, on small built inputs."""

from __future__ import annotations

import datetime as dt
import os

from shoptrail.session import scratch_path
from shoptrail.sources.tables import INPUT_EVENTS_SCHEMA
from shoptrail.streaming import jobs
from tests.conftest import WORKED, lines_frame


def test_monthly_spend_stream_with_late_lines_and_restart(spark):
    work = scratch_path(spark, "stream_test")
    landing = f"{work}/landing"
    first = lines_frame(spark, WORKED[:6])
    # a late line (old order date arriving last) and a repeated line, made up for the test
    late = [(12, "1009", "20002", dt.datetime(2011, 8, 20, 9), 1, 5, 10.0, 50.0),
            (13, "1009", "20002", dt.datetime(2011, 8, 20, 9), 1, 5, 10.0, 50.0)]
    second = lines_frame(spark, WORKED[6:] + late)
    first.coalesce(1).write.parquet(f"{landing}/a")
    q = jobs.monthly_spend_query(spark, f"{landing}/*", f"{work}/ckpt", f"{work}/changes")
    jobs.run_to_end(q)
    second.coalesce(1).write.parquet(f"{landing}/b")
    q = jobs.monthly_spend_query(spark, f"{landing}/*", f"{work}/ckpt", f"{work}/changes")
    jobs.run_to_end(q)
    got = {(r.customer_id, r.year_month): (r.total, r.lines, r.orders)
           for r in jobs.monthly_spend_table(spark, f"{work}/changes").collect()}
    assert got[(1, "2011-08")] == (500.0, 3, 2)
    assert got[(1, "2011-10")] == (120.0, 4, 2)
    assert got[(2, "2011-10")] == (118.0, 2, 1)
    assert got[(4, "2011-11")] == (500.0, 1, 1)


def test_streams_read_tables_of_several_part_files(spark):
    folder = scratch_path(spark, "stream_tables")
    lines_frame(spark, WORKED).repartition(3).write.parquet(f"{folder}/order_lines.parquet")
    # made-up input events; the first one was sent twice
    events = [(1, "mouse", 1, 0, 2.0), (1, "mouse", 1, 0, 2.0), (1, "mouse", 2, 0, 4.0), (2, "keyboard", 5, 1, None)]
    rows = [(*e, None, None, None, None, None) for e in events]
    spark.createDataFrame(rows, INPUT_EVENTS_SCHEMA).repartition(2).write.parquet(f"{folder}/input_events.parquet")
    spend = {(r.customer_id, r.year_month): (r.total, r.lines, r.orders)
             for r in jobs.monthly_spend_stream(spark, folder).collect()}
    assert spend[(1, "2011-10")] == (120.0, 4, 2) and sum(lines for _, lines, _ in spend.values()) == len(WORKED)
    assert sorted(tuple(r) for r in jobs.event_counts_stream(spark, folder).collect()) == [
        (1, "mouse", 2, 2, 3.0), (2, "keyboard", 1, 5, None)]


def test_small_part_files_share_a_batch(spark):
    work = scratch_path(spark, "stream_batches")
    lines_frame(spark, WORKED).repartition(3).write.parquet(f"{work}/order_lines.parquet")
    assert jobs.monthly_spend_stream(spark, work, work=work).count()
    for changes in ("totals", "orders"):
        assert [r.batch_id for r in spark.read.parquet(f"{work}/changes/{changes}").select("batch_id").distinct().collect()] == [0]
