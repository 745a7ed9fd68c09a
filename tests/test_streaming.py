"""Streams end with the same table whatever the order of arrival, the batches and the restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spindlebook.catalog import STREAMS
from spindlebook.jobs.daily_report import ReportService
from spindlebook.streaming import cycles, machines, messages, request_health
from spindlebook.streaming.runner import TriggerConfig, each_batch
from tests.support import (
    Interrupted,
    arrow_table,
    assert_tables_equal,
    parse_ts,
    cycle,
    run_reference_sql,
    collect_tuples,
    write_tables,
)

MESSAGE_STREAMS = {
    "stream_dispatch_job": "dispatch_requests",
    "stream_report_job": "report_requests",
    "stream_request_health": "report_requests",
}


class StreamInputFolder:
    """A copy of a data folder in which one table starts empty and receives files one by one."""

    def __init__(self, source_dir, folder, table):
        self.data_dir = str(folder / "in")
        self.out_dir = str(folder / "out")
        self.arrivals = Path(self.data_dir, f"{table}.parquet")
        self.arrivals.mkdir(parents=True)
        for path in Path(source_dir).glob("*.parquet"):
            if path.stem != table:
                Path(self.data_dir, path.name).symlink_to(path)

    def receive(self, rows):
        pq.write_table(
            rows, self.arrivals / f"part-{len(list(self.arrivals.iterdir()))}.parquet"
        )


def fail_after_each_batch(patch):
    """Let micro-batches do all their work and then fail, so that Spark has to replay them."""

    def dying_writer(stream, handle):
        def handle_and_die(batch, batch_id):
            handle(batch, batch_id)
            raise Interrupted

        return each_batch(stream, handle_and_die)

    for module in (cycles, machines, messages, request_health):
        patch.setattr(module, "each_batch", dying_writer)


@pytest.mark.parametrize("name", STREAMS)
def test_shuffled_arrival_with_restarts_and_a_replay(
    spark, rough_dir, tmp_path, monkeypatch, name
):
    table = MESSAGE_STREAMS.get(name, "cycles")
    rows = pq.read_table(f"{rough_dir}/{table}.parquet")
    inbox = StreamInputFolder(rough_dir, tmp_path, table)
    order = random.Random(8).sample(range(rows.num_rows), rows.num_rows)
    first, second, third = (rows.take(order[part::3]) for part in range(3))

    def run():
        return STREAMS[name](
            spark,
            inbox.data_dir,
            inbox.out_dir,
            TriggerConfig(files_per_batch=1, compact_every=1),
        )

    inbox.receive(first)
    run()
    inbox.receive(second)
    # The dispatch stream writes through Spark's own file sink, which has no batch handler to interrupt.
    if name != "stream_dispatch_job":
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Interrupted"
        ):
            fail_after_each_batch(patch)
            run()
    inbox.receive(third)
    result, expected = run().toArrow(), run_reference_sql(name, rough_dir)

    if name == "stream_cycle_dedup":
        # Which copy of a cycle is kept depends on arrival, but it must be a whole row of the input.
        arrived = rows.to_pylist()
        assert all(row in arrived for row in result.to_pylist())
        result, expected = result.drop_columns("seq"), expected.drop_columns("seq")
    assert_tables_equal(result, expected)


def test_a_flag_is_withdrawn_when_the_fence_moves_past_it(spark, tmp_path):
    inbox = StreamInputFolder(write_tables(tmp_path / "static"), tmp_path, "cycles")

    def flagged_after(setups):
        inbox.receive(
            arrow_table(
                "cycles",
                [cycle(seq, idle_ms=idle_s * 1000) for seq, idle_s in setups.items()],
            )
        )
        return collect_tuples(
            cycles.stream_setup_outliers(spark, inbox.data_dir, inbox.out_dir),
            "seq",
            "idle_fence",
        )

    assert flagged_after({1: 9000, 2: 10, 3: 12, 4: 14, 5: 16, 6: 100}) == [(6, 22)]
    assert flagged_after({7: 90, 8: 95}) == []


def test_a_late_cycle_joins_two_sessions(spark, tmp_path):
    inbox = StreamInputFolder(write_tables(tmp_path / "static"), tmp_path, "cycles")

    def sessions_after(*arrived):
        inbox.receive(arrow_table("cycles", arrived))
        return collect_tuples(
            machines.stream_machine_sessions(spark, inbox.data_dir, inbox.out_dir),
            "session_end",
            "n_cycles",
        )

    assert sessions_after(cycle(1, "08:00:00"), cycle(2, "09:02:00")) == [
        (parse_ts("08:01:00"), 1),
        (parse_ts("09:03:00"), 1),
    ]
    assert sessions_after(cycle(3, "08:31:00")) == [(parse_ts("09:03:00"), 3)]


def test_the_report_stream_follows_the_queue_of_the_dispatch_stream(
    spark, rough_dir, tmp_path
):
    queue_dir = str(tmp_path / "queue")
    out_dir = str(tmp_path / "out")
    messages.stream_dispatch_job(spark, rough_dir, queue_dir)
    outcomes = messages.stream_report_job(
        spark, rough_dir, out_dir, queue_dir=queue_dir
    )

    expected = run_reference_sql("scheduled_report_run", rough_dir).to_pylist()
    assert outcomes.count() == sum(row["messages"] for row in expected)
    mails = ReportService(spark, out_dir).outbox.read().count()
    assert mails == sum(row["messages"] for row in expected if row["status"] == 200)

    decoded = run_reference_sql("decoded_dispatch_requests", rough_dir).to_pylist()
    statuses = collect_tuples(
        spark.read.parquet(f"{queue_dir}/dispatch_status.parquet"),
        "request_id",
        "status",
    )
    assert statuses == sorted(
        (row["request_id"], 200 if row["valid"] else 400) for row in decoded
    )
