"""Tests that consumers produce the same tables regardless of arrival order, batching or crashes."""

import json
import threading
import time
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quaywork import catalog, filesystem
from quaywork.feed import crosschecks, quote_events, relays, results, traffic
from quaywork.feed.messages import DELIVERY_SCHEMA, FEED_TABLE
from quaywork.risk import loads
from quaywork.sinks import tables
from quaywork.sources import streams
from quaywork.sources.parquet import read_table
from quaywork.sources.streams import read_messages
from quaywork.streaming.archive import append_deliveries
from quaywork.streaming.consumer import BATCH_COLUMN, Batch
from quaywork.transactions.loads import watch_transactions
from tests.awkward import HEADER, write_table
from tests.support import assert_matches_sql, collect_sorted_tuples, write_files


@dataclass(frozen=True)
class CrashingBatch(Batch):
    def append(self, df, table):
        super().append(df, table)
        raise RuntimeError("made to fail")

    def replace(self, df, table, partitions=None):
        super().replace(df, table, partitions)
        raise RuntimeError("made to fail")


def crash_twice_then_drain(consumer):
    """Fail a micro-batch after its first write, then after its last, and finally let it commit."""
    for batch_cls in (CrashingBatch, Batch):

        def handle_and_fail(batch, batch_cls=batch_cls):
            consumer.handle(batch_cls(batch.rows, batch.number, batch.checkpoint))
            raise RuntimeError("made to fail")

        with pytest.raises(StreamingQueryException, match="made to fail"):
            replace(consumer, handle=handle_and_fail).drain()
    consumer.drain()


@pytest.fixture
def stream(spark, tmp_path):
    return read_messages(spark, str(tmp_path), DELIVERY_SCHEMA)


@pytest.fixture
def deliver(awkward_dir, tmp_path):
    feed = pq.read_table(f"{awkward_dir}/{FEED_TABLE}.parquet")

    def write_batch(batch_index):
        pq.write_table(feed[batch_index::3], tmp_path / "_unfinished")
        (tmp_path / "_unfinished").rename(tmp_path / f"{batch_index}.parquet")

    return write_batch


@pytest.fixture
def consume(deliver):
    def consume_three_batches(consumer):
        deliver(0)
        consumer.drain()
        deliver(1)
        crash_twice_then_drain(consumer)
        deliver(2)
        consumer.drain()

    return consume_three_batches


def test_deliveries_are_recorded_exactly_once(
    spark, work, stream, consume, awkward_dir
):
    consumer = append_deliveries(stream, work.table("t"), work.path("position"))
    consume(consumer)
    assert not consumer.drain()
    deliveries_df = spark.table(work.table("t")).drop(BATCH_COLUMN)
    assert_matches_sql(deliveries_df, crosschecks.ALL_DELIVERIES, awkward_dir)


def test_stateful_stream_preserves_state_across_replay(spark, work, stream, consume):
    deduplicated_df = stream.dropDuplicates(["message_id"])
    consume(append_deliveries(deduplicated_df, work.table("t"), work.path("position")))
    assert tables.read(spark, work.table("t")).count() == 600


def test_messages_are_archived_exactly_once(spark, work, stream, consume, awkward_dir):
    history_df = read_table(spark, awkward_dir, FEED_TABLE).filter("message_id < 100")
    assert [
        relays.backfill_messages(history_df, work.table("t")) for _ in range(2)
    ] == [105, 0]
    consume(relays.archive_messages(stream, work.table("t"), work.path("position")))
    archive_df = tables.read(spark, work.table("t"))
    reference_sql = f"SELECT DISTINCT * FROM {FEED_TABLE}"
    assert_matches_sql(archive_df.select(stream.columns), reference_sql, awkward_dir)
    assert collect_sorted_tuples(relays.archive_counts(archive_df).groupBy().sum()) == [
        (105, 495)
    ]


def test_results_and_dead_letters(spark, work, stream, consume, awkward_dir):
    consume(
        results.load_results(
            stream, work.table("t"), work.table("dead"), work.path("state")
        )
    )
    sql_fragment = f"FROM ({crosschecks.STREAMED_RESULTS}) WHERE status"
    loaded_df = tables.read(spark, work.table("t"))
    assert_matches_sql(
        loaded_df, f"SELECT * EXCLUDE (status) {sql_fragment} = 'loaded'", awkward_dir
    )
    dead_letter_df = tables.read(spark, work.table("dead")).selectExpr(
        "message_id", "reason AS status"
    )
    assert_matches_sql(
        dead_letter_df,
        f"SELECT message_id, status {sql_fragment} <> 'loaded'",
        awkward_dir,
    )


def test_latest_results(spark, work, stream, consume, awkward_dir):
    consume(
        results.upsert_latest_results(
            stream, work.table("t"), work.path("position"), shards=3
        )
    )
    latest_df = tables.read(spark, work.table("t")).drop("shard")
    assert_matches_sql(latest_df, crosschecks.LATEST_RESULTS, awkward_dir)


def test_desk_totals(spark, work, stream, consume, awkward_dir):
    work.attach(awkward_dir, "risk_runs", "risk_books")
    table_names = map(work.table, ["risk_runs", "risk_books", "counted", "t"])
    consume(results.aggregate_desk_totals(stream, *table_names, work.path("position")))
    assert_matches_sql(
        tables.read(spark, work.table("t")), crosschecks.DESK_TOTALS, awkward_dir
    )


def test_window_counts_and_late_deliveries(spark, work, stream, consume, awkward_dir):
    consume(traffic.count_windows(stream, work.table("t"), work.path("position")))
    traffic.route_late_deliveries(
        stream, work.table("late"), work.path("late_position")
    ).drain()
    counts_df = tables.read(spark, work.table("t")).drop("window_month")
    assert_matches_sql(counts_df, crosschecks.WINDOW_COUNTS, awkward_dir)
    late_count = tables.read(spark, work.table("late")).count()
    assert collect_sorted_tuples(counts_df.groupBy().sum("late_count")) == [
        (late_count,)
    ]


def test_window_counts_are_stateless_and_rewrite_only_affected_months(
    spark, work, stream, tmp_path
):
    table = work.table("t")
    checkpoint_dir = work.path("position")
    january = datetime(2021, 1, 31, 23)
    march = datetime(2021, 3, 1)
    files = []
    for batch_index, event_time in enumerate([january, march, january]):
        (tmp_path / str(batch_index)).mkdir()
        write_table(
            tmp_path / str(batch_index),
            FEED_TABLE,
            [(batch_index, "s", march, event_time, "p", b"abc")],
        )
        traffic.count_windows(stream, table, checkpoint_dir).drain()
        files.append(set(tables.read(spark, table).inputFiles()))
    assert files[0] < files[1] and files[1] & files[2] == files[1] - files[0]
    assert not filesystem.exists(spark, f"{checkpoint_dir}/state")
    counts_df = tables.read(spark, table).drop("window_month")
    assert collect_sorted_tuples(counts_df) == [
        (january, "s", 0, 2, 0),
        (march, "s", 1, 0, 3),
    ]


def test_sessions(spark, work, stream, consume, awkward_dir):
    consume(traffic.track_sessions(stream, work.table("t"), work.path("position")))
    sessions_df = tables.read(spark, work.table("t")).drop("last_date")
    assert_matches_sql(sessions_df, crosschecks.PUBLISHER_SESSIONS, awkward_dir)


def test_late_events_are_matched_across_date_boundaries(spark, work, stream, tmp_path):
    sessions_table = work.table("sessions")
    latencies_table = work.table("latencies")
    consumers = [
        traffic.track_sessions(stream, sessions_table, work.path("a")),
        quote_events.match_responses(
            stream, work.table("history"), latencies_table, work.path("b")
        ),
    ]
    midnight = datetime(2021, 1, 2)
    batches = [
        [
            (-35, 3, "requested"),
            (-5, 1, "requested"),
            (50, 3, "priced"),
            (1445, 2, "declined"),
        ],
        [(5, 1, "priced"), (20, 3, "priced")],
        [(1435, 2, "requested")],
    ]
    for batch_index, events in enumerate(batches):
        rows = []
        for minutes, quote_id, event_type in events:
            payload = json.dumps({"quote_id": quote_id, "kind": event_type}).encode()
            published_at = midnight + timedelta(minutes=minutes)
            rows.append((minutes, "quote_events", published_at, None, "p", payload))
        (tmp_path / str(batch_index)).mkdir()
        write_table(tmp_path / str(batch_index), FEED_TABLE, rows)
        for consumer in consumers:
            consumer.drain()
    assert collect_sorted_tuples(
        tables.read(spark, sessions_table).select("first_at", "deliveries")
    ) == [
        (datetime(2021, 1, 1, 23, 25), 5),
        (datetime(2021, 1, 2, 23, 55), 2),
    ]
    outcomes = collect_sorted_tuples(
        tables.read(spark, latencies_table).select("quote_id", "outcome")
    )
    assert outcomes == [(1, "priced"), (2, "declined"), (3, "unanswered")]


def test_quote_latencies(spark, work, stream, consume, awkward_dir):
    history_table = work.table("history")
    table = work.table("t")
    consume(
        quote_events.match_responses(
            stream, history_table, table, work.path("position")
        )
    )
    matched_df = tables.read(spark, table).drop("event_date")
    assert_matches_sql(matched_df, crosschecks.QUOTE_LATENCIES, awkward_dir)


def test_listen_waits_for_messages_or_timeout(spark, work, stream, deliver):
    consumer = append_deliveries(stream, work.table("t"), work.path("position"))
    assert not consumer.listen(timeout=0.3)
    assert tables.read(spark, work.table("t")).count() == 0
    threading.Timer(1.0, deliver, [0]).start()
    start_time = time.monotonic()
    assert consumer.listen(timeout=120)
    assert time.monotonic() - start_time < 60
    assert spark.table(work.table("t")).count() > 0
    assert not spark.streams.active


def test_started_consumer_keeps_running(spark, work, stream, deliver, awkward_dir):
    query = append_deliveries(stream, work.table("t"), work.path("position")).start(
        "0 seconds"
    )
    try:
        for batch_index in range(3):
            deliver(batch_index)
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    deliveries_df = spark.table(work.table("t")).drop(BATCH_COLUMN)
    assert_matches_sql(deliveries_df, crosschecks.ALL_DELIVERIES, awkward_dir)


def test_connector_provides_its_own_schema(spark, work):
    stream = read_messages(spark, None, None, "rate-micro-batch", rowsPerBatch=3)
    assert append_deliveries(stream, work.table("t"), work.path("position")).drain()
    assert collect_sorted_tuples(
        tables.read(spark, work.table("t")).select("value")
    ) == [(0,), (1,), (2,)]


def test_batch_rejects_second_write_to_same_table(spark, work):
    batch = Batch(spark.range(3), 0, work.path("position"))
    batch.append(batch.rows, work.table("t"))
    with pytest.raises(ValueError, match="already"):
        batch.append(batch.rows, work.table("t"))


def test_checkpoint_with_missing_table_is_rejected(work, stream, deliver):
    deliver(0)
    append_deliveries(stream, work.table("t"), work.path("position")).drain()
    with pytest.raises(ValueError, match="is gone"):
        append_deliveries(stream, work.table("other"), work.path("position")).drain()


def test_landed_files_are_processed_exactly_once(spark, work, tmp_path):
    table = work.table("t")
    ledger_table = work.table("ledger")

    def prepare_consumer(run_number, files):
        landing_dir = write_files(tmp_path, files)
        return loads.ingest_new_results(
            spark, landing_dir, table, ledger_table, work.path("state"), run_number
        )

    prepare_consumer(
        1, {"2021-01-01/a.csv": "a,1\n\n", "2021-01-01/b.csv": "a,1\na,x\n"}
    ).drain()
    crash_twice_then_drain(prepare_consumer(2, {"2021-01-02/a.csv": "a,1\n\n"}))
    prepare_consumer(3, {}).drain()
    assert collect_sorted_tuples(
        loads.get_file_history(
            tables.read(spark, ledger_table), tables.read(spark, table)
        )
    ) == [
        ("a.csv", date(2021, 1, 1), 1, "loaded", 2, 2),
        ("a.csv", date(2021, 1, 2), 2, "loaded", 2, 2),
        ("b.csv", date(2021, 1, 1), 1, "rejected", 2, 0),
    ]


def test_late_transactions_are_counted_once_by_booking_date(spark, work, tmp_path):
    # Synthetic transactions.
    record_template = "T1,AC1,2021-01-01 0{0}:00:00,{0}.5,,"
    table = work.table("t")
    totals_table = work.table("totals")
    consumer = watch_transactions(
        spark, str(tmp_path), table, totals_table, work.path("position")
    )
    write_files(
        tmp_path,
        {"a/1.csv": f"{HEADER}\n{record_template.format(2)}\nT2,,,,,", "a/2.csv": ""},
    )
    consumer.drain()
    write_files(tmp_path, {"b/1.csv": f"{HEADER}\n{record_template.format(1)}"})
    crash_twice_then_drain(consumer)
    assert collect_sorted_tuples(tables.read(spark, table).select("file_path")) == [
        ("a/1.csv",),
        ("b/1.csv",),
    ]
    expected = (date(2021, 1, 1), None, 2, 4, datetime(2021, 1, 1, 2))
    assert collect_sorted_tuples(tables.read(spark, totals_table)) == [expected]


def test_backlog_drains_in_bounded_batches_without_moving_files(
    spark, work, deliver, tmp_path, monkeypatch
):
    for batch_index in range(3):
        deliver(batch_index)
    monkeypatch.setattr(streams, "BATCH_BYTES_PER_CORE", 1)
    monkeypatch.delattr(filesystem, "move_data_files")
    stream = read_messages(spark, str(tmp_path), DELIVERY_SCHEMA)
    assert append_deliveries(stream, work.table("t"), work.path("position")).drain()
    assert len(catalog.partition_folders(spark, work.table("t"))) == 3
    assert (
        tables.read(spark, work.table("t")).count()
        == spark.read.parquet(str(tmp_path)).count()
    )


@pytest.mark.parametrize("fold_every", [1, 2])
def test_redelivered_results_do_not_rewrite_base_files(
    spark, work, stream, deliver, awkward_dir, tmp_path, fold_every
):
    table = work.table("t")
    consumer = results.upsert_latest_results(
        stream, table, work.path("position"), 3, fold_every
    )
    for batch_indices in ([0], [1, 2]):
        for batch_index in batch_indices:
            deliver(batch_index)
        consumer.drain()
    base_files = set(tables.read(spark, f"{table}_base").inputFiles())
    (tmp_path / "again.parquet").write_bytes((tmp_path / "1.parquet").read_bytes())
    assert consumer.drain()
    assert base_files and base_files == set(
        tables.read(spark, f"{table}_base").inputFiles()
    )
    latest_df = tables.read(spark, table).drop("shard")
    assert_matches_sql(latest_df, crosschecks.LATEST_RESULTS, awkward_dir)
