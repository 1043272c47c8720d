"""Test streaming jobs across micro-batches, interruptions, replays and restarts."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cartilha import streaming
from cartilha.definitions import get_job_sql
from cartilha.errors import SchemaError
from cartilha.sources.feed import FEED, append_events
from cartilha.sources.stores import open_store
from cartilha.streaming.daily import reconcile_daily_events
from cartilha.streaming.landing import count_event_copies
from tests.building import write_event_file, make_event
from tests.comparing import assert_matches_sql_definition, collect_sorted_rows
from tests.stopping import delete_last_commit

STREAMS_WITH_SQL_DEFINITION = [
    job
    for name in streaming.__all__
    if name.startswith("stream_") and get_job_sql(job := getattr(streaming, name))
    if job is not streaming.stream_through_all_layers
]


def get_partition_file_mtimes(lake, partition: str) -> dict[Path, int]:
    """Return the modification time of each data file in a partition, across all tables."""
    files = Path(lake.root).glob(f"*.parquet/{partition}/part-*")
    return {path: path.stat().st_mtime_ns for path in files}


@pytest.mark.parametrize("job", STREAMS_WITH_SQL_DEFINITION)
def test_stream_matches_sql_definition_after_restart_and_replay(
    spark, awkward, tmp_path, lake, job
):
    for table_path in awkward.glob("df_*"):
        (tmp_path / table_path.name).write_bytes(table_path.read_bytes())
    events = pq.read_table(awkward / f"{FEED}.parquet").to_pylist()
    read_options = {"maxFilesPerTrigger": "1"}

    write_event_file(tmp_path, events[:300])
    job(spark, write_event_file(tmp_path, events[300:700]), lake, read_options)
    delete_last_commit(lake)
    resumed_df = job(
        spark, write_event_file(tmp_path, events[700:]), lake, read_options
    )
    assert_matches_sql_definition(resumed_df, job, awkward)


@pytest.mark.parametrize(
    "job", [streaming.stream_hourly_activity, streaming.stream_low_literacy_alerts]
)
def test_windows_use_utc_regardless_of_session_time_zone(
    spark, generated, configure, job
):
    configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    result_df = job(spark, generated)
    configure("spark.sql.session.timeZone", "UTC")
    assert_matches_sql_definition(result_df, job, generated)


def test_streaming_upsert_preserves_other_months_in_catalog(spark, tmp_path, catalog):
    job = streaming.stream_hourly_activity
    job(
        spark,
        write_event_file(
            tmp_path, [make_event("october"), make_event("november", 200)]
        ),
        catalog,
    )
    hourly_df = job(
        spark, write_event_file(tmp_path, [make_event("late", 0.5)]), catalog
    )
    assert collect_sorted_rows(
        hourly_df.select(F.month("hour_start"), "total_eventos")
    ) == [(10, 2), (11, 1)]


def test_landing_preserves_existing_rows_and_appends_only_new_rows(
    spark, awkward, store
):
    events_df = open_store(spark, awkward).read(FEED)
    append_events(store, events_df)
    rows_before = collect_sorted_rows(streaming.stream_land_events(spark, store, store))
    assert (
        collect_sorted_rows(streaming.stream_land_events(spark, store, store))
        == rows_before
    )

    append_events(store, events_df)
    rows_after = collect_sorted_rows(streaming.stream_land_events(spark, store, store))
    assert len(rows_after) == 2 * len(rows_before) == 2 * events_df.count() and set(
        rows_before
    ) < set(rows_after)


def test_event_publish_appends_events_with_unique_ids(spark, awkward, lake):
    initial_count = streaming.event_publish(spark, awkward, lake).count()
    feed_df = streaming.event_publish(spark, awkward, lake)
    assert (
        feed_df.count()
        == feed_df.select("id_evento").distinct().count()
        == 2 * initial_count
    )


def test_feed_rejects_schema_mismatch_on_first_append(spark, awkward, lake):
    events_df = open_store(spark, awkward).read(FEED)
    with pytest.raises(SchemaError, match="co_uf"):
        append_events(
            lake, events_df.withColumn("co_uf", F.col("co_uf").cast("string"))
        )
    assert not lake.names()


def test_reconciliation_detects_feed_file_modified_after_landing(spark, tmp_path, lake):
    write_event_file(
        tmp_path,
        [make_event("a", co_uf=None, co_municipio=5), make_event("b", hours=24)],
    )
    streaming.stream_land_events(spark, tmp_path, lake)
    modified_events = [
        make_event("a", co_uf=5, co_municipio=None),
        make_event("b", hours=24),
    ]
    (modified_file,) = write_event_file(tmp_path / "other", modified_events).glob(
        "*/part-*"
    )
    (tmp_path / modified_file.parent.name / modified_file.name).write_bytes(
        modified_file.read_bytes()
    )
    assert collect_sorted_rows(
        streaming.stream_landing_balance(spark, tmp_path, lake)
    ) == [
        (date(2025, 10, 27), 1, 1, False),
        (date(2025, 10, 28), 1, 1, True),
    ]


def test_alert_requires_min_event_count_and_clears_at_threshold(spark, tmp_path, lake):
    def run_and_collect_alerts(events: list[dict]) -> list[tuple]:
        alerts_df = streaming.stream_low_literacy_alerts(
            spark, write_event_file(tmp_path, events), lake
        )
        return collect_sorted_rows(alerts_df, "total_eventos", "literate_percent")

    low_score_events = [make_event(f"low {i}", score=700.0) for i in range(30)]
    assert run_and_collect_alerts(low_score_events[:29] * 2) == []
    assert run_and_collect_alerts(low_score_events) == [(30, 0.0)] * 7
    assert run_and_collect_alerts([make_event(f"high {i}") for i in range(20)]) == []


def test_late_event_merges_two_sessions(spark, tmp_path, lake):
    def run_and_collect_sessions(*events: dict) -> list[tuple]:
        sessions_df = streaming.stream_upload_sessions(
            spark, write_event_file(tmp_path, events), lake
        )
        return collect_sorted_rows(sessions_df, "total_eventos")

    assert run_and_collect_sessions(
        make_event("a", 0), make_event("b", 1), make_event("c", 1.5001)
    ) == [(1,), (1,), (1,)]
    assert run_and_collect_sessions(make_event("d", 0.5)) == [(1,), (3,)]


def test_late_event_merges_sessions_across_midnight_in_catalog(
    spark, tmp_path, catalog
):
    def run_and_collect_sessions(*events: dict) -> list[tuple]:
        sessions_df = streaming.stream_upload_sessions(
            spark, write_event_file(tmp_path, events), catalog
        )
        return collect_sorted_rows(
            sessions_df.select(
                F.day("session_start"), F.day("session_end"), "total_eventos"
            )
        )

    assert run_and_collect_sessions(make_event("a", 23.5), make_event("b", 24.25)) == [
        (27, 27, 1),
        (28, 28, 1),
    ]
    assert run_and_collect_sessions(make_event("c", 23.75)) == [(27, 28, 3)]


@pytest.mark.parametrize(
    "job",
    [
        streaming.stream_silver_events,
        streaming.stream_gold_indicators,
        streaming.stream_low_literacy_alerts,
        streaming.stream_upload_sessions,
    ],
)
def test_batch_does_not_read_or_rewrite_unaffected_day_partitions(
    spark, tmp_path, lake, job
):
    job(
        spark,
        write_event_file(tmp_path, [make_event(i, score=700.0) for i in range(30)]),
        lake,
    )
    # Simulate corruption so that any read of these files fails.
    for path in get_partition_file_mtimes(lake, "day=2025-10-27"):
        path.write_text("broken file")
    mtimes_before = get_partition_file_mtimes(lake, "day=2025-10-27")
    job(spark, write_event_file(tmp_path, [make_event("next month", 24 * 30)]), lake)
    assert (
        mtimes_before
        == get_partition_file_mtimes(lake, "day=2025-10-27")
        != {}
        != get_partition_file_mtimes(lake, "day=2025-11-26")
    )


def test_heavily_duplicated_event_is_counted_once_in_catalog(spark, tmp_path, catalog):
    for event_id in ("a", "b"):
        source = write_event_file(
            tmp_path,
            [make_event("stuck")] * 20_000 + [make_event(event_id, score=700.0)],
        )
        gold_df = streaming.stream_gold_indicators(spark, source, catalog)
    assert collect_sorted_rows(gold_df, "total_alunos", "percentual_alfabetizados") == [
        (3, 33.33)
    ]
    copy_counts_df = count_event_copies(open_store(spark, tmp_path).read(FEED))
    assert collect_sorted_rows(copy_counts_df, "id_evento", "copies") == [
        ("a", 1),
        ("b", 1),
        ("stuck", 40_000),
    ]


def test_clock_skewed_events_do_not_close_daily_windows(spark, tmp_path, lake):
    future_events = [
        make_event("next month", 24 * 30),
        make_event("next century", 24 * 36_500),
    ]
    for events in (
        [make_event("a")],
        future_events,
        [make_event("b", 1), make_event("c", 49)],
    ):
        streaming.stream_close_windows_on_time(
            spark, write_event_file(tmp_path, events), lake
        )
    reconciliation_df = (
        reconcile_daily_events(lake)
        .orderBy("day")
        .select("total_alunos", "still_open", "set_aside")
    )
    assert reconciliation_df.collect() == [(2, 0, 0), (0, 1, 0), (0, 1, 0), (0, 0, 1)]


def test_daily_window_is_emitted_once_and_late_events_are_quarantined(
    spark, tmp_path, lake
):
    def run_and_collect_daily_counts(*events: dict) -> list[tuple]:
        source = write_event_file(tmp_path, events)
        daily_df = streaming.stream_close_windows_on_time(
            spark, source, lake, lateness_hours=6
        )
        return collect_sorted_rows(daily_df, "day", "total_alunos")

    day_1 = date(2025, 10, 27)
    day_2 = date(2025, 10, 28)
    assert (
        run_and_collect_daily_counts(
            make_event("a", 1),
            make_event("absent", 2, in_presenca_lp=0),
            make_event("b", 29),
        )
        == []
    )
    assert run_and_collect_daily_counts(
        make_event("a", 1), make_event("slow", 0), make_event("c", 30)
    ) == [(day_1, 2)]
    delete_last_commit(lake)
    assert run_and_collect_daily_counts(
        make_event("late", 23), make_event("d", 24), make_event("e", 54)
    ) == [(day_1, 2), (day_2, 3)]
    assert collect_sorted_rows(
        lake.read("quarentena_streaming_atrasado"), "id_evento"
    ) == [("late",)]


def test_each_event_in_closed_window_is_counted_or_quarantined(spark, tmp_path, lake):
    for batch in range(5):
        hours = [24 * batch + 12, *range(0, 24 * batch, 7)]
        write_event_file(
            tmp_path, [make_event(f"{batch} {hour}", hour) for hour in hours]
        )
    read_options = {"maxFilesPerTrigger": "1"}
    daily_df = streaming.stream_close_windows_on_time(
        spark, tmp_path, lake, read_options, 6
    )

    def count_by_day(events_df) -> dict:
        return dict(
            collect_sorted_rows(events_df.groupBy(F.to_date("dt_evento")).count())
        )

    window_counts = dict(collect_sorted_rows(daily_df, "day", "total_alunos"))
    late_counts = count_by_day(lake.read("quarentena_streaming_atrasado"))
    source_counts = count_by_day(open_store(spark, tmp_path).read(FEED))
    assert (
        len(window_counts) == daily_df.count() == 4
        and late_counts
        and set(late_counts) <= set(window_counts)
    )
    assert all(
        window_counts[day] + late_counts.get(day, 0) == source_counts[day]
        for day in window_counts
    )


def test_progress_report_records_batches_and_delays_per_run(spark, tmp_path, lake):
    write_event_file(tmp_path, [make_event("a", 0), make_event("b", 2)])
    write_event_file(tmp_path, [make_event("c", 1)])
    streaming.stream_progress_report(spark, tmp_path, lake, {"maxFilesPerTrigger": "1"})
    runs_df = streaming.stream_progress_report(spark, tmp_path, lake)

    idle_run, one_row_batch, two_row_batch = runs_df.orderBy("row_count").collect()
    assert [row.row_count for row in (idle_run, one_row_batch, two_row_batch)] == [
        0,
        1,
        2,
    ]
    assert (
        idle_run.batch_id is None
        and idle_run.run_id != one_row_batch.run_id == two_row_batch.run_id
    )
    assert (
        two_row_batch.status == "finished"
        and two_row_batch.run_start < two_row_batch.run_end <= idle_run.run_start
    )
    bronze_row = lake.read("bronze_streaming").filter("id_evento = 'a'").first()
    delay = bronze_row.dt_ingestao.timestamp() - bronze_row.dt_evento.timestamp()
    delay_stats = (
        two_row_batch.min_delay_seconds,
        two_row_batch.mean_delay_seconds,
        two_row_batch.max_delay_seconds,
    )
    assert delay_stats == pytest.approx((delay - 7200, delay - 3600, delay), abs=1e-3)


def test_progress_report_records_failed_run(spark, tmp_path, lake):
    write_event_file(tmp_path, [make_event("a")])
    # Simulate corruption with a file that is not valid Parquet.
    (tmp_path / f"{FEED}.parquet" / "part-999.parquet").write_text("broken file")
    with pytest.raises(StreamingQueryException):
        streaming.stream_progress_report(spark, tmp_path, lake)
    assert collect_sorted_rows(
        lake.read("execucoes_streaming"), "status", "row_count"
    ) == [("failed", 0)]
