"""Test streaming the receipt log through all layers and compacting its archive."""

from unittest import mock

import pytest

from cartilha import streaming
from cartilha.sources.compaction import CompactableTable
from cartilha.sources.feed import RECEIPTS
from cartilha.streaming import receipts
from tests.building import write_event_file, make_event
from tests.comparing import collect_sorted_rows
from tests.stopping import delete_last_commit, stopping_between_renames


def write_receipts(folder, batch_number: int, *events: dict):
    receipt_rows = [
        event
        | {"nu_remessa": batch_number, "id_recebimento": i - 10_000 * batch_number}
        for i, event in enumerate(events)
    ]
    return write_event_file(folder, receipt_rows, RECEIPTS)


def test_late_event_updates_next_year_yoy_after_interruption_and_replay(
    spark, empty, tmp_path, lake
):
    def run_and_collect_national_rows() -> list[tuple]:
        gold_df = streaming.stream_through_all_layers(spark, tmp_path, lake).filter(
            "nivel = 'brasil'"
        )
        yoy_column = "dif_percentual_alfabetizados_pp_yoy"
        return collect_sorted_rows(
            gold_df, "nu_ano_avaliacao", "total_alunos", yoy_column
        )

    for table_path in empty.glob("df_*"):
        (tmp_path / table_path.name).write_bytes(table_path.read_bytes())
    write_receipts(
        tmp_path,
        1,
        make_event("a", nu_ano_avaliacao=2024),
        make_event("b"),
        make_event("b", score=700.0),
    )
    assert run_and_collect_national_rows() == [(2024, 1, None), (2025, 1, 0.0)]

    delete_last_commit(lake)
    write_receipts(
        tmp_path,
        2,
        make_event("b", score=700.0),
        make_event("c", -900, 700.0, nu_ano_avaliacao=2024),
    )
    with mock.patch.object(receipts, "_updated_tallies", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            run_and_collect_national_rows()
    assert run_and_collect_national_rows() == [(2024, 2, None), (2025, 1, 50.0)]
    assert [
        lake.read(f"{layer}_recebidos").count() for layer in ("bronze", "silver")
    ] == [5, 3]


def test_compaction_skips_large_files_and_recovers_from_interruption(
    spark, tmp_path, lake
):
    write_receipts(tmp_path, 1, *[make_event(i**5) for i in range(5000)])
    for batch_number in (2, 3):
        write_receipts(tmp_path, batch_number, make_event("again"))
    streaming.stream_archive_receipts(
        spark, tmp_path, lake, {"maxFilesPerTrigger": "1"}
    )
    archive = CompactableTable(lake, receipts.RECEIPT_ARCHIVE)
    rows_before = collect_sorted_rows(archive.read())
    sizes_before = archive.file_sizes()

    with stopping_between_renames():
        streaming.compact_receipt_archive(spark, lake, file_bytes=40_000)
    assert collect_sorted_rows(archive.read()) == rows_before
    assert (
        len(archive.file_sizes()) == 2
        and max(sizes_before, key=sizes_before.get) in archive.file_sizes()
    )

    delete_last_commit(lake)
    resumed_df = streaming.stream_archive_receipts(
        spark, write_receipts(tmp_path, 4, make_event("new")), lake
    )
    assert collect_sorted_rows(
        resumed_df, "row_count", "distinct_events", "file_count"
    ) == [(5003, 5002, 3)]
