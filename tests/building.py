"""Builders for small test source tables. All students, places and events are synthetic."""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LONG = pa.int64()
INT = pa.int32()
DOUBLE = pa.float64()
TEXT = pa.string()

STUDENT_FIELDS = {
    "id_aluno": LONG,
    "id_escola": LONG,
    "nu_ano_avaliacao": INT,
    "co_uf": LONG,
    "co_municipio": LONG,
    "tp_dependencia": INT,
    "tp_localizacao": INT,
    "ds_turno": TEXT,
    "in_presenca_lp": INT,
    "vl_proficiencia_lp": DOUBLE,
    "in_alfabetizado": INT,
    "vl_peso_aluno_lp": DOUBLE,
    "tx_observacao": TEXT,
}
MUNICIPALITY_FIELDS = {
    "co_municipio": LONG,
    "no_municipio": TEXT,
    "co_uf": LONG,
    "nu_ano_avaliacao": INT,
}
STATE_FIELDS = {"co_uf": LONG, "sg_uf": TEXT, "no_uf": TEXT, "nu_ano_avaliacao": INT}
ITEM_FIELDS = {
    "co_item": LONG,
    "nu_ano_avaliacao": INT,
    "co_caderno_lp": LONG,
    "nu_posicao": INT,
    "tx_gabarito": TEXT,
    "tx_enunciado": TEXT,
}
EVENT_FIELDS = {
    "id_evento": TEXT,
    "dt_evento": pa.timestamp("us", "UTC"),
    "tipo_evento": TEXT,
    "nu_ano_avaliacao": INT,
    "co_uf": LONG,
    "sg_uf": TEXT,
    "co_municipio": LONG,
    "no_municipio": TEXT,
    "tp_dependencia": INT,
    "in_presenca_lp": INT,
    "vl_proficiencia_lp": DOUBLE,
    "in_alfabetizado": INT,
    "vl_peso_aluno_lp": DOUBLE,
}
RECEIPT_FIELDS = {"id_recebimento": LONG, "nu_remessa": INT} | EVENT_FIELDS
TABLE_FIELDS = {
    "df_aluno_24": STUDENT_FIELDS,
    "df_aluno_25": STUDENT_FIELDS | {"co_caderno_lp": LONG, "tx_resposta_lp": TEXT},
    "df_municipio_24": MUNICIPALITY_FIELDS,
    "df_municipio_25": MUNICIPALITY_FIELDS | {"in_capital": INT},
    "df_estado_24": STATE_FIELDS,
    "df_estado_25": STATE_FIELDS,
    "df_item_24": ITEM_FIELDS | {"nu_posicao": pa.int16(), "tp_formato": INT},
    "df_item_25": ITEM_FIELDS | {"ds_habilidade": TEXT},
    "eventos_streaming_origem": EVENT_FIELDS,
    "eventos_recebidos": RECEIPT_FIELDS,
}

MIDNIGHT = datetime(2025, 10, 27, tzinfo=timezone.utc)


def make_student(
    number: int, score: float | None = 750.0, year: int = 2025, **columns
) -> dict:
    """Build a student row. Defaults to a present student in school 1, municipality 11, state 1."""
    return {
        "id_aluno": number,
        "id_escola": 1,
        "nu_ano_avaliacao": year,
        "co_uf": 1,
        "co_municipio": 11,
        "tp_dependencia": 3,
        "tp_localizacao": 1,
        "in_presenca_lp": 1,
        "vl_proficiencia_lp": score,
        "in_alfabetizado": None if score is None else int(score >= 743),
    } | columns


def make_event(
    event_id: object, hours: float = 0, score: float | None = 750.0, **columns
) -> dict:
    """Build a measurement event for a default student, timestamped ``hours`` after ``MIDNIGHT``."""
    event_metadata = {
        "id_evento": str(event_id),
        "dt_evento": MIDNIGHT + timedelta(hours=hours),
        "tipo_evento": "nova_medicao_desempenho",
    }
    return make_student(0, score) | event_metadata | columns


def write_sources(folder: Path, **rows: list[dict]) -> Path:
    """Write all source tables. Tables not given in ``rows`` are written empty."""
    folder.mkdir(exist_ok=True)
    for table, fields in TABLE_FIELDS.items():
        arrow_table = pa.Table.from_pylist(rows.pop(table, []), pa.schema(fields))
        pq.write_table(arrow_table, folder / f"{table}.parquet")
    assert not rows, f"unknown tables: {list(rows)}"
    return folder


def write_event_file(
    folder: Path, events: list[dict], table: str = "eventos_streaming_origem"
) -> Path:
    """Write the events as a new Parquet part file in the feed directory."""
    feed_dir = folder / f"{table}.parquet"
    feed_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(events, pa.schema(TABLE_FIELDS[table]))
    pq.write_table(
        arrow_table, feed_dir / f"part-{len(list(feed_dir.iterdir())):03}.parquet"
    )
    return folder


def write_edge_case_sources(folder: Path, seed: int = 7) -> Path:
    """Write source tables sampled from small pools of edge-case values to force collisions."""
    rng = random.Random(seed)
    # Deliberately corrupted text: padding, tabs, no-break spaces and a decomposed accent.
    names = [None, "", "   ", "Ipê", " Ipê ", "IPÊ", "Ipê", " Açu", "Açu\t", "Zé  "]
    value_pools = {
        "id_aluno": [*range(400), *[7] * 100],
        "id_escola": [None, 0, *range(1, 30), *[1] * 10],
        "co_uf": [None, 0, 1, 1, 1, 2, 2, 3, 99],
        "co_municipio": [None, 0, *range(11, 27), *[11] * 8, 9_999_999_999],
        "tp_dependencia": [None, 0, 1, 2, 3, 3, 4, 5],
        "tp_localizacao": [None, 1, 1, 2],
        "ds_turno": [None, "", "Matutino", " Integral ", "INTEGRAL", "Integral\t"],
        "in_presenca_lp": [None, 0, 9, *[1] * 12],
        "in_alfabetizado": [None, 0, 0, 0, 1, 1, 1, 9],
        "vl_peso_aluno_lp": [None, -1.0, 0.0, 0.5, 1.0, 2.25],
        "tx_observacao": [None, None, None, " ", " nota " * 900],
        "co_caderno_lp": [None, 1, 1, 2, 3],
        "tx_resposta_lp": [
            None,
            "",
            "  ",
            "ABCDAB",
            " abcd",
            "A.*D",
            "ÁBÇD  ",
            "B C\tAD",
            "𝐀BCD",
        ],
        "nu_posicao": [None, -1, 0, *range(1, 8)],
        "co_item": [1, 2, 3, 4],
        "tx_gabarito": [None, "", "A", " b ", "C", "d", "D\t", "AB", "E"],
        "tipo_evento": ["nova_medicao_desempenho", " reaplicacao "],
        **dict.fromkeys(
            ["no_municipio", "sg_uf", "no_uf", "tx_enunciado", "ds_habilidade"], names
        ),
        **dict.fromkeys(["in_capital", "tp_formato"], [None, 0, 1]),
    }

    def make_row(years: list[int], **overrides) -> dict:
        # Multiples of 1/8 sum exactly, so means hit rounding ties regardless of summation order.
        scores = [
            None,
            0.0,
            -12.5,
            718.0,
            *[743.0] * 3,
            *[rng.randrange(4800, 7000) / 8] * 9,
        ]
        sampled = {name: rng.choice(values) for name, values in value_pools.items()}
        assessment = {
            "nu_ano_avaliacao": rng.choice(years),
            "vl_proficiencia_lp": rng.choice(scores),
        }
        return sampled | assessment | overrides

    def add_duplicates(rows: list[dict]) -> list[dict]:
        all_rows = (
            rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 4)
        )
        return rng.sample(all_rows, len(all_rows))

    def make_rows(count: int, *years: int) -> list[dict]:
        return [make_row(list(years)) for _ in range(count)]

    students_24 = make_rows(500, 2020, 2023, 2023)
    morning_rows = [row for row in students_24 if row["ds_turno"] == "Matutino"]
    padded_rows = [row | {"ds_turno": "Matutino "} for row in morning_rows]
    corrected_rows = [row | {"vl_proficiencia_lp": 800.0} for row in students_24[60:90]]
    timestamps = [MIDNIGHT + timedelta(minutes=30 * step) for step in range(48 * 9)]
    events = [
        make_row([2023, 2025], id_evento=f"{n:3}", dt_evento=rng.choice(timestamps))
        for n in range(900)
    ]
    tables = {
        "df_aluno_24": students_24 + padded_rows,
        "df_aluno_25": make_rows(500, 2023, 2025, 2025, 2025)
        + students_24[:60]
        + corrected_rows,
        "df_municipio_24": make_rows(16, 2024),
        "df_municipio_25": make_rows(16, 2025),
        "df_estado_24": make_rows(4, 2024),
        "df_estado_25": make_rows(4, 2025),
        "df_item_24": make_rows(20, 2023),
        "df_item_25": make_rows(70, 2023, 2025, 2025),
        "eventos_streaming_origem": events,
    }
    # A lookup table's key is never null.
    key_columns = {table: next(iter(fields)) for table, fields in TABLE_FIELDS.items()}
    tables_with_duplicates = {
        table: add_duplicates(
            [row for row in rows if row[key_columns[table]] is not None]
        )
        for table, rows in tables.items()
    }
    # Some events are redelivered with a different score.
    received_events = events[:300] + [
        event | {"vl_proficiencia_lp": 800.0} for event in events[:90]
    ]
    receipts = [
        event | {"id_recebimento": receipt_id, "nu_remessa": rng.choice([1, 2, 5])}
        for receipt_id, event in enumerate(
            rng.sample(received_events, len(received_events))
        )
    ]
    return write_sources(folder, **tables_with_duplicates, eventos_recebidos=receipts)
