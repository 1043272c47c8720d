"""Domain definitions for the assessment: entities, column names and constants."""

from dataclasses import dataclass

# Entities, as they appear in table names.
STUDENTS = "aluno"
MUNICIPALITIES = "municipio"
STATES = "estado"
ITEMS = "item"
ENTITIES = (STUDENTS, MUNICIPALITIES, STATES, ITEMS)

# Student assessment record columns.
STUDENT_ID = "id_aluno"
SCHOOL_ID = "id_escola"
YEAR = "nu_ano_avaliacao"
STATE_CODE = "co_uf"
MUNICIPALITY_CODE = "co_municipio"
NETWORK = "tp_dependencia"
LOCATION = "tp_localizacao"
SHIFT = "ds_turno"
PRESENCE = "in_presenca_lp"
SCORE = "vl_proficiencia_lp"
LITERACY_FLAG = "in_alfabetizado"
WEIGHT = "vl_peso_aluno_lp"
BOOKLET = "co_caderno_lp"
RESPONSES = "tx_resposta_lp"

# The finest reporting grain in Gold: state, municipality and school network.
TERRITORY_KEYS = (STATE_CODE, MUNICIPALITY_CODE, NETWORK)

# Lookup table columns.
STATE_NAME = "sg_uf"
MUNICIPALITY_NAME = "no_municipio"
ITEM_CODE = "co_item"
ITEM_POSITION = "nu_posicao"
ITEM_ANSWER = "tx_gabarito"

# Columns specific to measurement events.
EVENT_ID = "id_evento"
EVENT_TIME = "dt_evento"
EVENT_TYPE = "tipo_evento"

# Lineage columns added on ingestion.
BATCH_ID = "lote"
ORIGIN = "origem"
INGESTED_AT = "dt_ingestao"

# Common output columns.
TOTAL_STUDENTS = "total_alunos"
TOTAL_EVENTS = "total_eventos"
MEAN_SCORE = "media_proficiencia_lp"
LITERATE_PERCENT = "percentual_alfabetizados"
NOT_LITERATE_PERCENT = "percentual_nao_alfabetizados"
RANK = "posicao"
ENTITY = "entidade"
LEVEL = "nivel"
LEVEL_CODE = "codigo"

# Minimum reading score (inclusive) for a student to count as literate.
LITERACY_CUTOFF = 743

# Placeholders for missing codes and names.
UNKNOWN_CODE = 0
UNKNOWN_NAME = "Não Informado"


@dataclass(frozen=True)
class GeoDimension:
    """A geographic dimension: its lookup entity, code column and name column."""

    entity: str
    code: str
    name: str


STATE_DIMENSION = GeoDimension(STATES, STATE_CODE, STATE_NAME)
MUNICIPALITY_DIMENSION = GeoDimension(
    MUNICIPALITIES, MUNICIPALITY_CODE, MUNICIPALITY_NAME
)
GEO_DIMENSIONS = (STATE_DIMENSION, MUNICIPALITY_DIMENSION)
