"""Schema and writer for the append-only measurement event feed."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from cartilha.domain import (
    EVENT_ID,
    EVENT_TYPE,
    EVENT_TIME,
    LITERACY_FLAG,
    MUNICIPALITY_CODE,
    MUNICIPALITY_NAME,
    NETWORK,
    PRESENCE,
    SCORE,
    STATE_CODE,
    STATE_NAME,
    WEIGHT,
    YEAR,
)
from cartilha.sources.stores import TableStore, validate_schema

FEED = "eventos_streaming_origem"

# A second feed, logged by its receiver: each event has a receipt ID and a delivery batch number.
RECEIPTS = "eventos_recebidos"
RECEIPT_ID = "id_recebimento"
INSTALMENT = "nu_remessa"

# Event schema, in the feed's column order.
EVENT_SCHEMA = (
    StructType()
    .add(EVENT_ID, StringType())
    .add(EVENT_TIME, TimestampType())
    .add(EVENT_TYPE, StringType())
    .add(YEAR, IntegerType())
    .add(STATE_CODE, LongType())
    .add(STATE_NAME, StringType())
    .add(MUNICIPALITY_CODE, LongType())
    .add(MUNICIPALITY_NAME, StringType())
    .add(NETWORK, IntegerType())
    .add(PRESENCE, IntegerType())
    .add(SCORE, DoubleType())
    .add(LITERACY_FLAG, IntegerType())
    .add(WEIGHT, DoubleType())
)


def append_events(store: TableStore, events: DataFrame) -> None:
    """Validate events against the feed schema and append them to the feed table."""
    validate_schema(events, EVENT_SCHEMA, FEED)
    store.append(FEED, events.select(*EVENT_SCHEMA.names))
