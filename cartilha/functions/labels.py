"""Human-readable labels for coded values."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartilha.domain import LITERACY_FLAG, NETWORK, PRESENCE, UNKNOWN_NAME

LITERACY_LABEL = "status_alfabetizacao"
PRESENCE_LABEL = "status_presenca_lp"
NETWORK_LABEL = "tp_dependencia_desc"

# Published labels for the literacy flag, the presence flag and the school networks.
LITERACY_LABEL_MAP = {1: "Alfabetizado"}
NOT_LITERATE_TEXT = "Não Alfabetizado"
PRESENCE_LABEL_MAP = {1: "Presente", 0: "Ausente"}
NETWORK_LABEL_MAP = {
    1: "1 - Federal",
    2: "2 - Estadual",
    3: "3 - Municipal",
    4: "4 - Privada",
}


def decode(column: str, label_map: Mapping[int, str], default: str) -> Column:
    """Map a column's codes to labels, using ``default`` for null and unmapped codes."""
    cases = [F.when(F.col(column) == code, label) for code, label in label_map.items()]
    return F.coalesce(*cases, F.lit(default))


def network_label() -> Column:
    """Return the label for the row's school network."""
    return decode(NETWORK, NETWORK_LABEL_MAP, UNKNOWN_NAME)


def build_label_columns() -> dict[str, Column]:
    """Return the three Gold label columns by name. A null literacy flag maps to not literate."""
    return {
        LITERACY_LABEL: decode(LITERACY_FLAG, LITERACY_LABEL_MAP, NOT_LITERATE_TEXT),
        PRESENCE_LABEL: decode(PRESENCE, PRESENCE_LABEL_MAP, UNKNOWN_NAME),
        NETWORK_LABEL: network_label(),
    }
