"""Track the load and deliveries each stored table was built from, and detect stale tables.

Bronze records a load version for its entity, which every downstream table copies to its metadata.
A table without a load version, e.g. because its job failed right after the write, is always stale.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from cartilha.errors import MissingDataError, StaleLayerError
from cartilha.sources.deliveries import list_delivery_tables
from cartilha.sources.stores import TableStore

GOLD_STUDENTS = "gold_aluno"
# Partial aggregates (counts and sums) for all Gold indicators, per year and territory.
GOLD_TOTALS = "gold_totais"

# The source system that deliveries are exported from, unless a load specifies another.
DEFAULT_ORIGIN = "BigQuery"


def bronze_table(entity: str) -> str:
    """Return the name of an entity's Bronze table."""
    return f"bronze_{entity}"


def silver_table(entity: str) -> str:
    """Return the name of an entity's Silver table."""
    return f"silver_{entity}"


@dataclass(frozen=True)
class LoadVersion:
    """Identifier for one load of an entity, with each delivery's fingerprint at load time."""

    deliveries: dict[str, str]
    origin: str = DEFAULT_ORIGIN
    load: str = field(default_factory=lambda: uuid.uuid4().hex)


def write_load_versions(
    store: TableStore,
    table: str,
    versions: Mapping[str, LoadVersion],
    **extra_metadata: object,
) -> None:
    """Record the load version of each entity a table was built from, plus any extra metadata."""
    serialized_versions = {
        entity: asdict(version) for entity, version in versions.items()
    }
    store.annotate(table, {"stamps": serialized_versions, **extra_metadata})


def read_load_versions(store: TableStore, table: str) -> dict[str, LoadVersion]:
    """Return a table's load versions by entity, or an empty dict if the table does not exist."""
    serialized_versions = store.notes(table).get("stamps", {})
    return {
        entity: LoadVersion(**version)
        for entity, version in serialized_versions.items()
    }


class Lineage:
    """Lineage of one entity in one store, covering all deliveries or only ``batch_ids``."""

    def __init__(
        self, store: TableStore, entity: str, batch_ids: Sequence[int] | None = None
    ):
        self._store = store
        self._entity = entity
        self._wanted = set(map(str, batch_ids or ()))
        self.delivered = {
            str(batch_id): store.fingerprint(table)
            for batch_id, table in list_delivery_tables(store, entity).items()
            if not batch_ids or batch_id in batch_ids
        }
        layer_tables = (bronze_table(entity), silver_table(entity), GOLD_TOTALS)
        versions = {
            table: read_load_versions(store, table).get(entity)
            for table in layer_tables
        }
        self._stamps = {
            table: version for table, version in versions.items() if version
        }
        # Load version of the most upstream stored layer that covers all deliveries, or None.
        self.stamp = next(filter(self._covers, self._stamps.values()), None)

    def is_current(self, table: str) -> bool:
        """Return whether a Bronze, Silver or Gold totals table matches all upstream data."""
        return self.stamp is not None and self._stamps.get(table) == self.stamp

    def admits(self, version: LoadVersion | None) -> bool:
        """Return whether a table with this load version, in any store, matches this store's data."""
        if self.stamp or not version:
            return bool(version) and version == self.stamp
        return bool(self.delivered) and self._covers(version)

    def deliveries(self) -> list[int]:
        """Return the sorted batch IDs available as source tables or in an up-to-date layer."""
        batch_ids = self.stamp.deliveries if self.stamp else self.delivered
        if not batch_ids:
            raise MissingDataError(f"{self._store} has no delivery of {self._entity}")
        return sorted(map(int, batch_ids))

    def require_sources(self) -> None:
        """Raise if falling back to the source tables would lose an already loaded delivery."""
        loaded_ids = {
            batch_id
            for version in self._stamps.values()
            for batch_id in version.deliveries
        }
        if not self._wanted and (
            missing_ids := sorted(loaded_ids - set(self.delivered))
        ):
            raise StaleLayerError(
                f"{self._store} has no current Bronze of {self._entity}, "
                f"and no source tables of the deliveries {missing_ids} that its layers hold"
            )

    def _covers(self, version: LoadVersion) -> bool:
        loaded_fingerprints = version.deliveries
        return (
            self._wanted <= loaded_fingerprints.keys()
            and self.delivered.items() <= loaded_fingerprints.items()
        )
