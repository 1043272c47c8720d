"""An unpartitioned, file-based table that supports micro-batch appends and small-file compaction.

Spark's built-in file sink tracks every file in a metadata log, which prevents compaction. Instead,
each batch's files and ID are committed together, and the table is just the files in its directory.
"""

import math

from pyspark.sql import DataFrame

from cartilha.errors import CartilhaError
from cartilha.operators.cleaning import empty_like
from cartilha.sources.filesystem import ClusterPath
from cartilha.sources.stores import FolderStore, TableStore

TARGET_FILE_BYTES = 128 << 20

_DATA_FILES = "part-*"
_LAST_BATCH = "_last_batch"


class CompactableTable:
    """A compactable table that stores each appended row exactly once, even after a failure."""

    def __init__(self, store: TableStore, name: str):
        if not isinstance(store, FolderStore):
            raise CartilhaError(
                f"only files in a folder can be merged, not those of {store}"
            )
        self._store = store
        self._name = name
        self._switch = store.switch(name)

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self._store.read(self._name)

    def file_sizes(self) -> dict[str, int]:
        """Return the size of each data file in bytes."""
        self._switch.finish()
        return self._at(self._store.path(self._name)).file_sizes(_DATA_FILES)

    def append_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, skipping it if this or a later batch ID is committed."""
        if not self._store.is_built(self._name):
            self._store.overwrite(self._name, empty_like(batch_df))
        last_batch_id = self._at(self._store.path(self._name), _LAST_BATCH).read_text()
        if not last_batch_id or batch_id > int(last_batch_id):
            staging_dir = self._switch.spare()
            staged_files = self._write(batch_df, staging_dir)
            self._at(staging_dir, _LAST_BATCH).write_text(str(batch_id))
            self._switch.entries([_LAST_BATCH], [*staged_files, _LAST_BATCH])

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact files smaller than half of ``target_bytes``. Larger files are not read."""
        small_files = {
            name: size
            for name, size in self.file_sizes().items()
            if size < target_bytes / 2
        }
        if len(small_files) > 1:
            paths = [f"{self._store.path(self._name)}/{name}" for name in small_files]
            df = self._store.spark.read.schema(self.read().schema).parquet(*paths)
            compacted_df = df.coalesce(
                math.ceil(sum(small_files.values()) / target_bytes)
            )
            self._switch.entries(
                list(small_files), self._write(compacted_df, self._switch.spare())
            )

    def _write(self, df: DataFrame, output_dir: str) -> list[str]:
        df.write.parquet(output_dir, mode="overwrite")
        return self._at(output_dir).entries(_DATA_FILES)

    def _at(self, *parts: str) -> ClusterPath:
        return ClusterPath(self._store.spark, "/".join(parts))
