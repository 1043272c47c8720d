"""Table storage backed by Parquet directories or a Spark catalog."""

import hashlib
import json
import os
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cartilha.errors import CartilhaError, SchemaError
from cartilha.operators.cleaning import empty_like, union_by_name
from cartilha.session import forced_settings
from cartilha.sources.filesystem import ClusterPath
from cartilha.sources.scratch import SHARED_FOLDER_SETTING, create_scratch_folder
from cartilha.sources.switching import FolderSwap

CATALOG_PREFIX = "catalog:"


class TableStore(ABC):
    """A set of tables addressed by name. Jobs read and write through this interface only."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted table names matching ``pattern``, where ``*`` is a wildcard."""

    @abstractmethod
    def is_built(self, name: str) -> bool:
        """Return whether at least one write to the table has completed."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read the current contents of the table."""

    @abstractmethod
    def read_stream(self, name: str, options: Mapping[str, str]) -> DataFrame:
        """Read an append-only table as a stream."""

    @abstractmethod
    def fingerprint(self, name: str) -> str:
        """Return a short string that changes with the table's files, without scanning data."""

    @abstractmethod
    def notes(self, name: str) -> dict:
        """Return the metadata saved since the table was last overwritten, or an empty dict."""

    @abstractmethod
    def annotate(self, name: str, metadata: Mapping) -> None:
        """Save a small JSON metadata document with the table."""

    @abstractmethod
    def overwrite(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Replace the table's data and schema, keeping the old table until the write completes."""

    @abstractmethod
    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        covering: Collection = (),
    ) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged.

        The table must have a single partition column. Partitions listed in ``covering`` (integers
        or dates) are replaced even if ``df`` has no rows for them. ``df`` may be derived from the
        table itself.
        """

    @abstractmethod
    def start_appending(
        self, name: str, writer: DataStreamWriter, schema: StructType
    ) -> StreamingQuery:
        """Start a streaming query that appends to the table with exactly-once semantics."""

    @abstractmethod
    def checkpoint_location(self, job_name: str) -> str:
        """Return the checkpoint location for the named streaming job."""

    @abstractmethod
    def _partitions(self, name: str) -> list[str]:
        """List the table's partitions as ``column=value`` strings."""

    @abstractmethod
    def _append(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> None:
        """Append rows whose schema has already been validated."""

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append to the table, creating it if needed. Raise ``SchemaError`` on schema mismatch."""
        if self.names(name):
            validate_schema(df, self.read(name).schema, name)
        self._append(name, df, partition_by)

    def last_partition(self, name: str, column: str) -> int | None:
        """Return the maximum value of an integer partition column without scanning data."""
        values = [
            partition.removeprefix(f"{column}=") for partition in self._partitions(name)
        ]
        return max(
            (int(value) for value in values if value.lstrip("-").isdecimal()),
            default=None,
        )


class FolderStore(TableStore):
    """Tables stored at ``<root>/<name>.parquet``, each a Parquet file or directory.

    The schema is saved in a sidecar file that Parquet readers ignore. It preserves the order of
    partition columns, makes empty tables readable, and marks the write as complete.
    Overwrites are staged under ``<root>/_spare``.
    """

    SUFFIX = ".parquet"
    SCHEMA_FILE = "_schema.json"
    NOTES_FILE = "_notes.json"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark)
        self.root = root.rstrip("/")

    def __str__(self) -> str:
        return self.root

    def path(self, name: str) -> str:
        """Return the table's storage path."""
        return f"{self.root}/{name}{self.SUFFIX}"

    def switch(self, name: str) -> FolderSwap:
        """Return a ``FolderSwap`` for replacing the table's files without partial writes."""
        return FolderSwap(self.spark, self.path(name), f"{self.root}/_spare/{name}")

    def names(self, pattern: str = "*") -> list[str]:
        entries = ClusterPath(self.spark, self.root).entries(pattern + self.SUFFIX)
        return [entry.removesuffix(self.SUFFIX) for entry in entries]

    def is_built(self, name: str) -> bool:
        return bool(self._read_file(name, self.SCHEMA_FILE))

    def read(self, name: str) -> DataFrame:
        schema_json = self._read_file(name, self.SCHEMA_FILE)
        if not schema_json:
            return self.spark.read.parquet(self.path(name))
        schema = StructType.fromJson(json.loads(schema_json)).toNullable()
        return self.spark.read.schema(schema).parquet(self.path(name)).to(schema)

    def read_stream(self, name: str, options: Mapping[str, str]) -> DataFrame:
        path = self.path(name)
        if ClusterPath(self.spark, path).is_file():
            # The file source requires a directory or a glob, so match a single file with a glob.
            path = f"{self.root}/{{{name}}}{self.SUFFIX}"
        return (
            self.spark.readStream.schema(self.read(name).schema)
            .options(**options)
            .parquet(path)
        )

    def fingerprint(self, name: str) -> str:
        return ClusterPath(self.spark, self.path(name)).fingerprint()

    def notes(self, name: str) -> dict:
        return json.loads(self._read_file(name, self.NOTES_FILE) or "{}")

    def annotate(self, name: str, metadata: Mapping) -> None:
        self._write_file(self.path(name), self.NOTES_FILE, json.dumps(metadata))

    def overwrite(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        table_exists = self.is_built(name) or self.names(name)
        folder = self.switch(name).spare() if table_exists else self.path(name)
        self._write(folder, df, partition_by)
        self._write_file(folder, self.SCHEMA_FILE, df.schema.json())
        if table_exists:
            self.switch(name).whole()

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        covering: Collection = (),
    ) -> None:
        if not self.is_built(name):
            self.overwrite(name, df, partition_by)
            return
        (column,), swap = partition_by, self.switch(name)
        self._write(staging_path := swap.spare(), df, partition_by)
        staged = ClusterPath(self.spark, staging_path).entries(f"{column}=*")
        swap.entries(
            sorted({*staged, *(f"{column}={value}" for value in covering)}), staged
        )

    def start_appending(
        self, name: str, writer: DataStreamWriter, schema: StructType
    ) -> StreamingQuery:
        self._declare(name, schema)
        return writer.format("parquet").start(self.path(name))

    def checkpoint_location(self, job_name: str) -> str:
        return f"{self.root}/_checkpoints/{job_name}"

    def _partitions(self, name: str) -> list[str]:
        self.switch(name).finish()
        return ClusterPath(self.spark, self.path(name)).entries("*=*")

    def _append(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> None:
        self._declare(name, df.schema)
        df.write.partitionBy(*partition_by).parquet(self.path(name), mode="append")

    def _write(self, folder: str, df: DataFrame, partition_by: Sequence[str]) -> None:
        writer = df.write.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(folder, mode="overwrite")

    def _read_file(self, name: str, filename: str) -> str:
        self.switch(name).finish()
        return ClusterPath(self.spark, f"{self.path(name)}/{filename}").read_text()

    def _write_file(self, folder: str, filename: str, text: str) -> None:
        ClusterPath(self.spark, f"{folder}/{filename}").write_text(text)

    def _declare(self, name: str, schema: StructType) -> None:
        if not self.is_built(name):
            self._write_file(self.path(name), self.SCHEMA_FILE, schema.json())


class CatalogStore(TableStore):
    """Tables stored in an existing catalog namespace, accessed through the SparkSession alone.

    ``table_format`` defaults to the session's ``spark.sql.sources.default``. For non-transactional
    formats, overwrites are staged in ``<name>__spare`` and the two table names are then swapped.
    Streaming checkpoints are stored under ``checkpoint_root`` (default: ``spark.checkpoint.dir``).
    """

    TRANSACTIONAL_FORMATS = ("delta", "iceberg")
    NOTES_PROPERTY = "cartilha.notes"
    SPARE, ASIDE = "__spare", "__aside"

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        table_format: str | None = None,
        checkpoint_root: str | None = None,
    ):
        super().__init__(spark)
        self.namespace = namespace
        self.table_format = table_format or spark.conf.get("spark.sql.sources.default")
        self.progress_folder = checkpoint_root

    def __str__(self) -> str:
        return CATALOG_PREFIX + self.namespace

    def names(self, pattern: str = "*") -> list[str]:
        tables = self.spark.catalog.listTables(self.namespace, pattern)
        names = (table.name for table in tables if not table.isTemporary)
        return sorted(
            name for name in names if not name.endswith((self.SPARE, self.ASIDE))
        )

    def is_built(self, name: str) -> bool:
        self._finish_exchange(name)
        return self._exists(name)

    def read(self, name: str) -> DataFrame:
        self._finish_exchange(name)
        # Streaming queries write from their own sessions, leaving this session's file list stale.
        self.spark.catalog.refreshTable(self._table(name))
        return self.spark.table(self._table(name))

    def read_stream(self, name: str, options: Mapping[str, str]) -> DataFrame:
        return self.spark.readStream.options(**options).table(self._table(name))

    def fingerprint(self, name: str) -> str:
        return hashlib.sha256(
            "\n".join(sorted(self.read(name).inputFiles())).encode()
        ).hexdigest()

    def notes(self, name: str) -> dict:
        if not self.is_built(name):
            return {}
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self._table(name)}").collect()
        )
        return json.loads(properties.get(self.NOTES_PROPERTY, "{}"))

    def annotate(self, name: str, metadata: Mapping) -> None:
        escaped_json = json.dumps(metadata).replace("'", r"\u0027")
        assignment = f"'{self.NOTES_PROPERTY}' = r'{escaped_json}'"
        self.spark.sql(
            f"ALTER TABLE {self._table(name)} SET TBLPROPERTIES ({assignment})"
        )

    def overwrite(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        writer = (
            self._writer(df)
            .partitionBy(*partition_by)
            .option("overwriteSchema", "true")
        )
        if not self.is_built(name) or self.table_format in self.TRANSACTIONAL_FORMATS:
            writer.saveAsTable(self._table(name), mode="overwrite")
            return
        # Create the staging table empty: a failed create can leave files that block a retry.
        empty_writer = self._writer(empty_like(df)).partitionBy(*partition_by)
        empty_writer.saveAsTable(self._table(name + self.SPARE), mode="overwrite")
        self._append(name + self.SPARE, df, partition_by)
        self._rename(name, name + self.ASIDE)
        self._finish_exchange(name)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        covering: Collection = (),
    ) -> None:
        if not self.is_built(name):
            self.overwrite(name, df, partition_by)
            return
        (column,), observation = partition_by, Observation()
        observed_df = df.observe(
            observation, F.to_json(F.collect_set(column)).alias("values")
        )
        aligned_df = observed_df.select(*self.read(name).columns)
        # Set this on the session: insertInto ignores the writer option and would wipe the table.
        overwrite_conf = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
        with forced_settings(df.sparkSession, overwrite_conf):
            aligned_df.write.insertInto(self._table(name), overwrite=True)
        for value in set(map(str, covering)) - set(
            map(str, json.loads(observation.get["values"]))
        ):
            partition_spec = f"PARTITION ({column} = '{value}')"
            self.spark.sql(
                f"ALTER TABLE {self._table(name)} DROP IF EXISTS {partition_spec}"
            )

    def start_appending(
        self, name: str, writer: DataStreamWriter, schema: StructType
    ) -> StreamingQuery:
        return writer.format(self.table_format).toTable(self._table(name))

    def checkpoint_location(self, job_name: str) -> str:
        # No temporary directory fallback: the checkpoint must last as long as the table.
        folder = self.progress_folder or self.spark.conf.get(
            SHARED_FOLDER_SETTING, None
        )
        if not folder:
            raise CartilhaError(f"set {SHARED_FOLDER_SETTING} to stream into {self}")
        return f"{folder.rstrip('/')}/cartilha-streams/{self.namespace}/{job_name}"

    def _partitions(self, name: str) -> list[str]:
        self._finish_exchange(name)
        return [
            row[0]
            for row in self.spark.sql(f"SHOW PARTITIONS {self._table(name)}").collect()
        ]

    def _append(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> None:
        self._writer(df).partitionBy(*partition_by).saveAsTable(
            self._table(name), mode="append"
        )

    def _finish_exchange(self, name: str) -> None:
        """Complete a pending table swap. This is safe because swaps start only after staging."""
        if self._exists(name + self.ASIDE):
            if not self._exists(name):
                self._rename(name + self.SPARE, name)
            self._rename(name + self.ASIDE, name + self.SPARE)

    def _exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._table(name))

    def _rename(self, name: str, new_name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self._table(name)} RENAME TO {self._table(new_name)}"
        )

    def _table(self, name: str) -> str:
        return f"{self.namespace}.{name}"

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.table_format)


Location = str | os.PathLike | TableStore


def open_store(spark: SparkSession, location: Location | None = None) -> TableStore:
    """Open the store at a directory or ``catalog:<namespace>``, defaulting to scratch storage."""
    if isinstance(location, TableStore):
        return location
    uri = create_scratch_folder(spark) if location is None else os.fspath(location)
    if uri.startswith(CATALOG_PREFIX):
        return CatalogStore(spark, uri.removeprefix(CATALOG_PREFIX))
    return FolderStore(spark, uri)


def count_table_rows(store: TableStore, tables: Sequence[str]) -> DataFrame:
    """Return the row count of each table without reading any columns."""
    return union_by_name(
        store.read(table).agg(
            F.lit(table).alias("table_name"), F.count("*").alias("row_count")
        )
        for table in tables
    )


def validate_schema(df: DataFrame, schema: StructType, table: str) -> None:
    """Raise ``SchemaError`` if column names or types differ from ``schema``, ignoring order."""
    expected = {(field.name, field.dataType.simpleString()) for field in schema}
    actual = set(df.dtypes)
    if actual != expected:
        raise SchemaError(
            f"rows do not fit {table}: "
            f"missing {sorted(expected - actual)}, unexpected {sorted(actual - expected)}"
        )
