"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cartilha.errors import CartilhaError
from cartilha.session import default_settings, is_single_machine
from cartilha.sources.filesystem import ClusterPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_STEP_SETTINGS = {
    # A step's shuffle files are no longer needed once its output is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only single-machine sessions default to a temporary one."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_single_machine(spark):
        raise CartilhaError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cartilha-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty subdirectory of the checkpoint directory, deleted on application exit."""
    folder = f"{get_checkpoint_folder(spark)}/cartilha-{uuid.uuid4().hex}"
    ClusterPath(spark, folder).create_temporary_folder()
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back to truncate its lineage.

    Downstream steps can prune columns, and the planner gets accurate size statistics.
    """
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class IntermediateTables:
    """Materialized results of a multi-step job, each deleted once it is no longer needed.

    If an executor is lost, only its tasks in the current step have to be recomputed.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = create_scratch_folder(spark)
        self._paths: dict[DataFrame, str] = {}

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and return it with its lineage truncated."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        with default_settings(self._spark, _STEP_SETTINGS):
            df.write.parquet(path)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._paths[table] = path
        return table

    def store_bucketed(self, df: DataFrame, buckets: int, key: str) -> DataFrame:
        """Materialize ``df`` bucketed by ``key``, so joins on that key need not shuffle it.

        The write does not shuffle either. Bucket metadata requires the catalog, so the table is
        registered there just long enough to load it.
        """
        name = f"cartilha_{uuid.uuid4().hex}"
        path = f"{self._folder}/{name}"
        df.write.bucketBy(buckets, key).saveAsTable(name, "parquet", path=path)
        table = self._spark.table(name)
        self._spark.sql(f"DROP TABLE {name}")
        self._paths[table] = path
        return table

    def store_observing(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Materialize ``df`` and return it with the metrics observed during the write."""
        observation = Observation()
        metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
        return self.store(df.observe(observation, *metric_exprs)), observation.get

    def free(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`store`. They cannot be read afterwards."""
        for table in tables:
            ClusterPath(self._spark, self._paths.pop(table)).delete()
