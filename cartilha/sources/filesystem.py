"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from pyspark.sql import SparkSession


class ClusterPath:
    """A path on HDFS, an object store or local disk, resolved with Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is an existing file."""
        return self._files.isFile(self._path)

    def entries(self, pattern: str) -> list[str]:
        """Return sorted entry names matching a glob, or ``[]`` if the directory is missing."""
        statuses = self._files.globStatus(self._path.suffix(f"/{pattern}")) or []
        return sorted(status.getPath().getName() for status in statuses)

    def file_sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file in this directory that matches a glob."""
        statuses = self._files.globStatus(self._path.suffix(f"/{pattern}")) or []
        return {
            stat.getPath().getName(): stat.getLen()
            for stat in statuses
            if stat.isFile()
        }

    def fingerprint(self) -> str:
        """Return a string combining the total size and the last modification time."""
        size = self._files.getContentSummary(self._path).getLength()
        return f"{size}@{self._files.getFileStatus(self._path).getModificationTime()}"

    def move_to(self, target: "ClusterPath") -> None:
        """Move this file or directory to ``target``, which must not exist yet."""
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path) and not target.exists():
            raise OSError(f"{self._path.toString()} could not be renamed")

    def read_text(self) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        if not self.is_file():
            return ""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small text file."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def create_temporary_folder(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self._files.exists(self._path):
            raise FileExistsError(self._path.toString())
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def delete(self) -> None:
        """Delete this path recursively. Use only on paths created by the current run."""
        self._files.delete(self._path, True)
