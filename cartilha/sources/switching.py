"""Replace a directory's contents by staging new files and swapping them in."""

import json

from pyspark.sql import SparkSession

from cartilha.sources.filesystem import ClusterPath

Move = tuple[str, str]


class FolderSwap:
    """Replaces a directory, or some of its entries, with the data staged in :meth:`spare`.

    A swap is a sequence of renames recorded in a write-ahead log, so an interrupted swap is
    completed on the next access. Replaced data stays in staging until the next write there.
    """

    def __init__(self, spark: SparkSession, folder: str, staging_root: str):
        self._spark, self._folder = spark, folder
        self._places = (f"{staging_root}/a", f"{staging_root}/b")
        self._pending = ClusterPath(spark, f"{staging_root}/pending")

    def spare(self) -> str:
        """Return the staging directory to overwrite with new data."""
        self.finish()
        path_a, path_b = self._places
        return path_b if self._at(path_b).exists() else path_a

    def whole(self) -> None:
        """Replace the entire directory with the staged data."""
        staging_path = self.spare()
        (backup_path,) = set(self._places) - {staging_path}
        self._begin([(self._folder, backup_path), (staging_path, self._folder)])

    def entries(self, old: list[str], new: list[str]) -> None:
        """Replace any existing entries named in ``old`` with the staged entries in ``new``."""
        staging_path = self.spare()
        backups = [
            (f"{self._folder}/{name}", f"{staging_path}/_replaced/{name}")
            for name in old
        ]
        promotions = [
            (f"{staging_path}/{name}", f"{self._folder}/{name}") for name in new
        ]
        self._begin(
            [move for move in backups if self._at(move[0]).exists()] + promotions
        )

    def finish(self) -> None:
        """Apply pending renames from the write-ahead log. A truncated log is ignored."""
        log_text = self._pending.read_text()
        if log_text.endswith("\n"):
            for source, target in (
                map(self._at, move) for move in json.loads(log_text)
            ):
                if not target.exists():
                    source.move_to(target)
            self._pending.write_text("")

    def _begin(self, moves: list[Move]) -> None:
        self._pending.write_text(json.dumps(moves) + "\n")
        self.finish()

    def _at(self, path: str) -> ClusterPath:
        return ClusterPath(self._spark, path)
