"""Helpers that simulate job failures at critical points."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest

from cartilha.sources.filesystem import ClusterPath


def delete_last_commit(lake) -> None:
    """Delete each stream's last commit to simulate a crash between writing and committing a batch."""
    for commits_dir in Path(lake.root).glob("_checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()


@contextmanager
def stopping_between_renames() -> Iterator[None]:
    """Interrupt the block after a table's old files are moved out but before new ones are moved in."""
    allowed_moves = [ClusterPath.move_to]

    def move_once(source: ClusterPath, target: ClusterPath) -> None:
        if not allowed_moves:
            raise InterruptedError
        allowed_moves.pop()(source, target)

    with mock.patch.object(ClusterPath, "move_to", move_once), pytest.raises(
        InterruptedError
    ):
        yield
