"""Fault injection helpers that crash a job just before or just after it commits an output."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count
from pathlib import Path

import pytest

from loanscope.sources.versions import VersionedFolder

_INJECTED_FAILURE_MESSAGE = "stopped on purpose"
_original_commit = VersionedFolder.commit


@contextmanager
def _expect_commit_failure(commit: Callable) -> Iterator[None]:
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(VersionedFolder, "commit", commit)
        yield


def crash_before_commit(
    output_name: str, after: int = 0
) -> AbstractContextManager[None]:
    """Inject and expect a failure between write and commit, after ``after`` successful commits."""
    commit_counter = count()

    def failing_commit(folder, draft, note=""):
        if folder.path.endswith(f"/{output_name}") and next(commit_counter) == after:
            raise RuntimeError(_INJECTED_FAILURE_MESSAGE)
        return _original_commit(folder, draft, note)

    return _expect_commit_failure(failing_commit)


def crash_after_commit(output_name: str) -> AbstractContextManager[None]:
    """Inject and expect a failure after the commit, so that a stream replays a completed batch."""

    def failing_commit(folder, draft, note=""):
        version = _original_commit(folder, draft, note)
        if folder.path.endswith(f"/{output_name}"):
            raise RuntimeError(_INJECTED_FAILURE_MESSAGE)
        return version

    return _expect_commit_failure(failing_commit)


def _delete_last_batch_commit(out_dir: Path, pattern: str) -> None:
    last_commit = max(
        out_dir.glob(f"streams/*/{pattern}/[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def simulate_crash_after_sink_commit(out_dir: Path, sink_name: str) -> None:
    """Leave the last micro-batch committed to the sink but not to the checkpoint."""
    _delete_last_batch_commit(out_dir, f"checkpoints/{sink_name}/commits")


def simulate_crash_before_sink_commit(out_dir: Path, sink_name: str) -> None:
    """Leave the last micro-batch's files written but missing from the sink's metadata log."""
    simulate_crash_after_sink_commit(out_dir, sink_name)
    _delete_last_batch_commit(out_dir, f"{sink_name}/_spark_metadata")
