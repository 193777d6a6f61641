"""Fault injection for testing an export's recovery from a failure between write and commit."""

from __future__ import annotations

from collections.abc import Callable


class PlannedStop(RuntimeError):
    """An injected failure, raised after files are written but before they are committed."""


def fail_before_commit(fail_at: int, of: int | None = None) -> Callable[[int], None]:
    """Return a `before_commit` hook that raises `PlannedStop` before commit number `fail_at`.

    The commit's files are already written at that point. If `of` (the range count of a ranged
    export) is given, the hook raises before every commit of range `fail_at`.
    """

    def hook(commit_number: int) -> None:
        if (commit_number % of if of else commit_number) == fail_at:
            raise PlannedStop(f"planned stop before commit {commit_number}")

    return hook
