"""Atomic commits that replace multiple tables, partitions and files under one directory.

New data is written to a staging directory, where it can be read and validated. Writing the commit
marker is the commit point, after which the data is moved into place. A failure before the marker
leaves existing data unchanged. After the marker, the next reader or writer completes any pending
moves first. Replaced data is archived under ``superseded``.
"""

import json
import math
import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial

from aeromargin.session import run_concurrently
from aeromargin.sources.folders import Folder

_DECIDED, _RECOVERED = "_DECIDED", "_RECOVERED"
_PATHS_PER_MOVER, _MOST_MOVERS = 24, 32

# Prevents a thread from mistaking another thread's in-progress commit for an interrupted one.
_commit_lock = threading.RLock()


class Commit:
    """A pending commit. Paths under ``staged`` mirror their target paths under ``home``."""

    def __init__(self, home: Folder, work_dir: Folder):
        self.home, self.staged = home, work_dir / "new"
        self.paths: list[str] = []

    def replace(self, *paths: str) -> None:
        """Register ``paths`` for replacement on commit. Paths with no staged data are removed."""
        self.paths.extend(paths)

    def note(self, path: str, text: str) -> None:
        """Stage a small metadata file to replace ``path`` on commit."""
        self.staged.mark(path, text)
        self.replace(path)


@contextmanager
def committing(home: Folder, within: Commit | None = None) -> Iterator[Commit]:
    """Yield a commit that is applied on success, or reuse the outer commit ``within`` if given."""
    if within:
        yield within
        return
    recover_pending_commits(home)
    with ExitStack() as stack, (home / "staging").temporary_child(
        kept_once=_DECIDED
    ) as work_dir:
        commit = Commit(home, work_dir)
        yield commit
        stack.enter_context(_commit_lock)
        plan = {
            path: (home.has(path), commit.staged.has(path)) for path in commit.paths
        }
        work_dir.mark(_DECIDED, f"{json.dumps(plan)}\n")
        _apply_commit_plan(home, work_dir, plan)


def recover_pending_commits(home: Folder) -> None:
    """Roll forward any commit that was interrupted after its commit marker was written."""
    with _commit_lock:
        for marker in home.matches(f"staging/*/{_DECIDED}"):
            work_dir = home / marker.removesuffix(f"/{_DECIDED}")
            # A marker with no trailing newline is a partial write and does not count as committed.
            if not work_dir.has(_RECOVERED) and (
                plan := work_dir.note(_DECIDED)
            ).endswith("\n"):
                _apply_commit_plan(home, work_dir, json.loads(plan))
                work_dir.mark(_RECOVERED)


def read_committed_metadata(home: Folder, path: str) -> str:
    """Return the latest committed contents of the metadata file at ``path``."""
    with _commit_lock:
        recover_pending_commits(home)
        return home.note(path)


def _apply_commit_plan(
    home: Folder, work_dir: Folder, plan: Mapping[str, tuple[bool, bool]]
) -> None:
    """Archive replaced data and move staged data into place.

    Moves whose destination exists are skipped, so this is idempotent and safe to retry after a
    failure at any point.
    """

    def move_paths(paths: Sequence[str]) -> None:
        for path in paths:
            target = home / path
            archive = home / "superseded" / work_dir.name / path
            has_old, has_new = plan[path]
            if has_old and not archive.exists():
                target.move_to(archive)
            if has_new and not target.exists():
                (work_dir / "new" / path).move_to(target)

    # Move the last path after all the others, since it may be metadata that describes them.
    others, last = list(plan)[:-1], list(plan)[-1:]
    workers = min(math.ceil(len(others) / _PATHS_PER_MOVER), _MOST_MOVERS)
    run_concurrently(
        home.spark, *(partial(move_paths, others[i::workers]) for i in range(workers))
    )
    move_paths(last)
