"""Crash-safe commits of staged files using a write-ahead journal.

A commit is a short sequence of renames. A journal entry is written before the first rename and
removed after the last, so opening an affected table after a crash completes the pending commit.
"""

import json
import threading
from dataclasses import asdict, dataclass, field

from terrace.sources.filesystem import Folder, FreshFolder

STAGING_DIR = "_staging"
RETIRED_DIR = "_retired"
JOURNAL_DIR = "_publishing"
JOURNAL_FILE = "switch.json"

_COMMIT_LOCK = threading.Lock()


@dataclass
class CommitPlan:
    """The renames and metadata writes that update `tables`. Paths are relative to the lake root."""

    tables: list[str] = field(default_factory=list)
    moves: list[tuple[str, str]] = field(default_factory=list)
    texts: dict[str, str] = field(default_factory=dict)


def execute_commit(root: Folder, plan: CommitPlan) -> None:
    with _COMMIT_LOCK:
        journal_entry = FreshFolder(root.spark, f"{root.uri}/{JOURNAL_DIR}")
        journal_entry.add(JOURNAL_FILE, json.dumps(asdict(plan)).encode())
        _apply_commit(root, plan)
        journal_entry.discard()


def recover_interrupted_commits(root: Folder, table_name: str) -> None:
    """Complete any interrupted commits that involve the given table."""
    with _COMMIT_LOCK:
        for name in root.names(JOURNAL_DIR):
            plan = CommitPlan(
                **json.loads(
                    root.read_text(f"{JOURNAL_DIR}/{name}/{JOURNAL_FILE}") or "{}"
                )
            )
            if table_name in plan.tables:
                _apply_commit(root, plan)
                root.move(f"{JOURNAL_DIR}/{name}", f"{RETIRED_DIR}/{name}")


def _apply_commit(root: Folder, plan: CommitPlan) -> None:
    """Apply the plan idempotently. Moves are ordered so a target exists only after its move."""
    for source, target in plan.moves:
        if not root.exists(target):
            root.move(source, target)
    for path, content in plan.texts.items():
        root.write(path, content.encode())
