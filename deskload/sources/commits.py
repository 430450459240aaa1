"""Commit log for exactly-once writes across job restarts."""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import count, filterfalse
from typing import NamedTuple

from pyspark.sql import SparkSession

from deskload.config import InvalidParameters
from deskload.sources.storage import Folder

COMMIT_MARKER = "_COMMITTED"
SAFE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")


class Commit(NamedTuple):
    """A committed write."""

    number: int
    label: str
    path: str


class CommitLog:
    """A directory of numbered, labelled, write-once subdirectories, each valid only if it has a commit marker.

    An interrupted write leaves a directory without a marker. Readers ignore it and the next attempt uses the next
    sequence number, so nothing is ever overwritten. Only one job may write to a log at a time.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self._commits: list[Commit] = []

    def commits(self) -> list[Commit]:
        """Return the commits, oldest first. Cached commits are refreshed only if another writer has added an entry."""
        if not self._commits or self._is_taken(self._commits[-1].number + 1):
            dir_names = [
                marker.split("/")[0]
                for marker in self._folder.find(f"[0-9]*-*/{COMMIT_MARKER}")
            ]
            self._commits = [self._commit_in(dir_name) for dir_name in dir_names]
        return list(self._commits)

    def commit(self, label: str, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` with a new path unless ``label`` is already committed, and return the commit's path."""
        require_safe_name(label)
        commits = self.commits()
        for commit in commits:
            if commit.label == label:
                return commit.path
        number = next(
            filterfalse(self._is_taken, count(commits[-1].number + 1 if commits else 1))
        )
        dir_name = f"{number:010d}-{label}"
        write_fn(self._folder / dir_name)
        self._folder.touch(f"{dir_name}/{COMMIT_MARKER}")
        self._commits = [*commits, self._commit_in(dir_name)]
        return self._folder / dir_name

    def _is_taken(self, number: int) -> bool:
        return bool(self._folder.find(f"{number:010d}-*"))

    def _commit_in(self, dir_name: str) -> Commit:
        number, _, label = dir_name.partition("-")
        return Commit(int(number), label, self._folder / dir_name)


def require_safe_name(name: str) -> None:
    """Validate that ``name`` is safe to use as a single, non-hidden path component."""
    if not isinstance(name, str) or not SAFE_NAME_PATTERN.fullmatch(name):
        raise InvalidParameters(
            f"{name!r} must consist of letters and digits, with '_', '.' or '-' after the first"
        )
