"""A commit log based on marker files, for atomic and idempotent table updates."""

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession

from cohortrank.storage.files import FileSystem
from cohortrank.storage.workspace import unique_name

COMMIT_COLUMN = "commit"

_LABEL = re.compile(r"[\w-]+", re.ASCII)


class Commit(NamedTuple):
    """A table commit. Its string form sorts by number and names its marker file and directory."""

    number: str
    kind: str
    label: str
    attempt: str

    def __str__(self) -> str:
        return ".".join(self)


class CommitLog:
    """A table's commit log, with one directory per commit. Supports only one writer at a time.

    A commit becomes visible once its empty marker file exists, so an interrupted write has no
    effect. Writers claim a commit number before creating the marker, so a single existence check
    detects possible new commits and a running stream never has to list its markers again.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.files = FileSystem(spark, folder)
        self._known: list[Commit] = []

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        if not self._known or self.files.exists(self._claim(len(self._known))):
            marker_names = self.files.names(f"{self.folder}/_commits")
            self._known = [Commit(*name.split(".")) for name in marker_names]
        return self._known

    def labels(self) -> list[str]:
        """Return the distinct committed labels, oldest first."""
        return list(dict.fromkeys(commit.label for commit in self.commits()))

    def path(self, commit: Commit) -> str:
        """Return a commit's data directory."""
        return f"{self.folder}/{COMMIT_COLUMN}={commit}"

    def commit(self, kind: str, label: str, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` with a new directory path, then record it as the latest commit."""
        if not _LABEL.fullmatch(label):
            raise ValueError(
                f"a label consists of letters, digits, '_' and '-': {label!r}"
            )
        number = len(self.commits())
        commit = Commit(f"{number:010d}", kind, label, unique_name())
        write_fn(self.path(commit))
        self.files.make_folder(self._claim(number))
        self.files.write_text(f"{self.folder}/_commits/{commit}", "")
        self._known.append(commit)

    def _claim(self, number: int) -> str:
        return f"{self.folder}/_claims/{number}"
