"""Replace a directory's contents without exposing a mix of old and new files to readers.

New content is staged in the hidden sibling directory ``_<name>.work``, then swapped in with two
renames, regardless of file count. If only some files are replaced, the directory is moved aside for
the duration. Readers that access the path directly therefore see the old content, the new content,
or no directory at all. This requires a file system with atomic directory renames.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from posixpath import join, split
from uuid import uuid4

from pyspark.sql import SparkSession

from townvoice.sources import files

_SWAP_MARKER_FILE = "_exchange.json"


@dataclass(frozen=True)
class SwappableFolder:
    """A swappable directory at `path`, including its `subfolders`. Assumes a single writer."""

    spark: SparkSession
    path: str
    subfolders: tuple[str, ...] = ()

    def work(self, *names: str) -> str:
        """Return a path inside the work directory."""
        parent, name = split(self.path.rstrip("/"))
        return join(parent, f"_{name}.work", *names)

    def is_away(self) -> bool:
        """Return whether an in-progress or interrupted swap has moved the directory aside."""
        return not self._has(self.path) and self._has(self.work("next"))

    def find(self, subfolder: str, pattern: str) -> Iterator[str]:
        """Yield the paths of current files matching `pattern`, even mid-swap. Nothing is moved."""
        base_dirs, stale_files = [self.path], set()
        if self.is_away():
            base_dirs = [self.work("next"), self.work("open")]
            stale_files = set(self._exchange().get("outdated", ()))
        elif subfolder and files.is_file(self.spark, self.path):
            return
        for base_dir in base_dirs:
            for name in files.names(self.spark, join(base_dir, subfolder), pattern):
                if join(subfolder, name) not in stale_files:
                    yield join(base_dir, subfolder, name)

    def swap(self, staging_dir: str) -> None:
        """Replace the directory with a fully written staging directory."""
        self.recover()
        files.move(self.spark, staging_dir, self.work("next"))
        self._finish()

    def exchange(self, staging_dir: str, stale_files: Sequence[str]) -> None:
        """Move staged files in and `stale_files` out.

        The directory stays readable if no Parquet files are removed.
        """
        stays_readable = not any(name.endswith(".parquet") for name in stale_files)
        plan = {"outdated": stale_files, "stays_open": stays_readable}
        files.write_text(
            self.spark, join(staging_dir, _SWAP_MARKER_FILE), json.dumps(plan)
        )
        self.swap(staging_dir)

    def recover(self) -> None:
        """Roll an interrupted swap forward if readers may have seen it; otherwise abort it."""
        if self.is_away() or self._exchange().get("stays_open"):
            self._finish()
        else:
            self.retire(self.work("next"))

    def retire(self, path: str) -> None:
        """Move an obsolete file or directory to ``retired`` for a retention job to clean up."""
        files.move(self.spark, path, self.work("retired", uuid4().hex))

    def _has(self, path: str) -> bool:
        return files.exists(self.spark, path)

    def _exchange(self) -> dict:
        path = self.work("next", _SWAP_MARKER_FILE)
        return json.loads(files.read_text(self.spark, path)) if self._has(path) else {}

    def _finish(self) -> None:
        """Complete the pending swap. Safe to retry, as moves with a missing source are skipped."""
        spark = self.spark
        staging_dir = self.work("next")
        plan = self._exchange()
        if not plan:
            self.retire(self.path)
            files.move(spark, staging_dir, self.path)
            return
        target_dir = self.path if plan["stays_open"] else self.work("open")
        retired_dir = self.work("retired", uuid4().hex)
        moves = [
            (join(staging_dir, subfolder, name), join(target_dir, subfolder, name))
            for subfolder in ("", *self.subfolders)
            for name in files.names(spark, join(staging_dir, subfolder), "[!._]*")
        ]
        moves += [
            (join(target_dir, name), join(retired_dir, name))
            for name in plan["outdated"]
        ]
        if target_dir != self.path:
            moves = [(self.path, target_dir), *moves, (target_dir, self.path)]
        for source, target in [*moves, (staging_dir, join(retired_dir, "_draft"))]:
            files.move(spark, source, target)
