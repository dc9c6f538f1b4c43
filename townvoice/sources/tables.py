"""Plain Parquet tables with fault-tolerant overwrite, append and merge operations.

Any Parquet reader sees all current rows in the table directory and ignores the hidden ``_table``::

    _table/deleted   tombstones that prevent late-arriving rows from restoring deleted keys
    _table/changes   change log of merges and appends, consumed by downstream tables
    _table/state     the schema, the version, and the last committed batch ID of each stream
"""

import hashlib
import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from posixpath import basename, join
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from townvoice.sources import files
from townvoice.sources.files import PARQUET_GLOB
from townvoice.sources.layouts import Keys, ParquetLayout, build_in_predicate
from townvoice.sources.swaps import SwappableFolder
from townvoice.sources.workspace import materialize

DELETED_COLUMN = "_deleted"
FILE_COLUMN = "_file"
SIGN_COLUMN = "_sign"

_DELETED = "_table/deleted"
_CHANGES = "_table/changes"
_STATE = "_table/state"


def compute_fingerprint(*values: object) -> str:
    """Return a short hash of `values`, used to identify a build by its inputs."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:32]


def union_with_tombstones(rows: DataFrame, deleted: DataFrame) -> DataFrame:
    """Union `rows` with `deleted` (full rows or keys), flagging the latter in `DELETED_COLUMN`."""
    tombstones = deleted.withColumn(DELETED_COLUMN, lit(True))
    return rows.withColumn(DELETED_COLUMN, lit(False)).unionByName(
        tombstones, allowMissingColumns=True
    )


@dataclass(frozen=True)
class Table:
    """A Parquet table stored at `path`, with `key` as its merge key columns.

    `layout` defaults to range partitioning by key. The change log records the `tracked` columns.
    Files written by other systems can be read as a table, but are never overwritten.
    """

    spark: SparkSession
    path: str
    key: tuple[str, ...] = ()
    layout: ParquetLayout | None = None
    tracked: tuple[str, ...] = ()
    keeps_deletions: bool = True

    def exists(self) -> bool:
        """Return whether the table exists, ignoring uncommitted writes."""
        return any(self._folder.find("", f"[!._]{{{PARQUET_GLOB},*=*}}"))

    def read(self, with_deleted: bool = False, with_file: bool = False) -> DataFrame:
        """Read current rows. `with_deleted` includes tombstones; `with_file` adds `FILE_COLUMN`."""
        if not self.exists():
            raise FileNotFoundError(f"no finished table at {self.path}")
        rows = self._scan().selectExpr(
            "*", *[f"_metadata.file_name AS {FILE_COLUMN}"] * with_file
        )
        return (
            union_with_tombstones(rows, self._scan(_DELETED)) if with_deleted else rows
        )

    def read_in_parts(self, part_bytes: int) -> tuple[list[DataFrame], str]:
        """Return the table in parts of about `part_bytes`, plus a fingerprint of their files."""
        rows = self._scan()
        metadata_fields = "file_path", "file_size", "file_modification_time"
        metadata = (
            rows.select(*(f"_metadata.{name}" for name in metadata_fields))
            .distinct()
            .toArrow()
        )
        file_stats = sorted(zip(*metadata.to_pydict().values(), strict=True))
        groups: dict[int, list[str]] = {}
        total_bytes = 0
        for uri, size, _ in file_stats:
            groups.setdefault(total_bytes // part_bytes, []).append(unquote(uri))
            total_bytes += size
        reader = self.spark.read.schema(rows.schema).option("basePath", self.path)
        parts = (
            [reader.parquet(*paths) for paths in groups.values()]
            if len(groups) > 1
            else [rows]
        )
        return parts, compute_fingerprint(
            [(*file, mtime.timestamp()) for *file, mtime in file_stats], groups
        )

    def arrange(
        self, rows: DataFrame, row_count: int | None = None, split_ties: bool = True
    ) -> DataFrame:
        """Partition and sort rows according to the table layout. See `ParquetLayout.arrange`."""
        return (
            self._layout.arrange(rows, row_count, split_ties)
            if self._layout.order
            else rows
        )

    def unknown(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key matches neither an existing row nor a tombstone."""
        if not self.exists():
            return rows
        existing = Keys.of(rows[self._key()]).select(self.read(with_deleted=True))
        return Keys.of(existing[self._key()]).exclude(rows)

    def version(self) -> str | None:
        """Return the current version ID, or None if this library did not write the table."""
        state = self._state()
        return f"{state['lineage']}/{state['number']}" if state else None

    def origin(self) -> str | None:
        """Return the source version this table reflects, as recorded by the last writer."""
        return self._state().get("origin")

    def changes_since(self, version: str | None) -> DataFrame | None:
        """Return the change log since `version`, or None if unavailable (e.g. after `replace`).

        Each row has the `tracked` columns and `SIGN_COLUMN`, which is 1 for an added row, -1 for a
        removed row, and 0 for a delete request.
        """
        state, (lineage, _, version_number) = self._state(), (version or "").partition(
            "/"
        )
        if not self.tracked or lineage != state.get("lineage"):
            return None
        log_template = self.read().selectExpr(
            *self.tracked, f"0 AS {SIGN_COLUMN}", "0L AS number"
        )
        is_new = col("number").between(int(version_number) + 1, state["number"])
        return self._scan(_CHANGES, log_template.schema).filter(is_new).drop("number")

    def recover(self) -> None:
        """Recover from an interrupted write. Writers always call this first; readers never do."""
        self._folder.recover()
        if not self._state() and any(files.names(self.spark, self.path, "*")):
            raise FileExistsError(f"{self.path} holds files that another system wrote")

    def replace(self, rows: DataFrame, source_version: str | None = None) -> None:
        """Overwrite the table with `rows` as partitioned. They may be derived from this table."""
        with self._draft() as staging_dir:
            self._save_state(
                staging_dir, self._write_rows(rows, staging_dir), origin=source_version
            )
        self._folder.swap(staging_dir)

    def replace_in_parts(
        self,
        parts: Sequence[DataFrame],
        build_id: str,
        source_version: str | None = None,
    ) -> None:
        """Overwrite the table in parts. A retry with the same `build_id` skips completed parts."""
        self.recover()
        if self._state().get("build") == build_id:
            return
        spark = self.spark
        folder = self._folder
        completed_files = {"_table"}
        staging_dir = folder.work("pending", build_id)
        for part_index, part in enumerate(parts):
            manifest_path = join(staging_dir, "_table", "parts", f"{part_index}.json")
            if not files.exists(spark, manifest_path):
                for orphan_file in (
                    set(files.names(spark, staging_dir, "*")) - completed_files
                ):
                    folder.retire(join(staging_dir, orphan_file))
                self._write_rows(part, staging_dir)
                new_files = (
                    set(files.names(spark, staging_dir, PARQUET_GLOB)) - completed_files
                )
                files.write_text(
                    spark, manifest_path, json.dumps([*new_files, "_SUCCESS"])
                )
            completed_files.update(json.loads(files.read_text(spark, manifest_path)))
        self._save_state(
            staging_dir,
            parts[0].drop(DELETED_COLUMN).schema,
            origin=source_version,
            build=build_id,
        )
        folder.swap(staging_dir)
        for stale_dir in files.names(spark, folder.work("pending"), "*"):
            folder.retire(folder.work("pending", stale_dir))

    def append(self, rows: DataFrame, batch: tuple[str, int] | None = None) -> None:
        """Append rows as is, unless `batch` (query ID, batch ID) has already been committed."""
        self.recover()
        last_batch_ids = self._state().get("batches", {})
        if batch and batch[1] <= last_batch_ids.get(batch[0], -1):
            return
        metadata = {
            "origin": self.origin(),
            "batches": last_batch_ids | dict([batch] if batch else []),
        }
        is_first_write = not self.exists()
        template = (rows if is_first_write else self._scan()).limit(0)
        if unknown_columns := set(rows.columns) - set(template.columns):
            raise ValueError(
                f"{self.path} has no column {', '.join(sorted(unknown_columns))}"
            )
        with self._draft() as staging_dir:
            schema = self._write_rows(
                template.unionByName(rows, allowMissingColumns=True), staging_dir
            )
            inserts = (
                self.spark.read.schema(schema)
                .parquet(staging_dir)
                .withColumn(SIGN_COLUMN, lit(1))
            )
            obsolete_files = self._save_state(
                staging_dir, schema, None if is_first_write else inserts, **metadata
            )
        if is_first_write:
            self._folder.swap(staging_dir)
        else:
            self._folder.exchange(staging_dir, obsolete_files)

    def merge(self, rows: DataFrame, source_version: str | None = None) -> None:
        """Upsert rows (at most one per key), rewriting only the files that contain those keys.

        A row whose optional `DELETED_COLUMN` is true deletes its key instead. Merges are
        idempotent, so a failed job can safely retry.
        """
        key_columns = self._key()
        is_deleted = (
            col(DELETED_COLUMN) if DELETED_COLUMN in rows.columns else lit(False)
        )
        rows = materialize(rows.withColumn(DELETED_COLUMN, is_deleted.eqNullSafe(True)))
        self.recover()
        if not self.exists():
            self.replace(self.arrange(rows, rows.count()), source_version)
            return
        keys = Keys.of(rows[key_columns])
        existing = self._scan()
        rows = existing.limit(0).unionByName(rows, allowMissingColumns=True)
        schema_changed = rows.drop(DELETED_COLUMN).dtypes != existing.dtypes
        if not (
            keys.count or schema_changed or source_version not in (None, self.origin())
        ):
            return

        with self._draft() as staging_dir:
            upserts, tombstones = (
                rows.filter(cond).drop(DELETED_COLUMN)
                for cond in (f"NOT {DELETED_COLUMN}", DELETED_COLUMN)
            )
            obsolete_files = self._rewrite(
                staging_dir, "", keys, upserts, schema_changed
            )
            if self.keeps_deletions:
                obsolete_files += self._rewrite(staging_dir, _DELETED, keys, tombstones)
            changes = rows.selectExpr(
                *self.tracked, f"int(NOT {DELETED_COLUMN}) AS {SIGN_COLUMN}"
            )
            changes = changes.union(
                keys.select(existing).selectExpr(*self.tracked, "-1")
            )
            obsolete_files += self._save_state(
                staging_dir, upserts.schema, changes, origin=source_version
            )
        self._folder.exchange(staging_dir, obsolete_files)

    def compact(self) -> None:
        """Compact small files by rewriting the table. This discards the change log."""
        self.replace(self.arrange(self.read(with_deleted=True)), self.origin())

    def superseded(self) -> list[str]:
        """List the directories that new queries no longer read, for a retention job to delete."""
        retired_dir = self._folder.work("retired")
        return [
            join(retired_dir, name)
            for name in files.names(self.spark, retired_dir, "*")
        ]

    @property
    def _folder(self) -> SwappableFolder:
        return SwappableFolder(self.spark, self.path, (_DELETED, _CHANGES, _STATE))

    @property
    def _layout(self) -> ParquetLayout:
        return self.layout or ParquetLayout(self.key, probed=self.key[:1])

    def _key(self) -> list[str]:
        if not self.key:
            raise ValueError(f"{self.path} has no key to merge by")
        return list(self.key)

    def _state(self) -> dict:
        latest_path = max(
            self._folder.find(_STATE, "*.json"), key=basename, default=None
        )
        return (
            json.loads(files.read_text(self.spark, latest_path)) if latest_path else {}
        )

    def _scan(self, subfolder: str = "", schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read.option("pathGlobFilter", PARQUET_GLOB)
        if state := self._state():
            reader = reader.schema(schema or StructType.fromJson(state["schema"]))
        elif subfolder:
            reader = reader.schema(self._scan().schema)
        paths = [join(self.path, subfolder).rstrip("/")]
        if not files.exists(self.spark, paths[0]):
            paths = self._folder.find(subfolder, PARQUET_GLOB)
        return reader.parquet(*paths)

    @contextmanager
    def _draft(self) -> Iterator[str]:
        self.recover()
        staging_dir = self._folder.work("pending", uuid4().hex)
        try:
            yield staging_dir
        except BaseException:
            files.delete_temp_folder(self.spark, staging_dir)
            raise

    def _write(self, rows: DataFrame, output_dir: str, **options: object) -> None:
        options |= self._layout.options if self._layout.order else {}
        rows.write.options(**options).parquet(output_dir, "append")

    def _write_rows(self, rows: DataFrame, staging_dir: str) -> StructType:
        """Write live rows and tombstones separately. Empty input yields a schema-only file."""
        if DELETED_COLUMN in rows.columns:
            is_deleted = col(DELETED_COLUMN).eqNullSafe(True)
            tombstones, rows = (
                rows.filter(cond).drop(DELETED_COLUMN)
                for cond in (is_deleted, ~is_deleted)
            )
            if self.keeps_deletions and not tombstones.isEmpty():
                self._write(tombstones, join(staging_dir, _DELETED))
        self._write(rows, staging_dir)
        return rows.schema

    def _rewrite(
        self,
        staging_dir: str,
        subfolder: str,
        keys: Keys,
        new_rows: DataFrame,
        all_files: bool = False,
    ) -> list[str]:
        """Stage a rewrite replacing rows matching `keys` with `new_rows`; return the old paths.

        When many rows are unchanged, they are copied without a shuffle or sort to keep their row
        groups' min/max ranges narrow, and the new rows are written to separate files.
        """
        affected_files = files.names(
            self.spark, join(self.path, subfolder), PARQUET_GLOB
        )
        retained = new_rows.limit(0)
        output_dir = join(staging_dir, subfolder)
        if affected_files:
            existing = self._scan(subfolder).withColumn(
                FILE_COLUMN, col("_metadata.file_name")
            )
            if not all_files:
                affected_files = [
                    name
                    for (name,) in keys.select(existing)[[FILE_COLUMN]]
                    .distinct()
                    .collect()
                ]
            unmatched = keys.exclude(
                existing.filter(build_in_predicate(FILE_COLUMN, affected_files))
            ).drop(FILE_COLUMN)
            retained = retained.unionByName(unmatched, allowMissingColumns=True)
        rows = new_rows.unionByName(retained)
        layout = self._layout
        row_count = rows.count()
        if (
            layout.is_worth_keeping(row_count, len(affected_files))
            and (new_count := new_rows.count()) < row_count / 2
        ):
            self._write(retained, output_dir, maxRecordsPerFile=layout.file_rows)
            if new_count:
                self._write(self.arrange(new_rows, new_count), output_dir)
        elif row_count or affected_files:
            self._write(self.arrange(rows, row_count), output_dir)
        return [join(subfolder, name) for name in affected_files]

    def _save_state(
        self,
        staging_dir: str,
        schema: StructType,
        changes: DataFrame | None = None,
        **metadata: object,
    ) -> list[str]:
        """Stage the next version's state and return the paths of the previous state files."""
        state = {
            "number": -1,
            "batches": {},
            **self._state(),
            "build": None,
            **metadata,
        }
        state |= {"number": state["number"] + 1, "schema": schema.jsonValue()}
        if changes is not None and self.tracked:
            change_log = changes.selectExpr(
                *self.tracked, SIGN_COLUMN, f"{state['number']}L AS number"
            )
            change_log.hint("rebalance").write.parquet(join(staging_dir, _CHANGES))
        else:
            state["lineage"] = uuid4().hex
        file_name = f"{state['number']:012d}-{uuid4().hex}.json"
        files.write_text(
            self.spark, join(staging_dir, _STATE, file_name), json.dumps(state)
        )
        return [
            join(_STATE, basename(path)) for path in self._folder.find(_STATE, "*.json")
        ]
