"""Versioned Parquet tables that store each write in a new numbered subdirectory.

Overwriting a Parquet directory loses data if the job fails midway, and retrying a plain append
duplicates rows. Here a write is committed only once Spark has written its success marker, and
earlier writes are immutable. An optional *tag* makes a write idempotent: retrying it returns the
rows of the original write. A table supports only one writer at a time.

Writes to large tables are partitioned into *shards* by key. Jobs that touch few keys can then prune
the other shards, and compaction rewrites only the shards that have changed.
"""

import re
from collections.abc import Callable, Collection, Sequence
from itertools import dropwhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchlake.operators.keyed import last_per_key, union_all, anti_join
from matchlake.sources.folders import FINISHED_MARKER, Folder

WRITES_PER_COMPACTION = 30

# A fold is a partial compaction: it overwrites only the shards that it contains.
_ORIGIN = "origin"
_REPLACE = "replace"
_APPEND = "append"
_MERGE = "merge"
_FOLD = "fold"
_ORIGIN_FILE = "_origin"
_TAG_PATTERN = re.compile(r"[\w.-]+", re.ASCII)
_WRITE_NAME_PATTERN = re.compile(r"(\d+)-([a-z]+)-?(.*)")


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.createDataFrame([], schema).limit(0)


def is_plain_parquet(folder: Folder) -> bool:
    """Check for a flat or Hive-style partitioned layout that Spark can read directly."""
    entry = folder.first_entry()
    return entry is None or not entry.endswith("/") or "=" in entry


def read_parquet(folder: Folder, schema: str) -> DataFrame:
    """Read plain Parquet or a ``Table``. Other layouts raise rather than being read as empty."""
    if is_plain_parquet(folder):
        return folder.spark.read.schema(schema).parquet(folder.path)
    table = Table(folder, schema)
    if not table.exists():
        raise FileNotFoundError(
            f"{folder.path} has subfolders, but no partitions and no table"
        )
    return table.read()


class _Write(NamedTuple):
    number: str
    kind: str
    tag: str = ""

    @property
    def name(self) -> str:
        return "-".join(filter(None, self))


class _Part(NamedTuple):
    """One shard directory of a write, or the entire write if it is unsharded."""

    write: _Write
    shard: str = ""


class Table:
    """A versioned Parquet table. Columns outside the declared schema are stored but hidden.

    ``shard`` is a non-null partition expression over the key, with bounded cardinality.
    ``is_pending`` identifies the tags of writes awaiting a multi-table commit. A pending write is
    not yet visible to readers, and blocks unrelated writes.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str | None = None,
        key: Sequence[str] = (),
        shard: str = "",
        is_pending: Callable[[str], bool] | None = None,
    ):
        self.folder = folder
        self.schema = schema
        self.key = tuple(key)
        self.shard = shard
        self._is_held_back = is_pending

    def exists(self) -> bool:
        return bool(self._writes())

    def read(self) -> DataFrame:
        """Return the current snapshot, unaffected by later writes. A missing table is empty."""
        return self._rows(self._current_parts())

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Return the current snapshot, pruned to the shards that may contain the given keys."""
        parts = self._current_parts()
        if any(part.shard for part in parts):
            shards = keys_df.selectExpr(
                f"collect_set(concat('shard=', {self.shard}))"
            ).first()[0]
            parts = [part for part in parts if part.shard in ("", *shards)]
        return self._rows(parts)

    def written(self, tags: Collection[str], schema: str) -> DataFrame:
        """Read the committed writes with these tags. ``schema`` may include hidden columns."""
        writes = [write for write in self._writes() if write.tag in tags]
        return self._scan(self._parts(writes), schema)

    def tags(self) -> set[str]:
        """Return the tags of all committed writes."""
        return {write.tag for write in self._writes() if write.tag}

    def version(self) -> str:
        """Return a version string that increases lexicographically with each visible write."""
        return max((write.number for write in self._visible_writes()), default="0")

    def written_since(self, version: str) -> DataFrame:
        """Return a superset of the rows added since ``version``, possibly including stale rows."""
        parts = [part for part in self._current_parts() if part.write.number > version]
        return self._scan(parts, self.schema)

    def appended_since(self, version: str) -> DataFrame | None:
        """Return exactly the rows added since ``version``, or None if they cannot be determined."""
        new_writes = (
            write for write in self._visible_writes() if write.number > version
        )
        new_writes = list(dropwhile(lambda write: write.kind == _FOLD, new_writes))
        if all(write.kind == _APPEND for write in new_writes):
            return self._scan(self._parts(new_writes), self.schema)
        return None

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.replace(self.read())

    def start_from(self, path: str) -> None:
        """Shallow-clone a plain Parquet dataset, sharing its files until the first compaction."""
        if self.exists():
            raise FileExistsError(self.folder.path)
        target = self.folder / _Write(self.folder.next_number(), _ORIGIN).name
        target.write_text(_ORIGIN_FILE, Folder(self.folder.spark, path).absolute().path)
        target.write_text(FINISHED_MARKER, "")

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Overwrite the table and return the written rows."""
        return self._write(df, _REPLACE, tag)

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append rows whose keys have never been in the table, and return the written rows."""
        return self._write(df, _APPEND, tag)

    def merge(
        self, df: DataFrame, tag: str | None = None, remove_if: str = "false"
    ) -> DataFrame:
        """Upsert or delete one row per key, and return the written rows."""
        if not (self.key and self.schema):
            raise ValueError(
                f"{self.folder.path} needs a key and a schema to be merged into"
            )
        changes_df = df.selectExpr("*", f"coalesce({remove_if}, false) AS _removed")
        return self._write(changes_df, _MERGE, tag).drop("_removed")

    def compact(self) -> None:
        """Compact appends and merges into their shards, so that reads are plain scans again."""
        parts = self._current_parts()
        changed_shards = {
            part.shard for part in parts if part.write.kind in (_APPEND, _MERGE)
        }
        if all(part.shard for part in parts):
            if changed_shards:
                df = self._rows(
                    [part for part in parts if part.shard in changed_shards]
                )
                self._write(df, _FOLD, None, changed_shards)
        elif len(parts) > 1 or parts[0].write.kind == _ORIGIN:
            self.replace(self._rows(parts))

    def compact_if_due(self) -> None:
        """Compact once enough appends and merges have accumulated to slow down reads."""
        writes = {part.write for part in self._current_parts()}
        if (
            sum(write.kind in (_APPEND, _MERGE) for write in writes)
            >= WRITES_PER_COMPACTION
        ):
            self.compact()

    def superseded(self) -> list[str]:
        """Return the data paths that new reads no longer use, for cleanup by a retention policy.

        The write directories themselves must be kept, since their names serve as the commit log.
        """
        current_parts = set(self._current_parts())
        paths = []
        for part in self._parts(self._visible_writes()):
            if part not in current_parts:
                folder = self.folder / part.write.name
                paths += [
                    (folder / name).path
                    for name in folder.children(part.shard or "part-*")
                ]
        return paths

    def _write(
        self, df: DataFrame, kind: str, tag: str | None, shards: Collection[str] = ()
    ) -> DataFrame:
        """Write ``df`` once per tag, creating directories for ``shards`` even if they are empty."""
        if tag is not None and not _TAG_PATTERN.fullmatch(tag):
            raise ValueError(
                f"a tag may hold letters, digits, '_', '.' and '-', not {tag!r}"
            )
        writes = self._writes()
        write = next((write for write in writes if write.tag == tag), None)
        if write is None:
            write = _Write(self.folder.next_number(), kind, tag or "")
            if writes and self._waits(writes[-1]) and not self._waits(write):
                raise RuntimeError(
                    f"{self.folder.path} has a load that must be finished first"
                )
            for shard in shards:
                (self.folder / write.name / shard).create()
            writer = self._writer(df).mode("append")
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            writer.parquet((self.folder / write.name).path)
        return self._scan(self._parts([write]), df.schema)

    def _writer(self, df: DataFrame):
        """Return a writer, shuffling by shard so that tasks do not each write a file per shard."""
        if not self.shard:
            return df.write
        df = df.selectExpr("*", f"{self.shard} AS shard")
        # Spark ignores the rebalance hint when AQE is disabled, as it is in stateful streams.
        aqe_enabled = (
            df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
        )
        shuffled_df = (
            df.hint("rebalance", "shard") if aqe_enabled else df.repartition("shard")
        )
        return shuffled_df.write.partitionBy("shard")

    def _writes(self) -> list[_Write]:
        matches = map(
            _WRITE_NAME_PATTERN.fullmatch, self.folder.children_with(FINISHED_MARKER)
        )
        return [_Write(*match.groups()) for match in matches if match]

    def _waits(self, write: _Write) -> bool:
        return bool(write.tag and self._is_held_back and self._is_held_back(write.tag))

    def _visible_writes(self) -> list[_Write]:
        writes = self._writes()
        while writes and self._waits(writes[-1]):
            writes.pop()
        return writes

    def _parts(self, writes: list[_Write]) -> list[_Part]:
        """Return the parts of the given writes in order. An empty partitioned write has none."""
        parts = []
        for write in writes:
            folder = self.folder / write.name
            shards = folder.children("shard=*")
            if shards or write.kind == _ORIGIN or folder.first_entry():
                parts += [_Part(write, shard) for shard in shards or [""]]
        return parts

    def _current_parts(self) -> list[_Part]:
        """Return the snapshot's parts, skipping those superseded by a compaction or overwrite."""
        parts, compacted_shards = [], set()
        for write in reversed(self._visible_writes()):
            if compacted_shards and write.kind in (_APPEND, _MERGE):
                continue
            active_parts = [
                part
                for part in self._parts([write])
                if part.shard not in compacted_shards
            ]
            parts[:0] = active_parts
            if write.kind == _FOLD:
                compacted_shards.update(part.shard for part in active_parts)
            elif write.kind in (_ORIGIN, _REPLACE):
                break
        return parts

    def _rows(self, parts: list[_Part]) -> DataFrame:
        base_parts = [
            part for part in parts if part.write.kind not in (_APPEND, _MERGE)
        ]
        append_parts = [part for part in parts if part.write.kind == _APPEND]
        df = self._scan(base_parts or append_parts, self.schema)
        if base_parts and append_parts:
            # Scan separately, or many small files would make Spark pack large ones into one task.
            df = df.unionByName(self._scan(append_parts, df.schema))
        merge_parts = [part for part in parts if part.write.kind == _MERGE]
        if not merge_parts:
            return df
        changes_df = self._latest_changes(merge_parts)
        unchanged_df = anti_join(df, changes_df, self.key)
        return unchanged_df.unionByName(
            changes_df.filter("NOT _removed").selectExpr(*df.columns)
        )

    def _latest_changes(self, merge_parts: list[_Part]) -> DataFrame:
        schema = f"{self.schema}, _removed boolean"
        versioned_dfs = [
            self._scan(
                [part for part in merge_parts if part.write == write], schema
            ).selectExpr("*", f"{int(write.number)} AS _merge")
            for write in {part.write for part in merge_parts}
        ]
        if len(versioned_dfs) == 1:
            return versioned_dfs[0]
        return last_per_key(union_all(versioned_dfs), self.key, ["_merge"])

    def _scan(self, parts: list[_Part], schema: str | StructType | None) -> DataFrame:
        spark = self.folder.spark
        if parts:
            reader = spark.read.schema(schema) if schema else spark.read
            return reader.parquet(*map(self._data_path, parts))
        if schema is None:
            raise FileNotFoundError(f"no table has been written to {self.folder.path}")
        return empty_dataframe(spark, schema)

    def _data_path(self, part: _Part) -> str:
        folder = self.folder / part.write.name
        if part.write.kind == _ORIGIN:
            return folder.read_text(_ORIGIN_FILE)
        return (folder / part.shard).path
