"""Parquet tables with atomic replace, append and upsert.

Each write goes to a new subdirectory and is committed once a versioned *manifest* lists it as
active. A write may carry a tag, such as a micro-batch or delivery name; each tag is committed only
once, which makes retries idempotent. No operation lists the table's history, and small writes are
compacted as they accumulate, so reads and writes do not slow down as the history grows. Files are
never overwritten or deleted. Each table supports only one writer at a time.
"""

import json
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickforge.functions.sql import null_safe_join_condition
from clickforge.operators.joins import get_broadcast_limit, split_by_bloom_filter
from clickforge.runtime import map_concurrently, new_scratch_path
from clickforge.sources import files

_VERSION = "_version"
# Maximum number of deltas merged with the base write on read; exceeding it triggers compaction.
_MOST_DELTAS = 16
# Assumed ratio of in-memory size to on-disk size.
_COMPRESSION = 4


@dataclass(frozen=True)
class _Manifest:
    """A table snapshot: the directory and size in bytes of each active write, oldest first."""

    version: int = -1
    writes: Mapping[str, int] = field(default_factory=dict)
    last_tag: str | None = None


class StoredTable:
    """A versioned table at ``path``. If ``key`` is set, new rows are upserted on that key."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()):
        self.spark, self.path, self.key = spark, path, key
        self._newest_seen = -1

    def exists(self, before: str | None = None) -> bool:
        """Return whether any write was committed, optionally before the one tagged ``before``."""
        return bool(self._state(before).writes)

    def has(self, tag: str) -> bool:
        """Return whether a write with ``tag`` has been committed."""
        return self._version_of(tag) is not None

    def last_tag(self) -> str | None:
        """Return the most recently committed tag, if any."""
        return self._state().last_tag

    def read(self, before: str | None = None) -> DataFrame:
        """Read the latest version, or the version preceding the write tagged ``before``.

        The result is a snapshot: later writes do not change it.
        """
        if writes := self._state(before).writes:
            return self._combined(*writes)
        raise FileNotFoundError(f"No table has been stored in {self.path}.")

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the stored result."""
        (name,) = self._write(rows, self._state(), kept=[]).writes
        return self.spark.read.schema(rows.schema).parquet(
            files.escape_glob(f"{self.path}/{name}")
        )

    def read_or_build(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table if it exists; otherwise call ``build`` and store its result."""
        return self.read() if self.exists() else self.replace(build())

    def add(self, rows: DataFrame, tag: str) -> bool:
        """Append ``rows``, or upsert them if the table has a key, writing only the delta.

        Returns False without writing if ``tag`` is already committed.
        """
        if not re.fullmatch(r"[\w-]+", tag):
            raise ValueError(
                f"A tag consists of letters, digits, '_' and '-', unlike {tag!r}."
            )
        if self.has(tag):
            return False
        manifest = self._state()
        manifest = self._write(rows, manifest, list(manifest.writes), tag)
        if len(manifest.writes) > _MOST_DELTAS + 1:
            self._compact(manifest)
        return True

    def _compact(self, manifest: _Manifest) -> None:
        """Compact the latest writes, stopping at the first that exceeds twice their total size.

        A large write is therefore rewritten only once later writes add up to half its size.
        """
        kept = list(manifest.writes)
        to_merge = []
        total_bytes = 0
        while kept and (
            len(to_merge) < 2 or manifest.writes[kept[-1]] <= 2 * total_bytes
        ):
            to_merge.insert(0, kept.pop())
            total_bytes += manifest.writes[to_merge[0]]
        self._write(self._combined(*to_merge).hint("rebalance"), manifest, kept)

    def _combined(self, base: str, *deltas: str) -> DataFrame:
        if not (self.key and deltas):
            return self._load(base, *deltas).drop(_VERSION)
        delta_df = self._load(*deltas)
        candidates_df = self._load(base)
        unmatched_df = None
        delta_bytes = sum(
            files.size(self.spark, f"{self.path}/{name}") for name in deltas
        )
        if delta_bytes * _COMPRESSION > get_broadcast_limit(delta_df):
            candidates_df, unmatched_df = split_by_bloom_filter(
                candidates_df, delta_df, self.key
            )
        keys_match = null_safe_join_condition("old", "new", self.key)
        unchanged_df = candidates_df.alias("old").join(
            delta_df.alias("new"), keys_match, "left_anti"
        )
        if unmatched_df is not None:
            unchanged_df = unchanged_df.unionByName(unmatched_df)
        if len(deltas) > 1:
            latest_version = F.max(_VERSION).over(Window.partitionBy(*self.key))
            delta_df = delta_df.withColumn(
                "_is_newest", F.col(_VERSION) == latest_version
            )
            delta_df = delta_df.filter("_is_newest").drop("_is_newest")
        return unchanged_df.unionByName(delta_df).drop(_VERSION)

    def _load(self, *writes: str) -> DataFrame:
        return self.spark.read.parquet(
            *(files.escape_glob(f"{self.path}/{w}") for w in writes)
        )

    def _write(
        self,
        rows: DataFrame,
        manifest: _Manifest,
        kept: Sequence[str],
        tag: str | None = None,
    ) -> _Manifest:
        """Commit a new version with the ``kept`` writes from ``manifest``, followed by ``rows``."""
        version = manifest.version + 1
        name = f"{version:010d}-{'delta' if kept else 'full'}-{uuid.uuid4().hex[:12]}"
        write_dir = f"{self.path}/{name}"
        rows.withColumn(_VERSION, F.lit(version)).write.parquet(write_dir)
        writes = {write: manifest.writes[write] for write in kept}
        writes[name] = files.size(self.spark, write_dir)
        content = {"writes": writes, "last_tag": tag or manifest.last_tag}
        if tag:
            files.make_dir(self.spark, f"{self.path}/_tags/{tag}/{version}")
        files.write_text(self.spark, f"{write_dir}/_manifest", json.dumps(content))
        files.rename(self.spark, f"{write_dir}/_manifest", self._manifest_path(version))
        return _Manifest(version, **content)

    def _state(self, before: str | None = None) -> _Manifest:
        if before and (tagged_version := self._version_of(before)) is not None:
            return self._manifest(tagged_version - 1)
        # Versions are contiguous, so exponential search from the last known one finds the latest.
        step = 1
        while step:
            if files.exists(self.spark, self._manifest_path(self._newest_seen + step)):
                self._newest_seen, step = self._newest_seen + step, 2 * step
            else:
                step //= 2
        return self._manifest(self._newest_seen)

    def _version_of(self, tag: str) -> int | None:
        """Return the version committed with ``tag``, or None.

        Tag markers are written before the commit, so each is verified against its manifest.
        """
        candidate_versions = sorted(
            map(int, files.list_dir(self.spark, f"{self.path}/_tags/{tag}"))
        )
        return next(
            (v for v in candidate_versions if self._manifest(v).last_tag == tag), None
        )

    def _manifest(self, version: int) -> _Manifest:
        path = self._manifest_path(version)
        if not files.exists(self.spark, path):
            return _Manifest()
        return _Manifest(version, **json.loads(files.read_text(self.spark, path)))

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_manifests/{version:010d}.json"


class OutputFolder:
    """Output directory for a job's tables. Defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or new_scratch_path(spark)

    def table(self, name: str, key: Sequence[str] = ()) -> StoredTable:
        """Return the table ``name`` in this directory."""
        return StoredTable(self.spark, f"{self.path}/{name}", tuple(key))

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several tables concurrently and return the stored DataFrames by name."""
        stored_dfs = map_concurrently(
            self.spark, lambda name: self.table(name).replace(tables[name]), tables
        )
        return dict(zip(tables, stored_dfs))

    def draft(self) -> str:
        """Return a unique staging path for files that are renamed into place once complete."""
        return f"{self.path}/drafts/{uuid.uuid4().hex}"

    def child(self, name: str) -> "OutputFolder":
        """Return an :class:`OutputFolder` for the subdirectory ``name``."""
        return OutputFolder(self.spark, f"{self.path}/{name}")
