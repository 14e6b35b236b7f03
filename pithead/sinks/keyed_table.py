"""Atomic upserts on plain Parquet, which does not support MERGE.

Every write goes to a new directory and becomes visible once a small commit file references it. An upsert writes
only the incoming rows, regardless of table size; readers merge them with the existing rows (merge-on-read). Files
are never overwritten or deleted, so a failed write leaves the table unchanged and a DataFrame keeps reading the
snapshot it was created from. Concurrent writers are not supported.
"""

import bisect
import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, raise_error
from pyspark.sql.types import StructType

from pithead.operators.frames import conform_to_schema, empty_dataframe
from pithead.operators.joins import hint_shuffle_if_large
from pithead.operators.ranking import latest_per_key
from pithead.storage import SharedPath

Progress = Mapping[str, object]

DELETED_COLUMN = "_deleted"
COMPACTION_THRESHOLD = 50


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one commit. Keys are unique across the `base` directories; rows in `changes` take precedence."""

    number: int = 0
    base: Sequence[str] = ()
    changes: Sequence[str] = ()
    progress: Progress = field(default_factory=dict)


class KeyedTable:
    """A table stored in `folder` with primary key `keys`. It is empty until its first commit.

    Base files are range-partitioned by `layout` (default: the keys), so filters on its first column skip most files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = COMPACTION_THRESHOLD,
        layout: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self.compact_after = compact_after
        self.layout = list(layout or keys)

    def version(self) -> TableVersion:
        """Return the latest version, using a binary search since commit numbers are consecutive."""

        def is_missing(version_number: int) -> bool:
            return not self._commit_file(version_number).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version_number = (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return self._version(version_number) if version_number else TableVersion()

    def read(self) -> DataFrame:
        """Read the latest snapshot of the table."""
        return self._rows(self.version())

    def keys_written_since(self, version_number: int) -> DataFrame:
        """Return the keys written by commits after `version_number`. The result may contain duplicates."""
        later_versions = map(
            self._version, range(version_number + 1, self.version().number + 1)
        )
        dir_names = {
            name
            for version in later_versions
            for name in (version.changes or version.base)[-1:]
        }
        return self._scan(sorted(dir_names), self.schema).select(*self.keys)

    def seeded(self, df: DataFrame) -> Self:
        """Insert `df` if the table has no commits yet, and return the table."""
        if self.version().number == 0:
            self.insert(df)
        return self

    def insert(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Insert rows whose keys are unique and not yet in the table, so they require no merge on read."""
        version = self.version()
        self.commit(
            (
                self._with_changes(version, df)
                if version.changes
                else self._with_base(version, df)
            ),
            progress,
        )

    def upsert(
        self, df: DataFrame, order: Sequence[str] = (), progress: Progress | None = None
    ) -> None:
        """Insert or replace whole rows in a single commit.

        Rows are deduplicated to the latest per key by `order`, whose columns need not be in the table schema.
        Without `order`, keys must be unique. Rows where the optional `DELETED_COLUMN` is true delete their key.
        """
        if order:
            df = latest_per_key(df, self.keys, order).drop(
                *set(order).difference(self.schema.names)
            )
        version = self.version()
        if len(version.changes) >= self.compact_after:
            version = self._consolidated(version)
        self.commit(
            (
                self._with_changes(version, df)
                if version.base
                else self._with_base(version, df)
            ),
            progress,
        )

    def compact(self) -> None:
        """Compact the base and all changes into one sorted base, so that reads need no merge."""
        self.commit(self._compacted(self.version()))

    def commit(self, version: TableVersion, progress: Progress | None = None) -> None:
        """Commit `version` under the next version number, merging `progress` into its existing progress metadata.

        Progress is committed atomically with the data, so a job can determine where to resume after a crash.
        """
        next_version = replace(
            version,
            number=version.number + 1,
            progress={**version.progress, **(progress or {})},
        )
        commit_json = json.dumps(
            {"definition": self._definition(), **asdict(next_version)}
        )
        self._commit_file(next_version.number).publish_text(commit_json)

    def _version(self, version_number: int) -> TableVersion:
        metadata = json.loads(self._commit_file(version_number).read_text())
        if (definition := metadata.pop("definition")) != self._definition():
            raise ValueError(
                f"{self.folder} holds {definition}, not {self._definition()}"
            )
        return TableVersion(**metadata)

    def _rows(self, version: TableVersion) -> DataFrame:
        base_df = self._scan(version.base, self.schema)
        if not version.changes:
            return base_df
        changes_df = self._changes(version)
        latest_df = (
            changes_df
            if len(version.changes) == 1
            else latest_per_key(changes_df, self.keys, ["_version"])
        )
        unchanged_df = base_df.join(
            hint_shuffle_if_large(changes_df.select(*self.keys)), self.keys, "left_anti"
        )
        return unchanged_df.select(*self.schema.names).union(
            latest_df.filter(~col(DELETED_COLUMN)).select(*self.schema.names)
        )

    def _changes(self, version: TableVersion) -> DataFrame:
        return self._scan(
            version.changes,
            StructType([*self.schema])
            .add(DELETED_COLUMN, "boolean")
            .add("_version", "long"),
        )

    def _with_base(self, version: TableVersion, df: DataFrame) -> TableVersion:
        active_df = self._marked(df).filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN)
        return replace(
            version,
            base=[
                *version.base,
                self._write(active_df.repartitionByRange(*self.layout)),
            ],
        )

    def _with_changes(self, version: TableVersion, df: DataFrame) -> TableVersion:
        versioned_df = self._marked(df).withColumn(
            "_version", lit(version.number + 1).cast("bigint")
        )
        return replace(version, changes=[*version.changes, self._write(versioned_df)])

    def _marked(self, df: DataFrame) -> DataFrame:
        if DELETED_COLUMN not in df.columns:
            df = df.withColumn(DELETED_COLUMN, lit(False))
        return conform_to_schema(
            df, StructType([*self.schema]).add(DELETED_COLUMN, "boolean")
        )

    def _consolidated(self, version: TableVersion) -> TableVersion:
        """Merge the changes into one directory. Rewrite the base only once they reach 25% of its row count."""
        changes_df = self._changes(version)
        if 4 * changes_df.count() >= self._scan(version.base, self.schema).count():
            return self._compacted(version)
        return replace(
            version,
            changes=[self._write(latest_per_key(changes_df, self.keys, ["_version"]))],
        )

    def _compacted(self, version: TableVersion) -> TableVersion:
        return self._with_base(
            replace(version, base=[], changes=[]), self._rows(version)
        )

    def _write(self, df: DataFrame) -> str:
        dir_name = uuid.uuid4().hex
        null_checks = {
            key: coalesce(key, raise_error(f"Key column {key} is null"))
            for key in self.keys
        }
        df.sortWithinPartitions(*self.layout).withColumns(null_checks).write.parquet(
            f"{self.folder}/data/{dir_name}"
        )
        return dir_name

    def _scan(self, dir_names: Sequence[str], schema: StructType) -> DataFrame:
        if not dir_names:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *[f"{self.folder}/data/{name}" for name in dir_names]
        )

    def _commit_file(self, version_number: int) -> SharedPath:
        return SharedPath(
            self.spark, f"{self.folder}/commits/{version_number:010d}.json"
        )

    def _definition(self) -> str:
        return f"{self.schema.simpleString()} keyed by {', '.join(self.keys)}"
