"""Versioned Parquet tables that cannot be corrupted by failed or retried writes.

Overwriting a Parquet directory deletes the old rows before the new ones exist. Each write therefore goes to a new
numbered directory under the table path, and is committed only once Spark writes its ``_SUCCESS`` marker:

    00000001-full     a full snapshot
    00000002-patch    updates, inserts and deletes of individual keys
    00000003-fold     a compaction: the months affected by earlier patches, rewritten with those patches applied
    00000004-append   rows appended to a log

Old versions are never deleted, and a table supports only one writer at a time.
"""

import logging
import re
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlemill.functions.bars import month_of
from candlemill.functions.relational import top_n_per_group
from candlemill.sources.filesystem import (
    build_compressed_writer,
    exists,
    escape_glob,
    list_directory,
)

logger = logging.getLogger(__name__)

FULL = "full"
PATCH = "patch"
FOLD = "fold"
APPEND = "append"
MAX_PATCHES = 8

_VERSION_FOLDER_PATTERN = re.compile(
    rf"(\d+)-({FULL}|{PATCH}|{FOLD}|{APPEND})(?:-(.+))?"
)
_MONTH_PARTITION_PREFIX = "month="

RowFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True, order=True)
class TableVersion:
    """A single write to a table. ``label`` identifies the operation that produced it, such as a micro-batch."""

    number: int
    kind: str
    label: str | None

    @property
    def folder(self) -> str:
        """The name of this version's directory."""
        return f"{self.number:08d}-{self.kind}" + (
            f"-{self.label}" if self.label else ""
        )


class VersionedTable:
    """A versioned Parquet table. ``create``, ``replace`` and ``append`` read back and return the rows they wrote.

    An append or patch with the same label as the latest version is treated as a replay and skipped.

    A table with a ``time`` column, whose month must be determined by the key, can be read by month and compacts only
    the affected months. With ``by_month``, it is also partitioned by month and sorted by key. Input that already has
    a ``month`` column is assumed to be partitioned by it and is not shuffled again.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        time: str | None = None,
        by_month: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.time = time
        self.by_month = by_month
        self._schemas: dict[str, StructType] = {}

    def versions(self) -> list[TableVersion]:
        """Return the latest full snapshot and all later versions, oldest first. Earlier versions are obsolete."""
        active_versions = []
        for version in self._finished():
            active_versions.append(version)
            if version.kind == FULL:
                break
        return active_versions[::-1]

    def newest(self) -> TableVersion | None:
        """Return the latest committed version, if any."""
        return next(self._finished(), None)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.newest() is not None

    def ends_with(self, label: str | None) -> bool:
        """Return whether the latest version has the given ``label``."""
        return (
            label is not None
            and (latest := self.newest()) is not None
            and latest.label == label
        )

    def read(
        self,
        months: Collection[date] | None = None,
        narrow: RowFilter = lambda df: df,
        before: str | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally limited to ``months``, each given as its first day.

        ``narrow`` filters by key before patches are applied, so only matching rows are shuffled. If the latest
        version has the label ``before``, the table is read as of the previous version.
        """
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"No table has been written at {self.path}.")
        if before is not None and versions[-1].label == before:
            if len(versions) == 1:
                return self.read().limit(0)
            versions.pop()
        base_df = narrow(self._base(versions, months))
        if not (patches := _get_uncompacted_patches(versions)):
            return base_df
        changes_df = self.read_patches(
            patches, lambda df: narrow(self._in_months(df, months))
        )
        unchanged_df = base_df.join(changes_df, self.key, "left_anti").selectExpr(
            *base_df.columns
        )
        return unchanged_df.unionByName(
            changes_df.filter("NOT withdrawn").drop("withdrawn")
        )

    def read_patches(
        self, patches: Sequence[TableVersion], narrow: RowFilter = lambda df: df
    ) -> DataFrame:
        """Return the latest row for each key in ``patches``, including the ``withdrawn`` tombstone flag."""
        if len(patches) == 1:
            return narrow(self._load(patches))
        patch_dfs = (
            self._load([patch]).selectExpr("*", f"{patch.number} AS version")
            for patch in patches
        )
        changes_df = narrow(reduce(DataFrame.unionByName, patch_dfs))
        return top_n_per_group(changes_df, self.key, "version DESC", 1).drop(
            "version", "place"
        )

    def months(self) -> set[date]:
        """Return the first day of each month that has rows. Only versions without month partitions are scanned."""
        versions = self.versions()
        partitions_by_version = {
            version: self._month_folders(version)
            for version in versions
            if version.kind != PATCH
        }
        month_sets = (
            months or self._months_in([version])
            for version, months in partitions_by_version.items()
        )
        return self._months_in(_get_uncompacted_patches(versions)).union(*month_sets)

    def create(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Write the first version. Raises ``FileExistsError`` if the table already exists."""
        if self.exists():
            raise FileExistsError(f"A table already exists at {self.path}.")
        return self.replace(df, label)

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Replace the table's entire contents with ``df``."""
        return self._write(df, FULL, label)

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``df`` to a table without a key."""
        return df if self.ends_with(label) else self._write(df, APPEND, label)

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert ``df`` by key, writing only its rows. Creates the table if it does not exist."""
        if self.exists():
            self._patch(df.selectExpr("*", "false AS withdrawn"), label)
        else:
            self.create(df, label)

    def revise(
        self, df: DataFrame, outdated: DataFrame, label: str | None = None
    ) -> None:
        """Replace the table's ``outdated`` rows with ``df``, writing only the differences."""
        upserts_df = df.exceptAll(outdated.selectExpr(*df.columns)).selectExpr(
            "*", "false AS withdrawn"
        )
        deletes_df = outdated.join(df, self.key, "left_anti").selectExpr(
            "*", "true AS withdrawn"
        )
        self._patch(upserts_df.unionByName(deletes_df), label)

    def _patch(self, df: DataFrame, label: str | None) -> None:
        if self.ends_with(label):
            return
        if len(patches := _get_uncompacted_patches(self.versions())) >= MAX_PATCHES:
            self._fold(patches)
        self._write(df, PATCH, label)

    def _fold(self, patches: list[TableVersion]) -> None:
        # Deletes force a full rewrite: a month they emptied would get no partition, so its old rows would reappear.
        if self.time and self._load(patches).filter("withdrawn").isEmpty():
            self._write(self.read(self._months_in(patches)), FOLD, None)
        else:
            self.replace(self.read())

    def _base(
        self, versions: list[TableVersion], months: Collection[date] | None
    ) -> DataFrame:
        """Read each month from its latest compaction, or else the full snapshot, without uncompacted patches."""
        compacted_dfs, compacted_months = [], set()
        for compaction in (
            version for version in reversed(versions) if version.kind == FOLD
        ):
            unseen_months = self._month_folders(compaction) - compacted_months
            if selected_months := (
                unseen_months if months is None else unseen_months & set(months)
            ):
                compacted_dfs.append(
                    self._in_months(self._load([compaction]), selected_months)
                )
            compacted_months |= unseen_months
        remaining_df = self._load(
            [version for version in versions if version.kind in (FULL, APPEND)]
        )
        if months is not None:
            remaining_df = self._in_months(remaining_df, set(months) - compacted_months)
        elif compacted_months:
            remaining_df = remaining_df.filter(
                f"NOT {self._is_in(remaining_df, compacted_months)}"
            )
        return reduce(
            DataFrame.unionByName,
            map(self._without_month, [remaining_df, *compacted_dfs]),
        )

    def _in_months(self, df: DataFrame, months: Collection[date] | None) -> DataFrame:
        return df if months is None else df.filter(self._is_in(df, months))

    def _is_in(self, df: DataFrame, months: Collection[date]) -> str:
        """Build a month predicate that prunes partitions, or at least row groups that end before the first month."""
        month_literals = ", ".join(f"DATE '{month}'" for month in sorted(months))
        if not months:
            return "false"
        if "month" in df.columns:
            return f"(month IN ({month_literals}))"
        return f"({self.time} >= DATE '{min(months)}' AND {month_of(self.time)} IN ({month_literals}))"

    def _without_month(self, df: DataFrame) -> DataFrame:
        return df.drop("month") if self.time else df

    def _month_folders(self, version: TableVersion) -> set[date]:
        partition_values = (
            name.partition(_MONTH_PARTITION_PREFIX)[2]
            for name in list_directory(self.spark, f"{self.path}/{version.folder}")
        )
        return {
            date.fromisoformat(value)
            for value in partition_values
            if value[:1].isdigit()
        }

    def _months_in(self, versions: list[TableVersion]) -> set[date]:
        if not versions:
            return set()
        return set(
            self._load(versions)
            .selectExpr(f"collect_set({month_of(self.time)})")
            .first()[0]
        )

    def _begun(self) -> list[TableVersion]:
        matches = (
            _VERSION_FOLDER_PATTERN.fullmatch(name)
            for name in list_directory(self.spark, self.path)
        )
        return sorted(
            (
                TableVersion(int(match[1]), match[2], match[3])
                for match in matches
                if match
            ),
            reverse=True,
        )

    def _finished(self) -> Iterator[TableVersion]:
        return (
            version
            for version in self._begun()
            if exists(self.spark, f"{self.path}/{version.folder}/_SUCCESS")
        )

    def _write(self, df: DataFrame, kind: str, label: str | None) -> DataFrame:
        version = TableVersion(
            max((existing.number for existing in self._begun()), default=0) + 1,
            kind,
            label,
        )
        version_path = f"{self.path}/{version.folder}"
        if kind == FOLD or (kind == FULL and self.by_month):
            sort_cols = sorted(self.key, key=lambda name: name == self.time)
            if "month" not in df.columns:
                df = df.selectExpr("*", f"{month_of(self.time)} AS month").hint(
                    "rebalance", "month"
                )
            writer = build_compressed_writer(
                df.sortWithinPartitions("month", *sort_cols)
            ).partitionBy("month")
        else:
            writer = build_compressed_writer(df)
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(version_path)
        if (
            kind == FULL
            and self.by_month
            and not any(
                _MONTH_PARTITION_PREFIX in name
                for name in list_directory(self.spark, version_path)
            )
        ):
            # An empty partitioned write produces no data files, so write an empty file to preserve the schema.
            df.limit(0).write.mode("append").parquet(version_path)
        logger.info("Wrote %s", version_path)
        self._schemas = ({} if kind == FULL else self._schemas) | {
            version.folder: df.schema
        }
        return self._without_month(self._load([version]))

    def _load(self, versions: Sequence[TableVersion]) -> DataFrame:
        reader = self.spark.read
        if schema := self._schemas.get(versions[-1].folder):
            reader = reader.schema(schema)
        return reader.parquet(
            *(f"{escape_glob(self.path)}/{version.folder}" for version in versions)
        )


def _get_uncompacted_patches(versions: Sequence[TableVersion]) -> list[TableVersion]:
    """Return the patches that have not been compacted yet, oldest first."""
    return list(takewhile(lambda version: version.kind == PATCH, reversed(versions)))[
        ::-1
    ]
