"""Parquet tables with atomic writes."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from smeltery.schemas import extend_schema
from smeltery.session import create_literal_df
from smeltery.storage import catalog
from smeltery.storage.folders import Folder, VersionedFolder


@dataclass(frozen=True)
class StoredTable:
    """A table with a declared schema, stored as `<folder>/<version>/<part>/*.parquet`.

    Each write adds one part. A writer that labels its part can check after a restart whether the
    write was committed. A table supports one writer at a time and any number of readers.
    """

    folder: Folder
    schema: StructType
    catalog_name: str | None = None
    bookkeeping: dict[str, DataType] = field(default_factory=dict)

    @property
    def spark(self) -> SparkSession:
        """The SparkSession used to read and write the table."""
        return self.folder.spark

    def with_bookkeeping(self, **columns: DataType) -> Self:
        """Return the same table with extra metadata columns that are hidden from the catalog.

        These columns are null for rows that were written without them.
        """
        return replace(self, bookkeeping=columns)

    def read(self, labels: Sequence[str] | None = None) -> DataFrame:
        """Return a snapshot of all rows, or of the labeled parts, unaffected by later writes."""
        version = self._versions.current()
        if version is None or (labels is not None and not labels):
            return create_literal_df(self.spark, [], self._stored_schema)
        folders = (
            [_part_folder(version, label) for label in labels] if labels else [version]
        )
        reader = self.spark.read.schema(self._stored_schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(folder.path for folder in folders))

    def parts(self) -> list[str]:
        """Return the labels of the committed writes in the current version."""
        version = self._versions.current()
        return (
            [name for name in version.names() if name[0] not in "_."] if version else []
        )

    def holds(self, label: str) -> bool:
        """Return whether the current version contains a committed write with this label."""
        version = self._versions.current()
        return version is not None and _part_folder(version, label).exists()

    def truncate(self) -> None:
        """Create an empty table, replacing any existing one."""
        self._register(self._versions.start_empty())

    def attach(self) -> None:
        """Register the table in the catalog, creating it empty if it does not exist on disk."""
        self._register(self._versions.current() or self._versions.start_empty())

    def full_refresh(self, rows: DataFrame, label: str = "full") -> None:
        """Overwrite the table. `rows` may safely be derived from the table itself."""
        with self._versions.writing() as version:
            self._write(rows, _part_folder(version, label))
        self._register(version)

    def append_rows(self, rows: DataFrame, label: str | None = None) -> None:
        """Append rows, matching columns by name. Skip the write if `label` is already committed."""
        version = self._versions.current() or self._versions.start_empty()
        part_folder = _part_folder(version, label or f"added-{uuid4().hex}")
        if not part_folder.exists():
            # Spark's readers skip names that start with an underscore.
            staging_folder = version / f"_pending-{uuid4().hex}"
            self._write(rows, staging_folder)
            staging_folder.rename(part_folder)
        self._register(version)

    @property
    def _versions(self) -> VersionedFolder:
        return VersionedFolder(self.folder)

    @property
    def _stored_schema(self) -> StructType:
        return extend_schema(self.schema, **self.bookkeeping)

    def _write(self, rows: DataFrame, folder: Folder) -> None:
        # Every version stays on disk until it is expired, so use zstd for its compression ratio.
        self._conform(rows).write.parquet(folder.path, compression="zstd")

    def _conform(self, rows: DataFrame) -> DataFrame:
        expected = {column.simpleString() for column in self._stored_schema}
        actual = {column.simpleString() for column in rows.schema}
        if actual != expected:
            raise ValueError(
                f"rows do not fit {self.folder.path}: "
                f"missing {sorted(expected - actual)}, unexpected {sorted(actual - expected)}"
            )
        return rows.select(*self._stored_schema.names)

    def _register(self, version: Folder) -> None:
        if self.catalog_name:
            catalog.register_external_table(
                self.spark, self.catalog_name, self.schema, version.path
            )


def _part_folder(version: Folder, label: str) -> Folder:
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", label):
        raise ValueError(
            f"label {label!r} must be letters and digits, with any _ or - after them"
        )
    return version / label
