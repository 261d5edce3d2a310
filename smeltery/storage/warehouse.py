"""The warehouse: tables organized into layers under one root directory."""

from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from smeltery import schemas
from smeltery.storage import catalog
from smeltery.storage.folders import Folder, VersionedFolder
from smeltery.storage.orders import OrderTable
from smeltery.storage.scratch import scratch_folder
from smeltery.storage.tables import StoredTable

# The three medallion layers, plus ops for quarantine tables, check results and streaming state.
LAYERS = ("bronze", "silver", "gold", "ops")


class Warehouse:
    """Open the warehouse under `root`, creating it if it does not exist.

    The file system is the source of truth, so another session can open the same root. If `name`
    is set, tables and views are also registered in the catalog, e.g. `<name>_gold.fact_sales`.
    """

    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        self.spark = spark
        self.name = name and catalog.validate_name(name)
        self._generations = VersionedFolder(Folder(spark, root))
        self._home = self._generations.current() or self._generations.start_empty()
        if self.name:
            for layer in LAYERS:
                location = self._generations.folder / f"managed/{layer}"
                catalog.create_namespace(spark, self.namespace(layer), location.path)

    @classmethod
    def scratch(cls, spark: SparkSession, in_catalog: bool = False) -> Self:
        """Create a temporary warehouse in the shared scratch directory for ad hoc runs."""
        name = f"scratch_{uuid4().hex[:12]}" if in_catalog else None
        return cls(spark, scratch_folder(spark, "warehouse").path, name)

    def reset(self) -> None:
        """Drop all tables and views, and reset the streaming checkpoints.

        No files are deleted; the old directories are listed by `superseded_folders`.
        """
        if self.name:
            catalog.clear_namespaces(self.spark, map(self.namespace, LAYERS))
        self._home = self._generations.start_empty()

    def namespace(self, layer: str) -> str:
        """Return the layer's catalog namespace."""
        if not self.name:
            raise ValueError("a warehouse needs a name to appear in the catalog")
        return f"{self.name}_{layer}"

    def catalog_name(self, layer: str, name: str) -> str:
        """Return the qualified name of a table or view."""
        return f"{self.namespace(layer)}.{name}"

    def scan_table(self, layer: str, name: str) -> DataFrame:
        """Read a table or view through the catalog."""
        return self.spark.table(self.catalog_name(layer, name))

    def table(self, layer: str, name: str, schema: StructType) -> StoredTable:
        """Return a handle to a table in the given layer. The table need not exist yet."""
        if layer not in LAYERS:
            raise ValueError(f"layer must be one of {LAYERS}, not {layer!r}")
        folder = self._home / f"{layer}/{catalog.validate_name(name)}"
        table_class = OrderTable if name == schemas.SALES else StoredTable
        return table_class(folder, schema, self.name and self.catalog_name(layer, name))

    def bronze(self, name: str) -> StoredTable:
        """Return one of the six raw tables."""
        return self.table("bronze", name, schemas.BRONZE[name])

    def silver(self, name: str) -> StoredTable:
        """Return one of the six cleansed tables."""
        return self.table("silver", name, schemas.SILVER[name])

    def store(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and read it back."""
        table = self.table(layer, name, df.schema)
        table.full_refresh(df)
        return table.read()

    def checkpoint_path(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, which is reset along with its target tables."""
        return (self._home / f"checkpoints/{catalog.validate_name(stream_name)}").path

    def superseded_folders(self) -> list[str]:
        """List directories superseded by reloads and resets, for a retention policy to expire."""
        stale_folders = self._generations.superseded()
        for layer_folder in (self._home / layer for layer in LAYERS):
            for table_name in layer_folder.names():
                stale_folders += VersionedFolder(layer_folder / table_name).superseded()
        return [folder.path for folder in stale_folders]
