"""Read access to bronze, silver and gold that decouples checks and reports from storage."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import cache, cached_property, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from smeltery import schemas
from smeltery.plans.gold import DIMENSIONS, LazyStarSchema, Star
from smeltery.plans.model import GoldModel
from smeltery.plans.silver import TRANSFORMS
from smeltery.session import run_in_parallel
from smeltery.sources.extracts import EXTRACT_LOAD_TIME, read_extract
from smeltery.storage.warehouse import Warehouse


@dataclass(frozen=True)
class Layers:
    """Layer readers. `bronze` and `silver` take a table name; gold is built lazily from silver."""

    spark: SparkSession
    bronze: Callable[[str], DataFrame]
    silver: Callable[[str], DataFrame]
    as_of: datetime

    @classmethod
    def of_extracts(
        cls, spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_LOAD_TIME
    ) -> Self:
        """Read a directory of typed extracts as bronze and derive silver on the fly."""
        bronze = cache(partial(read_extract, spark, data_dir))
        silver = cache(lambda table: TRANSFORMS[table](bronze(table), as_of))
        return cls(spark, bronze, silver, as_of)

    @classmethod
    def of_warehouse(cls, warehouse: Warehouse, as_of: datetime | None = None) -> Self:
        """Read a warehouse's stored tables, each as of its first access."""
        bronze = cache(lambda table: warehouse.bronze(table).read())
        silver = cache(lambda table: warehouse.silver(table).read())
        return cls(warehouse.spark, bronze, silver, as_of or datetime.now())

    def dimension(self, model: GoldModel, gap_free: bool = True) -> DataFrame:
        """Build a dimension with its surrogate keys."""
        return model.build(*map(self.silver, model.inputs), gap_free=gap_free)

    @cached_property
    def dimensions(self) -> list[DataFrame]:
        """The customer and product dimensions, built in parallel."""
        return run_in_parallel(self.spark, self.dimension, DIMENSIONS)

    @cached_property
    def star(self) -> Star:
        """The gold layer as a star schema."""
        return Star.from_lines(self.silver(schemas.SALES), *self.dimensions)

    @cached_property
    def wide_star(self) -> Star:
        """The same rows as `star`, with a join strategy optimized for writing all of `sales`."""
        return Star.from_lines(self.silver(schemas.SALES), *self.dimensions, wide=True)

    @cached_property
    def unsorted_star(self) -> Star:
        """The same rows with arbitrary surrogate keys, cheaper for reports that omit the keys."""
        dimensions = run_in_parallel(
            self.spark, partial(self.dimension, gap_free=False), DIMENSIONS
        )
        return LazyStarSchema(self.silver(schemas.SALES), *dimensions)
