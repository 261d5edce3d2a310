"""Merge-on-read order line table that upserts whole orders without rewriting existing data.

Each delivery (an incremental batch) is appended as a delta alongside the table's current version,
and superseded lines are filtered out at read time. While deltas exist, the table's catalog entry
is a view that applies the same merge. A full refresh starts a new version with no deltas.

Most orders in the base load are never resent. A bitmap of the hashed order numbers in the deltas
acts as a Bloom filter: non-matching lines skip the shuffle, and only possible matches are joined
on the order number.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from smeltery.functions.text import match_key_sql
from smeltery.schemas import INT, LOADED_AT, TIMESTAMP, extend_schema
from smeltery.storage import catalog
from smeltery.storage.folders import Folder
from smeltery.storage.tables import StoredTable

# The bitmap is broadcast, so it is capped at this many 64-bit words regardless of delta size.
_BITMAP_WORDS = 1 << 20
# Label for a full load without `extracted_at`, whose lines never take precedence over a delta.
_UNDATED_PART = "full-undated"


@dataclass(frozen=True)
class OrderTable(StoredTable):
    """A table of order lines, with delta lines versioned by the `extracted_at` metadata column."""

    def full_refresh(self, rows: DataFrame, label: str | None = None) -> None:
        """Overwrite all lines. The default label records whether they include `extracted_at`."""
        default_label = "full" if "extracted_at" in rows.columns else _UNDATED_PART
        super().full_refresh(rows, default_label if label is None else label)

    def deliver(self, lines_df: DataFrame) -> None:
        """Upsert the latest version of each order in `lines_df`, unless a newer one is stored.

        Lines with a null order number replace only their own duplicates from earlier deltas.
        Deltas can therefore be replayed or arrive out of order. No existing line is read or
        rewritten.
        """
        version = self._versions.current() or self._versions.start_empty()
        delta_table = self._deliveries(version)
        delta_id = len(delta_table.parts()) + 1
        delta_table.append_rows(
            lines_df.withColumn("delivery", lit(delta_id)), f"delivery-{delta_id}"
        )
        self._register(version)

    def compact(self) -> None:
        """Merge the deltas into the base table so that reads are plain scans again."""
        if self._has_deliveries(self._versions.current()):
            timestamped_table = self.with_bookkeeping(extracted_at=TIMESTAMP)
            timestamped_table.full_refresh(timestamped_table.read())

    def read(self, labels: list[str] | None = None) -> DataFrame:
        """Return the current lines or, given `labels`, the unmerged lines of those writes."""
        version = self._versions.current()
        if labels is not None or not self._has_deliveries(version):
            return super().read(labels)
        query = self._current_lines_sql(
            "{loaded}", "{delivered}", self._stored_schema.names
        )
        delta_df = self._deliveries(version).read()
        return self.spark.sql(query, loaded=self._loaded.read(), delivered=delta_df)

    def is_undated(self) -> bool:
        """Return whether the table contains only a full load written without `extracted_at`."""
        return self.parts() == [_UNDATED_PART] and not self._has_deliveries(
            self._versions.current()
        )

    def stored_lines(self) -> DataFrame:
        """Scan all base and delta lines, including superseded ones. Unlike `read`, never merges."""
        lines_df = self._loaded.read()
        version = self._versions.current()
        if self._has_deliveries(version):
            lines_df = lines_df.unionByName(
                self._deliveries(version).read().drop("delivery")
            )
        return lines_df

    def _register(self, version: Folder) -> None:
        if not (self.catalog_name and self._has_deliveries(version)):
            return super()._register(version)
        sources = [self._loaded, self._deliveries(version)]
        for source in sources:
            source.attach()
        source_names = (source.catalog_name for source in sources)
        query = self._current_lines_sql(*source_names, self.schema.names)
        catalog.replace_with_view(self.spark, self.catalog_name, query)

    @property
    def _loaded(self) -> StoredTable:
        schema = extend_schema(self.schema, extracted_at=TIMESTAMP)
        return StoredTable(
            self.folder, schema, self.catalog_name and f"{self.catalog_name}_loaded"
        )

    def _deliveries(self, version: Folder) -> StoredTable:
        name = self.catalog_name and f"{self.catalog_name}_delivered"
        return StoredTable(
            version / "_deliveries",
            extend_schema(self._loaded.schema, delivery=INT),
            name,
        )

    def _has_deliveries(self, version: Folder | None) -> bool:
        return version is not None and bool(self._deliveries(version).parts())

    def _current_lines_sql(
        self, loaded: str, delivered: str, columns: list[str]
    ) -> str:
        select_list = ", ".join(columns)
        order_key = match_key_sql("sls_ord_num")
        dedupe_columns = ", ".join(
            name for name in self._loaded.schema.names if name != LOADED_AT
        )
        word_index = f"pmod(shiftright(xxhash64({order_key}), 6), {_BITMAP_WORDS})"
        bit_mask = f"shiftleft(1L, int(xxhash64({order_key}) & 63))"
        timestamped_lines_sql = f"SELECT * FROM {delivered}"
        if self.parts() != [_UNDATED_PART]:
            timestamped_lines_sql += (
                f" UNION ALL SELECT *, 0 FROM {loaded} WHERE extracted_at IS NOT NULL"
            )
        return f"""
            WITH sent AS (
                SELECT *, {order_key} AS number, struct(extracted_at, delivery) AS turn,
                    if(sls_ord_num IS NULL, struct({dedupe_columns}), NULL) AS loose
                FROM ({timestamped_lines_sql})
            ), latest AS (
                SELECT number, loose, max(turn) AS turn FROM sent GROUP BY number, loose
            ), bitmap AS (
                SELECT {word_index} AS word, bit_or({bit_mask}) AS bits
                FROM sent WHERE number IS NOT NULL GROUP BY ALL
            ), screened AS (
                SELECT /*+ BROADCAST(bitmap) */ {select_list}, coalesce(bits, 0) & {bit_mask} != 0 AS suspect
                FROM {loaded} LEFT JOIN bitmap ON {word_index} = word
                WHERE extracted_at IS NULL
            )
            SELECT {select_list} FROM screened WHERE NOT suspect
            UNION ALL
            SELECT {select_list}
            FROM screened LEFT ANTI JOIN (
                SELECT DISTINCT number FROM sent WHERE number IS NOT NULL
            ) ON {order_key} <=> number
            WHERE suspect
            UNION ALL
            SELECT {select_list}
            FROM sent LEFT SEMI JOIN latest
                ON sent.number <=> latest.number AND sent.loose <=> latest.loose
                AND sent.turn = latest.turn
        """
