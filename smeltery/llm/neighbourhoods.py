"""Candidate generation for set similarity joins, and comparison in blocks of bounded size.

Each node has a `node` id, `n_shingles` and ascending `hashes`. If at most m of a node's hashes can
be missing from a matching node, the rarest hash they share is among its m + 1 rarest. Only those
hashes need to be indexed (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from smeltery.llm.sketches import SimilarityConfig, Tile
from smeltery.llm.tasks import map_batches, iter_sorted_groups
from smeltery.operators.skew import join_summary, split_large_groups
from smeltery.storage.scratch import materialize

# Blocks are sized by weight. A node's weight is its shingle count plus this fixed overhead, which
# bounds the number of nodes per block.
_NODE_WEIGHT = 1 << 10
BLOCK_WEIGHT = 1 << 20
# Blocks compared with the hub are smaller, because they are shuffled only once.
_HUB_BLOCKS_PER_BLOCK = 8

_TILE_KEY_COLUMNS = ["hub", "row", "column"]
_PLACEMENT_COLUMNS = ["hub", "node", "weight", "blocks", "root"]


def build_sketch_index(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build a prefix-filtered inverted index on the sketch values."""
    max_differing = expr(
        f"n_shingles * {100 - similarity.percent} div {similarity.percent}"
    )
    max_missing = least(max_differing, lit(similarity.max_mismatches))
    return materialize(
        _select_rarest_values(sketches, max_missing).select(
            "value", "centrality", "node"
        ),
        "lists",
    )


def build_exact_index(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build an inverted index on full shingle sets, with fewer entries and no false negatives.

    If a value is the rarest that two sets share, their overlap is limited to it and more frequent
    values. An entry is pruned if that bound is too low even for the smallest set on its list.
    """
    max_missing = expr(f"n_shingles * {100 - similarity.percent} div 100")
    entries = materialize(_select_rarest_values(shingle_sets, max_missing), "lists")
    min_sizes = entries.groupBy("value").agg(F.min("n_shingles").alias("smallest"))
    can_match = similarity.allows(
        col("place").cast("long"), expr("n_shingles + smallest")
    )
    return materialize(
        join_summary(entries, min_sizes, ["value"]).where(can_match), "lists"
    )


def neighbourhoods(entries: DataFrame) -> DataFrame:
    """Return the distinct (`hub`, `node`) pairs of all posting lists with more than one node.

    The hub of a posting list is its most central node.
    """
    hubs = entries.groupBy("value").agg(
        F.max(struct("centrality", "node"))["node"].alias("hub"),
        count("*").alias("length"),
    )
    members = join_summary(entries, hubs.where("length > 1"), ["value"]).select(
        "hub", "node"
    )
    return materialize(members.distinct(), "neighbourhoods")


def split_oversized_neighbourhoods(
    members: DataFrame, block_weight: int
) -> tuple[DataFrame | None, DataFrame]:
    """Split members into those of neighbourhoods larger than a block (or None) and the rest."""
    regular, oversized = split_large_groups(
        members, "hub", block_weight // _NODE_WEIGHT
    )
    if oversized is None:
        return None, regular
    return materialize(oversized, "crowded"), materialize(regular, "ordinary")


def link_members(
    members: DataFrame,
    contents: DataFrame,
    similarity: SimilarityConfig,
    block_weight: int,
) -> DataFrame:
    """Return spanning trees of the links within each neighbourhood, as `hub`, `node` and `root`.

    `contents` holds each node's sketch in `hashes` for estimated links, or `text` for exact links.
    """
    compare = partial(_compare_tiles, contents=contents, similarity=similarity)
    n_shingles = lit(0)
    if "text" in contents.columns:
        members = materialize(
            members.join(contents.select("node", "n_shingles"), "node"), "members"
        )
        n_shingles = col("n_shingles")
    members = members.withColumn("weight", n_shingles + _NODE_WEIGHT)
    block_counts = members.groupBy("hub").agg(
        _block_count(lit(True), block_weight / _HUB_BLOCKS_PER_BLOCK).alias("blocks")
    )
    own_block = array(pmod(xxhash64("node"), col("blocks")))
    hub_blocks = when(col("node") == col("hub"), sequence(lit(0), col("blocks") - 1))
    placed = join_summary(members, block_counts, ["hub"])
    placed = placed.withColumn("block", explode(hub_blocks.otherwise(own_block)))
    placed = placed.withColumns(
        {"root": placed.node, "row": placed.block, "column": placed.block}
    )
    first_pass = materialize(compare(placed), "met")
    links = first_pass.where("node != root").select("hub", "node", "root")

    multi_block = first_pass.where("blocks > 1 AND node != hub")
    is_unresolved = col("root") != col("hub")
    if multi_block.where(is_unresolved).isEmpty():
        return links
    # Nodes not linked to the hub go in the first blocks. Only those blocks get a row of tiles.
    grid_sizes = multi_block.groupBy("hub").agg(
        _block_count(is_unresolved, block_weight).alias("rows"),
        _block_count(~is_unresolved, block_weight).alias("settled"),
    )
    node_hash = xxhash64("node")
    n_rows = col("rows")
    n_resolved_blocks = col("settled")
    block = when(is_unresolved, pmod(node_hash, n_rows)).otherwise(
        n_rows + pmod(node_hash, n_resolved_blocks)
    )
    partner_blocks = sequence(
        lit(0), when(is_unresolved, n_rows + n_resolved_blocks).otherwise(n_rows) - 1
    )
    placed = join_summary(
        multi_block, grid_sizes.where(n_rows > 0), ["hub"]
    ).withColumn("block", block)
    placed = placed.withColumn("partner", explode(partner_blocks)).withColumns(
        {"row": least("block", "partner"), "column": greatest("block", "partner")}
    )
    return links.union(
        compare(placed).where("node != root").select("hub", "node", "root")
    )


def _select_rarest_values(nodes: DataFrame, max_missing: Column) -> DataFrame:
    """Return each `value` among a node's `max_missing` + 1 rarest that another node also has.

    `place` is the value's rank within the node, most frequent first. `centrality` is the node's
    total overlap with all nodes.
    """
    n_skipped = (size("hashes") - max_missing - 1).alias("spare")
    values = nodes.select("node", "n_shingles", n_skipped, "hashes")
    values = values.withColumn("value", explode("hashes")).drop("hashes")
    shared_values = values.groupBy("value").count().where("count > 1")
    node_window = Window.partitionBy("node")
    ranked = join_summary(values, shared_values, ["value"]).withColumns(
        {
            "place": row_number().over(node_window.orderBy(desc("count"), "value")),
            "centrality": F.sum("count").over(node_window),
        }
    )
    return ranked.where("place > spare").drop("spare", "count")


def _block_count(condition: Column, block_weight: float) -> Column:
    """Return an aggregate for the number of blocks needed by the nodes matching `condition`."""
    total_weight = F.sum(when(condition, col("weight")).otherwise(0))
    return least(ceil(total_weight / block_weight), count_if(condition))


def _compare_tiles(
    placed: DataFrame, contents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    projected = placed.select(
        *(col(name).cast("long") for name in _PLACEMENT_COLUMNS),
        "row",
        "column",
        "block",
    )
    tiled = join_summary(projected, contents, ["node"]).repartition(*_TILE_KEY_COLUMNS)
    hub_first = tiled.sortWithinPartitions(
        *_TILE_KEY_COLUMNS, col("node") != col("hub"), "block", "node"
    )
    schema = ", ".join(f"{name} long" for name in _PLACEMENT_COLUMNS)
    return map_batches(hub_first, partial(_merge_roots, similarity), schema)


def _merge_roots(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge the roots of linked nodes in each tile, preferring the hub if it is one of them."""

    def add_shingle_hashes(batch: pa.RecordBatch) -> pa.RecordBatch:
        if "text" not in batch.schema.names:
            return batch
        return batch.append_column("hashes", similarity.shingle_column(batch["text"]))

    for (hub, row, column), tile_batches in iter_sorted_groups(
        map(add_shingle_hashes, batches), _TILE_KEY_COLUMNS
    ):
        nodes = pa.concat_batches(list(tile_batches))
        is_exact = "text" in nodes.schema.names
        tile = Tile(
            similarity, nodes["hashes"], nodes["n_shingles"].to_numpy(), is_exact
        )
        roots = nodes["root"].to_numpy().copy()
        n_row_nodes = np.count_nonzero(nodes["block"].to_numpy() == row)
        for member in range(n_row_nodes):
            start = member + 1 if row == column else n_row_nodes
            candidates = start + np.flatnonzero(roots[start:] != roots[member])
            if len(candidates) and len(linked := tile.linked(member, candidates)):
                merged_roots = np.append(roots[linked], roots[member])
                roots[np.isin(roots, merged_roots)] = (
                    hub if hub in merged_roots else merged_roots.min()
                )
        yield nodes.select(_PLACEMENT_COLUMNS[:-1]).append_column(
            "root", pa.array(roots)
        )
