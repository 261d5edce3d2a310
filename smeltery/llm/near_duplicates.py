"""Near-duplicate detection with bottom-k MinHash sketches.

1. Hash each document's shingles with a single hash function and keep the k smallest values as its
   sketch. Documents with identical shingle sets share a node, so exact duplicates add no more work.
2. Build an inverted index on the sketch values. Similar sets share most of these values, so each
   node can omit its most frequent ones. This stops boilerplate from producing long posting lists.
3. Pick the most central node of each posting list as its hub. Lists with the same hub form a
   neighbourhood, so any two nodes that share a posting list also share a neighbourhood.
4. Within each neighbourhood, estimate similarity from the sketch of the union. Only nodes with a
   candidate match have their texts fetched and are verified on their full shingle sets.
5. Tasks emit spanning trees instead of all pairs, and Spark merges them into connected components.

Sketches are too coarse to distinguish large groups of texts that share a template or derive from
one original. Nodes in oversized neighbourhoods are therefore re-indexed on their full shingle sets,
which groups only the nodes that could match.

Neighbourhoods are split into blocks to bound the input of each task. Every block is first compared
with the hub, which resolves large clusters of near-duplicates in linear time. Only nodes not linked
to the hub are then compared with the other blocks, tile by tile, so no size cap is needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnull,
    monotonically_increasing_id,
    struct,
)

from smeltery.llm.frames import (
    document_key,
    alias_columns,
    prefilter_by_keys,
    split_by_keys,
    unique_column_name,
    with_struct_fields,
)
from smeltery.llm.neighbourhoods import (
    BLOCK_WEIGHT,
    build_exact_index,
    link_members,
    neighbourhoods,
    build_sketch_index,
    split_oversized_neighbourhoods,
)
from smeltery.llm.sketches import SimilarityConfig
from smeltery.llm.tasks import batch_udf
from smeltery.operators.components import connected_components
from smeltery.operators.skew import join_summary
from smeltery.storage.scratch import materialize

_DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each input row.

    The component id is the smallest id in the row's connected component, and a row is kept if that
    is its own id. `block_weight` is the approximate number of shingles a task holds per block.

    Null texts and texts without words never match. Long texts are not truncated. There is one
    output row per input row, so duplicate rows are preserved; rows with the same id but different
    texts are separate documents. A component id is null only if the component has no non-null id.
    Empty input gives empty output, and other columns are ignored.
    """
    classified = _assign_components(
        docs, similarity, id_column, text_column, block_weight
    )
    component_ids = classified.groupBy("class").agg(
        F.min("doc_id").alias("component_id")
    )
    is_kept = col("doc_id").eqNullSafe(col("component_id"))
    return join_summary(classified, component_ids, ["class"]).select(
        "doc_id", "n_shingles", "component_id", is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each component, with its columns unchanged.

    Exactly one row is kept even if ids tie or rows are duplicated. Rows without words are always
    kept. See `find_near_duplicates` for other edge cases.
    """
    key = document_key(id_column, text_column)
    classified = _assign_components(
        docs, similarity, id_column, text_column, BLOCK_WEIGHT
    )
    sort_key = struct(isnull("doc_id").alias("last"), *key)
    key_counts = classified.groupBy("class", *key).count()
    groups = key_counts.groupBy("class").agg(
        F.min(sort_key).alias("first"), F.sum("count").alias("rows")
    )
    grouped = join_summary(key_counts, groups.where("rows > 1"), ["class"])
    flagged = grouped.withColumn("stays", sort_key.eqNullSafe(col("first")))
    duplicate_keys = materialize(
        flagged.where("NOT stays OR count > 1").select(*key, "stays"), "surplus"
    )
    (_, unique_rows), tied_keys = split_by_keys(
        docs, key, duplicate_keys
    ), duplicate_keys.where("stays")
    if tied_keys.isEmpty():
        return unique_rows
    (tied_rows, _), key_column = split_by_keys(
        docs, key, tied_keys
    ), unique_column_name(docs, "_key")
    deduplicated = tied_rows.withColumn(
        key_column, struct(*alias_columns(key))
    ).dropDuplicates([key_column])
    return unique_rows.union(deduplicated.drop(key_column))


def _assign_components(
    docs: DataFrame,
    similarity: SimilarityConfig,
    id_column: str,
    text_column: str,
    block_weight: int,
) -> DataFrame:
    """Return each row's key, `n_shingles` and a `class` id identifying its connected component."""
    texts = docs.select(
        *alias_columns(document_key(id_column, text_column)),
        col(text_column).alias("text")
    )
    schema = "n_shingles long, fingerprint binary, hashes array<long>"
    sketch_udf = batch_udf(docs.sparkSession, similarity.sketch, schema)
    sketches = with_struct_fields(texts, sketch_udf(col("text"))).drop("text")
    sketches = materialize(
        sketches.withColumn("node", monotonically_increasing_id()), "sketches"
    )

    nodes = sketches.where("n_shingles > 0")
    exact_duplicates = _copies(nodes)
    links = _find_verified_links(
        nodes, exact_duplicates, texts, similarity, block_weight
    )
    components = connected_components(links, "node", "root").toDF("root", "component")
    with_roots = sketches.join(exact_duplicates, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    classified = join_summary(with_roots, components, ["root"], "left").select(
        *_DOCUMENT_KEY_COLUMNS,
        "n_shingles",
        coalesce("component", "root").alias("class")
    )
    return materialize(classified, "classes")


def _copies(nodes: DataFrame) -> DataFrame:
    """Map each duplicate `node` to its `root`, the smallest node with the same shingle set."""
    fingerprints = nodes.select("fingerprint", "node")
    roots = fingerprints.groupBy("fingerprint").agg(
        F.min("node").alias("root"), count("*").alias("rows")
    )
    duplicates = join_summary(fingerprints, roots.where("rows > 1"), ["fingerprint"])
    return materialize(
        duplicates.where("node != root").select("node", "root"), "copies"
    )


def _find_verified_links(
    nodes: DataFrame,
    exact_duplicates: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_weight: int,
) -> DataFrame:
    """Return verified (`node`, `root`) links spanning each component of distinct shingle sets."""
    sketches = nodes.select("node", "n_shingles", "hashes")
    node_key = {"node": col("node")}
    _, distinct_sketches = split_by_keys(sketches, node_key, exact_duplicates)
    members = neighbourhoods(build_sketch_index(distinct_sketches, similarity))
    oversized, regular = split_oversized_neighbourhoods(members, block_weight)

    regular_sketches, _ = split_by_keys(sketches, node_key, regular)
    estimated_links = link_members(
        regular, materialize(regular_sketches, "listed"), similarity, block_weight
    )
    candidates = estimated_links.select(
        "hub", explode(array("hub", "node", "root")).alias("node")
    )
    candidates = materialize(candidates.distinct(), "suspects")
    to_verify = candidates if oversized is None else candidates.union(oversized)
    node_texts = _lookup_node_texts(
        nodes.join(to_verify.select("node").distinct(), "node"), texts
    )
    if oversized is not None:
        shingle_udf = batch_udf(
            nodes.sparkSession, similarity.shingle_column, "array<long>"
        )
        sets = node_texts.join(oversized.select("node").distinct(), "node")
        sets = materialize(
            sets.select("node", "n_shingles", shingle_udf("text").alias("hashes")),
            "sets",
        )
        candidates = candidates.union(
            neighbourhoods(build_exact_index(sets, similarity))
        ).distinct()
    return link_members(candidates, node_texts, similarity, block_weight)


def _lookup_node_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    node_keys = materialize(
        nodes.select("node", "n_shingles", *_DOCUMENT_KEY_COLUMNS), "wanted"
    )
    prefiltered, _ = prefilter_by_keys(
        texts, {name: col(name) for name in _DOCUMENT_KEY_COLUMNS}, node_keys
    )
    matched = join_summary(prefiltered, node_keys, _DOCUMENT_KEY_COLUMNS).select(
        "node", "n_shingles", "text"
    )
    return materialize(matched.distinct(), "texts")
