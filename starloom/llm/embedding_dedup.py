"""Near-duplicate embedding detection using one HNSW graph per shard.

Identical vectors collapse into one node, and nodes are hash-partitioned into shards so large clusters cause no skew.
Each shard's graph is built once and staged. A task then takes a pair of shards, queries each graph with the other
shard's vectors, and returns link counts and a spanning forest instead of all pairs. Every vector queries every
shard, so the cost is O(vectors * shards): make shards as large as task memory allows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    expr,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from starloom.functions.columns import fill_null, total
from starloom.llm.components import (
    find_component_roots,
    union_components,
    with_components,
    with_nodes,
)
from starloom.llm.hnsw import HnswIndex
from starloom.llm.range_search import (
    SearchSettings,
    Shard,
    search_with_recall_audit,
    find_similar_pairs,
    normalize_vectors,
)
from starloom.llm.rows import join_lookup_table, row_key
from starloom.sources.scratch import stage

# Target shard size, counting vector elements and neighbour ids. A task needs about 60 bytes per value.
VALUES_PER_SHARD = 6_000_000
MIN_SHARDS = 3
MAX_TASKS = 100_000

_FOREST_SCHEMA = "node long, root long, n_links long, recall double, beam long"


def find_similar_embeddings(
    embeddings: DataFrame,
    settings: SearchSettings = SearchSettings(),
    shard_values: int = VALUES_PER_SHARD,
) -> DataFrame:
    """Return ``n_links``, ``component_id``, ``kept`` and ``component_size`` for each row (``vec_id``, ``embedding``).

    Linked vectors have a cosine similarity at or above the threshold, in double precision. ``component_id`` is the
    smallest ``vec_id`` in the connected component, and ``kept`` flags the rows with that id. ``audit_recall`` is
    the minimum recall and ``audit_beam`` the maximum beam width across all searches.

    Null, empty and all-zero vectors, and those with a null or non-finite element, are never linked, nor are
    vectors of different dimensions. Duplicate rows are linked like any identical vectors. ``component_id``
    is null only if every id in the component is null. Other columns are ignored.
    """
    vector = col("embedding")
    is_valid = forall(vector, lambda value: F.abs(value) < math.inf) & exists(
        vector, lambda value: value != 0
    )
    fingerprint = when(
        is_valid,
        struct(xxhash64(vector).alias("low"), xxhash64(lit(1), vector).alias("high")),
    )
    id_cols = monotonically_increasing_id().alias("row"), row_key(
        "vec_id", "embedding"
    ).alias("key")
    rows_df = with_nodes(
        stage(embeddings.select(*id_cols, fingerprint.alias("fingerprint"), vector))
    )
    nodes_df = rows_df.filter("row = node AND fingerprint IS NOT NULL").select(
        "node",
        "copies",
        vector,
        size(vector).alias("length"),
        col("fingerprint.low").alias("draw"),
    )
    total_values = nodes_df.agg(total(col("length") + 2 * settings.degree)).first()[0]
    forest_df = stage(
        _search_all_shards(
            nodes_df, max(MIN_SHARDS, math.ceil(total_values / shard_values)), settings
        )
    )

    min_recall, max_beam = forest_df.agg(
        fill_null(F.min("recall"), 1.0), fill_null(F.max("beam"), settings.beam)
    ).first()
    roots_df = find_component_roots(
        forest_df.filter("node != root").select(
            col("node").alias("a"), col("root").alias("b")
        )
    )
    link_counts_df = stage(
        forest_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    )
    return join_lookup_table(
        with_components(rows_df.select("key", "node", "copies"), roots_df),
        link_counts_df,
        "node",
    ).select(
        col("key.id").alias("vec_id"),
        (fill_null("n_links", 0) + col("copies") - 1).alias("n_links"),
        col("first_key.id").alias("component_id"),
        col("key.id").eqNullSafe(col("first_key.id")).alias("kept"),
        "component_size",
        lit(min_recall).alias("audit_recall"),
        lit(max_beam).alias("audit_beam"),
    )


def _search_all_shards(
    nodes_df: DataFrame, n_shards: int, settings: SearchSettings
) -> DataFrame:
    """Index each shard, then search each shard pair. Each gets its own task, as the data is small but CPU-intensive."""
    sharded_df = nodes_df.withColumn(
        "shard", pmod("draw", lit(n_shards)).cast("int")
    ).repartitionById(n_shards, "shard")
    graphs_df = sharded_df.groupBy("shard", "length").applyInArrow(
        lambda table: _with_hnsw_graph(table, settings),
        f"{sharded_df.schema.toDDL()}, neighbours array<int>",
    )
    replicated_df = stage(graphs_df).withColumn(
        "opposite", explode(sequence(lit(0), lit(n_shards - 1)))
    )
    paired_df = (
        replicated_df.withColumns(
            {
                "first": least("shard", "opposite"),
                "second": greatest("shard", "opposite"),
            }
        )
        .withColumn("pair", expr("int(bigint(second) * (second + 1) div 2 + first)"))
        .repartitionById(min(n_shards * (n_shards + 1) // 2, MAX_TASKS), "pair")
    )
    return paired_df.groupBy("pair", "length").applyInArrow(
        lambda table: _find_shard_links(table, settings), _FOREST_SCHEMA
    )


def _extract_unit_vectors(table: pa.Table) -> np.ndarray:
    return normalize_vectors(
        pc.list_flatten(table["embedding"]).to_numpy().reshape(table.num_rows, -1)
    )


def _with_hnsw_graph(table: pa.Table, settings: SearchSettings) -> pa.Table:
    """Add a ``neighbours`` column with each node's adjacency lists, concatenated from the bottom layer up."""
    table = table.sort_by([("draw", "ascending"), ("node", "ascending")])
    layers = HnswIndex.build(
        _extract_unit_vectors(table), settings.degree, settings.beam
    ).layers
    adjacency = [
        np.concatenate([layer[row] for layer in layers if row < len(layer)])
        for row in range(table.num_rows)
    ]
    return table.append_column("neighbours", pa.array(adjacency, pa.list_(pa.int32())))


def _load_shard(table: pa.Table, settings: SearchSettings) -> Shard:
    vectors = _extract_unit_vectors(table)
    max_degree = 2 * settings.degree
    layer_counts = pc.list_value_length(table["neighbours"]).to_numpy() // max_degree
    adjacency = pc.list_flatten(table["neighbours"]).to_numpy().reshape(-1, max_degree)
    offsets = np.cumsum(layer_counts) - layer_counts
    layers = [
        adjacency[offsets[layer_counts > level] + level]
        for level in range(layer_counts.max())
    ]
    return Shard(vectors, HnswIndex(vectors.astype(np.float32), layers))


def _find_shard_links(table: pa.Table, settings: SearchSettings) -> pa.Table:
    """Return ``_FOREST_SCHEMA`` rows for the links between two shards, or within a single shard."""
    table = table.sort_by(
        [("shard", "ascending"), ("draw", "ascending"), ("node", "ascending")]
    )
    nodes, copies, shard_ids = (
        table[name].to_numpy() for name in ("node", "copies", "shard")
    )
    left_id = table["first"][0].as_py()
    right_id = table["second"][0].as_py()
    left_end = np.searchsorted(shard_ids, left_id, "right")
    right_start = np.searchsorted(shard_ids, right_id)
    roots = np.arange(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    audits = [(1.0, settings.beam)]
    if left_end and right_start < len(nodes):
        left = _load_shard(table.slice(0, left_end), settings)
        right = (
            left
            if left_id == right_id
            else _load_shard(table.slice(right_start), settings)
        )
        forward = search_with_recall_audit(right, left.vectors, settings)
        backward = (
            forward
            if left_id == right_id
            else search_with_recall_audit(left, right.vectors, settings)
        )
        audits = [forward[1:], backward[1:]]
        for a, b in find_similar_pairs(
            left.vectors, right.vectors, forward[0], backward[0], settings.threshold
        ):
            is_ordered = a < b + right_start
            a, b = a[is_ordered], b[is_ordered] + right_start
            np.add.at(n_links, a, copies[b])
            np.add.at(n_links, b, copies[a])
            roots = union_components(roots, a, b)
    # Always emit the first node so the audit metrics are reported even when there are no links.
    output_rows = np.union1d(np.flatnonzero(n_links), [0])
    recalls, beams = zip(*audits)
    audit_cols = {
        "recall": np.full(len(output_rows), min(recalls)),
        "beam": np.full(len(output_rows), max(beams)),
    }
    return pa.table(
        {
            "node": nodes[output_rows],
            "root": nodes[roots[output_rows]],
            "n_links": n_links[output_rows],
            **audit_cols,
        }
    )
