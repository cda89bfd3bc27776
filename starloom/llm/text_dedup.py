"""Near-duplicate text detection using min-max hashing with LSH banding, verified on the full shingle sets.

Computes the connected components of all similar pairs that share a band, without materializing every pair
in a bucket:

1. Texts with identical shingle sets are collapsed into one node.
2. Each node is compared with one partner: the most frequent head (minimum node) of its buckets. This connects
   a cluster of near duplicates of any size with one comparison per member.
3. Buckets that still span several components are split into bounded tiles, where parity bitmaps prune
   dissimilar pairs. The remaining pairs are compared, or only a spanning forest of them if there are many.
4. If a spanning forest edge fails verification, every pair that could still connect the bucket's components
   is compared.

Only the texts of nodes that share a bucket are read a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    mode,
    monotonically_increasing_id,
    nullif,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from starloom.llm.components import (
    find_component_roots,
    with_components,
    with_nodes,
    with_roots,
)
from starloom.llm.rows import (
    filter_by_key,
    join_lookup_table,
    make_row_udf,
    row_key,
    unique_column_name,
    sanitize_text,
)
from starloom.llm.shingles import SKETCH_SCHEMA, MinMaxHasher
from starloom.operators.skew import estimate_frequent_keys, shuffle_join
from starloom.sources.scratch import stage
from starloom.sources.sizes import count_parquet_rows

# Approximate number of nodes per chunk when splitting a bucket. Each tile contains two chunks.
CHUNK_NODES = 2048

_CANDIDATE_LINKS_SCHEMA = (
    "array<struct<pair: struct<a: long, b: long>, stands_in: boolean>>"
)


def find_near_duplicates(
    docs: DataFrame, hasher: MinMaxHasher | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``component_size`` for each row.

    ``hasher`` sets the shingle length and similarity threshold, by default five words and 80 percent.
    ``component_id`` is the smallest ``doc_id`` in the component, and ``kept`` flags the rows with that id.

    Texts that are null or contain no words never match, and long texts are not truncated. Rows are matched
    on text only, even if ids are duplicated. ``component_id`` is null only if all ids in the component are
    null. Other columns are ignored.
    """
    return _find_duplicate_components(docs, hasher or MinMaxHasher()).select(
        col("key.id").alias("doc_id"),
        "n_shingles",
        col("first_key.id").alias("component_id"),
        col("key.id").eqNullSafe(col("first_key.id")).alias("kept"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, hasher: MinMaxHasher | None = None
) -> DataFrame:
    """Deduplicate to exactly one row per ``find_near_duplicates`` component, preserving all columns.

    The row with the smallest id is kept. Ties, such as duplicate rows, are broken by content, so the
    result is deterministic.
    """
    duplicates = _find_duplicate_components(docs, hasher or MinMaxHasher()).filter(
        "component_size > 1"
    )
    key_counts = duplicates.groupBy(
        "key", (col("key") == col("first_key")).alias("is_first")
    ).count()
    duplicate_keys = stage(key_counts.filter("NOT is_first OR count > 1"))
    unique_docs = filter_by_key(docs, duplicate_keys.select("key"), "anti")
    tied_keys = duplicate_keys.filter("is_first").select("key")
    if tied_keys.isEmpty():
        return unique_docs
    rank_col = unique_column_name(docs, "place")
    tiebreak_window = Window.partitionBy(row_key()).orderBy(to_json(struct("*")))
    tied_docs = filter_by_key(docs, tied_keys, "semi").withColumn(
        rank_col, row_number().over(tiebreak_window)
    )
    return unique_docs.union(tied_docs.filter(col(rank_col) == 1).drop(rank_col))


def _find_duplicate_components(docs: DataFrame, hasher: MinMaxHasher) -> DataFrame:
    keyed_docs = docs.select(row_key().alias("key"), sanitize_text().alias("text"))
    sketches = keyed_docs.withColumn(
        "sketch", make_row_udf(hasher.sketch, SKETCH_SCHEMA)("text")
    )
    rows = with_nodes(
        stage(
            sketches.select(
                monotonically_increasing_id().alias("row"), "key", "sketch.*"
            )
        )
    )
    nodes = rows.filter("row = node")

    node_buckets = nodes.select("node", explode("bands").alias("bucket"))
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("head"), count("*").alias("size")
    )
    members = stage(
        join_lookup_table(
            node_buckets,
            stage(buckets.filter("size > 1").drop("size")),
            "bucket",
            "inner",
        )
    )
    partner = mode(nullif("head", "node"), deterministic=True)
    partners = stage(members.groupBy("node").agg(partner.alias("partner")))
    candidates = stage(
        join_lookup_table(
            nodes.select("node", "key", "n_shingles", "parity"),
            partners,
            "node",
            "semi",
        )
    )
    candidate_docs = join_lookup_table(
        keyed_docs, candidates.select("key", "node"), "key", "inner"
    )
    texts = stage(candidate_docs.select("node", "text").dropDuplicates(["node"]))

    edges = _compare(partners.toDF("a", "b").dropna(), texts, hasher).filter("similar")
    roots = find_component_roots(edges)
    for exhaustive in (False, True):
        tiles = _build_candidate_tiles(
            with_roots(members.select("bucket", "node"), roots), candidates.drop("key")
        )
        tile_edges = make_row_udf(hasher.possible_links, _CANDIDATE_LINKS_SCHEMA)(
            "members", lit(exhaustive)
        )
        candidate_edges = stage(
            tiles.withColumn("links", tile_edges).select("bucket", inline("links"))
        )
        if not count_parquet_rows(candidate_edges):
            break
        comparisons = _compare(
            stage(candidate_edges.select("pair.*").distinct()), texts, hasher
        )
        edges = edges.union(comparisons.filter("similar"))
        roots = find_component_roots(edges)
        dissimilar_pairs = comparisons.filter("NOT similar").select(
            struct("a", "b").alias("pair")
        )
        unresolved_buckets = join_lookup_table(
            candidate_edges.filter("stands_in"), dissimilar_pairs, "pair", "semi"
        ).select("bucket")
        if unresolved_buckets.isEmpty():
            break
        members = join_lookup_table(
            members, stage(unresolved_buckets), "bucket", "semi"
        )
    return with_components(rows.select("key", "node", "n_shingles"), roots)


def _compare(pairs: DataFrame, texts: DataFrame, hasher: MinMaxHasher) -> DataFrame:
    """Add a ``similar`` flag to the staged ``(a, b)`` pairs by comparing their full shingle sets."""
    left_texts = join_lookup_table(texts.toDF("a", "text"), pairs, "a", "inner")
    right_texts = join_lookup_table(
        texts.toDF("b", "other"), pairs.select("b"), "b", "semi"
    )
    is_similar = make_row_udf(hasher.are_similar, "boolean")("text", "other")
    text_pairs = shuffle_join(
        left_texts,
        [right_texts],
        "b",
        left_counts=estimate_frequent_keys(pairs, "b")[0],
        long_values=True,
    )
    return stage(text_pairs.select("a", "b", is_similar.alias("similar")))


def _build_candidate_tiles(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Group ``members`` into tiles so that any two nodes of a ``bucket`` with different roots share a tile.

    The chunks of a bucket's largest component are numbered last and are not paired with each other, so a
    large duplicate cluster with a few unrelated nodes takes linear work.
    """
    component_sizes = members.groupBy("bucket", "root").count()
    buckets = component_sizes.groupBy("bucket").agg(
        F.max(struct("count", "root")).root.alias("main_root"),
        ceil(F.max("count") / CHUNK_NODES).alias("main_chunks"),
        ceil((F.sum("count") - F.max("count")) / CHUNK_NODES).alias("other_chunks"),
    )
    unresolved_members = join_lookup_table(
        members, stage(buckets.filter("other_chunks > 0")), "bucket", "inner"
    )
    in_main = col("root") == col("main_root")
    main_chunks = col("main_chunks")
    other_chunks = col("other_chunks")
    chunk_id = when(
        in_main, other_chunks + pmod(xxhash64("node"), main_chunks)
    ).otherwise(pmod(xxhash64("node"), other_chunks))
    paired_chunk_ids = sequence(
        lit(0), when(in_main, other_chunks).otherwise(other_chunks + main_chunks) - 1
    )
    tile_members = join_lookup_table(unresolved_members, sketches, "node").withColumn(
        "opposite", explode(array_remove(paired_chunk_ids, chunk_id))
    )
    return tile_members.groupBy(
        "bucket", least(chunk_id, "opposite"), greatest(chunk_id, "opposite")
    ).agg(collect_list(struct("node", "root", "n_shingles", "parity")).alias("members"))
