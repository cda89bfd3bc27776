"""Match customer ids that belong to the same person, by customer number or by birth date and name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    nullif,
    pmod,
    sequence,
    struct,
    upper,
    when,
    xxhash64,
)

from starloom.functions.columns import fill_null
from starloom.functions.text import normalize_for_comparison
from starloom.operators.components import connected_components, link_by_shared_value
from starloom.operators.joins import Lookup, enrich
from starloom.operators.rows import require_keys
from starloom.operators.similarity import find_single_edit_pairs
from starloom.operators.skew import skew_join
from starloom.plans.gold import build_erp_customer_lookup
from starloom.quality.checks import EARLIEST_BIRTHDATE
from starloom.session import get_shuffle_partitions
from starloom.sources.scratch import stage

# Target number of ids per tile (salt bucket) among ids with the same name and birth date.
IDS_PER_TILE = 50


def full_name() -> Column:
    """Return a cleansed customer's full name in upper case, or null if either part is null or empty."""
    first, last = (nullif(part, lit("")) for part in ("cst_firstname", "cst_lastname"))
    return upper(concat(first, lit(" "), last))


def identity_key(name_col: str) -> Column:
    """Combine birth date and name into a struct for use as a join or grouping key."""
    return struct("birthdate", col(name_col).alias("name"))


def find_duplicate_candidates(
    customers: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Find pairs of cleansed customers with the same plausible birth date and names within edit distance 1.

    Distinct names are matched first and ids are joined last, to avoid generating id pairs that are not
    part of the result.
    """
    valid_demographics = demographics.filter(col("bdate") >= lit(EARLIEST_BIRTHDATE))
    birthdates = valid_demographics.select(
        normalize_for_comparison("cid").alias("cid"), col("bdate").alias("birthdate")
    ).distinct()
    enriched = enrich(customers, build_erp_customer_lookup(birthdates, ["birthdate"]))
    people = stage(
        require_keys(
            enriched.select("cst_id", "birthdate", full_name().alias("name")),
            ["birthdate", "name"],
        )
    )

    exact_matches = people.groupBy("birthdate", "name").count().filter("count > 1")
    matches = stage(
        find_single_edit_pairs(people, "birthdate", "name")
        .withColumn("name_edits", lit(1))
        .union(exact_matches.select("birthdate", "name", "name", lit(0)))
    )
    return (
        expand_to_id_pairs(matches, people)
        .groupBy(
            least("a", "b").alias("customer_id_a"),
            greatest("a", "b").alias("customer_id_b"),
        )
        .agg(
            F.min("birthdate").alias("birthdate"),
            F.min("name_edits").alias("name_edits"),
        )
    )


def expand_to_id_pairs(matches: DataFrame, people: DataFrame) -> DataFrame:
    """Expand each name match (``text_a``, ``text_b``) into all corresponding id pairs (``a``, ``b``).

    To limit skew, ids sharing a name are hashed into tiles (salt buckets) that are joined independently. For
    exact name matches, an id joins only its own and higher-numbered tiles, so few pairs are generated twice.
    """
    identities = people.select("cst_id", identity_key("name").alias("persona"))
    hot_key_counts = stage(
        identities.groupBy("persona").count().filter(col("count") > IDS_PER_TILE)
    )
    num_tiles = ceil(fill_null("count", 1) / IDS_PER_TILE)
    tile_id = pmod(xxhash64("cst_id"), num_tiles)
    right = skew_join(identities, hot_key_counts, "persona", "left").select(
        "persona", tile_id.alias("tile"), "cst_id"
    )
    left = enrich(
        matches,
        Lookup(identities, identity_key("text_a"), "persona", ["cst_id"]),
        Lookup(hot_key_counts, identity_key("text_b"), "persona", ["count"]),
    ).select(
        *matches.columns,
        col("cst_id").alias("a"),
        identity_key("text_b").alias("persona"),
        when(col("text_a") == col("text_b"), tile_id).alias("own_tile"),
        num_tiles.alias("tiles"),
    )
    left = left.withColumn(
        "tile", explode(sequence(fill_null("own_tile", 0), col("tiles") - 1))
    )
    # The join inputs are far smaller than the output, so AQE must not coalesce their partitions.
    repartitioned = left.repartition(
        get_shuffle_partitions(people.sparkSession), "persona", "tile"
    )
    pairs = repartitioned.join(
        right.withColumnRenamed("cst_id", "b").hint("merge"), ["persona", "tile"]
    )
    return pairs.filter("a < b OR tile IS DISTINCT FROM own_tile").select(
        *matches.columns, "a", "b"
    )


def with_master_id(
    df: DataFrame, edges: DataFrame, node_col: str = "cst_id"
) -> DataFrame:
    """Add ``master_id``, the smallest node in the connected component of each row's ``node_col``."""
    with_root = enrich(
        df, Lookup(connected_components(edges), node_col, "node", ["root"])
    )
    return with_root.select(*df.columns, coalesce("root", node_col).alias("master_id"))


def build_identity_clusters(records: DataFrame) -> DataFrame:
    """Cluster raw records by shared customer number and return each id with its master id and cluster size."""
    normalized = require_keys(records, ["cst_id"]).withColumn(
        "number", nullif(normalize_for_comparison("cst_key"), lit(""))
    )
    edges = link_by_shared_value(normalized, "cst_id", "number")
    members = stage(with_master_id(normalized.select("cst_id").distinct(), edges))
    cluster_sizes = members.groupBy("master_id").agg(count("*").alias("cluster_size"))
    return enrich(
        members, Lookup(cluster_sizes, "master_id", "master_id", ["cluster_size"])
    )
