"""Cluster near-duplicate documents using b-bit MinHash, verified on the full shingle sets.

1. Sketch every text in one pass. Link documents with identical shingle sets to one representative.
2. Group representatives that share a band into LSH buckets. Only their texts are read again.
   Merge small overlapping buckets so that each set is shuffled once rather than once per band.
3. Split buckets into tiles of bounded size. Each task filters a tile's pairs by signature, verifies
   them on the full shingle sets and returns a spanning forest rather than all matching pairs.
4. An oversized bucket spans several tiles. If it still contains multiple clusters, compare the
   members outside its largest cluster with all others, again in bounded tiles. No candidate is
   dropped by a size limit, and members of a huge duplicate cluster are not compared pairwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.llm.blocks import map_text_blocks
from moodwire.llm.components import find_connected_components
from moodwire.llm.minhash import SHINGLE_SET_SCHEMA, EDGE_SCHEMA, SKETCH_SCHEMA, MinHash
from moodwire.operators.joins import broadcast_if_small, join_skewed
from moodwire.workspace import materialized

TILE_MEMBERS = 512
# A document with more shingles counts as several members, which bounds a tile's size in bytes.
_SHINGLES_PER_MEMBER = 2_000
_MEMBER = ("bucket", "doc_id", "n_shingles", "fingerprint", "signature")


def cluster_near_duplicates(
    docs: DataFrame, method: MinHash = MinHash(), tile_members: int = TILE_MEMBERS
) -> DataFrame:
    """Cluster documents, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the smallest ID in the connected component, and `kept` marks the row with that
    ID. `tile_members` only controls how the work is partitioned and never affects the result.

    Null, empty and blank texts have no shingles and match nothing. Texts are never truncated. Rows
    with the same ID are treated as one document and share a cluster. A row with a null ID matches
    nothing, has a null cluster and is kept. Other columns are ignored; empty input returns no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketched = texts.select(
        "doc_id", map_text_blocks(method.sketch, SKETCH_SCHEMA).alias("sketch")
    )
    sketches = materialized(sketched.select("doc_id", "sketch.*"))
    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )

    exact_edges, representatives = _group_exact_duplicates(valid_sketches)
    members = _merge_small_buckets(
        _get_bucket_members(representatives, tile_members), tile_members
    )
    sets = _build_candidate_sets(texts, members, method)
    tile_id = F.pmod(F.xxhash64("doc_id", "bucket"), F.col("n_tiles"))
    tiles = members.withColumns({"class_id": F.col("doc_id"), "tile": tile_id})
    clusters = find_connected_components(exact_edges.union(_links(tiles, sets, method)))

    oversized = members.filter(F.col("n_tiles") > 1)
    if not oversized.isEmpty():
        fingerprints = broadcast_if_small(
            materialized(oversized.select("fingerprint").distinct())
        )
        sets = materialized(sets.join(fingerprints, "fingerprint", "left_semi"))
        unresolved = _find_unresolved_members(oversized, clusters, sets, method)
        if not unresolved.isEmpty():
            tiles = _outsider_tiles(unresolved, tile_members)
            clusters = find_connected_components(
                clusters.union(_links(tiles, sets, method))
            )

    return _with_cluster_id(sketches, clusters).select(
        "doc_id",
        "n_shingles",
        F.col("class_id").alias("component_id"),
        F.col("class_id").eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Return the full rows kept by `cluster_near_duplicates`, deduplicated by ID and text."""
    clusters = cluster_near_duplicates(docs, method)
    duplicate_ids = materialized(
        clusters.filter(~F.col("kept")).select("doc_id").distinct()
    )
    retained_docs = join_skewed(docs, duplicate_ids, "doc_id", "left_anti")
    # Only shuffle the texts if the IDs do not uniquely identify every row.
    n_rows, n_ids = clusters.agg(F.count("*"), F.count_distinct("doc_id")).first()
    return (
        retained_docs
        if n_rows == n_ids
        else retained_docs.dropDuplicates(["doc_id", "text"])
    )


def _group_exact_duplicates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return edges from exact duplicates to their representatives, and the latter's sketches.

    The representative is the document with the smallest ID among those with the same shingle set.
    """
    groups = sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    duplicate_groups = materialized(groups.filter(F.col("n") > 1).drop("n"))
    joined = join_skewed(sketches, duplicate_groups, "fingerprint", "left")
    is_representative = F.col("doc_id") == F.coalesce("first", "doc_id")
    edges = (
        joined.filter(~is_representative)
        .select("doc_id", "first")
        .toDF("node", "parent")
    )
    return edges, joined.filter(is_representative)


def _member_weight() -> Column:
    return F.ceil(F.col("n_shingles") / _SHINGLES_PER_MEMBER)


def _get_bucket_members(sketches: DataFrame, tile_members: int) -> DataFrame:
    """Return the members of non-singleton buckets, each with its bucket's `n_tiles`."""
    exploded = sketches.withColumn("bucket", F.explode("buckets"))
    bucket_stats = exploded.groupBy("bucket").agg(
        F.count("*").alias("n"),
        F.sum(F.shiftright(F.xxhash64("doc_id"), 32)).alias("id_sum"),
        F.bit_xor(F.xxhash64("doc_id", "fingerprint")).alias("id_mix"),
        F.ceil(F.sum(_member_weight()) / tile_members).alias("n_tiles"),
    )
    # The same documents collide in many bands, so deduplicate buckets with identical members. Keep
    # all oversized buckets: each is split differently, which connects clusters across tiles.
    oversized_key = F.when(F.col("n_tiles") > 1, F.col("bucket"))
    deduped = (
        bucket_stats.filter(F.col("n") > 1)
        .groupBy("id_sum", "id_mix", "n_tiles", oversized_key)
        .agg(F.min("bucket").alias("bucket"))
    )
    members = join_skewed(
        exploded, materialized(deduped.select("bucket", "n_tiles")), "bucket"
    )
    return materialized(members.select(*_MEMBER, "n_tiles").distinct())


def _merge_small_buckets(members: DataFrame, tile_members: int) -> DataFrame:
    """Merge single-tile buckets, keyed by the smallest ID in each bucket or any overlapping one.

    A group of near duplicates is split differently in every band. The merged bucket (pool) holds
    each member once and preserves every candidate pair. Buckets stay unmerged if their pool would
    exceed two tiles, the same size bound as in `_outsider_tiles`.
    """
    by_bucket = Window.partitionBy("bucket")
    by_fingerprint = Window.partitionBy("fingerprint")
    with_pool = materialized(
        members.filter(F.col("n_tiles") == 1)
        .withColumn("first", F.min("doc_id").over(by_bucket))
        .withColumn("nearby", F.min("first").over(by_fingerprint))
        .select(
            *members.columns, F.xxhash64(F.min("nearby").over(by_bucket)).alias("pool")
        )
    )
    pools = (
        with_pool.select("pool", "fingerprint", "n_shingles").distinct().groupBy("pool")
    )
    pool_flags = pools.agg(
        (F.sum(_member_weight()) > 2 * tile_members).alias("is_large")
    )
    flagged = join_skewed(
        with_pool, materialized(pool_flags.filter("is_large")), "pool", "left"
    )
    target_bucket = F.when(F.col("is_large"), F.col("bucket")).otherwise(F.col("pool"))
    merged = (
        flagged.withColumn("bucket", target_bucket).select(*members.columns).distinct()
    )
    return materialized(merged.union(members.filter(F.col("n_tiles") > 1)))


def _build_candidate_sets(
    texts: DataFrame, members: DataFrame, method: MinHash
) -> DataFrame:
    candidate_ids = broadcast_if_small(
        materialized(members.select("doc_id").distinct())
    )
    candidates = texts.join(candidate_ids, "doc_id", "left_semi").distinct()
    sets = candidates.select(
        map_text_blocks(method.full_sets, SHINGLE_SET_SCHEMA).alias("set")
    )
    return materialized(sets.select("set.*"))


def _links(tiles: DataFrame, sets: DataFrame, method: MinHash) -> DataFrame:
    columns = ["bucket", "tile", "class_id", "signature", "shingles"]
    df = tiles.join(sets, "fingerprint").select(*columns)
    return df.groupBy("bucket", "tile").applyInArrow(
        lambda tile: method.link_tile(tile), EDGE_SCHEMA
    )


def _with_cluster_id(df: DataFrame, clusters: DataFrame) -> DataFrame:
    cluster_lookup = broadcast_if_small(clusters.toDF("doc_id", "class_id"))
    joined = df.join(cluster_lookup, "doc_id", "left")
    return joined.withColumn("class_id", F.coalesce("class_id", "doc_id"))


def _find_unresolved_members(
    oversized: DataFrame, clusters: DataFrame, sets: DataFrame, method: MinHash
) -> DataFrame:
    """Return the members of oversized, multi-cluster buckets that could still have a match.

    A shingle unique to one such member cannot be in any intersection. This gives an upper bound on
    that member's similarity to all others, pruning buckets that only share a common passage.
    """
    members = _with_cluster_id(oversized, clusters)
    bucket_stats = members.groupBy("bucket").agg(
        F.min("n_shingles").alias("smallest"),
        (F.min("class_id") < F.max("class_id")).alias("is_mixed"),
    )
    members = join_skewed(
        members, materialized(bucket_stats.filter("is_mixed")), "bucket"
    )

    set_key = F.xxhash64("fingerprint")
    unique_shingle_counts = (
        sets.join(members, "fingerprint", "left_semi")
        .select(set_key.alias("holder"), F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("holder").alias("holder"), F.count("*").alias("n_holders"))
        .filter(F.col("n_holders") == 1)
        .groupBy("holder")
        .agg(F.count("*").alias("n_private"))
    )
    set_size = F.col("n_shingles")
    min_percent = method.min_percent
    max_overlap = set_size - F.coalesce("n_private", F.lit(0))
    min_union = set_size + F.greatest(F.col("smallest") - max_overlap, F.lit(0))
    members = members.join(unique_shingle_counts, set_key == F.col("holder"), "left")
    candidates = members.filter(100 * max_overlap >= min_percent * min_union)
    return materialized(candidates.select(*_MEMBER, "class_id"))


def _outsider_tiles(members: DataFrame, tile_members: int) -> DataFrame:
    """Build tiles that pair each outer block of a bucket with every block of that bucket.

    Inner blocks hold the bucket's largest cluster. Outer blocks hold the remaining members and are
    numbered first.
    """
    cluster_sizes = members.groupBy("bucket", "class_id").agg(
        F.sum(_member_weight()).alias("room")
    )
    bucket_stats = cluster_sizes.groupBy("bucket").agg(
        F.max(F.struct("room", "class_id"))["class_id"].alias("largest"),
        F.ceil(F.max("room") / tile_members).alias("n_inner"),
        F.ceil((F.sum("room") - F.max("room")) / tile_members).alias("n_outer"),
    )
    n_outer = F.col("n_outer")
    n_inner = F.col("n_inner")
    block = F.col("block")
    mixed_buckets = materialized(bucket_stats.filter(n_outer > 0))
    is_outer = F.col("class_id") != F.col("largest")
    salt = F.xxhash64("doc_id")
    block_id = F.when(is_outer, F.pmod(salt, n_outer)).otherwise(
        n_outer + F.pmod(salt, n_inner)
    )
    n_paired_blocks = F.when(is_outer, n_outer + n_inner).otherwise(n_outer)
    return (
        join_skewed(members, mixed_buckets, "bucket")
        .withColumn("block", block_id)
        .withColumn("met", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .withColumn("tile", F.greatest(block, "met") * n_outer + F.least(block, "met"))
    )
