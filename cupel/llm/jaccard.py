"""Self-join documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical texts and compute a MinHash signature for each.
2. Assign texts to LSH buckets by signature band. A true match shares many buckets, so prefix
   filtering can skip each text's largest ones, where boilerplate accumulates.
3. Group texts by `leader`, the smallest node they share a bucket with, and split the groups into
   bounded blocks. Blocks that share a bucket are compared in a tile. Each candidate pair belongs
   to exactly one tile.
4. Within each tile, compare signatures incrementally and prune a pair once its posterior
   probability of reaching the threshold falls below the tolerance.
5. Fetch texts only for the remaining candidates and verify their exact similarity per tile.

Pairs exist only within a tile, which emits a count and one spanning link per text. A large group of
near-duplicates also has a core, whose internal pairs are skipped. When links are counted, the core
is a proven clique. When only clusters are needed, it is the largest connected component found by a
first pass over adjacent blocks.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import explode, expr, monotonically_increasing_id

from cupel.functions.expressions import Expr, aliased_columns, quote_identifier, struct
from cupel.llm import minhash
from cupel.llm.batches import make_text_udf
from cupel.llm.cliques import find_clique_members
from cupel.llm.rows import (
    ROW,
    replicate_rows,
    pack_rows,
    shuffle_partitions,
    text_digest,
    unpack_rows,
)
from cupel.operators.components import connected_components
from cupel.operators.joins import salts_from_counts, bloom_prefilter, salted_lookup_join
from cupel.sources.scratch import materialize

# A block holds about this many texts or shingles, whichever is reached first.
BLOCK_TEXTS = 256
BLOCK_SHINGLES = 1 << 19

# Groups with more blocks than this are searched for a core. This affects only performance.
_SMALL_GROUP_BLOCKS = 2

_TILE = ("task", "tile")

# Within its group, a block is compared with the blocks from this part up to and including itself.
_ALL_PARTS = "0L"
_PREVIOUS_PART = "greatest(part - 1, 0)"

# Each core becomes a separate group, keyed by the bitwise complement of its leader.
_UNLESS_IN_A_CORE = f"IF(hosts.leader < 0, NULL, {_ALL_PARTS})"

_FindLinks = Callable[[DataFrame, Expr], DataFrame]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and error tolerance for near-duplicate detection.

    A shingle is a sequence of `words` lowercased, whitespace-delimited words. `tolerance` bounds
    the probability that LSH misses a pair at the threshold, and is also the posterior probability
    below which a candidate pair is pruned.
    """

    threshold: float = 0.8
    words: int = 5
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.tolerance < 1 and self.words > 0):
            raise ValueError(
                "Threshold and tolerance must lie between 0 and 1, words be positive"
            )

    def banding(self) -> tuple[int, int]:
        """Return the hashes per band and the minimum number of buckets a true match shares."""
        for band_width in (3, 2, 1):
            num_bands = minhash.NUM_HASHES // band_width
            collision_probability = self.threshold**band_width
            if min_shared_buckets := minhash.binomial_lower_bound(
                num_bands, collision_probability, self.tolerance
            ):
                return band_width, min_shared_buckets
        raise ValueError("Signatures can't meet this tolerance at so low a threshold")


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add `n_links`, the number of other rows similar to each row, and `class_id`, its cluster.

    A cluster is a connected component of the similarity graph, identified by its smallest id.
    Texts are compared in full, regardless of length. A text shorter than a shingle counts as one
    shingle, so null, empty and blank texts all match. Duplicate rows are linked and preserved.
    `class_id` is null only if every id in the cluster is null. Empty input gives empty output.
    Other columns pass through unless an output column replaces them.
    """
    rows = pack_rows(
        docs, digest=text_digest(quote_identifier(text)), id=quote_identifier(id_column)
    )
    clusters = _cluster_texts(docs, similarity, id_column, text, count_links=True)
    salts = salts_from_counts(clusters, ["digest"], "copies")
    joined = salted_lookup_join(
        rows, clusters, ["digest"], spread_by=["id"], salts=salts
    )
    output_columns = aliased_columns(
        class_id="coalesce(class_id, id)", n_links="coalesce(links + copies - 1, 0L)"
    )
    return unpack_rows(joined.select(ROW, *output_columns), "class_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each `jaccard_join` cluster, with the input columns.

    Exactly one row is kept even if ids are null or duplicated. Unmatched rows are not shuffled.
    """
    rows = pack_rows(
        docs, digest=text_digest(quote_identifier(text)), id=quote_identifier(id_column)
    )
    clusters = _cluster_texts(docs, similarity, id_column, text, count_links=False)
    representatives = (
        bloom_prefilter(rows, clusters, ["digest"])
        .groupBy("digest")
        .agg(expr(f"min_by({ROW}, struct(id IS NULL, id)) AS {ROW}"))
        .join(clusters.filter("NOT is_first"), "digest", "anti")
    )
    unmatched = bloom_prefilter(rows, clusters, ["digest"], "anti")
    return unpack_rows(unmatched.select(ROW).union(representatives.select(ROW)))


def _cluster_texts(
    docs: DataFrame,
    similarity: SimilarityConfig,
    id_column: str,
    text: str,
    count_links: bool,
) -> DataFrame:
    """Assign a cluster to each text with exact duplicates (`copies`) or near-duplicates (`links`).

    If `count_links` is false, `links` only indicates whether any near-duplicates exist.
    """
    rows = docs.select(
        *aliased_columns(
            digest=text_digest(quote_identifier(text)),
            id=quote_identifier(id_column),
            text=quote_identifier(text),
        )
    )
    texts = materialize(_distinct_texts(rows, similarity), "jaccard-texts")

    def find_links(probes: DataFrame, first_part: Expr) -> DataFrame:
        members = materialize(_assign_blocks(probes), "jaccard-blocks")
        candidates = _prune_candidates(
            members, _build_tiles(members, first_part), texts, similarity
        )
        candidates = materialize(candidates, "jaccard-candidates")
        return materialize(_verified(candidates, rows, similarity), "jaccard-links")

    probes = _prefix_filter(texts, similarity)
    if _large_groups(probes).isEmpty():
        verified_links = find_links(probes, _ALL_PARTS)
    elif count_links:
        verified_links = _find_all_links(
            probes, _find_cliques(probes, texts, rows, similarity), find_links
        )
    else:
        verified_links = _find_spanning_links(probes, find_links)
    components = connected_components(verified_links.select("node", "reaches"))
    link_counts = verified_links.groupBy("node").agg(
        *aliased_columns(links="sum(links)")
    )
    sort_key = struct(is_null="id IS NULL", id="id", digest="digest")
    linked_texts = (
        texts.join(link_counts, "node", "left")
        .filter("copies > 1 OR links > 0")
        .join(components, "node", "left")
        .select(
            "digest",
            "copies",
            *aliased_columns(
                links="coalesce(links, 0L)", root="coalesce(root, node)", rank=sort_key
            ),
        )
    )
    linked_texts = materialize(linked_texts, "jaccard-linked")
    representatives = linked_texts.groupBy("root").agg(
        *aliased_columns(first="min(rank)")
    )
    clusters = salted_lookup_join(
        linked_texts, representatives, ["root"], spread_by=["digest"]
    ).select(
        "digest",
        "copies",
        "links",
        *aliased_columns(class_id="first.id", is_first="digest = first.digest"),
    )
    return materialize(clusters, "jaccard-classes")


def _distinct_texts(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each distinct text's smallest `id`, `copies`, `size`, `signature` and `node` id."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingles = minhash.compute_shingles(texts, similarity.words)
        signatures = pa.array(
            map(np.ndarray.tobytes, minhash.compute_signatures(shingles)), pa.binary()
        )
        return pa.StructArray.from_arrays(
            [shingles.counts, signatures], ["size", "signature"]
        )

    sketches = make_text_udf(
        compute_sketches, "struct<size: bigint, signature: binary>"
    )("text")
    return (
        rows.withColumn("sketch", sketches)
        .groupBy("digest", "sketch.size", "sketch.signature")
        .agg(*aliased_columns(id="min(id)", copies="count(*)"))
        .withColumn("node", monotonically_increasing_id())
    )


def _prefix_filter(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the texts that may have a match, with their `buckets` to probe and group `leader`.

    All texts sort their buckets in the same order, by size. If two texts share n buckets, the
    first shared bucket cannot be among the last n - 1 of either, so those can be skipped.
    """
    band_width, min_shared_buckets = similarity.banding()
    band_bytes = band_width * minhash.BYTES_PER_HASH
    band_starts = f"explode(sequence(1, {minhash.NUM_HASHES * minhash.BYTES_PER_HASH}, {band_bytes}))"
    entries = texts.select(
        "node", "size", "signature", *aliased_columns(start=band_starts)
    ).select(
        "node",
        "size",
        *aliased_columns(
            bucket=f"xxhash64(start, substring(signature, start, {band_bytes}))"
        ),
    )
    bucket_sizes = entries.groupBy("bucket").agg(
        *aliased_columns(texts="count(*)", leader="min(node)")
    )
    shared_buckets = materialize(bucket_sizes.filter("texts > 1"), "jaccard-buckets")
    salts = salts_from_counts(shared_buckets, ["bucket"], "texts")
    prefiltered = bloom_prefilter(entries, shared_buckets, ["bucket"])
    probes = (
        salted_lookup_join(
            prefiltered, shared_buckets, ["bucket"], "inner", ["node"], salts=salts
        )
        .groupBy("node", "size")
        .agg(
            *aliased_columns(
                found="sort_array(collect_list(struct(texts, bucket, leader)))"
            )
        )
        .filter(f"size(found) >= {min_shared_buckets}")
        .withColumn(
            "found", expr(f"slice(found, 1, size(found) - {min_shared_buckets - 1})")
        )
        .select(
            "node",
            *aliased_columns(
                weight=f"greatest(size, {BLOCK_SHINGLES // BLOCK_TEXTS})",
                buckets="found.bucket",
                leader="array_min(found.leader)",
            ),
        )
    )
    return materialize(probes, "jaccard-probes")


def _large_groups(probes: DataFrame) -> DataFrame:
    group_weights = probes.groupBy("leader").agg(*aliased_columns(total="sum(weight)"))
    return group_weights.filter(f"total > {_SMALL_GROUP_BLOCKS * BLOCK_SHINGLES}")


def _join_texts(wanted: DataFrame, rows: DataFrame) -> DataFrame:
    """Join `text` on `digest`. A Bloom filter drops most unneeded texts during the scan."""
    text_lookup = bloom_prefilter(rows.drop("id"), wanted, ["digest"]).dropDuplicates(
        ["digest"]
    )
    return wanted.join(text_lookup, "digest")


def _find_cliques(
    probes: DataFrame, texts: DataFrame, rows: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find the texts in each large group that are close enough to its centre to form a clique."""
    members = _assign_blocks(probes).filter(
        f"block.group.parts > {_SMALL_GROUP_BLOCKS}"
    )
    candidates = members.join(bloom_prefilter(texts, probes, ["node"]), "node").select(
        "node",
        "digest",
        "copies",
        "block.group.leader",
        "block.group.parts",
        "block.part",
    )
    blocks = materialize(
        _join_texts(materialize(candidates, "jaccard-wanted"), rows), "jaccard-crowds"
    )
    cliques = find_clique_members(blocks, similarity.threshold, similarity.words)
    return materialize(cliques, "jaccard-cliques")


def _find_all_links(
    probes: DataFrame, cliques: DataFrame, find_links: _FindLinks
) -> DataFrame:
    """Find all links. Each clique is a core whose internal link counts derive from its size."""
    clique_sizes = cliques.groupBy("leader").agg(
        *aliased_columns(size="sum(copies)", reaches="min(node)")
    )
    clique_links = salted_lookup_join(
        cliques, clique_sizes, ["leader"], "inner", ["node"]
    ).select("node", *aliased_columns(links="size - copies"), "reaches")
    regrouped = probes.join(
        cliques.selectExpr("node", "~leader AS core"), "node", "left"
    ).select(
        "node", "weight", "buckets", *aliased_columns(leader="coalesce(core, leader)")
    )
    return clique_links.union(
        find_links(materialize(regrouped, "jaccard-cores"), _UNLESS_IN_A_CORE)
    )


def _find_spanning_links(probes: DataFrame, find_links: _FindLinks) -> DataFrame:
    """Find enough links to produce the same connected components as the full join.

    Within a group, the first pass compares each block only with itself and the previous block. The
    group's largest component then becomes its core, where extra links would be redundant. Only
    texts outside the core are compared with the whole group.
    """
    initial_links = find_links(probes, _PREVIOUS_PART)
    with_roots = (
        salted_lookup_join(probes, _large_groups(probes), ["leader"], "semi", ["node"])
        .join(
            connected_components(initial_links.select("node", "reaches")),
            "node",
            "left",
        )
        .select(
            "node", "weight", "leader", *aliased_columns(root="coalesce(root, node)")
        )
    )
    component_sizes = with_roots.groupBy("leader", "root").agg(
        *aliased_columns(texts="count(*)")
    )
    cores = component_sizes.groupBy("leader").agg(
        *aliased_columns(core="max(struct(texts, root)).root")
    )
    regrouped = salted_lookup_join(
        with_roots, cores, ["leader"], "inner", ["node"], probes
    ).select(
        "node",
        "weight",
        *aliased_columns(
            buckets="array(leader)", leader="IF(root = core, ~leader, leader)"
        ),
    )
    return initial_links.union(
        find_links(materialize(regrouped, "jaccard-cores"), _UNLESS_IN_A_CORE)
    )


def _assign_blocks(probes: DataFrame) -> DataFrame:
    """Assign each text a `block`, one `part` of its leader's `group`. Groups sort by weight first."""
    group_weights = probes.groupBy("leader").agg(*aliased_columns(total="sum(weight)"))
    num_parts = f"ceil(total / {BLOCK_SHINGLES})"
    group = struct(
        weight=f"least(total, {BLOCK_SHINGLES})", leader="leader", parts=num_parts
    )
    block = struct(group=group, part=f"pmod(xxhash64(node), {num_parts})")
    with_totals = salted_lookup_join(
        probes, group_weights, ["leader"], "inner", ["node"]
    )
    return with_totals.select("node", "buckets", *aliased_columns(block=block))


def _build_tiles(members: DataFrame, first_part: Expr) -> DataFrame:
    """Assign block pairs to tiles, returning one row per block per tile.

    If two groups share a bucket, all their blocks are paired. Within its group, a block is paired
    with those from `first_part` up to itself, or with none if `first_part` is null. The block with
    the larger weight is the `host` and the other the `guest`. Each host's guests are packed into
    bins (`lane`) of about one block's weight, and each (`host`, `lane`) pair is a tile.
    """
    bucket_groups = members.select(
        explode("buckets").alias("bucket"), "block.group"
    ).distinct()
    group_pairs = (
        bucket_groups.toDF("bucket", "hosts")
        .join(bucket_groups.toDF("bucket", "guests"), "bucket")
        .filter("guests <= hosts")
        .select("hosts", "guests")
        .distinct()
    )
    guest_parts = f"IF(guests = hosts, sequence({first_part}, part), sequence(0L, guests.parts - 1))"
    host_block = struct(group="hosts", part="part")
    guest_block = struct(group="guests", part="met")
    preceding_weight = "sum(guest.group.weight) OVER (PARTITION BY host ORDER BY guest) - guest.group.weight"
    # Assign a large group's tiles to tasks round-robin, since hash partitioning would cause skew.
    tile_index = "hash(host.group.leader) + host.part * (host.part + 1) DIV 2 + lane"
    partition_id = f"int(pmod({tile_index}, {shuffle_partitions(members)}))"
    tile_id = "concat_ws(':', host.group.leader, host.part, lane)"
    return (
        replicate_rows(group_pairs, "hosts.parts", "part", "hosts")
        .withColumn("met", explode(expr(guest_parts)))
        .select(*aliased_columns(host=host_block, guest=guest_block))
        .withColumn("lane", expr(f"({preceding_weight}) DIV {BLOCK_SHINGLES}"))
        .withColumn("block", expr("explode(array(host, guest))"))
        .groupBy("host", "lane", "block")
        .agg(*aliased_columns(is_guest="bool_or(block = guest)"))
        .select(
            "block",
            "is_guest",
            *aliased_columns(is_host="block = host", task=partition_id, tile=tile_id),
        )
    )


def _group_by_tile(tile_rows: DataFrame) -> GroupedData:
    return tile_rows.repartitionById(shuffle_partitions(tile_rows), "task").groupBy(
        *_TILE
    )


def _prune_candidates(
    members: DataFrame, tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Prune each tile's pairs by signature and return the texts still in a candidate pair.

    `seat` is a text's index within its tile, and `partners` is a bitmap over those indices. Each
    pair is recorded on its guest row.
    """
    schedule = minhash.pruning_schedule(similarity.threshold, similarity.tolerance)
    passthrough_columns = [*_TILE, "node", "digest", "copies"]

    def prune_tile(tile: pa.Table) -> pa.Table:
        is_host = tile["is_host"].to_numpy()
        is_guest = tile["is_guest"].to_numpy()
        lower_triangle = np.tri(len(tile), k=-1, dtype=bool)
        pairs = np.nonzero(
            is_guest[:, None] & is_host & (lower_triangle | ~is_host[:, None])
        )
        signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint16)
        pairs = minhash.filter_candidate_pairs(
            signatures.reshape(len(tile), -1), *pairs, schedule
        )
        row_indices, pair_indices = np.unique(pairs, return_inverse=True)
        adjacency = np.zeros((len(row_indices), len(row_indices)), bool)
        adjacency[tuple(pair_indices.reshape(2, -1))] = True
        bitmaps = pa.array(
            map(np.ndarray.tobytes, np.packbits(adjacency, axis=1)), pa.binary()
        )
        candidates = tile.select(passthrough_columns).take(row_indices)
        return candidates.append_column(
            "seat", [np.arange(len(candidates))]
        ).append_column("partners", bitmaps)

    tile_rows = (
        members.join(bloom_prefilter(texts, members, ["node"]), "node")
        .join(tiles.hint("merge"), "block")
        .select(*passthrough_columns, "signature", "is_guest", "is_host")
    )
    schema = tile_rows.select(
        *passthrough_columns, *aliased_columns(seat="0L", partners="signature")
    ).schema.toNullable()
    return _group_by_tile(tile_rows).applyInArrow(prune_tile, schema)


def _verified(
    survivors: DataFrame, rows: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidates by exact Jaccard similarity, returning one row per matched text per tile.

    `links` counts the matching rows, and `reaches` is the smallest connected node in the tile.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.select(["seat", "node", "copies", "partners", "text"]).sort_by(
            "seat"
        )
        bitmaps = np.frombuffer(b"".join(tile["partners"].to_pylist()), np.uint8)
        pairs = np.array(
            np.unpackbits(bitmaps.reshape(len(tile), -1), axis=1).nonzero()
        )
        shingles = minhash.compute_shingles(
            tile["text"].combine_chunks(), similarity.words
        )
        pairs = pairs[
            :, minhash.exact_similarities(shingles, *pairs) >= similarity.threshold
        ]
        src, dst = np.concatenate([pairs, pairs[::-1]], axis=1)
        nodes = tile["node"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        np.add.at(link_counts, src, tile["copies"].to_numpy()[dst])
        roots = nodes.copy()
        while (roots[src] != roots[dst]).any():
            np.minimum.at(roots, src, roots[dst])
        return pa.table({"node": nodes, "links": link_counts, "reaches": roots}).filter(
            link_counts > 0
        )

    tiles = _group_by_tile(_join_texts(survivors, rows))
    return tiles.applyInArrow(verify_tile, "node bigint, links bigint, reaches bigint")
