"""Find cliques of near-duplicate texts without pairwise comparisons.

Take any set of c shingles as a centroid. If two texts are missing m and m' of them and have e and
e' extra shingles, their intersection has at least c - m - m' shingles and their union at most
c + e + e'. That ratio lies between (c - 2m) / (c + 2e) and (c - 2m') / (c + 2e'), the lower bounds
of the two texts. So all texts whose lower bound meets a threshold also meet it in pairwise Jaccard
similarity. A poor centroid reduces recall but never produces false positives.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cupel.llm.minhash import build_incidence, compute_shingles
from cupel.llm.rows import replicate_rows
from cupel.llm.words import Hashes


def find_clique_members(
    blocks: DataFrame, threshold: float, shingle_size: int
) -> DataFrame:
    """Return `leader`, `node` and `copies` for a subset of each group's texts that forms a clique.

    `blocks` has those columns plus `text`. Each leader's group is split into `parts` blocks of
    bounded size, indexed by `part`. The centroid is computed from part 0, and every text is
    compared with it once.
    """

    def compute_centroid(block: pa.Table) -> pa.Table:
        centroid = majority_shingles(
            compute_shingles(block["text"].combine_chunks(), shingle_size)
        ).tobytes()
        return (
            block.select(["leader", "parts"])
            .slice(0, 1)
            .append_column("centre", [[centroid]])
        )

    def filter_members(block: pa.Table, centroids: pa.Table) -> pa.Table:
        members = block.select(["leader", "node", "copies"])
        if not (len(block) and len(centroids)):
            return members.slice(0, 0)
        centroid = np.frombuffer(centroids["centre"][0].as_py(), np.uint64)
        shingles = compute_shingles(block["text"].combine_chunks(), shingle_size)
        return members.filter(similarity_lower_bounds(shingles, centroid) >= threshold)

    first_parts = blocks.filter("part = 0").groupBy("leader")
    centroids = first_parts.applyInArrow(
        compute_centroid, "leader bigint, parts bigint, centre binary"
    )
    return (
        blocks.groupBy("leader", "part")
        .cogroup(
            replicate_rows(centroids, "parts", "part", "leader").groupBy(
                "leader", "part"
            )
        )
        .applyInArrow(filter_members, "leader bigint, node bigint, copies bigint")
    )


def majority_shingles(texts: Hashes) -> np.ndarray:
    """Return the shingles that occur in more than half of the texts.

    The result has fewer than twice the mean number of shingles per text.
    """
    shingles, columns, _ = build_incidence(texts)
    return shingles[2 * np.bincount(columns) > len(texts.counts)]


def similarity_lower_bounds(texts: Hashes, centroid: np.ndarray) -> np.ndarray:
    """Return one bound per text. A pair's Jaccard similarity is at least its smaller bound."""
    shingles, columns, rows = build_incidence(texts)
    shared = np.bincount(rows, np.isin(shingles, centroid)[columns])
    missing = len(centroid) - shared
    extra = np.bincount(rows) - shared
    return (len(centroid) - 2 * missing) / (len(centroid) + 2 * extra)
