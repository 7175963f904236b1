"""Text analytics on review comments: top complaints, distinctive terms and topic clustering."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cupel.analytics.ratings import current_reviews
from cupel.functions.expressions import aliased_columns, struct
from cupel.functions.text import extract_terms
from cupel.operators.ranking import top_n_per_group
from cupel.sources.scratch import cached, materialize

# Terms are hashed into this many features, which bounds model size regardless of vocabulary size.
_NUM_TOPIC_FEATURES = 1 << 14

# A clustering is accepted if the largest topic's share of the comments and the ratio of
# within-cluster inertia to total inertia are both within these limits.
MAX_TOPIC_SHARE = 0.6
MAX_INERTIA_RATIO = 0.93

_KMEANS_MAX_ITER = 2**31 - 1

_log = logging.getLogger(__name__)


def top_voted_complaints(raw: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most-voted one- and two-star reviews per app and load date."""
    complaints = raw.filter("rating BETWEEN 1 AND 2").dropna(
        subset=["id", "votes_count", "comment"]
    )
    # Bitwise NOT reverses the sort order of the votes and, unlike negation, can't overflow.
    most_voted = f"min({struct(inverted_votes='~votes_count', rating='rating', comment='comment')})"
    reviews = (
        complaints.groupBy("app", "odate", "id")
        .agg(*aliased_columns(best=most_voted))
        .selectExpr(
            "*", "~best.inverted_votes AS votes_count", "best.rating", "best.comment"
        )
    )
    top_reviews = top_n_per_group(
        reviews.drop("best"), ["app", "odate"], "votes_count DESC, id", top_n
    )
    return top_reviews.select(
        "app", "odate", "position", "id", "votes_count", "rating", "comment"
    )


def complaint_terms(
    silver: DataFrame, top_n: int = 20, min_complaints: int = 3
) -> DataFrame:
    """Return each app's top terms by lift in complaints (stars <= 2) over praise (stars >= 4)."""
    reviews = current_reviews(silver, "app", "comment").filter(
        "stars <= 2 OR stars >= 4"
    )
    counts = aliased_columns(
        complaints="count_if(stars <= 2)", praises="count_if(stars >= 4)"
    )
    # Append an empty sentinel term to every review so that its counts give the app's totals.
    occurrences = reviews.select(
        "app",
        "stars",
        *aliased_columns(
            term=f"explode_outer(array_append({extract_terms('comment')}, ''))"
        ),
    )
    term_counts = occurrences.groupBy("app", "term").agg(*counts)
    # 24 decimal places are enough to distinguish any unequal ratios of counts below a trillion.
    ratio = (
        "CAST(complaints + 1 AS DECIMAL(13, 0)) / CAST(praises + 1 AS DECIMAL(23, 0))"
    )
    top_terms = top_n_per_group(
        term_counts.filter(f"term = '' OR complaints >= {min_complaints:d}"),
        ["app"],
        f"term <> '', {ratio} DESC, complaints DESC, term",
        top_n + 1,
    )

    def smoothed_share(count_col: str) -> str:
        return f"(({count_col} + 1) / (first({count_col}) OVER (PARTITION BY app ORDER BY position) + 2))"

    with_lift = top_terms.select(
        "*",
        *aliased_columns(
            lift=f"{smoothed_share('complaints')} / {smoothed_share('praises')}"
        ),
    )
    return with_lift.filter("term <> ''").selectExpr(
        "app", "position - 1 AS position", "term", "complaints", "praises", "lift"
    )


def _vectorize_terms(comments: DataFrame) -> DataFrame:
    """Add `features`, an L2-normalized binary vector of the hashed `terms`."""
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="held", numFeatures=_NUM_TOPIC_FEATURES
    )
    hashed = hashing_tf.setBinary(True).transform(comments)
    return Normalizer(inputCol="held", outputCol="features").transform(hashed)


def _assign_topics(vectors: DataFrame, num_topics: int, seeds: range) -> DataFrame:
    assignments_by_ratio = {}
    with cached(vectors.select("features")) as points:
        # Spark's k-means fails when k exceeds the number of distinct points.
        num_distinct = points.selectExpr(
            "approx_count_distinct(hash(features))"
        ).first()[0]
        if min(num_topics, num_distinct) < 2:
            return vectors.selectExpr("*", "0 AS topic")
        kmeans = KMeans(
            k=min(num_topics, num_distinct),
            maxIter=_KMEANS_MAX_ITER,
            predictionCol="topic",
        )
        for seed in seeds:
            assignments = kmeans.setSeed(seed).fit(points).transform(vectors)
            if (constraint_ratio := _max_constraint_ratio(assignments)) <= 1:
                return assignments
            assignments_by_ratio[constraint_ratio] = assignments
    _log.warning(
        "The best topics found are %.2f times a bound on size or scatter",
        min(assignments_by_ratio),
    )
    return assignments_by_ratio[min(assignments_by_ratio)]


def _max_constraint_ratio(assignments: DataFrame) -> float:
    """Return the max of the largest topic share and the inertia ratio, each divided by its limit.

    Both are computed on the original terms, not their hashes. The inertia of n unit vectors about
    their centroid is n - ||sum of the vectors||^2 / n.
    """
    weights = assignments.selectExpr(
        "topic", "pow(size(terms), -0.5) AS w", "explode(terms) AS term"
    )
    weight_sums = weights.groupingSets(
        [["topic", "term"], ["term"]], "topic", "term"
    ).agg(*aliased_columns(total="sum(w)", squares="sum(w * w)"))
    metrics = aliased_columns(
        size="sum(squares)", scatter="sum(squares) - sum(total * total) / sum(squares)"
    )
    overall, *topics = (
        weight_sums.groupBy("topic").agg(*metrics).orderBy("topic").collect()
    )
    largest_share = max(topic.size for topic in topics) / overall.size
    inertia_ratio = sum(topic.scatter for topic in topics) / overall.scatter
    return max(largest_share / MAX_TOPIC_SHARE, inertia_ratio / MAX_INERTIA_RATIO)


def comment_topics(
    silver: DataFrame,
    num_topics: int = 8,
    terms_per_topic: int = 5,
    seeds: range = range(7, 17),
) -> DataFrame:
    """Return each distinct comment with its k-means topic and that topic's most frequent terms.

    K-means runs to convergence with each seed in turn until a result satisfies both
    `MAX_TOPIC_SHARE` and `MAX_INERTIA_RATIO`. If none does, the closest is returned with a warning.
    """
    comments = (
        silver.groupBy("comment")
        .agg(*aliased_columns(row_count="count(*)"))
        .select("*", *aliased_columns(terms=extract_terms("comment")))
        .filter("size(terms) > 0")
    )
    assignments = _assign_topics(
        _vectorize_terms(materialize(comments, "comments")), num_topics, seeds
    )
    occurrences = assignments.selectExpr("topic", "explode(terms) AS term")
    term_counts = occurrences.groupBy("topic", "term").count()
    topic_terms = (
        top_n_per_group(term_counts, ["topic"], "count DESC, term", terms_per_topic)
        .groupBy("topic")
        .agg(
            *aliased_columns(
                topic_terms="sort_array(collect_list(struct(position, term))).term"
            )
        )
    )
    return assignments.join(broadcast(topic_terms), "topic", "left").select(
        "comment", "row_count", "topic", "topic_terms"
    )
