"""App rating reports: trends, rollups, release comparisons, transitions and drift."""

from pyspark.sql import DataFrame

from cupel.functions.expressions import aliased_columns, struct
from cupel.functions.numbers import parse_star_rating
from cupel.functions.times import parse_leading_date
from cupel.operators.ordered import (
    RunningAggregate,
    with_running_aggregates,
    slice_large_groups,
)
from cupel.operators.ranking import latest_per_key

_STAR_CLASSES = range(1, 6)

_RELEASE_PARTS = ("major", "minor", "patch")


def current_reviews(silver: DataFrame, *columns: str) -> DataFrame:
    """Return each review's latest published row: id, odate, rating, `columns` and `stars`.

    `stars` is null if the rating is invalid.
    """
    reviews = silver.filter("id IS NOT NULL").select("id", "odate", "rating", *columns)
    return latest_per_key(reviews, ["id"], ["odate"]).select(
        "*", *aliased_columns(stars=parse_star_rating("rating"))
    )


def app_rating_trend(silver: DataFrame) -> DataFrame:
    """Compute each app's mean rating per review date and over the trailing seven calendar days."""
    with_review_date = silver.select(
        "*", *aliased_columns(review_date=parse_leading_date("timestamp"))
    )
    daily_stats = (
        current_reviews(with_review_date, "app", "review_date")
        .filter("stars IS NOT NULL AND review_date IS NOT NULL")
        .groupBy("app", "review_date")
        .agg(
            *aliased_columns(
                reviews="count(*)", stars="sum(stars)", negative="count_if(stars <= 2)"
            )
        )
    )
    window_7d = (
        "OVER (PARTITION BY app ORDER BY unix_date(review_date) RANGE 6 PRECEDING)"
    )
    return daily_stats.select(
        "app",
        "review_date",
        "reviews",
        *aliased_columns(
            mean_stars="stars / reviews",
            negative_share="negative / reviews",
            reviews_7d=f"sum(reviews) {window_7d}",
            mean_stars_7d=f"sum(stars) {window_7d} / sum(reviews) {window_7d}",
        ),
    )


def rating_rollup(silver: DataFrame) -> DataFrame:
    """Roll up reviews, persons and mean rating by segment, app and OS, labelling subtotals `ALL`."""
    dimensions = ("segmento", "app", "os")
    reviews = current_reviews(silver, "cpf", *dimensions).selectExpr(
        "coalesce(segmento, 'UNKNOWN') AS segmento",
        "app",
        "upper(trim(os)) AS os",
        "cpf",
        "stars",
    )
    rollup = reviews.rollup(*dimensions).agg(
        *aliased_columns(
            level=f"{len(dimensions)} - bit_count(grouping_id())",
            reviews="count(*)",
            rated="count(stars)",
            persons="count(DISTINCT cpf)",
            mean_stars="avg(stars)",
        )
    )
    labels = {
        name: f"IF(level > {depth}, {name}, 'ALL')"
        for depth, name in enumerate(dimensions)
    }
    return rollup.select(
        "level", *aliased_columns(**labels), "reviews", "rated", "persons", "mean_stars"
    )


def release_rating_change(silver: DataFrame) -> DataFrame:
    """Compare each `major.minor.patch` release's mean rating with that of the previous release."""
    version_parts = {
        name: f"int(split_part(app_version, '.', {position}))"
        for position, name in enumerate(_RELEASE_PARTS, start=1)
    }
    metrics = aliased_columns(
        reviews="count(*)", mean_stars="avg(stars)", stddev_stars="stddev_samp(stars)"
    )
    releases = (
        current_reviews(silver, "app", "app_version")
        .filter(
            r"stars IS NOT NULL AND app_version RLIKE r'\A\d{1,9}\.\d{1,9}\.\d{1,9}\z'"
        )
        .groupBy("app", *aliased_columns(**version_parts))
        .agg(*metrics)
    )
    previous_mean = (
        "lag(mean_stars) OVER (PARTITION BY app ORDER BY major, minor, patch)"
    )
    return releases.select(
        "*",
        *aliased_columns(
            previous_mean=previous_mean, change=f"mean_stars - {previous_mean}"
        ),
    )


def rating_transitions(silver: DataFrame) -> DataFrame:
    """Count star rating transitions between each person's consecutive reviews, per app."""
    keys = ["cpf", "app"]
    order_by = ["timestamp", "id"]
    rated = current_reviews(silver, *keys, "timestamp").filter("stars IS NOT NULL")
    reviews = rated.select(*keys, *order_by, *aliased_columns(to_stars="int(stars)"))
    with_previous = with_running_aggregates(
        slice_large_groups(reviews, keys, order_by, sample_from=silver),
        keys,
        order_by,
        previous=RunningAggregate("max", struct(*order_by, stars="to_stars")),
    )
    transitions = (
        with_previous.filter("previous IS NOT NULL")
        .groupBy("app", *aliased_columns(from_stars="previous.stars"), "to_stars")
        .agg(*aliased_columns(transitions="count(*)", persons="count(DISTINCT cpf)"))
    )
    share = "transitions / sum(transitions) OVER (PARTITION BY app, from_stars)"
    return transitions.select("*", *aliased_columns(share=share))


def rating_drift(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Compute each batch's population stability index (PSI) against the app's earlier ratings.

    Add-one smoothing prevents an empty class from making the index infinite.
    """
    batches = raw.selectExpr("app", "odate", "false AS is_history", "rating AS stars")
    history = silver.select(
        "app",
        "odate",
        *aliased_columns(is_history="true", stars=parse_star_rating("rating")),
    )
    totals = {"rows": "count(*)", "stars": "sum(stars)"}
    totals |= {f"class_{c}": f"count_if(floor(stars) = {c})" for c in _STAR_CLASSES}
    daily_stats = (
        batches.unionByName(history)
        .filter("stars BETWEEN 1 AND 5")
        .groupBy("app", "odate", "is_history")
        .agg(*aliased_columns(**totals))
    )
    # A batch sorts before history with the same load date, so its baseline excludes that date.
    history_window = "OVER (PARTITION BY app ORDER BY odate, is_history)"
    history_totals = {
        f"history_{name}": f"sum(IF(is_history, {name}, NULL)) {history_window}"
        for name in totals
    }

    def psi_term(star_class: int) -> str:
        p = f"((class_{star_class} + 1) / (rows + {len(_STAR_CLASSES)}))"
        q = f"((history_class_{star_class} + 1) / (history_rows + {len(_STAR_CLASSES)}))"
        return f"({p} - {q}) * ln({p} / {q})"

    metrics = aliased_columns(
        batch_rows="rows",
        history_rows="coalesce(history_rows, 0)",
        batch_mean="stars / rows",
        history_mean="history_stars / history_rows",
        drift=" + ".join(map(psi_term, _STAR_CLASSES)),
    )
    with_history = daily_stats.select("*", *aliased_columns(**history_totals)).filter(
        "NOT is_history"
    )
    return with_history.select("app", "odate", *metrics)
