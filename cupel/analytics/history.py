"""Review history reports: history joins, change detection and audits of silver's embedded history."""

from pyspark.sql import DataFrame

from cupel.functions.arrays import sorted_distinct
from cupel.functions.expressions import aliased_columns, true_condition_names, struct
from cupel.functions.numbers import canonical_decimal, decimal_value
from cupel.functions.reviews import (
    HISTORY_LENGTH,
    CURRENT_ROW_REVIEW,
    reviews_differ,
    exact_changes,
    recency_sort_key,
    ratings_differ,
    review_from_struct,
    to_history_entry,
)
from cupel.functions.text import text_bytes
from cupel.operators.joins import (
    hot_keys,
    count_rows_per_key,
    bloom_prefilter,
    salted_join,
    salted_lookup_join,
)
from cupel.operators.ordered import (
    RunningAggregate,
    with_running_aggregates,
    slice_large_groups,
)
from cupel.operators.standardize import normalize_comments
from cupel.operators.validation import filter_complete_rows
from cupel.schemas import REVIEW_FIELDS, SNAPSHOT

# Salted joins split a person's rows into blocks of about this many rows per side.
ROWS_PER_BLOCK = 1_000

_MEGABYTE = 1024 * 1024


def _full_join_on_person(new: DataFrame, old: DataFrame) -> DataFrame:
    skewed_keys = hot_keys(count_rows_per_key(new, old, "cpf"), "cpf", ROWS_PER_BLOCK)
    return salted_join(new, old, "cpf", "full", skewed_keys, new.columns, old.columns)


def join_history(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Full outer join incoming reviews to the same person's published reviews.

    Both sides are deduplicated before the join, and hot keys are salted to mitigate skew.
    """
    new = raw.selectExpr("cpf", "id AS new_id", "timestamp AS new_timestamp").distinct()
    version_cols = aliased_columns(
        old_app="app", old_timestamp="timestamp", old_rating="rating"
    )
    old = silver.groupBy("cpf", *version_cols).agg(
        *aliased_columns(old_copies="count(*)")
    )
    joined = _full_join_on_person(new.selectExpr("*", "true AS is_new"), old)
    side = "IF(is_new, IF(old_copies IS NULL, 'new_only', 'both'), 'old_only')"
    return joined.select(*aliased_columns(side=side), "*").drop("is_new")


def join_reviewed_apps(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Full outer join incoming reviews to the apps that the same person has reviewed."""
    reviewed_apps = silver.groupBy("cpf", *aliased_columns(old_app="app")).agg(
        *aliased_columns(old_rows="count(*)")
    )
    return _full_join_on_person(
        raw.select("cpf", "id", "odate", "app").distinct(), reviewed_apps
    )


def version_pairs(batch: DataFrame, silver: DataFrame) -> DataFrame:
    """Return each review's distinct (incoming, published) version pairs with a `changed` flag.

    A review has at most one published version per load date, which bounds the join fan-out.
    """
    new_names, old_names = (
        {field: f"{side}_{field}" for field in REVIEW_FIELDS} for side in ("new", "old")
    )
    incoming = batch.select("id", *REVIEW_FIELDS).withColumnsRenamed(new_names)
    pairs = _join_published_versions(incoming, silver)
    old_cols = aliased_columns(
        **{old_names[field]: f"old.{field}" for field in REVIEW_FIELDS}
    )
    return pairs.select(
        *incoming.columns,
        *old_cols,
        *aliased_columns(changed=reviews_differ(new_names, review_from_struct("old"))),
    )


def version_snapshots(batch: DataFrame, silver: DataFrame) -> DataFrame:
    """Return differing published versions as history entries, per incoming review and load date.

    Each entry takes its segment from the incoming row.
    """
    old_review = review_from_struct("old")
    changed = _join_published_versions(batch, silver).filter(
        reviews_differ(CURRENT_ROW_REVIEW, old_review)
    )
    return changed.select(
        "id",
        "odate",
        *aliased_columns(snapshot=to_history_entry(old_review, "segmento")),
    ).distinct()


def _join_published_versions(incoming: DataFrame, silver: DataFrame) -> DataFrame:
    """Inner join distinct incoming rows to their distinct published versions (`old`) on id."""
    valid_rows = incoming.filter("id IS NOT NULL")
    versions = bloom_prefilter(silver, valid_rows, ["id"]).select(
        "id", *aliased_columns(old=struct(*REVIEW_FIELDS))
    )
    return salted_lookup_join(
        valid_rows.distinct(),
        versions.distinct(),
        ["id"],
        "inner",
        sample_from=valid_rows,
    )


def detect_changes(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Return each redelivered row with the fields that changed since its last published version.

    A missing value on either side doesn't count as a change, and ratings are compared numerically.
    """
    incoming = raw.filter("id IS NOT NULL")
    published = bloom_prefilter(
        silver.filter("id IS NOT NULL"), incoming, ["id"]
    ).select(
        "id",
        *aliased_columns(
            old=struct(*REVIEW_FIELDS),
            old_odate="odate",
            replaced_odate="lead(odate) OVER (PARTITION BY id ORDER BY odate)",
        ),
    )
    joined = salted_lookup_join(incoming, published, ["id"], "inner").filter(
        "old_odate < odate AND (replaced_odate IS NULL OR replaced_odate >= odate)"
    )
    change_conditions = exact_changes(CURRENT_ROW_REVIEW, review_from_struct("old"))
    change_conditions["rating"] = (
        f"abs(rating) < double('inf') AND rating <> {decimal_value('old.rating')}"
    )
    compared = normalize_comments(joined).select(
        "*", *aliased_columns(changed_fields=true_condition_names(change_conditions))
    )
    return compared.select(
        "id",
        "odate",
        "timestamp",
        "old_odate",
        *aliased_columns(changed="size(changed_fields) > 0"),
        "changed_fields",
    )


def previous_review_as_of(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Return each incoming review with the count and latest of its person's earlier published rows.

    This as-of lookup unions both sides into one sorted timeline per person to avoid a range join.
    Timestamps are compared as strings.
    """
    # On timestamp ties, the incoming review sorts first, so the tied published rows aren't counted.
    order_by = ["timestamp", "is_published", "odate", "id"]
    incoming = raw.selectExpr(
        "cpf", "timestamp", "id", "false AS is_published"
    ).dropna()
    published = silver.selectExpr(
        "cpf", "timestamp", "id", "true AS is_published", "odate", "app", "rating"
    )
    timeline = slice_large_groups(
        published.unionByName(incoming.distinct(), allowMissingColumns=True),
        ["cpf"],
        order_by,
        sample_from=published.unionByName(incoming, allowMissingColumns=True),
    )
    review = struct("timestamp", "odate", "id", "app", "rating")
    with_previous = with_running_aggregates(
        timeline,
        ["cpf"],
        order_by,
        earlier_rows=RunningAggregate("sum", "int(is_published)"),
        previous=RunningAggregate("max", f"IF(is_published, {review}, NULL)"),
    )
    previous_cols = {
        f"previous_{field}": f"previous.{field}"
        for field in ("id", "timestamp", "app", "rating")
    }
    return with_previous.filter("NOT is_published").select(
        "id", "cpf", "timestamp", "earlier_rows", *aliased_columns(**previous_cols)
    )


def review_version_intervals(silver: DataFrame) -> DataFrame:
    """Return each review's versions with their validity intervals by load date (SCD Type 2).

    Silver has at most one row per id and load date, so the number of dates bounds each window.
    """
    date_window = "OVER (PARTITION BY id ORDER BY odate)"
    comparable_rating = (
        f"coalesce(concat('=', {canonical_decimal('rating')}), concat('~', rating))"
    )
    deliveries = silver.filter("id IS NOT NULL").select(
        "id",
        "odate",
        *REVIEW_FIELDS,
        *aliased_columns(comparable_rating=comparable_rating),
    )
    content = struct(*REVIEW_FIELDS, rating="comparable_rating")
    numbered = deliveries.select(
        "*",
        *aliased_columns(
            is_first=f"NOT ({content} <=> lag({content}) {date_window})",
            delivery=f"row_number() {date_window}",
            last_delivery="count(*) OVER (PARTITION BY id)",
        ),
    )
    return numbered.filter("is_first").select(
        "id",
        *aliased_columns(version=f"row_number() {date_window}"),
        *REVIEW_FIELDS,
        *aliased_columns(
            valid_from="odate",
            valid_to=f"lead(odate) {date_window}",
            is_current=f"lead(odate) {date_window} IS NULL",
            deliveries=f"coalesce(lead(delivery) {date_window}, last_delivery + 1) - delivery",
        ),
    )


def history_size_profile(silver: DataFrame) -> DataFrame:
    """Report silver's rows, history entries, text bytes and cumulative size per load date."""
    daily_stats = silver.groupBy("odate").agg(
        *aliased_columns(
            row_count="count(*)",
            history_entries=f"sum({HISTORY_LENGTH})",
            longest_history=f"max({HISTORY_LENGTH})",
            row_bytes=f"sum({text_bytes('id', *REVIEW_FIELDS, 'segmento')})",
            history_bytes=f"sum({text_bytes(*(f'historical_data.{field}' for field in SNAPSHOT.names))})",
        )
    )
    cumulative_mb = (
        f"sum(row_bytes + history_bytes) OVER (ORDER BY odate) / {_MEGABYTE}"
    )
    return daily_stats.select("*", *aliased_columns(cumulative_mb=cumulative_mb))


def explode_history(silver: DataFrame) -> DataFrame:
    """Return one row per embedded history entry, with the fields that differ from its parent row."""
    entries = silver.selectExpr("*", "posexplode(historical_data) AS (place, entry)")
    return entries.select(
        "id",
        "odate",
        *aliased_columns(position="place + 1"),
        "entry.*",
        *aliased_columns(
            changed_fields=true_condition_names(
                exact_changes(review_from_struct("entry"), CURRENT_ROW_REVIEW)
            )
        ),
    )


def history_audit(silver: DataFrame) -> DataFrame:
    """Find rows whose embedded history has missing or extra entries relative to earlier loads.

    A row's expected history is counted rather than built: it is all of the person's earlier
    distinct reviews, minus those that match the row. Only the embedded entries are looked up,
    so the cost is linear in the size of the table.
    """
    reviews = (
        filter_complete_rows(silver)
        .groupBy(*REVIEW_FIELDS)
        .agg(*aliased_columns(since="min(odate)"))
    )
    match_counts = _count_history_matches(silver.filter("id IS NOT NULL"), reviews)
    person_daily_counts = (
        reviews.groupBy("cpf", "since")
        .agg(*aliased_columns(added="count(*)"))
        .groupBy("cpf")
        .agg(*aliased_columns(days="collect_list(struct(since, added))"))
    )
    prior_count = "aggregate(days, 0L, (total, day) -> total + IF(day.since < odate, day.added, 0))"
    audited = salted_lookup_join(
        match_counts, person_daily_counts, ["cpf"], spread_by=["id"], sample_from=silver
    ).select(
        "id",
        "odate",
        "cpf",
        *aliased_columns(expected=f"{prior_count} - alike"),
        "embedded",
        *aliased_columns(missing="expected - confirmed", extra="embedded - confirmed"),
    )
    return audited.filter("missing > 0 OR extra > 0")


def _count_history_matches(rows: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count each row's `embedded` and `confirmed` entries and matching earlier reviews (`alike`).

    The row and each of its entries are joined to `reviews` on every review field except the
    rating, which has its own comparison rule.
    """
    join_keys = [field for field in REVIEW_FIELDS if field != "rating"]
    entries = f"transform(array_compact(historical_data), old -> {recency_sort_key(review_from_struct('old'))})"
    is_candidate = f"old.cpf = cpf AND {reviews_differ(CURRENT_ROW_REVIEW, review_from_struct('old'))}"
    candidates = f"array_prepend(filter(entries, old -> {is_candidate}), {recency_sort_key(CURRENT_ROW_REVIEW)})"
    probes = (
        rows.select(
            "*",
            *aliased_columns(entries=f"coalesce({sorted_distinct(entries)}, array())"),
        )
        .selectExpr(
            "id", "odate", "size(entries) AS embedded", f"{candidates} AS candidates"
        )
        .selectExpr(
            "id", "odate", "embedded", "posexplode_outer(candidates) AS (place, probe)"
        )
        .selectExpr("id", "odate", "embedded", "place = 0 AS is_own", "probe.*")
    )
    stored_reviews = reviews.withColumnRenamed("rating", "stored_rating")
    joined = salted_lookup_join(
        probes, stored_reviews, join_keys, spread_by=["id"], sample_from=rows
    )
    ratings_match = f"NOT {ratings_differ('rating', 'stored_rating')}"
    return joined.groupBy("id", "odate", "cpf").agg(
        *aliased_columns(
            embedded="bigint(max(embedded))",
            confirmed="count_if(since < odate AND NOT is_own AND rating = stored_rating)",
            alike=f"count_if(since < odate AND is_own AND {ratings_match})",
        )
    )
