"""Merge incoming reviews with the same person's previously published reviews.

History is aggregated to one row per person, holding that person's distinct reviews, before it is
joined to the batch. The join therefore yields one row per incoming review rather than one per pair.
A Bloom filter prunes unrelated history during the scan, and the rest is aggregated once. Only the
review arrays of hot keys (persons with many incoming rows) are replicated across tasks.
A `batch` is raw rows as returned by `standardize.prepare_batch`.

Merged rows are far larger than their input, since each holds its own copy of a history. Whole load
dates are therefore merged through delivery groups, in which several rows of a person share one
array. A caller that reads the result several times can pass `persist` to store the groups; the
history is then copied only where it is used.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cupel.dates import END_OF_TIME
from cupel.functions.arrays import sorted_distinct
from cupel.functions.expressions import (
    Expr,
    all_present,
    bind,
    hash_bucket,
    literal,
    aliased_columns,
    struct,
)
from cupel.functions.reviews import (
    CURRENT_ROW_REVIEW,
    reviews_differ,
    coalesce_review,
    recency_sort_key,
    review_from_struct,
    to_history_entry,
)
from cupel.operators.joins import LEFT_SALTS, hot_keys, bloom_prefilter, salted_join
from cupel.operators.ranking import latest_per_key
from cupel.operators.standardize import prepare_batch
from cupel.operators.validation import filter_complete_rows, filter_incomplete_rows
from cupel.schemas import RECENCY_ORDER, REVIEW_FIELDS

# A person with more incoming rows than this is salted across several tasks. The threshold is low
# because each of those rows gets a copy of the person's history, which tends to be long as well.
ROWS_PER_BUCKET = 100

MERGED_COLUMNS = ("id", *REVIEW_FIELDS, "segmento", "historical_data")

# Sentinel date that sorts before every load date.
_ALWAYS = "''"

# The default bucket, where a person's history is aggregated. Salted rows use the other buckets.
_HOME = "0L"

_INCOMING = struct(
    "id",
    "segmento",
    "deliveries",
    review=recency_sort_key(CURRENT_ROW_REVIEW),
    since="odate",
)

_EARLIER = "filter(versions, version -> version.since < odate).review"

RowFilter = Callable[[DataFrame], DataFrame]
"""Callback that persists a DataFrame, for example by caching it, and returns the stored rows."""


def get_latest_deliveries(batch: DataFrame) -> DataFrame:
    """Return the latest row per load date and non-null id, with the row count as `deliveries`."""
    rows = batch.filter("id IS NOT NULL").select(
        "odate", "id", *REVIEW_FIELDS, "segmento"
    )
    # The id comes first because sorting is much faster with a high-cardinality leading key.
    return latest_per_key(rows, ["id", "odate"], RECENCY_ORDER, deliveries="count(*)")


def get_fill_candidates(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Return the latest review of each person with a null review field in `rows`.

    The result can include a few other persons due to Bloom filter false positives.
    """
    reviews = bloom_prefilter(history, filter_incomplete_rows(rows), ["cpf"])
    return latest_per_key(reviews.select(*REVIEW_FIELDS), ["cpf"], RECENCY_ORDER)


def merge_with_history(
    batch: DataFrame, history: DataFrame, match_on: str = "cpf", fill_gaps: bool = True
) -> DataFrame:
    """Return the latest delivery of each non-null id in `batch`, enriched from all of `history`.

    `historical_data` lists, from earliest to latest, the distinct reviews of the same person that
    differ from the delivery. With `match_on="id"` it lists the review's own earlier versions.

    `fill_gaps` fills each null field from the person's latest review. That can be a different
    review, so a missing comment or rating is replaced by an older one.
    """
    single_date_df = _with_load_date(batch, literal(END_OF_TIME))
    persons = _summarize_persons(single_date_df, match_on)
    versions = _collect_versions(
        _with_load_date(_prefilter_history(history, persons, match_on), _ALWAYS),
        match_on,
    )
    merged_df = _enrich(
        get_latest_deliveries(single_date_df), versions, persons, match_on, fill_gaps
    )
    return merged_df.select(*MERGED_COLUMNS)


def fill_from_history(raw_df: DataFrame, history: DataFrame) -> DataFrame:
    """Merge raw rows like `merge_with_history`, but much more cheaply, without `historical_data`."""
    filled_df = fill_each_date(
        _with_load_date(raw_df, literal(END_OF_TIME)), _with_load_date(history, _ALWAYS)
    )
    return filled_df.filter("id IS NOT NULL").drop("odate", "deliveries")


def merge_each_date(
    batch: DataFrame, history: DataFrame, persist: RowFilter | None = None
) -> DataFrame:
    """Merge each load date of `batch` independently with all of `history`, which must precede it.

    Returns `odate`, the merged columns and `deliveries`. Rows with a null id pass through
    unchanged, without deduplication or history.
    """
    return _explode_delivery_groups(
        _group_deliveries(batch, history, consecutive=False), persist
    )


def fill_each_date(raw_df: DataFrame, history: DataFrame) -> DataFrame:
    """Fill nulls in each load date of raw rows independently, using earlier dates of `history`.

    The schema is that of `merge_each_date` without `historical_data`. Only incomplete rows are
    joined, and only to their person's latest review of each date.
    """
    batch = prepare_batch(raw_df)
    latest_df = get_latest_deliveries(batch)
    persons = _summarize_persons(
        filter_incomplete_rows(prepare_batch(raw_df, fold=False)), "cpf"
    )
    reviews = _prefilter_history(history, persons, "cpf").select(
        "odate", *REVIEW_FIELDS
    )
    versions = _collect_versions(
        latest_per_key(reviews, ["cpf", "odate"], RECENCY_ORDER), "cpf"
    )
    filled_df = _enrich(filter_incomplete_rows(latest_df), versions, persons, "cpf")
    remaining_df = filled_df.unionByName(_get_null_id_rows(batch)).drop(
        "historical_data"
    )
    return filter_complete_rows(latest_df).unionByName(remaining_df)


def merge_consecutive_dates(
    batch: DataFrame, history: DataFrame, persist: RowFilter | None = None
) -> DataFrame:
    """Merge the load dates of `batch` as if processed sequentially, in one pass over `history`.

    Each date's complete rows, with their filled values, become history for later dates. All of
    `history` must precede the batch. The schema is that of `merge_each_date`.
    """
    return _explode_delivery_groups(
        _group_deliveries(batch, history, consecutive=True), persist
    )


def with_earlier_reviews(rows: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add `earlier`: the same person's sorted, distinct `reviews` from earlier load dates."""
    return _join_earlier_versions(
        rows, _collect_versions(reviews, "cpf"), _summarize_persons(rows, "cpf"), "cpf"
    )


def build_historical_data(reviews: Expr) -> Expr:
    """Build a row's `historical_data` expression from an array of reviews sorted by recency."""
    old_review = review_from_struct("old")
    changed_reviews = (
        f"filter({reviews}, old -> {reviews_differ(CURRENT_ROW_REVIEW, old_review)})"
    )
    return f"coalesce(transform({changed_reviews}, old -> {to_history_entry(old_review, 'segmento')}), array())"


def _with_load_date(rows: DataFrame, odate: Expr) -> DataFrame:
    return rows.withColumn("odate", expr(odate))


def _summarize_persons(batch: DataFrame, key: str) -> DataFrame:
    """Return the row count and last load date of each person in the batch."""
    # Cast the date to int: max over a string would require a sort-based aggregation.
    summary_aggs = aliased_columns(batch_rows="count(*)", last_date="max(int(odate))")
    return batch.filter(f"{key} IS NOT NULL").groupBy(key).agg(*summary_aggs)


def _find_hot_persons(persons: DataFrame, key: str) -> DataFrame:
    counts_df = persons.select(
        key, "last_date", *aliased_columns(left_rows="batch_rows", right_rows="0L")
    )
    return hot_keys(counts_df, key, ROWS_PER_BUCKET)


def _prefilter_history(history: DataFrame, persons: DataFrame, key: str) -> DataFrame:
    # This always-true predicate lets the Bloom filter and the hot key list share one scan.
    return bloom_prefilter(history, persons.filter("batch_rows > 0"), [key])


def _collect_versions(reviews: DataFrame, key: str) -> DataFrame:
    """Collect each person's distinct reviews in ascending order, each with its earliest `since`.

    A review counts as history for load dates after `since`, which is its `odate`. Duplicates are
    removed before the shuffle, so an array is about as long as the `historical_data` to be written.
    """
    entry = struct(review=recency_sort_key(CURRENT_ROW_REVIEW), since="odate")
    by_person = reviews.filter(f"{key} IS NOT NULL").groupBy(key)
    aggregated_df = by_person.agg(*aliased_columns(entries=f"collect_set({entry})"))
    return aggregated_df.select(
        key, *aliased_columns(versions=sorted_distinct("entries", by="review"))
    )


def _history_entry(since: Expr) -> Expr:
    """Build a history-only entry from the current row. Its id is null, so duplicates are equal."""
    null_fields = {
        "id": "string(NULL)",
        "segmento": "string(NULL)",
        "deliveries": "bigint(NULL)",
    }
    return struct(
        **null_fields, review=recency_sort_key(CURRENT_ROW_REVIEW), since=since
    )


def _build_bucketed_entries(
    batch: DataFrame, history: DataFrame, consecutive: bool
) -> DataFrame:
    """Convert each incoming and published review to an `entry` in a per-person `bucket`.

    Entries go to the person's default bucket. The exception is a hot key's incoming rows, which
    are salted across `buckets` other buckets and add at most a history-only entry to the default
    one. Rows with a null `cpf` are distributed by hash.
    """
    persons = _summarize_persons(batch, "cpf")
    hot_keys_df = _find_hot_persons(persons, "cpf").select(
        "cpf", "last_date", *aliased_columns(buckets=LEFT_SALTS)
    )
    # Skip reviews from a person's last date: no row uses them as history, and a hot key has many.
    history_entry = (
        f"IF({consecutive} AND int(odate) < last_date, {_history_entry('odate')}, NULL)"
    )
    salted_entry = struct(
        bucket=f"1L + {hash_bucket(['odate', 'id'], 'buckets')}", entry=_INCOMING
    )
    unsalted_entry = struct(
        bucket=f"IF(cpf IS NULL, xxhash64(odate, id) | 1, {_HOME})", entry=_INCOMING
    )
    hot_key_entries = (
        f"array({salted_entry}, {struct(bucket=_HOME, entry=history_entry)})"
    )
    incoming_df = get_latest_deliveries(batch).join(
        broadcast(hot_keys_df), "cpf", "left"
    )
    bucketed_entries = (
        f"inline(IF(buckets IS NULL, array({unsalted_entry}), {hot_key_entries}))"
    )
    # This always-true predicate lets the Bloom filter and the hot key list share one scan.
    batch_keys_df = persons.filter(
        f"batch_rows > 0 OR ({consecutive} AND last_date > 0)"
    )
    published_df = bloom_prefilter(
        history.filter("cpf IS NOT NULL"), batch_keys_df, ["cpf"]
    )
    return incoming_df.selectExpr("cpf", "buckets", bucketed_entries).unionByName(
        published_df.select(
            "cpf",
            *aliased_columns(
                buckets="int(NULL)", bucket=_HOME, entry=_history_entry(_ALWAYS)
            ),
        )
    )


def _group_deliveries(
    batch: DataFrame, history: DataFrame, consecutive: bool
) -> DataFrame:
    """Group the latest deliveries into small `incoming` arrays, each with its person's `versions`.

    `versions` has the same format as in `_collect_versions`. With `consecutive`, it also includes
    reviews from the batch's own load dates.
    """
    by_bucket = _build_bucketed_entries(batch, history, consecutive).groupBy(
        "cpf", "bucket"
    )
    aggregated_df = by_bucket.agg(
        *aliased_columns(entries="collect_set(entry)", buckets="max(buckets)")
    )
    is_history = f"entry.id IS NULL OR ({consecutive} AND entry.since < last_day)"
    version = struct(review="entry.review", since="entry.since")
    history_versions = (
        f"transform(filter(entries, entry -> {is_history}), entry -> {version})"
    )
    versions = bind(
        "carried",
        bind("last_day", "array_max(entries.since)", history_versions),
        sorted_distinct(
            _replay_load_dates("carried") if consecutive else "carried", by="review"
        ),
    )
    bucket_columns = aliased_columns(
        incoming="filter(entries, entry -> entry.id IS NOT NULL)",
        versions=f"IF(bucket = {_HOME}, {versions}, NULL)",
        targets=f"IF(bucket = {_HOME} AND buckets > 0, sequence(1L, buckets), array(bucket))",
    )
    replicated_df = aggregated_df.select("cpf", *bucket_columns).selectExpr(
        "cpf", "explode_outer(targets) AS bucket", "incoming", "versions"
    )
    # Each bucket has at most one row with `incoming` entries and one with `versions`.
    merge_aggs = aliased_columns(
        incoming="any_value(IF(size(incoming) > 0, incoming, NULL), true)",
        versions="any_value(versions, true)",
    )
    groups_df = (
        replicated_df.repartition("bucket", "cpf")
        .groupBy("cpf", "bucket")
        .agg(*merge_aggs)
    )
    null_id_df = _get_null_id_rows(batch).select(
        *aliased_columns(incoming=f"array({_INCOMING})")
    )
    return groups_df.select("incoming", "versions").unionByName(
        null_id_df, allowMissingColumns=True
    )


def _explode_delivery_groups(
    groups_df: DataFrame, persist: RowFilter | None
) -> DataFrame:
    """Explode delivery groups into merged rows.

    `versions` is scanned only to fill a row's nulls and to build its `historical_data`.
    """
    entries_df = (persist(groups_df) if persist else groups_df).selectExpr(
        "inline(incoming)", "versions"
    )
    rows = entries_df.select(
        "*", *aliased_columns(odate="since", **review_from_struct("review"))
    )
    fields = coalesce_review(
        CURRENT_ROW_REVIEW, review_from_struct(f"try_element_at({_EARLIER}, -1)")
    )
    history_columns = aliased_columns(historical_data=build_historical_data(_EARLIER))
    return rows.select(
        "odate",
        "id",
        *aliased_columns(**fields),
        "segmento",
        *history_columns,
        "deliveries",
    )


def _replay_load_dates(entries: Expr) -> Expr:
    """Replay one person's dates in order, filling nulls and dropping entries that stay incomplete."""
    is_complete = all_present(review_from_struct("entry.review").values())
    filled_review = recency_sort_key(
        coalesce_review(review_from_struct("entry.review"), review_from_struct("donor"))
    )
    date_entries = f"filter({entries}, entry -> entry.since = day)"
    filled_entries = f"transform({date_entries}, entry -> {struct(review=filled_review, since='day')})"
    valid_entries = (
        f"filter({filled_entries}, entry -> day = {_ALWAYS} OR {is_complete})"
    )
    merge_step = (
        f"concat(earlier, {bind('donor', 'array_max(earlier).review', valid_entries)})"
    )
    load_dates = f"sort_array(array_distinct({entries}.since))"
    empty_array = f"slice({entries}, 1, 0)"
    replayed_entries = (
        f"aggregate({load_dates}, {empty_array}, (earlier, day) -> {merge_step})"
    )
    return (
        f"IF(forall({entries}, entry -> {is_complete}), {entries}, {replayed_entries})"
    )


def _join_earlier_versions(
    rows: DataFrame, versions: DataFrame, persons: DataFrame, key: str
) -> DataFrame:
    """Add `earlier`, salting hot keys and reusing the partitioning of `versions` for the rest."""
    hot_keys_df = _find_hot_persons(persons, key).drop("last_date")
    hot_flags_df = broadcast(hot_keys_df.selectExpr(key, "true AS is_busy"))
    flagged_rows_df, flagged_versions_df = (
        df.join(hot_flags_df, key, "left") for df in (rows, versions)
    )
    # Null keys also go through the salted join, which distributes them across buckets.
    is_salted = f"is_busy IS NOT NULL OR {key} IS NULL"
    unsalted_df = flagged_rows_df.filter(f"NOT ({is_salted})").join(
        versions, key, "left"
    )
    hot_rows_df = flagged_rows_df.filter(is_salted)
    hot_versions_df = flagged_versions_df.filter("is_busy").drop("is_busy")
    salted_df = salted_join(
        hot_rows_df, hot_versions_df, key, "left", hot_keys_df, ["odate", "id"], [key]
    )
    return unsalted_df.unionByName(salted_df).select(
        *rows.columns, *aliased_columns(earlier=_EARLIER)
    )


def _enrich(
    latest_df: DataFrame,
    versions: DataFrame,
    persons: DataFrame,
    key: str,
    fill_gaps: bool = True,
) -> DataFrame:
    fields = (
        coalesce_review(
            CURRENT_ROW_REVIEW, review_from_struct("try_element_at(earlier, -1)")
        )
        if fill_gaps
        else CURRENT_ROW_REVIEW
    )
    history_columns = aliased_columns(historical_data=build_historical_data("earlier"))
    return _join_earlier_versions(latest_df, versions, persons, key).select(
        "odate",
        "id",
        *aliased_columns(**fields),
        "segmento",
        *history_columns,
        "deliveries",
    )


def _get_null_id_rows(batch: DataFrame) -> DataFrame:
    default_columns = aliased_columns(historical_data="array()", deliveries="1L")
    return batch.filter("id IS NULL").select(
        "odate", "id", *REVIEW_FIELDS, "segmento", *default_columns
    )
