"""Reviewer analytics: profiles, cohorts, identity resolution and heavy hitters."""

from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StringType

from cupel.analytics.ratings import current_reviews
from cupel.functions.expressions import hash_bucket, aliased_columns, struct
from cupel.functions.reports import segment_label
from cupel.functions.times import parse_load_date, week_start
from cupel.operators.components import connected_components
from cupel.operators.joins import salted_lookup_join
from cupel.schemas import build_schema
from cupel.sources.scratch import materialize

PERSON_SKETCHES = build_schema(
    "app", row_count=LongType(), sketch=BinaryType(), odate=StringType()
)

# HyperLogLog with 2^14 registers takes at most 16 KB and has a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# A frequent-items sketch of this size has an error of at most 0.035% of the row count.
_MAX_TRACKED_PERSONS = 10_000

# Per-partition sketches are first merged in this many groups, so no single task merges them all.
_SUMMARY_GROUPS = 256


def person_profile(silver: DataFrame) -> DataFrame:
    """Aggregate current reviews into one summary row per person."""
    reviews = current_reviews(
        silver, "cpf", "customer_id", "app", "timestamp", "segmento"
    )
    return reviews.groupBy("cpf").agg(
        *aliased_columns(
            reviews="count(*)",
            apps="bigint(size(collect_set(app)))",
            accounts="count(DISTINCT customer_id)",
            first_odate="min(odate)",
            last_odate="max(odate)",
            mean_stars="avg(stars)",
            latest_rating=f"max({struct('timestamp', 'id', 'rating')}).rating",
            segments=segment_label("collect_set(coalesce(segmento, 'UNKNOWN'))"),
        )
    )


def reviewer_cohorts(silver: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by the week of each person's first review.

    A review counts in the week of its first load; redeliveries and edits don't count as activity.
    """
    loads = silver.select(
        "id", "cpf", *aliased_columns(day=parse_load_date("odate"))
    ).dropna()
    weekly_activity = (
        loads.groupBy("id")
        .agg(*aliased_columns(first=f"min({struct('day', 'cpf')})"))
        .groupBy(*aliased_columns(cpf="first.cpf", week=week_start("first.day")))
        .agg(*aliased_columns(reviews="count(*)"))
    )
    cohorts = (
        weekly_activity.select(
            "*", *aliased_columns(cohort_week="min(week) OVER (PARTITION BY cpf)")
        )
        .groupBy(
            "cohort_week",
            *aliased_columns(weeks_since="int(datediff(week, cohort_week) DIV 7)"),
        )
        .agg(*aliased_columns(active_persons="count(*)", reviews="sum(reviews)"))
    )
    cohort_size = (
        "first(active_persons) OVER (PARTITION BY cohort_week ORDER BY weeks_since)"
    )
    return cohorts.select(
        "*",
        *aliased_columns(
            cohort_size=cohort_size, retention=f"active_persons / {cohort_size}"
        ),
    )


def identity_components(reviews: DataFrame) -> DataFrame:
    """Assign each cpf to its connected component in the graph of cpfs linked by shared accounts."""
    account_usage = reviews.filter("cpf IS NOT NULL").selectExpr(
        "cpf", "nullif(customer_id, '') AS account"
    )
    person_accounts = materialize(account_usage.distinct(), "holdings")
    shared_accounts = (
        person_accounts.groupBy("account")
        .agg(*aliased_columns(first_holder="min(cpf)", holders="count(*)"))
        .filter("holders > 1")
    )
    edges = salted_lookup_join(
        person_accounts, shared_accounts, ["account"], "inner", spread_by=["cpf"]
    )
    edges = materialize(edges.select("cpf", "first_holder"), "shared-accounts")
    members = connected_components(edges).toDF("cpf", "group_cpf")
    component_sizes = members.groupBy("group_cpf").agg(
        *aliased_columns(group_size="count(*) + 1")
    )
    linked_persons = salted_lookup_join(
        members, component_sizes, ["group_cpf"], spread_by=["cpf"]
    ).unionByName(component_sizes.selectExpr("*", "group_cpf AS cpf"))
    account_counts = person_accounts.groupBy("cpf").agg(
        *aliased_columns(accounts="count(account)")
    )
    return account_counts.join(linked_persons, "cpf", "left").select(
        "cpf",
        *aliased_columns(
            group_cpf="coalesce(group_cpf, cpf)", group_size="coalesce(group_size, 1)"
        ),
        "accounts",
    )


def assign_salt_buckets(raw: DataFrame, num_buckets: int = 10) -> DataFrame:
    """Distribute each person's reviews evenly across salt buckets using a deterministic hash."""
    person_reviews = (
        raw.select("cpf", "id")
        .dropna()
        .groupBy("cpf", "id")
        .agg(*aliased_columns(row_count="count(*)"))
    )
    return person_reviews.select(
        "*", *aliased_columns(bucket=hash_bucket(["cpf", "id"], num_buckets))
    )


def rows_per_person(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Count each person's rows in bronze and in silver."""
    combined = raw.selectExpr("cpf", "true AS is_raw").union(
        silver.selectExpr("cpf", "false")
    )
    counts = aliased_columns(
        bronze_rows="count_if(is_raw)", silver_rows="count_if(NOT is_raw)"
    )
    return combined.filter("cpf IS NOT NULL").groupBy("cpf").agg(*counts)


def heavy_hitter_persons(reviews: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the persons whose estimated share of the rows is at least `min_share`.

    Only bounded-size sketches are shuffled, rather than a count for every person.
    """
    persons = reviews.filter("cpf IS NOT NULL")
    top_k = f"approx_top_k(cpf, {_MAX_TRACKED_PERSONS}, {_MAX_TRACKED_PERSONS})"
    return (
        persons.selectExpr(
            "cpf", f"pmod(spark_partition_id(), {_SUMMARY_GROUPS}) AS tasks"
        )
        .groupBy("tasks")
        .agg(*aliased_columns(summary=top_k))
        .selectExpr("inline(summary) AS (cpf, rows)")
        .groupBy("cpf")
        .agg(*aliased_columns(estimated_rows="sum(rows)"))
        .withColumn("total_rows", persons.selectExpr("count(*)").scalar())
        .filter(f"estimated_rows >= {min_share}D * total_rows")
    )


def person_sketches(reviews: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of distinct persons per app and load date."""
    # The sketch ignores empty strings, so prefix every cpf with a character.
    sketch = f"hll_sketch_agg(concat('#', cpf), {_HLL_LG_CONFIG_K})"
    by_app_date = reviews.filter("cpf IS NOT NULL").groupBy("app", "odate")
    return by_app_date.agg(*aliased_columns(row_count="count(*)", sketch=sketch))


def approx_distinct_persons(sketches: DataFrame) -> DataFrame:
    """Estimate each app's daily and cumulative distinct persons from `person_sketches` alone."""
    cumulative_sketch = aliased_columns(
        so_far="hll_union_agg(sketch) OVER (PARTITION BY app ORDER BY odate)"
    )
    # Union each sketch with itself: only after a union is its estimate independent of insert order.
    estimates = aliased_columns(
        persons_day="hll_sketch_estimate(hll_union(sketch, sketch))",
        persons_to_date="hll_sketch_estimate(hll_union(so_far, so_far))",
    )
    return sketches.select("*", *cumulative_sketch).select(
        "app", "odate", "row_count", *estimates
    )
