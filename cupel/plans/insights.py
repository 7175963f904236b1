"""Review analytics by app, person and topic."""

from pyspark.sql import DataFrame, SparkSession

from cupel.analytics import comments, persons, rating_model, ratings
from cupel.plans import sql
from cupel.plans.sandbox import create_dated_table
from cupel.sources.scratch import materialize, new_scratch_path
from cupel.sources.tables import read_table


def _read_raw_and_published(
    spark: SparkSession, folder: str, *columns: str
) -> DataFrame:
    bronze_df = read_table(spark, folder, "bronze_reviews").select(*columns)
    return bronze_df.unionByName(
        read_table(spark, folder, "silver_reviews").select(*columns)
    )


def app_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each app's daily and trailing seven-day mean rating by review date."""
    return ratings.app_rating_trend(read_table(spark, folder, "silver_reviews"))


APP_RATING_TREND_SQL = rf"""
    WITH dated AS (
        SELECT app, stars, TRY_CAST(timestamp[:10] AS DATE) AS review_date
        FROM ({sql.CURRENT_REVIEWS})
        WHERE regexp_matches(timestamp, '^\d{{4}}-\d\d-\d\d')
          AND stars IS NOT NULL AND review_date IS NOT NULL
    ), days AS (
        SELECT app, review_date, count(*) AS reviews, avg(stars) AS mean_stars,
               avg((stars <= 2)::INT) AS negative_share
        FROM dated GROUP BY ALL
    )
    SELECT d.*, count(*) AS reviews_7d, avg(r.stars) AS mean_stars_7d
    FROM days d JOIN dated r
      ON r.app = d.app AND r.review_date BETWEEN d.review_date - 6 AND d.review_date
    GROUP BY ALL"""


def rating_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up review count, person count and mean rating by segment, app and operating system."""
    return ratings.rating_rollup(read_table(spark, folder, "silver_reviews"))


RATING_ROLLUP_SQL = f"""
    SELECT level, if(level >= 1, coalesce(segmento, 'UNKNOWN'), 'ALL') AS segmento,
           if(level >= 2, app, 'ALL') AS app, if(level = 3, upper(trim(os, ' ')), 'ALL') AS os,
           count(*) AS reviews, count(stars) AS rated, count(DISTINCT cpf) AS persons,
           avg(stars) AS mean_stars
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS level FROM ({sql.CURRENT_REVIEWS}))
    GROUP BY 1, 2, 3, 4"""


def release_rating_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each app release's mean rating with that of the previous release."""
    return ratings.release_rating_change(read_table(spark, folder, "silver_reviews"))


RELEASE_RATING_CHANGE_SQL = rf"""
    SELECT app, parts[1]::INT AS major, parts[2]::INT AS minor, parts[3]::INT AS patch,
           count(*) AS reviews, avg(stars) AS mean_stars, stddev_samp(stars) AS stddev_stars,
           lag(mean_stars) OVER (PARTITION BY app ORDER BY major, minor, patch) AS previous_mean,
           mean_stars - previous_mean AS change
    FROM (
        SELECT *, string_split(app_version, '.') AS parts FROM ({sql.CURRENT_REVIEWS})
        WHERE stars IS NOT NULL AND regexp_full_match(app_version, '(\d{{1,9}}\.){{2}}\d{{1,9}}'))
    GROUP BY app, major, minor, patch"""


def rating_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count rating transitions between a person's consecutive reviews of an app."""
    return ratings.rating_transitions(read_table(spark, folder, "silver_reviews"))


RATING_TRANSITIONS_SQL = f"""
    SELECT app, from_stars, to_stars, count(*) AS transitions, count(DISTINCT cpf) AS persons,
           count(*) / sum(count(*)) OVER (PARTITION BY app, from_stars) AS share
    FROM (
        SELECT app, cpf, floor(stars)::INT AS from_stars,
               lead(from_stars) OVER (PARTITION BY cpf, app ORDER BY timestamp, id) AS to_stars
        FROM ({sql.CURRENT_REVIEWS}) WHERE stars IS NOT NULL)
    WHERE to_stars IS NOT NULL GROUP BY app, from_stars, to_stars"""


def rating_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure distribution drift between each incoming batch and the app's published ratings."""
    bronze_df = read_table(spark, folder, "bronze_reviews")
    return ratings.rating_drift(bronze_df, read_table(spark, folder, "silver_reviews"))


RATING_DRIFT_SQL = f"""
    WITH batches AS (
        SELECT app, odate, list(rating) AS fresh FROM bronze_reviews
        WHERE rating BETWEEN 1 AND 5 GROUP BY ALL
    ), compared AS (
        SELECT *, (
            SELECT list({sql.parse_double("rating")}) FROM silver_reviews s
            WHERE s.app = b.app AND s.odate < b.odate AND {sql.parse_double("rating")} BETWEEN 1 AND 5
        ) AS earlier
        FROM batches b
    ), classes AS (
        SELECT *, (len(list_filter(fresh, lambda r: floor(r) = c)) + 1) / (len(fresh) + 5) AS p,
               (len(list_filter(earlier, lambda r: floor(r) = c)) + 1) / (len(earlier) + 5) AS q
        FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS c FROM compared)
    )
    SELECT app, odate, len(fresh) AS batch_rows, coalesce(len(earlier), 0) AS history_rows,
           list_avg(fresh) AS batch_mean, list_avg(earlier) AS history_mean,
           sum((p - q) * ln(p / q)) AS drift
    FROM classes GROUP BY ALL"""


def person_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each person's published reviews."""
    return persons.person_profile(read_table(spark, folder, "silver_reviews"))


PERSON_PROFILE_SQL = f"""
    SELECT cpf, count(*) AS reviews, count(DISTINCT app) AS apps,
           count(DISTINCT customer_id) AS accounts, min(odate) AS first_odate,
           max(odate) AS last_odate, avg(stars) AS mean_stars,
           first(rating ORDER BY timestamp DESC, id DESC) AS latest_rating,
           string_agg(DISTINCT label, ',' ORDER BY label) AS segments
    FROM (SELECT *, upper(coalesce(segmento, 'UNKNOWN')) AS label FROM ({sql.CURRENT_REVIEWS}))
    GROUP BY cpf"""


def reviewer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly cohort retention, counting persons who return with new reviews."""
    return persons.reviewer_cohorts(read_table(spark, folder, "silver_reviews"))


REVIEWER_COHORTS_SQL = f"""
    WITH reviews AS (
        SELECT cpf, date_trunc('week', {sql.load_date("odate")})::DATE AS week FROM silver_reviews
        WHERE id IS NOT NULL AND week IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY odate) = 1
    ), members AS (
        SELECT cpf, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
        FROM reviews GROUP BY cpf
    )
    SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since,
           count(DISTINCT cpf) AS active_persons, count(*) AS reviews, cohort_size,
           count(DISTINCT cpf) / cohort_size AS retention
    FROM reviews JOIN members USING (cpf) GROUP BY cohort_week, weeks_since, cohort_size"""


def identity_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group taxpayer numbers (CPFs) into connected components linked by shared accounts."""
    return persons.identity_components(
        _read_raw_and_published(spark, folder, "cpf", "customer_id")
    )


IDENTITY_COMPONENTS_SQL = """
    WITH RECURSIVE holdings AS (
        SELECT cpf, nullif(customer_id, '') AS account FROM bronze_reviews WHERE cpf IS NOT NULL
        UNION SELECT cpf, nullif(customer_id, '') FROM silver_reviews
    ), reaches (cpf, other) AS (
        SELECT cpf, cpf FROM holdings
        UNION
        SELECT b.cpf, r.other FROM reaches r
        JOIN holdings a ON a.cpf = r.cpf JOIN holdings b ON b.account = a.account
        WHERE r.other < b.cpf
    )
    SELECT cpf, group_cpf, count(*) OVER (PARTITION BY group_cpf) AS group_size, accounts
    FROM (SELECT cpf, min(other) AS group_cpf FROM reaches GROUP BY cpf)
    JOIN (SELECT cpf, count(account) AS accounts FROM holdings GROUP BY cpf) USING (cpf)"""


def spread_person_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distribute each person's raw reviews evenly and deterministically across ten salt buckets."""
    return persons.assign_salt_buckets(read_table(spark, folder, "bronze_reviews"))


def heavy_hitter_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Find persons with enough rows to cause data skew in the history merge."""
    return persons.heavy_hitter_persons(_read_raw_and_published(spark, folder, "cpf"))


def approx_distinct_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Store a sketch per app and load date, then estimate distinct persons from the sketches alone."""
    sketch_table = create_dated_table(spark, persons.PERSON_SKETCHES)
    reviews_df = _read_raw_and_published(spark, folder, "app", "odate", "cpf")
    num_partitions = spark.sparkContext.defaultParallelism
    sketch_table.replace(
        persons.person_sketches(reviews_df).repartition(num_partitions, "odate")
    )
    return persons.approx_distinct_persons(sketch_table.read())


def top_voted_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten low-rated raw reviews with the most votes, per app and load date."""
    return comments.top_voted_complaints(read_table(spark, folder, "bronze_reviews"))


TOP_VOTED_COMPLAINTS_SQL = """
    WITH candidates AS (
        SELECT * FROM bronze_reviews
        WHERE id IS NOT NULL AND votes_count IS NOT NULL AND comment IS NOT NULL
          AND rating BETWEEN 1 AND 2
        QUALIFY row_number() OVER (
            PARTITION BY app, odate, id ORDER BY votes_count DESC, rating, comment) = 1
    )
    SELECT app, odate,
           (row_number() OVER (PARTITION BY app, odate ORDER BY votes_count DESC, id))::INT
               AS position,
           id, votes_count, rating, comment
    FROM candidates QUALIFY position <= 10"""


def complaint_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the twenty terms per app with the highest lift in negative versus positive reviews."""
    return comments.complaint_terms(read_table(spark, folder, "silver_reviews"))


COMPLAINT_TERMS_SQL = f"""
    WITH reviews AS ({sql.CURRENT_REVIEWS}), words AS (
        SELECT app, term, count(DISTINCT id) FILTER (stars <= 2) AS complaints,
               count(DISTINCT id) FILTER (stars >= 4) AS praises
        FROM (SELECT *, unnest(regexp_extract_all(comment, '[A-Z]{{4,}}')) AS term FROM reviews)
        GROUP BY app, term HAVING complaints >= 3
    ), totals AS (
        SELECT app, count(*) FILTER (stars <= 2) AS c, count(*) FILTER (stars >= 4) AS p
        FROM reviews GROUP BY app
    )
    SELECT app, (row_number() OVER (
               PARTITION BY app
               ORDER BY (complaints + 1) / (praises + 1) DESC, complaints DESC, term
           ))::INT AS position,
           term, complaints, praises,
           ((complaints + 1) / (c + 2)) / ((praises + 1) / (p + 2)) AS lift
    FROM words JOIN totals USING (app) QUALIFY position <= 20"""


def comment_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Group published comments into eight topics, each labeled with its most frequent terms."""
    return comments.comment_topics(read_table(spark, folder, "silver_reviews"))


def predict_rating_from_comment(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model on silver and predict each raw review's rating from its comment."""
    silver_df = read_table(spark, folder, "silver_reviews")
    bronze_df = read_table(spark, folder, "bronze_reviews")
    incoming_df = bronze_df.select("id", "odate", "comment", "rating").dropna(
        subset=["id", "comment"]
    )
    model_path = new_scratch_path(spark, "rating-model")
    rating_model.train_rating_model(silver_df, model_path)
    scored_df = rating_model.predict_ratings(incoming_df, model_path)
    predictions_df = materialize(scored_df, "predictions")
    rating_model.report_rating_error(predictions_df, silver_df)
    return predictions_df
