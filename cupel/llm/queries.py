"""Predefined `query(spark, corpus_dir)` functions and their shared configuration.

The corpus directory holds one Parquet table per entry of `TABLES`. Where DuckDB can compute all or
part of a result, the reference SQL follows the query.
"""

from pyspark.sql import DataFrame, SparkSession

from cupel.functions.expressions import comma_separated, literal, aliased_columns
from cupel.llm import language_model, mixing, pii
from cupel.llm.decontamination import find_leaks
from cupel.llm.jaccard import jaccard_join
from cupel.llm.main_text import extract_main_text
from cupel.llm.sharding import assign_shards
from cupel.llm.subwords import SubwordTokenizer
from cupel.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from cupel.sources.files import escape_glob

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

NUM_SHARDS = 24

# Predicates selecting the documents held out from each model's training for evaluation.
TOXICITY_HELD_OUT = "crc32(string(doc_id)) % 3 <=> 1"
LANGUAGE_HELD_OUT = "crc32(string(doc_id)) % 7 <=> 2"


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read one table from a corpus directory with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(
        escape_glob(f"{corpus_dir}/{name}.parquet")
    )


def fit_corpus_toxicity_model(docs_df: DataFrame, corpus_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on `docs_df` and the corpus labels, excluding the holdout set."""
    labels_df = read_corpus_table(docs_df.sparkSession, corpus_dir, "labels")
    return train_toxicity(docs_df, labels_df.filter(f"NOT {TOXICITY_HELD_OUT}"))


def plan_training_mix(docs_df: DataFrame) -> mixing.Mixture:
    """Plan a mix of 150% of all words, with source weights cycling 5, 2, 1 and a two-epoch cap."""
    weights_df = mixing.cyclic_weights(docs_df, (5, 2, 1))
    return mixing.mix_sources(docs_df, weights_df, volume=1.5, max_epochs=2)


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained on two thirds of the labels."""
    docs_df = read_corpus_table(spark, corpus_dir, "documents")
    scored_df = score_toxicity(docs_df, fit_corpus_toxicity_model(docs_df, corpus_dir))
    return scored_df.select(
        "doc_id", *aliased_columns(held_out=TOXICITY_HELD_OUT), "score", "predicted"
    )


def document_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, and include each text's checksum."""
    sharded_df = assign_shards(
        read_corpus_table(spark, corpus_dir, "documents"), NUM_SHARDS
    )
    return sharded_df.select(
        "doc_id",
        "size",
        *aliased_columns(text_crc32="crc32(coalesce(text, ''))", law="'bytes'"),
        "shard",
        "slot",
        *aliased_columns(grown_shard="CAST(NULL AS INT)"),
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's sampled word count in the training mix, with its source's target."""
    usage_df = plan_training_mix(
        read_corpus_table(spark, corpus_dir, "documents")
    ).usage()
    return usage_df.selectExpr(
        "id AS doc_id", "size", "source_size", "target", "taken", "source"
    )


# Omits `taken`, which depends on hashes. Each recursive step caps sources over the epoch limit.
SOURCE_TARGETS_SQL = f"""
    WITH RECURSIVE sized AS (
        SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '{mixing.WORD_PATTERN}')) AS size
        FROM documents
    ), sources AS (
        SELECT source, sum(size)::BIGINT AS source_size,
               [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
        FROM sized GROUP BY source
    ), levels (step, level) AS (
        SELECT 0, 0::DOUBLE
        UNION ALL
        SELECT step + 1, (
            SELECT sum(if(weight * level > 2 * source_size, -0.5, 1.5) * source_size)
                   / sum(weight) FILTER (weight * level <= 2 * source_size)
            FROM sources)
        FROM levels WHERE step < (SELECT count(*) FROM sources)
    )
    SELECT doc_id, size, source_size,
           least(2 * source_size, weight * (SELECT max(level) FROM levels)) AS target, d.source
    FROM sized d JOIN sources s ON d.source IS NOT DISTINCT FROM s.source"""


def page_main_text(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = extract_main_text(read_corpus_table(spark, corpus_dir, "pages"))
    return pages_df.select(
        "page_id", "url", "text", *aliased_columns(n_chars="bigint(length(text))")
    )


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and best match location."""
    docs_df = read_corpus_table(spark, corpus_dir, "documents")
    leaks_df = find_leaks(docs_df, read_corpus_table(spark, corpus_dir, "benchmark"))
    best_match = "get(leaks, int(array_position(leaks.similarity, array_max(leaks.similarity))) - 1)"
    summary_df = leaks_df.select(
        "doc_id",
        "contaminated",
        *aliased_columns(n_items="size(leaks)", best=best_match),
    )
    return summary_df.select("doc_id", "contaminated", "n_items", "best.*")


def near_duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    clusters_df = jaccard_join(read_corpus_table(spark, corpus_dir, "documents"))
    return clusters_df.select("doc_id", "class_id", "n_links")


NEAR_DUPLICATE_CLASSES_SQL = f"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '{mixing.WORD_PATTERN}') AS words
        FROM documents
    ), shingles AS (
        SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM (
            SELECT DISTINCT doc_id, unnest(list_transform(
                generate_series(1, greatest(len(words) - 4, 1)), lambda i: words[i:i + 4]
            )) AS shingle
            FROM worded)
    ), links AS (
        SELECT a.doc_id, b.doc_id AS other FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
    ), reached (doc_id, other) AS (
        SELECT * FROM links
        UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON r.other = l.doc_id
    )
    SELECT doc_id, class_id, n_links
    FROM (SELECT doc_id, min(other) AS class_id FROM reached GROUP BY doc_id)
    JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id) USING (doc_id)"""


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base kinds."""
    kinds = [recognizer.kind for recognizer in pii.BASE_RECOGNIZERS]
    counts = {
        f"n_{kind}": f"bigint(size(filter(spans, s -> s.kind = '{kind}')))"
        for kind in kinds
    }
    base_spans = (
        f"filter(spans, s -> s.kind IN ({comma_separated(map(literal, kinds))}))"
    )

    def serialize_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    pii_df = pii.detect_pii(read_corpus_table(spark, corpus_dir, "documents"))
    return pii_df.select(
        "doc_id",
        *aliased_columns(
            **counts,
            base_sha256=f"sha2({serialize_spans(base_spans)}, 256)",
            spans=serialize_spans("spans"),
        ),
    )


def language_model_scores(
    spark: SparkSession, corpus_dir: str, ranks: str | None = None
) -> DataFrame:
    """Return each document's log probability under two models trained on 6/7 of the corpus."""
    docs_df = read_corpus_table(spark, corpus_dir, "documents")
    corpus = language_model.encode_corpus(
        docs_df, SubwordTokenizer(ranks), LANGUAGE_HELD_OUT
    )
    scores_df = language_model.score_corpus(
        corpus, language_model.train_language_model(corpus)
    )
    return scores_df.withColumnRenamed("id", "doc_id")


# Omits the attention model. Requires a `crc32` UDF for strings, as DuckDB has no built-in one.
UNIGRAM_SCORES_SQL = f"""
    WITH tokens AS (
        SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out,
               unnest(list_append(regexp_extract_all(translate(
                   coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
               ), '{mixing.WORD_PATTERN}'), '')) AS token
        FROM documents
    ), counts AS (
        SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
    )
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
           (SELECT coalesce(sum(c), 0)::BIGINT FROM counts) AS train_tokens,
           sum(log10((coalesce(c, 0) + 1) / (SELECT coalesce(sum(c + 1), 0) + 1 FROM counts)))
               AS base_score
    FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out"""
