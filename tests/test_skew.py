"""Skew-handling operators must match their standard equivalents and balance work across partitions."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from cupel.jobs.replay import replay_outcomes
from cupel.operators import components, joins, merge, ordered
from cupel.operators.ordered import SLICE, THROUGH, RunningAggregate
from cupel.schemas import build_schema
from tests.comparison import assert_same_rows
from tests.rows import make_silver_row, silver, make_dataframe

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_keyed_df(spark, value_col: str, rows_per_key: dict):
    rows = (
        {"key": key, value_col: n // 2}
        for key, size in rows_per_key.items()
        for n in range(size)
    )
    return make_dataframe(
        spark, build_schema("key", **{value_col: IntegerType()}), *rows
    )


def make_hot_key_df(spark, num_rows: int):
    return spark.range(0, num_rows, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )


def get_largest_group_fraction(df, group_expr: str = "spark_partition_id()") -> float:
    counts = df.selectExpr(f"{group_expr} AS part").groupBy("part").count().collect()
    return max(row["count"] for row in counts) / sum(row["count"] for row in counts)


@pytest.mark.parametrize(
    ("how", "hot_keys"), [("inner", 9), ("left", 9), ("full", 9), ("full", 1)]
)
def test_salted_join_matches_unsalted_join(spark, monkeypatch, how, hot_keys):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", hot_keys)
    left = make_keyed_df(
        spark, "a", {"both": 20, "left": 9, "tall": 15, "wide": 1, "cold": 1, None: 7}
    )
    right = make_keyed_df(
        spark, "b", {"both": 12, "right": 9, "tall": 1, "wide": 15, "cold": 2, None: 7}
    )
    skewed_keys = joins.hot_keys(
        joins.count_rows_per_key(left, right, "key"), "key", rows_per_bucket=2
    )
    salted_df = joins.salted_join(left, right, "key", how, skewed_keys, ["a"], ["b"])
    assert_same_rows(salted_df, left.join(right, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark, settings):
    settings(
        NO_BROADCAST_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    left = make_hot_key_df(spark, 30_000)
    right = spark.range(3).selectExpr("id DIV 3 AS key", "id AS b")
    skewed_keys = joins.hot_keys(
        joins.count_rows_per_key(left, right, "key"), "key", rows_per_bucket=100
    )
    assert get_largest_group_fraction(left.join(right, "key", "full")) > 0.6
    assert (
        get_largest_group_fraction(
            joins.salted_join(left, right, "key", "full", skewed_keys, ["id"], ["b"])
        )
        < 0.2
    )


def test_lookup_join_allows_aqe_to_split_skewed_partition(spark, settings):
    settings(
        NO_BROADCAST_CONF
        | {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = make_hot_key_df(spark, 30_000).selectExpr(
        "key", "sha2(string(id), 256) AS payload"
    )
    lookup_df = df.groupBy("key").count()
    partition_expr = "IF(length(payload) + count > 0, spark_partition_id(), NULL)"
    assert (
        get_largest_group_fraction(df.join(lookup_df, "key", "left"), partition_expr)
        > 0.33
    )
    assert (
        get_largest_group_fraction(
            joins.lookup_join(df, lookup_df, ["key"]), partition_expr
        )
        < 0.2
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, everything_is_hot, how):
    df = make_keyed_df(spark, "a", {"hot": 30, "unmatched": 20, "cold": 1, None: 20})
    lookup_df = make_keyed_df(spark, "b", {"hot": 2, "cold": 1, "unused": 1, None: 1})
    salted_df = joins.salted_lookup_join(df, lookup_df, ["key"], how, spread_by=["a"])
    assert_same_rows(salted_df, df.join(lookup_df, "key", how))


def test_salted_lookup_join_distributes_duplicate_rows(spark, settings):
    settings(NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"})
    df = make_hot_key_df(spark, 600_000).select("key")
    joined_df = joins.salted_lookup_join(df, df.groupBy("key").count(), ["key"])
    assert (
        get_largest_group_fraction(
            joined_df, "IF(count > 0, spark_partition_id(), NULL)"
        )
        < 0.25
    )


def test_salt_bucket_count_scales_with_key_frequency(spark):
    counts_df = spark.sql(
        "VALUES ('huge', 9e6), ('large', 7e4), ('small', 9e3) AS t (key, n)"
    )
    salts = joins.salts_from_counts(counts_df, ["key"], "bigint(n)")
    assert {buckets: len(keys) for buckets, keys in salts.items()} == {2048: 1, 16: 1}


@pytest.mark.parametrize("words", [1, 256])
def test_bloom_prefilter_has_no_false_negatives(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "BLOOM_WORDS", words)
    df = spark.range(20_000).selectExpr("nullif(id, 0) AS key")
    keys_df = df.filter("key IS NULL OR key < 1000")
    matched_df, unmatched_df = (
        joins.bloom_prefilter(df, keys_df, ["key"], how) for how in ("semi", "anti")
    )
    assert keys_df.exceptAll(matched_df).isEmpty()
    assert matched_df.count() + unmatched_df.count() == 20_000
    assert words == 1 or matched_df.count() < 1300


def get_broadcast_bytes(plan) -> int:
    node_bytes = (
        plan.metrics().apply("dataSize").value()
        if plan.nodeName() == "BroadcastExchange"
        else 0
    )
    children = plan.children()
    return node_bytes + sum(
        get_broadcast_bytes(children.apply(n)) for n in range(children.size())
    )


def test_full_bloom_filter_broadcast_is_under_twice_bitset_size(
    spark, settings, monkeypatch
):
    settings({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(joins, "BLOOM_WORDS", 200_000)
    matched_df = joins.bloom_prefilter(
        spark.range(1000), spark.range(1_000_000), ["id"]
    )
    assert len(matched_df.collect()) == 1000
    assert (
        0
        < get_broadcast_bytes(matched_df._jdf.queryExecution().executedPlan())
        < 2 * 8 * 200_000
    )


def make_skewed_reviews(spark, num_rows: int, **column_exprs: str):
    """Build reviews where a third of the rows share one CPF and another third have a null CPF."""
    cpf_expr = "CASE n % 3 WHEN 0 THEN 'person-1' WHEN 1 THEN string(n) END"
    df = (
        spark.range(0, num_rows, 1, 8)
        .toDF("n")
        .join(silver(spark, make_silver_row()).hint("broadcast"))
    )
    column_exprs |= {"id": "string(n)", "cpf": cpf_expr}
    return df.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    ).drop("n")


def test_replay_distributes_hot_and_null_cpfs(spark, settings):
    settings(NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"})
    outcomes_df = replay_outcomes(
        make_skewed_reviews(spark, 450_000), silver(spark, make_silver_row())
    )
    assert (
        get_largest_group_fraction(
            outcomes_df, "IF(hash(outcome) <> 0, spark_partition_id(), NULL)"
        )
        < 0.25
    )


def test_merge_distributes_hot_cpf(spark, settings):
    settings(NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"})
    history_df = make_skewed_reviews(
        spark, 30_000, comment="'OLD'", odate="string(20250101 + n % 28)"
    )
    merged_df = merge.merge_each_date(make_skewed_reviews(spark, 30_000), history_df)
    assert (
        merged_df.filter("cpf = 'person-1'")
        .selectExpr("max(size(historical_data))")
        .first()[0]
        == 1
    )
    assert (
        get_largest_group_fraction(
            merged_df, "IF(size(historical_data) < 9, spark_partition_id(), NULL)"
        )
        < 0.15
    )


def test_only_large_groups_are_sliced(spark):
    sliced_df = ordered.slice_large_groups(
        make_hot_key_df(spark, 1_200_000), ["key"], ["id"]
    )
    assert sliced_df.filter(f"(key = 0) <> ({SLICE} IS NOT NULL)").isEmpty()
    assert get_largest_group_fraction(sliced_df.filter("key = 0"), SLICE) < 0.3


@pytest.mark.parametrize("max_cuts", [12, 1000])
def test_sliced_running_aggregates_match_window_functions(
    spark, everything_is_hot, monkeypatch, max_cuts
):
    monkeypatch.setattr(ordered, "MAX_CUTS", max_cuts)
    rng = Random(3)
    keys = ["hot"] * 6 + [None, None, "a", "b"]
    texts = [None, "", "é", '"\\', "${x}", "😡", "z"]
    rows = (
        {
            "key": rng.choice(keys),
            "text": rng.choice(texts),
            "n": n,
            "v": rng.choice([None, n]),
        }
        for n in range(200)
    )
    df = make_dataframe(
        spark, build_schema("key", "text", n=IntegerType(), v=IntegerType()), *rows
    )
    sliced_df = ordered.slice_large_groups(df, ["key"], ["text", "n"])
    assert sliced_df.select(SLICE).distinct().count() > 4
    actual_df = ordered.with_running_aggregates(
        sliced_df,
        ["key"],
        ["text", "n"],
        before=RunningAggregate("sum", "v"),
        highest=RunningAggregate("max", "v"),
        lowest=RunningAggregate("min", "v", THROUGH),
    )
    window = "PARTITION BY key ORDER BY text, n"
    expected_df = df.selectExpr(
        "*",
        f"coalesce(sum(v) OVER ({window} {ordered.BEFORE}), 0) AS before",
        f"max(v) OVER ({window} {ordered.BEFORE}) AS highest",
        f"min(v) OVER ({window}) AS lowest",
    )
    assert_same_rows(actual_df.drop(SLICE), expected_df)


@pytest.mark.parametrize("links_per_task", [3, 1000])
def test_connected_components_handles_long_chains_and_stars(
    spark, settings, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_CONTRACTION", links_per_task)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(links_per_task)})
    nodes = [f"n{number}" for number in Random(5).sample(range(1000), 200)]
    chain = nodes[:120]
    star = nodes[120:196]
    cycle = nodes[196:]
    edges = [*zip(chain, chain[1:]), *((max(star), leaf) for leaf in star)]
    edges += [
        *zip(cycle, cycle[1:] + cycle[:1]),
        ("alone", "alone"),
        (None, "alone"),
        *edges[:9],
    ]
    Random(6).shuffle(edges)
    edges_df = make_dataframe(
        spark, build_schema("a", "b"), *({"a": a, "b": b} for a, b in edges)
    )
    expected = [
        {"node": node, "root": min(component)}
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(components.connected_components(edges_df), expected)


def test_contraction_partition_count_scales_with_edge_count(
    spark, settings, monkeypatch
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    partition_counts = []
    original_contract = components._contract_in_tasks

    def contract_spy(edges_df):
        partition_counts.append(edges_df.rdd.getNumPartitions())
        return original_contract(edges_df)

    monkeypatch.setattr(components, "_contract_in_tasks", contract_spy)
    chain_df = components.connected_components(
        spark.range(1000).selectExpr("id", "id + 1 AS next")
    )
    assert chain_df.groupBy("root").count().collect() == [
        (0, 1000)
    ] and partition_counts == [1]

    monkeypatch.setattr(components, "LINKS_PER_CONTRACTION", 300)
    star_df = components.connected_components(
        spark.range(1000).selectExpr("id", "-1L AS hub")
    )
    assert star_df.groupBy("root").count().collect() == [
        (-1, 1000)
    ] and partition_counts == [1, 4]
