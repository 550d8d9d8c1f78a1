"""Test generic operators against plain Spark or brute-force results, including under key skew."""

import random
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from coachtally.errors import SchemaError
from coachtally.operators import columns, graphs, joins, ordering, similarity
from tests.support import (
    assert_tables_equal,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
)

# With 16 tasks, each gets 0.06 of the rows when balanced; an unsplit hot key gets at least 0.33.
MAX_BALANCED_TASK_SHARE = 0.2


@pytest.fixture
def wide_shuffles(spark, no_broadcast):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        yield


def get_max_task_share(df) -> float:
    task_ids = df.select(F.spark_partition_id().alias("task"), "*").toArrow()["task"]
    return max(task_ids.value_counts().field("counts").to_pylist()) / len(task_ids)


def make_skewed_df(spark, rows: int = 9_000):
    """Build a DataFrame split evenly between hot key 7, null keys and low-frequency keys."""
    bucket = F.col("id") % 3
    key = F.when(bucket == 0, 7).when(bucket == 1, F.col("id") % 1_000)
    return spark.range(rows, numPartitions=4).select(key.alias("key"), "id")


def test_column_operators_preserve_order_and_handle_special_characters(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], ["a", "Mgr. of `X`", "Client's: 9", "d"])
    assert columns.drop_column_range(df, "Mgr. of `X`", "Client's: 9").columns == [
        "a",
        "d",
    ]
    assert columns.drop_columns(df, "Mgr. of `X`").columns == ["a", "Client's: 9", "d"]
    assert collect_sorted_rows(columns.insert_column(df, 2, "new", F.lit(0))) == [
        (1, 2, 0, 3, 4)
    ]
    assert collect_sorted_rows(columns.mask_rows(df, F.col("a") > 1)) == [(None,) * 4]


@pytest.mark.parametrize(
    "misuse",
    [
        lambda df: columns.drop_columns(df, "a", "nope"),
        lambda df: columns.drop_column_range(df, "a", "nope"),
        lambda df: columns.drop_column_range(df, "b", "a"),
        lambda df: columns.insert_column(df, 0, "a", F.lit(0)),
        lambda df: columns.insert_column(df, 3, "c", F.lit(0)),
    ],
)
def test_column_operators_reject_invalid_names_and_positions(spark, misuse):
    with pytest.raises(SchemaError):
        misuse(spark.createDataFrame([], "a int, b int"))


@pytest.mark.parametrize(
    "salt", [{"row_id": "id"}, {"spread_by": ["id"]}], ids=["id", "no id"]
)
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_and_salts_hot_keys(
    spark, wide_shuffles, how, salt
):
    facts = make_skewed_df(spark)
    lookup = spark.range(500).select(
        F.col("id").cast("int").alias("key"), F.lit("x").alias("tag")
    )
    joined = joins.lookup_join(facts, lookup, "key", how, **salt)
    expected = facts.join(lookup, "key", how)
    assert_tables_equal(joined, expected)
    assert (
        get_max_task_share(joined)
        < MAX_BALANCED_TASK_SHARE
        < get_max_task_share(expected)
    )


def test_lookup_join_broadcasts_only_small_lookups(spark):
    def get_join_plan(lookup_rows):
        lookup = spark.range(lookup_rows).toDF("key")
        return get_physical_plan(
            joins.lookup_join(make_skewed_df(spark, 2_000_000), lookup, "key")
        )

    assert "BroadcastHashJoin" in get_join_plan(1_000)
    assert "Broadcast" not in get_join_plan(10**9)


def test_group_max_distributes_duplicate_rows_across_partitions(spark, wide_shuffles):
    df = spark.range(6_400, numPartitions=64).select(
        F.lit(7).alias("key"), F.lit(1).alias("v")
    )
    assert get_max_task_share(joins.with_group_max(df, "key", "v", "top")) < 0.33


@pytest.mark.parametrize("null_keys_match", [True, False])
@pytest.mark.parametrize("how", ["full", "inner"])
def test_merge_matches_plain_join_with_skew_on_either_side(
    spark, wide_shuffles, how, null_keys_match
):
    def make_df(key_counts):
        rows = [
            (key, i % 400) for key, count in key_counts.items() for i in range(count)
        ]
        return spark.createDataFrame(rows, "key string, value int")

    left = make_df(
        {"left": 3000, "right": 2, "both": 40, "only left": 900, "a": 1, None: 30}
    )
    right = make_df(
        {"left": 1, "right": 1500, "both": 50, "only right": 900, "b": 2, None: 25}
    )
    merged = joins.merge(left, right, "key", how, null_keys_match=null_keys_match)
    join_condition = (
        left.key.eqNullSafe(right.key) if null_keys_match else left.key == right.key
    )
    expected = left.join(right, join_condition, how).select(
        F.coalesce(left.key, right.key), left.value, right.value
    )
    assert_tables_equal(merged, expected.toDF("key", "value_x", "value_y"))
    assert get_max_task_share(merged) < MAX_BALANCED_TASK_SHARE


def test_merge_stays_balanced_when_small_inputs_fan_out(spark):
    df = spark.createDataFrame([(None, i) for i in range(600)], "key int, id int")
    assert get_max_task_share(joins.merge(df, df, "key")) < 0.5


def test_merge_emits_no_unmatched_rows_for_empty_salt_buckets(spark, wide_shuffles):
    left = spark.range(1_000, numPartitions=1).select(
        F.lit(7).alias("key"), F.lit(1).alias("a")
    )
    right = spark.createDataFrame([(7, 2)], "key int, b int")
    assert collect_sorted_rows(joins.merge(left, right, "key")) == [(7, 1, 2)] * 1_000


@pytest.mark.parametrize("every", [1, 700])
def test_with_previous_forward_fills_across_range_partitions(
    spark, wide_shuffles, every
):
    df = make_skewed_df(spark).dropna()
    value = F.when(F.col("id") % every == 0, F.col("id"))
    result = ordering.with_previous(df, "key", ["id"], value, "previous")
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_tables_equal(
        result, df.withColumn("previous", F.last(value, True).over(window))
    )
    assert get_max_task_share(result) < MAX_BALANCED_TASK_SHARE


@pytest.mark.parametrize("key", ["id * id * id - 500", "md5(string(id))"])
def test_row_index_is_contiguous_for_any_key_distribution_or_partitioning(
    spark, wide_shuffles, key
):
    df = spark.range(5_000).select(F.expr(key).alias("key"))
    expected = [
        (index, value) for index, (value,) in enumerate(collect_sorted_rows(df))
    ]
    for partitioned in (df.coalesce(1), df.repartition(13)):
        indexed = ordering.with_row_index(partitioned, "key")
        assert collect_sorted_rows(indexed) == expected
        assert get_max_task_share(indexed) < MAX_BALANCED_TASK_SHARE


def test_resolve_roots_handles_long_chains_and_cycles(spark):
    rng = random.Random(3)
    chain = rng.sample(range(1_000, 1_300), 300)
    parents = {node: rng.randrange(130) for node in range(100)} | dict(
        zip(chain, chain[1:])
    )
    parents |= {500: 500, 501: 502, 502: 503, 503: 501, 504: 501}

    def find_root(node):
        for hops in range(len(parents) + 1):
            if node not in parents:
                return node, hops
            node = parents[node]
        return None, None

    df = spark.createDataFrame(list(parents.items()), "node long, target long")
    assert collect_sorted_rows(graphs.resolve_roots(df)) == [
        (n, *find_root(n)) for n in sorted(parents)
    ]


def test_connected_components_of_paths_stars_and_random_edges(spark):
    rng = random.Random(5)
    shuffled = rng.sample(range(1_000, 1_200), 200)
    ascending = range(2_000, 2_100)
    edges = [(rng.randrange(-50, 150), rng.randrange(-50, 150)) for _ in range(130)]
    edges += [
        *zip(shuffled, shuffled[1:]),
        *zip(ascending, ascending[1:]),
        (5, 5),
        (5, 5),
    ]
    edges += [(3_999, leaf) for leaf in range(3_000, 3_900)]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        components[src] |= components[dst]
        components.update(dict.fromkeys(components[dst], components[src]))
    expected = sorted(
        (node, min(c)) for node, c in components.items() if node != min(c)
    )
    df = spark.createDataFrame([*edges, (None, 1)], "a long, b long")
    assert collect_sorted_rows(graphs.connected_components(df)) == expected


@pytest.mark.parametrize("long_text", [3, similarity.LONG_TEXT])
def test_candidate_pairs_are_exactly_the_strings_within_one_edit(
    spark, monkeypatch, long_text
):
    monkeypatch.setattr(similarity, "LONG_TEXT", long_text)
    alphabet = "ab\N{DESERET SMALL LETTER LONG I}"
    words = [
        "".join(word)
        for length in range(5)
        for word in product(alphabet, repeat=length)
    ]
    df = spark.createDataFrame(
        [(word, word) for word in words], "key string, text string"
    )

    def generate_edits(word):
        splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        return {
            a + c + b[skip:]
            for a, b in splits
            for c in ["", *alphabet]
            for skip in (0, 1)
        }

    expected = sorted(
        (word, edit) for word in words for edit in generate_edits(word) & set(words)
    )
    assert collect_sorted_rows(similarity.find_candidate_pairs(df, df)) == expected

    pairs = spark.createDataFrame(list(product(words, words)), "a string, b string")
    distances = pairs.withColumn("distance", similarity.edit_distance(pairs.a, pairs.b))
    assert collect_sorted_rows(distances.dropna()) == [
        (a, b, int(a != b)) for a, b in expected
    ]


@pytest.mark.parametrize("long_text", [4, similarity.LONG_TEXT])
def test_blocking_preserves_all_deletions_and_colocates_matches(
    spark, monkeypatch, long_text
):
    monkeypatch.setattr(similarity, "LONG_TEXT", long_text)
    alphabet = "ab\N{DESERET SMALL LETTER LONG I}"
    words = [
        "".join(word)
        for length in range(6)
        for word in product(alphabet, repeat=length)
    ]
    df = spark.createDataFrame(
        [(word, word) for word in words], "key string, text string"
    )
    blocked, unblocked = similarity.blocked_deletions(df, "text")
    combined = blocked.select(unblocked.columns).union(unblocked)
    assert set(collect_sorted_rows(combined)) == set(
        collect_sorted_rows(similarity.deletions(df, "text"))
    )

    blocks = {}
    for remainder, gap, block in collect_sorted_rows(
        blocked.select("remainder", "first_gap", "block")
    ):
        blocks.setdefault((remainder, gap), set()).add(block)
    for (remainder, gap), block_keys in blocks.items():
        assert gap == 0 or (len(block_keys) == 1 and block_keys <= blocks[remainder, 0])


def test_blocking_avoids_skew_for_strings_with_a_common_prefix(spark):
    df = spark.range(100_000).select(
        "id", F.format_string("visitor%07d", "id").alias("text")
    )
    blocked, unblocked = similarity.blocked_deletions(df, "text")
    (max_block_size,) = blocked.groupBy("block").count().agg(F.max("count")).first()
    assert max_block_size < 100
    assert (
        sum(part.filter("first_gap > 0").count() for part in (blocked, unblocked))
        == 1_400_000
    )


def test_very_long_strings_are_compared_without_truncation(spark):
    half = "".join(random.Random(1).choices("abcé", k=50_000))
    texts = [
        half + half,
        half + "x" + half,
        half + half[:-1] + "x",
        half + "xx" + half[2:],
    ]
    texts += ["a" * 100_000, "a" * 60_000 + "b" + "a" * 39_999]
    df = spark.createDataFrame(list(enumerate(texts)), "key int, text string")
    pairs = similarity.find_candidate_pairs(df, df).filter("left_key < right_key")
    assert collect_sorted_rows(pairs) == [(0, 1), (0, 2), (4, 5)]


def test_lookup_join_handles_hot_struct_key_with_mismatched_nullability(
    spark, no_broadcast
):
    facts = spark.range(5_000).select(
        "id", F.struct(F.lit(1).alias("part")).alias("key")
    )
    lookup = spark.createDataFrame(
        [((1,), "found")], "key struct<part: int>, value string"
    )
    assert joins.lookup_join(facts, lookup, "key", row_id="id").count() == 5_000
