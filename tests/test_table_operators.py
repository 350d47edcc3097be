import pytest
from pyspark.sql.functions import (
    count,
    count_distinct,
    expr,
    length,
    spark_partition_id,
)

from tests.support import assert_rows_equal, get_executed_plan, make_df, to_tuples
from voltmart.operators.columns import (
    cast_columns,
    drop_columns,
    select_columns,
    rename,
    sanitize_columns,
    with_constant_columns,
)
from voltmart.operators.joins import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    with_child_count,
    flag_bloom_matches,
    lookup_join,
    apply_bloom_filter,
    bloom_lookup_join,
)
from voltmart.operators.pivot import get_first_values, pivot_attributes
from voltmart.operators.profiling import find_heavy_hitters, profile_columns
from voltmart.operators.reshape import (
    diff_row_counts,
    deduplicate_keep_first,
    deduplicate_keep_last,
    repeat_rows,
    union_with_source_tag,
)


def test_renames_are_simultaneous_and_case_sensitive(spark):
    df = make_df(spark, "a int, b int, c int", [(1, 2, 3)])
    assert rename(df, {"a": "b", "b": "a", "C": "d", "x": "y"}).columns == [
        "b",
        "a",
        "c",
    ]


def test_select_and_drop_columns_are_case_sensitive(spark):
    df = make_df(spark, "a int, b int, c int", [(1, 2, 3)]).toDF("name", "1.2 x", "c")
    assert drop_columns(df, ["Name", "c", "other"]).columns == ["name", "1.2 x"]
    assert_rows_equal(select_columns(df, ["1.2 x", "name"]), [(2, 1)])
    with pytest.raises(ValueError, match="Name"):
        select_columns(df, ["Name"])


def test_casts_preserve_nulls_and_constant_columns_fill_every_row(spark):
    df = with_constant_columns(
        cast_columns(make_df(spark, "a bigint", [(20,), (None,)]), {"a": "string"}),
        tag="t",
    )
    assert_rows_equal(df, [("20", "t"), (None, "t")])


def test_sanitize_columns_rejects_name_collisions(spark):
    df = make_df(spark, "a int, b int", [])
    assert sanitize_columns(df.toDF("Año 1", "b")).columns == ["ano_1", "b"]
    with pytest.raises(ValueError, match="ano_1"):
        sanitize_columns(df.toDF("Año 1", "ano.1"))


@pytest.mark.parametrize(
    ("how", "nulls_match", "expected"),
    [
        ("left", False, [(1, "a"), (1, "b"), (2, None), (None, None)]),
        ("left", True, [(1, "a"), (1, "b"), (2, None), (None, "n")]),
        ("inner", False, [(1, "a"), (1, "b")]),
        ("inner", True, [(1, "a"), (1, "b"), (None, "n")]),
        ("anti", False, [(2,), (None,)]),
        ("semi", True, [(1,), (None,)]),
    ],
)
def test_lookup_join(spark, how, nulls_match, expected):
    df = make_df(spark, "key int", [(1,), (2,), (None,)])
    lookup_df = make_df(
        spark, "key int, name string", [(1, "a"), (1, "b"), (None, "n"), (0, "zero")]
    )
    assert_rows_equal(
        lookup_join(df, lookup_df, "key", how, nulls_match=nulls_match), expected
    )


def test_lookup_join_allows_aqe_skew_join_against_aggregated_table(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) as key", "hash(id) as payload"
    )
    lookup_df = spark.range(2_000).groupBy(expr("id % 1000 as key")).count()
    assert "skew=true" in get_executed_plan(
        lookup_join(skewed_df, lookup_df, "key").agg(expr("max(payload + count)"))
    )


def test_table_is_broadcast_only_within_row_limit(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for max_rows, is_broadcast in ((50, True), (49, False)):
        joined_df = lookup_join(
            spark.range(100),
            broadcast_if_small(spark.range(50), max_rows),
            "id",
            "inner",
        )
        assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) is is_broadcast
        assert joined_df.count() == 50


def test_table_is_not_broadcast_when_uncompressed_size_exceeds_limit(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lookup_df = spark.range(8).selectExpr(
        "id", f"repeat('x', {MAX_BROADCAST_BYTES // 8}) as text"
    )
    joined_df = lookup_join(
        spark.range(100), broadcast_if_small(lookup_df), "id", "inner"
    ).select(length("text"))
    assert "Broadcast" not in get_executed_plan(joined_df)


def test_child_count_is_zero_for_parent_without_children(spark):
    parents_df = make_df(spark, "key int", [(1,), (2,), (None,)])
    children_df = make_df(spark, "key int", [(1,), (1,), (None,)])
    assert_rows_equal(
        with_child_count(parents_df, children_df, "key", "n"),
        [(1, 2), (2, 0), (None, 0)],
    )


def test_union_aligns_columns_by_name_and_keeps_duplicates(spark):
    source_dfs = {
        "x": make_df(spark, "a int", [(1,), (1,)]),
        "y": make_df(spark, "b string, a int", [("t", 2)]),
    }
    assert_rows_equal(
        union_with_source_tag(source_dfs, "tag").select("a", "b", "tag"),
        [(1, None, "x"), (1, None, "x"), (2, "t", "y")],
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplication_is_independent_of_partitioning(spark, partitions):
    rows = [
        ("z", 1, 1),
        ("a", 1, 2),
        ("b", 1, 2),
        (None, 2, None),
        ("c", 2, 5),
        ("d", None, 1),
    ]
    rows = make_df(spark, "value string, key int, at int", rows).repartition(partitions)
    assert_rows_equal(
        deduplicate_keep_first(rows, ["key"], ["at"]),
        [("z", 1, 1), (None, 2, None), ("d", None, 1)],
    )
    assert_rows_equal(
        deduplicate_keep_last(rows, ["key"], ["at"]),
        [("b", 1, 2), ("c", 2, 5), ("d", None, 1)],
    )


def test_repeat_rows_spreads_large_counts_across_partitions(spark):
    counts_df = make_df(
        spark,
        "name string, n bigint",
        [("none", 0), (None, 1), ("even", 10_000), ("flood", 200_001)],
    )
    repeated_df = repeat_rows(counts_df, "n").withColumn("task", spark_partition_id())
    actual_df = repeated_df.groupBy("name").agg(count("*"), count_distinct("task") > 1)
    assert_rows_equal(
        actual_df, [(None, 1, False), ("even", 10_000, False), ("flood", 200_001, True)]
    )


def test_tables_compare_as_multisets(spark):
    left_df = make_df(
        spark, "a int, b string", [(1, None), (1, None), (2, "x"), (3, "y")]
    )
    right_df = make_df(spark, "b string, a int", [(None, 1), ("x", 2), ("z", 4)])
    assert_rows_equal(
        diff_row_counts(left_df, right_df, "l", "r"),
        [(1, None, 2, 1), (3, "y", 1, 0), (4, "z", 0, 1)],
    )


@pytest.mark.parametrize("max_parents", [1, 16])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_first_values_follow_top_down_hierarchy_order(spark, max_parents, nulls_match):
    entries = [
        (7, "a", "late", 9),
        (7, "a", None, 8),
        (5, "a", "low sheet", 1),
        (5, "b", "only", 2),
        (None, "c", "lost", 0),
    ]
    entries = make_df(
        spark,
        "sheet int, label string, value string, at int",
        [*entries, (None, "a", "null last", 0)],
    )
    levels = [
        make_df(spark, "sheet int, site int", [(7, 1), (7, 1), (5, 2), (None, 1)]),
        make_df(
            spark, "site int, plant string", [(1, "p"), (2, "p"), (2, "q"), (3, "r")]
        ),
    ]
    expected = [
        ("p", "a", None),
        ("p", "b", "only"),
        ("q", "a", "low sheet"),
        ("q", "b", "only"),
    ]
    actual_df = get_first_values(
        entries, "label", "value", "at", levels, nulls_match, max_parents
    )
    assert_rows_equal(actual_df, expected + [("p", "c", "lost")] * nulls_match)


def test_pivot_keeps_unused_columns_and_keys_without_listed_attributes(spark):
    long_df = make_df(
        spark,
        "key int, label string, value string",
        [(1, "it's 1.2", "x"), (2, "other", "y"), (3, None, "z")],
    )
    wide_df = pivot_attributes(
        long_df, "key", "label", "value", {"it's 1.2": "it's 1.2", "unused": "never"}
    )
    assert wide_df.columns == ["key", "it's 1.2", "unused"]
    assert_rows_equal(wide_df, [(1, "x", None), (2, None, None), (3, None, None)])


def test_profile_counts_nans_and_signed_zeros_as_one_distinct_value_each(spark):
    rows = [
        (1, 0.0, ""),
        (1, -0.0, "a"),
        (1, float("nan"), "A"),
        (1, float("nan"), None),
        (2, None, None),
    ]
    profile_df = profile_columns(
        make_df(spark, "part int, x double, t string", rows), ["part"]
    )
    assert_rows_equal(
        profile_df,
        [(1, "x", 4, 0, 2), (1, "t", 4, 1, 3), (2, "x", 1, 1, 0), (2, "t", 1, 1, 0)],
    )


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    total_rows, min_share = 300_000, 0.01
    key_expr = "case when id % 3 = 0 then null when id % 300 in (1, 2, 4, 5) then -1 when id % 300 = 7 then -2 else id end"
    df = spark.range(total_rows, numPartitions=6).selectExpr(
        f"{key_expr} as a", "id as b"
    )
    estimates = {
        (name, value): estimate
        for name, value, estimate, _ in to_tuples(
            find_heavy_hitters(df, ["a", "b"], min_share)
        )
    }
    assert estimates == pytest.approx(
        {("a", None): 100_000, ("a", -1): 4_000}, abs=total_rows * min_share / 4
    )
    assert find_heavy_hitters(df.limit(0), ["a"], min_share).isEmpty()


@pytest.mark.parametrize(("words", "most"), [(1, 10_000), (1000, 1050)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, words, most):
    df = spark.range(10_000).selectExpr("id", "nullif(string(id % 7), '0') as name")
    lookup_df = df.filter("id % 10 = 0").selectExpr("int(id) as id", "name")
    candidates = to_tuples(apply_bloom_filter(df, lookup_df, ["id", "name"], words))
    assert (
        set(to_tuples(lookup_df)) <= set(candidates)
        and len(set(candidates)) == len(candidates) <= most
    )


@pytest.mark.parametrize("words", [1, 1000])
def test_flag_bloom_matches_preserves_rows_and_marks_candidates(spark, words):
    df = spark.range(2000).selectExpr("nullif(id % 1000, 0) as key", "id")
    lookup_df = spark.range(60).selectExpr("nullif(id % 40 * 30, 0) as key")
    flagged_df = flag_bloom_matches(df, lookup_df, ["key"], "may_match", words)
    assert_rows_equal(flagged_df.drop("may_match"), to_tuples(df))
    assert_rows_equal(
        flagged_df.filter("may_match").drop("may_match"),
        to_tuples(apply_bloom_filter(df, lookup_df, ["key"], words)),
    )


@pytest.mark.parametrize("words", [1, 1000])
def test_bloom_lookup_join_matches_plain_lookup_join(spark, words):
    df = spark.range(2000).selectExpr("nullif(id % 1000, 0) as key", "id")
    lookup_df = spark.range(60).selectExpr(
        "int(nullif(id % 40 * 30, 0)) as key", "id as value"
    )
    assert_rows_equal(
        bloom_lookup_join(df, lookup_df, ["key"], words),
        to_tuples(lookup_join(df, lookup_df, "key")),
    )
