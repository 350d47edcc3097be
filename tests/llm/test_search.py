import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import run_reference_sql, table, with_conflicting_columns
from tests.support import assert_rows_equal, data_dir
from voltmart.llm.queries import nearest_embeddings
from voltmart.llm.search import PivotTable, Searcher, quantise, top_inner_products

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in sorted(queries.items()):
        other_vectors = (
            (vec_id, vector)
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        )
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in other_vectors
        ]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize(("largest", "k"), [(2, 7), (10**9, 7), (50, 1000)])
def test_top_k_matches_brute_force_across_blocks(spark, largest, k):
    vectors = dict(
        enumerate(
            np.random.default_rng(0).integers(-largest, largest + 1, (300, 3)).tolist()
        )
    )
    vectors |= {-i: vectors[0] for i in range(1, 100)} | {
        300: [],
        303: [1],
        306: [0, 0, 0, 128],
    }
    rows = [
        *vectors.items(),
        (3, vectors[3]),
        (303, [0]),
        (None, [1, 1, 1]),
        (309, None),
    ]
    candidates = with_conflicting_columns(
        table(spark, rows, VECTOR_SCHEMA), "score", "block"
    )
    result = top_inner_products(
        candidates.filter("vec_id % 3 = 0"), candidates, k, pivots=4, block_rows=40
    )
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 3 == 0}
    assert sorted(map(tuple, result.collect())) == list(
        brute_force_top_k(queries, vectors, k)
    )


def test_pivots_prune_most_candidates_in_clustered_data():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-20, 20, (25, 64))[rng.integers(0, 25, 4000)] + rng.integers(
        -2, 3, (4000, 64)
    )
    ids = np.arange(len(vectors))
    searcher = Searcher(ids[:10], vectors[:10], 5)
    for block in np.split(ids, 2):
        searcher.visit(PivotTable.build(block, vectors[block], 32))
    vectors_by_id = dict(enumerate(vectors.tolist()))
    expected = brute_force_top_k(
        {vec_id: vectors_by_id[vec_id] for vec_id in range(10)}, vectors_by_id, 5
    )
    assert searcher.results()["vec_id"].to_pylist() == [row[2] for row in expected]
    assert searcher.evaluated < 0.1 * 10 * len(vectors)


def test_quantise_scales_values_and_returns_null_for_invalid_embeddings(spark):
    embeddings = [
        [0.5, -0.01, 0.0],
        [],
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [-math.inf],
        [3e38],
    ]
    df = spark.createDataFrame(
        [(embedding,) for embedding in embeddings], "embedding array<float>"
    )
    assert [row[0] for row in df.select(quantise(col("embedding"))).collect()] == [
        [32, -1, 0],
        [],
        *[None] * 6,
    ]


def test_returns_no_rows_for_empty_input_or_self_match(spark):
    empty_df = table(spark, [], VECTOR_SCHEMA)
    single_row_df = table(spark, [(1, [])], VECTOR_SCHEMA)
    for queries, candidates in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert top_inner_products(queries, candidates).collect() == []


def test_nearest_embeddings_match_reference_sql(spark):
    input_dir = data_dir("sf0.01")
    assert_rows_equal(
        nearest_embeddings(spark, input_dir),
        run_reference_sql("nearest_embeddings", input_dir),
    )
