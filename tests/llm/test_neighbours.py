import math

import numpy as np
import pytest

from blotter.llm.neighbours import BLOCK_VALUES, Quantised, nearest_neighbours
from blotter.llm.queries import embedding_neighbours
from tests.llm.corpus import read_table, with_conflicting_columns
from tests.support.compare import to_sorted_tuples

SCHEMA = "vec_id long, embedding array<float>"


def vectors() -> list[tuple]:
    rng = np.random.default_rng(8)
    random_vectors = rng.normal(size=(150, 12)) * 10 ** rng.uniform(-3, 1, (150, 1))
    near_duplicates = random_vectors[0] + rng.normal(size=(40, 12)) * 1e-5
    valid = (
        np.concatenate([random_vectors, near_duplicates, [random_vectors[1] * 50] * 30])
        .astype(np.float32)
        .tolist()
    )
    invalid = [
        None,
        [],
        [0.0] * 12,
        *[
            [1.0] * 11 + [bad_value]
            for bad_value in (None, math.nan, math.inf, -math.inf)
        ],
    ]
    rows = list(
        zip(
            rng.permutation(400).tolist(),
            [*valid, *invalid, [1.0, 2.0], [-3.0, 1.0], [1.0]],
        )
    )
    return [*rows, rows[0], (rows[1][0], valid[2]), (None, valid[3])]


def brute_force_knn(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    def filter_valid_vectors(rows):
        non_null = [
            (vec_id, v)
            for vec_id, v in rows
            if vec_id is not None and v and None not in v
        ]
        valid = [
            (vec_id, v)
            for vec_id, v in non_null
            if any(v) and all(map(math.isfinite, v))
        ]
        return dict(sorted(valid)).items()

    results = []
    valid_candidates = filter_valid_vectors(candidates)
    for query_id, query in filter_valid_vectors(queries):
        eligible = [
            (vec_id, v)
            for vec_id, v in valid_candidates
            if vec_id != query_id and len(v) == len(query)
        ]
        negated_scores = [
            (-np.cumsum(np.multiply(query, v))[-1], vec_id) for vec_id, v in eligible
        ]
        results += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(
                sorted(negated_scores)[:k], 1
            )
        ]
    return results


@pytest.mark.parametrize(
    ("k", "block_values"), [(20, BLOCK_VALUES), (5, 400), (500, 1000)]
)
def test_nearest_neighbours_match_brute_force(spark, k, block_values):
    df = with_conflicting_columns(
        spark.createDataFrame(vectors(), SCHEMA), "length", "score", "query_block"
    )
    assert to_sorted_tuples(
        nearest_neighbours(df, df, k, block_values)
    ) == brute_force_knn(vectors(), vectors(), k)


def test_returns_no_rows_without_queries_or_eligible_candidates(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    single_row_df = spark.createDataFrame([(1, [1.0])], SCHEMA)
    assert all(
        nearest_neighbours(*inputs).isEmpty()
        for inputs in [
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        ]
    )


@pytest.mark.parametrize("length", [1, 64, 2000])
def test_quantised_dot_product_bounds_are_valid_and_tight(length):
    matrix = np.random.default_rng(length).normal(size=(60, length))
    lower, upper = Quantised.of(matrix).product_bounds(Quantised.of(matrix))
    norms = np.linalg.norm(matrix, axis=1)
    assert (lower <= matrix @ matrix.T).all() and (matrix @ matrix.T <= upper).all()
    assert (upper - lower < 0.06 * np.outer(norms, norms)).all()


def test_query_has_perfect_recall_on_sample_data(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_table(sample_dir, "embeddings")
    ]
    result = embedding_neighbours(spark, sample_dir)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert to_sorted_tuples(result) == brute_force_knn(
        [row for row in rows if row[0] % 20 == 0], rows, 20
    )
