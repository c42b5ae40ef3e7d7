import random
from itertools import combinations

import numpy as np
import pytest

from blotter.llm import jaccard
from blotter.llm.arrays import offsets_from_lengths
from blotter.llm.jaccard import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from blotter.llm.overlaps import label_connected_components, overlap_counts
from blotter.llm.queries import near_duplicate_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
    read_table,
    with_conflicting_columns,
    words,
)
from tests.support.compare import to_sorted_tuples


def corpus() -> list[tuple]:
    rng = random.Random(7)
    base = generate_text(rng, 120)
    boilerplate = generate_text(rng, 80)
    chain = words(generate_text(rng, 400))
    texts = [replace_random_words(rng, base, rng.randint(0, 3)) for _ in range(60)] + [
        base.upper()
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(0, 25))}" for _ in range(40)
    ]
    texts += [" ".join(chain[n : n + 100]) for n in range(0, 300, 10)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(60)]
    # One pair exactly at the similarity threshold and one just below it.
    at_threshold = words(generate_text(rng, 54))
    below_threshold = words(generate_text(rng, 55))
    texts += [
        " ".join(part)
        for part in (
            at_threshold,
            at_threshold[:44],
            below_threshold,
            below_threshold[:44],
        )
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "É", "é"]
    rows = list(zip(rng.sample(range(-50, 900), len(texts)), texts))
    return [*rows, rows[0], (rows[1][0], boilerplate), (None, base)]


def shingles(text: str | None) -> frozenset:
    doc_words = words(ascii_lower(text or ""))
    return frozenset(
        tuple(doc_words[n : n + 5])
        for n in range(max(len(doc_words) - 4, bool(doc_words)))
    )


def is_similar(left: frozenset, right: frozenset, percent: int) -> bool:
    return not left.isdisjoint(right) and 100 * len(left & right) >= percent * len(
        left | right
    )


def links(shingle_sets: list[tuple], percent: int) -> list[tuple]:
    pairs = combinations(
        [
            (doc_id, shingle_set)
            for doc_id, shingle_set in shingle_sets
            if shingle_set and doc_id is not None
        ],
        2,
    )
    candidates = (
        (a, b, x, y)
        for (a, x), (b, y) in pairs
        if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y))
    )
    return [
        (min(a, b), max(a, b), len(x & y))
        for a, b, x, y in candidates
        if is_similar(x, y, percent)
    ]


def components(rows: list[tuple], percent: int = 80) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    roots = {doc_id: doc_id for doc_id, _ in rows}
    for a, b, _ in links(shingle_sets, percent):
        low, high = sorted([roots[a], roots[b]])
        roots = {
            doc_id: low if root == high else root for doc_id, root in roots.items()
        }
    return sorted(
        (
            (doc_id, len(shingle_set), roots[doc_id])
            for doc_id, shingle_set in shingle_sets
        ),
        key=repr,
    )


@pytest.mark.parametrize(
    ("percent", "block_entries"), [(80, jaccard.BLOCK_ENTRIES), (80, 2000), (55, 4000)]
)
def test_groups_match_brute_force_across_block_sizes(spark, percent, block_entries):
    groups = near_duplicate_groups(
        documents(spark, corpus()), threshold=percent / 100, block_entries=block_entries
    )
    assert sorted(to_sorted_tuples(groups), key=repr) == components(corpus(), percent)


def test_pairs_and_exact_duplicates_match_brute_force_without_broadcasts(
    spark, no_broadcasts
):
    rows = sorted(corpus()[:-3], key=lambda row: row[0])
    min_id_by_shingles = {shingles(text): doc_id for doc_id, text in reversed(rows)}
    pairs, duplicates = find_similar_pairs(documents(spark, rows), block_entries=5000)
    assert to_sorted_tuples(pairs.drop("similarity")) == sorted(
        links(
            [
                (doc_id, shingle_set)
                for shingle_set, doc_id in min_id_by_shingles.items()
            ],
            80,
        )
    )
    canonical_ids = [
        (doc_id, min_id_by_shingles[shingles(text)])
        for doc_id, text in rows
        if words(text)
    ]
    assert to_sorted_tuples(duplicates) == [
        (doc_id, canonical_id)
        for doc_id, canonical_id in canonical_ids
        if canonical_id != doc_id
    ]


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(1)
    base = generate_text(rng, 200)
    rows = [(n, replace_random_words(rng, base, 1)) for n in range(1500)]
    assignment_counts = []
    original_multiply = jaccard._Matrix.multiply

    def multiply_spy(matrix, assignments, *args):
        assignment_counts.append(assignments.distinct().count())
        return original_multiply(matrix, assignments, *args)

    monkeypatch.setattr(jaccard._Matrix, "multiply", multiply_spy)
    groups = near_duplicate_groups(documents(spark, rows), block_entries=20_000)
    assert to_sorted_tuples(groups.groupBy("component_id").count()) == [(0, 1500)]
    assert sum(assignment_counts) < 6 * len(rows)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(random.Random(2), 60)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (4, "other"),
        (6, ""),
        (7, ""),
        (None, text),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "leading", "first")
    ).toArrow()
    assert to_sorted_tuples(deduplicated.select(["doc_id"])) == [
        (3,),
        (4,),
        (6,),
        (7,),
        (None,),
    ]
    assert_conflicting_columns_preserved(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_table(sample_dir, "documents")]
    assert sorted(
        to_sorted_tuples(near_duplicate_components(spark, sample_dir)), key=repr
    ) == components(rows)


def test_overlap_counts_match_matrix_product_with_sparse_and_dense_columns():
    rng = np.random.default_rng(0)
    matrix = (rng.random((150, 4000)) < rng.random(4000) ** 5).astype(np.int64)
    left, right = np.arange(0, 90), np.arange(70, 150)
    actual = overlap_counts(
        np.nonzero(matrix)[1] * 7 - 99,
        offsets_from_lengths(matrix.sum(axis=1)),
        left,
        right,
    )
    assert (actual == matrix[left] @ matrix[right].T).all()


def test_permuted_path_graph_is_one_connected_component():
    nodes = np.random.default_rng(0).permutation(200) + 1
    assert (
        label_connected_components(nodes[:-1], nodes[1:], 201).tolist()
        == [0] + [1] * 200
    )
