import math
import random
import re

import pytest

from blotter.llm.queries import passage_removals
from blotter.llm.substrings import deduplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    arrow_documents,
    assert_conflicting_columns_preserved,
    assert_query_matches_reference,
    write_data_dir,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support.compare import to_sorted_tuples


def corpus() -> list[tuple]:
    rng = random.Random(6)
    passages = [generate_text(rng, length) for length in (19, 20, 21, 60)]
    texts = [
        f"{generate_text(rng, rng.randint(0, 30))}\n{rng.choice(passages)}\t {generate_text(rng, 9)}"
        for _ in range(60)
    ]
    texts += [replace_random_words(rng, passages[3], 2) for _ in range(10)] + [
        f"{passages[2]} and {passages[2]}",
        *EDGE_CASE_TEXTS,
    ]
    texts += [" ".join(rng.choices("ab", k=400)) for _ in range(5)]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    return [
        *rows,
        rows[0],
        (rows[1][0], passages[3]),
        (None, passages[3]),
        (None, generate_text(rng, 30)),
    ]


def expected_retained_words(rows: list[tuple], width: int) -> list[tuple]:
    def extract_ngrams(doc_id, text):
        doc_words = words(text)
        rank = math.inf if doc_id is None else doc_id
        return [
            (tuple(doc_words[n : n + width]), (rank, n))
            for n in range(len(doc_words) - width + 1)
        ]

    first_positions = {}
    for ngram, position in (
        occurrence for row in rows for occurrence in extract_ngrams(*row)
    ):
        first_positions[ngram] = min(position, first_positions.get(ngram, position))
    results = []
    for doc_id, text in rows:
        removed_indices = {
            position[1] + n
            for ngram, position in extract_ngrams(doc_id, text)
            if position > first_positions[ngram]
            for n in range(width)
        }
        results.append(
            (
                doc_id,
                sorted(removed_indices),
                [
                    word
                    for n, word in enumerate(words(text))
                    if n not in removed_indices
                ],
            )
        )
    return results


@pytest.mark.parametrize(
    ("width", "sketch"),
    [
        (20, {}),
        (20, {"shard_width": 8, "block_bytes": 5000}),
        (7, {"depth": 1, "block_bytes": 5000}),
        (1, {}),
    ],
)
def test_deduplication_matches_brute_force_across_sketch_settings(spark, width, sketch):
    result = deduplicate_substrings(
        documents(spark, corpus()), width, **sketch
    ).collect()
    assert all(row.n_words - row.n_removed == len(words(row.text)) for row in result)
    actual = [
        (
            row.doc_id,
            [span.start + n for span in row.removed for n in range(span.length)],
            words(row.text),
        )
        for row in result
    ]
    assert sorted(actual, key=repr) == sorted(
        expected_retained_words(corpus(), width), key=repr
    )


def test_deduplication_preserves_whitespace_and_other_columns(spark):
    rows = [(1, "a b c"), (2, " x\n\na  b c\ty\n"), (3, "z a b c \n"), (4, None)]
    result = deduplicate_substrings(
        with_conflicting_columns(documents(spark, rows), "N_Words"), width=3
    ).toArrow()
    expected = [(1, "a b c", 3), (2, " x\n\ny\n", 5), (3, "z ", 4), (4, None, 0)]
    assert to_sorted_tuples(result.select(["doc_id", "text", "n_words"])) == expected
    assert_conflicting_columns_preserved(result)


def test_all_three_passes_reuse_one_text_shuffle(spark, sample_dir, capsys):
    result = passage_removals(spark, sample_dir)
    result.collect()
    result.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert (
        len(re.findall(r"ReusedExchange \[block#\d+L, doc_id#\d+L, text", final_plan))
        == 2
    )


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    assert_query_matches_reference(spark, passage_removals, sample_dir, "documents")


@pytest.mark.parametrize("rows", [corpus(), []], ids=["odd", "empty"])
def test_query_matches_reference_on_synthetic_data(spark, tmp_path, rows):
    data_dir = write_data_dir(tmp_path, documents=arrow_documents(rows))
    assert_query_matches_reference(spark, passage_removals, data_dir, "documents")
