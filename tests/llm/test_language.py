import math
import random
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm import language
from blotter.llm.language import identify_language, train_language_model
from blotter.llm.queries import language_predictions
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    arrow_documents,
    assert_conflicting_columns_preserved,
    write_data_dir,
    documents,
    generate_text,
    read_table,
    with_conflicting_columns,
)
from tests.support.compare import to_sorted_tuples

ALPHABETS = {"aa": "abcde", "bb": "cdeéßx", "cc": "абвгд"}
TRAINING_ROWS = [
    (n, generate_text(random.Random(n), 60, ALPHABETS[lang]), lang)
    for n, lang in enumerate(list(ALPHABETS) * 4)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(
            spark, [*TRAINING_ROWS, (20, "zzz", None), (21, None, "dd"), (22, "", "ee")]
        ),
        3,
    )


def code_length(training_texts: list[str], text: str, order: int) -> float:
    counts_by_context = defaultdict(Counter)
    for data in (
        b" " * order + training_text.encode() for training_text in training_texts
    ):
        for n in range(order, len(data)):
            for length in range(order + 1):
                counts_by_context[data[n - length : n]][data[n]] += 1
    bits, data = 0.0, b" " * order + text.encode()
    for n in range(order, len(data)):
        excluded = set()
        for byte_counts in (
            counts_by_context[data[n - length : n]] for length in range(order, -1, -1)
        ):
            total = len(byte_counts) + sum(
                count for byte, count in byte_counts.items() if byte not in excluded
            )
            if data[n] in byte_counts:
                bits -= math.log2(byte_counts[data[n]] / total)
                break
            bits -= math.log2(len(byte_counts) / total) if byte_counts else 0
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_bytewise_reference(model, monkeypatch):
    monkeypatch.setattr(language, "SLICE_BYTES", 37)
    texts = [
        generate_text(random.Random(9), 40, "abcdeéxб"),
        "",
        "a",
        EDGE_CASE_TEXTS[4],
        TRAINING_ROWS[0][1],
    ]
    training_sets = [
        [text for _, text, label in TRAINING_ROWS if label == lang]
        for lang in ALPHABETS
    ]
    expected = [
        [code_length(training_texts, text, 3) for training_texts in training_sets]
        for text in texts
    ]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


def test_pruned_trees_respect_max_nodes_and_probabilities_sum_to_one(spark):
    trees = train_language_model(
        documents(spark, TRAINING_ROWS), 3, max_nodes=400
    ).trees.values()
    assert sum(len(tree.nodes) for tree in trees) == 400
    for tree in trees:
        for context in (b"   ", b"cde", b"?!c", b"zzz"):
            assert np.exp2(
                -tree.bits(int.from_bytes(context) * 256 + np.arange(256), 3)
            ).sum() == pytest.approx(1)


def test_pruning_preserves_probabilities_of_retained_nodes(spark, model):
    for lang, tree in train_language_model(
        documents(spark, TRAINING_ROWS), 3, max_nodes=400
    ).trees.items():
        full_tree = model.trees[lang]
        assert tree.node_bits == pytest.approx(
            full_tree.node_bits[np.searchsorted(full_tree.nodes, tree.nodes)]
        )


def test_code_lengths_stay_exact_with_over_a_million_nodes(spark):
    # Use synthetic random characters so that nearly every long context is unique.
    noise = "".join(
        random.Random(1).choices(string.ascii_letters + string.digits, k=480_000)
    )
    large_model = train_language_model(documents(spark, [(1, noise, "aa")]))
    text = f"{noise[:300]} unseen"
    assert large_model.code_lengths(pa.array([text]))[0, 0] == pytest.approx(
        code_length([noise], text, 4)
    )
    assert len(large_model.trees["aa"].nodes) > 1_000_000


def test_identify_language_handles_edge_case_texts(spark, model):
    rows = [(1, "aba cab"), (1, "aba cab"), (None, "где"), (6, "éxß " * 10**6)]
    rows += [(3, "12 + 3 \U0001f600"), (4, None), (5, "")]
    predictions = identify_language(
        with_conflicting_columns(documents(spark, rows), "score"), model
    ).toArrow()
    rounded = [
        (doc_id, lang, round(score, 2))
        for doc_id, lang, score in to_sorted_tuples(
            predictions.select(["doc_id", "lang_pred", "score"])
        )
    ]
    assert rounded == [
        *[(1, "aa", 1)] * 2,
        *[(doc_id, "und", 0) for doc_id in (3, 4, 5)],
        (6, "bb", 1),
        (None, "cc", 1),
    ]
    assert_conflicting_columns_preserved(predictions)


def test_ties_are_broken_alphabetically_by_language(spark):
    docs = documents(spark, [(1, "same", "y"), (2, "same", "x")])
    assert (
        to_sorted_tuples(
            identify_language(docs, train_language_model(docs)).select(
                "lang_pred", "score"
            )
        )
        == [("x", 0.5)] * 2
    )


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_model = train_language_model(documents(spark, []))
    assert (
        identify_language(documents(spark, [(1, "text")]), untrained_model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_language(documents(spark, []), untrained_model).isEmpty()


def test_query_excludes_held_out_rows_from_training(spark, tmp_path):
    rows = [
        (n, *(("zzz", "hidden") if zlib.crc32(b"%d" % n) % 4 == 2 else ("aaa", "seen")))
        for n in range(12)
    ]
    predictions = language_predictions(
        spark, write_data_dir(tmp_path, documents=arrow_documents(rows))
    )
    expected = [(doc_id, lang == "hidden", "seen") for doc_id, _, lang in rows]
    assert (
        to_sorted_tuples(predictions.select("doc_id", "held_out", "lang_pred"))
        == expected
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_table(sample_dir, "documents")}
    held_out = language_predictions(spark, sample_dir).where("held_out").collect()
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.97
