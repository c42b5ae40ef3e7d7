import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm.label_model import fit_label_model
from blotter.llm.queries import toxicity_scores
from blotter.llm.toxicity import score_toxicity, train_toxicity_model
from blotter.llm.voters import LEXICONS, PATTERNS, LabelingFunctions
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    arrow_documents,
    assert_conflicting_columns_preserved,
    write_data_dir,
    documents,
    replace_random_words,
    generate_text,
    read_table,
    with_conflicting_columns,
)
from tests.support.compare import to_sorted_tuples

# All toxic text in these tests is synthetic.
INSULTS = ["idiot", "moron", "loser", "pathetic", "scum", "trash", "crap"]


def corpus(toxic_words: list[str], count: int = 400) -> list[tuple]:
    """Generate (doc_id, text) rows in which every fifth document contains three of ``toxic_words``."""
    rng = random.Random(3)
    return [
        (
            n,
            " ".join(
                [generate_text(rng, 30), *rng.sample(toxic_words, 0 if n % 5 else 3)]
            ),
        )
        for n in range(count)
    ]


def test_lexicon_and_pattern_labeling_functions_fire_on_matches():
    labeling_functions = LabelingFunctions(LEXICONS, PATTERNS)
    votes = labeling_functions.votes(
        labeling_functions.ballots(
            pa.array(["You're such an IDIOT! Shut up.", "A scrap of idiom.", None])
        )
    )
    fired = [
        [name for name, vote in zip(labeling_functions.names, row) if vote]
        for row in votes
    ]
    assert fired == [
        ["insults to intelligence", "personal attack", "dismissal"],
        [],
        [],
    ]


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(40_000) < 0.2
    rates = np.array([[0.02, 0.05, 0.01, 0.03, 0.2], [0.8, 0.7, 0.5, 0.6, 0.4]])
    votes = (rng.random((len(true_labels), 5)) < rates[true_labels.astype(int)]).astype(
        int
    )
    correlated_votes = [
        votes[:, 4] ^ (rng.random(len(true_labels)) < 0.02) for _ in range(2)
    ]
    distinct_votes, counts = np.unique(
        np.column_stack([votes, *correlated_votes]), axis=0, return_counts=True
    )
    model = fit_label_model(distinct_votes, counts, np.full(len(counts), np.nan))
    assert model.prior == pytest.approx(0.2, abs=0.03)
    assert model.accuracies[:5] == pytest.approx(
        [true_labels[vote == 1].mean() for vote in votes.T], abs=0.05
    )
    assert model.correlations[4, 5] > 0.9 and abs(model.correlations[0, 1]) < 0.1
    assert model.posterior(np.array([[0, 0, 0, 0, 1, 1, 1]])) < 0.05


def test_independent_labeling_functions_that_agree_are_not_treated_as_correlated():
    labeling_functions = LabelingFunctions(LEXICONS, PATTERNS)
    texts = pa.array([text for _, text in corpus([*INSULTS, "zorblax"])])
    encoded_votes, counts = np.unique(
        labeling_functions.ballots(texts), return_counts=True
    )
    votes = labeling_functions.votes(encoded_votes)
    model = fit_label_model(votes, counts, np.full(len(counts), np.nan))
    assert model.posterior(votes[votes.sum(axis=1) > 1]).min() > 0.9


def test_classifier_learns_out_of_lexicon_word_without_labels(spark):
    model = train_toxicity_model(documents(spark, corpus([*INSULTS, "zorblax"])))
    unknown_word_score, clean_score = model.scores(
        pa.array(["zorblax", "a calm remark"])
    ).to_pylist()
    assert "zorblax" in " ".join(model.weights) and unknown_word_score > 2 * clean_score
    assert (
        model.scores(pa.array(["idiot, scum, zorblax"]))[0].as_py()
        > 0.7
        > 0.05
        > clean_score
    )


def test_learns_foreign_language_stems_from_labels_and_scores_edge_case_rows(
    spark, no_broadcasts
):
    rows = corpus([f"zorb{suffix}{n}" for suffix in "wxyz" for n in range(99)])
    labels = [(n, int(n % 5 == 0)) for n in range(150)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    labels = with_conflicting_columns(
        spark.createDataFrame(labels, "doc_id long, toxic int"), "text"
    )
    training_df = with_conflicting_columns(
        documents(spark, [*rows, rows[0], *[(None, text) for text in EDGE_CASE_TEXTS]]),
        "label",
    )
    model = train_toxicity_model(training_df, labels, max_examples=300)

    long_text = f"{generate_text(random.Random(4), 200_000)} Zorbast zorbich, ZORBEN"
    new_rows = [
        (1, long_text),
        (1, long_text),
        *[(None, text) for text in EDGE_CASE_TEXTS],
    ]
    scored = score_toxicity(
        with_conflicting_columns(documents(spark, new_rows), "score"), model
    ).toArrow()
    assert to_sorted_tuples(scored.select(["doc_id", "predicted"])) == [(1, 1)] * 2 + [
        (None, 0)
    ] * len(EDGE_CASE_TEXTS)
    assert_conflicting_columns_preserved(scored)


def test_near_duplicates_of_long_toxic_text_do_not_dominate_training(spark):
    # The toxic words and the heavily duplicated text are synthetic.
    rng = random.Random(5)
    rows = corpus(
        ["zorblax", "quenchy", "wyxfug", "jogvath", "fexwhiz", "gwachy", "vuzhox"], 600
    )
    toxic_text = f"{generate_text(rng, 3000)} {' '.join(INSULTS)}"
    training_rows = [
        *rows[:400],
        *[(1000 + 5 * n, replace_random_words(rng, toxic_text, 5)) for n in range(80)],
    ]
    held_out_rows = rows[400:]
    labels = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n, _ in training_rows], "doc_id long, toxic int"
    )
    scored = score_toxicity(
        documents(spark, held_out_rows),
        train_toxicity_model(documents(spark, training_rows), labels),
    )
    assert to_sorted_tuples(scored.select("doc_id", "predicted")) == [
        (n, int(n % 5 == 0)) for n, _ in held_out_rows
    ]


def test_training_and_scoring_handle_empty_input(spark):
    model = train_toxicity_model(
        documents(spark, []), spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert 0 < model.scores(pa.array(["idiot"]))[0].as_py() < 0.5
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    def compute_scores(flip_held_out: bool) -> list[tuple]:
        toxic = [
            int((n % 5 == 0) != (flip_held_out and zlib.crc32(b"%d" % n) % 3 == 1))
            for n in range(100)
        ]
        labels = pa.table({"doc_id": range(100), "toxic": toxic})
        tables = {"documents": arrow_documents(corpus(INSULTS, 100)), "labels": labels}
        (data_dir := tmp_path / str(flip_held_out)).mkdir()
        return to_sorted_tuples(
            toxicity_scores(spark, write_data_dir(data_dir, **tables))
        )

    assert compute_scores(False) == compute_scores(True)


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table(sample_dir, "labels")
    }
    held_out_rows = toxicity_scores(spark, sample_dir).where("held_out").collect()
    clean_predictions, toxic_predictions = (
        [row.predicted for row in held_out_rows if true_labels.get(row.doc_id) == label]
        for label in (0, 1)
    )
    assert np.mean(toxic_predictions) > 0.75 and np.mean(clean_predictions) < 0.02
