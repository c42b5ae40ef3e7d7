import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm.mcd import chi_square_quantile, fit_robust_covariance
from blotter.llm.quality import drop_low_quality, evaluate_quality, text_statistics
from blotter.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    read_table,
    with_conflicting_columns,
    words,
)
from tests.support.compare import values


def expected_statistics(text: str | None) -> dict:
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(doc_words, doc_words[1:], doc_words[2:]))
    counts = Counter(trigrams)
    return {
        "n_words": len(doc_words),
        "word_chars": sum(map(len, doc_words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                n + k
                for n, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for k in range(3)
            }
        ),
    }


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_TEXTS)
        | st.text("aaé  \n\r#|\u00a0\U0001f600", max_size=80),
        max_size=6,
    )
)
def test_text_statistics_match_brute_force(texts):
    for text, actual in zip(
        texts, text_statistics(pa.array(texts, pa.string())).to_pylist(), strict=True
    ):
        assert expected_statistics(text).items() <= actual.items()


def test_chi_square_quantiles_match_tabulated_values():
    actual = [chi_square_quantile(*case) for case in [(0.5, 1), (0.975, 7), (0.999, 2)]]
    assert actual == pytest.approx([0.4549, 16.013, 13.816], rel=1e-3)


def test_centre_and_covariance_are_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[1, 0.9], [0.9, 1]])
    points = np.concatenate(
        [
            rng.multivariate_normal([0, 0], covariance, 4000),
            rng.normal([2, -2], 0.1, (1000, 2)),
        ]
    )
    table = pa.table(
        {"group": [1] * 5000 + [2] * 5000, "point": [*points, *(points + 50)]}
    )
    for row in fit_robust_covariance(
        spark.createDataFrame(table), [1e-3, 1e-3], 0.75
    ).table.collect():
        whitening = np.reshape(row.whitening, (2, 2))
        assert row.points == 5000 and row.centre == pytest.approx(
            [50 * (row.group - 1)] * 2, abs=0.08
        )
        assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(
            covariance, abs=0.15
        )


def test_outliers_are_detected_per_language_and_source(spark, no_broadcasts):
    rng = random.Random(1)

    def generate_pipe_delimited_text(num_words: int) -> str:
        return " | ".join(words(generate_text(rng, num_words)))

    rows = [
        (0, generate_text(rng, rng.randint(60, 400)), "en", "news") for _ in range(150)
    ]
    rows += [(0, rows[0][1], "en", "news")] * 300 + [
        (0, generate_text(rng, 20_000), "en", "news")
    ]
    rows += [
        (0, generate_pipe_delimited_text(rng.randint(60, 200)), None, None)
        for _ in range(120)
    ]
    rows += [(None, generate_text(rng, 80), "en", "tiny")]
    rows += [
        (1, generate_pipe_delimited_text(90), "en", "news"),
        (2, generate_text(rng, 90).upper(), "en", "news"),
    ]
    rows += [(3, generate_pipe_delimited_text(90), "en", "tiny")]
    rows += [(4, text, "en", "news") for text in EDGE_CASE_TEXTS]
    result = evaluate_quality(
        with_conflicting_columns(documents(spark, rows), "kept", "centre")
    ).toArrow()
    outcome_counts = Counter(
        (row["doc_id"], row["base_failed"], row["kept"]) for row in result.to_pylist()
    )
    outliers = {(doc_id, False, False): 1 for doc_id in (1, 2, 3)}
    assert outcome_counts == {
        (0, False, True): 571,
        (None, False, True): 1,
        (4, True, False): len(EDGE_CASE_TEXTS),
        **outliers,
    }
    assert_conflicting_columns_preserved(result)


def test_only_base_rules_apply_to_small_corpus(spark):
    unique_words = [f"w{n}" for n in range(50)]
    word_lists = [
        unique_words,
        unique_words[:49],
        unique_words[:25] + ["x"] * 25,
        unique_words[:25] + ["x"] * 26,
    ]
    docs = with_conflicting_columns(
        documents(spark, enumerate(map(" ".join, word_lists))), "kept"
    )
    filtered = drop_low_quality(docs)
    assert filtered.columns == docs.columns and values(filtered, "doc_id") == [0, 2]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()


def test_query_matches_statistics_and_labels_on_sample_data(spark, sample_dir):
    results_by_id = {
        row["doc_id"]: row
        for row in quality_verdicts(spark, sample_dir).toArrow().to_pylist()
    }
    for doc in read_table(sample_dir, "documents"):
        assert (
            expected_statistics(doc["text"]).items()
            <= results_by_id[doc["doc_id"]].items()
        )
    labelled = [
        (label["quality"], results_by_id[label["doc_id"]])
        for label in read_table(sample_dir, "labels")
    ]
    labelled = [
        (label, row["kept"]) for label, row in labelled if not row["base_failed"]
    ]
    low_quality_kept, high_quality_kept = (
        [is_kept for label, is_kept in labelled if label == quality]
        for quality in (0, 1)
    )
    assert np.mean(high_quality_kept) > 0.98 and np.mean(low_quality_kept) < 0.1
