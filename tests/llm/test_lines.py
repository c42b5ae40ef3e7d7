import random

import pytest

from blotter.llm.lines import LineIndex, drop_duplicate_lines, deduplicate_lines
from blotter.llm.queries import line_removals
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    arrow_documents,
    assert_conflicting_columns_preserved,
    assert_query_matches_reference,
    write_data_dir,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import to_sorted_tuples


def corpus() -> list[tuple]:
    rng = random.Random(10)
    lines = [generate_text(rng, 3) for _ in range(30)] + [
        "é" * 9,
        "é" * 10,
        "É" * 10,
        "\U0001f600" * 9,
        "",
        "\u00a0padded line",
    ]
    texts = [
        "\n".join(
            rng.choice(["{}", " {}\r"]).format(line) for line in rng.choices(lines, k=6)
        )
        for _ in range(50)
    ]
    rows = list(
        zip(
            rng.sample(range(-20, 2**60), 70),
            [*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "padded line"],
        )
    )
    return [*rows, rows[0], (rows[1][0], texts[2]), (None, texts[3])]


@pytest.mark.parametrize("batches", [1, 3])
def test_duplicate_line_is_kept_only_in_first_document(spark, batches):
    rows = [
        (7, "All rights reserved\nshort\nmine alone, twice\nmine alone, twice"),
        (2, "all rights RESERVED\nshort\nall rights reserved"),
        (9, "\t ALL RIGHTS RESERVED\r"),
        (8, None),
    ]
    result = deduplicate_lines(
        with_conflicting_columns(documents(spark, rows), "n_lines"), batches=batches
    ).toArrow()
    assert to_sorted_tuples(
        result.select(["doc_id", "text", "n_lines", "n_dropped"])
    ) == [
        (2, rows[1][1], 3, 0),
        (7, "short\nmine alone, twice\nmine alone, twice", 4, 1),
        (8, None, 1, 0),
        (9, "", 1, 1),
    ]
    assert_conflicting_columns_preserved(result)


def test_drop_duplicate_lines_does_not_add_or_overwrite_columns(spark):
    docs = with_conflicting_columns(documents(spark, [(1, "a")]), "n_lines")
    assert drop_duplicate_lines(docs).collect() == docs.collect()


def test_line_index_compacts_persists_and_adds_batches_idempotently(
    spark, tmp_path, capsys
):
    def make_batch(batch_id: int):
        return documents(
            spark,
            [
                (
                    -batch_id,
                    f"the shared footer\nline number {batch_id}\nline number {batch_id + 1}",
                )
            ],
        )

    index_dir = str(tmp_path / "it's an index")
    for batch_id in range(5):
        index = LineIndex(spark, index_dir, fanout=2)
        assert index.add(make_batch(batch_id), batch_id).first().n_dropped == (
            2 if batch_id else 0
        )
    assert [len(level) for level in index.levels] == [1, 0, 1]
    assert index.add(make_batch(3), 3).first().text == "line number 4"
    assert LineIndex(spark, index_dir).levels == index.levels
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]

    index.unseen(
        spark.createDataFrame([(b"k", 1)], "key binary, doc_id long")
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") == plan.count("Bucketed: true") == 2
    assert "Exchange" not in plan[plan.index("ExistingRDD") :]


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    assert_query_matches_reference(spark, line_removals, sample_dir, "documents")


@pytest.mark.parametrize("rows", [corpus(), []], ids=["odd", "empty"])
def test_query_matches_reference_on_synthetic_data(spark, tmp_path, rows):
    assert_query_matches_reference(
        spark,
        line_removals,
        write_data_dir(tmp_path, documents=arrow_documents(rows)),
        "documents",
    )
