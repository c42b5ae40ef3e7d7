import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from blotter.llm.packing import tokenizer_path
from blotter.llm.queries import TOKENIZER
from blotter.llm.tokens import TOKEN_DTYPE
from blotter.sources.scratch import spill
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    arrow_documents,
    assert_conflicting_columns_preserved,
    write_data_dir,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)


def test_each_stage_transforms_output_of_previous_stage(spark):
    rng = random.Random(11)
    footer = "\nThe same footer on every page."
    texts = [" ".join(words(generate_text(rng, 100))) for _ in range(130)]
    rows = [
        (n, text + footer, "en", "large" if n < 120 else None)
        for n, text in enumerate(texts)
    ]
    rows += [
        rows[5],
        (200, f"{texts[1]} indeed", "en", "large"),
        (201, texts[2].replace(" ", " ### "), "en", "large"),
    ]
    rows += [(300 + n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, generate_text(rng, 100), "en", None)
    ]
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    docs = with_conflicting_columns(docs, "kept", "n_lines", "size", "copies", "ids")

    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        assert_conflicting_columns_preserved(docs)
        docs = spill(stage(spark, docs, "unused"))
        stage_outputs.append(docs.collect())
    filtered, line_deduplicated, doc_deduplicated, mixed, pieces = stage_outputs

    assert Counter(row.doc_id for row in filtered) == Counter(
        [*range(130), 5, 200, None]
    )
    assert [row.doc_id for row in line_deduplicated if footer in row.text] == [
        0
    ] and len(line_deduplicated) == len(filtered)
    assert all(row.n_chars == len(row.text) for row in line_deduplicated)
    assert Counter(row.doc_id for row in doc_deduplicated) == Counter(
        [*range(130), None]
    )
    copy_counts = Counter(row.doc_id for row in mixed)
    assert {copy_counts[n] for n in range(120)} == {0, 1} and {
        copy_counts[n] for n in range(120, 130)
    } == {3}
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    packed_token_counts = Counter(
        token
        for piece in pieces
        for token in np.frombuffer(piece.ids, TOKEN_DTYPE).tolist()
    )
    assert packed_token_counts == Counter(
        token for row in mixed for token in [*tokenizer.encode(row.text).ids, 1]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_data_dir(tmp_path, documents=arrow_documents([]))
    ).isEmpty()
