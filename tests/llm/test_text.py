from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm.arrays import offsets_from_lengths, from_varints, to_varints
from blotter.llm.countmin import CountMinSketch, merge_sketches
from blotter.llm.text import Words, iter_slices
from tests.llm.corpus import words

TEXTS = st.lists(
    st.none() | st.text("ab\x00 \t\n\x0b\x1cé\u00a0\U0001f600", max_size=60), max_size=8
)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 4))
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, width):
    tokenized = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    assert tokenized.counts.tolist() == [len(words(text)) for text in texts]
    ngrams = [
        tuple(doc_words[n : n + width])
        for doc_words in map(words, texts)
        for n in range(len(doc_words) - width + 1)
    ]
    hashes = tokenized.hashes(tokenized.windows(width)[1], width).tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 2000))
def test_slices_cover_every_text_exactly_once(texts, limit):
    assert [
        text
        for text_slice in iter_slices(pa.array(texts, pa.string()), limit)
        for text in texts[text_slice]
    ] == texts


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300))))
def test_varints_round_trip(rows):
    values = np.array(sum(rows, []), np.int64)
    offsets = offsets_from_lengths([len(row) for row in rows])
    decoded_values, decoded_offsets = from_varints(to_varints(values, offsets))
    assert (decoded_values.tolist(), decoded_offsets.tolist()) == (
        values.tolist(),
        offsets.tolist(),
    )


def test_merged_sketches_never_underestimate_and_are_exact_when_wide(spark):
    blocks = [
        np.random.default_rng(n).zipf(1.3, 500).astype(np.uint64) for n in range(4)
    ]
    true_counts = Counter(np.concatenate(blocks).tolist())
    for width, is_exact in [(16, False), (1 << 24, True)]:
        sketch = CountMinSketch(shards=3, depth=2, shard_width=width)
        partial_sketches = pa.concat_tables(
            [sketch.partition_sketch(n, keys) for n, keys in enumerate(blocks)]
        )
        merged = (
            merge_sketches(spark.createDataFrame(partial_sketches))
            .where("block = 2")
            .toArrow()
        )
        errors = sketch.estimates(blocks[2], merged) - [
            true_counts[key] for key in blocks[2].tolist()
        ]
        assert errors.min() >= 0 and errors.any() != is_exact
