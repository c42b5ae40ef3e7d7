import json
import random
import zlib
from collections import Counter
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from blotter.llm.hilbert import compute_hilbert_keys, hilbert_index
from blotter.llm.packing import (
    assemble_sequences,
    pack_by_hilbert_order,
    tokenizer_path,
)
from blotter.llm.queries import TOKENIZER, packed_pieces
from blotter.llm.tokens import TOKEN_DTYPE, Encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table,
    with_conflicting_columns,
)
from tests.support.compare import to_sorted_tuples

PATH = tokenizer_path(TOKENIZER)
PLAIN = Tokenizer.from_file(PATH)
ENCODER = Encoder(Path(PATH).read_text(encoding="utf-8"), 1)
WHITESPACE_CHARS = [chr(code) for code in range(0x3001) if chr(code).isspace()] + [
    "\u180e",
    "\u200b",
    "\ufeff",
]
FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"  \n.,;:!?'é€1a\x00",
    "'s",
    "'re",
    "the",
    "<|endoftext|>",
    "\U0001f600",
]


def expected_token_ids(text: str | None, tokenizer: Tokenizer = PLAIN) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def encode_texts(encoder: Encoder, texts: list) -> list[list[int]]:
    chunks = encoder.encode(pa.array(texts, pa.string()))
    return [
        np.frombuffer(ids, TOKEN_DTYPE).tolist()
        for chunk in chunks
        for ids in chunk.to_pylist()
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_tokenization(texts):
    assert encode_texts(ENCODER, texts) == [expected_token_ids(text) for text in texts]


def test_encoder_handles_low_code_points_and_very_long_words():
    texts = [
        f"a{char}b 1{char}2 .{char}. {char}{char} x" for char in map(chr, range(0x900))
    ]
    texts += [
        "ab" * 100_000,
        "a" + " " * 200_000 + "b",
        f"short {'x' * 300} short \u4e2d\u6587 short",
    ]
    assert encode_texts(ENCODER, texts) == [expected_token_ids(text) for text in texts]


def test_encoder_handles_token_ids_not_in_merge_order():
    config = json.loads(Path(PATH).read_text(encoding="utf-8"))
    config["model"]["merges"].reverse()
    tokenizer_json = json.dumps(config)
    text = "Merges in another order give other tokens."
    assert (
        encode_texts(Encoder(tokenizer_json, 1), [text])
        == [expected_token_ids(text, Tokenizer.from_str(tokenizer_json))]
        != [expected_token_ids(text)]
    )


def test_encoder_supports_word_bpe_tokenizer():
    path = tokenizer_path("word_bpe_49k.json")
    texts = ["Hello, World's end", None, "a  b\n"]
    tokenizer = Tokenizer.from_file(path)
    assert encode_texts(Encoder(Path(path).read_text(encoding="utf-8"), 1), texts) == [
        expected_token_ids(text, tokenizer) for text in texts
    ]


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_hilbert_order_clusters_documents_by_topic():
    rng = random.Random(5)
    topics = [generate_text(rng, 40).split() for _ in range(6)]
    texts = [" ".join(rng.choices(topics[n % 6], k=200)) for n in range(300)]
    topic_order = np.argsort(compute_hilbert_keys(pa.array(texts), 4).to_numpy()) % 6
    assert np.mean(topic_order[1:] == topic_order[:-1]) > 0.8


def test_packing_fills_sequences_and_round_trips_every_document(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(5)
    rows = list(
        enumerate(
            [
                *[generate_text(rng, rng.randint(1, 90)) for _ in range(80)],
                *["a copy"] * 40,
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    rows += [rows[0], (1, "the same id"), (None, "no id")]
    pieces = pack_by_hilbert_order(
        with_conflicting_columns(documents(spark, rows), "ids", "digest"),
        PATH,
        1,
        capacity=100,
    )

    token_stream, unpacked_docs = [], []
    for piece in pieces.orderBy("sequence_id", "offset").collect():
        ids = np.frombuffer(piece.ids, TOKEN_DTYPE).tolist()
        unpacked_docs += [] if piece.start else [(piece.doc_id, piece.doc_tokens, [])]
        assert (
            divmod(len(token_stream), 100) == (piece.sequence_id, piece.offset)
            and piece.offset + len(ids) <= 100
        )
        assert (piece.start, piece.length) == (len(unpacked_docs[-1][2]), len(ids))
        token_stream += ids
        unpacked_docs[-1][2].extend(ids)
    assert sorted(unpacked_docs, key=repr) == sorted(
        [
            (doc_id, len(expected_token_ids(text)), expected_token_ids(text))
            for doc_id, text in rows
        ],
        key=repr,
    )

    sequences = (
        assemble_sequences(pieces, pad_id=7, capacity=100)
        .orderBy("sequence_id")
        .collect()
    )
    assert np.frombuffer(
        b"".join(row.ids for row in sequences), TOKEN_DTYPE
    ).tolist() == token_stream + [7] * (-len(token_stream) % 100)
    configure("spark.sql.shuffle.partitions", 3)
    assert to_sorted_tuples(
        pack_by_hilbert_order(documents(spark, rows[::-1], 1), PATH, 1, capacity=100)
    ) == to_sorted_tuples(pieces)


def test_packing_is_unchanged_when_positions_exceed_broadcast_limit(
    spark, configure, monkeypatch
):
    docs = documents(
        spark,
        [
            (1, "one two three"),
            (1, "one two three"),
            (None, None),
            (2, "four five six seven"),
        ],
    )
    expected = to_sorted_tuples(pack_by_hilbert_order(docs, PATH, 1, capacity=3))
    monkeypatch.setattr("blotter.operators.lookup.MAX_BROADCAST_BYTES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert (
        to_sorted_tuples(pack_by_hilbert_order(docs, PATH, 1, capacity=3)) == expected
    )


def test_sequence_with_power_of_two_length_is_not_padded(spark):
    (sequence,) = assemble_sequences(
        pack_by_hilbert_order(documents(spark, [(4, "a b c")]), PATH, 1), 0
    ).collect()
    assert (sequence.length, sequence.doc_ids, len(sequence.ids)) == (4, [4], 16)


def test_empty_input_returns_no_rows(spark):
    assert pack_by_hilbert_order(documents(spark, []), PATH, 1).isEmpty()


def test_query_packs_all_tokens_in_hilbert_order_on_sample_data(spark, sample_dir):
    token_ids_by_doc = {
        row["doc_id"]: np.array(expected_token_ids(row["text"]), TOKEN_DTYPE)
        for row in read_table(sample_dir, "documents")
    }
    pieces = packed_pieces(spark, sample_dir).orderBy("sequence_id", "offset").collect()
    packed_counts = Counter()
    for piece in pieces:
        assert piece.start == packed_counts[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            token_ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert pieces[-1].sequence_id == (packed_counts.total() - 1) // 2048
    assert all(
        previous.curve_key <= current.curve_key
        for previous, current in pairwise(pieces)
    )
