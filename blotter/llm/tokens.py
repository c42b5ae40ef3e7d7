"""Tokenization from a ``tokenizers`` definition, encoding each distinct word in a batch only once."""

import json
import os
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, pairwise, permutations

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from blotter.llm.arrays import (
    offsets_from_lengths,
    count_true,
    from_binary,
    group_offsets,
    to_binary,
)
from blotter.llm.text import is_space, iter_slices

TOKEN_DTYPE = np.dtype("<u4")
_BATCH_BYTES = 32 << 20
_WORDS_PER_CALL = 1024
_LONG_WORD_BYTES = 256

# The byte-level pre-tokenizer regex, and the bytes that map to themselves in a byte-level vocabulary.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# The byte-level pre-tokenizer always splits between an ASCII letter and any of these characters.
_PUNCTUATION = b".,;:!?"
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WHITESPACE_LEAD_BYTES = (0xC2, 0x9A, 0xA0, 0x80, 0x81)


class Encoder:
    """Produces the same token IDs as ``Tokenizer.encode`` without added special tokens, followed by ``end_id``.

    A standard byte-level BPE never merges across certain boundaries, such as the start of whitespace. Texts are split
    at those boundaries and only the distinct segments are encoded, mostly by ``tiktoken``, which applies the same
    merges faster. Other tokenizers fall back to encoding whole texts. Instances can be serialized to Spark tasks.
    """

    def __init__(self, definition: str, end_id: int):
        self._definition = definition
        self._end_id = end_id
        self._merger = self._token_bytes = None
        if vocabulary := _load_mergeable_ranks(definition):
            ranks, special_tokens = vocabulary
            self._merger = tiktoken.Encoding(
                "corpus",
                pat_str=_PRETOKENIZER_PATTERN,
                mergeable_ranks=ranks,
                special_tokens=special_tokens,
            )
            self._token_bytes = np.zeros(self._merger.n_vocab, np.int32)
            self._token_bytes[[*ranks.values(), *special_tokens.values()]] = list(
                map(len, [*ranks, *map(str.encode, special_tokens)])
            )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield each text's token IDs as little-endian 32-bit integers, in batches. A null text is treated as empty."""
        for batch in iter_slices(texts, _BATCH_BYTES):
            encode_batch = self._whole_texts if self._merger is None else self._by_word
            for ids, offsets in encode_batch(texts[batch]):
                yield to_binary(
                    np.insert(ids, offsets[1:], self._end_id),
                    offsets + np.arange(len(offsets)),
                )

    def _whole_texts(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in iter_slices(texts):
            encoded = [self._ids(text or "") for text in texts[chunk].to_pylist()]
            yield np.fromiter(
                chain.from_iterable(encoded), TOKEN_DTYPE
            ), offsets_from_lengths([len(ids) for ids in encoded])

    def _by_word(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        word_chunks, word_offsets = [], []
        for chunk in iter_slices(texts):
            data, offsets = from_binary(texts[chunk])
            is_split = _safe_split_mask(data)
            is_split[offsets] = True
            split_points = np.flatnonzero(is_split)
            word_chunks.append(to_binary(data, split_points))
            word_offsets.append(np.searchsorted(split_points, offsets))
        chunk_ranges = pairwise(
            offsets_from_lengths([len(chunk) for chunk in word_chunks])
        )
        words = pa.chunked_array(word_chunks).dictionary_encode().combine_chunks()
        word_chunks.clear()
        encoded = self._encode_words(words.dictionary)
        for (start, stop), offsets in zip(chunk_ranges, word_offsets):
            ids, id_offsets = from_binary(
                encoded.take(words.indices[start:stop]), TOKEN_DTYPE
            )
            yield ids, id_offsets[offsets]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated batches where safe, then recover word boundaries from token byte lengths."""
        data, offsets = from_binary(words)
        # tiktoken is quadratic in pre-token length, and its Unicode version may differ for code points from U+0800 up.
        use_tiktoken = (np.diff(offsets) <= _LONG_WORD_BYTES) & (
            count_true(data >= 0xE0, offsets) == 0
        )
        is_batch_boundary = ~_safe_split_mask(data)[offsets]
        is_batch_boundary[::_WORDS_PER_CALL] = is_batch_boundary[
            group_offsets(use_tiktoken)
        ] = True
        id_batches = [np.empty(0, TOKEN_DTYPE)]
        for start, stop in pairwise(np.flatnonzero(is_batch_boundary)):
            encode = self._merged if use_tiktoken[start] else self._ids
            id_batches.append(
                np.asarray(
                    encode(str(data[offsets[start] : offsets[stop]], "utf-8")),
                    TOKEN_DTYPE,
                )
            )
        ids = np.concatenate(id_batches)
        return to_binary(
            ids, np.searchsorted(offsets_from_lengths(self._token_bytes[ids]), offsets)
        )

    def _merged(self, text: str) -> np.ndarray:
        return self._merger.encode_to_numpy(text, allowed_special="all")

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte boundaries that no token can span. The first and last entries are false."""
    is_split = np.zeros(len(data) + 1, bool)
    is_whitespace = is_space(data)
    is_letter = (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    is_punctuation = np.logical_or.reduce([data == byte for byte in _PUNCTUATION])
    is_split[1:-1] = (is_whitespace[1:] > is_whitespace[:-1]) | (
        is_punctuation[1:] & is_letter[:-1]
    )
    splits_after_multibyte = np.flatnonzero(is_split[2:] & (data[1:] >= 0x80)) + 2
    is_split[
        splits_after_multibyte[
            np.isin(data[splits_after_multibyte - 2], _WHITESPACE_LEAD_BYTES)
        ]
    ] = False
    return is_split


def _load_mergeable_ranks(
    tokenizer_json: str,
) -> tuple[dict[bytes, int], dict[str, int]] | None:
    """Return the mergeable ranks and special token IDs for ``tiktoken``, or None if the tokenizer is incompatible.

    ``_safe_split_mask`` must be valid for the tokenizer, and the token IDs alone must determine the merges. They do
    if IDs strictly increase in merge order and each token's own bytes encode to that single token.
    """
    definition = json.loads(tokenizer_json)
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    is_standard_bpe = (
        definition["normalizer"] is None
        and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
        and not any(
            byte in _PUNCTUATION or byte <= 0x20
            for token in added_tokens
            for byte in token["content"].encode()
        )
        and not any(
            token["content"] in other["content"]
            for token, other in permutations(added_tokens, 2)
        )
    )
    if not is_standard_bpe:
        return None
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    ranks = {
        token: token_id
        for token, token_id in model["vocab"].items()
        if token not in special_tokens
    }
    merge_ids = [
        ranks.get("".join(merge).replace(" ", ""), -1) for merge in model["merges"]
    ]
    tokenize = Tokenizer.from_str(tokenizer_json).model.tokenize
    if any(
        prev_id >= next_id for prev_id, next_id in pairwise([-1, *merge_ids])
    ) or any(len(tokenize(token)) != 1 for token in ranks):
        return None
    unicode_to_byte = dict(
        enumerate(sorted(set(range(256)).difference(_VISIBLE_BYTES)), 256)
    )
    return {
        token.translate(unicode_to_byte).encode("latin-1"): token_id
        for token, token_id in ranks.items()
    }, special_tokens
