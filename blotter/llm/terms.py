"""Term extraction: lowercased words, split on ASCII whitespace and punctuation, and their prefix stems.

A stem is written like ``idio*`` and matches any longer word with that prefix.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blotter.llm.arrays import (
    offsets_from_lengths,
    from_binary,
    is_group_start,
    to_binary,
    find_true_runs,
)

STEM_LENGTHS = range(3, 8)
_SEPARATORS = (string.whitespace + string.punctuation).encode()


@dataclass(frozen=True)
class TermCounts:
    """A sparse document-term count matrix in coordinate (COO) format, sorted by text index."""

    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class Terms:
    """Dictionary-encoded words of a batch of texts: each occurrence has a text index and an index into ``distinct``."""

    distinct: pa.Array
    texts: np.ndarray
    words: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Terms":
        """Tokenize the texts into words. A null text has no words."""
        data, offsets = from_binary(texts)
        is_word_byte = np.ones(256, bool)
        is_word_byte[list(_SEPARATORS)] = False
        word_mask = is_word_byte[data]
        starts, ends = find_true_runs(word_mask, offsets)
        words = (
            to_binary(data[word_mask], offsets_from_lengths(ends - starts))
            .view(pa.string())
            .dictionary_encode()
        )
        word_counts = np.diff(np.searchsorted(starts, offsets))
        text_indices = np.repeat(np.arange(len(texts)), word_counts)
        return cls(
            pc.utf8_lower(words.dictionary),
            text_indices,
            words.indices.to_numpy().astype(np.intp),
            word_counts,
        )

    def hits(self, vocabulary: Sequence[str]) -> TermCounts:
        """Count the occurrences of each vocabulary term in each text."""
        vocab_array = pa.array(vocabulary, pa.string())
        flat_indices = []
        for form in self._forms():
            term_ids = (
                pc.index_in(form, vocab_array).fill_null(-1).to_numpy()[self.words]
            )
            matches = np.flatnonzero(term_ids >= 0)
            flat_indices.append(
                self.texts[matches] * len(vocab_array) + term_ids[matches]
            )
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        return TermCounts(*np.divmod(flat_indices, max(len(vocab_array), 1)), counts)

    def tally(self, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield each ``term`` with its document frequency (``texts``) and the total ``weight`` of those texts."""
        for form in self._forms():
            encoded = form.dictionary_encode()
            pair_keys = (
                encoded.indices.fill_null(-1).to_numpy().astype(np.int64)[self.words]
                << 32
                | self.texts
            )
            pair_keys = np.sort(pair_keys[pair_keys >= 0])
            pair_keys = pair_keys[is_group_start(pair_keys)]
            term_ids = pair_keys >> 32
            text_indices = pair_keys.astype(np.uint32)
            totals = {
                "texts": np.bincount(term_ids),
                "weight": np.bincount(term_ids, weights[text_indices]).astype(float),
            }
            yield pa.record_batch({"term": encoded.dictionary, **totals})

    def _forms(self) -> Iterator[pa.Array]:
        """Yield the distinct words, then their stems of each length (null unless the word is longer than the stem)."""
        yield self.distinct
        word_lengths = pc.utf8_length(self.distinct)
        for stem_length in STEM_LENGTHS:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(self.distinct, 0, stem_length), "*", ""
            )
            yield pc.if_else(pc.greater(word_lengths, stem_length), stems, None)
