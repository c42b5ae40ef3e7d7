"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984; Moffat, 1990).

Each language has a tree of byte contexts with the counts of their successor bytes. A byte is encoded in the longest
context in the tree. If it was never seen in that context, an escape is encoded instead (method C: the escape count is
the number of distinct successors), those successors are excluded, and the model backs off to the next shorter context,
ending with a uniform distribution. The model is static, and the language with the shortest code length is predicted.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.arrays import from_binary, group_offsets
from blotter.llm.frames import PassthroughColumns
from blotter.llm.text import SLICE_BYTES, map_text, iter_slices
from blotter.operators.lookup import Lookup
from blotter.sources.scratch import spill

UNDETERMINED = "und"
MAX_ORDER = 6

# A node packs a context and its successor into one integer: a leading 1, then their bytes. The empty context is 1.
_ROOT_NODE = 1


@dataclass(frozen=True)
class ContextTree:
    """One language's static PPM model: the cost in bits of each (context, successor) node and each context's escape.

    A successor of a context is also a successor of all its shorter contexts. Exclusions therefore depend only on the
    context just escaped from, and their effect is included in that context's escape cost.
    """

    nodes: np.ndarray
    node_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def of(
        cls, nodes: np.ndarray, counts: np.ndarray, totals: np.ndarray, order: int
    ) -> "ContextTree":
        """Build a tree from sorted nodes, their counts and their context totals, including escape counts.

        Each node's backoff node (with the next shorter context) must be present. Any part of a context's total not
        covered by its nodes is assigned to the escape, so the code is complete even if some successors were pruned.
        """
        contexts, context_indices, num_successors = np.unique(
            nodes >> 8, return_inverse=True, return_counts=True
        )
        probs = counts / totals
        totals = totals[group_offsets(context_indices)[:-1]]
        escape_counts = totals - np.bincount(context_indices, counts)
        backoff_probs = np.full(len(nodes), 1 / 256)
        for length in range(1, order + 1):
            at_depth = nodes >> 8 * (length + 1) == _ROOT_NODE
            backoff_probs[at_depth] = probs[
                np.searchsorted(nodes, _ngram_suffix(nodes[at_depth], length))
            ]
        remaining_mass = np.where(
            num_successors < 256, 1 - np.bincount(context_indices, backoff_probs), 1
        )
        return cls(
            nodes,
            -np.log2(probs),
            contexts,
            np.log2(remaining_mass * totals / escape_counts),
        )

    def bits(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length of each n-gram's last byte given the preceding ``order`` bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length in range(order + 1, 0, -1):
            nodes = _ngram_suffix(ngrams[pending], length)
            indices, is_found = _search_sorted(self.nodes, nodes)
            bits[pending[is_found]] += self.node_bits[indices[is_found]]
            pending = pending[~is_found]
            indices, is_found = _search_sorted(self.contexts, nodes[~is_found] >> 8)
            bits[pending[is_found]] += self.escape_bits[indices[is_found]]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each full text under each language."""
        lengths = np.zeros((len(texts), len(self.trees)))
        for text_indices, ngrams in _iter_ngrams(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            distinct = encoded.dictionary.to_numpy()
            inverse = encoded.indices.to_numpy().astype(np.intp)
            sort_order = np.argsort(distinct)
            bits = np.empty(len(distinct))
            text_starts = group_offsets(text_indices)[:-1]
            for language_index, tree in enumerate(self.trees.values()):
                bits[sort_order] = tree.bits(distinct[sort_order], self.order)
                lengths[text_indices[text_starts], language_index] += np.add.reduceat(
                    bits[inverse], text_starts
                )
        return lengths

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return a struct of ``lang_pred``, ``score`` and ``bits`` for each text."""
        is_classifiable = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        is_classifiable = is_classifiable & bool(self.trees)
        lengths = self.code_lengths(texts) if self.trees else np.zeros((len(texts), 1))
        min_lengths = lengths.min(axis=1)
        scores = 1 / np.exp2(min_lengths[:, None] - lengths).sum(axis=1)
        languages = pa.array([UNDETERMINED, *self.trees]).take(
            (lengths.argmin(axis=1) + 1) * is_classifiable
        )
        columns = [
            languages,
            scores * is_classifiable,
            pa.array(min_lengths, mask=~is_classifiable),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "bits"])


def train_language_model(
    docs: DataFrame, order: int = 4, max_nodes: int | None = None
) -> LanguageModel:
    """Train a PPM model per ``lang`` by counting contexts of up to ``order`` bytes in each full ``text``.

    Texts are left-padded with spaces. By default the trees keep every node, at up to 32 bytes each, so code lengths are
    exact. For a smaller, approximate model, set ``max_nodes`` to keep the nodes with the highest relative frequency
    in their language; these retain their full-corpus probabilities. Rows with a null language or a null or empty text
    are skipped, duplicate rows are counted each time, and other columns are ignored.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    texts = docs.where("lang IS NOT NULL AND text IS NOT NULL").select(
        F.col("lang").cast("string"), "text"
    )
    batch_counts = texts.mapInArrow(
        lambda batches: _count_ngrams(batches, order),
        "lang string, gram long, count long",
    )
    ngrams = spill(
        batch_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    suffixes = [
        F.col("gram") % 256**length + _ROOT_NODE * 256**length
        for length in range(1, order + 2)
    ]
    nodes = ngrams.withColumn("node", F.explode(F.array(*suffixes)))
    nodes = nodes.groupBy("lang", "node").agg(F.sum("count").alias("count"))
    context_window = Window.partitionBy("lang", F.shiftright("node", 8))
    nodes = nodes.withColumn("total", F.sum(F.col("count") + 1).over(context_window))
    if max_nodes is not None:
        sizes = Lookup.write(ngrams.groupBy("lang").agg(F.sum("count").alias("bytes")))
        # A backoff node is at least as frequent and has a lower id, so it is kept whenever a longer context's node is.
        ranked = sizes.join(nodes, ["lang"], "inner").orderBy(
            (F.col("count") / F.col("bytes")).desc(), "node", "lang"
        )
        nodes = ranked.limit(max_nodes)
    node_table = spill(nodes).select("lang", "node", "count", "total").toArrow()
    trees = {}
    for language in sorted(node_table["lang"].unique().to_pylist()):
        lang_nodes = node_table.filter(pc.equal(node_table["lang"], language)).sort_by(
            "node"
        )
        trees[language] = ContextTree.of(
            *(lang_nodes[name].to_numpy() for name in ("node", "count", "total")), order
        )
    return LanguageModel(order, trees)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the ``lang_pred``, ``score`` and ``bits`` columns, using only each row's full ``text``.

    ``bits`` is the shortest code length and ``score`` is that language's posterior probability under a uniform prior.
    Ties are broken by language name. If the text is null or has no letters, or the model has no languages, the row gets
    ``und``, a score of 0 and null bits. Long texts are processed in chunks, which does not affect the result.
    """
    passthrough = PassthroughColumns(docs, "text")
    prediction = map_text(model.predict, "lang_pred string, score double, bits double")
    return passthrough.restore(
        passthrough.rows.withColumn("found", prediction).select("*", "found.*"),
        "lang_pred",
        "score",
        "bits",
    )


def _ngram_suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    """Return the node id for the last ``length`` bytes of each n-gram."""
    return ngrams & (256**length - 1) | _ROOT_NODE * 256**length


def _search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == queries


def _iter_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in chunks, each byte's text index and its n-gram: the byte packed with the preceding ``order`` bytes."""
    data, offsets = from_binary(texts)
    padded = np.insert(data, np.repeat(offsets[:-1], 7), ord(" "))
    byte_windows = np.ndarray(max(len(padded) - 7, 0), ">i8", padded, strides=1)
    for start in range(0, len(data), 2 * SLICE_BYTES):
        stop = min(start + 2 * SLICE_BYTES, len(data))
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(np.clip(offsets, start, stop))
        )
        yield text_indices, byte_windows[
            np.arange(start, stop) + 7 * text_indices
        ].astype(np.int64) & (256 ** (order + 1) - 1)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for text_slice in iter_slices(texts, 16 * SLICE_BYTES):
                for _, ngrams in _iter_ngrams(texts[text_slice], order):
                    ngrams, counts = pc.value_counts(ngrams).flatten()
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(ngrams)),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )
