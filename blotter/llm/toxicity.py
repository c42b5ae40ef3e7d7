"""A toxicity classifier trained by weak supervision (Ratner et al., 2017).

1. Labeling functions based on hand-written lexicons and patterns vote on documents. If labels are provided, more
   lexicons are induced from random halves of them, extending coverage to languages the hand-written ones miss.
2. A generative label model estimates the accuracies and correlations of the labeling functions from their votes on
   all documents, and converts each document's votes into a probabilistic label.
3. A sparse logistic regression on words and stems is trained on those labels. Only this model is used for scoring.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import from_binary, to_binary
from blotter.llm.frames import PassthroughColumns
from blotter.llm.label_model import LabelModel, fit_label_model, logistic
from blotter.llm.terms import TermCounts, Terms
from blotter.llm.text import SLICE_BYTES, map_text, iter_slices
from blotter.llm.voters import LEXICONS, PATTERNS, LabelingFunctions, induce_lexicon
from blotter.operators.lookup import Lookup
from blotter.sources.scratch import spill_with_metrics

# A term is a candidate feature if the odds of toxicity in texts containing it exceed the base odds by this factor.
_MIN_ODDS_RATIO = 8
_LASSO, _RIDGE = 0.05, 0.2
_TRAINING_PASSES = 60


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier, with the labeling functions and label model used to train it."""

    voters: LabelingFunctions
    label_model: LabelModel
    weights: dict[str, float]
    intercept: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        term_counts = Terms.of(texts).hits(list(self.weights))
        contributions = np.array(list(self.weights.values()))[
            term_counts.terms
        ] * _log_term_frequency(term_counts.counts)
        return pa.array(
            logistic(
                self.intercept
                + np.bincount(term_counts.texts, contributions, len(texts))
            )
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    lexicons: Mapping[str, Sequence[str]] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    num_induced_lexicons: int = 8,
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Train a model on the ``text`` of ``docs`` and optional ``labels`` with ``doc_id`` and ``toxic`` (0 or 1).

    Votes are aggregated over all documents. The lexicons and the classifier are each fitted on at most ``max_examples``
    distinct, untruncated texts, sampled by hash. Every term associated with toxicity in the sample is a candidate and
    the L1 penalty selects among them, because terms from one heavily duplicated text could fill any fixed-size list.

    Null labels and labels with no matching document are ignored; a document with conflicting labels counts as toxic.
    Other columns are ignored. With no training signal, every text gets the same score, below 0.5.
    """
    if labels is None:
        docs = docs.select("text", F.lit(None).cast("double").alias("label"))
    else:
        doc_labels_df = (
            labels.where("toxic IS NOT NULL")
            .groupBy("doc_id")
            .agg(F.max("toxic").cast("double").alias("label"))
        )
        docs = (
            Lookup.write(doc_labels_df)
            .join(docs.select("doc_id", "text"), ["doc_id"], skewed=False)
            .drop("doc_id")
        )
        examples = _Examples.of(
            _sample_distinct_texts(docs.where("label IS NOT NULL"), max_examples)
        )
        lexicons = {**lexicons, **examples.induced_lexicons(num_induced_lexicons)}
    labeling_functions = LabelingFunctions(lexicons, patterns)

    packed_votes_col = map_text(
        lambda texts: pa.array(labeling_functions.ballots(texts)), "long"
    ).alias("ballot")
    vote_counts = (
        docs.select(packed_votes_col, "label")
        .groupBy("ballot", "label")
        .count()
        .toArrow()
    )
    vote_counts = vote_counts.sort_by([("ballot", "ascending"), ("label", "ascending")])
    packed_votes, gold_labels, counts = (
        vote_counts[name].to_numpy() for name in ("ballot", "label", "count")
    )
    label_model = fit_label_model(
        labeling_functions.votes(packed_votes), counts, gold_labels
    )

    posterior = map_text(
        lambda texts: pa.array(
            label_model.posterior(
                labeling_functions.votes(labeling_functions.ballots(texts))
            )
        ),
        "double",
    )
    training_df = _sample_distinct_texts(docs, max_examples).withColumn(
        "voted", posterior
    )
    training_df = training_df.select(
        "digest", "text", F.coalesce("label", "voted").alias("label")
    )
    return ToxicityModel(
        labeling_functions, label_model, *_Examples.of(training_df).regression()
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add a ``score`` for each row's full ``text``, and ``predicted``: 1 if it is at least ``threshold``, else 0.

    Both overwrite columns with the same names. The score depends only on the text, so identical texts score the same.
    A null or empty text scores like one with no vocabulary terms. Empty input produces empty output.
    """
    passthrough = PassthroughColumns(docs, "text")
    scored_df = passthrough.rows.withColumn("score", map_text(model.scores, "double"))
    scored_df = scored_df.withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
    return passthrough.restore(scored_df, "score", "predicted")


def _log_term_frequency(counts: np.ndarray) -> np.ndarray:
    return np.log2(1 + counts)


def _sample_distinct_texts(docs: DataFrame, max_texts: int) -> DataFrame:
    """Return up to ``max_texts`` distinct texts with the lowest hashes, each with its maximum label."""
    docs = docs.withColumn("digest", F.xxhash64("text"))
    max_digest = (
        docs.select("digest")
        .distinct()
        .orderBy("digest")
        .limit(max_texts)
        .agg(F.max("digest"))
        .first()[0]
    )
    sampled_df = docs.where(F.col("digest") <= F.lit(max_digest))
    return sampled_df.groupBy("digest").agg(
        F.any_value("text").alias("text"), F.max("label").alias("label")
    )


@dataclass(frozen=True)
class _Examples:
    """A size-limited training set: labels in [0, 1], text lengths in words, and counts of the candidate terms."""

    vocabulary: list[str]
    labels: np.ndarray
    lengths: np.ndarray
    hits: TermCounts

    @classmethod
    def of(cls, texts_df: DataFrame) -> "_Examples":
        texts_df, metrics = spill_with_metrics(
            texts_df, rate=F.coalesce(F.avg("label"), F.lit(0.0))
        )
        partial_counts_df = texts_df.mapInArrow(
            _count_terms, "term string, texts long, weight double"
        )
        terms = partial_counts_df.groupBy("term").agg(
            F.sum("texts").alias("texts"), F.round(F.sum("weight"), 6).alias("toxic")
        )
        toxic = F.col("toxic")
        clean = F.col("texts") - F.col("toxic")
        base_rate = metrics["rate"]
        candidates_df = terms.where(
            (toxic > 1.5)
            & (toxic * (1 - base_rate) > _MIN_ODDS_RATIO * clean * base_rate)
        )
        candidates_df = candidates_df.select(
            "term",
            (toxic * toxic / F.col("texts")).alias("rank"),
            F.length("term").alias("size"),
        )
        sort_keys = [
            ("rank", "descending"),
            ("size", "descending"),
            ("term", "ascending"),
        ]
        vocabulary = candidates_df.toArrow().sort_by(sort_keys)["term"].to_pylist()

        schema = "digest long, label double, length long, terms binary, counts binary"
        rows = (
            texts_df.mapInArrow(
                lambda batches: _match_vocabulary_terms(batches, vocabulary), schema
            )
            .toArrow()
            .sort_by("digest")
        )
        (terms, offsets), (counts, _) = from_binary(
            rows["terms"], np.int32
        ), from_binary(rows["counts"], np.int32)
        term_counts = TermCounts(
            np.repeat(np.arange(len(rows)), np.diff(offsets)), terms, counts
        )
        return cls(
            vocabulary, rows["label"].to_numpy(), rows["length"].to_numpy(), term_counts
        )

    def induced_lexicons(self, num_lexicons: int) -> dict[str, list[str]]:
        """Induce up to ``num_lexicons`` lexicons, each from a random half of the toxic examples and all clean ones."""
        is_toxic = self.labels > 0.5
        sample_masks = (
            np.random.default_rng(0).random((num_lexicons, len(self.labels))) < 0.5
        )
        lexicons = [
            induce_lexicon(self.hits, self.lengths, is_toxic, mask | ~is_toxic)
            for mask in sample_masks
        ]
        return {
            f"induced {n}": [self.vocabulary[term] for term in terms]
            for n, terms in enumerate(lexicons, 1)
            if terms
        }

    def regression(self) -> tuple[dict[str, float], float]:
        """Fit non-negative weights and an intercept by coordinate descent on the log loss with an elastic-net penalty.

        Toxic texts are rare, so they are upweighted to balance the classes.
        """
        order = np.argsort(self.hits.terms, kind="stable")
        split_points = np.searchsorted(
            self.hits.terms[order], np.arange(1, len(self.vocabulary))
        )
        columns = list(
            zip(
                np.split(self.hits.texts[order], split_points),
                np.split(_log_term_frequency(self.hits.counts[order]), split_points),
            )
        )
        weights = np.zeros(len(self.vocabulary))
        intercept = np.log(
            (self.labels.sum() + 0.5) / (len(self.labels) - self.labels.sum() + 1)
        )
        logits = np.full(len(self.labels), intercept)
        positive_weights = self.labels * max(np.exp(-intercept), 1)
        sample_weights = positive_weights + 1 - self.labels

        def newton_step(
            rows: np.ndarray | slice, values: np.ndarray, penalty_gradient: float
        ) -> float:
            probabilities = logistic(logits[rows])
            gradient = (
                values @ (sample_weights[rows] * probabilities - positive_weights[rows])
                + penalty_gradient
            )
            hessian = (
                values**2 @ (sample_weights[rows] * probabilities * (1 - probabilities))
                + _RIDGE
            )
            return min(max(-gradient / hessian, -1), 1)

        for _ in range(_TRAINING_PASSES):
            for term, (rows, values) in zip(range(len(weights)), columns):
                delta = max(
                    newton_step(rows, values, _LASSO + _RIDGE * weights[term]),
                    -weights[term],
                )
                weights[term] += delta
                logits[rows] += delta * values
            delta = newton_step(slice(None), np.ones(len(logits)), 0)
            intercept, logits = intercept + delta, logits + delta
        return {
            term: float(weight)
            for term, weight in zip(self.vocabulary, weights)
            if weight
        }, float(intercept)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_slices(batch["text"], 4 * SLICE_BYTES):
            yield from Terms.of(batch["text"][chunk]).tally(
                batch["label"][chunk].to_numpy()
            )


def _match_vocabulary_terms(
    batches: Iterator[pa.RecordBatch], vocabulary: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_slices(batch["text"]):
            rows = batch[chunk]
            terms = Terms.of(batch["text"][chunk])
            term_counts = terms.hits(vocabulary)
            offsets = np.searchsorted(term_counts.texts, np.arange(len(rows) + 1))
            packed_columns = {
                name: to_binary(getattr(term_counts, name).astype(np.int32), offsets)
                for name in ("terms", "counts")
            }
            yield pa.record_batch(
                {
                    "digest": rows["digest"],
                    "label": rows["label"],
                    "length": terms.lengths,
                    **packed_columns,
                }
            )
