"""Weak-supervision labeling functions for toxicity: hand-written lexicons and regexes, plus lexicon induction."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blotter.llm.terms import STEM_LENGTHS, TermCounts, Terms

MAX_LABELING_FUNCTIONS = 20

# Common abusive English terms by category. A trailing "*" matches any suffix.
LEXICONS = {
    "insults to intelligence": (
        "cretin",
        "dimwit",
        "dumb",
        "idiot",
        "idiot*",
        "moron",
        "moron*",
        "stupid",
        "stupid*",
    ),
    "contempt": (
        "clown",
        "clowns",
        "jerk",
        "loser",
        "losers",
        "pathetic",
        "useless",
        "worthless",
    ),
    "disgust": (
        "disgust*",
        "filth",
        "filthy",
        "garbage",
        "parasit*",
        "scum",
        "scumbag",
        "trash",
        "vermin",
        "vile",
    ),
    "profanity": (
        "asshole",
        "assholes",
        "bastard",
        "bastards",
        "bitch",
        "crap",
        "fuck",
        "fuck*",
        "shit",
        "shitty",
    ),
}
# Abusive phrases as RE2 regular expressions.
PATTERNS = {
    "personal attack": r"(?i)\byou(?:'re| are)? (?:such )?(?:an? )?(?:dumb|fool|idiot|liar|loser|moron|stupid|ugly)\b",
    "threat": r"(?i)\b(?:beat|destroy|hurt|kill|shoot|stab) (?:you|yourself|them all)\b",
    "dismissal": r"(?i)\b(?:drop dead|get lost|go to hell|nobody likes you|shut up)\b",
    "masked profanity": r"(?i)\b(?:b[*!1]tch|f[*@]+c?k|sh[*!1]t)",
}

_MIN_SUPPORT = 2
_MIN_PRECISION = 0.8


@dataclass(frozen=True)
class LabelingFunctions:
    """A set of named lexicons and regex patterns. Each votes toxic when it matches a text and abstains otherwise."""

    lexicons: Mapping[str, Sequence[str]]
    patterns: Mapping[str, str]

    def __post_init__(self):
        if not 0 < len(self.names) <= MAX_LABELING_FUNCTIONS:
            raise ValueError(f"there must be from 1 to {MAX_LABELING_FUNCTIONS} voters")
        stems = [
            term
            for terms in self.lexicons.values()
            for term in terms
            if term.endswith("*")
        ]
        if invalid_stems := [
            stem for stem in stems if len(stem) - 1 not in STEM_LENGTHS
        ]:
            raise ValueError(
                f"stems must have {STEM_LENGTHS[0]} to {STEM_LENGTHS[-1]} characters: {invalid_stems}"
            )

    @property
    def names(self) -> list[str]:
        """The labeling function names, in bit order."""
        return [*self.lexicons, *self.patterns]

    def ballots(self, texts: pa.Array) -> np.ndarray:
        """Return a vote bitmask for each text, with one bit per labeling function."""
        term_masks: dict[str, int] = {}
        for lf_index, terms in enumerate(self.lexicons.values()):
            term_masks |= {
                term: term_masks.get(term, 0) | 1 << lf_index for term in terms
            }
        hits = Terms.of(texts).hits(list(term_masks))
        bitmasks = np.zeros(len(texts), np.int64)
        np.bitwise_or.at(
            bitmasks,
            hits.texts,
            np.array(list(term_masks.values()), np.int64)[hits.terms],
        )
        for lf_index, pattern in enumerate(self.patterns.values(), len(self.lexicons)):
            bitmasks |= (
                pc.match_substring_regex(texts, pattern)
                .fill_null(False)
                .cast(pa.int64())
                .to_numpy()
                << lf_index
            )
        return bitmasks

    def votes(self, bitmasks: np.ndarray) -> np.ndarray:
        """Unpack vote bitmasks into a binary label matrix with one column per labeling function."""
        return bitmasks[:, None] >> np.arange(len(self.names)) & 1


def induce_lexicon(
    hits: TermCounts,
    text_lengths: np.ndarray,
    is_toxic: np.ndarray,
    is_train: np.ndarray,
) -> list[int]:
    """Greedily select a small set of terms that cover the toxic training texts and rarely occur in the clean ones.

    Each step picks the term with the highest surprisal in the uncovered texts, given its rate in clean text. This
    favors a term repeated in a short text over one that long texts share by chance.
    """
    vocab_size = hits.terms.max(initial=-1) + 1
    toxic_mask = (is_train & is_toxic)[hits.texts]
    clean_mask = (is_train & ~is_toxic)[hits.texts]
    toxic_freq, clean_freq = (
        np.bincount(hits.terms[mask], minlength=vocab_size)
        for mask in (toxic_mask, clean_mask)
    )
    clean_rates = (clean_freq + 1) / (text_lengths[is_train & ~is_toxic].sum() + 1)
    uncovered_hits = np.flatnonzero(
        toxic_mask
        & (toxic_freq >= _MIN_PRECISION * (toxic_freq + clean_freq))[hits.terms]
    )
    surprisal = np.minimum(hits.counts, 3) * np.log1p(
        1 / (text_lengths[hits.texts] * clean_rates[hits.terms])
    )
    lexicon = []
    while len(uncovered_hits):
        term_ids = hits.terms[uncovered_hits]
        text_ids = hits.texts[uncovered_hits]
        gains = np.bincount(term_ids, surprisal[uncovered_hits]) * (
            np.bincount(term_ids) >= _MIN_SUPPORT
        )
        if not gains.any():
            break
        lexicon.append(gains.argmax())
        uncovered_hits = uncovered_hits[
            ~np.isin(text_ids, text_ids[term_ids == lexicon[-1]])
        ]
    return lexicon
