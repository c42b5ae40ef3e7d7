"""Document quality filtering: two heuristic rules plus outlier detection per language and source.

Document statistics are transformed into approximately normal features. A robust mean and covariance are estimated
for each language and source (see ``mcd``), and documents with too large a Mahalanobis distance are rejected.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import (
    count_true,
    window_coverage_mask,
    is_group_start,
    splitmix64,
)
from blotter.llm.frames import PassthroughColumns
from blotter.llm.mcd import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_mahalanobis_distance,
)
from blotter.llm.text import Words, map_text
from blotter.operators.lookup import Lookup
from blotter.sources.scratch import spill

SYMBOLS = "#*$%&|<>"
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_marks",
)

# Maps each feature's SQL expression to its minimum scale, which applies even when a group has zero variance.
FEATURES = {
    "ln(n_words)": 1.0,
    "ln(word_chars / n_words)": 0.1,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_dup_lines / n_lines)": 0.2,
    "sqrt(n_repeat_words / n_words)": 0.15,
    "sqrt(n_capitals / word_chars)": 0.06,
    "sqrt(n_marks / word_chars)": 0.05,
}


def evaluate_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    false_alarms: float = 1e-4,
    support: float = 0.75,
    min_group: int = 100,
) -> DataFrame:
    """Add the ``STATISTICS``, ``base_failed``, ``kept`` and ``distance`` columns, overwriting any with those names.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters in ``SYMBOLS``, ``n_capitals`` A-Z and
    ``n_marks`` all other ASCII punctuation. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that
    duplicate an earlier line. ``n_repeat_words`` counts the words covered by word trigrams that occur more than once.

    A document fails the base rules if it has fewer than ``min_words`` or over ``max_repeat_percent`` repeated words;
    it then has a null distance and is excluded from fitting. Any other document is kept unless the p-value of its
    distance under a normal model is below ``false_alarms``, the target false positive rate. Each estimate is fitted on
    the most concentrated ``support`` fraction of the group's distinct feature vectors, so duplicates count once. A
    (``lang``, ``source``) group with fewer than ``min_group`` distinct vectors falls back to the estimate for its
    language, then to that of the corpus. If the corpus is also too small, only the base rules apply.

    A null text has no words. A null language or source is treated as a regular value, and ``doc_id`` is not used.
    Empty input produces empty output. Texts are scanned twice and are not shuffled if the estimates can be broadcast.
    """
    passthrough = PassthroughColumns(docs, "text", "lang", "source")
    evaluated_df = _apply_quality_rules(
        passthrough.rows,
        min_words,
        max_repeat_percent,
        false_alarms,
        support,
        min_group,
    )
    return passthrough.restore(
        evaluated_df, *STATISTICS, "base_failed", "kept", "distance"
    )


def drop_low_quality(docs: DataFrame, **quality_options: float) -> DataFrame:
    """Return the rows that pass ``evaluate_quality`` with the given options, leaving their columns unchanged."""
    passthrough = PassthroughColumns(docs, "text", "lang", "source")
    return passthrough.restore(
        evaluate_quality(passthrough.rows, **quality_options).where("kept")
    )


def _apply_quality_rules(
    df: DataFrame,
    min_words: int,
    max_repeat_percent: int,
    false_alarms: float,
    support: float,
    min_group: int,
) -> DataFrame:
    df = df.withColumn(
        "counted",
        map_text(text_statistics, ", ".join(f"{name} long" for name in STATISTICS)),
    )
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    df = (
        df.select("*", "counted.*")
        .withColumn(
            "base_failed",
            (n_words < max(min_words, 1))
            | (100 * n_repeat_words > max_repeat_percent * n_words),
        )
        .withColumn(
            "point", F.expr(f"if(base_failed, NULL, array({', '.join(FEATURES)}))")
        )
    )
    group_keys = [_group_key("lang", "source"), _group_key("lang"), _group_key()]
    features_df = df.where("NOT base_failed").select(
        F.array(*group_keys).alias("scopes"), "point"
    )
    estimates = _fit_stratum_estimates(
        spill(features_df.distinct()), support, min_group
    )
    df = estimates.join(df.withColumn("stratum", group_keys[0]), ["stratum"])
    df = df.withColumn("distance", F.sqrt(squared_mahalanobis_distance(len(FEATURES))))
    max_distance = chi_square_quantile(1 - false_alarms, len(FEATURES)) ** 0.5
    return df.withColumn(
        "kept", ~F.col("base_failed") & (F.zeroifnull("distance") <= max_distance)
    )


def _group_key(*columns: str) -> Column:
    return F.xxhash64(
        F.to_json(F.array(*[F.col(column).cast("string") for column in columns]))
    )


def _fit_stratum_estimates(
    features_df: DataFrame, support: float, min_group: int
) -> Lookup:
    """Fit an estimate per ``stratum`` (language and source), using the most specific grouping with enough samples."""
    strata_df = features_df.groupBy("scopes").count()
    strata_df = strata_df.select(
        F.col("scopes")[0].alias("stratum"),
        "count",
        F.posexplode("scopes").alias("width", "group"),
    )
    eligible_df = (
        strata_df.groupBy("group")
        .agg(F.sum("count").alias("points"))
        .where(F.col("points") >= min_group)
    )
    stratum_groups = Lookup.write(
        strata_df.join(eligible_df, "group")
        .groupBy("stratum")
        .agg(F.min_by("group", "width").alias("group"))
    )
    required_groups = Lookup(stratum_groups.table.select("group"), stratum_groups.rows)
    samples_df = required_groups.join(
        features_df.select(F.explode("scopes").alias("group"), "point"),
        ["group"],
        "left_semi",
    )
    estimates = fit_robust_covariance(
        spill(samples_df), list(FEATURES.values()), support
    )
    return Lookup.write(
        estimates.join(stratum_groups.table, ["group"], "inner").select(
            "stratum", "centre", "whitening"
        )
    )


def text_statistics(texts: pa.Array) -> pa.StructArray:
    """Compute the ``STATISTICS`` for each text."""
    words = Words.of(texts)

    def count_matching_bytes(byte_values: bytes) -> np.ndarray:
        is_match = np.zeros(256, bool)
        is_match[list(byte_values)] = True
        return count_true(is_match[words.data], words.byte_bounds)

    line_counts, distinct_line_counts = np.zeros((2, len(texts)), np.int64)
    for i, text in enumerate(texts.cast(pa.binary()).fill_null(b"").to_pylist()):
        non_blank_lines = [line for line in text.split(b"\n") if line.strip()]
        line_counts[i], distinct_line_counts[i] = len(non_blank_lines), len(
            set(non_blank_lines)
        )
    # Exclude UTF-8 continuation bytes so that each code point is counted once.
    excluded_bytes = string.whitespace.encode() + bytes(range(0x80, 0xC0))
    columns = {
        "n_words": words.counts,
        "word_chars": np.diff(words.byte_bounds) - count_matching_bytes(excluded_bytes),
        "n_symbols": count_matching_bytes(SYMBOLS.encode()),
        "n_dup_lines": line_counts - distinct_line_counts,
        "n_repeat_words": _count_repeated_words(words, 3),
        "n_lines": line_counts,
        "n_capitals": count_matching_bytes(string.ascii_uppercase.encode()),
        "n_marks": count_matching_bytes(
            string.punctuation.encode().translate(None, SYMBOLS.encode())
        ),
    }
    return pa.StructArray.from_arrays(
        [columns[name] for name in STATISTICS], STATISTICS
    )


def _count_repeated_words(words: Words, width: int) -> np.ndarray:
    text_indices, window_starts = words.windows(width)
    keys = words.hashes(window_starts, width) ^ splitmix64(text_indices.view(np.uint64))
    order = np.argsort(keys)
    is_first = is_group_start(keys[order])
    is_unique = is_first & np.roll(is_first, -1)
    return count_true(
        window_coverage_mask(
            window_starts[order[~is_unique]], width, len(words.starts)
        ),
        words.bounds,
    )
