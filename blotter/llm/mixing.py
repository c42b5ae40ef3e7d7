"""Resample sources to target mixture weights using Pareto order sampling (Rosén, 1997).

A source whose target is r times its size first contributes floor(r) full copies of every document. The remainder is
sampled without replacement: each document gets an inclusion probability p and a uniform random number u, is ranked by
odds(u) / odds(p), and the lowest ranks are selected until the sample size is reached. The sample size is measured in
words, so each source is within half a document of its target.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import PassthroughColumns
from blotter.llm.text import Words, map_text
from blotter.operators.counting import with_prefix_sums
from blotter.operators.lookup import Lookup
from blotter.sources.scratch import spill, spill_with_metrics

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_copies: int = 3,
    size_power: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document the mix includes.

    ``weights`` is either a mapping from ``source`` to weight (0 for unlisted sources) or a sequence of weights
    assigned round-robin to the sources in code point order, nulls last. The total budget, ``volume`` times the
    corpus word count, is split between sources by weight. Each source is capped at ``max_copies`` times its own word
    count, and any excess is redistributed to the others. Inclusion probabilities are proportional to a document's
    word count raised to ``size_power``, so 0 gives uniform sampling.

    Returns all rows with ``size`` (word count), ``source_size``, ``target``, ``inclusion``, ``copies`` and ``taken``
    (``copies * size``) added, overwriting any existing columns with those names. The random draw depends only on
    ``seed``, ``doc_id`` and ``text``, so reruns are deterministic and duplicate rows are selected or skipped together.
    A null source is treated as its own source, and null IDs are allowed. Documents with null text or no words get
    only the full copies. Empty input gives empty output.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text", "source")
    plan = _build_mix_plan(
        passthrough.rows, weights, volume, max_copies, size_power, seed
    )
    return passthrough.restore(
        plan, "size", "source_size", "target", "inclusion", "copies", "taken"
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_copies: int = 3,
    size_power: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, with each row repeated unchanged as many times as ``plan_mix`` specifies."""
    passthrough = PassthroughColumns(docs, "doc_id", "text", "source")
    plan = _build_mix_plan(
        passthrough.rows, weights, volume, max_copies, size_power, seed
    )
    return passthrough.restore(
        plan.withColumn(
            "copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        )
    )


def _build_mix_plan(
    df: DataFrame,
    weights: Weights,
    volume: float,
    max_copies: int,
    size_power: float,
    seed: int,
) -> DataFrame:
    random_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12)
    df = df.withColumns(
        {
            # Wrap the source in a struct, which is never null, to get a null-safe join key.
            "stratum": F.struct(F.col("source").isNull().alias("unnamed"), "source"),
            "size": map_text(lambda texts: pa.array(Words.of(texts).counts), "long"),
            "chance": (random_bits + 0.5) / 2**52,
        }
    ).withColumn(
        "importance", F.when(F.col("size") > 0, F.pow("size", F.lit(size_power)))
    )
    doc_sizes = spill(df.select("stratum", "size", "chance", "importance"))
    targets = Lookup.write(
        _allocate_source_targets(doc_sizes, weights, volume, max_copies)
    )

    ranked = _with_sampling_rank(targets.join(doc_sizes, ["stratum"], "inner")).where(
        "rank IS NOT NULL"
    )
    ranked = ranked.groupBy("stratum", "rank", "remainder").agg(
        F.sum("size").alias("size")
    )
    sampled = with_prefix_sums(
        ranked, ["stratum"], ["rank"], before=F.col("size")
    ).where("before + size / 2 <= remainder")
    cutoffs = sampled.groupBy("stratum").agg(F.max("rank").alias("last_rank"))

    plan = _with_sampling_rank(
        Lookup.write(targets.table.join(cutoffs, "stratum", "left")).join(
            df, ["stratum"], "inner"
        )
    )
    copies = F.col("whole") + F.when(F.col("rank") <= F.col("last_rank"), 1).otherwise(
        0
    )
    return plan.withColumns({"copies": copies, "taken": copies * F.col("size")})


def _allocate_source_targets(
    doc_sizes: DataFrame, weights: Weights, volume: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``target`` word count, number of full copies (``whole``) and ``remainder`` to sample."""
    sources = doc_sizes.groupBy("stratum").agg(
        F.sum("size").alias("source_size"),
        F.sum(F.col("size") * F.col("importance")).alias("mass"),
    )
    sources = _with_source_weights(sources, weights).withColumn(
        "most", F.col("source_size") * float(max_copies)
    )
    sources, totals = spill_with_metrics(
        sources, words=F.zeroifnull(F.sum("source_size")), weight=F.sum("weight")
    )

    # Water-filling: sources reach their cap in order of cap / weight. For each source, compute the words per unit
    # weight left for the rest if exactly the preceding sources were capped. The true level is the maximum of these.
    weighted = sources.where("weight > 0").withColumn(
        "full_at", F.col("most") / F.col("weight")
    )
    cumulative = with_prefix_sums(
        weighted, [], ["full_at", "stratum"], given=F.col("most"), spent=F.col("weight")
    )
    candidate_level = F.try_divide(
        volume * totals["words"] - F.col("given"),
        F.lit(totals["weight"]) - F.col("spent"),
    )
    level = cumulative.agg(F.max(candidate_level)).first()[0] or 0.0
    return (
        sources.withColumn("target", F.least("most", F.col("weight") * level))
        .withColumn(
            "whole", F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
        )
        .selectExpr(
            "stratum",
            "source_size",
            "mass",
            "target",
            "whole",
            "target - whole * source_size AS remainder",
        )
    )


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        source_keys = [F.array(F.lit(name).cast("string")) for name in weights]
        weight_map = F.map_from_arrays(
            F.array(*source_keys), F.lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn(
            "weight",
            F.zeroifnull(F.try_element_at(weight_map, F.array("stratum.source"))),
        )
    weight_array = F.lit([float(weight) for weight in weights])
    indexed = with_prefix_sums(sources, [], ["stratum"], place=F.lit(1))
    return indexed.withColumn(
        "weight", F.get(weight_array, (F.col("place") % len(weights)).cast("int"))
    ).drop("place")


def _with_sampling_rank(df: DataFrame) -> DataFrame:
    """Add the ``inclusion`` probability and the Pareto sampling ``rank``.

    Probabilities are scaled so that the expected word count equals ``remainder``. A document with probability 0 has a
    null rank. A document whose probability reaches 1 has rank 0 and is selected with certainty.
    """
    inclusion = F.try_divide(F.col("remainder") * F.col("importance"), "mass")
    df = df.withColumn("inclusion", F.least(F.zeroifnull(inclusion), F.lit(1.0)))
    uniform_draw = F.col("chance")
    inclusion = F.col("inclusion")
    return df.withColumn(
        "rank", F.when(inclusion > 0, _odds(uniform_draw) * (1 - inclusion) / inclusion)
    )


def _odds(probability: Column) -> Column:
    return probability / (1 - probability)
