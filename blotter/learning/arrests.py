"""Predict the probability of an arrest from an incident's type, location and time.

The model is additive in log-odds, with one effect per predictor level. Predictors are fitted in a few
passes, each on the residuals of the earlier ones, and every effect is shrunk toward 0 based on the
estimated variance between its predictor's levels. Rare or unseen levels therefore fall back to the
coarser predictors, and uninformative predictors do not degrade the fit.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.calendar import month_key, month_index
from blotter.functions.numeric import logistic, logit, total
from blotter.operators.combine import melt
from blotter.operators.lookup import Lookup
from blotter.sources.scratch import checkpoint_with_metrics

Predictors = Mapping[str, Sequence[str]]

# Ordered from coarse to fine. Overlapping predictors are in separate passes to avoid double-counting effects.
# ``era`` counts twelve-month periods back from the end of the training data.
FITTING_PASSES: Sequence[Predictors] = (
    {"category": ["primary_type"]},
    {"code": ["iucr"], "period": ["era"]},
    {"relation": ["domestic"], "zone": ["district"], "time": ["hour"]},
    {"place": ["location_description"], "category_trend": ["primary_type", "era"]},
)
# Effects with a standard deviation of 2 already span probabilities from 2% to 98%.
MAX_EFFECT_VARIANCE = 4.0

_INPUT_COLUMNS = sorted(
    {
        column
        for predictors in FITTING_PASSES
        for columns in predictors.values()
        for column in columns
    }
)


def arrest_likelihood(staged_df: DataFrame, first_scored_month: int) -> DataFrame:
    """Train on incidents before ``first_scored_month`` and predict the arrest ``probability`` for the rest."""
    months_before = month_index(F.lit(first_scored_month)) - month_index(
        month_key("crime_date")
    )
    incidents_df = staged_df.where(F.isnotnull("arrest")).withColumns(
        {
            "era": F.greatest(F.floor((months_before - 1) / 12), F.lit(0)),
            "hour": F.hour("crime_date"),
        }
    )
    training_df, totals = checkpoint_with_metrics(
        incidents_df.where(months_before > 0)
        .groupBy(*_INPUT_COLUMNS)
        .agg(F.count("*").alias("crimes"), F.count_if("arrest").alias("arrests")),
        crimes=total("crimes"),
        arrests=total("arrests"),
    )
    intercept = F.lit(
        math.log((totals["arrests"] + 1) / (totals["crimes"] - totals["arrests"] + 1))
    )
    training_df = training_df.withColumn("log_odds", intercept)
    scored_df = incidents_df.where(months_before <= 0).select(
        "crime_id", "arrest", *_INPUT_COLUMNS, intercept.alias("log_odds")
    )
    for predictors in FITTING_PASSES:
        levels = {
            name: F.xxhash64(F.lit(name), *columns)
            for name, columns in predictors.items()
        }
        effects = _fit_effects(training_df, levels)
        training_df = _apply_effects(training_df, levels, effects)
        scored_df = _apply_effects(scored_df, levels, effects)
    return scored_df.select(
        "crime_id", "arrest", logistic(F.col("log_odds")).alias("probability")
    )


def _fit_effects(training_df: DataFrame, levels: Mapping[str, Column]) -> Lookup:
    """Estimate each level's effect from its arrest residual, with shrinkage based on its Fisher information."""
    training_df = training_df.withColumn("chance", logistic(F.col("log_odds")))
    stats_df, metrics = checkpoint_with_metrics(
        melt(training_df, ["crimes", "arrests", "chance"], levels, "predictor", "level")
        .groupBy("predictor", "level")
        .agg(
            F.expr("sum(crimes) AS crimes"),
            F.expr("sum(crimes * chance) / sum(crimes) AS expected"),
            F.expr("sum(arrests - crimes * chance) AS surplus"),
            F.expr("sum(crimes * chance * (1 - chance)) AS information"),
        ),
        rows=F.count("*"),
        **{predictor: _effect_variance(predictor) for predictor in levels},
    )
    variances = {
        predictor: min(max(metrics[predictor] or 0.0, 0.0), MAX_EFFECT_VARIANCE)
        for predictor in levels
    }
    variance = F.coalesce(
        *[
            F.when(F.col("predictor") == name, value)
            for name, value in variances.items()
        ]
    )
    shrunk_rate = F.expr(
        "expected + surplus / crimes * variance * information / (variance * information + 1)"
    )
    # When probabilities vary within a level, their mean is less sensitive to an effect than a single probability is.
    attenuation_correction = F.expr("crimes * expected * (1 - expected) / information")
    effect = attenuation_correction * (logit(shrunk_rate) - logit(F.col("expected")))
    return Lookup(
        stats_df.withColumn("variance", variance).select(
            "level", effect.alias("effect")
        ),
        metrics["rows"],
    )


def _effect_variance(predictor: str) -> Column:
    """Estimate the variance between a predictor's levels from the residual variation in excess of sampling noise."""
    indicator = f"int(predictor = '{predictor}')"
    return F.expr(
        f"sum({indicator} * (surplus * surplus / information - 1)) / sum({indicator} * information)"
    )


def _apply_effects(
    df: DataFrame, levels: Mapping[str, Column], effects: Lookup
) -> DataFrame:
    for level in levels.values():
        joined_df = effects.join(df.withColumn("level", level), ["level"])
        df = joined_df.selectExpr(
            "* EXCEPT (level, effect, log_odds)",
            "log_odds + coalesce(effect, 0) AS log_odds",
        )
    return df
