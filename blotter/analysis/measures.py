"""Aggregate measures by dimension attributes, routing each request to the smallest suitable fact table."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.models.facts import COUNT_COLUMNS
from blotter.models.graph import (
    AREA_FACT,
    ATOMIC_FACT,
    BLOCK_PROFILE_FACT,
    CUMULATIVE_FACT,
    FOREIGN_KEYS,
    HOURLY_FACT,
    MONTHLY_FACT,
)
from blotter.models.star import DATE_ATTRIBUTES, StarSchema, resolve_attribute_sources

# A scalar, a collection of values, or a function that builds a predicate from the attribute's column.
Condition = object | Collection | Callable[[Column], Column]


class UnanswerableError(ValueError):
    """Raised when no fact table can answer a request correctly, e.g. without summing a non-additive measure."""


@dataclass(frozen=True)
class Measure:
    """A measure's SQL aggregate expression for each fact table that supports it.

    ``within`` lists the attribute sets across which the measure is not additive. For at least one of these
    sets, a request must group by each attribute or filter it to a single value.
    """

    in_fact: Mapping[str, str]
    within: tuple[tuple[str, ...], ...] = ()


def _additive_measure(name: str, atomic_sql: str, *extra_facts: str) -> Measure:
    rollups = (MONTHLY_FACT, CUMULATIVE_FACT, AREA_FACT, HOURLY_FACT, *extra_facts)
    return Measure(
        {ATOMIC_FACT: atomic_sql, **dict.fromkeys(rollups, f"coalesce(sum({name}), 0)")}
    )


def _ratio_measure(numerator: Measure, denominator: Measure) -> Measure:
    return Measure(
        {
            fact: f"try_divide({sql}, {denominator.in_fact[fact]})"
            for fact, sql in numerator.in_fact.items()
        }
    )


_CRIMES = _additive_measure("crime_count", "count(*)", BLOCK_PROFILE_FACT)
_ARRESTS = _additive_measure("arrest_count", "count_if(arrest)")
_DOMESTIC = _additive_measure("domestic_count", "count_if(domestic)")
_MONTH_GRAIN_ATTRIBUTES = (
    ("month_key",),
    ("first_day_of_month",),
    ("year", "month"),
    ("year", "month_name"),
)
_BLOCK_GRAIN_ATTRIBUTES = (("block",), ("block_key",))

MEASURES = {
    "crime_count": _CRIMES,
    "arrest_count": _ARRESTS,
    "domestic_count": _DOMESTIC,
    "arrest_rate": _ratio_measure(_ARRESTS, _CRIMES),
    "domestic_rate": _ratio_measure(_DOMESTIC, _CRIMES),
    # The monthly snapshot's distinct_blocks column cannot be rolled up, so recompute the distinct count.
    "distinct_blocks": Measure(
        dict.fromkeys((ATOMIC_FACT, BLOCK_PROFILE_FACT), "count(DISTINCT block_key)")
    ),
    "last_seen": Measure({ATOMIC_FACT: "max(crime_date)"}),
    "block_crime_count": Measure(
        {BLOCK_PROFILE_FACT: "max(block_crime_count)"}, _BLOCK_GRAIN_ATTRIBUTES
    ),
    "share_of_block": Measure(
        {BLOCK_PROFILE_FACT: "sum(share_of_block)"}, _BLOCK_GRAIN_ATTRIBUTES
    ),
    **{
        f"{prefix}_{column}": Measure(
            {CUMULATIVE_FACT: f"sum({prefix}_{column})"}, _MONTH_GRAIN_ATTRIBUTES
        )
        for prefix in ("cumulative", "ytd")
        for column in COUNT_COLUMNS
    },
}

_FACT_ATTRIBUTES = {
    ATOMIC_FACT: ("case_number", "crime_date", "arrest", "domestic"),
    HOURLY_FACT: ("day_of_week", "day_name"),
}
_CODED_ONLY_FACTS = (AREA_FACT, CUMULATIVE_FACT)


def get_fact_attributes(fact: str) -> set[str]:
    """Return all attributes a fact table can be grouped or filtered by (its row in the bus matrix)."""
    fact_columns = {*FOREIGN_KEYS[fact], *_FACT_ATTRIBUTES.get(fact, ())}
    return fact_columns.union(resolve_attribute_sources(fact_columns))


@dataclass(frozen=True)
class MeasureRequest:
    """A request for ``measures`` grouped by the ``by`` attributes and filtered by the ``where`` conditions.

    ``coded_only`` excludes incidents without an offence code. The area and cumulative fact tables never
    contain those incidents, so they can only serve requests that set it.
    """

    measures: Sequence[str]
    by: Sequence[str] = ()
    where: Mapping[str, Condition] = field(default_factory=dict)
    coded_only: bool = False

    def source(self, star: StarSchema) -> str:
        """Return the name of the preferred fact table in ``star`` that can answer this request."""
        if unknown_measures := [name for name in self.measures if name not in MEASURES]:
            raise UnanswerableError(
                f"there is no measure {unknown_measures[0]}; choose from {', '.join(MEASURES)}"
            )
        fixed_attributes = {
            *self.by,
            *(
                name
                for name, condition in self.where.items()
                if _is_scalar_condition(condition)
            ),
        }
        for name in self.measures:
            required_grains = MEASURES[name].within
            if required_grains and not any(
                map(fixed_attributes.issuperset, required_grains)
            ):
                raise UnanswerableError(
                    f"{name} is not additive: ask for it by {required_grains[0][0]}, or for just one"
                )
        rejection_reasons = {
            fact: self._obstacle(fact) for fact in star.preferred_facts
        }
        for fact, reason in rejection_reasons.items():
            if not reason:
                return fact
        raise UnanswerableError(
            "; ".join(f"{fact} {reason}" for fact, reason in rejection_reasons.items())
        )

    def answer(self, star: StarSchema) -> DataFrame:
        """Run the request and return one row per combination of the ``by`` attributes."""
        fact = self.source(star)
        predicates = {
            name: _build_predicate(F.col(name), condition)
            for name, condition in self.where.items()
        }
        date_predicates = {
            name: predicate
            for name, predicate in predicates.items()
            if name in DATE_ATTRIBUTES
        }
        df = star.labelled(
            fact, [*self.by, *self.where], self.coded_only, date_predicates
        )
        for predicate in predicates.values():
            df = df.where(predicate)
        return df.groupBy(*self.by).agg(
            *[
                F.expr(MEASURES[name].in_fact[fact]).alias(name)
                for name in self.measures
            ]
        )

    def _obstacle(self, fact: str) -> str | None:
        missing = [name for name in self.measures if fact not in MEASURES[name].in_fact]
        missing += sorted({*self.by, *self.where} - get_fact_attributes(fact))
        if missing:
            return f"lacks {', '.join(missing)}"
        if fact in _CODED_ONLY_FACTS and not self.coded_only:
            return "holds only incidents with an offence code"
        if fact == BLOCK_PROFILE_FACT and self.coded_only:
            return "cannot leave out incidents without an offence code"
        return None


def aggregate(
    star: StarSchema,
    measures: Sequence[str],
    by: Sequence[str] = (),
    where: Mapping[str, Condition] | None = None,
    coded_only: bool = False,
) -> DataFrame:
    """Build a ``MeasureRequest`` and run it against ``star``."""
    return MeasureRequest(measures, by, where or {}, coded_only).answer(star)


def _is_scalar_condition(condition: Condition) -> bool:
    return not callable(condition) and not isinstance(
        condition, list | tuple | set | frozenset | range
    )


def _build_predicate(column: Column, condition: Condition) -> Column:
    if _is_scalar_condition(condition):
        return column.isNull() if condition is None else column == condition
    if callable(condition):
        return condition(column)
    is_in_values = column.isin(*[value for value in condition if value is not None])
    return is_in_values | column.isNull() if None in condition else is_in_values
