"""The model DAG: model definitions, their dependencies, and the foreign keys from facts to dimensions."""

import inspect
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.keys import KeyScheme
from blotter.models import dimensions, facts, staging

LANDING_TABLE = "crimes"
STAGING_TABLE = "stg_crimes"
ATOMIC_FACT = "fct_crimes"
MONTHLY_FACT = "fct_monthly_crime_types"
CUMULATIVE_FACT = "fct_crime_types_cumulative"
AREA_FACT = "fct_monthly_area_crimes"
HOURLY_FACT = "fct_hourly_crime_profile"
BLOCK_PROFILE_FACT = "fct_block_location_profile"
ROLLUPS = (MONTHLY_FACT, CUMULATIVE_FACT, AREA_FACT, HOURLY_FACT, BLOCK_PROFILE_FACT)


@dataclass(frozen=True)
class Model:
    """A table defined by a transformation function and its input tables."""

    function: Callable[..., DataFrame]
    reads: tuple[str, ...] = ()
    makes_keys: bool = False

    @property
    def name(self) -> str:
        """The model name, taken from its function name."""
        return self.function.__name__

    @property
    def description(self) -> str:
        """The catalog description, taken from the first paragraph of the function's docstring."""
        return " ".join(
            (inspect.getdoc(self.function) or self.name)
            .partition("\n\n")[0]
            .replace("``", "")
            .split()
        )

    def rows(
        self,
        spark: SparkSession,
        read_table: Callable[[str], DataFrame],
        keys: KeyScheme,
    ) -> DataFrame:
        """Build the model's DataFrame, loading its inputs with ``read_table``."""
        inputs = [read_table(name) for name in self.reads] or [spark]
        return (
            self.function(*inputs, keys=keys)
            if self.makes_keys
            else self.function(*inputs)
        )


# Models depend only on earlier layers, so the models within a layer can be written in parallel.
# Every dimension that a fact references is in the same layer or an earlier one.
_LAYERS = (
    (
        Model(staging.stg_crimes, (LANDING_TABLE,)),
        Model(dimensions.dim_time_of_day),
    ),
    (
        Model(facts.fct_crimes, (STAGING_TABLE,), makes_keys=True),
        Model(dimensions.dim_date, (STAGING_TABLE,)),
        Model(dimensions.dim_crime_type, (STAGING_TABLE,), makes_keys=True),
        Model(dimensions.dim_location, (STAGING_TABLE,), makes_keys=True),
        Model(dimensions.dim_location_type, (STAGING_TABLE,), makes_keys=True),
        Model(dimensions.dim_block, (STAGING_TABLE,), makes_keys=True),
        Model(dimensions.dim_community_area, (STAGING_TABLE,)),
        Model(dimensions.dim_hour, ("dim_time_of_day",)),
    ),
    (
        Model(
            facts.fct_monthly_area_crimes,
            (ATOMIC_FACT, "dim_location", "dim_crime_type"),
            makes_keys=True,
        ),
        Model(facts.fct_monthly_crime_types, (ATOMIC_FACT,), makes_keys=True),
        Model(facts.fct_hourly_crime_profile, (ATOMIC_FACT, "dim_date")),
        Model(facts.fct_block_location_profile, (ATOMIC_FACT,), makes_keys=True),
        Model(dimensions.dim_month, ("dim_date",)),
        Model(dimensions.dim_crime_category, ("dim_crime_type",), makes_keys=True),
    ),
    (
        Model(
            facts.fct_crime_types_cumulative,
            (MONTHLY_FACT, "dim_month", "dim_crime_type"),
        ),
    ),
)
MODELS = {model.name: model for layer in _LAYERS for model in layer}
MARTS = tuple(name for name in MODELS if name != STAGING_TABLE)

DIMENSION_BY_KEY = {
    "date_key": "dim_date",
    "month_key": "dim_month",
    "time_key": "dim_time_of_day",
    "hour_key": "dim_hour",
    "crime_type_key": "dim_crime_type",
    "crime_category_key": "dim_crime_category",
    "location_key": "dim_location",
    "location_type_key": "dim_location_type",
    "block_key": "dim_block",
    "community_area_key": "dim_community_area",
}

FOREIGN_KEYS = {
    ATOMIC_FACT: (
        "date_key",
        "time_key",
        "crime_type_key",
        "location_key",
        "location_type_key",
        "block_key",
    ),
    MONTHLY_FACT: ("month_key", "crime_type_key"),
    CUMULATIVE_FACT: ("month_key", "crime_type_key"),
    AREA_FACT: ("month_key", "community_area_key", "crime_category_key"),
    HOURLY_FACT: ("hour_key", "crime_type_key"),
    BLOCK_PROFILE_FACT: ("block_key", "location_type_key"),
}


def group_into_layers(models: Collection[str]) -> list[list[str]]:
    """Group the given models into layers in build order, with no dependencies within a layer."""
    layers = [
        [model.name for model in layer if model.name in models] for layer in _LAYERS
    ]
    return [layer for layer in layers if layer]


def upstream(name: str) -> set[str]:
    """Return a model's direct and transitive dependencies, including the landing table."""
    inputs = MODELS[name].reads if name in MODELS else ()
    return set(inputs).union(*map(upstream, inputs))


def select_models(selectors: Iterable[str]) -> list[str]:
    """Resolve selectors to model names in build order.

    ``+name`` also selects the model's upstream dependencies, and ``name+`` its downstream dependents.
    """
    selected = set()
    for selector in selectors:
        name = selector.strip("+")
        if name not in MODELS:
            raise LookupError(
                f"there is no model {name}; choose from {', '.join(MODELS)}"
            )
        selected.add(name)
        if selector.startswith("+"):
            selected |= upstream(name)
        if selector.endswith("+"):
            selected |= {
                candidate for candidate in MODELS if name in upstream(candidate)
            }
    return [name for name in MODELS if name in selected]
