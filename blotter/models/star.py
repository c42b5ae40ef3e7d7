"""Query interface to the star schema: read facts and enrich them with any of their dimension attributes."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import calendar
from blotter.functions.keys import (
    HEX_KEYS,
    PLAIN_KEYS,
    area_key,
    is_unknown_area,
    convert_hash_keys,
)
from blotter.models import facts
from blotter.models.dimensions import (
    LABEL_COLUMNS,
    ZONE_COLUMNS,
    current_crime_types,
    dim_date,
    dim_month,
    lacks_area,
)
from blotter.models.graph import (
    AREA_FACT,
    ATOMIC_FACT,
    BLOCK_PROFILE_FACT,
    CUMULATIVE_FACT,
    DIMENSION_BY_KEY,
    FOREIGN_KEYS,
    HOURLY_FACT,
    LANDING_TABLE,
    MODELS,
    MONTHLY_FACT,
    STAGING_TABLE,
)
from blotter.models.staging import stg_crimes
from blotter.operators.lookup import Lookup
from blotter.sources.scratch import checkpoint
from blotter.sources.store import TableStore
from blotter.sources.tables import create_literal_df, read_source

# Attributes obtained by joining a foreign key to its dimension.
_LOOKUP_ATTRIBUTES = {
    "crime_type_key": ("iucr", *LABEL_COLUMNS),
    "crime_category_key": ("primary_type",),
    "location_key": ZONE_COLUMNS,
    "location_type_key": ("location_type",),
    "block_key": ("block",),
}

# Attributes computed from a column without a join, using the same expressions that define their dimension.
_DERIVED_ATTRIBUTES = {
    "crime_date": {**calendar.DAY_ATTRIBUTES, "month_key": calendar.month_key},
    "day_of_week": {"day_name": calendar.day_name, "is_weekend": calendar.is_weekend},
    "month_key": {"first_day_of_month": calendar.first_day},
    "first_day_of_month": calendar.MONTH_ATTRIBUTES,
    "time_key": {**calendar.MINUTE_ATTRIBUTES, "hour_key": calendar.coarser_key},
    "hour_key": {
        "hour_24": lambda hour: hour,
        "day_part": lambda hour: calendar.MINUTE_ATTRIBUTES["day_part"](hour * 100),
        "hour_label": lambda hour: calendar.MINUTE_ATTRIBUTES["time_label"](hour * 100),
        "is_midnight_hour": lambda hour: hour == 0,
    },
    "community_area": {"community_area_key": area_key, "is_unknown_area": lacks_area},
    "community_area_key": {"is_unknown_area": is_unknown_area},
    "location_type": {"is_unknown_location_type": F.isnull},
}
# Attributes that depend only on the incident date.
DATE_ATTRIBUTES = frozenset(
    {"date_key", "month_key", "first_day_of_month", *calendar.DAY_ATTRIBUTES}
)

# Keys that map to exactly one value. The other two lookup keys can collide for members with the same string form.
_NATURAL_KEY_COLUMNS = {
    "crime_type_key": "iucr",
    "crime_category_key": "primary_type",
    "block_key": "block",
}
# Because those two keys can collide, a derived atomic fact passes their source columns through.
_PASSTHROUGH_COLUMNS = (*ZONE_COLUMNS, "location_type")


def resolve_attribute_sources(columns: Iterable[str]) -> dict[str, str]:
    """Map each additional attribute reachable from ``columns`` to its source column.

    Attributes are ordered after their source, and attributes with the same source are adjacent.
    """
    columns, sources = set(columns), {}
    for source, attributes in {**_LOOKUP_ATTRIBUTES, **_DERIVED_ATTRIBUTES}.items():
        if source in columns or source in sources:
            sources |= {
                name: source
                for name in attributes
                if name not in columns and name not in sources
            }
    return sources


class StarSchema(ABC):
    """Base class for accessing dimension and fact tables by name."""

    # Fact tables that can serve a query, cheapest first.
    preferred_facts: tuple[str, ...]

    def __init__(self):
        self._members: dict[tuple[str, ...], Lookup] = {}

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Return a dimension or fact table."""

    def incidents_around(self, date_filters: Mapping[str, Column]) -> DataFrame:
        """Return a superset of the atomic fact rows that match the filters, each on one of ``DATE_ATTRIBUTES``."""
        return self.table(ATOMIC_FACT)

    def labelled(
        self,
        fact: str,
        attributes: Iterable[str],
        coded_only: bool = False,
        date_filters: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Return a fact enriched with ``attributes``. ``coded_only`` keeps only incidents with an offence code.

        ``date_filters`` is a pruning hint: non-matching rows may be skipped, but can still be returned.
        """
        df = (
            self.incidents_around(date_filters)
            if date_filters and fact == ATOMIC_FACT
            else self.table(fact)
        )
        if coded_only and "crime_type_key" in df.columns:
            df = df.where(F.isnotnull("crime_type_key"))
        return self.label(df, attributes)

    def label(self, df: DataFrame, attributes: Iterable[str]) -> DataFrame:
        """Add dimension attributes to a DataFrame that has the required keys, without dropping or duplicating rows."""
        sources = resolve_attribute_sources(df.columns)
        required = set()
        for name in attributes:
            # Resolve transitive dependencies, e.g. the month name is derived from the first day of the month.
            while name in sources:
                required.add(name)
                name = sources[name]
            if name not in df.columns:
                raise LookupError(f"these rows have no dimension with {name}")
        for source, names in groupby(
            [name for name in sources if name in required], key=sources.get
        ):
            if source in _LOOKUP_ATTRIBUTES:
                df = self._look_up(df, source, list(names))
            else:
                df = df.withColumns(
                    {
                        name: _DERIVED_ATTRIBUTES[source][name](F.col(source))
                        for name in names
                    }
                )
        return df

    def _look_up(self, df: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
        """Join the dimension for ``key``. On a key collision, which a quality check reports, use the lowest member."""
        if (key, *attributes) not in self._members:
            dim_df = self.table(DIMENSION_BY_KEY[key]).select(key, *attributes)
            if key not in _NATURAL_KEY_COLUMNS:
                dim_df = (
                    dim_df.groupBy(key)
                    .agg(F.min(F.struct(*attributes)).alias("first"))
                    .select(key, "first.*")
                )
            self._members[key, *attributes] = Lookup.measure(dim_df)
        return self._members[key, *attributes].join(df, [key])


class StoredStarSchema(StarSchema):
    """A snapshot of the warehouse marts, pinned to their current versions and isolated from later commits."""

    preferred_facts = (
        HOURLY_FACT,
        MONTHLY_FACT,
        AREA_FACT,
        BLOCK_PROFILE_FACT,
        ATOMIC_FACT,
        CUMULATIVE_FACT,
    )

    def __init__(self, warehouse: TableStore):
        super().__init__()
        self._warehouse = warehouse
        self._versions = dict(warehouse.tables)

    def table(self, name: str) -> DataFrame:
        """Read a stored mart."""
        return self._warehouse.scan(
            self._versions.get(name) or self._warehouse.version(name)
        )

    def incidents_around(self, date_filters: Mapping[str, Column]) -> DataFrame:
        """Prune partitions and narrow the date range by evaluating the filters on a calendar of the stored periods."""
        version = self._versions.get(ATOMIC_FACT)
        if version is None or None in version.folders.values():
            return self.table(ATOMIC_FACT)
        months = {
            month
            for first, last in version.folders.values()
            for month in range(first, last + 1)
            if month % 100
        }
        month_start = calendar.first_day(F.col("month"))
        date_col = F.col("crime_date")
        dates_df = create_literal_df(self._warehouse.spark, zip(months), "month int")
        dates_df = dates_df.select(
            F.explode(F.sequence(month_start, F.last_day(month_start))).alias(
                "crime_date"
            )
        )
        dates_df = self.label(
            dates_df.withColumn("date_key", calendar.date_key(date_col)), date_filters
        )
        matching_df = reduce(
            lambda df, condition: df.where(condition), date_filters.values(), dates_df
        )
        bounds_df = matching_df.agg(
            F.min("date_key"), F.max("date_key"), F.collect_set(facts.fact_month())
        )
        min_date_key, max_date_key, months = bounds_df.first()
        return self._warehouse.scan(version.during(months)).where(
            F.col("date_key").between(min_date_key, max_date_key)
        )


class DerivedStar(StarSchema):
    """A star schema computed on demand from a landing table, for ad hoc queries.

    Only the columns a query needs are read. Keys stay unhashed, so most of them equal their label, and
    the atomic fact keeps its zone and location type columns. Only offence labels require a join.
    """

    preferred_facts = (ATOMIC_FACT, BLOCK_PROFILE_FACT, CUMULATIVE_FACT)

    def __init__(self, landing_df: DataFrame):
        super().__init__()
        self._spark = landing_df.sparkSession
        self._tables = {LANDING_TABLE: landing_df}

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "DerivedStar":
        """Create a star schema from the ``crimes`` table in a data directory."""
        return cls(read_source(spark, data_dir, LANDING_TABLE))

    def table(self, name: str) -> DataFrame:
        """Return the landing table or a model, with unhashed keys."""
        if name not in self._tables:
            self._tables[name] = self._derive(name)
        return self._tables[name]

    def mart(self, name: str) -> DataFrame:
        """Return a model as a build would store it. Keys are hashed last, per output row rather than per incident."""
        return convert_hash_keys(
            (
                self.table(name).drop(*_PASSTHROUGH_COLUMNS)
                if name == ATOMIC_FACT
                else self.table(name)
            ),
            HEX_KEYS.digest,
        )

    def _derive(self, name: str) -> DataFrame:
        """Build a model, skipping scans for data that another of its inputs already contains."""
        if name == ATOMIC_FACT:
            staged_df = self.table(STAGING_TABLE).withColumn(
                "location_type", F.col("location_description")
            )
            return facts.fct_crimes(staged_df, *_PASSTHROUGH_COLUMNS, keys=PLAIN_KEYS)
        if name == AREA_FACT:
            return facts.build_area_snapshot(
                self.table(ATOMIC_FACT), self.table("dim_crime_type"), PLAIN_KEYS
            )
        if name == HOURLY_FACT:
            weekdays_df = self._spark.range(1, 8, numPartitions=1).select(
                F.col("id").cast("int").alias("day_of_week")
            )
            day_names_df = weekdays_df.withColumn(
                "day_name", calendar.day_name(F.col("day_of_week"))
            )
            return facts.fct_hourly_crime_profile(self.table(ATOMIC_FACT), day_names_df)
        if name == CUMULATIVE_FACT:
            monthly_df = checkpoint(self.table(MONTHLY_FACT).drop("distinct_blocks"))
            crime_types_df = monthly_df.select("crime_type_key").dropna().distinct()
            return facts.fct_crime_types_cumulative(
                monthly_df, months=monthly_df, crime_types=crime_types_df
            )
        return MODELS[name].rows(self._spark, self.table, PLAIN_KEYS)

    def _look_up(self, df: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
        if list(attributes) == [_NATURAL_KEY_COLUMNS.get(key)]:
            return df.withColumn(attributes[0], F.col(key))
        return super()._look_up(df, key, attributes)


class MonthlyStarSchema(DerivedStar):
    """A derived star schema that lets queries over several monthly tables share one scan of the landing table.

    The scan pre-aggregates counts by month, area, offence code and labels. The month and offence dimensions and the
    three monthly snapshots are all derived from that aggregate, except for ``distinct_blocks``, which is omitted.
    """

    preferred_facts = (MONTHLY_FACT, AREA_FACT, CUMULATIVE_FACT)

    def __init__(self, landing_df: DataFrame):
        super().__init__(landing_df)
        group_cols = [
            facts.fact_month().alias("month_key"),
            "community_area",
            "iucr",
            *LABEL_COLUMNS,
        ]
        measures = [*facts.incident_counts(), F.max("crime_date").alias("last_seen")]
        self._summary = checkpoint(
            stg_crimes(landing_df).groupBy(*group_cols).agg(*measures)
        )

    def _derive(self, name: str) -> DataFrame:
        keyed_df = self._summary.withColumnRenamed("iucr", "crime_type_key").drop(
            *LABEL_COLUMNS
        )
        if name == "dim_month":
            return dim_month(
                dim_date(keyed_df.withColumnRenamed("last_seen", "crime_date"))
            )
        if name == "dim_crime_type":
            usage_aggs = [
                F.sum("crime_count").alias("crime_count"),
                F.max("last_seen").alias("last_seen"),
            ]
            usage_df = (
                self._summary.dropna(subset="iucr")
                .groupBy("iucr", *LABEL_COLUMNS)
                .agg(*usage_aggs)
            )
            return current_crime_types(usage_df, PLAIN_KEYS)
        if name == MONTHLY_FACT:
            return keyed_df.groupBy(*FOREIGN_KEYS[MONTHLY_FACT]).agg(
                *facts.summed_counts()
            )
        if name == AREA_FACT:
            enriched_df = self.label(
                keyed_df.dropna(subset="crime_type_key"),
                ["community_area_key", "primary_type"],
            )
            enriched_df = enriched_df.withColumnRenamed(
                "primary_type", "crime_category_key"
            )
            return enriched_df.groupBy(*FOREIGN_KEYS[AREA_FACT]).agg(
                *facts.summed_counts()
            )
        return super()._derive(name)
