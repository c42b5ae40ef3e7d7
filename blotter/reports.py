"""Registry of the standard reports that run against a built warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from blotter.analysis import (
    composition,
    drill,
    hindsight,
    rates,
    repeats,
    spatial,
    trends,
)
from blotter.learning import areas, arrests, blocks, forecast
from blotter.learning.holdout import first_held_out_month
from blotter.models import history, lifecycle
from blotter.models.graph import LANDING_TABLE, STAGING_TABLE
from blotter.models.star import StoredStarSchema
from blotter.plans import deliver
from blotter.profiling import design, duplicates, geography, reliability, sketches
from blotter.schemas import LANDING_SCHEMA
from blotter.sources.tables import read_source
from blotter.warehouse import Warehouse


class Inputs:
    """Inputs available to a report: the warehouse and additional source tables in a data directory."""

    def __init__(self, warehouse: Warehouse, data_dir: str | None = None):
        self.warehouse = warehouse
        self.star = StoredStarSchema(warehouse)
        self.landing = warehouse.read(LANDING_TABLE).select(*LANDING_SCHEMA.names)
        self.staged = warehouse.read(STAGING_TABLE)
        self._data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read ``crime_classes``, ``area_population`` or unmerged ``crime_updates`` from the data directory."""
        if self._data_dir is None:
            raise LookupError(f"this report needs a data folder with {name}.parquet")
        return read_source(self.landing.sparkSession, self._data_dir, name)

    def held_out_from(self) -> int:
        """Return the first month of the holdout period used for model evaluation."""
        return first_held_out_month(self.star.table("dim_month"))


REPORTS: dict[str, Callable[[Inputs], DataFrame]] = {
    "monthly_arrest_rates": lambda inputs: rates.monthly_arrest_rates(inputs.star),
    "arrest_rate": lambda inputs: rates.arrest_rates(inputs.star),
    "standardised_arrest_ratios": lambda inputs: rates.standardised_arrest_ratios(
        inputs.star
    ),
    "arrest_rate_change": lambda inputs: rates.arrest_rate_change(inputs.star),
    "quarterly_category_summary": lambda inputs: rates.quarterly_summary(inputs.star),
    "per_capita_rates": lambda inputs: rates.per_capita_rates(
        inputs.star, inputs.table("area_population")
    ),
    "bi_cube": lambda inputs: rates.dashboard_cube(inputs.star),
    "stratified_bi_sample": lambda inputs: deliver.desktop_sample(inputs.star),
    "type_trend": lambda inputs: trends.type_trend(inputs.star),
    "area_trend": lambda inputs: trends.area_trend(inputs.star),
    "area_spike_alerts": lambda inputs: trends.spike_alerts(inputs.star),
    "cumulative_at_month": lambda inputs: trends.cumulative_at_month(inputs.star),
    "peak_hours": lambda inputs: trends.peak_hours(inputs.star),
    "minute_of_day_profile": lambda inputs: trends.clock_profile(
        inputs.star, "dim_time_of_day"
    ),
    "hour_of_day_profile": lambda inputs: trends.clock_profile(inputs.star, "dim_hour"),
    "area_crime_mix": lambda inputs: composition.area_crime_mix(
        inputs.star, inputs.table("crime_classes")
    ),
    "block_violent_mix": lambda inputs: composition.block_violent_mix(
        inputs.star, inputs.table("crime_classes")
    ),
    "modal_share_by_volume": lambda inputs: composition.modal_share_by_volume(
        inputs.star
    ),
    "busiest_block_profile": lambda inputs: composition.busiest_block_profile(
        inputs.star
    ),
    "block_concentration": lambda inputs: composition.block_concentration(inputs.star),
    "drill_across_by_type": lambda inputs: drill.facts_by_type(inputs.star),
    "drill_across_by_month": lambda inputs: drill.facts_by_month(inputs.star),
    "drill_through": lambda inputs: drill.peak_month_incidents(inputs.star),
    "violent_block_incidents": lambda inputs: drill.violent_block_incidents(
        inputs.star, inputs.table("crime_classes")
    ),
    "fct_case_lifecycle": lambda inputs: lifecycle.fct_case_lifecycle(
        inputs.landing, inputs.table("crime_updates")
    ),
    "monthly_counts_as_known": lambda inputs: hindsight.monthly_counts_as_known(
        inputs.landing, inputs.table("crime_updates")
    ),
    "dim_crime_type_history": lambda inputs: history.dim_crime_type_history(
        inputs.staged
    ),
    "monthly_historic_categories": lambda inputs: hindsight.historic_categories(
        inputs.staged
    ),
    "block_centres": lambda inputs: spatial.block_centres(inputs.staged),
    "hotspot_clusters": lambda inputs: spatial.hotspots(inputs.staged),
    "near_repeat_incidents": lambda inputs: repeats.near_repeats(inputs.staged),
    "unknown_member_impact": lambda inputs: trends.unknown_member_impact(inputs.star),
    "ward_counts_on_current_map": lambda inputs: hindsight.counts_on_current_wards(
        inputs.staged
    ),
    "label_drift": lambda inputs: design.label_drift(inputs.staged),
    "missing_value_profile": lambda inputs: design.count_missing_values(inputs.staged),
    "coordinate_redundancy": lambda inputs: design.coordinate_redundancy(inputs.staged),
    "grain_sizing": lambda inputs: design.profile_grain_sizes(inputs.star),
    "geography_overlap": lambda inputs: geography.geography_overlap(inputs.staged),
    "boundary_drift": lambda inputs: geography.boundary_drift(inputs.staged),
    "record_contradictions": lambda inputs: reliability.count_inconsistent_records(
        inputs.landing
    ),
    "midnight_excess": lambda inputs: reliability.midnight_excess(inputs.star),
    "correction_profile": lambda inputs: reliability.count_column_corrections(
        inputs.landing, inputs.table("crime_updates")
    ),
    "duplicate_report_groups": lambda inputs: duplicates.find_duplicate_groups(
        inputs.staged
    ),
    "approx_distinct_blocks": lambda inputs: sketches.distinct_blocks(
        inputs.star, inputs.warehouse
    ),
    "approx_column_profile": lambda inputs: sketches.profile_columns(inputs.landing),
    "approx_update_lag_quantiles": lambda inputs: sketches.update_lag_quantiles(
        inputs.landing
    ),
    "approx_heavy_blocks": lambda inputs: sketches.find_heavy_hitter_blocks(
        inputs.star
    ),
    "block_profile_clusters": lambda inputs: blocks.block_kinds(inputs.star),
    "block_violent_share_smoothed": lambda inputs: blocks.smoothed_violent_shares(
        inputs.star, inputs.table("crime_classes")
    ),
    "arrest_likelihood": lambda inputs: arrests.arrest_likelihood(
        inputs.staged, inputs.held_out_from()
    ),
    "monthly_category_forecast": lambda inputs: forecast.category_forecast(inputs.star),
    "community_area_imputation": lambda inputs: areas.impute_areas(
        inputs.staged, inputs.held_out_from()
    ),
}
