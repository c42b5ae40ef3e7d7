"""Incremental fact table updates from the change feed, where a newer version of a record supersedes the older one."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.keys import HEX_KEYS, PLAIN_KEYS, convert_hash_keys
from blotter.models.facts import fct_crimes, fct_monthly_crime_types
from blotter.models.graph import ATOMIC_FACT, STAGING_TABLE
from blotter.models.staging import stg_crimes
from blotter.plans.build import write_models
from blotter.plans.merge import landing_month, merge_feed
from blotter.plans.refresh import replace_months, upsert_atomic_fact
from blotter.schemas import LANDING_SCHEMA, with_update_id_column
from blotter.sources.store import TableStore
from blotter.streaming.runner import start_stream
from blotter.warehouse import Warehouse

FEED_RECORDS = "feed_records"
LIVE_MONTHLY = "live_monthly_crime_types"


def maintain_fact(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch into the landing table and the atomic fact table in one transaction.

    The landing table also retains versions with a null date. These act as tombstones, so a deleted
    incident is not restored by an older version that arrives late.
    """
    models = [STAGING_TABLE, ATOMIC_FACT]
    write_models(warehouse, models, resume=True)

    def process_batch(batch_df: DataFrame) -> None:
        changes = merge_feed(warehouse, batch_df)
        write_models(
            warehouse,
            models,
            resume=True,
            shortcuts={ATOMIC_FACT: lambda: upsert_atomic_fact(warehouse, changes)},
        )

    return start_stream(warehouse, ATOMIC_FACT, feed, process_batch, every)


def maintain_monthly_counts(
    store: TableStore, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain a monthly snapshot built from the feed's records only.

    Distinct block counts are not additive and cannot be decremented, so the months affected by a batch are
    recomputed from the latest version of each record.
    """

    def build_snapshot(records_df: DataFrame) -> DataFrame:
        return convert_hash_keys(
            fct_monthly_crime_types(
                fct_crimes(stg_crimes(records_df), keys=PLAIN_KEYS)
            ),
            HEX_KEYS.digest,
        )

    def process_batch(batch_df: DataFrame) -> None:
        if months := merge_feed(store, batch_df, FEED_RECORDS).touched:
            records_df = store.scan(store.version(FEED_RECORDS).during(months)).where(
                landing_month().isin(*months)
            )
            store.overwrite(
                LIVE_MONTHLY,
                replace_months(
                    store.read(LIVE_MONTHLY), months, build_snapshot(records_df)
                ),
            )

    store.create(FEED_RECORDS, with_update_id_column(LANDING_SCHEMA))
    store.create(LIVE_MONTHLY, build_snapshot(store.read(FEED_RECORDS)).schema)
    return start_stream(store, LIVE_MONTHLY, feed, process_batch, every)
