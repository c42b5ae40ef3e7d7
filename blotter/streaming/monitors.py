"""Exact running counts over the change feed, with redelivered messages deduplicated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from blotter.functions.calendar import month_key
from blotter.functions.keys import UNASSIGNED_AREA
from blotter.operators.combine import union_all
from blotter.operators.lookup import Lookup
from blotter.sources.scratch import checkpoint_with_metrics
from blotter.sources.store import TableStore
from blotter.streaming.runner import start_stream

FEED_QUALITY = "feed_quality"
SEEN_MESSAGES = "seen_messages"
DISTRICT_WEEKS = "district_weeks"
DISTRICT_DAYS = "district_days"

LATE_AFTER_DAYS = 30
WINDOW_DAYS = 7


def monitor_feed(
    store: TableStore, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count daily deliveries, distinct messages, and messages that are late or missing a required value."""
    quality_checks = {
        "undated": F.isnull("crime_date"),
        "no_code": F.coalesce(F.trim("iucr"), F.lit("")) == "",
        "no_block": F.coalesce(F.trim("block"), F.lit("")) == "",
        "no_area": F.coalesce("community_area", F.lit(UNASSIGNED_AREA))
        == UNASSIGNED_AREA,
        "late": F.col("sent_at") - F.col("crime_date")
        > F.make_dt_interval(F.lit(LATE_AFTER_DAYS)),
    }
    counts_ddl = ", ".join(
        f"{name} bigint" for name in ("deliveries", "messages", *quality_checks)
    )
    store.create(FEED_QUALITY, StructType.fromDDL(f"sent_day date, {counts_ddl}"))
    store.create(SEEN_MESSAGES, StructType.fromDDL("update_id bigint, sent_day date"))

    def process_batch(batch_df: DataFrame) -> None:
        month = month_key("sent_day")
        messages_df, metrics = checkpoint_with_metrics(
            batch_df.groupBy(*batch_df.columns).agg(F.count("*").alias("deliveries")),
            rows=F.count("*"),
            months=F.collect_set(month),
        )
        # Duplicates of a message share its send time, so only the batch's own months need to be scanned.
        seen_df = store.scan(store.version(SEEN_MESSAGES).during(metrics["months"]))
        seen_df = Lookup(messages_df.select("update_id"), metrics["rows"]).narrow(
            seen_df, ["update_id"]
        )
        joined_df = messages_df.join(
            seen_df.select("update_id", F.lit(True).alias("was_seen")),
            "update_id",
            "left",
        )
        is_new = F.isnull("was_seen")
        increments_df = joined_df.groupBy("sent_day").agg(
            F.sum("deliveries").alias("deliveries"),
            F.count_if(is_new).alias("messages"),
            *[F.count_if(is_new & F.col(name)).alias(name) for name in quality_checks],
        )
        _increment_counts(store, FEED_QUALITY, ["sent_day"], increments_df)
        store.append(
            SEEN_MESSAGES, joined_df.where(is_new).select(*seen_df.columns), month
        )

    sent_day = F.col("sent_at").cast("date").alias("sent_day")
    flagged_df = feed.select(
        "update_id",
        sent_day,
        *[check.alias(name) for name, check in quality_checks.items()],
    )
    return start_stream(store, FEED_QUALITY, flagged_df, process_batch, every)


def monitor_districts(
    store: TableStore, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count distinct incidents per district over seven-day windows that slide by one day.

    An incident increments a window's count only if none of its earlier versions already did.
    """
    store.create(
        DISTRICT_DAYS,
        StructType.fromDDL("id bigint, district string, day date, arrest boolean"),
    )
    store.create(
        DISTRICT_WEEKS,
        StructType.fromDDL(
            "window_start date, district string, reported bigint, with_arrest bigint"
        ),
    )

    def process_batch(batch_df: DataFrame) -> None:
        day, max_offset = F.col("day"), WINDOW_DAYS - 1
        incoming_df, metrics = checkpoint_with_metrics(
            batch_df.distinct(),
            rows=F.count("*"),
            before=F.collect_set(month_key(day - max_offset)),
            after=F.collect_set(month_key(day + max_offset)),
        )
        state_df = store.scan(
            store.version(DISTRICT_DAYS).during({*metrics["before"], *metrics["after"]})
        )
        previous_df = Lookup(incoming_df.select("id"), metrics["rows"]).join(
            state_df, ["id"], "left_semi", skewed=False
        )

        is_old, arrest = F.col("is_old"), F.col("arrest")
        increments_df = (
            union_all(
                [
                    incoming_df.withColumn("is_old", F.lit(False)),
                    previous_df.withColumn("is_old", F.lit(True)),
                ]
            )
            .repartition("id", "district")
            .withColumn(
                "window_start",
                F.explode(F.array(*[day - offset for offset in range(WINDOW_DAYS)])),
            )
            .groupBy("id", "district", "window_start")
            .agg(
                (~F.bool_or(is_old)).alias("is_new"),
                (F.bool_or(arrest) > F.bool_or(arrest & is_old)).alias("arrest"),
            )
            .groupBy("window_start", "district")
            .agg(
                F.count_if("is_new").alias("reported"),
                F.count_if(arrest).alias("with_arrest"),
            )
        )
        _increment_counts(
            store, DISTRICT_WEEKS, ["window_start", "district"], increments_df
        )
        store.append(DISTRICT_DAYS, incoming_df, month_key(day))

    incidents_df = feed.where(F.isnotnull("crime_date")).select(
        "id",
        F.nullif(F.trim("district"), F.lit("")).alias("district"),
        F.col("crime_date").cast("date").alias("day"),
        F.col("arrest").eqNullSafe(True).alias("arrest"),
    )
    return start_stream(store, DISTRICT_WEEKS, incidents_df, process_batch, every)


def _increment_counts(
    store: TableStore, table: str, keys: Sequence[str], increments_df: DataFrame
) -> None:
    union_df = store.read(table).unionByName(increments_df)
    store.overwrite(
        table,
        union_df.groupBy(*keys).agg(
            *[F.sum(c).alias(c) for c in union_df.columns if c not in keys]
        ),
    )
