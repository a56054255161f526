"""Daily incremental load: merges yesterday's events into the warehouse."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from shoptrail.datasets.extract import extract_day, clean_source_rows
from shoptrail.datasets.transforms import EVENT_TRANSFORMS
from shoptrail.functions.times import DAY
from shoptrail.schemas import conform_to_schema, event_schema
from shoptrail.session import run_concurrently
from shoptrail.warehouse.store import ProgressCallback, Warehouse, log_step

log = logging.getLogger(__name__)


def run_daily_load(
    source: DataFrame,
    warehouse: Warehouse,
    run_date: date,
    retention_days: int = 0,
    extra_columns: bool = False,
    changed_days_only: bool = False,
    progress: ProgressCallback = log_step,
) -> None:
    """Stage the day before ``run_date``, merge it into the tables and rebuild the ML table.

    If the batch is already staged but unpublished, the interrupted run is resumed so that all
    tables receive the same source snapshot. Otherwise the source is read again.

    Extra source columns are rejected unless ``extra_columns`` passes them through to the error
    table. With ``changed_days_only``, the ML table is refreshed incrementally instead of rebuilt.
    """
    schema = event_schema(source, extra_columns)
    days = [run_date - DAY]
    extract_df = extract_day(source, run_date, schema)
    warehouse.core.check(days if changed_days_only else None)
    warehouse.prepare_for(schema, days)
    batches = warehouse.staging.batches(schema=schema)
    if not batches.awaits_publication(run_date):
        batches.write(extract_df, run_date)

    if batches.awaits_publication(run_date):
        events_df, (core_name, *other_names) = (
            batches.read(run_date).drop("batch_date"),
            EVENT_TRANSFORMS,
        )
        warehouse.merge_events(events_df, days, [core_name])
        progress(f"published {core_name}")
        build_ml = (
            warehouse.refresh_ml_data
            if changed_days_only
            else warehouse.rebuild_ml_data
        )
        merge_other_tables = partial(
            warehouse.merge_events, events_df, days, other_names
        )
        run_concurrently(warehouse.spark, [merge_other_tables, build_ml])
        batches.mark_published(run_date)
    else:
        log.info("there are no events on %s", run_date - DAY)
    batches.expire(run_date, retention_days)


def load_events(
    source: DataFrame, warehouse: Warehouse, extra_columns: bool = False
) -> None:
    """Merge all source events as a daily load would, regardless of event date."""
    schema = event_schema(source, extra_columns)
    events_df = clean_source_rows(conform_to_schema(source, schema))
    days = warehouse.core.days_in(events_df)
    warehouse.prepare_for(schema, days)
    warehouse.merge_events(events_df, days)
    warehouse.rebuild_ml_data()
