"""Full refresh: rebuilds every warehouse table from the event history.

Both variants overwrite all five tables using the events up to the start of yesterday. Rows that
came only from daily loads are discarded; ``audits.rows_lost_by_backfill`` lists them.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from shoptrail.datasets.extract import extract_history
from shoptrail.datasets.transforms import EVENT_TRANSFORMS
from shoptrail.plans.weekly_extract import WEEKS_PER_STEP, WeeklyExtract
from shoptrail.schemas import event_schema
from shoptrail.session import run_concurrently, temporary_folder
from shoptrail.sources.events import Source
from shoptrail.warehouse.clustering import deduplicate_by_time
from shoptrail.warehouse.staging import EXTRACT, HISTORY_PREFIX, Staging
from shoptrail.warehouse.store import ProgressCallback, Warehouse, log_step


def run_backfill(
    source: DataFrame, warehouse: Warehouse, run_date: date, extra_columns: bool = False
) -> None:
    """Backfill in a single pass. This is the fastest option but cannot resume if interrupted.

    The source is counted, sampled and then fully read before any table is modified. One shuffle
    deduplicates it and clusters it by day, so the table writes need no further shuffle. Extra
    source columns are rejected unless ``extra_columns`` passes them through to the error table.
    """
    schema = event_schema(source, extra_columns)
    extract_df = extract_history(source, run_date, schema, deduplicate_by_time)
    warehouse.widen(schema)
    with temporary_folder(warehouse.spark, "extract") as staging_dir:
        events_df = Staging(warehouse.spark, staging_dir).replace(EXTRACT, extract_df)
        datasets = {
            name: transform(events_df) for name, transform in EVENT_TRANSFORMS.items()
        }
        warehouse.replace_tables(datasets, clustered=True)
    warehouse.rebuild_ml_data(retire_old=True)


def run_staged_backfill(
    source: Source,
    staging: Staging,
    warehouse: Warehouse,
    run_date: date,
    weeks_per_step: int = WEEKS_PER_STEP,
    progress: ProgressCallback = log_step,
) -> None:
    """Backfill through staging, so that a rerun with the same date resumes an interrupted run.

    The history is extracted in batches of weeks. The four derived datasets are staged and then
    published together. Staging is cleared only after the ML table has also been rebuilt. The
    extract clusters the events by day, and all later steps preserve that clustering.
    """
    workspace = staging.workspace(f"backfill-{run_date}")
    extract = WeeklyExtract(
        source, (workspace.root / (HISTORY_PREFIX + EXTRACT)).path, run_date
    )
    extract.run(weeks_per_step, progress)
    progress("staged the extract")

    events_df = extract.staged.read().drop("week_start")
    datasets = {
        HISTORY_PREFIX + name: transform(events_df)
        for name, transform in EVENT_TRANSFORMS.items()
    }
    unstaged = [
        (name, df) for name, df in datasets.items() if not workspace.holds(name)
    ]
    run_concurrently(
        warehouse.spark, [partial(workspace.replace, *dataset) for dataset in unstaged]
    )
    warehouse.publish_staged_history(workspace, progress, clustered=True)
    warehouse.rebuild_ml_data(retire_old=True)
    workspace.clear()
