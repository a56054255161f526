"""Loads CSV files into the warehouse, from staged extracts or legacy warehouse tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame

from shoptrail.datasets.transforms import EVENT_TRANSFORMS
from shoptrail.operators.rows import literal_rows
from shoptrail.session import run_concurrently, temporary_folder
from shoptrail.sources.staged_csv import StagedCsv
from shoptrail.warehouse.store import SCHEMAS, Warehouse


def load_staged_csv(csv_source: StagedCsv, warehouse: Warehouse) -> None:
    """Merge valid events from all files into the four event tables and quarantine rejected lines.

    Reloading the same files adds no rows. Call ``Warehouse.rebuild_ml_data`` afterwards if the
    ML table is in use.
    """
    with temporary_folder(warehouse.spark, "parsed") as work_dir:
        valid_df, rejected_df = csv_source.triage(csv_source.text(), work_dir)
        events_df = valid_df.filter("event_time IS NOT NULL").drop("object_name")
        run_concurrently(
            warehouse.spark,
            [
                lambda: warehouse.merge_events(
                    events_df, warehouse.core.days_in(events_df)
                ),
                lambda: warehouse.quarantine.add(rejected_df),
            ],
        )


def import_csv_warehouse(
    root: str, warehouse: Warehouse, crlf: bool = False
) -> dict[str, DataFrame]:
    """Import the tables stored as ``TABLE.csv/part-*`` under ``root``, without modifying them.

    Each file's columns are matched by name. Only distinct new rows are inserted into each table,
    so the import is idempotent. Rejected lines are quarantined, and the ML table is rebuilt.
    Returns the valid rows of each table, including duplicates.
    """
    spark, rejected_dfs = warehouse.spark, []

    def import_table(name: str) -> DataFrame:
        csv_source = StagedCsv(spark, root, SCHEMAS[name], crlf)
        if not (folders := csv_source.folders(f"{name}.csv")):
            return literal_rows(spark, SCHEMAS[name])
        raw_df = csv_source.text(folders).filter(
            csv_source.object_name().startswith(f"{name}.csv/part-")
        )
        valid_df, rejected_df = csv_source.triage(raw_df, None)
        rejected_dfs.append(rejected_df)
        warehouse.merge_batch(name, valid_df.drop("object_name"))
        return valid_df.drop("object_name")

    valid_dfs = run_concurrently(
        spark, [partial(import_table, name) for name in EVENT_TRANSFORMS]
    )
    if rejected_dfs:
        warehouse.quarantine.add(reduce(DataFrame.union, rejected_dfs))
    warehouse.rebuild_ml_data()
    return dict(zip(EVENT_TRANSFORMS, valid_dfs))
