"""The warehouse: five tables under one root, published by full replacement or incremental merge."""

import logging
from collections.abc import Callable, Collection, Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shoptrail.datasets.transforms import EVENT_TRANSFORMS, build_ml_rows
from shoptrail.files import Location
from shoptrail.functions.text import quote_identifier
from shoptrail.schemas import (
    CORE,
    EVENTS,
    FREE_PRODUCTS,
    REVENUE,
    SchemaMismatch,
    subset,
)
from shoptrail.session import run_concurrently, scratch_scope
from shoptrail.warehouse.clustering import (
    DuplicateFinder,
    can_broadcast,
    deduplicate_clustered,
    limit_scan_partition_size,
)
from shoptrail.warehouse.ledger import Ledger
from shoptrail.warehouse.quarantine import Quarantine
from shoptrail.warehouse.staging import HISTORY_PREFIX, Staging
from shoptrail.warehouse.table import (
    LOAD_COLUMN,
    RETIRED_PREFIX,
    Day,
    Table,
    cluster_by_day,
)

log = logging.getLogger(__name__)

SCHEMAS = {
    "core_data": CORE,
    "revenue_data": REVENUE,
    "free_product_data": FREE_PRODUCTS,
    "error_values": EVENTS,
    "ml_data": CORE,
}
# The union of all table columns, with category_code just before the category level columns.
_ALL_COLUMNS = [*CORE.names[:4], "category_code", *CORE.names[4:]]
_RESERVED_COLUMNS = {*_ALL_COLUMNS, LOAD_COLUMN, "event_day", "batch_date", "dataset"}

# Called with the name of each completed load step. Raising from the callback aborts the load.
ProgressCallback = Callable[[str], None]


def log_step(step: str) -> None:
    """Log a completed load step. This is the default progress callback."""
    log.info("finished: %s", step)


class Warehouse:
    """The published tables. Tables with an event time are partitioned by event day."""

    def __init__(self, spark: SparkSession, root: str, staging_root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._added_columns = Ledger(
            Location(spark, self.root) / "error_values.columns"
        )
        self.tables = {name: self._open(name) for name in SCHEMAS}
        self.core = self.tables["core_data"]
        self.ml = self.tables["ml_data"]
        self._repeats = DuplicateFinder(self.core)
        self.erased_users = Table(
            spark, f"{self.root}/erased_users", subset(EVENTS, "user_id")
        )
        self.staging = Staging(spark, staging_root or f"{self.root}/staging")
        self.quarantine = Quarantine(spark, f"{self.root}/rejected_lines")

    def prepare_for(
        self, source_schema: StructType, days: Collection[Day] | None
    ) -> None:
        """Validate all tables for a merge into ``days``, then evolve the error table's schema."""
        run_concurrently(
            self.spark, [partial(table.check, days) for table in self.tables.values()]
        )
        self.widen(source_schema)

    def widen(self, source_schema: StructType) -> None:
        """Add new source columns to the error table's schema without rewriting any files.

        Existing rows are null in the new columns. An existing column cannot change type.
        """
        existing_types = {
            field.name: field.dataType for field in self.tables["error_values"].schema
        }
        new_fields = [
            field
            for field in source_schema
            if existing_types.get(field.name) != field.dataType
        ]
        used_names = _RESERVED_COLUMNS | set(map(str.lower, existing_types))
        if conflicts := [
            field.name for field in new_fields if field.name.lower() in used_names
        ]:
            raise SchemaMismatch(f"the warehouse has other columns named {conflicts}")
        if new_fields:
            step = f"{len(self._added_columns.steps()):08d}"
            self._added_columns.record(
                step, fields=[field.jsonValue() for field in new_fields]
            )
            self.tables["error_values"] = self._open("error_values")

    def admitted(self, df: DataFrame) -> DataFrame:
        """Filter out rows that belong to erased users. Applied on every write.

        Clustering by day is preserved. Rows are shuffled only if the list is too big to broadcast.
        """
        if "user_id" not in df.columns or not self.erased_users.exists():
            return df
        erased_df = self.erased_users.read()
        if can_broadcast(erased_df):
            return df.join(F.broadcast(erased_df), "user_id", "left_anti")
        return cluster_by_day(df.join(erased_df, "user_id", "left_anti"))

    def replace_tables(
        self,
        datasets: dict[str, DataFrame],
        clustered: bool = False,
        progress: ProgressCallback = log_step,
        resume: bool = False,
    ) -> None:
        """Build new table versions in sibling folders and swap them in once all are written.

        After any failure, each table is a complete old or new version. Old versions are retired,
        not deleted. With ``resume``, reuse versions an interrupted call built from the same files.
        """

        def build_successor(name: str, df: DataFrame) -> None:
            self.tables[name].complete_revision()
            successor = self.tables[name].successor()
            write = successor.replace_once if resume else successor.replace
            write(df, clustered)
            progress(f"built {name}")

        conformed = {
            name: self.tables[name].fitted(df) for name, df in datasets.items()
        }
        with limit_scan_partition_size(self.spark):
            run_concurrently(
                self.spark,
                [partial(build_successor, *item) for item in conformed.items()],
            )
        for name in datasets:
            self.tables[name].switch_to_successor()

    def publish_staged_history(
        self,
        staging: Staging | None = None,
        progress: ProgressCallback = log_step,
        clustered: bool = False,
    ) -> list[str]:
        """Replace each table with its staged ``h_`` version and return the skipped table names.

        Tables without a staged version are skipped, and staged data is never modified. A partially
        staged version fails the call before any table changes. Versions whose files are
        ``clustered`` by day are not shuffled. A table that an interrupted call built but did not
        swap in is rebuilt only if its staged version, its schema or the erased users have changed.
        """
        staging = staging or self.staging
        staged = {
            name: staging.read(HISTORY_PREFIX + name) for name in EVENT_TRANSFORMS
        }
        skipped = [name for name, df in staged.items() if df is None]
        for name in skipped:
            log.warning(
                "%s is not staged; the published table stays", HISTORY_PREFIX + name
            )
            del staged[name]
        self.replace_tables(staged, clustered, progress, resume=True)
        return skipped

    def merge_batch(self, name: str, batch_df: DataFrame | None) -> None:
        """Insert the batch rows that are not already in the table. A missing batch is skipped."""
        if batch_df is None:
            log.warning("no batch for %s; the published table stays", name)
        else:
            self.tables[name].merge(batch_df)

    def merge_events(
        self,
        events_df: DataFrame,
        days: Collection[Day],
        names: Iterable[str] = tuple(EVENT_TRANSFORMS),
    ) -> None:
        """Transform the events on ``days`` for each named table and insert the new rows."""

        def merge_table(name: str) -> None:
            self.tables[name].merge(EVENT_TRANSFORMS[name](events_df), days)

        run_concurrently(self.spark, [partial(merge_table, name) for name in names])

    def rebuild_ml_data(self, retire_old: bool = False) -> None:
        """Fully rebuild the ML table from the published core table.

        The old table stays readable until the new one is completely written. It is then overwritten
        by partition or, with ``retire_old``, retired whole regardless of its schema. Every
        partition is read and written, but those this instance has already scanned for duplicates
        are rescanned only if they have changed.
        """
        self.core.check()
        with scratch_scope(self.spark), limit_scan_partition_size(self.spark):
            ml_df = build_ml_rows(
                self.core.read(), partial(deduplicate_clustered, search=self._repeats)
            )
            if retire_old or not self.ml.exists():
                self.replace_tables({"ml_data": ml_df}, clustered=True)
            else:
                self.ml.complete_revision()
                self.ml.replace_days(ml_df, self.ml.days(), clustered=True)

    def refresh_ml_data(self) -> None:
        """Like ``rebuild_ml_data``, but rebuild only the partitions that may be stale.

        Duplicates never span days, so a partition is up to date if its file names and sizes in
        both tables are unchanged since the last refresh finished.
        """

        def get_versions() -> dict[Day, list[int | None]]:
            table_stats = run_concurrently(
                self.spark, [self.core.day_files, self.ml.day_files]
            )
            days = {day for stats in table_stats for day in stats}
            return {
                d: [stats[d].version if d in stats else None for stats in table_stats]
                for d in days
            }

        self.ml.complete_revision()
        refresh_ledger = Ledger(Location(self.spark, self.root) / "ml_data.refreshes")
        steps = refresh_ledger.steps()
        last_versions = refresh_ledger.facts(steps[-1]) if steps else {}
        if stale_days := [
            day
            for day, current in get_versions().items()
            if last_versions.get(str(day)) != current
        ]:
            self.core.check(stale_days)
            self.ml.replace_days(build_ml_rows(self.core.read(stale_days)), stale_days)
            refresh_ledger.record(
                f"{len(steps):08d}", **{str(d): v for d, v in get_versions().items()}
            )

    def leftovers(self) -> list[str]:
        """List the folders their owner can delete: retired tables and expired staged data."""
        names = Location(self.spark, self.root).names()
        retired_paths = [
            f"{self.root}/{name}" for name in names if f".{RETIRED_PREFIX}" in name
        ]
        return retired_paths + self.staging.expired_folders()

    def read_all(self, names: Iterable[str] = tuple(SCHEMAS)) -> DataFrame:
        """Union the named tables, tagged with a ``dataset`` column. Missing columns are null."""
        df = self._stacked(Table.read, names)
        base_columns = ["dataset", *_ALL_COLUMNS]
        return df.select(
            *base_columns,
            *[
                quote_identifier(name)
                for name in df.columns
                if name not in base_columns
            ],
        )

    def daily_counts(self) -> DataFrame:
        """Return row counts per table and event day."""
        return self._stacked(Table.daily_counts, SCHEMAS)

    def row_counts(self) -> dict[str, int]:
        """Return the row count of each table, with 0 for a missing table."""
        totals = dict(self.daily_counts().groupBy("dataset").sum("row_count").collect())
        return {name: totals.get(name, 0) for name in self.tables}

    def _stacked(
        self, read_fn: Callable[[Table], DataFrame], names: Iterable[str]
    ) -> DataFrame:
        readers = {name: partial(read_fn, self.tables[name]) for name in names}
        return union_datasets(
            dict(zip(readers, run_concurrently(self.spark, readers.values())))
        )

    def _open(self, name: str) -> Table:
        steps = self._added_columns.steps() if name == "error_values" else []
        json_fields = [
            field
            for step in steps
            for field in self._added_columns.facts(step)["fields"]
        ]
        added_schema = StructType(
            [StructField.fromJson(field) for field in json_fields]
        )
        schema = StructType([*SCHEMAS[name], *added_schema])
        partition_by = "event_time" if "event_time" in schema.names else None
        path = f"{self.root}/{name}"
        return Table(
            self.spark, path, schema, partition_by, added_schema.names, self.admitted
        )


def union_datasets(datasets: dict[str, DataFrame]) -> DataFrame:
    """Union DataFrames by name, tagged with a ``dataset`` column. Missing columns are null."""
    tagged_dfs = [
        df.select(F.lit(name).alias("dataset"), "*") for name, df in datasets.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)
