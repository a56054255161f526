"""A persistent log of completed steps, used to resume interrupted jobs."""

import json

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shoptrail.files import Location
from shoptrail.operators.rows import literal_rows


class Ledger:
    """A folder with one small JSON file per completed step. Entries are immutable."""

    def __init__(self, folder: Location):
        self.folder = folder

    def __contains__(self, step: str) -> bool:
        return self._entry(step).exists()

    def _entry(self, step: str) -> Location:
        return self.folder / f"{step}.json"

    def steps(self) -> list[str]:
        """Return the sorted names of the completed steps."""
        return [name.removesuffix(".json") for name in self.folder.names()]

    def record(self, step: str, **metadata) -> None:
        """Record a completed step and its metadata. Dates are serialized as ISO strings."""
        self._entry(step).create(json.dumps(metadata, default=str))

    def facts(self, step: str) -> dict:
        """Return the metadata recorded for a step."""
        return json.loads(self._entry(step).read_text())

    def read(self, schema: StructType) -> DataFrame:
        """Return the recorded metadata with one row per step."""
        spark = self.folder.spark
        if not self.folder.exists():
            return literal_rows(spark, schema)
        return spark.read.json(self.folder.path, schema, mode="FAILFAST")
