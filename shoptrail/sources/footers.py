"""Detect schema drift between the files of a Parquet dataset.

Spark infers a dataset's schema from one file and reads columns missing from other files as null.
Rows from those files would fail every time filter and be silently dropped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.schemas import SchemaMismatch

# Up to this many footers are read on the driver, which is faster than launching a Spark job.
FEW_FILES = 256
MAX_SCHEMAS = 100


def _sample_files_on_driver(spark: SparkSession, files: Sequence[str]) -> list[str]:
    path_class, uri_class, reader_class = (
        getattr(spark._jvm, name)
        for name in (
            "org.apache.hadoop.fs.Path",
            "java.net.URI",
            "org.apache.parquet.hadoop.ParquetFileReader",
        )
    )
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path_by_schema = {}
    for file in files:
        path = path_class(uri_class(file))
        footer = reader_class.readFooter(hadoop_conf, path)
        path_by_schema[footer.getFileMetaData().getSchema().toString()] = path
    return [path.toString() for path in path_by_schema.values()]


def _sample_files_on_executors(listing: DataFrame) -> list[str]:
    # Nested functions are pickled by value, so executors do not need this package installed.
    def read_footers(batches):
        import re
        from functools import cache
        from urllib.parse import unquote

        import pyarrow.fs
        import pyarrow.parquet

        resolve_filesystem = cache(pyarrow.fs.FileSystem.from_uri)
        for batch in batches:
            uris, schemas = batch["path"].to_pylist(), []
            for uri in uris:
                parent, _, name = re.sub("^s3[an]:", "s3:", uri).rpartition("/")
                fs, folder = resolve_filesystem(parent)
                schema = pyarrow.parquet.read_schema(
                    f"{folder}/{unquote(name)}", filesystem=fs
                )
                schemas.append(
                    repr([(field.name, str(field.type)) for field in schema])
                )
            yield pyarrow.record_batch(
                {"path": list(map(unquote, uris)), "schema": schemas}
            )

    footers = listing.mapInArrow(read_footers, "path string, schema string")
    return [
        path
        for _, path in footers.groupBy("schema")
        .agg(F.min("path"))
        .take(MAX_SCHEMAS + 1)
    ]


def sample_file_per_schema(
    spark: SparkSession, paths: Sequence[str]
) -> list[DataFrame]:
    """Return one sample file per distinct schema at or under ``paths``. Only footers are read."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    listing = reader.load(list(paths)).select(
        F.col("_metadata.file_path").alias("path")
    )
    files = listing._jdf.inputFiles()
    use_driver = len(files) <= FEW_FILES
    samples = (
        _sample_files_on_driver(spark, files)
        if use_driver
        else _sample_files_on_executors(listing)
    )
    if len(samples) > MAX_SCHEMAS:
        raise SchemaMismatch(
            f"the files under {paths[0]} have over {MAX_SCHEMAS} schemas"
        )
    return [spark.read.option("__globPaths__", False).parquet(path) for path in samples]
