"""Helpers for running vectorised code in Spark tasks on size-limited Arrow batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shoptrail.files import Location
from shoptrail.session import scratch_path

SLICE_BYTES = 4_000_000

_shipped_to: set[str] = set()
_shipping_lock = threading.Lock()


def ship_code(spark: SparkSession) -> None:
    """Distribute the library so that Python workers can import it without installing it."""
    package_dir = Path(__file__).parents[1]
    with _shipping_lock:
        # If the package is not a directory, it came from an archive that Spark already distributes.
        if spark.sparkContext.applicationId in _shipped_to or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        zip_location = Location(spark, f"{scratch_path(spark, package_dir.name)}.zip")
        zip_location.create(buffer.getvalue())
        spark.sparkContext.addPyFile(zip_location.uri())
        _shipped_to.add(spark.sparkContext.applicationId)


def _iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    if len(values) <= 1 or values.nbytes <= SLICE_BYTES:
        yield values
    else:
        yield from _iter_slices(values[: len(values) // 2])
        yield from _iter_slices(values[len(values) // 2 :])


def batch_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of up to ``SLICE_BYTES``, or one value.

    The function is broadcast, so any model bound to it is sent to each worker once and retains its
    caches across tasks. The size of such a model must be bounded by its parameters.
    """
    ship_code(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    def apply_in_slices(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [broadcast_func.value(chunk) for chunk in _iter_slices(values)]
        )

    return F.arrow_udf(apply_in_slices, return_type)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a string."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 bit mixer to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class Tokens(NamedTuple):
    """Non-empty tokens of a text batch, dictionary-encoded to process each distinct token once."""

    spellings: pa.Array
    codes: np.ndarray
    """Index into ``spellings`` for each token, in input order."""
    rows: np.ndarray
    """Index of the source text for each token."""
    counts: np.ndarray
    """Number of tokens in each text."""

    @classmethod
    def of(cls, token_lists: pa.ListArray) -> "Tokens":
        """Encode one list of tokens per text, dropping empty tokens."""
        tokens = token_lists.flatten()
        non_empty = pc.greater(pc.binary_length(tokens), 0)
        encoded = tokens.filter(non_empty).dictionary_encode()
        rows = pc.list_parent_indices(token_lists).filter(non_empty).to_numpy()
        counts = np.bincount(rows, minlength=len(token_lists))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), rows, counts)

    @classmethod
    def words(cls, texts: pa.Array) -> "Tokens":
        """Tokenize texts on whitespace."""
        return cls.of(pc.utf8_split_whitespace(texts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        vocabulary = self.spellings.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            self.codes
        ]

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Average per-token values within each text, returning 0 for texts without tokens."""
        return np.bincount(self.rows, values, len(self.counts)) / np.maximum(
            self.counts, 1
        )
