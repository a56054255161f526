"""Small test corpora and brute-force reference implementations. All texts are synthetic."""

from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.llm.queries import read_table
from shoptrail.operators.rows import literal_rows
from tests.support import assert_rows, data_dir

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "serial",
    "size",
    "kept",
    "digest",
    "position",
    "_salt",
    "a.b",
)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple] = ()) -> DataFrame:
    """Create a DataFrame from a DDL schema and optional rows."""
    return literal_rows(spark, StructType.fromDDL(schema), list(rows))


def documents(spark: SparkSession, texts: Iterable[str | None] = ()) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.select(
        "*", *[F.lit("extra").alias(name) for name in (*CONFLICTING_COLUMNS, *names)]
    )


def sample(spark: SparkSession, name: str, scale: str = "sf0.01") -> DataFrame:
    """Read a sample table at the given scale factor."""
    return read_table(spark, data_dir(scale), name)


def generate_text(
    seed: int, num_words: int, syllables: str = "ba de ki lo mu na pe ri so tu"
) -> str:
    """Generate sentences of random pseudo-words."""
    rng = Random(seed)
    syllable_pool = syllables.split()
    words = []
    for i in range(num_words):
        word = "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        words.append(word.title() if i % 9 == 0 else word + "." * (i % 9 == 8))
    return " ".join(words)


def brute_force_components(
    items: Sequence[tuple], is_linked: Callable[..., bool]
) -> list[tuple]:
    """Return (id, degree, minimum id in its component, whether it is that id) per (id, value)."""
    degrees, component_ids = (
        {node: init(node) for node, _ in items} for init in (lambda _: 0, int)
    )
    edges = [
        (a, b)
        for (a, value_a), (b, value_b) in combinations(items, 2)
        if is_linked(value_a, value_b)
    ]
    for edge in edges:
        for node in edge:
            degrees[node] += 1
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return [
        (node, degrees[node], component_ids[node], node == component_ids[node])
        for node, _ in items
    ]


def assert_matches_sql(actual_df: DataFrame, query: str, **tables: DataFrame) -> None:
    """Assert that rows and column names match the result of a DuckDB query on the given tables."""
    connection = duckdb.connect()
    for name, df in tables.items():
        connection.register(name, df.toArrow())
    expected = connection.sql(query)
    assert actual_df.columns == expected.columns
    assert_rows(actual_df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
