"""Builders for small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.llm.corpus import TABLES
from skyledger.statements import read_sql_file
from tests.builders import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    "Élan ÉLAN élan\u00a0x",
    "a\x00b \x1c c",
    "日本語 😀",
]


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with at most three partitions, padding short rows with nulls."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=False)) for row in rows]
    return make_df(spark, schema, records).coalesce(3)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, TABLES["documents"], rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those the operators use internally."""
    names = """row row_id key hash word bits digest rank group order position component kept score
               shard slot size draw copies offset sequence_id text_hash tokens block""".split()
    return df.withColumns({name: F.lit(name) for name in names})


def write_corpus(
    spark: SparkSession, folder: Path, **rows_by_table: Iterable[Sequence]
) -> str:
    """Write the corpus tables to a folder as Parquet. Omitted tables are written empty."""
    for name, schema_ddl in TABLES.items():
        table(spark, schema_ddl, rows_by_table.get(name, [])).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run the package's named SQL query against a corpus folder in DuckDB."""
    with duckdb.connect() as connection:
        for table_name in TABLES:
            path = Path(data_dir, f"{table_name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table_name} AS FROM '{files}'")
        return pa.table(connection.sql(read_sql_file("skyledger.llm", query_name)))


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random text with a long-tailed word distribution."""
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(n_words))


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new ones."""
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"e{rng.getrandbits(30)}"
    return " ".join(words)


def lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))
