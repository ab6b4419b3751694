"""Helpers for building small test corpora. All text is synthetic."""

from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql.functions import create_map, lit

from gradatlas.sources.tables import table_path
from tests.support import frame

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Names that the operators use for their intermediate and output columns.
_CONFLICTING_COLUMN_NAMES = """
    row key range place position run content leads size weight before probability sampled tokens
    topic profile class_0 label score shard slot part stretch rules sentences licenses component_id
    chunk length offset _range _salt
""".split()

_SYLLABLES = (
    "an ble da en fo gu ha in jo ka lu me no or pi qua re st ti ur ve wo".split()
)


def words(rng: Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def generate_prose(rng: Random, num_words: int) -> str:
    """Generate lines of random words, each capitalized and ending with a full stop."""
    lines = []
    while num_words > 0:
        line_length = min(num_words, rng.randint(5, 25))
        lines.append(" ".join(words(rng, line_length)).capitalize() + ".")
        num_words -= line_length
    return "\n".join(lines)


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text[, lang, source])`` tuples."""
    return frame(spark, SCHEMA, rows)


def add_conflicting_columns(rows):
    extra_columns = dict.fromkeys(_CONFLICTING_COLUMN_NAMES, lit("extra"))
    return rows.withColumns(extra_columns | {"a.`b": create_map(lit("k"), lit(1))})


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(data_dir, "documents")).create_view("documents")
        return conn.sql(sql).to_arrow_table()
