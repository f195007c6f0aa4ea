"""Small test corpora and brute-force reference helpers. All texts are synthetic."""

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score lang_pred ids decoded secrets personal_data start length piece node row key count kept component "
    "component_id n_shingles n_links position shard rank terms toxic doc a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "   ",
    "\n\t\r",
    "x",
    "  two  blanks   and a last one ",
    "line\nbreaks \n\n and\ttabs\r\nhere",
    "It's they'll WE'VE 12345 !?",
    "no\u00a0break \u00a0 em\u2003 \u2003space \u3000 next\u0085 line",
    "e\u0301 \u0301combining ΟΔΟΣ İstanbul ﬁ ①",
    "日本語のテキスト 😀 👩\u200d👩\u200d👧",
    "nul\x00 \x00byte \ufeff mark \ufffd",
    "own ▁marker▁▁ ▁",
    "a  <|endoftext|> b<|startoftext|>  <s> </s> <unk>",
    "unbroken" * 600,
]


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(_table(rows, schema))


def write_table(
    output_dir: Path, name: str, rows: Iterable[Sequence], schema: pa.Schema
) -> None:
    pq.write_table(_table(rows, schema), output_dir / f"{name}.parquet")


def _table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def prose(
    random: Random, words: int, syllables: str = "ka lo mi ne su ta ri po"
) -> str:
    return " ".join(
        "".join(random.choices(syllables.split(), k=random.randint(1, 4)))
        for _ in range(words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return shuffled edge-case, typical and very long documents, with a duplicate row, a duplicate ID and a null ID."""
    rng = Random(1)
    texts = EDGE_CASE_TEXTS + [
        prose(rng, num_words) for num_words in [*range(1, 200, 9), 30_000]
    ]
    rows = [(3 * index - 5, text) for index, text in enumerate(texts)]
    rows += [
        rows[20],
        (rows[21][0], "the same id with another text"),
        (None, "a text without an id"),
    ]
    rng.shuffle(rows)
    return rows


def compute_component_labels(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    return [min(component) for component in components]
