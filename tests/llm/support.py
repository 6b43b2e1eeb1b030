"""Data builders and brute-force reference implementations for the corpus tests. All text is synthetic."""

from __future__ import annotations

import random
import zlib
from collections.abc import Callable, Sequence
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhour.llm.vocabulary import DEFAULT_RANKS_FILE, SPLIT_PATTERN, read_vocabulary

SYLLABLES = "ka lo mi ner tas vu ol ri pen da su gé fo ät bri".split()

# Edge cases that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "12 34 -- !",
    "x",
    "İstanbul ΣΟΦΟΣ \U0001f600 a b \x00 K",
    "a" * 50_000,
]


def prose(
    rng: random.Random, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words).capitalize()


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns, each set to the literal ``mine``."""
    return df.withColumns(
        dict.fromkeys(["row", "key", "costly", "a.b", *names], lit("mine"))
    )


def assert_columns_preserved(result_df: DataFrame, *names: str) -> None:
    assert len(set(result_df.columns)) == len(result_df.columns)
    preserved_df = result_df.select(
        *(f"`{name}`" for name in ["row", "key", "costly", "a.b", *names])
    )
    assert {value for row in preserved_df.collect() for value in row} == {"mine"}


def reference_connected_components(
    n_rows: int, has_edge: Callable[[int, int], bool]
) -> list[set[int]]:
    """Return the connected component of each row as a set of row indices."""
    components = [{row} for row in range(n_rows)]
    for left, right in combinations(range(n_rows), 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            for row in merged:
                components[row] = merged
    return components


def min_id_in_group(ids: Sequence[int | None], group: set[int]) -> int | None:
    return min((ids[row] for row in group if ids[row] is not None), default=None)


def build_reference_encoder(
    ranks_file: str = DEFAULT_RANKS_FILE,
) -> Callable[[str], list[int]]:
    """Build an encoder that uses tiktoken end to end, including pre-tokenization."""
    ranks = read_vocabulary(ranks_file).ranks
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def read_column_by_id(folder: str | Path, table_name: str, column: str) -> dict:
    table = pq.read_table(Path(folder, f"{table_name}.parquet"))
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def write_corpus(folder: Path, template_dir: str, **tables: list[dict]) -> str:
    """Write the corpus tables to ``folder`` using the schemas in ``template_dir``. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in ("documents", "labels", "benchmark", "embeddings", "pages"):
        schema = pq.read_schema(Path(template_dir, f"{name}.parquet"))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)
