"""Synthetic texts and reference implementations for the corpus tests."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12345 67.89",
    "It's  they'LL   'tis\n\n  done \n",
    "ÉCOLE École naïve 한국어 日本語 🙂👩‍👩‍👧",
    "no\u00a0break\u2003em\x85next\x1cfile\x00null",
    "<|endoftext|>",
]


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzéß"
) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the corpus tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings", "pages"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(sql).to_arrow_table()


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
