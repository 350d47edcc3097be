"""Synthetic text generators and reference implementations for testing the operators."""

from __future__ import annotations

import os
import random
from collections.abc import Callable, Hashable, Iterable
from functools import cache
from itertools import combinations

import duckdb
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from voltmart.plans.specification import load_sql

TEXT_SCHEMA = "doc_id bigint, text string"
DOCUMENT_SCHEMA = f"{TEXT_SCHEMA}, lang string, source string, n_chars bigint"
SYLLABLES = {
    "de": ("sch", "ung", "keit", "ü", "ver", "ein", "zu", "pf", "ß", "lich"),
    "en": ("th", "ing", "wh", "ly", "ou", "ed", "ble", "ea", "sh", "tion"),
    "es": ("ción", "ñ", "ado", "que", "ll", "mente", "os", "ja", "í", "rr"),
}


def words(seed: Hashable, count: int, language: str = "en") -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def generate_text(seed: Hashable, num_words: int, language: str = "en") -> str:
    return " ".join(words(seed, num_words, language))


def replace_random_words(text: str, num_words: int, seed: Hashable) -> str:
    """Return the text with `num_words` randomly chosen words replaced."""
    tokens = text.split(" ")
    for position, word in zip(
        random.Random(str(seed)).sample(range(len(tokens)), num_words),
        words(seed, num_words, "es"),
    ):
        tokens[position] = word
    return " ".join(tokens)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = TEXT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(list(rows), schema).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add placeholder columns whose names collide with the columns an operator creates."""
    return df.selectExpr("*", *(f"'mine' as `{name}`" for name in names))


def brute_force_components(
    nodes: Iterable, has_edge: Callable[[Hashable, Hashable], bool]
) -> dict:
    """Map each node to the smallest node in its connected component by checking every pair."""
    labels = {node: node for node in nodes}
    for left, right in combinations(list(labels), 2):
        if labels[left] != labels[right] and has_edge(left, right):
            low, high = sorted((labels[left], labels[right]))
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def library_tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(name))


def token_ids(text: str | None) -> list[int]:
    return [*library_tokenizer().encode(text or "", add_special_tokens=False).ids, 0]


def run_reference_sql(name: str, input_dir: str) -> list[tuple]:
    """Run the named query's reference SQL in DuckDB and return the rows."""
    with duckdb.connect() as connection:
        for view in ("documents", "embeddings"):
            connection.read_parquet(f"{input_dir}/{view}.parquet").create_view(view)
        return connection.sql(load_sql("voltmart.llm", name)).fetchall()
