"""Detect credentials in text: broad regexes find candidates, and a random forest filters out false positives.

Checksums, placeholders and long identifiers resemble secrets. The classifier separates them using a candidate's
length, character class transitions, dictionary word coverage, document path and surrounding words. It is trained on
labelled findings. The scan tasks emit only the candidates, not the full texts.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    lit,
    lower,
    monotonically_increasing_id,
    pandas_udf,
    regexp_extract_all,
    shiftrightunsigned,
    sort_array,
    xxhash64,
)

from voltmart.llm.arrays import iter_text_chunks
from voltmart.llm.rows import left_join_as_struct, top_n_by_score, map_wide
from voltmart.operators.joins import lookup_join
from voltmart.scratch import ScratchDir, materialize

CONTEXT_CHARS = 80

# Rule name -> (cheap prefilter regex, regex whose first group captures the candidate).
RULES = {
    "private_key": (
        "PRIVATE KEY-----",
        r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----\s*([A-Za-z0-9+/=\s]{32,}[\w+/=])",
    ),
    "url_password": ("://", r"://[^\s/:@]+:([^\s/@]{4,})@"),
    "assignment": (
        "[:=]",
        r"""(?i)(?:key|token|secret|passw|pwd|credential)\w{0,40}["']? *[:=]>? *["']?([^\s"',;]{6,})""",
    ),
    "opaque_run": (
        "[0-9]|[a-z][A-Z]",
        r"(?a)(?<![\w+/-])(?=[\w+/-]{16})(?=[\w+/-]*?(?:\d|[a-z][A-Z]))([\w+/-]+={0,2})",
    ),
}

# Keyword families matched against a candidate's path and context. The classifier learns how each affects the label.
WORD_FAMILIES = {
    "credential": (
        "api",
        "auth",
        "authorization",
        "bearer",
        "credential",
        "key",
        "password",
        "pwd",
        "secret",
        "token",
    ),
    "digest": (
        "checksum",
        "commit",
        "digest",
        "etag",
        "hash",
        "id",
        "integrity",
        "lock",
        "revision",
        "sha",
        "uuid",
    ),
    "example": (
        "changeme",
        "demo",
        "docs",
        "dummy",
        "example",
        "fixtures",
        "placeholder",
        "sample",
        "test",
        "tests",
    ),
    "deployment": (
        "config",
        "deploy",
        "env",
        "ini",
        "prod",
        "production",
        "properties",
        "settings",
        "yaml",
        "yml",
    ),
}

_SHORTEST_WORD, _LONGEST_WORD = 4, 20
_WHOLE_WORD_PATTERN = rf"\b[A-Za-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}\b"
_NUM_CHAR_CLASSES = 4
_WORD_HASH_BUCKETS = 32
_FINDING_SCHEMA = "doc_id bigint, version int, start int, length int, rule string, value string, before string, after string"


def build_corpus_dictionary(documents: DataFrame) -> DataFrame:
    """Return each lowercased ``word`` of 4 to 20 ASCII letters in the corpus, with its ``count``.

    Words in ``WORD_FAMILIES`` are always included, with an infinite count.
    """
    words = documents.select(
        explode(regexp_extract_all("text", lit(_WHOLE_WORD_PATTERN), 0)).alias("word")
    )
    keywords = documents.sparkSession.range(1).select(
        explode(lit(sorted(set().union(*WORD_FAMILIES.values()))))
    )
    counts = words.select(lower("word"), lit(1.0)).union(
        keywords.withColumn("count", lit(math.inf))
    )
    return materialize(
        counts.toDF("word", "count").groupBy("word").agg(F.sum("count").alias("count")),
        "dictionary",
    )


@dataclass(frozen=True)
class SecretScanner:
    """Scans for secrets using a dictionary and a forest trained with it. Without a forest, flags every candidate."""

    dictionary: DataFrame
    forest: RandomForestClassificationModel | None = None

    @classmethod
    def train(
        cls, labelled: DataFrame, dictionary: DataFrame, max_findings: int = 10_000
    ) -> SecretScanner:
        """Fit the random forest on findings with ``value``, ``before``, ``after``, ``path`` and an ``is_secret`` label.

        The output of ``scan`` has these columns. Up to ``max_findings`` distinct findings are sampled by hash.
        Rows with a null value or label are skipped. No forest is trained unless the sample contains both classes.
        """
        columns = ("value", "before", "after", "path", "is_secret")
        valid = (
            labelled.select(*columns).dropna(subset=["value", "is_secret"]).distinct()
        )

        with ScratchDir(labelled.sparkSession, "secret-forest") as scratch:
            sampling_score = 1 / (shiftrightunsigned(xxhash64(*columns), 11) + 1)
            sample = top_n_by_score(
                valid.withColumn("luck", sampling_score), "luck", max_findings, scratch
            )
            sample = scratch.store(
                sample.withColumn("finding", monotonically_increasing_id())
            )
            if sample.select("is_secret").distinct().count() < 2:
                return cls(dictionary)
            # Bootstrap sampling picks rows by position, so row order must not depend on the joins.
            ordered = (
                scratch.store(_with_features(sample, dictionary))
                .repartition(1)
                .sortWithinPartitions("finding")
            )
            examples = ordered.select(
                "features", col("is_secret").cast("double").alias("label")
            )
            classifier = RandomForestClassifier(
                numTrees=40, maxDepth=9, featureSubsetStrategy="onethird", seed=0
            )
            return cls(
                dictionary,
                classifier.fit(
                    examples.withColumn("features", array_to_vector("features"))
                ),
            )

    def scan(
        self, documents: DataFrame, path_col: str = "source", threshold: float = 0.5
    ) -> DataFrame:
        """Scan each document's full ``text`` and return one row per candidate. ``path_col`` names the path column.

        The output has ``doc_id``, ``version`` (the text's hash), zero-based ``start`` and ``length`` in code points,
        ``rule``, ``value``, its ``before`` and ``after`` context, ``path``, the predicted ``probability``, and
        ``is_secret`` (probability at least ``threshold``). Values are in plaintext, so secure the result like the
        corpus. The same applies to the checkpoint directory, which holds the candidates until the application ends.

        Null or empty text yields no candidates, and a null path yields no path words. Candidates nested in another
        are dropped; for identical spans, the first match in ``RULES`` takes precedence. All rows are scanned,
        including duplicates and rows with a null id. Other columns are ignored.
        """

        def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches):
                yield from _scan_chunk(chunk)

        texts = documents.select(
            col("doc_id").cast("long"),
            F.hash("text"),
            col(path_col).cast("string"),
            "text",
        )
        schema = f"{_FINDING_SCHEMA}, path string"
        findings = texts.toDF("doc_id", "version", "path", "text").transform(
            map_wide, scan_batches, schema
        )
        if self.forest is None:
            scored = findings.withColumn("probability", lit(1.0))
        else:
            with_ids = materialize(
                findings.withColumn("finding", monotonically_increasing_id()),
                "candidates",
            )
            featurized = _with_features(with_ids, self.dictionary)
            scored = self.forest.transform(
                featurized.withColumn("features", array_to_vector("features"))
            )
            scored = scored.withColumn("probability", vector_to_array("probability")[1])
        is_secret = (col("probability") >= threshold).alias("is_secret")
        return scored.select(*findings.columns, "probability", is_secret)


def redact(
    documents: DataFrame, findings: DataFrame, mask: str = "[SECRET]"
) -> DataFrame:
    """Return all ``documents``, replacing findings flagged as secrets with ``mask``. Overlapping spans are merged."""

    @pandas_udf("string")
    def mask_secrets(texts: pd.Series, span_lists: pd.Series) -> pd.Series:
        return texts.combine(
            span_lists,
            lambda text, spans: (
                text if spans is None else _mask_spans(text, spans, mask)
            ),
        )

    keys = {"doc_id": col("doc_id").cast("long"), "version": F.hash("text")}
    spans_agg = sort_array(collect_set(array("start", "length"))).alias("spans")
    joined, struct_col = left_join_as_struct(
        documents, findings.where("is_secret").groupBy(*keys).agg(spans_agg), keys
    )
    return joined.withColumn(
        "text", mask_secrets("text", col(struct_col)["spans"])
    ).drop(struct_col)


def features(finding: dict, dictionary: frozenset[str]) -> list[float]:
    """Build the feature vector for a finding."""
    value = finding["value"]
    before = (finding["before"] or "")[-CONTEXT_CHARS:]
    after = (finding["after"] or "")[:CONTEXT_CHARS]
    path_words = _split_words(finding["path"] or "")
    words_before = _split_words(before)[-3:]
    words_after = _split_words(after)[:3]
    is_assignment = before.rstrip(" \"'").endswith((":", "=", "=>"))
    return [
        float(feature)
        for group in (
            [
                len(value),
                _entropy(value),
                _dictionary_coverage(value.lower(), dictionary),
                is_assignment,
            ],
            _transition_features(value),
            *map(
                _word_family_features,
                (path_words, words_before, words_after, _split_words(value)),
            ),
            *map(_hashed_word_features, (path_words, words_before[-1:])),
        )
        for feature in group
    ]


def _with_features(findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``features`` to materialized rows with a unique ``finding`` id, joining their substrings to the dictionary.

    A purely alphabetic secret ends up in the corpus dictionary, so a word counts only if it also occurs elsewhere.
    """

    def explode_substrings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        substrings = (
            (row["finding"], *substring)
            for row in rows
            for substring in _iter_substrings(row["value"])
        )
        while chunk := list(islice(substrings, 10_000)):
            yield pa.record_batch(
                list(map(pa.array, zip(*chunk))), names=["finding", "word", "own"]
            )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [
                features(finding, frozenset(finding["words"] or ()))
                for finding in batch.to_pylist()
            ]
            yield batch.drop_columns("words").append_column(
                "features", pa.array(vectors, pa.list_(pa.float64()))
            )

    substrings = findings.select("finding", "value").transform(
        map_wide, explode_substrings, "finding bigint, word string, own bigint"
    )
    matches = lookup_join(substrings, dictionary, "word", "inner").where(
        col("count") > col("own")
    )
    with_words = findings.join(
        matches.groupBy("finding").agg(collect_set("word").alias("words")),
        "finding",
        "left",
    )
    schema = (
        with_words.drop("words")
        .withColumn("features", lit(None).cast("array<double>"))
        .schema
    )
    return with_words.transform(map_wide, featurize, schema)


def _iter_substrings(value: str) -> Iterator[tuple[str, int]]:
    """Yield each substring that could be a dictionary word, with its whole-word count in ``value``."""
    word_counts = Counter(
        word.lower() for word in re.findall(_WHOLE_WORD_PATTERN, value)
    )
    for run in re.findall(f"[a-z]{{{_SHORTEST_WORD},}}", value.lower()):
        for start in range(len(run)):
            for end in range(
                start + _SHORTEST_WORD, min(start + _LONGEST_WORD, len(run)) + 1
            ):
                yield run[start:end], word_counts.get(run[start:end], 0)


def _scan_chunk(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    may_match = {
        name: pc.match_substring_regex(chunk["text"], regex).to_pylist()
        for name, (regex, _) in RULES.items()
    }
    row_indices, candidates = [], []
    for row_idx, path in enumerate(chunk["path"].to_pylist()):
        if rules := [name for name in RULES if may_match[name][row_idx]]:
            for candidate in _find_candidates(chunk["text"][row_idx].as_py(), rules):
                row_indices.append(row_idx)
                candidates.append(candidate | {"path": path})
    if candidates:
        fields = [(name, pa.int32()) for name in ("start", "length")]
        fields += [
            (name, pa.string()) for name in ("rule", "value", "before", "after", "path")
        ]
        details = pa.RecordBatch.from_pylist(candidates, pa.schema(fields))
        doc_keys = chunk.select(["doc_id", "version"]).take(row_indices)
        yield pa.record_batch(
            doc_keys.columns + details.columns,
            names=doc_keys.schema.names + details.schema.names,
        )


def _find_candidates(text: str, rules: list[str]) -> Iterator[dict]:
    spans = [
        (*match.span(1), name)
        for name in rules
        for match in re.finditer(RULES[name][1], text)
    ]
    max_end = 0
    for start, end, name in sorted(spans, key=lambda span: (span[0], -span[1])):
        if end > max_end:
            max_end = end
            context = {
                "before": text[max(start - CONTEXT_CHARS, 0) : start],
                "after": text[end : end + CONTEXT_CHARS],
            }
            yield {
                "start": start,
                "length": end - start,
                "rule": name,
                "value": text[start:end],
                **context,
            }


def _mask_spans(text: str, spans: list[tuple[int, int]], mask: str) -> str:
    parts, cursor = [], 0
    for start, length in spans:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, start + length)
    return "".join(parts) + text[cursor:]


def _split_words(text: str) -> list[str]:
    return [word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", text)]


def _entropy(value: str) -> float:
    return -sum(
        count / len(value) * math.log2(count / len(value))
        for count in Counter(value).values()
    )


def _dictionary_coverage(value: str, dictionary: frozenset[str]) -> float:
    """Return the fraction of characters covered by at least one dictionary word."""
    covered = set()
    for run in re.finditer(f"[a-z]{{{_SHORTEST_WORD},}}", value):
        for start in range(*run.span()):
            ends = range(
                min(start + _LONGEST_WORD, run.end()), start + _SHORTEST_WORD - 1, -1
            )
            covered.update(
                range(
                    start,
                    next(
                        (end for end in ends if value[start:end] in dictionary), start
                    ),
                )
            )
    return len(covered) / max(len(value), 1)


def _transition_features(value: str) -> list[float]:
    """Return the rates of class transitions (lower, upper, digit, other), then of repeats and sequences like abc."""
    char_classes = [
        char.islower() + 2 * char.isupper() + 3 * char.isdigit() for char in value
    ]
    transitions = Counter(
        prev * _NUM_CHAR_CLASSES + curr for prev, curr in pairwise(char_classes)
    )
    deltas = Counter(ord(curr) - ord(prev) for prev, curr in pairwise(value))
    counts = [
        *(transitions[pair] for pair in range(_NUM_CHAR_CLASSES**2)),
        deltas[0],
        deltas[1],
    ]
    return [count / max(len(value) - 1, 1) for count in counts]


def _word_family_features(words: list[str]) -> list[bool]:
    return [any(word in family for word in words) for family in WORD_FAMILIES.values()]


def _hashed_word_features(words: list[str]) -> list[bool]:
    """Apply feature hashing so the classifier can learn predictive words missing from ``WORD_FAMILIES``."""
    active_buckets = {zlib.crc32(word.encode()) % _WORD_HASH_BUCKETS for word in words}
    return [bucket in active_buckets for bucket in range(_WORD_HASH_BUCKETS)]
