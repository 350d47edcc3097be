"""Language identification that combines the text with signals from its markup, URL and host.

The posterior of a language is the product of four terms:

- the likelihood of the text under a naive Bayes model of byte trigrams, trained from labelled documents;
- the likelihood of the declared language, which is assumed to be correct with a given probability;
- the likelihood of the top-level domain (TLD), likewise, if it belongs to a country with one main language;
- the host prior: the languages of the host's other texts, smoothed towards those of its domain, TLD and the corpus.

The text likelihood dominates for long texts, while the other terms resolve short and ambiguous ones. An extra class
with a uniform trigram distribution captures texts in none of the model's languages.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    create_map,
    element_at,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, DoubleType, StructType

from voltmart.functions.names import quote
from voltmart.llm.addresses import extract_domain, extract_host, extract_tld
from voltmart.llm.arrays import flatten_utf8, iter_text_chunks
from voltmart.llm.rows import left_join_as_struct, with_column_computed_once, map_wide
from voltmart.operators.joins import broadcast_if_small, lookup_join
from voltmart.scratch import materialize

UNDETERMINED = "und"
# Keep chunks small: trigram hashing allocates several array elements per byte of text.
_CHUNK_BYTES = 2**18

# Country-code TLDs, keyed by the language that most of their sites are written in.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe", "uy"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

_HASH_BUCKETS = 2**16
# Each byte appears in three trigrams, which naive Bayes would count as three independent observations.
_TRIGRAM_OVERLAP = 3
# Votes for host priors are scaled to integers so that their sums don't depend on row order.
_VOTE_SCALE = 10_000
_NON_CONTENT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<[^<>]*>|&#?\w{1,32};"
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([\w-]+)"""
_META_LANG_PATTERN = (
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([\w-]+)"""
)


@dataclass(frozen=True)
class TextModel:
    """Log-likelihood ratios against a uniform distribution, per language and trigram hash bucket."""

    languages: tuple[str, ...]
    log_odds: np.ndarray


@dataclass(frozen=True)
class EvidenceWeights:
    """The weight given to each kind of evidence.

    ``declared`` and ``suffix`` are the probabilities that the hint is informative rather than random. ``smoothing`` is
    the pseudo-count, in texts, given to the parent level's prior. ``host`` is the probability that a text follows its
    host prior at all, which lets an unambiguous text override any host.
    """

    declared: float = 0.9
    suffix: float = 0.7
    smoothing: float = 5.0
    host: float = 0.98


def train_text_model(documents: DataFrame) -> TextModel:
    """Train a model on the trigram counts of ``text`` for every ``lang`` label, however rare.

    Rows without a label or text are ignored. The model takes 256 kB per language, regardless of corpus size.
    """
    labelled_df = documents.select(
        _primary_language_subtag(col("lang")).alias("lang"), "text"
    )
    languages = tuple(
        sorted(
            row.lang for row in labelled_df.select("lang").dropna().distinct().collect()
        )
    )

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(languages) * _HASH_BUCKETS, np.int64)
        for chunk in iter_text_chunks(batches, chunk_bytes=_CHUNK_BYTES):
            buckets, offsets = _hash_trigrams(chunk["text"])
            language_ids = (
                pc.index_in(chunk["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.int64)
            )
            np.add.at(
                totals,
                np.repeat(language_ids * _HASH_BUCKETS, np.diff(offsets)) + buckets,
                1,
            )
        yield pa.record_batch({"cell": np.flatnonzero(totals), "n": totals[totals > 0]})

    partial_counts_df = labelled_df.filter(col("lang").isin(*languages)).transform(
        map_wide, count_trigrams, "cell bigint, n bigint"
    )
    bucket_counts = (
        partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros((len(languages), _HASH_BUCKETS))
    counts.flat[bucket_counts["cell"].to_numpy()] = bucket_counts["n"].to_numpy()
    # Witten-Bell smoothing: the more distinct trigrams a language has, the more likely an unseen one is.
    n_distinct = np.count_nonzero(counts, axis=1, keepdims=True) + 1
    odds = (counts * _HASH_BUCKETS + n_distinct) / (
        counts.sum(axis=1, keepdims=True) + n_distinct
    )
    return TextModel(languages, np.log(odds).astype(np.float32))


def page_evidence(html: Column, url: Column) -> list[Column]:
    """Extract a web page's ``text`` (without scripts, menus and footers), ``declared`` language and ``host``."""
    declared = (
        nullif(regexp_extract(html, pattern, 1), lit(""))
        for pattern in (_HTML_LANG_PATTERN, _META_LANG_PATTERN)
    )
    text = regexp_replace(html, _NON_CONTENT_PATTERN, " ")
    return [
        text.alias("text"),
        coalesce(*declared).alias("declared"),
        extract_host(url).alias("host"),
    ]


def document_evidence() -> list[Column]:
    """Return evidence columns for a plain document: ``text``, ``lang`` as ``declared`` and ``source`` as ``host``."""
    return [col("text"), col("lang").alias("declared"), col("source").alias("host")]


def identify_languages(
    df: DataFrame,
    model: TextModel,
    keys: Sequence[str] = ("doc_id",),
    min_confidence: float = 0.65,
    weights: EvidenceWeights = EvidenceWeights(),
) -> DataFrame:
    """Predict the language of each row from its ``text``, ``declared`` language and ``host``.

    Returns one row per input row: its ``keys``, ``language``, that language's posterior as ``confidence``, the
    ``text_language`` predicted from the text alone, and ``accepted``: whether the language is one of the model's and
    reaches ``min_confidence``.

    Null hints are ignored, and rows without a host use the corpus prior. A text that is null or has no letters is
    ``und`` with confidence 0. Texts are never truncated. Ties are broken alphabetically by language. Duplicate rows
    get the same result and each contributes to its host prior. Other columns are ignored.
    """
    classes = [*model.languages, UNDETERMINED]
    key_struct = struct(*map(quote, keys)).alias("identity")
    declared = _primary_language_subtag(col("declared")).alias("declared")
    scored_df = _score_texts(df.select(key_struct, "text", declared, "host"), model)
    vote_weight = col("worded").cast("int") * _VOTE_SCALE
    own_votes = transform(
        "by_text", lambda prob: F.round(prob * vote_weight).cast("long")
    )
    scored_df = materialize(
        scored_df.withColumn("own_votes", own_votes), "language-evidence"
    )

    tld_languages = [
        lit(x)
        for language, tlds in COUNTRY_SUFFIXES.items()
        for tld in tlds
        for x in (tld, language)
    ]
    tld_hint = try_element_at(create_map(*tld_languages), extract_tld(col("host")))
    evidence_df = _with_host_priors(scored_df, len(classes), weights).withColumn(
        "by_suffix", tld_hint
    )
    class_scores = (
        col("by_text")[i]
        * col("prior")[i]
        * _hint_likelihood(col("declared"), language, model, weights.declared)
        * _hint_likelihood(col("by_suffix"), language, model, weights.suffix)
        for i, language in enumerate(classes)
    )

    def predict_language(scores_col: str) -> Column:
        language = element_at(
            lit(classes), array_position(scores_col, array_max(scores_col)).cast("int")
        )
        return when(col("worded"), language).otherwise(UNDETERMINED)

    posterior = array_max("weights") / aggregate(
        "weights", lit(0.0), lambda acc, score: acc + score
    )
    predictions_df = with_column_computed_once(
        evidence_df, "weights", array(*class_scores)
    ).select(
        "identity",
        predict_language("weights").alias("language"),
        when(col("worded"), posterior).otherwise(0.0).alias("confidence"),
        predict_language("by_text").alias("text_language"),
    )
    is_accepted = (col("language") != UNDETERMINED) & (
        col("confidence") >= min_confidence
    )
    return predictions_df.select(
        "identity.*",
        "language",
        "confidence",
        "text_language",
        is_accepted.alias("accepted"),
    )


def filter_by_language(
    documents: DataFrame,
    model: TextModel,
    wanted: Sequence[str] | None = None,
    min_confidence: float = 0.65,
) -> DataFrame:
    """Keep documents that ``identify_languages`` accepts, in a ``wanted`` language if given, and correct ``lang``.

    All other columns pass through. Only the rejections and corrections are joined back to the documents.
    """
    join_keys = {
        "doc_id": col("doc_id"),
        "version": xxhash64(to_json(struct("lang", "source")), "text"),
    }
    evidence_df = documents.select(
        *(expr.alias(name) for name, expr in join_keys.items()),
        "lang",
        *document_evidence(),
    )
    predictions_df = identify_languages(
        evidence_df, model, [*join_keys, "lang"], min_confidence
    )
    if wanted is not None:
        predictions_df = predictions_df.withColumn(
            "accepted", col("accepted") & col("language").isin(*wanted)
        )
    changes_df = predictions_df.filter("not (accepted and language <=> lang)").select(
        *join_keys, "language", "accepted"
    )
    joined_df, change_col = left_join_as_struct(
        documents, changes_df.distinct(), join_keys
    )
    accepted_df = joined_df.filter(coalesce(col(change_col)["accepted"], lit(True)))
    return accepted_df.withColumn(
        "lang", coalesce(col(change_col)["language"], "lang")
    ).drop(change_col)


def _primary_language_subtag(tag: Column) -> Column:
    """Extract the lowercase primary subtag (``en`` for ``EN-us``), or null if the tag specifies no language."""
    primary = regexp_extract(lower(tag), r"^\s*([a-z]+)", 1)
    return when(~primary.isin("", UNDETERMINED), primary)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of every trigram centred on a letter byte, and each text's offset into that array."""
    data, offsets = flatten_utf8(pc.utf8_lower(texts))
    letters = np.insert(
        data * ((data >= 0x80) | (data - np.uint8(ord("a")) < 26)), offsets, 0
    ).astype(np.uint32)
    trigrams = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    centres = np.flatnonzero(letters[1:-1] > 0)
    buckets = trigrams[centres] * np.uint32(0x9E3779B1) >> 16
    return buckets.astype(np.int64), np.searchsorted(
        centres, offsets + np.arange(len(offsets))
    )


def _score_texts(df: DataFrame, model: TextModel) -> DataFrame:
    """Replace ``text`` with ``worded`` (whether it has letters) and ``by_text`` (text-only class probabilities)."""
    log_odds_bc = df.sparkSession.sparkContext.broadcast(model.log_odds)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, chunk_bytes=_CHUNK_BYTES):
            buckets, offsets = _hash_trigrams(chunk["text"])
            has_letters = np.diff(offsets) > 0
            scores = np.zeros((len(chunk), len(log_odds_bc.value) + 1))
            for language_id, log_odds in enumerate(log_odds_bc.value):
                scores[has_letters, language_id] = (
                    np.add.reduceat(log_odds[buckets], offsets[:-1][has_letters])
                    / _TRIGRAM_OVERLAP
                )
            likelihoods = np.exp(scores - scores.max(axis=1, keepdims=True))
            probs = pa.array(list(likelihoods / likelihoods.sum(axis=1, keepdims=True)))
            yield chunk.drop_columns("text").append_column(
                "worded", pa.array(has_letters)
            ).append_column("by_text", probs)

    schema = (
        StructType(list(df.drop("text").schema))
        .add("worded", "boolean")
        .add("by_text", ArrayType(DoubleType()))
    )
    return df.transform(map_wide, score_batches, schema)


def _with_host_priors(
    scored_df: DataFrame, n_classes: int, weights: EvidenceWeights
) -> DataFrame:
    """Add a ``prior`` column, smoothed hierarchically over corpus, TLD, domain and host.

    Each level excludes the texts of the next narrower one, so no text contributes to its own prior.
    """

    def sum_votes(votes_col: str) -> Column:
        return array(
            *(coalesce(F.sum(col(votes_col)[i]), lit(0)) for i in range(n_classes))
        )

    hosts_df = scored_df.groupBy("host").agg(sum_votes("own_votes").alias("host_votes"))
    hosts_df = hosts_df.withColumns(
        {"domain": extract_domain(col("host")), "suffix": extract_tld(col("host"))}
    )
    levels_df = hosts_df = materialize(hosts_df, "language-hosts")
    corpus_votes = hosts_df.agg(sum_votes("host_votes")).first()[0]
    for level in ("domain", "suffix"):
        levels_df = lookup_join(
            levels_df,
            hosts_df.groupBy(level).agg(
                sum_votes("host_votes").alias(f"{level}_votes")
            ),
            level,
        )
    joined_df = lookup_join(
        scored_df, broadcast_if_small(levels_df.drop("domain", "suffix")), "host"
    )

    def smooth_prior(parent_prior: Column, votes: Column) -> Column:
        pseudo_count = weights.smoothing * _VOTE_SCALE
        return aggregate(
            votes,
            lit(float(pseudo_count)),
            lambda acc, vote: acc + vote,
            lambda total: zip_with(
                votes,
                parent_prior,
                lambda vote, prob: (vote + pseudo_count * prob) / total,
            ),
        )

    vote_cols = ["suffix_votes", "domain_votes", "host_votes", "own_votes"]
    level_votes = [
        lit(corpus_votes).cast("array<long>"),
        *(coalesce(*vote_cols[start:]) for start in range(len(vote_cols))),
    ]
    exclusive_votes = array(
        *(
            zip_with(outer, inner, lambda a, b: a - b)
            for outer, inner in zip(level_votes, level_votes[1:])
        )
    )
    prior = aggregate(
        exclusive_votes,
        lit([1 / n_classes] * n_classes).cast("array<double>"),
        smooth_prior,
    )
    return joined_df.withColumn(
        "prior",
        transform(
            prior, lambda prob: weights.host * prob + (1 - weights.host) / n_classes
        ),
    )


def _hint_likelihood(
    hint: Column, language: str, model: TextModel, reliability: float
) -> Column:
    """Return the likelihood of ``hint`` given ``language``. Hints for languages outside the model count as ``und``."""
    is_match = (
        ~hint.isin(*model.languages) if language == UNDETERMINED else hint == language
    )
    return when(is_match, reliability).otherwise(0.0) + (1 - reliability) / (
        len(model.languages) + 1
    )
