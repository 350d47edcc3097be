import math
from collections import Counter

import pytest
import regex
from pyspark.sql.functions import col, lit

from tests.llm.corpus import generate_text, table, with_conflicting_columns
from voltmart.llm.fingerprints import (
    format_signatures,
    build_idf_lexicon,
    imatch_fingerprints,
    signature_similarity,
)

IDF_RANGE = (1.5, 4.0)
TEXT = generate_text("text", 400)
ROWS = [(i, f"the {generate_text(i, 300)}") for i in range(100)] + [
    (100, TEXT),
    (101, TEXT),
    (102, f"The, {' '.join(reversed(TEXT.upper().split()))} misprint!"),
    (103, f"{TEXT[: 2 * len(TEXT) // 3]} {generate_text('end', 130)}"),
    (104, None),
    (105, ""),
    (106, "unheard of"),
    (107, "never seen"),
    (108, generate_text("long", 50_000, "es")),
    (None, TEXT),
    (100, TEXT),
]


def extract_terms(text):
    return frozenset(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


@pytest.fixture(scope="module")
def lexicon():
    doc_frequencies = Counter(term for _, text in ROWS for term in extract_terms(text))
    return {
        term
        for term, count in doc_frequencies.items()
        if IDF_RANGE[0] <= math.log(len(ROWS) / count) <= IDF_RANGE[1]
    }


@pytest.fixture(scope="module")
def fingerprints(spark):
    documents = with_conflicting_columns(
        table(spark, ROWS), "term", "terms", "code", "signatures"
    )
    return imatch_fingerprints(documents, build_idf_lexicon(documents, *IDF_RANGE))


def test_lexicon_matches_terms_in_idf_range(spark, lexicon):
    assert {
        row.term for row in build_idf_lexicon(table(spark, ROWS), *IDF_RANGE).collect()
    } == lexicon


def test_fingerprints_match_iff_retained_terms_match(fingerprints, lexicon):
    rows = fingerprints.select("doc_id", format_signatures(col("signatures"))).collect()
    signatures = dict(rows)
    retained_terms = {
        doc_id: (
            extract_terms(text) & lexicon
            if len(extract_terms(text) & lexicon) >= 5
            else extract_terms(text)
        )
        for doc_id, text in ROWS
    }
    assert len(rows) == len(retained_terms)
    assert all(
        (signatures[a] == signatures[b]) == (retained_terms[a] == retained_terms[b])
        for a in retained_terms
        for b in retained_terms
    )
    assert (
        signatures[100] == signatures[102] == signatures[None]
        and signatures[104] == signatures[105]
        and signatures[106] != signatures[107]
    )


def test_signature_similarity_detects_heavily_edited_copy(fingerprints):
    original_signatures = fingerprints.where("doc_id = 100").first().signatures
    similarities = dict(
        fingerprints.select(
            "doc_id", signature_similarity(col("signatures"), lit(original_signatures))
        ).collect()
    )
    assert similarities[101] == 1 and similarities[104] == 0
    assert (
        1
        > similarities[103]
        > 10 * sum(similarities[doc_id] for doc_id in range(100)) / 100
    )


def test_plan_has_no_python_udfs(fingerprints, capsys):
    fingerprints.explain()
    assert not regex.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_empty_input(spark):
    assert (
        imatch_fingerprints(
            table(spark, []), build_idf_lexicon(table(spark, []))
        ).collect()
        == []
    )
