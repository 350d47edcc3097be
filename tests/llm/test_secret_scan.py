"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import random
import string
from itertools import islice, product

import pytest

from tests.llm.corpus import generate_text, table, with_conflicting_columns, words
from voltmart.llm.secret_scan import (
    SecretScanner,
    _with_features,
    build_corpus_dictionary,
    features,
    redact,
)

LABELLED_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
FILE_SCHEMA = "doc_id bigint, text string, source string"


def finding(seed):
    """Generate a labelled finding.

    Each false positive differs from a secret in one feature: variable name, path, dictionary words,
    character transitions or length.
    """
    rng = random.Random(seed)
    random_token = "7" + "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
    )
    value, variable_name, path, is_secret = rng.choice(
        [
            *[
                (
                    random_token,
                    rng.choice(["token", "api_key", "password"]),
                    "app/main.py",
                    True,
                )
            ]
            * 3,
            (
                random_token,
                rng.choice(["checksum", "request_id"]),
                "app/main.py",
                False,
            ),
            (random_token, "token", "tests/fixtures.py", False),
            (
                "".join(map(str.title, words(rng.randrange(20), 4))),
                "token",
                "app/main.py",
                False,
            ),
            (rng.choice("xyz0") * len(random_token), "token", "app/main.py", False),
            (random_token * 20, "token", "app/main.py", False),
        ]
    )
    return (
        value,
        f'{generate_text(seed, 5)} {variable_name} = "',
        f'" {generate_text(-seed, 5)}',
        path,
        is_secret,
    )


@pytest.fixture(scope="module")
def scanner(spark):
    dictionary = build_corpus_dictionary(
        table(spark, [(seed, generate_text(seed, 4)) for seed in range(20)])
    )
    training_rows = [
        *map(finding, range(600)),
        (None, "", "", "", True),
        ("unlabelled", None, None, None, None),
    ]
    return SecretScanner.train(table(spark, training_rows, LABELLED_SCHEMA), dictionary)


def test_accuracy_on_held_out_findings(spark, scanner):
    held_out = {seed: finding(seed) for seed in range(1000, 1400)}
    rows = [
        (seed, before + value + after, path)
        for seed, (value, before, after, path, _) in held_out.items()
    ]
    findings = scanner.scan(table(spark, rows, FILE_SCHEMA)).collect()
    assert sorted((row.doc_id, row.value) for row in findings) == [
        (seed, example[0]) for seed, example in held_out.items()
    ]
    assert sum(
        row.is_secret == held_out[row.doc_id][-1] for row in findings
    ) >= 0.97 * len(findings)


def test_feature_extraction():
    length, entropy, coverage, is_assignment, *transitions = features(
        {"value": "Word1234", "before": "key: '", "after": None, "path": None},
        frozenset({"word"}),
    )
    assert (length, entropy, coverage, is_assignment) == (8, 3, 0.5, 1)
    assert sum(transitions[:16]) == pytest.approx(1) and transitions[16:18] == [
        0,
        3 / 7,
    ]


def test_dictionary_coverage_includes_rare_words_but_excludes_self_matches(spark):
    common_text = " ".join(
        map("".join, islice(product("bcdfghjklmnpqrst", repeat=4), 60_000))
    )
    dictionary = build_corpus_dictionary(
        table(spark, enumerate([common_text, common_text, "Zeugma and pwd=XoQuZaWiYe"]))
    )
    assert dictionary.filter("count <= 2").count() == 60_002
    expected_coverage = {
        "myZeugma12": 0.6,
        "XoQuZaWiYe": 0,
        "password": 1,
        "bbbb1234": 0.5,
    }
    rows = [
        (value, "", "", "", None, finding_id)
        for finding_id, value in enumerate(expected_coverage)
    ]
    features_df = _with_features(
        table(spark, rows, f"{LABELLED_SCHEMA}, finding bigint"), dictionary
    )
    assert {
        row.value: row.features[2] for row in features_df.collect()
    } == expected_coverage


def test_edge_case_rows_are_scanned_and_redacted(spark):
    private_key = "QUJD" * 12 + "\n" + "REVG" * 4
    templates = {
        1: ("😀 é PASSWORD: {} and more", "hunter2!", "assignment"),
        2: ("see db://me:{}@host/x", "s3same", "url_password"),
        3: (
            "-----BEGIN RSA PRIVATE KEY-----\n{}\n-----END RSA PRIVATE KEY-----",
            private_key,
            "private_key",
        ),
        None: (generate_text("long", 100_000) + " {}", "q8Zr" * 6, "opaque_run"),
    }
    rows = [
        (doc_id, text.format(value), None)
        for doc_id, (text, value, _) in templates.items()
    ]
    clean_rows = [
        (4, None, None),
        (5, "", ""),
        (6, "incomprehensibilities of 2024: none", "a"),
    ]
    documents = with_conflicting_columns(
        table(spark, [*rows, rows[0], *clean_rows], FILE_SCHEMA),
        "features",
        "version",
        "path",
    )
    untrained_scanner = SecretScanner.train(
        table(spark, [], LABELLED_SCHEMA), table(spark, [], "word string, count double")
    )
    findings = untrained_scanner.scan(documents)
    assert findings.count() == 5
    assert {
        row.doc_id: (row.start, row.length, row.value, row.rule)
        for row in findings.collect()
    } == {
        doc_id: (text.index("{}"), len(value), value, rule)
        for doc_id, (text, value, rule) in templates.items()
    }
    redacted = redact(documents, findings, "***")
    assert redacted.columns == documents.columns and redacted.count() == 8
    expected = {
        doc_id: text.format("***") for doc_id, (text, _, _) in templates.items()
    } | {row[0]: row[1] for row in clean_rows}
    assert {row.doc_id: row.text for row in redacted.collect()} == expected


def test_empty_input(spark, scanner):
    documents = table(spark, [], FILE_SCHEMA)
    assert "password" in {
        row.word for row in build_corpus_dictionary(documents).collect()
    }
    assert redact(documents, scanner.scan(documents)).collect() == []
