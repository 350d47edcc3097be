import random
from fractions import Fraction

import pytest

from tests.llm.corpus import (
    generate_text,
    replace_random_words,
    run_reference_sql,
    brute_force_components,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_dir
from voltmart.llm.jaccard import drop_near_duplicates, jaccard_components
from voltmart.llm.queries import near_duplicate_groups


def brute_force_jaccard_components(rows, width, threshold):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    def is_similar(a, b):
        return shingles[a] and len(shingles[a] & shingles[b]) >= Fraction(
            str(threshold)
        ) * len(shingles[a] | shingles[b])

    return sorted(
        (doc_id, len(shingles[doc_id]), label)
        for doc_id, label in brute_force_components(shingles, is_similar).items()
    )


def make_near_duplicate_corpus():
    """Build large duplicate clusters, edit chains and nested texts near the thresholds and size band boundaries."""
    cluster_text = generate_text("flood", 140)
    shared_prefix = generate_text("passage", 90)
    chain_text = generate_text("chain", 260)
    texts = [cluster_text] * 40 + [
        replace_random_words(cluster_text, 1 + i % 5, i) for i in range(90)
    ]
    texts += [f"{shared_prefix} {generate_text(i, i)}" for i in range(1, 40)]
    for step in range(25):
        texts.append(chain_text := replace_random_words(chain_text, 3 + step % 4, step))
    unique_words = [f"w{i}" for i in range(300)]
    sizes = (1, 2, 3, 4, 8, 9, 11, 12, 20, 22, 24, 29, 62, 68, 120, 133, 250, 300)
    texts += [" ".join(unique_words[:size]) for size in sizes]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "Ab CD",
        "ab\x0bcd ",
        "É",
        "é",
        "a b",
        "a b",
        "la " * 500,
        "la " * 7,
    ]
    texts += [
        long_text := generate_text("long", 60_000),
        replace_random_words(long_text, 500, "long"),
        "x" * 300_000,
    ]
    doc_ids = random.Random(1).sample(range(-(2**62), 2**62, 2**40), len(texts))
    return list(zip(doc_ids, texts))


@pytest.mark.parametrize(
    ("width", "threshold", "part_items"), [(3, 0.9, 256), (5, 0.8, 6), (1, 0.4, 16)]
)
def test_components_match_brute_force(spark, width, threshold, part_items):
    rows = make_near_duplicate_corpus()
    components = jaccard_components(
        with_conflicting_columns(table(spark, rows), "key", "size", "node"),
        width,
        threshold,
        part_items,
    )
    assert sorted(map(tuple, components.collect())) == brute_force_jaccard_components(
        rows, width, threshold
    )


def test_keeps_one_document_per_component(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (7, text),
        (3, replace_random_words(text, 2, 0)),
        (9, text),
        (4, other_text),
        (4, other_text),
        (4, "short"),
        (5, other_text),
    ]
    rows += [(None, text), (1, None), (2, None)]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(table(spark, rows), "place", "component_id")
    ).collect()
    assert {row.doc_id: row.text for row in deduplicated} == {
        3: rows[1][1],
        4: other_text,
        None: text,
        1: None,
        2: None,
    }
    assert [row[2:] for row in deduplicated] == [("mine", "mine")] * 5


def test_empty_input(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []


def test_near_duplicate_groups_match_reference_sql(spark):
    input_dir = data_dir("sf0.01")
    assert_rows_equal(
        near_duplicate_groups(spark, input_dir),
        run_reference_sql("near_duplicate_groups", input_dir),
    )
