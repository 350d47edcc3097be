import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    generate_text,
    replace_random_words,
    brute_force_components,
    table,
    with_conflicting_columns,
)
from voltmart.llm.edit_distance import (
    StringSlices,
    edit_distance,
    pairs_within_edits,
    within_edits,
)
from voltmart.llm.edit_join import link_similar_labels
from voltmart.llm.line_words import Normaliser
from voltmart.llm.lines import SimHash, dedup_lines, majority_bits, drop_duplicate_lines
from voltmart.scratch import ScratchDir

normalised_words = Normaliser().words


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("abé ", max_size=90), st.text("abé ", max_size=90))
def test_edit_distance(left, right):
    distance = reference_edit_distance(left, right)
    assert edit_distance(left, right) == distance
    assert within_edits(left, right, distance) and not within_edits(
        left, right, distance - 1
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    *[st.lists(st.sampled_from(["", "a", "an", "the"]), max_size=12).map(" ".join)] * 2
)
def test_word_level_edits_never_underestimate_distance(left, right):
    distance = reference_edit_distance(left, right)
    assert within_edits(left, right, distance) and not within_edits(
        left, right, distance - 1
    )


def test_normalisation():
    lines = pa.array(["  Ça VA,\ttrès  bien!\r", "--- ***", "ﬁn ２", "你好吗"])
    assert normalised_words(lines).joined().to_pylist() == [
        "ca va tres bien",
        "",
        "fin 2",
        "你 好 吗",
    ]


@settings(deadline=None, database=None, max_examples=100)
@given(st.lists(st.text(max_size=40), max_size=5))
def test_simhash_keys_are_invariant_to_line_order_and_normalisation(texts):
    words = normalised_words(pa.array(texts, pa.string()))
    lines = words.joined()
    keys = SimHash().keys(words)
    assert len(lines) == sum(text.count("\n") + 1 for text in texts)
    assert words.counts.tolist() == [len(line.split()) for line in lines.to_pylist()]
    assert words.pair_bytes().sum() == 2 * len(
        "".join(lines.to_pylist()).replace(" ", "").encode()
    )
    reversed_lines = pa.array(lines.to_pylist()[::-1], pa.string())
    assert (SimHash().keys(Normaliser().split(reversed_lines))[::-1] == keys).all()


@settings(deadline=None, database=None, max_examples=100)
@given(st.lists(st.text(max_size=20) | st.text("a-\n \r", max_size=20), max_size=5))
def test_normaliser_flags_lines_containing_words(texts):
    texts = pa.array(texts, pa.string())
    assert (
        Normaliser().worded(texts).tolist()
        == (normalised_words(texts).counts > 0).tolist()
    )


@pytest.mark.parametrize("longest", [3, 255, 256, 65_535, 65_536])
def test_majority_bits_match_per_bit_counts(longest):
    offsets = np.cumsum([0, 0, 1, 2, longest, longest, 0])
    hashes = np.random.default_rng(0).integers(0, 2**32, offsets[-1], np.uint32)
    hashes[-longest:] = 0xFFFF00FF
    segments = np.split(hashes, offsets[1:-1])
    expected = [
        sum(
            int(2 * (segment >> bit & 1).sum() > len(segment)) << bit
            for bit in range(32)
        )
        for segment in segments
    ]
    assert majority_bits(hashes, offsets).tolist() == expected


@pytest.mark.parametrize(
    ("length", "changes", "recall"),
    [(10, 1, 0.8), (20, 1, 0.99), (40, 2, 0.95), (100, 3, 0.95)],
)
def test_only_similar_lines_share_a_blocking_key(length, changes, recall):
    lines = [generate_text(seed, length) for seed in range(500)]
    edited = [replace_random_words(line, changes, line) for line in lines]
    keys, edited_keys = (
        SimHash().keys(normalised_words(pa.array(texts))) for texts in (lines, edited)
    )
    assert (keys == edited_keys).any(axis=1).mean() >= recall
    assert not (keys[1:] == keys[:-1]).any()


@pytest.mark.parametrize("part_items", [256, 5])
def test_removed_lines_match_brute_force(spark, part_items):
    rng = random.Random(0)
    base_lines = [generate_text(i, 12 + 4 * i) for i in range(6)]

    def generate_line(seed):
        return (
            generate_text(seed, 15)
            if rng.random() < 0.2
            else replace_random_words(rng.choice(base_lines), rng.randint(0, 4), seed)
        )

    documents = {
        doc_id: [generate_line((doc_id, line_no)) for line_no in range(4)]
        for doc_id in range(60)
    }
    line_ids = [(doc_id, line_no) for doc_id in documents for line_no in range(4)]
    words = normalised_words(
        pa.array([documents[doc_id][line_no] for doc_id, line_no in line_ids])
    )
    normalised_lines = dict(zip(line_ids, words.joined().to_pylist()))

    def is_similar(a, b):
        max_length = max(len(normalised_lines[a]), len(normalised_lines[b]))
        return (
            100 * edit_distance(normalised_lines[a], normalised_lines[b])
            <= 15 * max_length
        )

    representatives = brute_force_components(line_ids, is_similar)
    df = table(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in documents.items()]
    )
    result = dedup_lines(df, part_items=part_items).collect()
    assert {
        (row.doc_id, line_no) for row in result for line_no in row.removed_lines
    } == set(representatives) - set(representatives.values())
    for row in result:
        assert row.text == "\n".join(
            line
            for line_no, line in enumerate(documents[row.doc_id])
            if line_no not in row.removed_lines
        )


def add_typos(line, num_edits, rng):
    """Return the line with random character deletions, substitutions and insertions."""
    for _ in range(num_edits):
        pos = rng.randrange(len(line))
        line = (
            line[:pos] + rng.choice(["", "x", "ж" + line[pos]]) + line[pos + 1 :] or "x"
        )
    return line


def test_vectorised_edit_check_matches_exact_distance():
    def to_string_slices(texts):
        lengths = np.array(list(map(len, texts)))
        return StringSlices(
            np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"),
            lengths.cumsum() - lengths,
            lengths,
        )

    rng = random.Random(0)
    lines = [
        "".join(rng.choices("abx ", k=rng.choice([1, 5, 31, 32, 33, 64, 300])))
        for _ in range(1500)
    ]
    pairs = [
        sorted((line, add_typos(line, rng.randint(0, len(line)), rng)), key=len)
        for line in lines
    ]
    (shorter, longer), distances = map(to_string_slices, zip(*pairs)), np.array(
        [edit_distance(*pair) for pair in pairs]
    )
    assert pairs_within_edits(longer, shorter, distances).all()
    assert not pairs_within_edits(longer, shorter, distances - 1).any()


def brute_force_representatives(lines, min_similarity_percent=85):
    """Map each line index to the first index in its connected component, using only edit similarity."""

    def is_similar(a, b):
        max_edits = (
            (100 - min_similarity_percent) * max(len(lines[a]), len(lines[b])) // 100
        )
        return (
            abs(len(lines[a]) - len(lines[b])) <= max_edits
            and edit_distance(lines[a], lines[b]) <= max_edits
        )

    return brute_force_components(range(len(lines)), is_similar)


def assert_equals_brute_force(spark, lines):
    representatives = brute_force_representatives(
        normalised_words(pa.array(lines)).joined().to_pylist()
    )
    removed = {
        row.doc_id
        for row in dedup_lines(table(spark, enumerate(lines))).collect()
        if row.removed_lines
    }
    expected = set(representatives) - set(representatives.values())
    assert removed == expected, f"{len(removed)} of {len(expected)} removed"
    return removed


def test_detects_long_near_duplicates_with_scattered_edits(spark):
    rng, lines = random.Random(0), []
    for length in (20, 50, 100, 200, 300, 1000):
        for edit_percent in (3, 8, 14, 15, 16, 17, 25):
            line = generate_text((length, edit_percent), length)
            lines += [line, add_typos(line, len(line) * edit_percent // 100, rng)]
    assert 24 <= len(assert_equals_brute_force(spark, lines)) <= 36


def test_detects_short_near_duplicates(spark):
    rng = random.Random(0)
    lines = [
        "Page 12 of 40",
        "Page 13 of 40",
        "Copyright 2023",
        "Copyright 2024",
        "Page 1",
        "Page 2",
    ]
    for i in range(140):
        line = generate_text(i, 2 + i % 7)
        lines += [line, add_typos(line, len(line) * 15 // 100 + i % 2, rng)]
    assert assert_equals_brute_force(spark, lines) & set(range(6)) == {1, 3}


@pytest.mark.parametrize(
    ("percent", "part_chars"), [(85, 3000), (85, 2**20), (60, 8000)]
)
def test_components_are_independent_of_partition_size(spark, percent, part_chars):
    rng = random.Random(percent)
    lines = ["a", "b", "abcdef", "abcdefg", "a" * 17, "a" * 20]
    for i in range(70):
        line = generate_text(i, rng.choice([1, 2, 4, 9, 30, 100]))
        max_edits = len(line) * (100 - percent) // 100
        # Evenly spaced edits change the most q-grams; edits at one end shift the remaining q-grams furthest.
        evenly_edited = "".join(
            "x" if pos % 6 == 3 and pos // 6 < max_edits else char
            for pos, char in enumerate(line)
        )
        variants = [
            evenly_edited,
            line[max_edits:],
            line[max_edits + 1 :],
            "x" * max_edits + line,
            add_typos(line, max_edits + 1, rng),
        ]
        lines += [line, variants[i % 5]]
    with ScratchDir(spark, "test") as scratch:
        df = table(spark, enumerate(lines), "label bigint, line string")
        edges = set(
            map(
                frozenset,
                link_similar_labels(df, percent / 100, scratch, part_chars).collect(),
            )
        )
    assert brute_force_components(
        range(len(lines)), lambda a, b: {a, b} in edges
    ) == brute_force_representatives(lines, percent)


def test_templated_lines_are_linked_only_when_similar(spark):
    rng = random.Random(0)
    lines = [
        f"you can read this page at {''.join(rng.choices('abcdefghijklmnop', k=40))}"
        for _ in range(1500)
    ]
    lines += [add_typos(line, 9, rng) for line in lines[:300]]
    with ScratchDir(spark, "test") as scratch:
        df = table(spark, enumerate(lines), "label bigint, line string")
        edges = set(
            map(frozenset, link_similar_labels(df, 0.85, scratch, 180_000).collect())
        )
    assert edges == {frozenset((i, 1500 + i)) for i in range(300)}


def test_prunes_partition_pairs_with_incompatible_line_lengths(spark, configure):
    configure(
        {
            "spark.sql.files.openCostInBytes": "1g",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    lines = [
        generate_text((step, i), 400)[: 50 * 2**step]
        for step in range(5)
        for i in range(64 // 2**step)
    ]
    with ScratchDir(spark, "test") as scratch:
        edges = link_similar_labels(
            table(spark, enumerate(lines), "label bigint, line string"),
            0.85,
            scratch,
            2000,
        )
        assert edges.rdd.getNumPartitions() <= 16


def test_unique_lines_are_shuffled_only_twice(spark, configure, tmp_path):
    def get_shuffle_write_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(0)
    # Use random synthetic words so that shuffle compression can't shrink the data.
    lines = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz    ", k=2000))
        for _ in range(1000)
    ]
    table(spark, enumerate([*lines, add_typos(lines[0], 1, rng)])).write.parquet(
        path := str(tmp_path / "documents")
    )
    bytes_before = get_shuffle_write_bytes()
    assert [
        row.doc_id
        for row in dedup_lines(spark.read.parquet(path)).collect()
        if row.removed_lines
    ] == [1000]
    assert 1 < (get_shuffle_write_bytes() - bytes_before) / sum(map(len, lines)) < 2.5


def test_edge_case_rows(spark):
    long_text = generate_text("long", 30_000)
    rows = [
        (1, "Hello, world.\n\n---\nhello   WORLD\n\n---"),
        (2, "Hello world!"),
        (3, None),
        (4, ""),
        (None, "Hello world"),
        (5, "Twice the same row\nhello world"),
        (5, "Twice the same row\nhello world"),
        (6, long_text),
        (7, f"{replace_random_words(long_text, 2, 0)}\nend"),
    ]
    result = dedup_lines(
        with_conflicting_columns(table(spark, rows), "n_lines", "version", "attached")
    ).collect()
    assert {(row.version, row.attached) for row in result} == {("mine", "mine")}
    assert sorted(
        (row.doc_id or 0, row.text, row.n_lines, row.removed_lines) for row in result
    ) == [
        (0, "Hello world", 1, []),
        (1, "Hello, world.\n\n---\n\n---", 6, [3]),
        (2, "", 1, [0]),
        (3, None, 0, []),
        (4, "", 1, []),
        (5, "Twice the same row", 2, [1]),
        (5, "Twice the same row", 2, [1]),
        (6, long_text, 1, []),
        (7, "end", 2, [0]),
    ]


def test_drops_documents_when_dedup_removes_all_words(spark):
    df = table(spark, [(1, "one line"), (2, "One line.\n--"), (3, "--"), (4, None)])
    assert sorted(map(tuple, drop_duplicate_lines(df).collect())) == [
        (1, "one line"),
        (3, "--"),
        (4, None),
    ]


def test_empty_input(spark):
    assert dedup_lines(table(spark, [])).collect() == []
