import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import generate_text
from voltmart.llm.segments import SortedLines

LETTERS = "abcdefghijklmnopqrstuvwxyz 0123456789жшю中文"


def make_sorted_lines(texts, similarity=0.85, first_label=0):
    texts, labels = sorted(texts, key=len), first_label + np.arange(len(texts))
    return SortedLines(
        pa.array(texts), np.array(list(map(len, texts))), labels, similarity
    )


def candidate_pairs(shorter, longer):
    shorter_texts = shorter.texts.to_pylist()
    longer_texts = longer.texts.to_pylist()
    return {
        frozenset((longer_texts[i], shorter_texts[j]))
        for i, matches in shorter.candidates(longer)
        for j in matches
    }


def apply_random_edits(line, num_edits, rng):
    """Apply synthetic edits at random positions or evenly spaced from one end, without lengthening the line."""
    step = rng.randint(1, len(line) // max(num_edits, 1))
    offsets = range(0, num_edits * step, step)
    positions = rng.choice(
        [
            rng.sample(range(len(line)), num_edits),
            offsets,
            [len(line) - 1 - pos for pos in offsets],
        ]
    )
    insertions = rng.choice([0, num_edits // 2, rng.randint(0, num_edits // 2)])
    deletions = rng.choice([insertions, num_edits - insertions])
    edits = (
        ["x{}"] * insertions
        + [""] * deletions
        + ["x"] * (num_edits - insertions - deletions)
    )
    characters = list(line)
    for pos, edit in zip(positions, edits[:: rng.choice([1, -1])]):
        characters[pos] = edit.format(characters[pos])
    return "".join(characters)


@pytest.mark.parametrize("percent", [100, 95, 85, 70, 40])
@pytest.mark.parametrize("lengths", [range(1, 150), [60], [333], range(900, 1100)])
def test_no_false_negatives_at_max_edit_distance(percent, lengths):
    rng = random.Random(percent)
    lines = {"".join(rng.choices(LETTERS, k=rng.choice(lengths))) for _ in range(400)}
    pairs = [
        (line, apply_random_edits(line, len(line) * (100 - percent) // 100, rng))
        for line in sorted(lines)
    ]
    texts = sorted((text for pair in pairs for text in pair), key=len)
    runs = [
        make_sorted_lines(texts[start : start + 200], percent / 100, start)
        for start in range(0, len(texts), 200)
    ]
    candidates = set().union(
        *(
            candidate_pairs(run, longer)
            for i, run in enumerate(runs)
            for longer in runs[i:]
        )
    )
    assert set(map(frozenset, pairs)) <= candidates


def test_unrelated_lines_of_similar_length_yield_few_candidates():
    lines = make_sorted_lines([generate_text(seed, 60) for seed in range(3000)])
    assert len(candidate_pairs(lines, lines)) < 3000


def test_near_duplicates_are_candidates_unless_already_in_same_component():
    texts = [f"{generate_text('flood', 40)} {i:03}" for i in range(100)]
    lines = make_sorted_lines(texts)
    assert len(candidate_pairs(lines, lines)) == 100 * 99 // 2
    lines.labels[:] = 0
    assert not candidate_pairs(lines, lines)


@pytest.mark.parametrize("length", [14, 20, 30, 40, 56, 80, 100, 140, 240])
def test_no_false_negatives_with_evenly_spaced_edits(length):
    rng, pairs = random.Random(length), set()
    for step in range(4, 13):
        for offset in range(step):
            for edits in (["x"], [""], ["x{}", ""], ["", "x{}"]):
                line = "".join(rng.choices(LETTERS, k=length))
                characters = list(line)
                positions = range(offset, length, step)[: length * 15 // 100]
                for pos, edit in zip(positions, edits * (len(positions) // len(edits))):
                    characters[pos] = edit.format(characters[pos])
                pairs.add(frozenset((line, "".join(characters))))
    lines = make_sorted_lines([text for pair in pairs for text in pair])
    assert {pair for pair in pairs if len(pair) == 2} <= candidate_pairs(lines, lines)


def test_lines_sharing_only_a_prefix_are_not_candidates():
    texts = [
        f"{generate_text(i // 2, 30)[:100]}{generate_text(('rest', i), 30)[:100]}"
        for i in range(400)
    ]
    lines = make_sorted_lines(texts)
    assert not candidate_pairs(lines, lines)


def test_long_repetitive_lines_only_pair_with_lines_of_similar_characters():
    repetitive_texts = [f"{'buy now ' * 200}{i:03}" for i in range(20)]
    lines = make_sorted_lines(
        [generate_text(i, 250)[:1600] for i in range(200)] + repetitive_texts
    )
    candidates = {
        pair
        for pair in candidate_pairs(lines, lines)
        if not pair.isdisjoint(repetitive_texts)
    }
    assert candidates == {
        frozenset((a, b)) for a in repetitive_texts for b in repetitive_texts if a < b
    }


def test_no_false_negatives_for_repetitive_lines_at_max_edit_distance():
    rng, line = random.Random(0), "buy now " * 200
    variants = [
        "x" * 240 + line[240:],
        line[240:],
        *(apply_random_edits(line, 240, rng) for _ in range(30)),
    ]
    lines = make_sorted_lines([*variants, line])
    assert {frozenset((line, variant)) for variant in variants} <= candidate_pairs(
        lines, lines
    )
