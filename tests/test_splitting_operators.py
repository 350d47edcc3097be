"""Test operators that split large groups against brute-force results. Low thresholds force splits on small inputs."""

import itertools
import random
import statistics
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from tests.support import assert_rows_equal, make_df
from voltmart.operators.graph import connected_components, find_roots_and_depths
from voltmart.operators.proximity import find_neighbours_within_radius
from voltmart.operators.ranks import values_at_ranks, with_median_and_mad
from voltmart.operators.similarity import edit_distance_join
from voltmart.operators.timeline import (
    as_of_join,
    merge_intervals,
    build_validity_periods,
)

START = datetime(2023, 9, 2, 20)


@pytest.fixture
def chance():
    return random.Random(11)


def group_rows(rows):
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(rest)
    return groups


def minutes_after_start(minutes):
    return START + timedelta(minutes=minutes)


@pytest.fixture
def loads(chance):
    groups = {
        "spread": [chance.gauss(0, 50) for _ in range(900)],
        "ties": [float(chance.randrange(3)) for _ in range(301)],
        "cramped": [1 + chance.random() * 1e-9 for _ in range(200)] + [-8e307, 8e307],
        "tiny": [0.0] * 30 + [5e-324] * 31,
        "single": [4.0],
        None: [chance.random() for _ in range(64)],
    }
    return [(key, value) for key, values in groups.items() for value in values]


@pytest.mark.parametrize("max_sorted", [20, 10_000])
def test_values_at_ranks(spark, loads, max_sorted):
    ranks = {0: "1", 1: "row_count div 3 + 1", 2: "row_count"}
    result_df = values_at_ranks(
        make_df(spark, "key string, mw double", loads), ["key"], "mw", ranks, max_sorted
    )
    expected = {
        (key, tag, len(values), sorted(values)[index][0])
        for key, values in group_rows(loads).items()
        for tag, index in enumerate((0, len(values) // 3, -1))
    }
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize("max_sorted", [62, 10_000])
def test_median_and_mad(spark, loads, max_sorted):
    expected = []
    for key, rows in group_rows(loads).items():
        values = [value for (value,) in rows]
        median = statistics.median(values)
        mad = statistics.median(abs(value - median) for value in values)
        expected += [(key, value, len(values), median, mad) for value in values]
    result_df = with_median_and_mad(
        make_df(spark, "key string, mw double", loads),
        ["key"],
        "mw",
        "mid",
        "mad",
        max_sorted,
    )
    assert_rows_equal(
        result_df.select("key", "mw", "row_count", "mid", "mad"), expected
    )


@pytest.fixture
def saves(chance):
    return [
        (key, minutes_after_start(minute), chance.choice(["a", "a", "a", "b", None]))
        for key, count in ((1, 150), (2, 4), (3, 1))
        for minute in chance.sample(range(3000), count)
    ]


@pytest.mark.parametrize("max_rows", [5, 10_000])
def test_validity_periods(spark, saves, max_rows):
    expected = []
    for key, rows in group_rows(saves).items():
        changes = [
            next(run)
            for _, run in itertools.groupby(sorted(rows), key=lambda row: row[1])
        ]
        end_times = [ts for ts, _ in changes[1:]] + [None]
        expected += [
            (key, version, name, start, end)
            for version, ((start, name), end) in enumerate(zip(changes, end_times), 1)
        ]
    rows = make_df(spark, "key int, at timestamp_ntz, name string", saves)
    assert_rows_equal(
        build_validity_periods(rows, "key", "at", ["name"], max_rows), expected
    )


@pytest.mark.parametrize("max_scanned", [5, 10_000])
def test_as_of_join(spark, chance, saves, max_scanned):
    facts = [
        (
            chance.choice([1, 1, 2, 3, 4, None]),
            minutes_after_start(chance.randrange(-200, 3200)),
        )
        for _ in range(300)
    ]
    facts += [(key, ts) for key, ts, _ in saves[::7]] * 2 + [(1, None), (2, None)]

    def get_version_as_of(key, ts):
        candidates = [
            (valid_from, name)
            for version_key, valid_from, name in saves
            if version_key == key and ts is not None and valid_from <= ts
        ]
        return max(candidates, default=(None, None))

    versions_df = make_df(
        spark,
        "key int, since timestamp_ntz, name string",
        [*saves, (None, START, "x"), (1, None, "x")],
    )
    result_df = as_of_join(
        make_df(spark, "key int, at timestamp_ntz", facts),
        versions_df,
        "key",
        "at",
        "since",
        max_scanned,
    )
    assert_rows_equal(
        result_df, [(key, ts, *get_version_as_of(key, ts)) for key, ts in facts]
    )


def test_sessionization_is_independent_of_batching(spark, chance):
    gap = timedelta(minutes=30)
    events = [(1, minutes_after_start(10 * chance.randrange(400))) for _ in range(150)]
    events += [
        (2, START),
        (2, START + gap),
        (2, START + 2 * gap + timedelta(microseconds=1)),
    ]
    expected = []
    for key, ts in sorted(events):
        if expected and expected[-1][0] == key and ts - expected[-1][2] <= gap:
            expected[-1][2:] = ts, expected[-1][3] + 1
        else:
            expected.append([key, ts, ts, 1])

    def sessionize(batch, *prior_sessions):
        intervals_df = make_df(
            spark,
            "key int, a timestamp_ntz, z timestamp_ntz, n bigint",
            [(key, ts, ts, 1) for key, ts in batch],
        )
        return merge_intervals(
            (
                intervals_df.unionByName(*prior_sessions)
                if prior_sessions
                else intervals_df
            ),
            "key",
            "a",
            "z",
            gap,
            ["n"],
        )

    assert_rows_equal(sessionize(events), expected)
    assert_rows_equal(sessionize(events[::2], sessionize(events[1::2])), expected)


@pytest.mark.parametrize("max_combined", [1, 40, 10_000])
def test_connected_components(spark, chance, max_combined):
    ids = chance.sample(range(-500, 500), 200)
    chain = ids[:100]
    star = ids[100:170]
    ring = ids[170:195]
    isolated = ids[195:]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], node) for node in star),
        *itertools.pairwise([*ring, ring[0]]),
    ]
    edges += [*edges[:20], (isolated[0], isolated[0]), (isolated[1], None)]
    chance.shuffle(edges)
    components = [chain, star, ring, *([node] for node in isolated)]
    result_df = connected_components(
        make_df(spark, "id bigint", zip(ids)),
        make_df(spark, "a bigint, b bigint", edges),
        max_combined,
    )
    assert_rows_equal(
        result_df,
        [(node, min(nodes), len(nodes)) for nodes in components for node in nodes],
    )


def test_roots_and_depths_with_long_chain_and_cycles(spark, chance):
    parents = {
        0: None,
        300: None,
        400: 401,
        401: 400,
        402: 403,
        403: 404,
        404: 402,
        405: 402,
        406: 405,
        407: 407,
    }
    parents |= {node: node - 1 for node in range(1, 130)} | {
        node: chance.randrange(130) for node in range(130, 200)
    }

    def get_root_and_depth(node):
        for depth in range(len(parents)):
            if parents[node] is None:
                return node, depth
            node = parents[node]
        return None, None

    result_df = find_roots_and_depths(
        make_df(spark, "node bigint, parent bigint", parents.items())
    )
    assert_rows_equal(
        result_df,
        [(node, parent, *get_root_and_depth(node)) for node, parent in parents.items()],
    )


@pytest.mark.parametrize("max_compared", [6, 10_000])
def test_neighbours_within_radius(spark, chance, max_compared):
    radius = 50
    positions = [
        ("a", chance.randrange(-300, 300), chance.randrange(-300, 300))
        for _ in range(120)
    ]
    positions += [
        ("a", chance.randrange(90), chance.randrange(90)) for _ in range(250)
    ] + [("a", 5, 5)] * 40
    positions += [
        ("b", 0, 0),
        ("b", 30, 40),
        ("b", -30, -40),
        ("b", 81, 40),
        ("c", 5, 5),
    ]
    points = [
        (point_id, *position)
        for point_id, position in zip(
            chance.sample(range(9999), len(positions)), positions
        )
    ]

    expected = []
    for point_id, plane, x, y in points:
        candidates = [
            ((x - x2) ** 2 + (y - y2) ** 2, other_id)
            for other_id, other_plane, x2, y2 in points
            if other_plane == plane and other_id != point_id
        ]
        neighbours = [pair for pair in candidates if pair[0] <= radius**2]
        expected.append(
            (
                point_id,
                plane,
                len(neighbours),
                *reversed(min(neighbours, default=(None, None))),
            )
        )
    points_df = make_df(spark, "id bigint, plane string, x bigint, y bigint", points)
    assert_rows_equal(
        find_neighbours_within_radius(points_df, radius, max_compared), expected
    )


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    costs[j] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (left_char != right_char),
                )
            )
    return costs[-1]


@pytest.mark.parametrize(("edits", "max_side"), [(2, 3), (2, 10_000), (1, 3)])
def test_edit_distance_join_returns_all_matching_pairs(spark, chance, edits, max_side):
    def generate_names():
        stems = (
            "".join(chance.choices("abc", k=chance.randrange(1, 8))) for _ in range(130)
        )
        return {
            chance.choice(["", "central ", "centrl "])
            + stem
            + chance.choice(["", " ii"])
            for stem in stems
        }

    left, right = generate_names(), generate_names()
    pairs = [(a, b, edit_distance(a, b)) for a in left for b in right]
    result_df = edit_distance_join(
        make_df(spark, "a string", zip(left)),
        make_df(spark, "b string", zip(right)),
        edits,
        max_side,
    )
    assert_rows_equal(result_df, [pair for pair in pairs if pair[2] <= edits])
