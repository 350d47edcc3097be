import random
from collections import Counter
from itertools import cycle

import numpy as np
import pytest

from tests.llm.corpus import table, with_conflicting_columns
from tests.support import data_dir
from voltmart.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    run_flight_phase,
    plan_mix,
)
from voltmart.llm.queries import plan_production_mix, source_mix

DOCUMENT_SOURCE_SCHEMA = "doc_id bigint, text string, source string"


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = np.append(rng.integers(0, 500, 25), [7] * 5)
    probabilities = rng.random(30)
    samples = np.array(
        [run_flight_phase(probabilities, sizes, rng) for _ in range(1500)]
    )
    assert np.allclose(samples.sum(axis=1), probabilities.sum()) and np.allclose(
        samples @ sizes, probabilities @ sizes
    )
    assert (((samples > 0) & (samples < 1)).sum(axis=1) <= 2).all()
    assert np.abs(samples.mean(axis=0) - probabilities).max() < 0.05


def test_multilevel_sampling_meets_source_targets(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, "w " * rng.randint(1, 60), rng.choice("aaaaaabbbc"))
        for doc_id in range(1500)
    ]
    weights = table(
        spark,
        [("a", 3), ("b", 2), ("c", 10), ("absent", 50)],
        "source string, weight int",
    )

    def collect_plan(documents):
        return sorted(
            plan_mix(
                documents, weights, share=1.1, max_repeats=2, group_documents=16
            ).collect()
        )

    plan_rows = collect_plan(table(spark, rows, DOCUMENT_SOURCE_SCHEMA))
    assert plan_rows == collect_plan(
        table(spark, rows[::-1], DOCUMENT_SOURCE_SCHEMA).repartition(7)
    )
    sizes = {
        source: sum(
            len(text.split()) for _, text, row_source in rows if row_source == source
        )
        for source in "abc"
    }
    remaining_budget = 1.1 * sum(sizes.values()) - 2 * sizes["c"]
    for source, target in {
        "a": 0.6 * remaining_budget,
        "b": 0.4 * remaining_budget,
        "c": 2 * sizes["c"],
    }.items():
        source_rows = [row for row in plan_rows if row.source == source]
        assert all(
            row.target == pytest.approx(target) and 0 <= row.copies <= 2
            for row in source_rows
        )
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= 30
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - len(source_rows) * target / sizes[source]
            )
            < 2
        )


def test_edge_case_rows(spark):
    rows = [
        (1, "a\tb\x0bc d", "x"),
        (1, "a b c", "x"),
        (None, "w " * 100_000, None),
        (2, None, "empty"),
    ]
    rows += [(3, "a b", "unweighted")]
    documents = with_conflicting_columns(
        table(spark, rows, DOCUMENT_SOURCE_SCHEMA), "size", "copies", "copy"
    )
    weight_rows = [("x", 1.0), (None, 1.0), ("empty", 1.0), ("unweighted", None)]
    weights = table(spark, weight_rows, "source string, weight double")
    plan = plan_mix(documents, weights, share=5, max_repeats=2)
    assert {
        row.doc_id: (row.size, row.target, row.copies) for row in plan.collect()
    } == {
        1: (6, 12, 2),
        None: (100_000, 200_000, 2),
        2: (0, 0, 0),
        3: (2, 0, 0),
    }
    mixed = apply_mix(documents, plan)
    assert Counter(map(tuple, mixed.collect())) == {
        (*row, "mine", "mine", "mine"): 2 for row in rows[:3]
    }


def test_weights_cycle_by_code_point_with_null_last(spark):
    documents = table(
        spark,
        [(0, "", source) for source in (None, "b", "é", "B", "a10", "a2", "b")],
        DOCUMENT_SOURCE_SCHEMA,
    )
    assert dict(assign_cyclic_weights(documents, (5, 2, 1)).collect()) == {
        "B": 5,
        "a10": 2,
        "a2": 1,
        "b": 5,
        "é": 2,
        None: 1,
    }


def test_weights_cycle_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sources = [*sorted(f"host-{i}" for i in range(1000)), "\uff21", "😀", None]
    weights = assign_cyclic_weights(
        table(
            spark, [(0, "", source) for source in sources * 2], DOCUMENT_SOURCE_SCHEMA
        ),
        (5, 2, 1),
    ).collect()
    assert len(weights) == len(sources) and dict(weights) == dict(
        zip(sources, cycle((5, 2, 1)))
    )


def test_empty_input(spark):
    documents = table(spark, [], DOCUMENT_SOURCE_SCHEMA)
    assert apply_mix(documents, plan_production_mix(documents)).collect() == []


def test_source_mix_is_within_tolerance_even_for_small_sources(spark):
    sources = (
        source_mix(spark, data_dir("sf0.01"))
        .groupBy("source_size", "target")
        .sum("size", "taken")
        .collect()
    )
    assert sum(row.target for row in sources) == pytest.approx(
        1.5 * sum(row.source_size for row in sources)
    )
    for source_size, target, total_size, sampled_size in sources:
        assert total_size == source_size and abs(sampled_size - target) < 0.03 * target
