"""Mix sources to target weights using balanced sampling.

A source's target divided by its size is the expected number of copies of each of its documents. The integer part is
always included. The fractional part is an inclusion probability, sampled with the cube method (Deville and Tillé,
2004). The flight phase runs a random walk on the probabilities within the null space of two constraints, the source's
word count and document count, until at most two remain fractional. The landing phase rounds those to 0 or 1.

The flight phase runs on groups of bounded size, then repeats on the combined undecided documents of those groups. A
source of any size therefore needs only one landing phase, and misses its target by at most half a document.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    try_divide,
    when,
    xxhash64,
)

from voltmart.llm.rows import left_join_as_struct, unique_column_name
from voltmart.operators.joins import broadcast_if_small, lookup_join
from voltmart.operators.ranks import with_row_numbers
from voltmart.scratch import ScratchDir, materialize

GROUP_DOCUMENTS = 4096
_NUM_CONSTRAINTS = 2
_LEADING_MOVES = 48
_MAX_FINAL_FLIGHTS = 4
_LANDING_TOLERANCE = 0.005
_PINNED_EPSILON = 1e-6
_ROUNDING_EPSILON = 1e-9


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign the weights in ``weight_cycle`` round-robin to the sources, ordered by code point with nulls last.

    There can be one source per crawled host, so row numbers are computed by range instead of in a single task.
    """
    scratch = ScratchDir(documents.sparkSession, "source-weights")
    sources = scratch.store(documents.select("source").distinct())
    sources = sources.selectExpr("source", "0 as corpus", "source is null as unnamed")
    numbered = with_row_numbers(
        sources, "corpus", ["unnamed", "source"], "number", scratch
    )
    weight = get(
        lit([float(w) for w in weight_cycle]),
        ((col("number") - 1) % len(weight_cycle)).cast("int"),
    )
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
    group_documents: int = GROUP_DOCUMENTS,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    ``weights`` has a ``weight`` per ``source``; sources without one are excluded. A budget of ``share`` times the
    corpus word count is split across sources by weight. Each target is capped at ``max_repeats`` times the source size,
    and the excess is redistributed. Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's
    ``target`` and ``copies``. The result is deterministic for a given ``seed``, regardless of row order or partitioning.

    Words are delimited by ASCII whitespace and counted over the whole text; null text has zero words. Null is a valid
    source or id. Rows with the same id and source count as one document: their sizes are summed and they are sampled
    together. Other columns are ignored.
    """
    if group_documents < 2 * _NUM_CONSTRAINTS:
        raise ValueError(
            "groups must be large enough for a flight to decide half of their documents"
        )
    word_count = coalesce(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")), lit(0))
    with ScratchDir(documents.sparkSession, "mix") as scratch:
        doc_sizes = scratch.store(
            documents.groupBy("doc_id", "source").agg(F.sum(word_count).alias("size"))
        )
        num_groups = ceil(count("*") / group_documents)
        sources = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), num_groups.alias("parts")
        )
        weights = (
            weights.filter("weight > 0")
            .groupBy("source")
            .agg(F.sum("weight").cast("double").alias("weight"))
        )
        sources = scratch.store(
            lookup_join(sources, weights, "source", nulls_match=True).fillna(
                {"weight": 0.0}
            )
        )
        targets = broadcast_if_small(
            _with_targets(sources, share, max_repeats).drop("weight"), scratch=scratch
        )

        rate = coalesce(try_divide("target", "source_size"), lit(0.0))
        candidates = lookup_join(
            doc_sizes, targets, "source", "inner", nulls_match=True
        ).withColumns(
            {
                "certain": floor(rate),
                "draw": xxhash64(lit(seed), "doc_id", "source"),
                "chance": rate % 1,
            }
        )
        sampled = _draw_balanced_sample(
            candidates,
            sources.agg(F.max("parts")).first()[0] or 1,
            group_documents,
            scratch,
        )
        columns = (
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "int(certain + chance) as copies",
        )
        return materialize(sampled.selectExpr(*columns), "mix-plan")


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``documents`` by its number of ``copies`` in ``plan``, keeping all columns."""
    join_keys = {"doc_id": col("doc_id"), "source": col("source")}
    joined, plan_col = left_join_as_struct(
        documents, plan.filter("copies != 1").select(*join_keys, "copies"), join_keys
    )
    copy_col = unique_column_name(joined, "copy")
    copies = array_repeat(lit(0), coalesce(col(plan_col)["copies"], lit(1)))
    return joined.withColumn(copy_col, explode(copies)).drop(copy_col, plan_col)


def run_flight_phase(
    probs: np.ndarray,
    sizes: np.ndarray,
    rng: np.random.Generator,
    preserve_count: bool = True,
) -> np.ndarray:
    """Move all but at most two probabilities to 0 or 1, preserving their sum, size-weighted sum and expected values.

    The largest documents are updated first, each balanced against all the others, leaving small ones for the landing
    phase. If ``preserve_count`` is false, those steps preserve only the weighted sum. The remaining undecided documents
    are then updated in adjacent triples, all at once.
    """
    probs = probs.copy()
    balancing_vars = np.stack(
        [sizes / max(sizes.max(), 1), np.ones(len(sizes)) * preserve_count], axis=1
    )
    for _ in range(_LEADING_MOVES):
        if len(undecided := _fractional_indices(probs)) <= _NUM_CONSTRAINTS:
            break
        std = np.sqrt(probs[undecided] * (1 - probs[undecided]))
        constraints = balancing_vars[undecided] * std[:, None]
        largest_one_hot = 1.0 * (undecided == undecided[sizes[undecided].argmax()])
        projection = (
            largest_one_hot
            - constraints @ np.linalg.lstsq(constraints, largest_one_hot)[0]
        )
        if np.abs(projection).max() < _PINNED_EPSILON:
            break
        probs[undecided] = _random_walk_step(
            probs[None, undecided], (projection * std)[None], rng
        )

    while len(undecided := _fractional_indices(probs)) > _NUM_CONSTRAINTS:
        triples = undecided[: len(undecided) // 3 * 3].reshape(-1, 3)
        # The cross product is orthogonal to both constraints. With equal sizes it is zero, and any swap is valid.
        directions = np.cross(sizes[triples].astype(float), np.ones(3))
        directions[~directions.any(axis=1)] = (1, -1, 0)
        probs[triples] = _random_walk_step(probs[triples], directions, rng)
    return probs


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the few remaining fractional probabilities, minimising word count error and then document count error."""
    undecided = _fractional_indices(probs)

    def rounding_error(rounding: tuple[int, ...]) -> tuple[float, float]:
        delta = np.array(rounding) - probs[undecided]
        return abs(delta @ sizes[undecided]), abs(delta.sum())

    rounded = probs.copy()
    rounded[undecided] = min(product((0, 1), repeat=len(undecided)), key=rounding_error)
    return rounded


def _fractional_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def _random_walk_step(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Step each row randomly forward or backward until a probability reaches 0 or 1, preserving expected values."""
    with np.errstate(divide="ignore"):
        forward = (np.where(directions > 0, 1 - probs, probs) / np.abs(directions)).min(
            axis=1
        )
        backward = (
            np.where(directions > 0, probs, 1 - probs) / np.abs(directions)
        ).min(axis=1)
    steps = np.where(
        rng.random(len(probs)) * (forward + backward) < backward, forward, -backward
    )
    updated = probs + steps[:, None] * directions
    return np.where(
        np.abs(updated - updated.round()) < _ROUNDING_EPSILON,
        np.abs(updated.round()),
        updated,
    )


def _with_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add each source's ``target`` by water-filling the word budget. Each pass caps more sources or terminates."""
    max_target = col("source_size") * float(max_repeats)
    words_per_weight = 0.0
    prev_num_capped = -1
    while True:
        is_capped = col("weight") * words_per_weight > max_target
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, max_target)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(col("weight") * words_per_weight, max_target)
            )
        words_per_weight = (share * total_words - (capped_words or 0)) / uncapped_weight
        prev_num_capped = num_capped


def _draw_balanced_sample(
    candidates: DataFrame, max_groups: int, group_documents: int, scratch: ScratchDir
) -> DataFrame:
    """Sample in rounds, regrouping the undecided rows until every ``chance`` is 0 or 1."""
    decided_dfs = []
    while True:
        grouped = candidates.withColumn("part", pmod("draw", "parts"))
        sampled = scratch.store(
            grouped.groupBy("source", "part").applyInArrow(
                _sample_group, grouped.schema
            )
        )
        decided_dfs.append(sampled.filter("chance in (0, 1)"))
        if max_groups == 1:
            return reduce(DataFrame.unionByName, decided_dfs)
        max_groups = math.ceil(max_groups * _NUM_CONSTRAINTS / group_documents)
        num_groups = ceil(col("parts") * _NUM_CONSTRAINTS / group_documents)
        candidates = sampled.filter("chance not in (0, 1)").withColumn(
            "parts", num_groups
        )


def _sample_group(group: pa.Table) -> pa.Table:
    """Run the flight phase on one group, followed by the landing phase if it is the source's only remaining group."""
    group = group.sort_by([("size", "descending"), ("draw", "ascending")])
    probs = group["chance"].to_numpy()
    sizes = group["size"].to_numpy()
    rng = np.random.default_rng(int(group["draw"].to_numpy().view(np.uint64).sum()))
    if group["parts"][0].as_py() > 1:
        result = run_flight_phase(probs, sizes, rng)
    else:
        result = _sample_with_retries(
            probs, sizes, rng, _LANDING_TOLERANCE * group["target"][0].as_py()
        )
    field_index = group.schema.get_field_index("chance")
    return group.set_column(field_index, group.field(field_index), pa.array(result))


def _sample_with_retries(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator, tolerance: float
) -> np.ndarray:
    """Return the first sample whose word count error is within ``tolerance``, or the closest one if none is.

    Retries are only needed when a few documents dominate a source. Later attempts relax the document count constraint
    in favour of the word count.
    """
    errors, samples = [], []
    for preserve_count in [True] * _MAX_FINAL_FLIGHTS + [False] * _MAX_FINAL_FLIGHTS:
        samples.append(
            run_landing_phase(
                run_flight_phase(probs, sizes, rng, preserve_count), sizes
            )
        )
        errors.append(abs(((samples[-1] - probs) * sizes).sum()))
        if errors[-1] <= tolerance:
            break
    return samples[np.argmin(errors)]
