import random

import pytest

from tests.llm.corpus import table
from voltmart.llm.rows import top_n_by_score
from voltmart.scratch import ScratchDir

SCORE_SCHEMA = "name string, score bigint"


@pytest.mark.parametrize("count", [1, 40, 3000])
def test_top_n_matches_full_sort(spark, count):
    rng = random.Random(0)
    rows = [(f"row-{i}", int(rng.paretovariate(1))) for i in range(2000)]
    with ScratchDir(spark, "test") as scratch:
        top_rows = top_n_by_score(
            table(spark, rows, SCORE_SCHEMA), "score", count, scratch
        ).collect()
    assert (
        list(map(tuple, top_rows))
        == sorted(rows, key=lambda row: (-row[1], row[0]))[:count]
    )


def test_empty_input(spark):
    with ScratchDir(spark, "test") as scratch:
        assert (
            top_n_by_score(
                table(spark, [], SCORE_SCHEMA), "score", 5, scratch
            ).collect()
            == []
        )
