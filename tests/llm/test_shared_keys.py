import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import table
from voltmart.llm.arrays import splitmix64
from voltmart.llm.shared_keys import (
    MAX_BUFFERED_KEYS,
    KeyedBatch,
    find_items_with_shared_keys,
)


@pytest.mark.parametrize(
    ("expected_keys", "held_keys"), [(10**9, MAX_BUFFERED_KEYS), (0, 3)]
)
def test_items_with_shared_keys_match_naive_count(spark, expected_keys, held_keys):
    def iter_keyed_batches(batches):
        for chunk in (
            batch.slice(start, 10)
            for batch in batches
            for start in range(0, len(batch), 10)
        ):
            yield KeyedBatch(
                {"item": chunk["item"].to_numpy()},
                np.arange(len(chunk)),
                splitmix64(chunk["key"].to_numpy()),
            )

    rng = random.Random(0)
    rows = [
        (item, rng.randrange(20_000)) for item in range(-300, 300) for _ in range(3)
    ]
    rows += [(item, -1) for item in range(200)] + [(2**62, -2)] * 2
    key_counts = Counter(key for _, key in rows)
    keyed_df = table(spark, rows, "item bigint, key bigint")
    result_df = find_items_with_shared_keys(
        keyed_df, iter_keyed_batches, {"item": "bigint"}, expected_keys, held_keys
    )
    assert {row.item for row in result_df.collect()} == {
        item for item, key in rows if key_counts[key] > 1
    }
