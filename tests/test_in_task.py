"""Tests that the in-task search matches brute force regardless of batch boundaries."""

from collections import Counter
from itertools import batched
from unittest.mock import patch

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cobasket.mining import in_task
from tests.helpers import subsets

MEASURES = ["support", "value"]
SCHEMA = pa.schema(
    {"prefix": pa.list_(pa.int64()), "codes": pa.list_(pa.int64())}
    | dict.fromkeys(["min_support", *MEASURES], pa.int64())
)

# Codes and values exceed float64 precision. A prefix's last code is also its minimum support.
BRANCH = st.tuples(
    st.tuples(st.integers(0, 1), st.integers(-1, 4)),
    st.sets(st.integers(2**60, 2**60 + 6), min_size=1).map(sorted),
    st.integers(1, 3),
    st.integers(2**54, 2**54 + 9),
)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    branches=st.lists(BRANCH, max_size=30).map(sorted),
    batch_rows=st.integers(1, 12),
    part_codes=st.integers(1, 40),
    max_size=st.none() | st.integers(3, 5),
)
def test_every_frequent_extension_is_found_once(
    branches, batch_rows, part_codes, max_size
):
    supports, values, rows = Counter(), Counter(), []
    for prefix, codes, support, value in branches:
        itemsets = [prefix + subset for subset in subsets(codes)]
        supports.update(dict.fromkeys(itemsets, support))
        values.update(dict.fromkeys(itemsets, value))
        rows.append(
            dict(zip(SCHEMA.names, (prefix, codes, prefix[-1], support, value)))
        )
    expected = [
        (list(codes), codes[1], support, values[codes])
        for codes, support in supports.items()
        if support >= codes[1] and len(codes) <= (max_size or len(codes))
    ]

    batches = [
        pa.RecordBatch.from_pylist(chunk, SCHEMA) for chunk in batched(rows, batch_rows)
    ]
    with patch.object(in_task, "_CODES_PER_PART", part_codes):
        results = list(in_task.finish(batches, MEASURES, max_size))
    actual = [tuple(row.values()) for batch in results for row in batch.to_pylist()]
    assert sorted(actual) == sorted(expected)
