"""Test SimHash groups against reference fingerprints and a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from cobasket.llm import jobs
from cobasket.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.conftest import NO_BROADCAST_CONF
from tests.helpers import sort_rows, collect_rows
from tests.llm.corpora import (
    ascii_lower,
    assert_keeps_other_columns,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    with_edge_case_rows,
    words,
)


def simhash(text: str | None) -> int:
    tokens = words(ascii_lower(text))
    shingles = [tokens[i : i + 4] for i in range(max(len(tokens) - 3, bool(tokens)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = [sum(h >> bit & 1 for h in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def compute_expected_clusters(rows: list[tuple], max_distance: int) -> list[tuple]:
    """Return each row's id, its fingerprint and the minimum id in its connected component."""
    fingerprints = [simhash(text) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance and labels[
            i
        ] != labels[j]:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    label_id_pairs = [
        (label, row[0]) for label, row in zip(labels, rows) if row[0] is not None
    ]
    min_id_by_label = dict(sorted(label_id_pairs, reverse=True))
    return [
        (row[0], fp, min_id_by_label.get(label))
        for row, fp, label in zip(rows, fingerprints, labels)
    ]


def make_near_duplicate_chains(seed: int) -> list[tuple]:
    """Build chains of texts linked by single-word edits, plus many exact duplicates."""
    rng, texts = random.Random(seed), []
    for _ in range(4):
        tokens = words(generate_text(rng, 250))
        for _ in range(20):
            tokens[rng.randrange(len(tokens))] = "Other"
            texts.append(" ".join(tokens))
    texts += [texts[30].upper()] * 40
    return with_edge_case_rows(zip(rng.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4, 7, 8, 30])
def test_find_close_pairs_matches_brute_force(max_distance):
    rng = random.Random(max_distance)
    centres = [rng.getrandbits(64) for _ in range(3)]
    fingerprints = [
        rng.choice(centres)
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for _ in range(300)
    ]
    bucket_ends = np.repeat([1, 64, 70, 300], [1, 63, 6, 230])
    batches = find_close_pairs(
        np.array(fingerprints, np.uint64).view(np.int64), bucket_ends, max_distance
    )
    assert sorted(pair for batch in batches for pair in zip(*batch)) == [
        (i, j)
        for i, j in combinations(range(300), 2)
        if j < bucket_ends[i]
        and (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance
    ]


@pytest.mark.parametrize("tile_rows", [16384, 4])
def test_groups_match_brute_force(spark, tile_rows):
    rows = [
        *make_near_duplicate_chains(tile_rows),
        (8000, generate_text(random.Random(0), 50_000)),
    ]
    result = near_duplicate_groups(
        documents(spark, rows), tile_rows=tile_rows
    ).collect()
    assert sort_rows(
        (doc_id, fp % 2**64, group) for doc_id, fp, group in result
    ) == sort_rows(compute_expected_clusters(rows, 4))


def test_drop_near_duplicates_keeps_one_row_per_group(spark, configure):
    configure(NO_BROADCAST_CONF)
    rng = random.Random(3)
    text_a, text_b, text_c, text_d = (generate_text(rng, 80) for _ in range(4))
    rows = [
        (5, text_a),
        (2, text_a),
        (2, text_a),
        (2, text_b),
        (None, text_b),
        (None, text_c),
        (None, text_c),
    ]
    rows += [(7, None), (6, " "), (8, text_d)]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    expected = [(2, text_a), (2, text_b), (None, text_c), (6, " "), (8, text_d)]
    assert collect_rows(deduplicated_df, "doc_id", "text") == sort_rows(expected)
    assert_keeps_other_columns(deduplicated_df, replaced=[])


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = read_sample_rows(spark, folder)
    expected = [
        (doc_id, f"{fp:016x}", group)
        for doc_id, fp, group in compute_expected_clusters(rows, 4)
    ]
    assert collect_rows(jobs.simhash_groups(spark, folder)) == sort_rows(expected)
