"""Test byte- and passage-level deduplication against a brute-force sliding window scan."""

import hashlib
import random
from itertools import groupby

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from cobasket.llm import jobs
from cobasket.llm.substring_dedup import remove_repeated_passages, repeated_passages
from cobasket.llm.suffix_dedup import remove_repeated_bytes
from cobasket.llm.suffix_sort import suffix_ranks
from tests.helpers import assert_matches_sql, sort_rows, collect_rows
from tests.llm.corpora import (
    assert_keeps_other_columns,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    with_edge_case_rows,
    words,
)


def make_docs_with_repeats(seed: int) -> list[tuple]:
    """Build rows from a few shared passages; a third are duplicates and some are periodic."""
    rng = random.Random(seed)
    passages = [generate_text(rng, 40, lang) for lang in ("aa", "bb", "cc", "cc")]

    def sample_fragment() -> str:
        passage = rng.choice(passages)
        start = rng.randrange(len(passage))
        return rng.choice(
            [passage[start : start + rng.randint(5, 200)], generate_text(rng, 4)]
        )

    texts = [
        " ".join(sample_fragment() for _ in range(rng.randint(1, 8))) for _ in range(40)
    ]
    texts += [passages[0]] * 20 + ["ab " * 150, "ab " * 60 + "c", "é" * 120]
    texts += ["u vw x " * n + "y " + "vw x u " * 30 for n in (3, 20, 40)]
    return with_edge_case_rows(zip(rng.sample(range(1000), len(texts)), texts))


def compute_duplicate_flags(
    rows, tokenize, window_size: int, within_documents: bool
) -> dict[tuple, list[bool]]:
    """Flag each document's tokens (bytes or words) that fall in a previously seen window."""

    def sort_key(row: tuple) -> tuple:
        text_hash = xxhash.xxh64_intdigest((row[1] or "").encode(), 42)
        return row[0] is None, row[0] or 0, text_hash ^ (1 << 63)

    seen, flags = set(), {}
    for row in sorted(set(rows), key=sort_key):
        tokens, seen_in_doc = tokenize(row[1]), set()
        flags[row] = [False] * len(tokens)
        for start in range(len(tokens) - window_size + 1):
            window = tokens[start : start + window_size]
            if window in seen or within_documents and window in seen_in_doc:
                flags[row][start : start + window_size] = [True] * window_size
            seen_in_doc.add(window)
        seen |= seen_in_doc
    return flags


def flags_to_spans(flags: list[bool]) -> list[tuple[int, int]]:
    runs = [
        list(run)
        for flagged, run in groupby(range(len(flags)), flags.__getitem__)
        if flagged
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def utf8(text: str | None) -> bytes:
    return (text or "").encode()


def get_retained_segments(data: bytes, flags: list[bool]) -> list[bytes]:
    return [
        data[start:end]
        for start, end in flags_to_spans([not is_dup for is_dup in flags])
    ]


@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"\x00", b"\xff", b"a" * 9, b"ab" * 12]),
        max_size=40,
    ),
    st.integers(8, 45),
    st.sampled_from([0, 8, 24]),
    st.integers(1, 3),
)
@settings(max_examples=200, deadline=None)
def test_suffix_ranks_match_naive_sort(chunks, depth, shallow_depth, n_buckets):
    data = b"".join(chunks)
    starts = np.arange(max(len(data) - depth + 1, 0))
    buckets = starts % n_buckets
    ranks = suffix_ranks(
        np.frombuffer(data, np.uint8), starts, buckets, depth, shallow_depth
    )
    suffixes = [(start % n_buckets, data[start : start + depth]) for start in starts]
    assert ranks.tolist() == [*map(sorted(suffixes).index, suffixes)]


@pytest.mark.parametrize(
    ("min_bytes", "share_rows"), [(100, 8192), (100, 16), (100, 3), (11, 64)]
)
def test_repeated_bytes_match_brute_force(spark, min_bytes, share_rows):
    rows = make_docs_with_repeats(min_bytes + share_rows)
    flags = compute_duplicate_flags(rows, utf8, min_bytes, within_documents=True)
    expected = []
    for row in rows:
        segments = get_retained_segments(utf8(row[1]), flags[row])
        text = "".join(segment.decode(errors="ignore") for segment in segments)
        expected.append((*row, flags_to_spans(flags[row]), b"".join(segments), text))
    result = remove_repeated_bytes(
        documents(spark, rows), min_bytes, share_rows
    ).collect()
    actual = ((*r[:2], [*map(tuple, r.removed)], *r[3:]) for r in result)
    assert sort_rows(actual) == sort_rows(expected)


@pytest.mark.parametrize(("min_words", "share_rows"), [(13, 8192), (13, 16), (1, 64)])
def test_repeated_passages_match_brute_force(spark, min_words, share_rows):
    rows = make_docs_with_repeats(min_words + share_rows)
    flags = compute_duplicate_flags(
        rows, lambda text: tuple(words(text)), min_words, within_documents=False
    )
    expected = [
        (
            *row,
            flags_to_spans(flags[row]),
            [w for w, is_dup in zip(words(row[1]), flags[row]) if not is_dup],
        )
        for row in rows
    ]
    result = remove_repeated_passages(
        documents(spark, rows), min_words, share_rows
    ).collect()
    actual = ((*r[:2], [*map(tuple, r.removed)], words(r.kept_text)) for r in result)
    assert sort_rows(actual) == sort_rows(expected)


def test_repeated_passage_is_reported_as_single_span_with_source(spark):
    passage = [f"w{n}" for n in range(60)]
    rows = [
        (1, " ".join(["a", "b", *passage, "c"])),
        (2, "x\n" + " ".join(passage) + " y\nz"),
    ]
    assert collect_rows(repeated_passages(documents(spark, rows))) == [(2, 1, 61, 1, 2)]
    assert collect_rows(remove_repeated_passages(documents(spark, rows)), "kept_text")[
        1
    ] == ("x\ny\nz",)


def test_removes_duplicate_at_end_of_long_text(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 60)
    filler = " ".join(map(str, range(200_000)))
    docs = documents(spark, [(1, passage), (2, f"{filler} {passage}")])
    for remove in (remove_repeated_bytes, remove_repeated_passages):
        assert collect_rows(remove(docs), "doc_id", "kept_text") == [
            (1, passage),
            (2, f"{filler} "),
        ]


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_empty_input_and_conflicting_columns(spark, remove):
    assert remove(documents(spark, [])).collect() == []
    result = remove(
        with_conflicting_columns(documents(spark, [(1, "a b " * 40), (2, "a b " * 40)]))
    )
    assert_keeps_other_columns(result, replaced=["removed", "kept_text"])


def test_byte_job_matches_brute_force(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = read_sample_rows(spark, folder)
    expected = []
    for (doc_id, text), flags in compute_duplicate_flags(
        rows, utf8, 100, within_documents=True
    ).items():
        digest = hashlib.sha256(
            b"".join(get_retained_segments(utf8(text), flags))
        ).hexdigest()
        expected.append(
            (doc_id, len(flags), sum(flags), len(flags_to_spans(flags)), digest)
        )
    assert collect_rows(jobs.repeated_bytes_removed(spark, folder)) == sort_rows(
        expected
    )


def test_passage_job_matches_sql(spark, data_root):
    folder = f"{data_root}/sf0.01"
    result = jobs.repeated_passages_removed(spark, folder)
    assert_matches_sql(result, folder, jobs.REPEATED_PASSAGES_REMOVED_SQL)
