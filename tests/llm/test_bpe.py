"""Test BPE encoding against naive pairwise merging and the ``tokenizers`` library."""

import hashlib
import os
import random
import struct
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cobasket.execution.constants import create_literal_df
from cobasket.llm import jobs
from cobasket.llm.bpe import TextEncoder, WordBpe
from cobasket.llm.bpe_trie import WORD_END, TrieEncoder
from tests.helpers import sort_rows, get_physical_plan, collect_rows
from tests.llm.corpora import (
    assert_keeps_other_columns,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    with_edge_case_rows,
)


@pytest.fixture(scope="module")
def vocabulary() -> WordBpe:
    return WordBpe.load(jobs.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE)
    )


@given(
    st.randoms(use_true_random=False), st.sets(st.text("ab", min_size=1, max_size=12))
)
@settings(max_examples=150, deadline=None)
def test_trie_encoder_matches_naive_bpe(rng, texts):
    symbol_ids = {97: 0, 98: 1, 97 + WORD_END: 2, 98 + WORD_END: 3}
    tokens, merges = ["a", "b", "a.", "b."], {}
    for _ in range(25):
        left = rng.randrange(len(tokens))
        right = rng.randrange(len(tokens))
        if "." not in tokens[left] and tokens[left] + tokens[right] not in tokens:
            merges[left, right] = len(tokens)
            tokens.append(tokens[left] + tokens[right])

    def encode_naive(word: bytes) -> list[int]:
        ids = [symbol_ids[symbol] for symbol in (*word[:-1], word[-1] + WORD_END)]
        while candidates := [
            (merges[p], i) for i, p in enumerate(pairwise(ids)) if p in merges
        ]:
            token, i = min(candidates)
            ids[i : i + 2] = [token]
        return ids

    words = [text.encode() for text in texts]
    encoder = TrieEncoder(
        symbol_ids, [(*pair, token) for pair, token in merges.items()]
    )
    ids, offsets = encoder.encode(words)
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        *map(encode_naive, words)
    ]


def test_edge_case_texts_match_reference_tokenizer(spark, vocabulary, library):
    rng = random.Random(0)
    code_points = [*range(0x3000), *rng.sample(range(0xE000, 0x30000), 5000)]
    texts = [generate_text(rng, 50, lang) for lang in ("aa", "bb", "cc")] + [
        generate_text(rng, 60_000)
    ]
    texts += ["".join(f"A{chr(cp)}b{chr(cp)} " for cp in code_points), "ab" * 20_000]
    texts += [
        "It's I'LL we're 'tis 2024!!!",
        "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|> <|end",
    ]
    rows = with_edge_case_rows(enumerate(texts))
    encoded = vocabulary.encode(documents(spark, rows))
    expected = []
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append(
            (doc_id, text, ids, library.decode(ids, skip_special_tokens=False))
        )
    decoded = encoded.withColumn("decoded", vocabulary.decode(F.col("token_ids")))
    assert collect_rows(decoded) == sort_rows(expected)


@pytest.mark.parametrize("n_remembered", [0, 60, 10_000])
def test_cache_size_does_not_affect_token_ids(vocabulary, library, n_remembered):
    rng = random.Random(1)
    batches = [
        [generate_text(rng, 30, lang), generate_text(rng, 9)]
        for lang in ("aa", "bb", "cc") * 5
    ]
    batches += [
        [""],
        ["\xa0"],
        ["ka<|endoftext|>", " "],
        ["KA"],
        batches[0],
        batches[0],
    ]
    encoder = TextEncoder(vocabulary, n_remembered)
    for texts in [[""], *batches]:
        expected = [
            library.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    ids_df = create_literal_df(
        spark, [(None,), ([],), ([0, None, -1, 10**6, 256],)], "ids array<int>"
    )
    assert collect_rows(ids_df.select(vocabulary.decode(F.col("ids")))) == [
        ("! !</w>",),
        ("",),
        ("",),
    ]


def test_empty_input_and_conflicting_columns(spark, vocabulary):
    assert vocabulary.encode(documents(spark, [])).collect() == []
    result = vocabulary.encode(with_conflicting_columns(documents(spark, [(1, None)])))
    assert_keeps_other_columns(result, replaced=["token_ids"])


def test_load_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        WordBpe.load("byte_bpe_50k.json")


def test_job_matches_reference_tokenizer_and_encodes_once(
    spark, data_root, library, capsys
):
    folder, expected = f"{data_root}/sf0.01", []
    for doc_id, text in read_sample_rows(spark, folder):
        ids = library.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(data).hexdigest() for data in payloads))
        )
    result = jobs.token_digests(spark, folder)
    plan = get_physical_plan(result, capsys)
    assert (
        plan.count("encode(") == plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
    )
    assert collect_rows(result) == sort_rows(expected)
