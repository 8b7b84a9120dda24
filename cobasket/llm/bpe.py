"""Tokenize and decode text with a pretrained BPE vocabulary that uses end-of-word suffixes.

Each task encodes every distinct word once (:mod:`cobasket.llm.bpe_trie`) and builds the token ids
of each text from those encodings with vectorized array operations. No shuffle is required.
"""

import hashlib
import json
import os
from collections.abc import Buffer, Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.llm.arrays import (
    map_in_chunks,
    lengths_to_offsets,
    slice_by_size,
    split_words,
)
from cobasket.llm.bpe_trie import WORD_END, TrieEncoder
from cobasket.llm.documents import with_struct_fields

# Required normalizers and pre-tokenizer pattern, in the tokenizer file's JSON format.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Up to this code point (the Latin blocks), NFC is a no-op and all Unicode versions agree.
_MAX_LATIN_CHAR = "ɏ"

# Per-task capacity of the run cache and of the word cache.
_MAX_CACHE_ENTRIES = 500_000

# Approximate number of tokens a task decodes at a time when computing digests.
_TOKENS_PER_BATCH = 1 << 16

# Token ids and decoded texts are larger than their input, so use smaller Arrow input batches.
_ARROW_BATCH_BYTES_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))


@dataclass(frozen=True)
class WordBpe:
    """A BPE tokenizer that lowercases, drops whitespace and marks the last token of each word."""

    spellings: pa.Array  # token strings, indexed by token id
    symbol_ids: dict[int, int]
    merges: list[tuple[int, int, int]]
    special_ids: dict[str, int]

    @classmethod
    def load(cls, file_name: str, directory: str | None = None) -> Self:
        """Load a ``tokenizers`` JSON file from ``directory`` (default: ``$TOKENIZER_DIR``)."""
        spec = json.loads(
            Path(directory or os.environ["TOKENIZER_DIR"], file_name).read_bytes()
        )
        model = spec["model"]
        steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        if not (
            model.get("end_of_word_suffix")
            and (spec["normalizer"] or {}).get("normalizers") == _NORMALIZERS
            and [step["type"] for step in steps] == ["Split", "ByteLevel"]
            and steps[0]["pattern"] == {"Regex": _WORD_PATTERN}
            and spec["decoder"] is None
        ):
            raise ValueError(
                f"{file_name} is not a lower-case, byte-level BPE with word ends"
            )
        ids = model["vocab"]
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_token = {
            token_id: token for token, token_id in (ids | special_ids).items()
        }
        symbol_ids = {}
        for byte, character in enumerate(_bytes_to_unicode()):
            symbol_ids[byte] = ids[character]
            symbol_ids[byte + WORD_END] = ids[character + model["end_of_word_suffix"]]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        token_strings = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.string()
        )
        return cls(token_strings, symbol_ids, merges, special_ids)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add a column with the :meth:`token_ids` of each document's full text.

        All rows are preserved regardless of id. An existing ``token_ids`` column is replaced, and
        the other columns are unchanged.
        """
        return with_struct_fields(
            docs, F.struct(self.token_ids(F.col("text")).alias("token_ids"))
        )

    def token_ids(self, text: Column) -> Column:
        """Return the same token ids as the ``tokenizers`` library; empty for null or blank text.

        Special tokens are not added, but any that appear literally in the text map to their ids.
        As a side effect, this lowers the Arrow batch size unless the session already sets it.
        """
        conf = SparkSession.active().conf
        if conf.get(_ARROW_BATCH_BYTES_CONF[0], None) is None:
            conf.set(*_ARROW_BATCH_BYTES_CONF)

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = None
            for texts in batches:
                encoder = encoder or TextEncoder(self)
                yield encoder.encode(texts)

        return encode(F.coalesce(text, F.lit("")))

    def decode(self, token_ids: Column) -> Column:
        """Decode ids to space-separated tokens, including special tokens, as ``tokenizers`` does.

        Null and unknown ids are skipped, and a null array is treated as empty.
        """

        @F.arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(self._decoded, batches)

        return decode(token_ids.cast("array<int>"))

    def round_trip(self, docs: DataFrame, keep_ids: bool = False) -> DataFrame:
        """Tokenize like :meth:`encode`, but add a token count and digests for comparing job runs.

        Adds ``n_tokens``, ``ids_sha256`` (over the ids as little-endian 32-bit integers) and
        ``decoded_sha256`` (over the output of :meth:`decode`).
        """
        schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"

        # Spark chains this UDF with the encoder in one Python worker, avoiding a JVM round trip.
        @F.arrow_udf(f"{schema}, token_ids array<int>" if keep_ids else schema)
        def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                chunks = slice_by_size(
                    batch.value_lengths().to_numpy(), _TOKENS_PER_BATCH
                )
                texts = chain.from_iterable(
                    self._decoded(batch[chunk]) for chunk in chunks
                )
                results = {
                    "n_tokens": batch.value_lengths().cast(pa.int64()),
                    "ids_sha256": _sha256(
                        ids.values.to_numpy().astype("<u4") for ids in batch
                    ),
                    "decoded_sha256": _sha256(text.as_buffer() for text in texts),
                }
                if keep_ids:
                    results["token_ids"] = batch
                yield pa.record_batch(results).to_struct_array()

        return with_struct_fields(docs, compute_digests(self.token_ids(F.col("text"))))

    def _decoded(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self.spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        if tokens.null_count:
            offsets = lengths_to_offsets(tokens.is_valid().to_numpy(False))[offsets]
        known_tokens = pa.ListArray.from_arrays(
            offsets.astype(np.int32), tokens.drop_null()
        )
        return pc.binary_join(known_tokens, " ")


class _TokenIdCache:
    """An LRU cache of token id lists, stored in Arrow arrays to use far less memory than a dict."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._keys = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def get(self, keys: pa.Array, encode: Callable[[pa.Array], pa.Array]) -> pa.Array:
        """Look up distinct keys, encoding cache misses and evicting least recently used entries."""
        key_indices = pc.index_in(self._keys, keys).fill_null(-1).to_numpy()
        hits = np.flatnonzero(key_indices >= 0)
        take_indices = np.full(len(keys), -1)
        take_indices[key_indices[hits]] = np.arange(len(hits))
        misses = np.flatnonzero(take_indices < 0)
        ids = self._ids.take(hits)
        if len(misses):
            take_indices[misses] = np.arange(len(hits), len(keys))
            ids = pa.concat_arrays([ids, encode(keys.take(misses))])
        ids = ids.take(take_indices)
        retained = np.flatnonzero(key_indices < 0)[: max(self._capacity - len(keys), 0)]
        self._keys = pa.concat_arrays([keys, self._keys.take(retained)])
        self._ids = pa.concat_arrays([ids, self._ids.take(retained)])
        return ids


class TextEncoder:
    """A per-task encoder that caches token ids for whitespace-delimited *runs* and for words."""

    def __init__(
        self, vocabulary: WordBpe, cache_size: int = _MAX_CACHE_ENTRIES
    ) -> None:
        self._trie_encoder = TrieEncoder(vocabulary.symbol_ids, vocabulary.merges)
        self._special = vocabulary.special_ids
        self._split_special = regex.compile(
            r"(\L<special>)", special=[*self._special] or " "
        ).split
        self._find_words = regex.compile(_WORD_PATTERN).findall
        steps = [tokenizers.normalizers.NFC(), tokenizers.normalizers.Lowercase()]
        self._normalizer = tokenizers.normalizers.Sequence(steps)
        pattern = tokenizers.Regex(_WORD_PATTERN)
        self._splitter = tokenizers.pre_tokenizers.Split(
            pattern, "removed", invert=True
        )
        self._of_runs = _TokenIdCache(cache_size)
        self._of_words = _TokenIdCache(cache_size)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        runs = split_words(texts)
        codes, distinct = runs.coded()
        return _concat_lists(
            self._of_runs.get(distinct, self._encode_runs).take(codes), runs.offsets
        )

    def _encode_runs(self, runs: pa.Array) -> pa.Array:
        words = map_in_chunks(self._split_runs, runs)
        dict_encoded = words.values.dictionary_encode()
        ids = self._of_words.get(dict_encoded.dictionary, self._encode_words)
        return _concat_lists(ids.take(dict_encoded.indices), words.offsets.to_numpy())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        ids, offsets = self._trie_encoder.encode(words.to_numpy(False).tolist())
        bpe_ids = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
        special_ids = pa.array(zip(self._special.values()), bpe_ids.type)
        overrides = special_ids.take(
            pc.index_in(words, pa.array([*self._special], words.type))
        )
        return pc.coalesce(overrides, bpe_ids)

    def _split_runs(self, runs: pa.Array) -> pa.Array:
        strings = runs.cast(pa.string()).to_numpy(False)
        return pa.array(map(self._words, strings), pa.list_(pa.binary()))

    def _words(self, run: str) -> list[str]:
        """Split a run into special tokens and normalized words."""
        if any(map(run.__contains__, self._special)):
            parts = self._split_special(run)
            word_lists = ([p] if p in self._special else self._words(p) for p in parts)
            return [*chain.from_iterable(word_lists)]
        if run.isascii() or max(run) <= _MAX_LATIN_CHAR:
            return self._find_words(run.lower())
        # Outside the Latin blocks, the result depends on the tokenizers library's Unicode tables.
        normalized = self._normalizer.normalize_str(run)
        return [word for word, _ in self._splitter.pre_tokenize_str(normalized)]


def _concat_lists(lists: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the lists between each pair of consecutive ``offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _sha256(values: Iterable[Buffer]) -> pa.Array:
    return pa.array(
        [hashlib.sha256(value).hexdigest() for value in values], pa.string()
    )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else the next from U+0100."""
    substitutes = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return [
        c if c.isprintable() and c != " " else next(substitutes) for c in characters
    ]
