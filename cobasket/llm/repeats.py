"""Find duplicate windows in a corpus without shuffling every window.

A *window* is a fixed number of consecutive tokens (bytes or words). Its *anchor* is the shorter
n-gram within it that has the smallest hash (winnowing; Schleimer, Wilkerson and Aiken, 2003). Equal
windows have the same anchor at the same offset, and adjacent windows usually share an anchor.

1. Shuffle only the anchor hashes to find those that occur more than once.
2. Join documents with the repeated anchors and extract an *excerpt* for each occurrence: the text
   of all its windows. In periodic text, consecutive copies of an excerpt are run-length encoded
   as ``n_echoes``.
3. Partition excerpts by anchor and compare their texts with a :class:`Matcher`. Hashes are only
   used for partitioning, so a collision cannot change the result.
4. Split skewed anchors into *salt buckets* (the ``share`` column). The first occurrence of each
   window in a bucket is matched again: first in small blocks, keyed by their long common core,
   and then, if that key is also skewed, individually, keyed by a hash of the whole window.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple, Protocol, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cobasket.execution.joins import lookup
from cobasket.execution.lineage import save_and_clean_shuffle
from cobasket.functions.planning import let
from cobasket.llm.arrays import (
    TokenizedTexts,
    hash_binary_values,
    mix_hashes,
    lengths_to_parent_indices,
    iter_chunk_slices,
    run_offsets,
    reduce_sliding_windows,
    concat_ranges,
    rebatch_by_group,
)
from cobasket.llm.documents import (
    DOC_KEY_COLUMNS,
    NULL_ID_ORDER,
    document_key,
    unique_column_name,
    text_or_empty,
)

# Default number of excerpts per salt bucket of an anchor.
ROWS_PER_SALT_BUCKET = 1 << 13

# Approximate batch sizes for map-side anchor aggregation and for excerpt matching.
_ANCHORS_AT_ONCE = 1 << 20
_EXCERPTS_AT_ONCE = 1 << 11

# Anchor hashes are truncated to this many bits. More would only increase the shuffle size.
_ANCHOR_BITS = 48

_NO_WINDOW = np.uint64(2**64 - 1)

_EXCERPT_COLUMNS = (
    "anchor",
    "share",
    "n_shares",
    *DOC_KEY_COLUMNS,
    "start",
    "lead",
    "n_echoes",
    "period",
)
_RUN_COLUMNS = (
    *DOC_KEY_COLUMNS,
    "start",
    "end",
    "source_order",
    "source_hash",
    "source_start",
)

# Matching outputs both runs of repeated windows (non-null `end`) and unresolved excerpts.
_EXCERPT_SCHEMA = pa.schema(
    dict.fromkeys(_EXCERPT_COLUMNS, pa.int64()) | {"text": pa.binary()}
)
_MATCH_RESULT_SCHEMA = pa.unify_schemas(
    [_EXCERPT_SCHEMA, pa.schema(dict.fromkeys(_RUN_COLUMNS, pa.int64()))]
)


class Excerpts(NamedTuple):
    """A batch of excerpts and their windows, in corpus order within each anchor."""

    units: TokenizedTexts
    groups: np.ndarray  # per excerpt: zero-based group id of its anchor
    leads: np.ndarray  # per excerpt: token offset of its anchor
    owners: np.ndarray  # per window: index of its excerpt
    places: np.ndarray  # per window: token offset within its excerpt


class Matcher(Protocol):
    """Strategy for tokenizing texts and comparing windows that share an anchor."""

    length: int
    anchor_length: int
    within_documents: bool

    def split(self, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts or excerpts."""

    def anchor_hashes(self, tokens: TokenizedTexts) -> np.ndarray:
        """Return a 64-bit hash of every n-gram of ``anchor_length`` tokens."""

    def classes(self, excerpts: Excerpts) -> np.ndarray:
        """Return a small class id per window, shared by exactly the equal windows of one anchor."""


def find_repeats(
    docs: DataFrame, matcher: Matcher, rows_per_bucket: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Find runs of windows that also occur earlier in the corpus.

    Each row has the document key, the run's ``start`` and ``end`` token offsets, and the
    ``source_order``, ``source_hash`` and ``source_start`` of an earlier occurrence.
    """
    if rows_per_bucket < 2:
        raise ValueError("share_rows must be at least 2")
    repeated_anchors = save_and_clean_shuffle(_repeated_anchors(docs, matcher)).frame
    anchors_by_doc = (
        _with_salt_bucket_count(repeated_anchors, F.sum("n"), rows_per_bucket)
        .groupBy("route")
        .agg(F.collect_list(F.struct("anchor", "n_shares")).alias("anchors"))
    )
    excerpts = (
        docs.select("doc_id", "text")
        .join(
            anchors_by_doc.hint("merge"),
            _document_join_key(*document_key()) == F.col("route"),
        )
        .select(*document_key(), text_or_empty().alias("text"), "anchors")
        .mapInArrow(
            partial(_extract_excerpts, matcher=matcher),
            from_arrow_schema(_EXCERPT_SCHEMA),
        )
    )
    run_dfs = []
    width = math.isqrt(matcher.length - matcher.anchor_length + 1)
    while True:
        partitioned = excerpts.repartition("anchor", "share")
        matched = partitioned.sortWithinPartitions(
            "anchor", "share", *DOC_KEY_COLUMNS, "start"
        ).mapInArrow(
            partial(_resolve_repeats, matcher=matcher, width=width),
            from_arrow_schema(_MATCH_RESULT_SCHEMA),
        )
        results = save_and_clean_shuffle(matched, n_undecided="count(anchor)")
        run_dfs.append(results.frame.where(F.isnotnull("end")).select(*_RUN_COLUMNS))
        if not results.metrics["n_undecided"]:
            return reduce(DataFrame.union, run_dfs)
        unresolved = results.frame.where(F.isnull("end")).select(_EXCERPT_SCHEMA.names)
        excerpts = _resalt_unresolved(unresolved, width, rows_per_bucket)
        width = 1


def partition_by_document(runs: DataFrame) -> DataFrame:
    """Repartition runs so that :func:`merge_runs` and :func:`with_spans` need not reshuffle them."""
    return runs.withColumn(
        "route", _document_join_key(*map(F.col, DOC_KEY_COLUMNS))
    ).repartition("route")


def merge_runs(runs: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Merge overlapping or adjacent runs from :func:`partition_by_document` with equal ``extra_keys``."""
    group_keys = ["route", *DOC_KEY_COLUMNS, *extra_keys]
    window_spec = Window.partitionBy(*group_keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = F.when(
        F.col("start") > F.coalesce(prev_max_end, F.lit(-1)), F.col("start")
    )
    merged_start = F.max("opens").over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        runs.withColumn("opens", new_span_start)
        .withColumn("start", merged_start)
        .groupBy(*group_keys, "start")
        .agg(F.max("end").alias("end"))
    )


def with_spans(docs: DataFrame, spans: DataFrame, output_col: str) -> DataFrame:
    """Add a column with each document's spans from :func:`merge_runs` as a sorted array."""
    join_key_col = unique_column_name(docs, "route")
    spans_col = unique_column_name(docs, "listed")
    spans_by_doc = spans.groupBy(F.col("route").alias(join_key_col)).agg(
        F.sort_array(F.collect_list(F.struct("start", "end", "text_hash"))).alias(
            spans_col
        )
    )
    doc_order, text_hash = document_key()
    joined = docs.join(
        spans_by_doc.hint("merge"),
        _document_join_key(doc_order, text_hash) == F.col(join_key_col),
        "left",
    )
    matching_spans = let(
        text_hash, lambda h: F.filter(spans_col, lambda span: span["text_hash"] == h)
    )
    output_spans = F.transform(
        matching_spans, lambda span: span.dropFields("text_hash")
    )
    return joined.withColumn(output_col, F.coalesce(output_spans, F.array())).drop(
        join_key_col, spans_col
    )


def map_span_gaps(
    spans: Column, length: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Return an array of ``func(start, end)`` for each gap before, between and after sorted spans."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], length)
    return F.zip_with(starts.cast("array<int>"), ends.cast("array<int>"), func)


def total_span_length(spans: Column) -> Column:
    """Return the total number of tokens in non-overlapping spans."""
    return F.aggregate(
        spans, F.expr("0L"), lambda acc, span: acc + span["end"] - span["start"]
    )


def _document_join_key(doc_order: Column, text_hash: Column) -> Column:
    """Return the document join key: the id, or the text hash if the id is null."""
    return F.when(doc_order != NULL_ID_ORDER, doc_order).otherwise(text_hash)


def _with_salt_bucket_count(
    df: DataFrame, n_excerpts: Column, rows_per_bucket: int
) -> DataFrame:
    """Add ``n_shares``, each anchor's salt bucket count, given an aggregate counting its excerpts."""
    bucket_counts = df.groupBy("anchor").agg(
        F.ceil(n_excerpts / rows_per_bucket).alias("n_shares")
    )
    return lookup(df, bucket_counts.where("n_shares > 1"), "anchor", "left").fillna(
        {"n_shares": 1}
    )


def _resalt_unresolved(
    unresolved: DataFrame, width: int, rows_per_bucket: int
) -> DataFrame:
    """Assign unresolved excerpts to salt buckets for the next matching pass.

    Cores have to be counted. Single windows do not, as each bucket emits only the first occurrence.
    """
    if width > 1:
        with_counts = _with_salt_bucket_count(
            unresolved.drop("n_shares"), F.count("*"), rows_per_bucket
        )
        return with_counts.withColumn(
            "share", F.pmod(F.xxhash64(*DOC_KEY_COLUMNS, "start"), "n_shares")
        )
    salt = F.floor(F.col("share") / rows_per_bucket)
    n_buckets = F.ceil(F.col("n_shares") / rows_per_bucket)
    return unresolved.withColumns({"share": salt, "n_shares": n_buckets})


def _repeated_anchors(docs: DataFrame, matcher: Matcher) -> DataFrame:
    """Count the occurrences of each non-unique anchor per document, as ``anchor, route, n``."""
    # The `spare` flag depends on row order, so sort to keep task retries deterministic.
    keyed_docs = docs.select(
        _document_join_key(*document_key()).alias("route"),
        text_or_empty().alias("text"),
    )
    anchors = keyed_docs.sortWithinPartitions("route", "text").mapInArrow(
        partial(_count_anchors, matcher=matcher),
        "anchor long, route long, n long, spare boolean",
    )
    window_spec = Window.partitionBy("anchor", F.when(F.col("spare"), F.col("route")))
    with_totals = anchors.withColumn("total", F.sum("n").over(window_spec))
    return with_totals.where("spare OR total > 1").select("anchor", "route", "n")


class _WinnowedRuns(NamedTuple):
    """Runs of windows sharing one anchor occurrence. Positions index the tokens of all texts."""

    anchors: np.ndarray
    owners: np.ndarray
    firsts: np.ndarray
    n_windows: np.ndarray
    leads: np.ndarray

    def take(self, selection: np.ndarray) -> Self:
        return self._make(column[selection] for column in self)


def _winnow(tokens: TokenizedTexts, matcher: Matcher) -> _WinnowedRuns:
    hashes = matcher.anchor_hashes(tokens)
    # Pack the position into the low 32 bits so that ties for the minimum go to the leftmost hash.
    packed = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    window_mins = reduce_sliding_windows(
        packed, matcher.length - matcher.anchor_length + 1, np.minimum
    )
    n_cross_boundary = np.minimum(np.diff(tokens.offsets), matcher.length - 1)
    cross_boundary = concat_ranges(
        tokens.offsets[1:] - n_cross_boundary, n_cross_boundary
    )
    window_mins[cross_boundary[cross_boundary < len(window_mins)]] = _NO_WINDOW
    run_bounds = run_offsets(window_mins)
    is_valid = window_mins[run_bounds[:-1]] != _NO_WINDOW
    run_starts = run_bounds[:-1][is_valid]
    anchor_positions = window_mins[run_starts].astype(np.uint32).astype(np.int64)
    anchors = (hashes[anchor_positions] % (1 << _ANCHOR_BITS)).astype(np.int64)
    doc_indices = np.searchsorted(tokens.offsets, run_starts, side="right") - 1
    return _WinnowedRuns(
        anchors,
        doc_indices,
        run_starts,
        np.diff(run_bounds)[is_valid],
        anchor_positions - run_starts,
    )


def _count_anchors(
    batches: Iterable[pa.RecordBatch], matcher: Matcher
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate anchor counts per document before the shuffle.

    Two rows prove that an anchor repeats. Further rows are flagged ``spare`` and need not be
    shuffled to the same partition.
    """

    def aggregate_counts(buffer: list[np.ndarray]) -> pa.RecordBatch:
        pairs = np.concatenate(buffer, axis=1)
        anchors, join_keys = pairs[:, np.argsort(pairs[0], kind="stable")]
        run_bounds = run_offsets(anchors, join_keys)
        anchors = anchors[run_bounds[:-1]]
        join_keys = join_keys[run_bounds[:-1]]
        is_known_repeat = np.zeros(len(anchors), bool)
        is_known_repeat[2:] = anchors[2:] == anchors[:-2]
        return pa.record_batch(
            [anchors, join_keys, np.diff(run_bounds), is_known_repeat], column_names
        )

    column_names = ["anchor", "route", "n", "spare"]
    buffer, n_buffered = [], 0
    for batch in batches:
        join_keys, texts = batch.columns
        for chunk in iter_chunk_slices(texts):
            runs = _winnow(matcher.split(texts[chunk]), matcher)
            buffer.append(
                np.stack([runs.anchors, join_keys[chunk].to_numpy()[runs.owners]])
            )
            n_buffered += len(runs.anchors)
            if n_buffered >= _ANCHORS_AT_ONCE:
                yield aggregate_counts(buffer)
                buffer, n_buffered = [], 0
    if n_buffered:
        yield aggregate_counts(buffer)


def _extract_excerpts(
    batches: Iterable[pa.RecordBatch], matcher: Matcher
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.take(
            run_offsets(*(batch[name].to_numpy() for name in DOC_KEY_COLUMNS))[:-1]
        )
        for chunk in iter_chunk_slices(batch["text"]):
            docs = batch[chunk]
            repeated_anchors, n_buckets = docs["anchors"].flatten().flatten()
            tokens = matcher.split(docs["text"])
            runs = _winnow(tokens, matcher)
            anchor_indices = (
                pc.index_in(runs.anchors, repeated_anchors).fill_null(-1).to_numpy()
            )
            runs, anchor_indices = (
                runs.take(anchor_indices >= 0),
                anchor_indices[anchor_indices >= 0],
            )
            stops = runs.firsts + runs.n_windows + matcher.length - 1
            texts = tokens.excerpts(runs.firsts, stops)
            deduped_indices = _deduplicate_consecutive_excerpts(runs, texts)
            n_copies = np.diff(deduped_indices, append=len(texts)) - 1
            runs, n_buckets = (
                runs.take(deduped_indices),
                n_buckets.to_numpy()[anchor_indices[deduped_indices]],
            )
            doc_orders, text_hashes = (
                docs[name].to_numpy()[runs.owners] for name in DOC_KEY_COLUMNS
            )
            starts = runs.firsts - tokens.offsets[runs.owners]
            salt_hashes = mix_hashes(
                mix_hashes((doc_orders ^ text_hashes).view(np.uint64))
                + starts.view(np.uint64)
            )
            yield pa.record_batch(
                {
                    "anchor": runs.anchors,
                    "share": salt_hashes.view(np.int64) % n_buckets,
                    "n_shares": n_buckets,
                    "doc_order": doc_orders,
                    "text_hash": text_hashes,
                    "start": starts,
                    "lead": runs.leads,
                    "n_echoes": n_copies,
                    "period": np.where(n_copies, runs.n_windows, 0),
                    "text": texts.take(deduped_indices),
                }
            )


def _deduplicate_consecutive_excerpts(
    runs: _WinnowedRuns, texts: pa.Array
) -> np.ndarray:
    """Return the indices of excerpts that do not directly follow an equal one in their document."""
    is_duplicate = np.zeros(len(texts), bool)
    is_duplicate[1:] = (np.diff(runs.firsts) == runs.n_windows[:-1]) & (
        np.diff(runs.owners) == 0
    )
    is_duplicate[1:] &= pc.equal(texts[1:], texts[:-1]).to_numpy(False)
    return np.flatnonzero(~is_duplicate)


class _WindowMatches(NamedTuple):
    """Each window's location, the index of its first occurrence, and whether it is a repeat."""

    excerpts: Excerpts
    length: int
    orders: np.ndarray
    text_hashes: np.ndarray
    starts: np.ndarray
    sources: np.ndarray
    is_repeat: np.ndarray

    def runs(
        self,
        first_windows: np.ndarray,
        sources: np.ndarray,
        n_windows: np.ndarray,
        shifts: np.ndarray | int,
    ) -> pa.RecordBatch:
        """Build a record batch of runs that start ``shifts`` tokens after ``first_windows``."""
        starts = self.starts[first_windows] + shifts
        return pa.record_batch(
            {
                "doc_order": self.orders[first_windows],
                "text_hash": self.text_hashes[first_windows],
                "start": starts,
                "end": starts + n_windows + self.length - 1,
                "source_order": self.orders[sources],
                "source_hash": self.text_hashes[sources],
                "source_start": self.starts[sources],
            }
        )


def _match_windows(
    batch: pa.RecordBatch, group_offsets: np.ndarray, matcher: Matcher
) -> _WindowMatches:
    tokens = matcher.split(batch["text"])
    n_windows = np.diff(tokens.offsets) - matcher.length + 1
    excerpt_indices = lengths_to_parent_indices(n_windows)
    window_offsets = concat_ranges(np.zeros_like(n_windows), n_windows)
    excerpts = Excerpts(
        tokens,
        lengths_to_parent_indices(np.diff(group_offsets)),
        batch["lead"].to_numpy(),
        excerpt_indices,
        window_offsets,
    )
    class_ids = matcher.classes(excerpts)
    first_by_class = np.full(class_ids.max() + 1, len(class_ids))
    np.minimum.at(first_by_class, class_ids, np.arange(len(class_ids)))
    sources = first_by_class[class_ids]
    doc_orders, text_hashes = (
        batch[name].to_numpy()[excerpt_indices] for name in DOC_KEY_COLUMNS
    )
    starts = batch["start"].to_numpy()[excerpt_indices] + window_offsets
    is_repeat = (doc_orders != doc_orders[sources]) | (
        text_hashes != text_hashes[sources]
    )
    if matcher.within_documents:
        is_repeat |= starts != starts[sources]
    return _WindowMatches(
        excerpts, matcher.length, doc_orders, text_hashes, starts, sources, is_repeat
    )


def _resolve_repeats(
    batches: Iterable[pa.RecordBatch], matcher: Matcher, width: int
) -> Iterator[pa.RecordBatch]:
    for batch, group_offsets in rebatch_by_group(
        batches, ["anchor", "share"], _EXCERPTS_AT_ONCE
    ):
        matches = _match_windows(batch, group_offsets, matcher)
        runs = _repeated_runs(batch, matches, matcher)
        for result in chain(runs, _unresolved_windows(batch, matches, matcher, width)):
            null_columns = {
                field.name: pa.nulls(len(result), field.type)
                for field in _MATCH_RESULT_SCHEMA
            }
            yield pa.record_batch(
                null_columns | dict(zip(result.column_names, result.columns))
            )


def _repeated_runs(
    batch: pa.RecordBatch, matches: _WindowMatches, matcher: Matcher
) -> Iterator[pa.RecordBatch]:
    """Merge repeated windows into runs where both the windows and their sources are consecutive."""
    windows = np.flatnonzero(matches.is_repeat)
    sources = matches.sources[windows]
    excerpt_indices = matches.excerpts.owners
    row_numbers = np.arange(len(windows))
    run_bounds = run_offsets(
        excerpt_indices[windows],
        excerpt_indices[sources],
        windows - row_numbers,
        sources - row_numbers,
    )
    first_windows = windows[run_bounds[:-1]]
    first_sources = sources[run_bounds[:-1]]
    n_windows = np.diff(run_bounds)
    n_copies = batch["n_echoes"].to_numpy()
    periods = batch["period"].to_numpy()
    if matcher.within_documents:
        # Run-length encoded copies use their own excerpt as the source.
        yield matches.runs(first_windows, first_sources, n_windows, shifts=0)
        periodic_excerpts = np.flatnonzero(n_copies)
        base_windows = np.searchsorted(excerpt_indices, periodic_excerpts)
        yield matches.runs(
            base_windows,
            base_windows,
            (n_copies * periods)[periodic_excerpts],
            shifts=periods[periodic_excerpts],
        )
    else:
        # Run-length encoded copies inherit the sources of their excerpt.
        n_occurrences = n_copies[excerpt_indices[first_windows]] + 1
        run_indices = lengths_to_parent_indices(n_occurrences)
        shifts = (
            concat_ranges(np.zeros_like(n_occurrences), n_occurrences)
            * periods[excerpt_indices[first_windows[run_indices]]]
        )
        yield matches.runs(
            first_windows[run_indices],
            first_sources[run_indices],
            n_windows[run_indices],
            shifts,
        )


def _unresolved_windows(
    batch: pa.RecordBatch, matches: _WindowMatches, matcher: Matcher, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield shorter excerpts for windows that may still have a source in another salt bucket.

    Windows are grouped into blocks of ``width``, aligned to the anchor so that equal windows fall
    into the same block. The *core* covered by all windows of a block becomes their new anchor.
    """
    tokens, _, anchor_offsets, excerpt_indices, window_offsets = matches.excerpts
    windows = np.flatnonzero(
        (batch["n_shares"].to_numpy() > 1)[excerpt_indices] & ~matches.is_repeat
    )
    blocks, core_offsets = np.divmod(
        anchor_offsets[excerpt_indices[windows]] - window_offsets[windows], width
    )
    run_bounds = run_offsets(excerpt_indices[windows], blocks)
    n_copies = batch["n_echoes"].to_numpy() * (not matcher.within_documents)
    for chunk_start in range(0, len(run_bounds) - 1, _EXCERPTS_AT_ONCE):
        chunk_bounds = run_bounds[chunk_start : chunk_start + _EXCERPTS_AT_ONCE + 1]
        first, last, core_offset = (
            windows[chunk_bounds[:-1]],
            windows[chunk_bounds[1:] - 1],
            core_offsets[chunk_bounds[:-1]],
        )
        starts = tokens.offsets[excerpt_indices[first]] + window_offsets[first]
        cores = tokens.excerpts(
            starts + core_offset, starts + core_offset + matcher.length - width + 1
        )
        yield pa.record_batch(
            {
                name: batch[name].take(excerpt_indices[first])
                for name in ("share", "n_shares", "period", *DOC_KEY_COLUMNS)
            }
            | {
                "anchor": hash_binary_values(cores).view(np.int64),
                "start": matches.starts[first],
                "lead": core_offset,
                "n_echoes": n_copies[excerpt_indices[first]],
                "text": tokens.excerpts(starts, starts + last - first + matcher.length),
            }
        )
