"""Exact substring deduplication using fixed-size anchor blocks.

Each text is split into non-overlapping blocks of half a window, so every window of words contains a complete block.

1. Index the blocks and probe the index with every block-sized n-gram. Each later occurrence of a window then hits a
   block within the first occurrence.
2. Assign each hit a bounded number of references instead of every text containing its block: one earlier window with
   the same hash per surrounding window. A passage shared by a million texts therefore costs a million comparisons.
3. Fetch the reference's words around the block and extend the match word by word. A match of at least one window is
   an exact duplicate. Overlapping or adjacent duplicates are merged and removed from the text.

Words are never removed based on a hash match alone. Hashes are 64-bit and use a secret key. A collision could only
assign the wrong reference to a hit, which would leave a duplicate in place.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.llm.batches import (
    to_list_array,
    to_struct_array,
    bytes_to_texts,
    apply_in_chunks,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_segment_ids,
    sum_segments,
    ranges,
    flag_run_starts,
)
from spinledger.llm.buckets import (
    estimate_bucket_count,
    shuffle_by_hash,
    find_probe_hits,
    salts,
)
from spinledger.llm.columns import unpack_columns, with_struct_fields
from spinledger.llm.steps import leaving_only_result
from spinledger.llm.words import TokenizedTexts, generate_hash_key
from spinledger.operators.lookups import salted_lookup
from spinledger.runtime.scratch import materialize

# Hits that share a reference and fall within this many words are extended against a single reference passage.
SPAN_WORDS = 256

# ``variant`` distinguishes different texts with the same id. A window whose reference is resolved within its own chunk
# needs no hash and represents a run of ``settled`` windows.
_LOCATION_FIELDS = [("id", "<i8"), ("variant", "<i4"), ("position", "<i4")]
_WINDOW_DTYPE = np.dtype(
    [
        ("hash", "<u8"),
        *_LOCATION_FIELDS,
        ("reference", _LOCATION_FIELDS),
        ("settled", "<i4"),
    ]
)
_MATCH_RUN_SCHEMA = "id bigint, variant int, first int, last int, source bigint, source_variant int, shift int"
_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, repeats array<struct<start: bigint, end: bigint>>"


def remove_duplicate_passages(
    documents: DataFrame, window: int = 20, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove from ``text`` every word covered by a sequence of ``window`` consecutive words that occurs earlier.

    An occurrence is earlier if it has a smaller ``key``, or the same key and a smaller word position. Windows are
    matched against the original input, and words must be byte-identical. Retained text keeps its spacing. Adds
    ``n_words``, ``n_removed`` and ``repeats`` (the maximal removed ranges as zero-based, end-exclusive word positions).

    All rows are returned. Null texts, texts shorter than the window and rows with a null key are unchanged; rows with
    a null key also never count as earlier occurrences. Rows tied on key and position are not deduplicated against each
    other, so duplicate rows get identical results. Texts are searched without truncation. Input columns with the same
    names as the added columns are overwritten and all others are preserved, even for empty input.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    keyed_df = documents.select(
        F.col(key).cast("bigint").alias("id"),
        F.hash(text).alias("variant"),
        F.struct("*").alias("row"),
    )
    texts = documents.select(
        F.col(key).cast("bigint").alias("id"), F.col(text).alias("text")
    )
    # Avoid a broadcast join: duplicate passages compress to almost nothing on disk but are broadcast at full size.
    references_df = _find_references(texts.where("id IS NOT NULL"), window).hint(
        "merge"
    )
    joined_df = salted_lookup(keyed_df, references_df, ["id", "variant"])
    reference_cols = F.col("references.start"), F.col("references.passage")
    result_struct = apply_in_chunks(
        partial(_cut, window=window),
        _RESULT_SCHEMA,
        F.col("row")[text],
        *reference_cols,
    )
    result_df = with_struct_fields(joined_df.select("row", "references"), result_struct)
    added_cols = {name: F.col(name) for name in ("n_words", "n_removed", "repeats")}
    return unpack_columns(result_df, "row", {text: F.col("text")} | added_cols)


@leaving_only_result
def _find_references(texts: DataFrame, window: int) -> DataFrame:
    """Collect ``references`` for each text with hits: an earlier ``passage`` and its aligned ``start`` in the text."""
    alignments_df = materialize(_align_spans(texts, window))
    source_keys = ["source", "source_variant"]
    spans_df = materialize(
        alignments_df.groupBy(*source_keys).agg(F.collect_set("span").alias("spans"))
    )
    sources_df = texts.select(
        F.col("id").alias("source"), F.hash("text").alias("source_variant"), "text"
    )
    passages_col = apply_in_chunks(
        _extract_passages,
        "array<string>",
        F.col("text"),
        F.col("spans.first"),
        F.col("spans.words"),
    )
    # Avoid a broadcast join: span lists compress so well that their on-disk size does not bound their broadcast size.
    passages_df = (
        salted_lookup(sources_df, spans_df.hint("merge"), source_keys, how="inner")
        .select(
            *source_keys,
            F.inline_outer(F.arrays_zip("spans", passages_col)).alias(
                "span", "passage"
            ),
        )
        .dropDuplicates([*source_keys, "span"])
    )
    joined_df = salted_lookup(
        alignments_df, materialize(passages_df), [*source_keys, "span"], ["id"], "inner"
    )
    return joined_df.groupBy("id", "variant").agg(
        F.collect_list(F.struct("start", "passage")).alias("references")
    )


def _align_spans(texts: DataFrame, window: int) -> DataFrame:
    """Align the words around hits, beginning at ``start``, with a word ``span`` in the referenced ``source`` text."""
    block = (window + 1) // 2
    key = generate_hash_key()
    num_buckets = estimate_bucket_count(texts)
    hits_df = find_probe_hits(
        texts, num_buckets, partial(_build_probes, block=block, key=key)
    )
    hits_df = materialize(
        hits_df.groupBy("id").agg(F.collect_set("position").alias("hits"))
    )
    candidates_df = salted_lookup(texts, hits_df, ["id"], how="inner").withColumn(
        "variant", F.hash("text")
    )
    build_windows = partial(_build_hit_windows, block=block, window=window, key=key)
    matches_df = shuffle_by_hash(
        candidates_df,
        num_buckets,
        _WINDOW_DTYPE,
        build_windows,
        _build_match_runs,
        _MATCH_RUN_SCHEMA,
    )
    span_expr = f"struct(min(first) - shift AS first, max(last) - min(first) + {window} AS words) AS span"
    pair_keys = ["id", "variant", "source", "source_variant"]
    grouped = matches_df.groupBy(*pair_keys, "shift", F.expr(f"first div {SPAN_WORDS}"))
    return grouped.agg(F.min("first").alias("start"), F.expr(span_expr)).select(
        *pair_keys, "start", "span"
    )


def _build_probes(texts: pa.Array, block: int, key: int = 0) -> tuple[np.ndarray, ...]:
    words = TokenizedTexts(texts, key)
    text_idx, window_starts = words.windows(block)
    positions = window_starts - words.offsets[text_idx]
    return (
        text_idx,
        positions,
        words.run_hashes(window_starts, block),
        positions % block == 0,
    )


def _build_hit_windows(
    lot: pa.RecordBatch, block: int, window: int, key: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build the windows around each hit, resolving same-chunk references locally to reduce skew from hot keys."""
    lot = lot.filter(
        flag_run_starts(lot["id"].to_numpy())
        | flag_run_starts(lot["variant"].to_numpy())
    )
    words = TokenizedTexts(lot["text"], key)
    hits = _positions_to_word_indices(words, lot["hits"])
    text_idx, window_starts = words.windows(window)
    is_near_hit = _covered(np.maximum(hits - block + 1, 0), hits + 1, len(words))[
        window_starts
    ]
    text_idx = text_idx[is_near_hit]
    window_starts = window_starts[is_near_hit]

    records = np.zeros(len(window_starts), _WINDOW_DTYPE)
    records["id"], records["variant"] = (
        lot["id"].to_numpy()[text_idx],
        lot["variant"].to_numpy()[text_idx],
    )
    records["position"], records["hash"] = window_starts - words.offsets[
        text_idx
    ], words.run_hashes(window_starts, window)
    dup_idx, earliest_idx = _match_first_occurrences(records)
    ref_idx = _match_nearest_occurrences(dup_idx, earliest_idx, text_idx)
    is_run_start = (
        flag_run_starts(text_idx[dup_idx])
        | flag_run_starts(text_idx[ref_idx])
        | flag_run_starts(window_starts[dup_idx] - window_starts[ref_idx])
    )
    is_run_start |= flag_run_starts(
        window_starts[dup_idx] - np.arange(len(dup_idx))
    ) | (records["position"][dup_idx] % SPAN_WORDS == 0)
    runs = _build_resolved_runs(
        records,
        dup_idx[is_run_start],
        ref_idx[is_run_start],
        np.diff(np.flatnonzero(is_run_start), append=len(dup_idx)),
    )
    bucket_hashes = words.run_hashes(np.delete(window_starts, dup_idx), window, seed=1)
    return np.concatenate([np.delete(records, dup_idx), runs]), np.concatenate(
        [bucket_hashes, salts(runs)]
    )


def _build_match_runs(records: np.ndarray) -> pa.RecordBatch:
    """Build runs of windows (``first`` to ``last``) whose references start ``shift`` words earlier in ``source``."""
    unresolved = records[records["settled"] == 0]
    runs = np.concatenate(
        [
            records[records["settled"] > 0],
            _build_resolved_runs(unresolved, *_match_first_occurrences(unresolved), 1),
        ]
    )
    run_starts = runs["position"]
    reference = runs["reference"]
    run_cols = [
        runs["id"],
        runs["variant"],
        run_starts,
        run_starts + runs["settled"] - 1,
    ]
    source_cols = [
        reference["id"],
        reference["variant"],
        run_starts - reference["position"],
    ]
    return pa.record_batch(
        list(map(np.ascontiguousarray, run_cols + source_cols)),
        _MATCH_RUN_SCHEMA.split()[::2],
    )


def _build_resolved_runs(
    records: np.ndarray,
    dup_idx: np.ndarray,
    ref_idx: np.ndarray,
    lengths: np.ndarray | int,
) -> np.ndarray:
    runs = records.take(dup_idx)
    runs["hash"], runs["settled"] = 0, lengths
    for name, _ in _LOCATION_FIELDS:
        runs["reference"][name] = records[name][ref_idx]
    return runs


def _match_first_occurrences(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicate windows and, for each, of its hash's first occurrence by id and position."""
    unique_hashes, group_ids = np.unique(records["hash"], return_inverse=True)
    is_earliest = np.ones(len(records), bool)
    for values in (records["id"], records["position"]):
        group_min = np.full(
            len(unique_hashes), np.iinfo(values.dtype).max, values.dtype
        )
        np.minimum.at(group_min, group_ids[is_earliest], values[is_earliest])
        is_earliest &= values == group_min[group_ids]
    earliest_by_group = np.empty(len(unique_hashes), np.int64)
    earliest_by_group[group_ids[is_earliest]] = np.flatnonzero(is_earliest)
    return np.flatnonzero(~is_earliest), earliest_by_group[group_ids[~is_earliest]]


def _match_nearest_occurrences(
    dup_idx: np.ndarray, earliest_idx: np.ndarray, text_idx: np.ndarray
) -> np.ndarray:
    """Match each window to its previous occurrence in the same text, if any, so periodic text forms a single run."""
    order = np.argsort(earliest_idx, kind="stable")
    successor_idx = np.flatnonzero(
        ~(
            flag_run_starts(earliest_idx[order])
            | flag_run_starts(text_idx[dup_idx[order]])
        )
    )
    nearest_idx = earliest_idx.copy()
    nearest_idx[order[successor_idx]] = dup_idx[order[successor_idx - 1]]
    return nearest_idx


def _extract_passages(texts: pa.Array, firsts: pa.Array, counts: pa.Array) -> pa.Array:
    """Extract each text's passages, given their start positions (``firsts``) and lengths in words (``counts``)."""
    words, (positions, offsets) = TokenizedTexts(texts), flatten_lists(firsts)
    text_idx = offsets_to_segment_ids(offsets)
    lengths = np.clip(words.counts[text_idx] - positions, 0, flatten_lists(counts)[0])
    passage_words = words.spelled().take(
        ranges(words.offsets[text_idx] + positions, lengths)
    )
    return to_list_array(
        pc.binary_join(to_list_array(passage_words, lengths_to_offsets(lengths)), " "),
        offsets,
    )


def _extend_matches(
    words: TokenizedTexts, starts: pa.Array, passages: pa.Array, window: int
) -> np.ndarray:
    """Compare texts with their reference passages and return the starting word index of each fully matching window."""
    ref_words, (positions, offsets) = TokenizedTexts(passages.flatten()), flatten_lists(
        starts
    )
    text_idx = offsets_to_segment_ids(offsets)
    lengths = np.clip(words.counts[text_idx] - positions, 0, ref_words.counts)
    word_idx = ranges(words.offsets[text_idx] + positions, lengths)
    is_match = pc.equal(
        words.spelled().take(word_idx),
        ref_words.spelled().take(ranges(ref_words.offsets[:-1], lengths)),
    )
    match_cumsum = lengths_to_offsets(is_match.to_numpy(zero_copy_only=False))
    window_starts = ranges(
        lengths_to_offsets(lengths)[:-1], np.maximum(lengths - window + 1, 0)
    )
    return np.sort(
        word_idx[
            window_starts[
                match_cumsum[window_starts + window] - match_cumsum[window_starts]
                == window
            ]
        ]
    )


def _cut(
    texts: pa.Array, positions: pa.Array, passages: pa.Array, window: int
) -> pa.Array:
    words = TokenizedTexts(texts)
    window_starts = _extend_matches(words, positions, passages, window)
    text_idx = np.searchsorted(words.offsets, window_starts, "right") - 1
    is_range_start = flag_run_starts(text_idx) | (
        np.diff(window_starts, prepend=0) > window
    )
    starts = window_starts[is_range_start]
    ends = window_starts[np.roll(is_range_start, -1)] + window
    text_idx = text_idx[is_range_start]
    repeat_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))

    # Remove each duplicate passage together with its trailing whitespace.
    next_word_starts = np.append(words.starts, len(words.data))[ends]
    byte_lengths = (
        np.minimum(next_word_starts, words.borders[text_idx + 1]) - words.starts[starts]
    )
    retained_bytes = np.delete(words.data, ranges(words.starts[starts], byte_lengths))
    deduplicated_texts = bytes_to_texts(
        retained_bytes, words.borders - lengths_to_offsets(byte_lengths)[repeat_offsets]
    )
    text_offsets = words.offsets[text_idx]
    return to_struct_array(
        text=pc.if_else(texts.is_valid(), deduplicated_texts, None),
        n_words=words.counts,
        n_removed=sum_segments(ends - starts, repeat_offsets),
        repeats=to_list_array(
            to_struct_array(start=starts - text_offsets, end=ends - text_offsets),
            repeat_offsets,
        ),
    )


def _positions_to_word_indices(
    words: TokenizedTexts, positions: pa.Array
) -> np.ndarray:
    """Convert per-text positions to flat word indices, dropping positions past the end of their text."""
    values, offsets = flatten_lists(positions)
    text_idx = offsets_to_segment_ids(offsets)
    return (words.offsets[text_idx] + values)[values < words.counts[text_idx]]


def _covered(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of the positions covered by at least one range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=length + 1)
            - np.bincount(ends, minlength=length + 1)
        )[:length]
        > 0
    )
