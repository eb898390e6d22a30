"""Group spelling variants using tiled comparisons of padded code-point matrices.

Two distinct words have edit distance 1 if and only if their common prefix and suffix lengths sum to at least the
longer word's length minus one.

Blocking avoids an all-pairs comparison. If the edit falls within a segment of the shorter word, both words match
before and after that segment. Each word is therefore assigned to one block per half, both as the shorter and as the
longer word of a pair. Oversized blocks are split by halving the segment again, and a pair is counted only in the block
whose segment contains its first mismatch. A block that is still oversized with a single-character segment is split
into slices across several tasks.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.llm.batches import lengths_to_offsets, texts_to_bytes, flag_run_starts
from spinledger.llm.steps import leaving_only_result
from spinledger.operators.lookups import salted_lookup
from spinledger.runtime.frames import union_by_name
from spinledger.runtime.scratch import materialize, write_with_metrics
from spinledger.runtime.session import register_package_by_value, task_count

# Basic Latin letters, and the upper half of Latin-1.
LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

BLOCK_WORDS = 1024
TILE_ROWS = 128

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SLICE_KEYS = ("length", "first", "block", "slice")
_PAD_CODE_POINT = 0x110000


def extract_words(
    documents: DataFrame,
    pattern: str = LATIN_WORD_PATTERN,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one (``key``, ``word``) row per pattern match in the full text, lowercasing only A to Z.

    Null and empty texts produce no rows. Duplicate rows are not deduplicated, and other columns are ignored.
    """
    matches_df = documents.select(
        key, F.explode(F.regexp_extract_all(text, F.lit(pattern), 0)).alias("word")
    )
    is_ascii = F.length("word") == F.octet_length("word")
    lowercase_word = F.when(is_ascii, F.lower("word")).otherwise(
        F.translate("word", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
    return matches_df.withColumn("word", lowercase_word)


@leaving_only_result
def spelling_variants(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    ratio: float = 2,
    word: str = "word",
) -> DataFrame:
    """Map each ``word`` with at least ``min_length`` code points and ``min_count`` rows to its canonical spelling.

    ``n`` is the word's frequency, and ``n_near`` counts its neighbours: words that differ by one inserted, deleted or
    substituted code point. The most frequent neighbour becomes its ``form``, with frequency ``form_n``, if it is at
    least ``ratio`` times as frequent; otherwise both are null. Ties are broken by ascending code-point order. ``root``
    is the last word in the chain of forms and is shared by all variants in a group.

    Each row counts as one occurrence, and null and empty words are skipped. Words are compared without truncation.
    Other columns are ignored, and empty input produces an empty result.
    """
    if min_length < 1 or ratio <= 1:
        raise ValueError(
            "words need at least one code point, and a form must be commoner than its variants"
        )
    eligible_df = occurrences.select(F.make_valid_utf8(word).alias("word")).where(
        F.length("word") >= min_length
    )
    words = materialize(
        eligible_df.groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_count)
    )

    register_package_by_value()
    candidates_df = _assign_slices(words, min_length).repartition(
        task_count(words.sparkSession), "block", "slice"
    )
    output_schema = "word string, n bigint, n_near bigint, near string, near_n bigint"
    neighbours_df = candidates_df.sortWithinPartitions(*_SLICE_KEYS).mapInArrow(
        _compare_slices, output_schema
    )
    is_form = F.col("near_n") >= F.col("n") * ratio
    best_form = F.min(
        F.when(is_form, F.struct((-F.col("near_n")).alias("rarity"), "near"))
    )
    forms_df = materialize(
        union_by_name([neighbours_df, words.withColumn("n_near", F.lit(0))])
        .groupBy("word", "n")
        .agg(
            F.sum("n_near").alias("n_near"),
            best_form["near"].alias("form"),
            (-best_form["rarity"]).alias("form_n"),
        )
    )
    resolved_df = forms_df.join(_resolve_roots(forms_df), "word", "left")
    return resolved_df.select(
        "word", "form", F.ifnull("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _assign_slices(words: DataFrame, min_length: int) -> DataFrame:
    """Assign words to block slices. A block's segment is [``first``, ``last``) within the shorter ``length``.

    When a block has several slices, its shorter words are replicated to all of them. These words differ in only one
    character, so their number is bounded by the alphabet size.
    """
    lengths_df = words.selectExpr(
        "*", "explode(array(length(word), length(word) - 1)) AS length"
    )
    pending_df = lengths_df.where(F.col("length") >= min_length).selectExpr(
        "*", "0 AS first", "length AS last"
    )
    assigned_dfs = []
    while pending_df is not None:
        halves_df = (
            pending_df.withColumn("middle", F.expr("int((first + last) div 2)"))
            .selectExpr(
                "word",
                "n",
                "length",
                "stack(2, first, middle, middle, last) AS (first, last)",
            )
            .where("first < last")
            .selectExpr(
                "*",
                "xxhash64(length, first, left(word, first), right(word, length - last)) AS block",
            )
        )
        oversized_blocks = write_with_metrics(
            halves_df.groupBy("block").count().where(F.col("count") > BLOCK_WORDS)
        )
        with_counts_df = salted_lookup(
            halves_df, oversized_blocks.rows, ["block"], ["word"]
        )
        should_split = F.expr("count IS NOT NULL AND last - first > 1")
        assigned_dfs.append(with_counts_df.where(~should_split))
        remaining = (
            write_with_metrics(with_counts_df.where(should_split))
            if oversized_blocks.count
            else oversized_blocks
        )
        pending_df = remaining.rows if remaining.count else None
    return (
        union_by_name(assigned_dfs)
        .withColumn("slices", F.expr(f"int(ceil(ifnull(count, 1) / {BLOCK_WORDS}))"))
        .withColumn("home", F.pmod(F.hash("word"), "slices"))
        .withColumn(
            "slice",
            F.expr(
                "explode(if(length(word) = length, sequence(0, slices - 1), array(home)))"
            ),
        )
        .selectExpr(*_SLICE_KEYS, "last", "word", "n", "slice = home AS at_home")
    )


def _resolve_roots(forms_df: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word that has a form by pointer jumping, doubling the hop distance on each pass."""
    roots_df = forms_df.where("form IS NOT NULL").selectExpr("word", "form AS root")
    changed = True
    while changed:
        joined_df = salted_lookup(
            roots_df, roots_df.toDF("root", "further"), ["root"], ["word"]
        )
        updated_df = joined_df.selectExpr(
            "word", "ifnull(further, root) AS root", "further IS NOT NULL AS moved"
        )
        write_result = write_with_metrics(updated_df, range_of="moved")
        roots_df = write_result.rows.drop("moved")
        changed = write_result.ranges["moved"][1]
    return roots_df


def _compare_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare sorted candidates in groups of complete slices that share the same ``length``."""
    carryover = None
    for batch in filter(len, batches):
        candidates = (
            batch if carryover is None else pa.concat_batches([carryover, batch])
        )
        group_starts = np.flatnonzero(flag_run_starts(candidates["length"].to_numpy()))
        last_slice_start = np.flatnonzero(_flag_slice_starts(candidates))[-1]
        for start, end in pairwise([*group_starts, last_slice_start]):
            yield from _summarize_neighbours(candidates[start:end])
        carryover = candidates[last_slice_start:]
    if carryover is not None:
        yield from _summarize_neighbours(carryover)


def _flag_slice_starts(candidates: pa.RecordBatch) -> np.ndarray:
    return reduce(
        or_, (flag_run_starts(candidates[name].to_numpy()) for name in _SLICE_KEYS)
    )


def _summarize_neighbours(candidates: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield the neighbour count and most frequent neighbour for each candidate with a match in its slice."""
    is_slice_start = _flag_slice_starts(candidates)
    candidates = candidates.filter(~(is_slice_start & np.roll(is_slice_start, -1)))
    if not len(candidates):
        return
    rank_order = pc.sort_indices(
        candidates, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    ranks = np.argsort(rank_order)
    is_longer = pc.greater(
        pc.utf8_length(candidates["word"]), candidates["length"]
    ).to_numpy(zero_copy_only=False)
    counts = np.zeros(len(candidates), np.int64)
    best_ranks = np.full(len(candidates), len(candidates))
    for rows, columns in _find_one_edit_pairs(candidates, is_longer):
        # Equal-length pairs appear in both orders. Pairs of different lengths appear once and must be mirrored.
        needs_mirror = is_longer[columns]
        word_idx = np.concatenate([columns, rows[needs_mirror]])
        neighbour_idx = np.concatenate([rows, columns[needs_mirror]])
        np.add.at(counts, word_idx, 1)
        np.minimum.at(best_ranks, word_idx, ranks[neighbour_idx])
    matched = candidates.filter(counts > 0)
    neighbours = candidates.take(rank_order[best_ranks[counts > 0]])
    yield pa.record_batch(
        [
            matched["word"],
            matched["n"],
            counts[counts > 0],
            neighbours["word"],
            neighbours["n"],
        ],
        ["word", "n", "n_near", "near", "near_n"],
    )


def _find_one_edit_pairs(
    candidates: pa.RecordBatch, is_longer: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs at edit distance 1 per tile, matching shorter words to non-replica words in the same slice."""
    length = candidates["length"][0].as_py()
    forward, backward = _build_code_point_matrices(
        candidates["word"], length + is_longer, length + 1
    )
    is_slice_start = _flag_slice_starts(candidates)
    slice_ids = np.cumsum(is_slice_start) - 1
    slice_offsets = np.append(np.flatnonzero(is_slice_start), len(candidates))
    is_primary = candidates["at_home"].to_numpy(zero_copy_only=False)
    segment_ends = candidates["last"].to_numpy()
    shorter_idx = np.flatnonzero(~is_longer)
    for start in range(0, len(shorter_idx), TILE_ROWS):
        rows = shorter_idx[start : start + TILE_ROWS]
        columns = np.arange(
            slice_offsets[slice_ids[rows[0]]], slice_offsets[slice_ids[rows[-1]] + 1]
        )
        columns = columns[
            is_primary[columns] & np.isin(slice_ids[columns], slice_ids[rows])
        ]
        pair_mask = (slice_ids[rows, None] == slice_ids[columns]) & (
            rows[:, None] != columns
        )
        prefix_lengths, suffix_lengths = (
            _common_prefix_lengths(matrix[:, rows], matrix[:, columns], pair_mask)
            for matrix in (forward, backward)
        )
        row_idx, column_idx = np.nonzero(
            pair_mask
            & (prefix_lengths + suffix_lengths >= length - 1 + is_longer[columns])
        )
        in_segment = (
            np.minimum(prefix_lengths[row_idx, column_idx], length - 1)
            < segment_ends[rows[row_idx]]
        )
        yield rows[row_idx[in_segment]], columns[column_idx[in_segment]]


def _build_code_point_matrices(
    words: pa.Array, lengths: np.ndarray, width: int
) -> list[np.ndarray]:
    """Build forward and reversed code-point matrices, each with one padded column per word."""
    code_points = np.frombuffer(
        texts_to_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    offsets = lengths_to_offsets(lengths)
    positions = np.arange(width)[:, None]
    index_matrices = offsets[:-1] + positions, offsets[1:] - 1 - positions
    return [
        np.where(
            positions < lengths, code_points.take(indices, mode="clip"), _PAD_CODE_POINT
        )
        for indices in index_matrices
    ]


def _common_prefix_lengths(
    rows: np.ndarray, columns: np.ndarray, pair_mask: np.ndarray
) -> np.ndarray:
    """Return the common prefix length, in code points, of each pair in a tile selected by ``pair_mask``."""
    is_match = pair_mask.copy()
    lengths = np.zeros(pair_mask.shape, np.min_scalar_type(2 * len(rows)))
    for row_chars, column_chars in zip(
        rows, np.ascontiguousarray(columns), strict=True
    ):
        is_match &= row_chars[:, None] == column_chars
        if not is_match.any():
            break
        lengths += is_match.view(np.uint8)
    return lengths
