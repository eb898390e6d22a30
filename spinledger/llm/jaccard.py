"""Exact Jaccard similarity self-join over word n-grams (shingles), using prefix trees.

1. Check which shingles occur in more than one text. Prune texts with too many unique shingles to meet the threshold.
2. Deduplicate identical sets. Count the remaining shingles and order them globally by frequency, rarest first.
3. Apply prefix filtering: two similar sets have their first common shingle in both prefixes. Each shingle is assigned
   to the block of the first set containing it, and each set is replicated to the blocks of its prefix shingles.
   Near duplicates span only a few blocks.
4. Within each block, index the ordered sets in a trie and join them by traversing it (see ``prefix_tree``). A pair
   is counted in the block of its first common shingle.

No candidates are pruned heuristically. Shingles are compared by 64-bit hashes computed with a secret key.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinledger.llm.batches import (
    to_list_array,
    flatten_lists,
    split_batches,
    lengths_to_offsets,
    offsets_to_segment_ids,
    sum_segments,
    ranges,
    flag_run_starts,
)
from spinledger.llm.buckets import estimate_bucket_count, find_probe_hits
from spinledger.llm.linking import deduplicate_by_digest, link_blocks, with_components
from spinledger.llm.prefix_tree import PrefixTree
from spinledger.llm.steps import leaving_only_result
from spinledger.llm.words import TokenizedTexts, generate_hash_key, mix_hash64
from spinledger.operators.lookups import lookup, salted_lookup
from spinledger.runtime.scratch import materialize
from spinledger.runtime.session import task_count

# Memory budget in bytes for the probes' shingle table. Limits how many probes traverse a tree in one batch.
WALK_BYTES = 32 << 20

_SHINGLE_SET_SCHEMA = (
    "id bigint, variant bigint, size bigint, digest binary, shingles array<bigint>"
)

# Maps texts to the hashes of their distinct shingles and the offsets that delimit each text.
ShingleFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def cluster_by_jaccard(
    documents: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster documents, returning one row each with ``key``, ``n_shingles``, ``component_id`` and ``n_links``.

    A text's shingles are its distinct n-grams of ``words`` words after ASCII lowercasing; a shorter text is a single
    shingle. Two documents are linked if their Jaccard similarity is greater than or equal to ``threshold``.
    ``component_id`` is the minimum key in the connected component, and ``n_links`` counts directly linked rows.

    Texts that are null or have no words are never linked. Nor are rows with a null key, which get a null component.
    Duplicate rows are treated like any other exact duplicates. Different texts with the same key are compared
    separately and each get a row. However, identical sets are identified by their minimum key, so two clusters are
    merged if they contain sets with the same minimum key. Texts are never truncated. Other columns are ignored, and
    empty input returns an empty result.
    """
    clusters = _cluster_texts(_select_texts(documents, key, text), words, threshold)
    return clusters.select(
        F.col("id").alias(key),
        F.col("size").alias("n_shingles"),
        "component_id",
        "n_links",
    )


def drop_near_duplicates(
    documents: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the minimum key in each ``cluster_by_jaccard`` cluster, preserving all columns.

    Unlinked documents are kept, including empty ones and those with a null key. Rows with the same key and text are
    deduplicated. Texts are never truncated, and empty input returns an empty result.
    Links are not counted, so the cost of a group of near duplicates is linear rather than quadratic in its size.
    """
    clusters = _cluster_texts(
        _select_texts(documents, key, text), words, threshold, count_links=False
    )
    rows = _select_texts(documents, key, text, F.struct("*").alias("row")).drop("text")
    # Filtering on row_number lets each task drop its duplicate rows before the shuffle.
    row_number = F.row_number().over(Window.partitionBy("id", "variant").orderBy("id"))
    deduplicated = rows.withColumn("place", row_number).where("place = 1")
    return deduplicated.join(
        clusters.where("id != component_id"), ["id", "variant"], "left_anti"
    ).select("row.*")


def _select_texts(documents: DataFrame, key: str, text: str, *more) -> DataFrame:
    """Select the id and text, plus a ``variant`` hash that distinguishes different texts with the same id."""
    id_columns = [
        F.col(key).cast("bigint").alias("id"),
        F.xxhash64(text).alias("variant"),
    ]
    return documents.select(*id_columns, F.col(text).alias("text"), *more)


@leaving_only_result
def _cluster_texts(
    texts: DataFrame, width: int, threshold: float, count_links: bool = True
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs at least one word, and the threshold must be above 0 and at most 1"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    keyed_texts = texts.where("id IS NOT NULL")
    sets_of = partial(_build_shingle_sets, width=width, key=generate_hash_key())
    hits = find_probe_hits(
        keyed_texts,
        estimate_bucket_count(keyed_texts),
        partial(_build_probes, sets_of=sets_of),
    )
    with_hit_counts = salted_lookup(
        texts, materialize(hits.groupBy("id").count()), ["id"]
    )
    rows = materialize(
        with_hit_counts.mapInArrow(
            partial(_build_candidate_sets, sets_of=sets_of, threshold=ratio),
            _SHINGLE_SET_SCHEMA,
        )
    )

    items = deduplicate_by_digest(rows, "size", "shingles")
    ranked_sets = materialize(_rank_shingles(items, ratio))
    blocks = F.explode(F.array_distinct("leading.block"))
    assignments = ranked_sets.select("item", "weight", "leading", blocks.alias("block"))
    assignments = assignments.withColumn(
        "leading", F.expr("filter(leading, each -> each.block = block).rank")
    )
    compare = partial(_join_tile, threshold=ratio)
    links = link_blocks(
        assignments, ranked_sets.drop("weight", "leading"), compare, ratio, count_links
    )
    return with_components(rows.drop("shingles"), items, links, ["id", "variant"]).drop(
        "digest"
    )


def _rank_shingles(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's shared shingles as ascending ``ranks``, and the ``leading`` prefix any match must overlap."""
    postings = items.select("item", F.explode("shingles").alias("shingle"))
    frequencies = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("item").alias("block")
    )
    shared = materialize(frequencies.where("holders > 1"))
    # Salt hot shingles, which exceed half of an average task's rows. There are at most twice as many as tasks.
    skew_threshold = (shared.agg(F.sum("holders")).first()[0] or 0) // (
        2 * task_count(items.sparkSession)
    )
    hot_hashes = [
        row[0]
        for row in shared.where(F.col("holders") > skew_threshold)
        .select(F.hash("shingle"))
        .collect()
    ]

    # Encode the rank as the log frequency in the top byte followed by the hash, to avoid a global sort.
    rank_expr = "shiftleft(bigint(least(4 * log2(holders), 127)), 56) | shiftrightunsigned(shingle, 8)"
    ranked = lookup(
        postings, shared, ["shingle"], how="inner", spread_by=["item"], hot=hot_hashes
    )
    sets = ranked.groupBy("item").agg(
        F.expr(
            f"sort_array(collect_list(struct({rank_expr} AS rank, block))) AS ranked"
        )
    )
    min_overlap = f"(size * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"
    return (
        sets.join(items.select("item", "node", "copies", "size"), "item")
        .where(f"size(ranked) >= {min_overlap}")
        .withColumn(
            "leading",
            F.expr(f"slice(ranked, 1, int(size(ranked) - {min_overlap} + 1))"),
        )
        .withColumns({"ranks": F.col("ranked.rank"), "weight": F.size("ranked")})
        .drop("ranked")
    )


def _build_shingle_sets(
    texts: pa.Array, width: int, key: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct shingles and the offsets that delimit each text."""
    words = TokenizedTexts(pc.ascii_lower(texts), key)
    widths = np.clip(words.counts, 1, width)
    counts = words.counts - widths + 1
    offsets = lengths_to_offsets(counts)
    hashes = words.run_hashes(
        ranges(words.offsets[:-1], counts), np.repeat(widths, counts)
    )
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_distinct = flag_run_starts(hashes) | flag_run_starts(
        offsets_to_segment_ids(offsets)
    )
    return hashes[is_distinct], lengths_to_offsets(is_distinct)[offsets]


def _build_probes(texts: pa.Array, sets_of: ShingleFn) -> tuple[np.ndarray, ...]:
    hashes, offsets = sets_of(texts)
    return (
        offsets_to_segment_ids(offsets),
        np.zeros(len(hashes), np.int32),
        hashes,
        np.ones(len(hashes), bool),
    )


def _build_candidate_sets(
    batches: Iterator[pa.RecordBatch], sets_of: ShingleFn, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield every set's size, plus the shingles and digest of sets with enough shared shingles to match."""
    for batch in split_batches(batches, "text"):
        hashes, offsets = sets_of(batch["text"])
        sizes = np.diff(offsets)
        shared_counts = batch["count"].fill_null(0).to_numpy()
        is_candidate = (sizes > 0) & (
            shared_counts * threshold.denominator >= sizes * threshold.numerator
        )
        sums = np.stack(
            [
                sum_segments(values.view(np.int64), offsets)
                for values in (hashes, mix_hash64(hashes))
            ],
            axis=1,
        )
        digests = pa.array(
            [pair.tobytes() for pair in sums], pa.binary(), mask=~is_candidate
        )
        shingles = to_list_array(
            hashes.view(np.int64)[np.repeat(is_candidate, sizes)],
            lengths_to_offsets(sizes * is_candidate),
        )
        yield pa.record_batch(
            {
                "id": batch["id"],
                "variant": batch["variant"],
                "size": sizes,
                "digest": digests,
                "shingles": shingles,
            }
        )


def _join_tile(
    tile: pa.RecordBatch, stored: np.ndarray, probing: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    ranks, offsets = flatten_lists(tile["ranks"])
    universe, elements = np.unique(ranks, return_inverse=True)
    sets = np.split(elements, offsets[1:-1])
    sizes = tile["size"].to_numpy()
    in_block = np.zeros(len(universe), bool)
    in_block[universe.searchsorted(flatten_lists(tile["leading"])[0])] = True

    tree = PrefixTree(len(universe))
    for row in stored:
        tree.add(row, sets[row], sizes[row])
    adjacency = np.zeros((len(tile), len(tile)), bool)
    batch_size = max(WALK_BYTES // len(universe), 1)
    for probe_rows in np.split(probing, range(batch_size, len(probing), batch_size)):
        for row, matches in tree.similar(
            [sets[i] for i in probe_rows], sizes[probe_rows], threshold, in_block
        ):
            adjacency[row, probe_rows[matches]] = True
    return np.nonzero(adjacency)
