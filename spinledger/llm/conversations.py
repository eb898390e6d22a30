"""Repair the structure of conversations with minimum-cost edits, using dynamic programming over a grammar.

A valid conversation is empty, or has an optional system turn followed by pairs of user and assistant turns. Spark
classifies each turn's fault and encodes a conversation as one letter per turn. Only those letters are sent to Python,
where a batch of conversations shares one Re-Pair grammar and one transition matrix per rule. See ``transfers``.

A conversation that is too large for one row is sorted across the cluster and split into segments. Their matrices,
without the audits, are multiplied to find the state at each boundary. Each segment is then repaired independently.
"""

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from spinledger.llm.batches import apply_in_chunks
from spinledger.llm.columns import let, with_struct_fields
from spinledger.llm.transfers import (
    END,
    START,
    get_min_cost_path,
    build_transition_matrices,
    product,
    replay_edits,
)
from spinledger.operators.lookups import lookup, salted_lookup
from spinledger.runtime.frames import union_by_name
from spinledger.runtime.scratch import materialize, write_with_metrics
from spinledger.runtime.session import register_package_by_value

# Segment size limits. A single text may exceed the byte limit.
SEGMENT_TURNS = 1024
SEGMENT_BYTES = 16 << 20

FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_WHITESPACE = " \t\n\x0b\x0c\r"
_VALID_ROLE_PAIRS = ("su", "ua", "au")

_TRANSITION_MATRIX_TYPE = pa.list_(
    pa.list_(pa.struct({"state": pa.int32(), "cost": pa.int64()}))
)
_STEP_TYPE = pa.struct({"at": pa.int32(), "role": pa.string()})
_PLAN_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "steps": pa.list_(_STEP_TYPE)}
)


def repair_conversations(
    turns: DataFrame,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Return each conversation's repaired ``messages``, with fault counts and an ``audit`` of the edits.

    A conversation yields one row with a null ``part`` or, if very long, one row per zero-based ``part``. Each message
    has its ``role``, its ``text`` and its original ``turn``, which is null for inserted messages.

    A row counts under its first fault: ``blank`` if it has no words, ``duplicate`` if its role and text appeared
    earlier, and ``truncated`` if it does not end in one of ``.!?``. ``gaps`` counts skipped turn numbers, and
    ``illegal`` counts invalid role transitions between adjacent rows. Roles are identified by their initials. The audit
    has one letter per edit: Keep, Rerole, Delete (required for blank and duplicate rows) and Insert (an empty turn).
    Ties between audits with the minimum ``cost`` are broken alphabetically.

    Rows are ordered by ``turn`` with nulls first, then by role and text, so a repeated row is a duplicate. A null text
    is blank, a null role is never valid, and rows with a null key form one conversation. Texts and conversations of any
    length are repaired in full. ``gaps`` is null on 64-bit overflow. Other columns are ignored, and empty input gives
    an empty result.
    """
    rows = turns.select(
        F.col(key).alias("conversation"),
        F.col(turn).cast("bigint").alias("turn"),
        F.col(role).alias("role"),
        F.col(text).alias("text"),
        F.xxhash64(key).alias("lot"),
    )
    max_turns_sql = f"{SEGMENT_BYTES} div greatest(max(octet_length(text)), 1)"
    sizes = rows.groupBy("lot", "conversation").agg(
        F.count("*").alias("turns"),
        F.expr(f"greatest(least({max_turns_sql}, {SEGMENT_TURNS}), 1) AS stride"),
    )
    oversized = write_with_metrics(sizes.where("turns > stride").drop("turns"))
    segments = []
    if oversized.count:
        rows = salted_lookup(rows, oversized.rows, ["lot"], null_safe=["conversation"])
        segments.append(_build_chained_segments(rows.where("stride IS NOT NULL")))
        rows = rows.where("stride IS NULL")
    unsplit = _build_segments(rows.selectExpr("*", "0L AS segment", "false AS echo"))
    link_defaults = [
        "int(null) AS part",
        f"{START} AS entry",
        f"{END} AS goal",
        "slice(outline, 1, 0) AS previous",
    ]
    return _repair_segments(
        union_by_name([unsplit.selectExpr("*", *link_defaults), *segments])
    ).withColumnRenamed("conversation", key)


def build_repair_report(repaired: DataFrame, key: str = "conv_id") -> DataFrame:
    """Return one row per repaired conversation: its counts, full audit, and the SHA-256 of its ``role:text`` lines.

    Partial checksums cannot be merged, so the parts of a long conversation are streamed through a single task.
    """
    lines = F.transform(
        "messages", lambda message: F.concat_ws(":", message["role"], message["text"])
    )
    parts = repaired.select(
        key,
        "part",
        *COUNT_COLUMNS,
        "audit",
        F.array_join(lines, "\n").cast("binary").alias("lines"),
    )
    unsplit = parts.where("part IS NULL").select(
        key, *COUNT_COLUMNS, "audit", F.sha2("lines", 256).alias("repaired_sha256")
    )
    arrow_schema = to_arrow_schema(unsplit.schema.toNullable())
    register_package_by_value()

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conversation, group in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            lambda row: row[key],
        ):
            counts = Counter()
            null_counts = {}
            audits = []
            digest = sha256()
            separator = b""
            for part in group:
                counts.update({name: part[name] or 0 for name in COUNT_COLUMNS})
                if part["gaps"] is None or counts["gaps"] >> 63:
                    null_counts["gaps"] = None
                audits.append(part["audit"])
                if part["lines"]:
                    digest.update(separator + part["lines"])
                    separator = b"\n"
            text_fields = {
                "audit": "".join(audits),
                "repaired_sha256": digest.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist(
                [{key: conversation, **counts, **null_counts, **text_fields}],
                arrow_schema,
            )

    sorted_parts = (
        parts.where("part IS NOT NULL")
        .repartition(key)
        .sortWithinPartitions(key, "part")
    )
    return unsplit.union(
        sorted_parts.mapInArrow(merge_parts, unsplit.schema.toNullable())
    )


def _build_segments(rows: DataFrame) -> DataFrame:
    """Collect each segment's sorted ``rows``, with their ``faults``, ``letters`` and ``outline`` (turn, role initial).

    ``echo`` flags a row whose role and text appear in an earlier segment.
    """
    content = F.struct("role", "text").alias("said")
    last_char = F.right(F.btrim("text", F.lit(_WHITESPACE)), F.lit(1)).alias("ending")
    sorted_rows = F.sort_array(
        F.collect_list(F.struct("turn", content, last_char, "echo"))
    )

    def classify_faults(contents: Column) -> Column:
        return F.transform(
            "rows",
            lambda row, index: F.when(F.ifnull(row["ending"], F.lit("")) == "", "blank")
            .when(
                row["echo"] | (F.array_position(contents, row["said"]) <= index),
                "duplicate",
            )
            .when(~row["ending"].isin(*".!?"), "truncated"),
        )

    def to_outline(row: Column) -> Column:
        initial = F.ifnull(F.left(row["said"]["role"], F.lit(1)), F.lit(""))
        return F.struct(row["turn"].alias("turn"), initial.alias("initial"))

    def encode_turn(row: Column, fault: Column) -> Column:
        role_code = F.when(row["initial"].isin(*"sua"), row["initial"]).otherwise("x")
        return (
            F.when(fault.isNull(), role_code)
            .when(fault == "truncated", F.upper(role_code))
            .otherwise("-")
        )

    return (
        rows.groupBy("conversation", "segment")
        .agg(sorted_rows.alias("rows"))
        .withColumns(
            {
                "faults": let(F.col("rows.said"), classify_faults),
                "outline": F.transform("rows", to_outline),
            }
        )
        .withColumn(
            "letters", F.array_join(F.zip_with("outline", "faults", encode_turn), "")
        )
    )


def _build_chained_segments(rows: DataFrame) -> DataFrame:
    """Split conversations every ``stride`` rows, and attach the context each segment needs from the others."""
    # The salt spreads identical rows across partitions; their relative order does not matter.
    sorted_rows = rows.withColumn("salt", F.spark_partition_id()).orderBy(
        "conversation", "turn", "role", "text", "salt"
    )
    segment_exprs = [
        "monotonically_increasing_id() div stride AS segment",
        "unhex(sha2(text, 256)) AS digest",
    ]
    segmented = materialize(
        sorted_rows.selectExpr("conversation", "turn", "role", "text", *segment_exprs)
    )
    spans = segmented.groupBy("conversation", "role", "digest").agg(
        F.min("segment").alias("first"), F.max("segment").alias("last")
    )
    duplicates = materialize(spans.where("first < last"))
    joined = salted_lookup(
        segmented,
        duplicates,
        ["digest"],
        ["segment"],
        null_safe=["conversation", "role"],
    )
    segments = materialize(
        _build_segments(
            joined.withColumn("echo", F.expr("ifnull(first < segment, false)"))
        )
    )

    transitions = apply_in_chunks(
        _compute_transition_costs,
        "array<array<struct<state: int, cost: bigint>>>",
        F.col("letters"),
    )
    summaries = segments.select(
        "conversation",
        "segment",
        F.slice("outline", -1, 1).alias("last"),
        transitions.alias("ways"),
    )
    template = summaries.selectExpr(
        "conversation",
        "segment",
        "0 AS part",
        "0 AS entry",
        "0 AS goal",
        "last AS previous",
    )
    links = summaries.groupBy("conversation").applyInArrow(
        _link_segments, template.schema.toNullable()
    )
    return lookup(segments, links, ["segment"], null_safe=["conversation"])


def _repair_segments(segments: DataFrame) -> DataFrame:
    """Repair segments from ``entry`` state to ``goal`` state. ``previous`` is the preceding row's outline, if any."""
    plan_schema = (
        "cost bigint, audit string, steps array<struct<at: int, role: string>>"
    )
    planned = with_struct_fields(
        segments,
        apply_in_chunks(
            _plan_repairs, plan_schema, *map(F.col, ("letters", "entry", "goal"))
        ),
    )
    outline = F.col("outline")
    turns = F.array_distinct(F.array_compact("outline.turn"))
    gaps = F.try_subtract(F.array_max(turns), F.array_min(turns)) - (F.size(turns) - 1)

    def is_illegal_transition(row: Column, index: Column) -> Column:
        return ~F.concat(F.get(outline, index - 1)["initial"], row["initial"]).isin(
            *_VALID_ROLE_PAIRS
        )

    def build_message(step: Column) -> Column:
        row = F.get("rows", step["at"])
        role = F.ifnull(step["role"], row["said"]["role"])
        text = F.ifnull(row["said"]["text"], F.lit(""))
        return F.struct(
            role.alias("role"), text.alias("text"), row["turn"].alias("turn")
        )

    return planned.withColumn("outline", F.concat("previous", outline)).select(
        "conversation",
        "part",
        F.transform("steps", build_message).alias("messages"),
        F.when(F.size(turns) > 0, gaps).otherwise(0).alias("gaps"),
        *[
            F.expr(f"bigint(size(filter(faults, fault -> fault = '{name}'))) AS {name}")
            for name in FAULT_TYPES
        ],
        F.size(F.filter(outline, is_illegal_transition))
        .cast("bigint")
        .alias("illegal"),
        "cost",
        "audit",
    )


def _plan_repairs(letters: pa.Array, entries: pa.Array, goals: pa.Array) -> pa.Array:
    tasks: dict[tuple, int] = {}
    cases = zip(
        letters.to_pylist(), entries.to_pylist(), goals.to_pylist(), strict=True
    )
    task_indices = [tasks.setdefault(case, len(tasks)) for case in cases]
    plans = []
    for (sequence, entry, goal), matrix in zip(
        tasks, build_transition_matrices([task[0] for task in tasks]), strict=True
    ):
        cost, audit = get_min_cost_path(matrix, entry, goal)
        plans.append((cost, audit, list(replay_edits(sequence, entry, audit))))
    return pa.array(plans, _PLAN_TYPE).take(task_indices)


def _compute_transition_costs(letters: pa.Array) -> pa.Array:
    return pa.array(
        [
            [[path[:2] for path in row] for row in matrix]
            for matrix in build_transition_matrices(letters.to_pylist())
        ],
        _TRANSITION_MATRIX_TYPE,
    )


def _link_segments(summaries: pa.Table) -> pa.Table:
    """Link one conversation's segments. Entry states are used as audits, so the combined audit lists them in order."""
    summaries = summaries.sort_by("segment")
    matrices = (
        [
            [(path["state"], path["cost"], str(entry)) for path in row]
            for entry, row in enumerate(transitions.as_py())
        ]
        for transitions in summaries["ways"]
    )
    _, states = get_min_cost_path(
        reduce(product, matrices, [[(START, 0, "")]]), START, END
    )
    entries = list(map(int, states[: len(summaries)]))
    last_rows = summaries["last"].combine_chunks()
    return pa.table(
        {
            "conversation": summaries["conversation"],
            "segment": summaries["segment"],
            "part": pa.array(range(len(entries)), pa.int32()),
            "entry": pa.array(entries, pa.int32()),
            "goal": pa.array([*entries[1:], END], pa.int32()),
            "previous": pa.concat_arrays(
                [pa.array([[]], last_rows.type), last_rows[:-1]]
            ),
        }
    )
