"""Synthetic test documents and the edge-case rows that every operator must handle."""

import re
from random import Random

from pyspark.sql import functions as F

from spinledger.runtime.frames import create_literal_df

# Internal and output column names used by the operators, which may collide with a caller's columns.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "variant",
    "place",
    "count",
    "positions",
    "score",
    "ids",
    "n_words",
    "document",
    "redacted",
)

BLANK_ROWS = [(-1, None), (-2, ""), (-3, " \t\r\n")]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows):
    """Build a multi-partition DataFrame from (id, text) rows, adding columns with conflicting names."""
    extra_cols = dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    return (
        create_literal_df(spark, rows, "doc_id bigint, text string")
        .coalesce(3)
        .withColumns(extra_cols)
    )


def generate_text(seed, num_words):
    """Generate sentences of words built from random syllables."""
    rng = Random(seed)
    syllables = [
        "an",
        "be",
        "co",
        "da",
        "é",
        "fi",
        "go",
        "hu",
        "in",
        "ka",
        "lo",
        "me",
        "nu",
        "or",
        "pa",
        "ri",
        "st",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    )


def apply_random_edits(text, num_edits, seed):
    """Randomly replace, duplicate or delete words in the text."""
    rng, words = Random(seed), text.split(" ")
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[f"x{rng.randrange(3)}"], [words[i]] * 2, []])
    return " ".join(words)


def find_connected_components(ids, is_linked):
    """Return each row's component id (its minimum reachable id) and degree, by brute-force pairwise comparison."""
    adjacency = [
        [b for b in range(len(ids)) if a != b and is_linked(a, b)]
        for a in range(len(ids))
    ]
    labels = {node_id: node_id for node_id in ids}
    while updates := {
        ids[a]: min_label
        for a, neighbors in enumerate(adjacency)
        if neighbors
        and (min_label := min(labels[ids[b]] for b in neighbors)) < labels[ids[a]]
    }:
        labels |= updates
    return [
        (labels[node_id], len(neighbors))
        for node_id, neighbors in zip(ids, adjacency, strict=True)
    ]


def assert_native_plan(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|ExistingRDD|Exchange", plan)
