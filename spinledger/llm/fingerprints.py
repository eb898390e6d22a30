"""Merkle-tree fingerprints of texts, using only built-in Spark expressions.

The root covers sections, a section covers paragraphs, and a paragraph covers its sentences. Every character belongs
to exactly one leaf, so roots are equal if and only if the texts are, and differing branches locate the edits.

A paragraph is a line. A section ends at a blank line, or after roughly every eighth paragraph, chosen by its hash.
With this content-defined chunking, an inserted paragraph changes its own section without shifting later boundaries.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.llm.columns import let, sanitize_utf8, prefix_scan, with_struct_fields
from spinledger.operators.lookups import lookup

_PARAGRAPH_PATTERN = r"[^\n]++\n*+|\n++"
# Long sentences are split every 256 characters, so that text without punctuation also has multiple leaves.
_SENTENCE_PATTERN = r"[^.!?。]{1,256}+[.!?。]*+\s*+|[.!?。]++\s*+"


def merkle_tree(text: Column | str) -> Column:
    """Build the Merkle tree of a text, treating null as empty. Its ``hash`` is the root's SHA-256 hex digest.

    Each of its ``sections`` has a ``hash`` and ``paragraphs``. A paragraph has a ``hash``, a zero-based ``start`` and
    a ``length`` in code points, and ``sentences``, each with a ``hash`` and a ``length``.
    """
    paragraphs = F.transform(
        _extract_matches(sanitize_utf8(text), _PARAGRAPH_PATTERN),
        lambda paragraph: _build_paragraph_node(paragraph),
    )
    return let(
        let(paragraphs, _group_into_sections),
        lambda sections: _build_branch("text", sections, "sections"),
    )


def tree_similarity(tree: Column, other: Column) -> Column:
    """Return the length-weighted Dice coefficient of two trees' distinct leaves, from 0 to 1. Equal roots give 1."""

    def dice_score(left: Column, right: Column) -> Column:
        return (
            2
            * _sum_leaf_lengths(F.array_intersect(left, right))
            / (_sum_leaf_lengths(left) + _sum_leaf_lengths(right))
        )

    similarity = let(
        _distinct_leaves(tree),
        lambda left: let(
            _distinct_leaves(other), lambda right: dice_score(left, right)
        ),
    )
    return F.when(tree["hash"] == other["hash"], 1.0).otherwise(similarity)


def find_new_paragraphs(tree: Column, other: Column) -> Column:
    """Return the ``start`` and ``length`` of each paragraph in ``other`` but not in ``tree``, in text order.

    Only sections whose hashes differ are expanded. Moving or repeating a paragraph does not count as an edit.
    """

    def to_span(paragraph: Column) -> Column:
        return F.struct(*[paragraph[name].alias(name) for name in ("start", "length")])

    candidates = F.flatten(
        _filter_unknown_nodes(other["sections"], tree["sections"]["hash"])["paragraphs"]
    )
    known_hashes = F.flatten(tree["sections"]["paragraphs"])["hash"]
    return F.transform(
        let(
            candidates,
            lambda paragraphs: _filter_unknown_nodes(paragraphs, known_hashes),
        ),
        to_span,
    )


def add_fingerprints(
    documents: DataFrame,
    text: str = "text",
    against: dict[str, str] | None = None,
    locate: Collection[str] = (),
) -> DataFrame:
    """Add each text's ``fingerprint``, the root hash of its Merkle tree.

    ``against`` maps names to other text columns of the same row, such as ``{"old": "old_text"}``. That entry adds
    ``old_fingerprint``, and its ``tree_similarity`` to the text as ``near_old``. If the name is also in ``locate``,
    ``old_edits`` lists the paragraphs in that column but not in the text (see ``find_new_paragraphs``).

    A null text counts as empty. An empty text has similarity 1 to another empty text and 0 to any other. Rows,
    including duplicates, are processed independently without a shuffle. Texts of any length are hashed in full. Input
    columns with the same names as the added ones are replaced and all others are preserved, even in an empty table.
    """
    against = against or {}
    if unknown := set(locate) - set(against):
        raise ValueError(
            f"cannot locate edits in texts that are not compared: {', '.join(sorted(unknown))}"
        )

    def compare(trees: Column) -> Column:
        fields = [trees[0]["hash"].alias("fingerprint")]
        for index, name in enumerate(against, start=1):
            fields.append(trees[index]["hash"].alias(f"{name}_fingerprint"))
            fields.append(tree_similarity(trees[0], trees[index]).alias(f"near_{name}"))
            if name in locate:
                fields.append(
                    find_new_paragraphs(trees[0], trees[index]).alias(f"{name}_edits")
                )
        return F.struct(*fields)

    return with_struct_fields(
        documents,
        let(F.transform(F.array(text, *against.values()), merkle_tree), compare),
    )


def locate_edits(
    before: DataFrame, after: DataFrame, key: str = "doc_id", tree: str = "tree"
) -> DataFrame:
    """Find the paragraphs added to each document between ``before`` and ``after``, two tables of stored trees.

    Returns ``key``, a zero-based ``section_no``, ``start`` and ``length``. Only branches with a new hash are expanded.
    Moving a paragraph is not an edit. Swap the tables to find deletions. Rows with a null key are dropped, and a key
    with several earlier trees is compared with all of them. A null tree has no paragraphs, duplicate rows in ``after``
    produce duplicate edits, and trees of any size are compared in full. Other columns are ignored, and an empty
    ``after`` gives an empty result.
    """
    old, new = (
        df.select(F.col(key).alias("id"), F.col(tree).alias("node")).where(
            "id IS NOT NULL"
        )
        for df in (before, after)
    )
    new = _anti_join_nodes(new, old).select(
        "id", F.posexplode("node.sections").alias("section_no", "node")
    )
    old = old.select("id", F.explode("node.sections").alias("node"))
    new = _anti_join_nodes(new, old).withColumn("node", F.explode("node.paragraphs"))
    old = old.withColumn("node", F.explode("node.paragraphs"))
    return _anti_join_nodes(new, old).select(
        F.col("id").alias(key), "section_no", "node.start", "node.length"
    )


def _anti_join_nodes(nodes: DataFrame, known_nodes: DataFrame) -> DataFrame:
    hashes = known_nodes.select("id", "node.hash").distinct()
    return lookup(
        nodes.select("*", "node.hash"), hashes, ["id", "hash"], how="left_anti"
    ).drop("hash")


def _filter_unknown_nodes(nodes: Column, hashes: Column) -> Column:
    """Return the nodes whose hash is not in ``hashes``. Sorting both together avoids a linear search per node."""

    def make_entry(value: Column, index: Column) -> Column:
        return F.struct(value.alias("hash"), index.alias("at"))

    def find_unmatched(entries: Column) -> Column:
        last_known = prefix_scan(
            F.transform(entries, lambda entry: F.when(entry["at"] < 0, entry["hash"])),
            F.greatest,
        )
        return F.zip_with(
            entries,
            last_known,
            lambda entry, known: F.when(~entry["hash"].eqNullSafe(known), entry["at"]),
        )

    combined = F.concat(
        F.transform(hashes, lambda value: make_entry(value, F.lit(-1))),
        F.transform(nodes["hash"], make_entry),
    )
    return F.transform(
        F.sort_array(F.array_compact(let(F.sort_array(combined), find_unmatched))),
        lambda index: nodes[index],
    )


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _hash_node(node_type: str, content: Column) -> Column:
    """Hash the content prefixed with its node type, so that leaf text cannot collide with a branch."""
    return F.sha2(F.concat(F.lit(f"{node_type}:"), content), 256).alias("hash")


def _build_branch(
    node_type: str, children: Column, name: str, *extra_fields: Column
) -> Column:
    return F.struct(
        _hash_node(node_type, F.array_join(children["hash"], "")),
        *extra_fields,
        children.alias(name),
    )


def _build_paragraph_node(text: Column) -> Column:
    sentences = F.transform(
        _extract_matches(text, _SENTENCE_PATTERN),
        lambda sentence: F.struct(
            _hash_node("sentence", sentence), F.length(sentence).alias("length")
        ),
    )
    extra_fields = F.length(text).alias("length"), text.endswith("\n\n").alias(
        "closing"
    )
    return let(
        sentences,
        lambda leaves: _build_branch("paragraph", leaves, "sentences", *extra_fields),
    )


def _group_into_sections(paragraphs: Column) -> Column:
    def with_offsets(ends: Column) -> Column:
        def add_start(node: Column, end: Column) -> Column:
            start = (end - node["length"]).alias("start")
            return F.struct(
                node["hash"].alias("hash"),
                start,
                *[node[n].alias(n) for n in ("length", "sentences")],
            )

        return F.zip_with(paragraphs, ends, add_start)

    def get_boundary(node: Column, index: Column) -> Column:
        return F.when(
            node["closing"] | (node["hash"] < "2") | (index + 1 == F.size(paragraphs)),
            index + 1,
        )

    def split_sections(nodes: Column, boundaries: Column) -> Column:
        def build_section(end: Column, index: Column) -> Column:
            start = F.coalesce(F.get(boundaries, index - 1), F.lit(0))
            return let(
                F.transform(F.sequence(start, end - 1), lambda i: nodes[i]),
                _build_section_node,
            )

        return F.transform(boundaries, build_section)

    boundaries = F.array_compact(F.transform(paragraphs, get_boundary))
    ends = prefix_scan(paragraphs["length"], lambda acc, length: acc + length)
    return let(
        with_offsets(ends),
        lambda nodes: let(boundaries, lambda splits: split_sections(nodes, splits)),
    )


def _build_section_node(paragraphs: Column) -> Column:
    return _build_branch("section", paragraphs, "paragraphs")


def _distinct_leaves(tree: Column) -> Column:
    """Return distinct leaves as strings of hash plus length, since Spark compares string arrays by hashing."""
    sentences = F.flatten(F.flatten(tree["sections"]["paragraphs"])["sentences"])
    return F.array_distinct(
        F.transform(sentences, lambda leaf: F.concat(leaf["hash"], leaf["length"]))
    )


def _sum_leaf_lengths(leaves: Column) -> Column:
    return F.aggregate(
        leaves,
        F.lit(0.0),
        lambda total, leaf: total + F.substring(leaf, 65, 10).cast("int"),
    )
