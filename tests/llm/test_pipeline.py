"""Tests for the corpus pipeline and for queries against their reference SQL. All test cases are synthetic."""

from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import duckdb
import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from spinledger.llm import queries
from spinledger.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    BLANK_ROWS,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support.rows import assert_rows


def write_corpus(spark, data_dir, rows):
    corpus_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    corpus_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.range(60).selectExpr("id AS doc_id", "1 AS quality").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return corpus_df


def reconstruct_documents(sequences_df):
    """Reassemble and decode packed token chunks into a mapping of document ID to text."""
    chunks_by_doc = defaultdict(list)
    for row in sequences_df.collect():
        for doc_id, start, length, end in zip(
            row.doc_ids, row.token_starts, row.lengths, accumulate(row.lengths)
        ):
            chunks_by_doc[doc_id].append((start, row.input_ids[end - length : end]))
    tokenizer = tokenizers.Tokenizer.from_file(
        resolve_tokenizer_path(queries.TRAINING_TOKENIZER)
    )
    return {
        doc_id: tokenizer.decode([token for _, ids in sorted(chunks) for token in ids])
        for doc_id, chunks in chunks_by_doc.items()
    }


def test_pipeline_filters_deduplicates_and_redacts_without_changing_clean_documents(
    spark, tmp_path
):
    clean_rows = [(n, generate_text(n, 180)) for n in range(60)] + [
        (None, generate_text("no id", 180)),
        (70, generate_text("long", 20_000)),
    ]
    unique_text = generate_text("own", 180)
    passage = " ".join(clean_rows[3][1].split()[40:100])
    low_quality_rows = [
        (100 + n, generate_text(-n, 180).replace(" ", "### ")) for n in range(1, 15)
    ]
    duplicate_rows = [
        (200, clean_rows[1][1]),
        (201, apply_random_edits(clean_rows[2][1], 1, 0)),
        clean_rows[5],
    ]
    repeated_passage_rows = [(300, f"{passage} {unique_text}"), (301, passage)]
    pii_prefix = generate_text("private", 180)
    rows = [
        *clean_rows,
        *low_quality_rows,
        *BLANK_ROWS,
        *duplicate_rows,
        *repeated_passage_rows,
        (400, f"{pii_prefix} ana@example.com"),
    ]
    corpus_df = write_corpus(spark, tmp_path, rows)

    sequences_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    *stage_dfs, final_df = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [df.count() - len(clean_rows) for df in stage_dfs] == [6, 3, 2]
    assert all(df.dtypes == corpus_df.dtypes for df in (*stage_dfs, final_df))
    expected = [*clean_rows, (300, unique_text), (400, f"{pii_prefix} [EMAIL]")]
    assert_rows(
        final_df,
        [
            (doc_id, text, *["mine"] * len(CONFLICTING_COLUMNS), len(text))
            for doc_id, text in expected
        ],
    )
    assert reconstruct_documents(sequences_df) == dict(expected)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path, name):
    clean_rows = [(n, generate_text(n, 180)) for n in range(30)] + [
        (None, generate_text("no id", 180)),
        (70, generate_text("long", 30_000)),
    ]
    corpus_df = write_corpus(spark, tmp_path, [*clean_rows, clean_rows[0], *BLANK_ROWS])
    result = dict(corpus_pipeline.STAGES)[name](spark, corpus_df, str(tmp_path))
    if name == "packing":
        assert reconstruct_documents(result) == dict(
            [*clean_rows, (0, clean_rows[0][1] * 2), BLANK_ROWS[-1]]
        )
    else:
        extra_rows = {"quality": clean_rows[:1], "near_duplicates": BLANK_ROWS}.get(
            name, [clean_rows[0], *BLANK_ROWS]
        )
        assert_rows(
            result.select("doc_id", "text", "id"),
            [(*row, "mine") for row in clean_rows + extra_rows],
        )


def test_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "name", ["near_duplicate_texts", "repeated_passages", "archived_pages"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        connection.execute(
            f"CREATE TABLE {table} AS FROM read_parquet(?)",
            [f"{sample_dir}/{table}.parquet"],
        )
    reference_sql = (Path(queries.__file__).parent / "sql" / f"{name}.sql").read_text()
    assert_rows(
        getattr(queries, name)(spark, sample_dir),
        connection.execute(reference_sql).fetchall(),
    )
