"""Test the LLM queries on synthetic edge-case corpora and on empty corpora."""

import pytest

from spinledger.llm import queries
from spinledger.runtime.frames import create_literal_df
from tests.llm.corpus import documents
from tests.support.rows import assert_rows

TEXTS = [
    (1, "Licensed under the MIT License. No warranty"),
    (None, "one two"),
    (2, None),
    (2, None),
]
VECTORS = [(1, [1.0, 2.0], 0), (2, [2.0, 4.1], 0), (3, [1.0, 2.0], None), (4, None, 0)]
EXPECTED = {
    queries.license_scan: [
        (1, "MIT", "MIT", "permissive", "grants:MIT,unknown", 1),
        *((key, None, "", None, "", 0) for key in (None, 2, 2)),
    ],
    queries.token_counts: [(1, 7, 8, 0), (None, 2, 2, 0), (2, 0, 0, 0), (2, 0, 0, 0)],
    queries.near_duplicate_vectors: [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
        (4, 0, 4, True),
    ],
}


@pytest.fixture(scope="module", params=[4, 0], ids=["odd", "empty"])
def corpus(request, spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    schema = "vec_id bigint, embedding array<float>, label int"
    documents(spark, TEXTS[: request.param]).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    create_literal_df(spark, VECTORS[: request.param], schema).write.parquet(
        f"{corpus_dir}/embeddings.parquet"
    )
    return str(corpus_dir), request.param


@pytest.mark.parametrize("query", EXPECTED)
def test_returns_one_result_per_input_row(spark, corpus, query):
    corpus_dir, row_count = corpus
    assert_rows(query(spark, corpus_dir), EXPECTED[query][:row_count])
