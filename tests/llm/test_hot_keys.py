"""Data skew tests: a third of the rows share one ID and text, with broadcast joins and AQE disabled."""

import pytest
from pyspark.sql import functions as F

from spinledger.llm import jaccard, substrings
from tests.support.rows import assert_rows

ROWS, HOT_ROWS, HOT_ID = 3000, 1000, 5000


@pytest.fixture
def skewed(spark, configure):
    """Return synthetic three-word documents whose hot-key rows duplicate the text of document 1."""
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    return spark.range(0, ROWS, 1, 8).selectExpr(
        f"if(id % 3 = 0, {HOT_ID}, id) AS doc_id",
        "concat('text number ', if(id % 3 = 0, 1, id)) AS text",
    )


@pytest.fixture
def largest_tasks(monkeypatch):
    """Record the largest partition's row count for each salted join of documents with their computed results."""
    max_partition_sizes = []
    original_lookup = jaccard.salted_lookup

    def lookup_spy(*args, **kwargs):
        joined_df = original_lookup(*args, **kwargs)
        max_partition_sizes.append(
            joined_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        return joined_df

    monkeypatch.setattr("spinledger.operators.lookups.task_count", lambda _: 8)
    for module in (jaccard, substrings):
        monkeypatch.setattr(module, "salted_lookup", lookup_spy)
    return max_partition_sizes


def test_passage_deduplication_spreads_hot_key_across_partitions(skewed, largest_tasks):
    result = substrings.remove_duplicate_passages(skewed, window=3)
    assert_rows(
        result.where("n_removed > 0").groupBy("doc_id", "text").count(),
        [(HOT_ID, "", HOT_ROWS)],
    )
    assert (
        result.count() == ROWS
        and len(largest_tasks) == 4
        and max(largest_tasks) < 0.7 * HOT_ROWS
    )


def test_jaccard_clustering_spreads_hot_key_across_partitions(skewed, largest_tasks):
    linked_groups = (
        jaccard.cluster_by_jaccard(skewed)
        .where("n_links > 0")
        .groupBy("doc_id", "component_id", "n_links")
    )
    assert_rows(
        linked_groups.count(), [(1, 1, HOT_ROWS, 1), (HOT_ID, 1, HOT_ROWS, HOT_ROWS)]
    )
    assert max(largest_tasks) < 0.7 * HOT_ROWS
