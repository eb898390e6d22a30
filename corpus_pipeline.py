"""Prepare a corpus for training: drop junk and near duplicates, cut repeats, redact personal data, and pack.

Each stage takes the previous stage's output and the corpus directory, from which it reads any other inputs. All
stages except the last preserve the input columns, regardless of their names, and keep ``n_chars`` up to date. Every
stage accepts an empty DataFrame and processes each document in a single task, regardless of its length.

    python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinledger.llm import bpe
from spinledger.llm.columns import unpack_columns
from spinledger.llm.inputs import read_table, read_trusted_documents
from spinledger.llm.jaccard import drop_near_duplicates
from spinledger.llm.packing import pack_tokens
from spinledger.llm.pii import find_pii, fit_pii
from spinledger.llm.pii_examples import generate_corpus_examples
from spinledger.llm.quality import fit_quality
from spinledger.llm.queries import END_OF_TEXT, QUALITY_THRESHOLD, TRAINING_TOKENIZER
from spinledger.llm.substrings import remove_duplicate_passages
from spinledger.llm.vocabularies import resolve_tokenizer_path
from spinledger.runtime.scratch import (
    create_scratch_path,
    scratch_scope,
    write_with_metrics,
)
from spinledger.runtime.session import build_session


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality score, also dropping null and empty texts. Duplicate rows are kept or dropped together."""
    model = fit_quality(docs, read_trusted_documents(spark, sf_dir))
    return docs.where(model.score_of(F.col("text")) >= QUALITY_THRESHOLD)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ``doc_id``. Rows with no words or no ID are retained."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of passages of 20 or more words, and drop documents left with no words.

    Rows with no words or no ID pass through unchanged. Duplicate rows are not matched against each other.
    """
    deduplicated_df = remove_duplicate_passages(_pack_documents(docs), window=20)
    return _restore_documents(
        deduplicated_df.where("n_removed = 0 OR n_removed < n_words"), "text"
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and null and empty texts are unchanged."""
    return _restore_documents(
        find_pii(_pack_documents(docs), fit_pii(generate_corpus_examples(docs))),
        "redacted",
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, and pack them into padded sequences. Null and empty texts are skipped.

    Each sequence has ``input_ids``, plus the ``doc_ids``, ``token_starts`` and ``lengths`` of its segments.
    """
    tokenizer = bpe.Tokenizer(resolve_tokenizer_path(TRAINING_TOKENIZER))
    encoded_df = bpe.encode(docs.select("doc_id", "text"), tokenizer)
    return pack_tokens(encoded_df, tokenizer.special_id(END_OF_TEXT)).withColumnRenamed(
        "keys", "doc_ids"
    )


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeats),
    ("personal_data", redact),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training sequences.

    Each stage writes Parquet to a new subdirectory of ``output_dir`` (scratch space by default) named after the stage,
    which the next stage reads back. The sequences encode the texts in the ``personal_data`` output.
    """
    output_dir = output_dir or create_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = write_with_metrics(
                stage(spark, docs, sf_dir), f"{output_dir}/{name}"
            ).rows
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="where each stage's result is written; nothing is overwritten"
    )
    args = parser.parse_args()
    run(build_session(), args.corpus, args.output)


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Select the ID and text, and nest all columns in a ``document`` struct so operators cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


def _restore_documents(df: DataFrame, text_col: str) -> DataFrame:
    updates = {"text": F.col(text_col)}
    schema = df.schema["document"].dataType
    if "n_chars" in schema.names:
        length = F.length(text_col).cast(schema["n_chars"].dataType)
        updates["n_chars"] = F.when(
            F.col(text_col) != F.col("document.text"), length
        ).otherwise(F.col("document.n_chars"))
    return unpack_columns(df, "document", updates)


if __name__ == "__main__":
    main()
