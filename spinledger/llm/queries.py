"""Queries that run each corpus operator with production settings on a full table in a corpus directory."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinledger.llm import bpe
from spinledger.llm.embeddings import cluster_embeddings
from spinledger.llm.inputs import is_held_out, read_table, read_trusted_documents
from spinledger.llm.jaccard import cluster_by_jaccard
from spinledger.llm.licenses import UNKNOWN_LICENSE, scan_licenses
from spinledger.llm.packing import plan_packing
from spinledger.llm.pii import find_pii, fit_pii
from spinledger.llm.pii_examples import generate_corpus_examples
from spinledger.llm.quality import fit_quality
from spinledger.llm.substrings import remove_duplicate_passages
from spinledger.llm.token_counts import PieceAutomaton, count_tokens
from spinledger.llm.vocabularies import resolve_tokenizer_path
from spinledger.llm.warc import read_warc, resolve_revisit_records, write_warc
from spinledger.runtime.scratch import materialize, create_scratch_path

# Files in the tokenizer directory used for token counting and text encoding.
COUNTING_VOCABULARY = "byte_bpe_50k.json"
ENCODING_TOKENIZER = "word_bpe_49k.json"
# Training sequences are encoded with a lossless tokenizer and padded with its end-of-text token.
TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_OF_TEXT = "<|endoftext|>"

# Minimum quality score for a document to be accepted.
QUALITY_THRESHOLD = 0.7


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licences and its count of unrecognized legal sentences."""
    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        "license",
        F.array_join("licenses", ",").alias("licenses"),
        "license_category",
        F.array_join("license_sentences", ",").alias("sentences"),
        _count_matching(
            F.col("license_sentences"), lambda name: name == UNKNOWN_LICENSE
        ).alias("n_unknown"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words and greedily matched subword tokens in each document."""
    automaton = PieceAutomaton.from_file(
        resolve_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    )
    return count_tokens(_read_texts(spark, data_dir), automaton).drop("text")


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Plan how to pack each document's ``bpe.encode`` token IDs into training sequences of 512 to 8,192 tokens."""
    tokenizer = bpe.Tokenizer(resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir))
    return plan_packing(
        bpe.encode(_read_texts(spark, data_dir), tokenizer).withColumn(
            "n_tokens", F.size("ids")
        )
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.85 over four-word shingles."""
    return cluster_by_jaccard(_read_texts(spark, data_dir), words=4, threshold=0.85)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return checksums of each document's BPE token IDs and decoded text, for comparing tokenizations."""
    tokenizer = bpe.Tokenizer(resolve_tokenizer_path(ENCODING_TOKENIZER, tokenizer_dir))
    return bpe.encode_and_decode(
        _read_texts(spark, data_dir), tokenizer, spelled_out=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality, training on positive labels outside the held-out quarter and no negative labels."""
    documents = _read_texts(spark, data_dir)
    scored_df = fit_quality(documents, read_trusted_documents(spark, data_dir)).score(
        documents
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label at a cosine similarity threshold of 0.98."""
    return cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.98, within="label"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's PII: counts and a checksum of the base-rule spans, and a list of all spans."""
    documents = _read_texts(spark, data_dir)
    pii_df = find_pii(documents, fit_pii(generate_corpus_examples(documents)))
    pii_df = pii_df.select(
        "doc_id",
        "pii_spans",
        F.filter("pii_spans", lambda span: span["base"]).alias("base"),
    )

    def format_spans(spans_col: str) -> Column:
        return F.array_join(
            F.transform(
                spans_col, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return _count_matching(F.col("base"), lambda span: span["kind"] == kind).alias(
            f"n_{kind}"
        )

    return pii_df.select(
        "doc_id",
        *map(count_base_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("pii_spans").alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicate passages of 20 or more words, and checksum the rest."""
    deduplicated_df = remove_duplicate_passages(_read_texts(spark, data_dir), window=20)
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives with large payloads deduplicated, then read back each page's record."""
    archive_dir = create_scratch_path(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir, revisit_from=1000)
    records_df = resolve_revisit_records(
        materialize(read_warc(spark, archive_dir, payloads=False))
    )
    read_error = F.raise_error(
        F.format_string("%s at byte %d: %s", "archive", "offset", "problem")
    )
    return records_df.select(
        "page_id",
        "payload_bytes",
        F.when(F.isnull("problem"), F.col("payload_digest"))
        .otherwise(read_error)
        .alias("payload_digest"),
        "record_type",
        F.col("original_page_id").alias("refers_to"),
    )


def _count_matching(values: Column, predicate: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(values, predicate)).cast("bigint")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
