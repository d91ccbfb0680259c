"""Queries that run each operator on a full table in a data directory and return metrics for validating the result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    to_json,
    transform,
    trim,
)

from linkmill.llm import (
    backoff,
    decontamination,
    language_id,
    line_dedup,
    near_dedup,
    neighbours,
    packing,
    secret_scan,
    substring_dedup,
    warc,
)
from linkmill.llm.odd_sketch import SignatureScheme
from linkmill.llm.words import WHITESPACE_PATTERN
from linkmill.sources import scratch


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each record's metadata."""
    archive_dir = scratch.new_folder(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_archives(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line blocks that appear in an earlier document, and return each cleaned text with its removed blocks."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = line_dedup.delete_blocks(
        docs, line_dedup.find_common_blocks(docs), report_column="report"
    )
    return cleaned.select(
        "doc_id",
        "report.n_lines",
        "report.n_removed",
        to_json("report.blocks").alias("blocks"),
        "text",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 0.85."""
    scheme = SignatureScheme(shingle_words=3, threshold=0.85)
    return near_dedup.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), scheme
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id % 100 = 0")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a verbatim or edited benchmark item, with the item and its position."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using a model trained with 20% of the documents held out."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    model = language_id.train(docs.filter("NOT held_out"))
    return language_id.identify(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all documents into sequences of at most 1,024 tokens, each with a checksum of its token ids."""
    chunks = packing.decompose(read_table(spark, data_dir, "documents"))
    return packing.bucket(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    ).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "batch",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end`` spans, with counts and a digest of the pattern matches."""

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.end)), ","
        )

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter("findings", lambda x: x.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return secret_scan.scan(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_findings, secret_scan.PATTERNS),
        sha2(format_spans(F.filter("findings", lambda x: ~x.confirmed)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram backoff model and count its words by matched n-gram order."""
    count_columns = ("n_unknown", "n_unigram", "n_bigram", "n_trigram")
    return backoff.score_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "log10_score",
        "perplexity",
        *(
            col("matched")[order].alias(name)
            for order, name in enumerate(count_columns)
        ),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in earlier documents; return word counts and a digest of the remaining text."""
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), f"{WHITESPACE_PATTERN}+", " ")
    )
    return substring_dedup.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )
