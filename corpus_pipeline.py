"""Five-stage pipeline that converts raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve their input columns, regardless of name. Text is never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from linkmill.llm import decontamination, language_id, line_dedup, near_dedup, packing
from linkmill.llm.queries import read_table
from linkmill.sources import scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents in unknown languages.

    Texts that are null or contain no letters are dropped. Rows with a null ``lang`` are excluded from training but
    still classified; if no row is labelled, every text containing a letter is kept. IDs are ignored, and duplicate
    rows get the same result.
    """
    return language_id.keep_identified(docs, language_id.train(docs))


def delete_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, and drop documents that become empty.

    Null or blank texts and rows with a null ID are unchanged. Rows that share an ID are not deduplicated against
    each other. ``n_chars`` is recomputed if present.
    """
    deduped_df = line_dedup.delete_blocks(
        docs, line_dedup.find_common_blocks(docs), drop_emptied=True
    )
    return (
        deduped_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document in each near-duplicate cluster (at least 80% similarity on five-word shingles).

    Null or blank texts and rows with a null ID never match other rows. At most one row is kept per non-null ID.
    """
    return near_dedup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``.

    Each row is checked independently, even if its ID is null or duplicated. Null and empty texts are kept.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into token ID sequences with power-of-two lengths.

    Every row is packed, even if its ID is null or duplicated. Null or empty text yields only the end-of-document token.
    """
    return packing.bucket(packing.decompose(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", delete_common_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build training sequences from the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, _ = scratch.materialize_with_count(stage(spark, docs, sf_dir))
    return docs
