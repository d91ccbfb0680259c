"""Validate raw responses from a paginated filing API, extract their records and check download completeness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from linkmill.functions.evaluation import prevent_pushdown
from linkmill.functions.json import parse_objects
from linkmill.sources.schemas import FILINGS, SCHEMAS

PAGE_KEY = ["download_id", "page_number"]


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Read pages saved at ``<path>/<download id>/<page number>.json`` as HTTP 200 responses.

    The files do not record how many records were requested, so ``row_limit`` is null.
    """
    return (
        spark.read.format("binaryFile")
        .load(f"{path}/*/*.json")
        .selectExpr(
            "xxhash64(path) AS response_id",
            "bigint(element_at(split(path, '/'), -2)) AS download_id",
            "int(replace(element_at(split(path, '/'), -1), '.json')) AS page_number",
            "int(NULL) AS row_limit",
            "200 AS http_status",
            "modificationTime AS fetched_at",
            "string(content) AS body",
        )
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``records`` (the filings parsed from the body) and ``problem`` ('http_error', 'bad_body' or null).

    A valid response has a 2xx status and a body containing a possibly empty JSON array of objects. The
    ``body`` is retained only for invalid responses.
    """
    parsed = responses.withColumn(
        "records", prevent_pushdown(parse_objects("body", SCHEMAS[FILINGS]))
    )
    return parsed.selectExpr(
        "*",
        "CASE WHEN http_status IS NULL OR http_status NOT BETWEEN 200 AND 299 THEN 'http_error' "
        "WHEN records IS NULL THEN 'bad_body' END AS problem",
    ).withColumn("body", expr("if(problem IS NULL, NULL, body)"))


def find_rejected_responses(parsed: DataFrame) -> DataFrame:
    """Return the invalid responses in their raw form, each with its ``problem``."""
    return parsed.filter("problem IS NOT NULL").drop("records")


def deduplicate_page_responses(parsed: DataFrame) -> DataFrame:
    """Keep one response per page, preferring valid responses and then the latest.

    Bodies are excluded, so deduplicating retries shuffles only a few small fields per response.
    """
    fields = "response_id, row_limit, problem, if(problem IS NULL, size(records), 0) AS record_count"
    best_response = expr(
        f"max_by(struct({fields}), struct(problem IS NULL, response_id)) AS chosen"
    )
    return (
        parsed.groupBy(PAGE_KEY)
        .agg(best_response, count("*").alias("response_count"))
        .select(*PAGE_KEY, "chosen.*", "response_count")
    )


def extract_page_records(
    parsed: DataFrame, pages: DataFrame, *extra_cols: str
) -> DataFrame:
    """Explode valid ``pages`` into filings, with the page key, per-page ``record_number`` and ``extra_cols``."""
    valid_pages = pages.filter("problem IS NULL").drop(
        *PAGE_KEY, "row_limit", "problem"
    )
    return (
        parsed.join(valid_pages, "response_id")
        .selectExpr(*PAGE_KEY, *extra_cols, "posexplode(records) AS (place, record)")
        .selectExpr(*PAGE_KEY, "place + 1 AS record_number", "record.*", *extra_cols)
    )


def summarise_downloads(pages: DataFrame) -> DataFrame:
    """Return each download's counts and ``outcome``: 'complete', or the first reason it needs a retry."""
    outcome = """
        CASE WHEN any(problem = 'http_error') THEN 'http_error'
             WHEN any(problem = 'bad_body') THEN 'bad_body'
             WHEN min(page_number) != 1 OR max(page_number) != count(*) THEN 'missing_page'
             WHEN sum(record_count) < max(row_limit) THEN 'too_few'
             ELSE 'complete' END"""
    return pages.groupBy("download_id").agg(
        F.sum("response_count").alias("response_count"),
        count("*").alias("page_count"),
        F.sum("record_count").alias("record_count"),
        F.max("row_limit").alias("requested"),
        expr(outcome).alias("outcome"),
        expr("min(page_number) FILTER (WHERE problem IS NOT NULL)").alias(
            "first_bad_page"
        ),
    )
