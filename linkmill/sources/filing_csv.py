"""Read and write filing CSV files: a header line, then one record of eight string fields per line.

Files are written with Spark's CSV writer, but read as text and validated with a regex, because Spark's CSV
reader silently repairs malformed quoting, skips empty lines and cannot report an error's file and line number.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
)

from linkmill.sources import scratch
from linkmill.sources.schemas import FILING_COLUMNS

# A field is either fully quoted, with embedded quotes doubled, or contains no quotes or commas.
# Possessive quantifiers prevent backtracking, regardless of field length.
CELL_PATTERN = r'(?:"[^"\r\n]*+(?:""[^"\r\n]*+)*+"|[^",\r\n]*+)'
RECORD_PATTERN = rf"\A{CELL_PATTERN}(?:,{CELL_PATTERN}){{{len(FILING_COLUMNS) - 1}}}\z"

HEADER = ",".join(f'"{name}"' for name in FILING_COLUMNS)

WRITE_OPTIONS = {
    "header": True,
    "quoteAll": True,
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _replace_line_breaks(column: str) -> Column:
    return expr(rf"replace(replace(coalesce({column}, ''), '\r', ' '), '\n', ' ')")


def write_filings(filings: DataFrame, path: str, *partition_cols: str) -> None:
    """Write fully quoted CSV files, partitioned by ``partition_cols`` if any are given.

    Nulls are written as empty strings, and each line-break character is replaced with a space.
    """
    cleaned = filings.select(
        *partition_cols,
        *(_replace_line_breaks(name).alias(name) for name in FILING_COLUMNS),
    )
    cleaned.write.options(**WRITE_OPTIONS).partitionBy(*partition_cols).csv(path)


def csv_line() -> Column:
    """Format a filing row as the CSV line that :func:`write_filings` would write."""
    fields = [
        replace(_replace_line_breaks(name), lit('"'), lit('""'))
        for name in FILING_COLUMNS
    ]
    return concat(lit('"'), concat_ws('","', *fields), lit('"'))


def read_exported_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the data lines (``csv_line``) written by :func:`write_filings`, without the cost of numbering them."""
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path", "value AS csv_line"
    )
    is_header = col("csv_line") == HEADER
    # A data row can be identical to the header, so drop only one matching line per file.
    rows_matching_header = lines.filter(is_header).exceptAll(
        lines.filter(is_header).distinct()
    )
    return lines.filter(~is_header).union(rows_matching_header).select("csv_line")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under a path as ``file_name``, ``line_number`` (1-based) and ``csv_line``.

    Lines end in LF or CRLF. A large file is read in splits by multiple tasks, so lines are numbered within their
    split and offset by the line counts of the file's preceding splits.
    """
    lines = scratch.checkpoint(
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("ordinal"),
            regexp_replace("value", r"\r\z", "").alias("csv_line"),
        )
    )
    splits = lines.groupBy("file_name", "split").agg(
        count("*").alias("size"), F.max("ordinal").alias("last")
    )
    last_line_number = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets = splits.select(
        "file_name", "split", (last_line_number - col("last")).alias("shift")
    )
    return lines.join(offsets, ["file_name", "split"]).selectExpr(
        "file_name", "ordinal + shift AS line_number", "csv_line"
    )


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop each file's header line without validating it."""
    return lines.filter("line_number != 1")


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines that are not valid eight-field CSV records."""
    return drop_headers(lines).filter(~col("csv_line").rlike(RECORD_PATTERN))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse well-formed lines into ``file_name`` and the filing columns. Unquoted empty fields become null."""
    raw_fields = regexp_extract_all(
        concat("csv_line", lit(",")), lit(f"({CELL_PATTERN}),"), 1
    )
    field_exprs = [
        f"""if(startswith(cells[{index}], '"'), """
        f"""replace(substring(cells[{index}], 2, length(cells[{index}]) - 2), '""', '"'), """
        f"""nullif(cells[{index}], '')) AS {name}"""
        for index, name in enumerate(FILING_COLUMNS)
    ]
    return (
        drop_headers(lines)
        .withColumn("cells", raw_fields)
        .selectExpr("file_name", *field_exprs)
    )
