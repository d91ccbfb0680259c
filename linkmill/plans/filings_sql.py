"""DuckDB reference queries for the filing jobs."""

from linkmill.sources.schemas import FILING_COLUMNS


def _format_columns(template: str, separator: str = ", ") -> str:
    return separator.join(template.format(name=name) for name in FILING_COLUMNS)


_CSV_LINE = _format_columns(
    r"""'"' || replace(regexp_replace(coalesce({name}, ''), '[\r\n]', ' ', 'g'), '"', '""') || '"' """,
    " || ',' || ",
)

_PAGES = """(
    SELECT *, count(*) OVER page AS responses, if(is_good, len(objects), 0) AS records
    FROM (SELECT *, json_extract(try_cast(body AS JSON), '$[*]') AS objects,
                 (http_status BETWEEN 200 AND 299) IS TRUE AS is_answered,
                 (is_answered AND json_type(try_cast(body AS JSON)) = 'ARRAY'
                  AND len(list_filter(objects, lambda o: json_type(o) IS DISTINCT FROM 'OBJECT')) = 0
                 ) IS TRUE AS is_good
          FROM filing_pages)
    WINDOW page AS (PARTITION BY download_id, page_number)
    QUALIFY row_number() OVER (page ORDER BY is_good DESC, response_id DESC) = 1)"""

PAGE_RECORDS = f"""(
    SELECT download_id, page_number, record_number::INT AS record_number,
           {_format_columns("json_extract_string(item, '$.{name}') AS {name}")}, response_id, fetched_at
    FROM (SELECT *, unnest(objects) AS item, generate_subscripts(objects, 1) AS record_number
          FROM {_PAGES} WHERE is_good))"""

FILINGS_JSON_INGEST = f"SELECT * EXCLUDE (response_id, fetched_at) FROM {PAGE_RECORDS}"

DOWNLOAD_COMPLETENESS_AUDIT = f"""
SELECT download_id, sum(responses)::BIGINT AS response_count, count(*) AS page_count,
       sum(records)::BIGINT AS record_count, max(row_limit) AS requested,
       CASE WHEN NOT bool_and(is_answered) THEN 'http_error' WHEN NOT bool_and(is_good) THEN 'bad_body'
            WHEN list(page_number ORDER BY page_number) != generate_series(1, count(*)) THEN 'missing_page'
            WHEN record_count < requested THEN 'too_few' ELSE 'complete' END AS outcome,
       min(page_number) FILTER (NOT is_good) AS first_bad_page
FROM {_PAGES}
GROUP BY download_id
"""

FILINGS_DOWNLOAD_TO_CSV = f"""
SELECT download_id, place AS record_number, csv_line
FROM (SELECT download_id, requested, {_CSV_LINE} AS csv_line,
             row_number() OVER (PARTITION BY download_id ORDER BY page_number, record_number) AS place
      FROM {PAGE_RECORDS} JOIN ({DOWNLOAD_COMPLETENESS_AUDIT}) USING (download_id)
      WHERE outcome = 'complete')
WHERE place <= requested
"""

FILINGS_CSV_EXPORT = f"SELECT {_CSV_LINE} AS csv_line FROM public_filing_records"

_CSV_RECORD_PATTERN = _format_columns(r'("(?:[^"\r\n]|"")*"|[^",\r\n]*)', ",")
_UNQUOTED_COLUMNS = _format_columns(
    """if(cell.{name} LIKE '"%', replace(cell.{name}[2:-2], '""', '"'), nullif(cell.{name}, '')) AS {name}"""
)

FILINGS_CSV_LOAD = f"""
SELECT file_name, {_UNQUOTED_COLUMNS}
FROM (SELECT file_name, regexp_extract(csv_line, '^{_CSV_RECORD_PATTERN}$', [{_format_columns("'{name}'")}]) AS cell
      FROM filing_csv_lines WHERE line_number != 1
      QUALIFY bool_and(regexp_full_match(csv_line, '{_CSV_RECORD_PATTERN}')) OVER (PARTITION BY file_name))
"""

FILINGS_ORDERED_SAMPLE = """
SELECT row_number() OVER (
           ORDER BY filing_id, record_type, company_name, filing_date_received, address_1, city, state, zip_code
       ) AS sample_rank,
       *, count(*) OVER () >= 21875 AS is_complete
FROM public_filing_records
QUALIFY sample_rank <= 21875
"""

RECEIVED_DATE = (
    r"try_cast(regexp_extract(filing_date_received, '^\d\d\d\d-\d\d-\d\d') AS DATE)"
)

FILING_STRUCTURE_AUDIT = f"""
SELECT filing_id, count(*) AS row_count, count(DISTINCT [{_format_columns("{name}")}]) AS distinct_rows,
       count(*) FILTER (record_type = 'Parent') AS parent_rows,
       count(*) FILTER (coalesce(company_name, '') = '') AS unnamed_rows,
       count(DISTINCT nullif(upper(trim(city, ' ')), '')) AS city_count,
       min(received) AS first_received, max(received) AS last_received, count(*) - count(received) AS bad_date_rows
FROM (SELECT *, {RECEIVED_DATE} AS received FROM public_filing_records)
GROUP BY filing_id
"""
