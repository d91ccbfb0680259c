"""Names and declared schemas of the input tables."""

from dataclasses import dataclass

COMPANIES = "companies"
PERMITS = "tx_franchise_permits_raw"
OUTLETS = "sales_tax_permits_raw"
LINKS = "company_enrichments"
REGISTRY = "enrichment_sources"
REGISTRATIONS = "source_registrations"
FILINGS = "public_filing_records"
FILING_PAGES = "filing_pages"
FILING_CSV_LINES = "filing_csv_lines"
COMPANY_CHANGES = "company_changes"
PERMIT_CHANGES = "permit_changes"
REVIEWS = "match_reviews"
CHAIN_SITES = "chain_sites"

IN_SCOPE = "is_non_subscriber_in_tx"
PERMIT_KEY = "tabc_permit_number"
PERMIT_SOURCE_ID = "tabc_permits"
OUTLET_SOURCE_ID = "sales_tax_permits"

MONEY = "decimal(15,2)"
MONEY_TOTAL = "decimal(25,2)"
CONFIDENCE = "decimal(3,2)"

COMPANY_FIELDS = ("company_name", "city", "address_line_1")
PERMIT_FIELDS = ("taxpayer_name", "taxpayer_city", "taxpayer_address")
OUTLET_FIELDS = ("outlet_name", "outlet_city", "outlet_address")
REGISTRY_FIELDS = ("display_name", "source_table", "match_config")
RECEIPTS = ("total_receipts", "liquor_receipts", "wine_receipts", "beer_receipts")
FILING_COLUMNS = (
    "filing_id",
    "filing_date_received",
    "record_type",
    "company_name",
    "address_1",
    "city",
    "state",
    "zip_code",
)

# Summary columns that enrichment maintains on the company table, mapped to (data type, default value).
SUMMARY_COLUMNS = {
    "has_revenue_data": ("boolean", False),
    "total_annual_revenue": (MONEY, None),
    "enrichment_count": ("int", 0),
    "best_match_confidence": (CONFIDENCE, None),
}


def _columns_ddl(names: tuple[str, ...], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


_COMPANY_VALUES_DDL = f"{_columns_ddl(COMPANY_FIELDS, 'string')}, {IN_SCOPE} boolean"
_SUMMARY_DDL = ", ".join(
    f"{name} {data_type}" for name, (data_type, _) in SUMMARY_COLUMNS.items()
)
_PERMIT_DDL = f"{PERMIT_KEY} string, {_columns_ddl(PERMIT_FIELDS, 'string')}, {_columns_ddl(RECEIPTS, MONEY)}"
_CHANGE_DDL = (
    "change_id bigint, change_kind string, changed_at timestamp, received_at timestamp"
)
_REGISTRY_VALUES_DDL = _columns_ddl(REGISTRY_FIELDS, "string")

SCHEMAS = {
    COMPANIES: f"id string, {_COMPANY_VALUES_DDL}, {_SUMMARY_DDL}",
    PERMITS: _PERMIT_DDL,
    OUTLETS: f"outlet_number string, {_columns_ddl(OUTLET_FIELDS, 'string')}, total_receipts {MONEY}",
    LINKS: (
        f"id string, company_id string, source_id string, source_record_id string, "
        f"match_confidence {CONFIDENCE}, match_details string, is_verified boolean, matched_at timestamp"
    ),
    REGISTRY: f"id string, {_REGISTRY_VALUES_DDL}, is_active boolean, created_at timestamp",
    REGISTRATIONS: f"registration_id bigint, source_id string, {_REGISTRY_VALUES_DDL}, submitted_at timestamp",
    FILINGS: _columns_ddl(FILING_COLUMNS, "string"),
    FILING_PAGES: (
        "response_id bigint, download_id bigint, page_number int, row_limit int, http_status int, "
        "fetched_at timestamp, body string"
    ),
    FILING_CSV_LINES: "file_name string, line_number bigint, csv_line string",
    COMPANY_CHANGES: f"{_CHANGE_DDL}, company_id string, {_COMPANY_VALUES_DDL}",
    PERMIT_CHANGES: f"{_CHANGE_DDL}, {_PERMIT_DDL}",
    REVIEWS: (
        f"review_id bigint, company_id string, {PERMIT_KEY} string, is_match boolean, reviewed_at timestamp"
    ),
    CHAIN_SITES: f"site_id bigint, {_columns_ddl(COMPANY_FIELDS, 'string')}",
}


@dataclass(frozen=True)
class SourceTable:
    """An enrichment source table: its key, match fields (name, city, address) and receipt columns."""

    name: str
    key: str
    fields: tuple[str, str, str]
    receipts: tuple[str, ...]


PERMIT_TABLE = SourceTable(PERMITS, PERMIT_KEY, PERMIT_FIELDS, RECEIPTS)
OUTLET_TABLE = SourceTable(OUTLETS, "outlet_number", OUTLET_FIELDS, ("total_receipts",))
SOURCE_TABLES = {table.name: table for table in (PERMIT_TABLE, OUTLET_TABLE)}
