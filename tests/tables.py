"""Helpers for building test input tables. All names, addresses and amounts in the tests are synthetic."""

import json
import uuid
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkmill.sources.schemas import FILING_COLUMNS, IN_SCOPE, SCHEMAS


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def frame(spark, table_name, rows):
    """Create a DataFrame from the rows using the given table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


class DataFolder:
    """A test data directory. Each call to :meth:`land` appends one Parquet file to a table."""

    def __init__(self, path: Path):
        self.path = str(path)

    def land(self, table_name, rows):
        self.land_arrow(table_name, make_arrow_table(table_name, rows))

    def land_arrow(self, table_name, table):
        table_dir = Path(self.path) / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, table_dir / f"{uuid.uuid4().hex}.parquet")


def to_decimal(value):
    return None if value is None else Decimal(str(value))


def at(days=0, **kwargs):
    return datetime(2026, 1, 1, tzinfo=timezone.utc) + timedelta(days=days, **kwargs)


def company(
    company_id,
    name,
    city=None,
    address=None,
    in_scope=True,
    summary=(False, None, 0, None),
):
    has_revenue, revenue, count, confidence = summary
    return {
        "id": company_id,
        "company_name": name,
        "city": city,
        "address_line_1": address,
        IN_SCOPE: in_scope,
        "has_revenue_data": has_revenue,
        "total_annual_revenue": to_decimal(revenue),
        "enrichment_count": count,
        "best_match_confidence": to_decimal(confidence),
    }


def permit(
    permit_number,
    name,
    city=None,
    address=None,
    total=None,
    liquor=None,
    wine=None,
    beer=None,
):
    return {
        "tabc_permit_number": permit_number,
        "taxpayer_name": name,
        "taxpayer_city": city,
        "taxpayer_address": address,
        "total_receipts": to_decimal(total),
        "liquor_receipts": to_decimal(liquor),
        "wine_receipts": to_decimal(wine),
        "beer_receipts": to_decimal(beer),
    }


def make_outlet(outlet_number, name, city=None, address=None, total=None):
    return {
        "outlet_number": outlet_number,
        "outlet_name": name,
        "outlet_city": city,
        "outlet_address": address,
        "total_receipts": to_decimal(total),
    }


def link(
    link_id,
    company_id,
    source_id,
    record_id,
    confidence,
    details=None,
    verified=False,
    matched_at=None,
):
    return {
        "id": link_id,
        "company_id": company_id,
        "source_id": source_id,
        "source_record_id": record_id,
        "match_confidence": to_decimal(confidence),
        "match_details": details,
        "is_verified": verified,
        "matched_at": matched_at,
    }


def change(change_id, kind, changed_at, row):
    """Build a change event from a company or permit row."""
    return {
        **row,
        "company_id": row.get("id"),
        "change_id": change_id,
        "change_kind": kind,
        "changed_at": changed_at,
        "received_at": changed_at,
    }


def make_filing(
    filing_id,
    record_type,
    name,
    address=None,
    city=None,
    received=None,
    state="TX",
    zip_code="00001",
):
    return dict(
        zip(
            FILING_COLUMNS,
            (filing_id, received, record_type, name, address, city, state, zip_code),
        )
    )


def response(response_id, download_id, page_number, body, status=200, row_limit=1):
    return {
        "response_id": response_id,
        "download_id": download_id,
        "page_number": page_number,
        "row_limit": row_limit,
        "http_status": status,
        "fetched_at": at(seconds=response_id),
        "body": json.dumps(body) if isinstance(body, list) else body,
    }


def rules(*entries):
    """Build a JSON match configuration from (source field, target field, match type, weight) tuples."""
    return json.dumps(
        [
            dict(zip(("sourceField", "targetField", "matchType", "weight"), entry))
            for entry in entries
        ]
    )


def source(source_id, table_name, config, active=True, created_at=None):
    return {
        "id": source_id,
        "display_name": source_id.title(),
        "source_table": table_name,
        "match_config": config,
        "is_active": active,
        "created_at": created_at,
    }


def make_registration(registration_id, source_id, display_name, table_name, config):
    return {
        "registration_id": registration_id,
        "source_id": source_id,
        "display_name": display_name,
        "source_table": table_name,
        "match_config": config,
        "submitted_at": at(registration_id),
    }


def make_review(review_id, company_id, permit_number, is_match, reviewed_at=None):
    return {
        "review_id": review_id,
        "company_id": company_id,
        "tabc_permit_number": permit_number,
        "is_match": is_match,
        "reviewed_at": reviewed_at or at(),
    }
