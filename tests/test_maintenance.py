"""Tests for the side outputs and idempotency of maintenance jobs."""

import pytest

from linkmill import TableStore
from linkmill.operators.constraints import ConstraintError
from linkmill.plans import audits, entities, maintenance, registry, trigrams
from linkmill.sources.schemas import (
    COMPANIES,
    COMPANY_CHANGES,
    LINKS,
    PERMIT_CHANGES,
    PERMITS,
    REGISTRY,
)
from tests import worked_example
from tests.comparison import collect_sorted_rows
from tests.tables import at, change


@pytest.fixture
def run(spark, odd_dir, store_dir):
    """Provide a function that runs a job on the edge-case tables and returns the updated store."""

    def run_job(job, **options):
        job(spark, odd_dir, store_dir, **options)
        return TableStore(spark, odd_dir, store_dir)

    return run_job


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (maintenance.companies_append, COMPANIES),
        (maintenance.company_changes_merge, COMPANIES),
        (maintenance.permit_changes_merge, PERMITS),
        (maintenance.company_delete_cascade, LINKS),
        (maintenance.review_verdicts_apply, LINKS),
        (maintenance.summary_rebuild_from_links, COMPANIES),
        (registry.registry_upsert, REGISTRY),
        (registry.retire_inactive_sources, COMPANIES),
    ],
)
def test_job_updates_table_idempotently_and_preserves_schema(
    spark, odd_dir, run, job, table
):
    original_df = TableStore(spark, odd_dir).read(table)
    first_run_df = run(job).read(table)
    second_run_df = run(job).read(table)
    assert first_run_df.dtypes == original_df.dtypes
    assert (
        collect_sorted_rows(original_df)
        != collect_sorted_rows(first_run_df)
        == collect_sorted_rows(second_run_df)
    )


def test_rejected_companies_include_conflicting_id(run):
    rejected_df = run(maintenance.companies_append).read(maintenance.REJECTED_COMPANIES)
    assert collect_sorted_rows(rejected_df, "change_id", "conflicting_id") == [
        (2, "new"),
        (3, "a-gate"),
    ]


def test_merges_report_row_counts_and_deleted_keys(run):
    assert run(maintenance.company_changes_merge).note("company_merge") == {
        "inserted": 2,
        "updated": 4,
        "deleted": 1,
    }
    assert collect_sorted_rows(
        run(maintenance.permit_changes_merge).read(maintenance.DELETED_PERMITS)
    ) == [("P10",)]


def test_review_verdicts_verify_and_remove_links(run):
    is_verified_by_id = dict(
        collect_sorted_rows(
            run(maintenance.review_verdicts_apply).read(LINKS), "id", "is_verified"
        )
    )
    assert (
        is_verified_by_id["l10"],
        is_verified_by_id["l03"],
        is_verified_by_id["l17"],
    ) == (True, None, False)
    assert "l04" not in is_verified_by_id


@pytest.mark.parametrize("job", [maintenance.company_changes_merge])
def test_company_delete_cascades_to_links_from_all_sources(spark, data, store_dir, job):
    changes = {
        COMPANY_CHANGES: [change(1, "delete", at(), {"id": "a"})],
        PERMIT_CHANGES: [],
    }
    for table_name, rows in (worked_example.TABLES | changes).items():
        data.land(table_name, rows)
    job(spark, data.path, store_dir)
    linked_company_ids = {
        key
        for (key,) in collect_sorted_rows(
            TableStore(spark, data.path, store_dir).read(LINKS), "company_id"
        )
    }
    assert "a" not in linked_company_ids and linked_company_ids >= set("bdei")


def test_link_repair_passes_audit_and_quarantines_invalid_links_unchanged(
    spark, worked_dir, store_dir
):
    for _ in range(2):
        maintenance.link_table_repair(spark, worked_dir, store_dir)
    audits.constraint_audit(spark, worked_dir, store_dir, strict=True)
    original_df = TableStore(spark, worked_dir).read(LINKS)
    store = TableStore(spark, worked_dir, store_dir)
    quarantined_df = store.read(maintenance.QUARANTINED_LINKS).select(
        original_df.columns
    )
    assert quarantined_df.count() == 4 and collect_sorted_rows(
        store.read(LINKS).union(quarantined_df)
    ) == collect_sorted_rows(original_df)


def test_rejected_registrations_include_reason(run):
    rejected_df = run(registry.registry_upsert).read(registry.REJECTED_REGISTRATIONS)
    assert dict(collect_sorted_rows(rejected_df, "registration_id", "rejection")) == {
        **dict.fromkeys([3, 6, 7, 9], "match_config is not valid JSON"),
        8: "source_id is missing",
        10: "source_table is missing",
    }


def test_consolidation_reassigns_links_to_surviving_company(run):
    store = run(entities.duplicate_companies_consolidate)
    merged_df = store.read(entities.SURVIVORS).filter("survivor_id = '0-tie'")
    assert store.release_number == 1
    assert collect_sorted_rows(merged_df, "id") == [
        ("0-tie",),
        ("1-copy",),
        ("2-reordered",),
        ("h-outside",),
    ]
    survivor_links_df = store.read(LINKS).filter("company_id = '0-tie'")
    assert collect_sorted_rows(survivor_links_df, "id") == [
        ("l01",),
        ("l03",),
        ("l04",),
        ("l06",),
        ("l07",),
        ("l08",),
    ]
    assert collect_sorted_rows(
        store.read(COMPANIES).join(merged_df, "id"), "id", "enrichment_count"
    ) == [("0-tie", 6)]


def test_incremental_postings_update_matches_full_rebuild(run):
    updated_df = run(trigrams.trigram_postings_update).read(trigrams.PERMIT_POSTINGS)
    assert collect_sorted_rows(updated_df) == collect_sorted_rows(
        trigrams.build_permit_postings(
            run(maintenance.permit_changes_merge).read(PERMITS)
        )
    )


def test_constraint_audit_publishes_violations_and_status(
    spark, run, empty_dir, tmp_path
):
    store = run(audits.constraint_audit)
    assert store.note(audits.VERDICT) is False
    assert ("links_company", '{"company_id":"nobody"}', 1) in collect_sorted_rows(
        store.read(audits.OFFENDERS)
    )
    with pytest.raises(ConstraintError):
        run(audits.constraint_audit, strict=True)
    audits.constraint_audit(spark, empty_dir, str(tmp_path / "clean"), strict=True)
    assert (
        TableStore(spark, empty_dir, str(tmp_path / "clean")).note(audits.VERDICT)
        is True
    )
