"""Tests for the evidence lookup when the best matches are too large to broadcast."""

from linkmill.operators import links, skew
from linkmill.sources.schemas import COMPANIES, PERMITS
from tests.comparison import collect_sorted_rows, count_shuffled_rows
from tests.tables import company, frame, permit


def test_evidence_lookup_does_not_shuffle_unmatched_source_records(spark, monkeypatch):
    for module in (links, skew):
        monkeypatch.setattr(module, "MAX_BROADCAST_BYTES", 0, raising=False)
    companies = [company(key, "Harbor Light", "Waco") for key in "ab"]
    permits = [
        permit("p", "HARBOR LIGHT", "WACO", total=70),
        *(permit(f"p{n}", f"Z{n}W") for n in range(1_000)),
    ]
    matches_df = links.best_matches(
        frame(spark, COMPANIES, companies), frame(spark, PERMITS, permits)
    )
    assert 0 < count_shuffled_rows(matches_df) < 100
    assert collect_sorted_rows(
        matches_df, "target_key", "source_key", "evidence.total_receipts"
    ) == [("a", "p", 70), ("b", "p", 70)]
