"""Fuzzy record linkage and enrichment on Spark."""

from linkmill.operators.links import best_matches
from linkmill.operators.matcher import find_candidates, find_leaders, find_winners
from linkmill.operators.rules import MatchSpec, Rule
from linkmill.plans.batches import refresh_in_batches
from linkmill.plans.matching import match_against_index
from linkmill.plans.registry import install
from linkmill.session import build_session
from linkmill.sources.store import TableStore
from linkmill.views import create_functions, create_views

__all__ = [
    "MatchSpec",
    "Rule",
    "TableStore",
    "best_matches",
    "build_session",
    "create_functions",
    "create_views",
    "find_candidates",
    "find_leaders",
    "find_winners",
    "install",
    "match_against_index",
    "refresh_in_batches",
]
