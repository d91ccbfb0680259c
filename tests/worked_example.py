"""Synthetic tables small enough to compute every job's expected output by hand.

Names consist of three-letter words with four trigrams each and no trigrams in common, so the similarity of two names is
the Jaccard similarity of their word sets. Addresses are single digits, so they match either exactly or not at all.

    company  best permit         name  city              address  confidence
    a        p1, tied with p2    1     equal             equal    1.00
    b        p1, tied with p2    1     equal             -        0.85
    c        p3                  2/3   both missing      -        0.65
    d        p4                  1/2   case mismatch     equal    0.45
    e        p5                  1/3   leading space     equal    0.35
"""

import json

from linkmill.sources import schemas
from tests.tables import (
    at,
    change,
    company,
    make_filing,
    link,
    make_outlet,
    permit,
    response,
    make_review,
    rules,
    source,
)

COMPANIES = [
    company("a", "Ant Bee", "Waco", "1", summary=(True, 5, 1, "0.70")),
    company("b", "bee ant", "waco", "2", summary=(True, None, 0, None)),
    company("c", "Cat Dog", summary=(True, 5, 1, "0.90")),
    company("d", "Elk Fox", "Tyler", "3"),
    company("e", "Gnu LLC", " Waco", "4"),
    company("f", "Ant Bee", "Waco", "1", in_scope=False, summary=(True, 7, 3, "0.65")),
    company("g", "", summary=(None, None, None, None)),
    company("h", "---"),
    company("i", "Yak", "Tyler", summary=(True, 30, 1, "1.20")),
]
PERMITS = [
    permit("p2", "ANT BEE", "WACO", "1", 40),
    permit("p1", "ANT BEE", "WACO", "1", 100, 60, None, 0),
    permit("p3", "CAT DOG HEN"),
    permit("p4", "ELK", "Tyler", "3", -10),
    permit("p5", "GNU INC", "WACO", "4", 8),
    permit("p6", None),
]
OUTLETS = [
    make_outlet("o1", "ant bee", "WACO", "1", 30),
    make_outlet("o2", "ELK FOX", "TYLER", "9"),
    make_outlet("o3", None),
]
SITES = [
    {"site_id": n, **company(None, name, "Waco", "1")}
    for n, name in enumerate(["Ant Bee #7"] * 2 + [None])
]


def _make_evidence(name, city, receipts, **scores):
    return json.dumps(
        {"source_name": name, "source_city": city, "total_receipts": receipts, **scores}
    )


_CURRENT_EVIDENCE = _make_evidence(
    "ANT BEE", "WACO", 100, name_similarity=1, city_match=True
)
LINKS = [
    link("l1", "a", "tabc_permits", "p1", "1.00", _CURRENT_EVIDENCE),
    link(
        "l2",
        "b",
        "tabc_permits",
        "p2",
        "0.85",
        _make_evidence("OLD", "WACO", "98765432.10"),
        True,
        at(),
    ),
    link("l3", "f", "tabc_permits", "p1", "0.85", None, None),
    link("l4", "nobody", "tabc_permits", "gone", "0.59", "{"),
    link("l5", "a", "lodging_returns", "r1", "1.00", "{}", False, at()),
    link("l6", "d", "lodging_returns", "r1", "0.60", _make_evidence(None, None, 3)),
    link(
        "l7", "d", "lodging_returns", "r1", "0.50", _make_evidence(None, None, 4), True
    ),
    link(
        "l8",
        "i",
        "sales_tax_permits",
        "o1",
        "1.20",
        _make_evidence("ant bee", None, 30),
    ),
    link("l9", "e", "unlisted", "x", "0.10"),
]
REGISTRY = [
    source(
        "tabc_permits",
        schemas.PERMITS,
        rules(("taxpayer_name", "company_name", "fuzzy", 0.9)),
    ),
    source(
        "sales_tax_permits",
        schemas.OUTLETS,
        rules(
            ("outlet_name", "company_name", "fuzzy", 0.7),
            ("outlet_city", "city", "exact", 0.3),
        ),
    ),
    source(
        "lodging_returns",
        "lodging",
        rules(("name", "company_name", "sounds_like", None)),
        active=False,
    ),
]

# Effective review decisions: rejected for a, c and e; accepted for b and d.
REVIEWS = [
    make_review(1, "a", "p1", True),
    make_review(2, "a", "p1", False),
    make_review(4, "b", "p1", False),
    make_review(3, "b", "p1", True, at(1)),
    make_review(5, "b", "p1", None, at(2)),
    make_review(6, "c", "p3", False),
    make_review(7, "d", "p4", True),
    make_review(8, "e", "p5", False),
    make_review(9, "nobody", "p1", True),
]

# Company a is deleted and reinserted at the same timestamp, b is deleted, and i is renamed by a duplicated event.
COMPANY_CHANGES = [
    change(1, "delete", at(2), {"id": "b"}),
    *[change(2, "update", at(3), company("i", "Cat Dog Hen", in_scope=None))] * 2,
    change(4, "insert", at(1), COMPANIES[0]),
    change(3, "delete", at(1), {"id": "a"}),
]
PERMIT_CHANGES = [
    change(2, "delete", at(4), {"tabc_permit_number": "p1"}),
    change(1, "update", at(1), permit("p1", "ANT BEE", "WACO", "1", 110)),
    change(3, "insert", at(5), permit("p7", "ELK FOX", "TYLER", "3", 9)),
]

FILINGS = [
    make_filing("10", "Location", "Cat Dog Hen", received="2024-03-05T00:00:00.000"),
    *[make_filing("10", "Parent", "Ant Bee", "1", "Waco", "2024-02-30")] * 2,
    make_filing("10", "Location", "ant bee", "2", "waco", "2023-01-01"),
    make_filing("10", "Location", "", None, " Waco "),
    make_filing("2", "Parent", "Yak", None, "Tyler", "6/7/2025"),
    make_filing("2", None, "Bee Ant", "1", "Waco", "2025-06-07"),
    make_filing(None, "Parent", "Owl"),
]
RESPONSES = [
    response(1, 1, 1, FILINGS[:1]),
    response(2, 1, 1, "", status=503),
    response(3, 2, 1, FILINGS[:2]),
    response(4, 2, 2, None, status=None),
    response(5, 3, 1, '{"error": true}'),
    response(6, 4, 2, FILINGS[:1]),
    response(7, 5, 1, []),
]

TABLES = {
    schemas.COMPANIES: COMPANIES,
    schemas.PERMITS: PERMITS,
    schemas.OUTLETS: OUTLETS,
    schemas.CHAIN_SITES: SITES,
    schemas.LINKS: LINKS,
    schemas.REGISTRY: REGISTRY,
    schemas.REVIEWS: REVIEWS,
    schemas.COMPANY_CHANGES: COMPANY_CHANGES,
    schemas.PERMIT_CHANGES: PERMIT_CHANGES,
    schemas.FILINGS: FILINGS,
    schemas.FILING_PAGES: RESPONSES,
}
