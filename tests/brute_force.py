"""Brute-force reference implementation of the matcher in plain Python."""

from collections import namedtuple
from decimal import ROUND_HALF_UP, Decimal
from functools import cache

import numpy as np
import regex

from linkmill.sources.schemas import COMPANIES, IN_SCOPE, PERMITS
from tests.tables import read_rows

Pair = namedtuple("Pair", "company permit confidence name city address")


@cache
def trigrams(text):
    padded = [
        f"  {word} " for word in regex.findall(r"[\p{L}\p{Nd}]+", (text or "").lower())
    ]
    return frozenset(
        word[start : start + 3] for word in padded for start in range(len(word) - 2)
    )


def similarity(left, right):
    a, b = trigrams(left), trigrams(right)
    return float(np.float32(len(a & b) / max(len(a | b), 1)))


def score(company, permit):
    name_score = similarity(
        (company["company_name"] or "").upper(), permit["taxpayer_name"]
    )
    city_matches = (company["city"] or "").upper() == (permit["taxpayer_city"] or "")
    address_score = similarity(
        (company["address_line_1"] or "").upper(), permit["taxpayer_address"]
    )
    total = Decimal(name_score * 0.6 + city_matches * 0.25 + address_score * 0.15)
    confidence = total.quantize(Decimal("1e-15"), ROUND_HALF_UP).quantize(
        Decimal("0.01"), ROUND_HALF_UP
    )
    return Pair(
        company["id"],
        permit["tabc_permit_number"],
        confidence,
        name_score,
        city_matches,
        address_score,
    )


def candidate_pairs(companies, permits, min_confidence=None):
    """Return candidate pairs sorted by descending confidence, then by company and permit."""
    pairs = []
    for company in companies:
        company_trigrams = (
            trigrams((company["company_name"] or "").upper())
            if company[IN_SCOPE]
            else frozenset()
        )
        for permit in permits if company_trigrams else ():
            permit_trigrams = trigrams(permit["taxpayer_name"])
            if 13 * len(company_trigrams & permit_trigrams) >= 3 * (
                len(company_trigrams) + len(permit_trigrams)
            ):
                pairs.append(score(company, permit))
    filtered_pairs = [
        pair for pair in pairs if pair.confidence >= (min_confidence or 0)
    ]
    return sorted(
        filtered_pairs, key=lambda pair: (-pair.confidence, pair.company, pair.permit)
    )


@cache
def candidates_in(data_dir):
    return candidate_pairs(read_rows(data_dir, COMPANIES), read_rows(data_dir, PERMITS))


def winners(pairs):
    """Map each company to its first pair in the input order."""
    return {pair.company: pair for pair in reversed(pairs)}


def assign_one_to_one(pairs):
    matched_companies = set()
    matched_permits = set()
    assignments = []
    for pair in pairs:
        if pair.company not in matched_companies and pair.permit not in matched_permits:
            matched_companies.add(pair.company)
            matched_permits.add(pair.permit)
            assignments.append(pair)
    return assignments


def connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components
