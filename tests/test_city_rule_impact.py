"""Test that the full permit search runs only for companies the city rule can affect."""

from decimal import Decimal
from itertools import product

from linkmill.operators import matcher
from linkmill.plans.match_quality import match_city_rule_impact
from linkmill.sources.schemas import COMPANIES, PERMITS
from tests.comparison import assert_matches_sql, collect_sorted_rows, get_reference_sql
from tests.tables import company, permit


def test_full_search_skips_unaffected_companies(spark, data, monkeypatch):
    searches, list_pairs = [], matcher._listed
    monkeypatch.setattr(
        matcher,
        "_listed",
        lambda search, threshold: searches.append(search)
        or list_pairs(search, threshold),
    )
    unaffected = [company(f"c{n}", f"Red Kite Bakery {n}", "Waco") for n in range(200)]
    data.land(COMPANIES, [company("c", "Harbor Light", "Waco"), *unaffected])
    data.land(
        PERMITS,
        [permit("p", "HARBOR LIGHTS", "Waco "), permit("q", "HARBOR LIGHT", "TYLER")],
    )
    data.land(
        PERMITS,
        [
            permit("r", "RED KITE BAKERY", "WACO"),
            permit("s", "RED KITE BAKERY", "Tyler"),
        ],
    )
    changes = match_city_rule_impact(spark, data.path)
    assert collect_sorted_rows(changes) == [
        ("c", "q", Decimal("0.60"), "p", Decimal("0.73"), False)
    ]
    assert searches[0].records["target"].count() < 10


def test_all_city_variant_pairs_match_reference_sql(spark, data):
    city_pairs = list(
        product(
            (
                None,
                "",
                " ",
                "WACO",
                "Waco",
                " WACO",
                "waco ",
                "\tWACO",
                "missing",
                "MISSING",
            ),
            repeat=2,
        )
    )
    names = [
        f"{first}{second}" * 4 for first, second in product("ABCDEFGHIJ", "KLMNOPQRST")
    ]
    data.land(
        COMPANIES,
        [company(name, name, city) for name, (city, _) in zip(names, city_pairs)],
    )
    data.land(
        PERMITS,
        [permit(name, name, city) for name, (_, city) in zip(names, city_pairs)],
    )
    assert_matches_sql(
        match_city_rule_impact(spark, data.path),
        get_reference_sql(match_city_rule_impact),
        data.path,
    )


def test_ranks_duplicate_id_rows_together_and_excludes_null_ids_and_names(spark, data):
    affected = [company(key, "Harbor Light", "Waco") for key in ("a", "b", "b", None)]
    data.land(
        COMPANIES,
        [
            *affected,
            company("a", "Red Kite", "Tyler", "1 Mill Road"),
            company("c", None, " Waco"),
        ],
    )
    data.land(
        PERMITS,
        [
            permit("p", "HARBOR LIGHT", "Waco"),
            permit("q", "RED KITE", "TYLER", "1 MILL ROAD"),
        ],
    )
    data.land(PERMITS, [permit("r", None, "Waco")])
    changes = match_city_rule_impact(spark, data.path)
    assert collect_sorted_rows(changes) == [
        ("b", "p", Decimal("0.60"), "p", Decimal("0.85"), False)
    ]
