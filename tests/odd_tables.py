"""A small edge-case dataset covering every input table. All data is synthetic, including the malformed JSON and CSV."""

from linkmill.sources import schemas
from tests.tables import (
    at,
    change,
    company,
    make_filing,
    link,
    make_outlet,
    permit,
    make_registration,
    response,
    make_review,
    rules,
    source,
)

LONG_NAME = " ".join(
    f"{word}{number * 7919 % 1000}x"
    for number, word in enumerate(["alpha", "kilo", "zulu"] * 40)
)
STALE_SUMMARY = (True, "12.50", 7, "0.99")

COMPANIES = [
    company("0-tie", "Twin Oaks Diner", "Waco", "5 Elm St"),
    company("1-copy", "Twin Oaks Diner", "Waco", "5 Elm St", summary=STALE_SUMMARY),
    company(
        "2-reordered",
        "DINER, oaks twin",
        "waco",
        None,
        summary=(None, None, None, None),
    ),
    company("a-gate", "abcde", None, None),
    company("b-padded", " Río Café L.L.C. ", " Tyler ", "12 Ñandú Road"),
    company("c-cyrillic", "Белый Медведь Inc", "", ""),
    company("d-null", None, "Waco", "5 Elm St", summary=(True, None, 1, "0.70")),
    company("e-empty", "", "Waco", "5 Elm St"),
    company("f-spaces", "   ", "Waco", "5 Elm St"),
    company("g-marks", "---", "Waco", "5 Elm St"),
    company("g-marks-too", "---", "Waco", "5 Elm St"),
    company(
        "h-outside",
        "Twin Oaks Diner",
        "Waco",
        "",
        in_scope=False,
        summary=STALE_SUMMARY,
    ),
    company("i-long", LONG_NAME, "Paris", "PO Box 1"),
    company("j-legal", "Holdings Co", "Paris", "PO Box 2"),
    company("k-astral", "𐐀𐐁𐐂 O'Brien_Bar", "Paris", "𐐀 1"),
    company("k-￮", "Moved Away Market", "Austin", "9 Pine Lane"),
    company("k-\U0001f600", "Moved Away Markets", "Austin", "9 Pine Lane"),
    company("L-upper", "x", "Austin", "1 A St"),
]

PERMITS = [
    permit(
        "P10",
        "TWIN OAKS DINER",
        "WACO",
        "5 ELM ST",
        "9999999999999.99",
        "1.00",
        "2.00",
        "3.00",
    ),
    permit("P2", "TWIN OAKS DINER", "WACO", "5 ELM ST", "200.00"),
    permit("P3", "TWIN OAKS DINER", "Waco", "5 ELM ST", "300.00"),
    permit("P4", "TWIN OAK DINERS", "WACO ", None, "0.00"),
    permit("P5", "ABCXYZ", "", None, "-5.05"),
    permit("P6", "RÍO CAFÉ LLC", "TYLER", "12 ÑANDÚ ROAD", "12500000.10"),
    permit("P7", "БЕЛЫЙ МЕДВЕДЬ", None, None, None),
    permit("P8", None, "WACO", "5 ELM ST", "8.00"),
    permit("P9", "---", "WACO", "5 ELM ST", "9.00"),
    permit("", LONG_NAME[:500].upper(), "PARIS", "PO BOX 1", "-170000.00"),
    permit("p-legal", "HOLDINGS CO", "PARIS", "PO BOX 22", "1.00"),
    permit("p-astral", "𐐀𐐁𐐂 OBRIEN BAR", "PARIS", "𐐀 1", "2.00"),
    permit("p-moved", "MOVED AWAY MARKET", "DALLAS", "77 OTHER WAY", "3.00"),
    permit("p-x", "X", "AUSTIN", "1 A ST", "4.00"),
]

OUTLETS = [
    make_outlet("O1", "TWIN OAKS DINER", "WACO", "5 ELM ST", "10.00"),
    make_outlet("O2", "twin oaks diner", "WACO", "6 ELM ST", None),
    make_outlet("O3", "TWIN OAKS DINER", None, None, "30.00"),
    make_outlet("O4", None, "", " ", "40.00"),
    make_outlet("O5", "", "AUSTIN", "9 PINE LANE"),
    make_outlet("O6", "MOVED AWAY MARKET", "AUSTIN", "9 PINE LANE", "60.00"),
]

FULL_EVIDENCE = (
    '{"name_similarity": 1, "city_match": true, "source_name": "TWIN OAKS DINER", "source_city": "WACO", '
    '"total_receipts": 9999999999999.99, "liquor_receipts": "1.00", "wine_receipts": null, "beer_receipts": 1.7E5}'
)

LINKS = [
    link("l01", "0-tie", "tabc_permits", "P10", "1.00", FULL_EVIDENCE, True, at(0)),
    link(
        "l02",
        "0-tie",
        "tabc_permits",
        "P10",
        "1.00",
        '{"total_receipts": 1}',
        True,
        at(1, microseconds=-1),
    ),
    link(
        "l03",
        "0-tie",
        "sales_tax_permits",
        "O1",
        "1.00",
        '{"total_receipts": "10.00"}',
        None,
        at(1),
    ),
    link(
        "l04",
        "1-copy",
        "tabc_permits",
        "P2",
        "0.85",
        '{"total_receipts": "many"}',
        False,
        None,
    ),
    link(
        "l05",
        "1-copy",
        "sales_tax_permits",
        "O1",
        "0.60",
        '{"total_receipts": 12500000.10',
        False,
        at(-30000),
    ),
    link("l06", "2-reordered", "tabc_permits", "gone", "0.59", "[1]", True, at(2)),
    link(
        "l07",
        "h-outside",
        "tabc_permits",
        "P3",
        "1.25",
        '{"nested": {"total_receipts": 5}}',
        False,
        at(2),
    ),
    link("l08", "h-outside", "closed", "X1", "-0.10", "", True, at(2)),
    link("l09", "nobody", "tabc_permits", "P5", "0.84", "null", True, at(2)),
    link(
        "l10",
        "a-gate",
        "tabc_permits",
        "P5",
        "0.43",
        '{"total_receipts": true, "source_city": ""}',
        None,
        at(2),
    ),
    link("l11", "d-null", "tabc_permits", "P8", "1.00", None, False, at(3)),
    link("l12", "d-null", "Unregistered", "P8", "0.90", "{}", False, at(3)),
    link("l13", "b-padded", "closed", "X1", "0.95", '{"units": 4}', False, at(3)),
    link(
        "l14",
        "b-padded",
        "undecided",
        "U1",
        "0.70",
        '{"total_receipts": -0.01}',
        False,
        at(3),
    ),
    link(
        "l15",
        "c-cyrillic",
        "undecided",
        "U1",
        "0.99",
        '[{"total_receipts": 3}]',
        False,
        at(3),
    ),
    link(
        "l16",
        "L-upper",
        "tabc_permits",
        "p-x",
        "1.00",
        '{"source_name": "X", "total_receipts": 4}',
        False,
        at(3),
    ),
    link(
        "l17",
        "j-legal",
        "tabc_permits",
        "p-legal",
        "0.61",
        '{"total_receipts": 0}',
        False,
        at(3),
    ),
]

NAME_RULE = ("outlet_name", "company_name", "fuzzy")
CITY_RULE = ("outlet_city", "city", "exact")
ADDRESS_RULE = ("outlet_address", "address_line_1", "fuzzy")

REGISTRY = [
    source(
        "tabc_permits",
        schemas.PERMITS,
        rules(("taxpayer_name", "company_name", "fuzzy", 1)),
        created_at=at(-9),
    ),
    source(
        "sales_tax_permits",
        schemas.OUTLETS,
        rules((*ADDRESS_RULE, 0.1), (*CITY_RULE, 0.2), (*NAME_RULE, 0.7)),
    ),
    source("closed", schemas.OUTLETS, rules((*NAME_RULE, 1)), active=False),
    source("undecided", schemas.OUTLETS, rules((*NAME_RULE, 1)), active=None),
    source("exact_first", schemas.OUTLETS, rules((*CITY_RULE, 0.5), (*NAME_RULE, 0.5))),
    source("overweight", schemas.OUTLETS, rules((*NAME_RULE, 0.7), (*NAME_RULE, 0.7))),
    source(
        "odd_weights",
        schemas.OUTLETS,
        rules(*((*NAME_RULE, weight) for weight in ("0.5", None, True, -1))),
    ),
    source(
        "not_text",
        schemas.OUTLETS,
        rules(("total_receipts", "company_name", "fuzzy", 1)),
    ),
    source("no_table", "elsewhere", rules((*NAME_RULE, 1), ("", None, "Fuzzy", 0))),
    source("no_rules", schemas.OUTLETS, "[]"),
    source("lone_rule", schemas.OUTLETS, rules((*NAME_RULE, 1))[1:-1]),
    source("mixed_list", schemas.OUTLETS, rules((*NAME_RULE, 1))[:-1] + ", null]"),
]

REGISTRATIONS = [
    make_registration(1, "fresh", "First name", "first_table", "[]"),
    make_registration(2, "fresh", "Second name", "second_table", " null "),
    make_registration(3, "fresh", "Cut off", "third_table", '[{"weight": '),
    make_registration(4, "undecided", "", "other_table", '{"any": "JSON"}'),
    make_registration(5, "Closed", "Other case", "table", "7"),
    make_registration(6, "closed", "Trailing text", "table", "[] x"),
    make_registration(7, "closed", "Single quotes", "table", "{'a': 1}"),
    make_registration(8, None, "No id", "table", "[]"),
    make_registration(9, "closed", "Empty", "table", ""),
    make_registration(10, "closed", "No table", None, "[]"),
]

FILINGS = [
    make_filing(
        "10", "Parent", "Twin Oaks Diner", "5 Elm St", "Waco", "2024-02-29T00:00:00.000"
    ),
    make_filing(
        "10", "Parent", "Twin Oaks Diner", "5 Elm St", "Waco", "2024-02-29T00:00:00.000"
    ),
    make_filing(
        "10", "Parent", "Twin Oaks Diner", None, " waco ", "2023-02-29T00:00:00.000"
    ),
    make_filing("10", "Affiliate", "TWIN OAKS DINER", "5 ELM ST", "WACO", "2021-01-05"),
    make_filing("10", "Location", "Twin Oaks Diner", "7 Elm St", "Waco", "03/05/2024"),
    make_filing("10", "Location", "Белый Медведь", "", None, "2024-3-5"),
    make_filing("2", "Parent", "Parent Loses", "1 A St", "", None),
    make_filing("2", None, 'Acme, "North"\r\nDivision \\', " padded ", None, ""),
    make_filing("2 ", "Parent", "", "1 A St", "Austin", " 2024-01-01"),
    make_filing("2 ", "Subsidiary", "   ", "1 A St", "Austin"),
    make_filing(None, "", "x", "1 A St", "Austin"),
    make_filing(None, "Location", "Another", "1 A St", "Austin"),
    make_filing("", "parent", "Moved Away Market", "9 Pine Lane" * 200, "Austin"),
    make_filing("3", "Parent", None),
    dict.fromkeys(schemas.FILING_COLUMNS),
    {name: name for name in schemas.FILING_COLUMNS},
]

RESPONSES = [
    response(1, 1, 1, [FILINGS[6]], row_limit=3),
    response(
        2,
        1,
        1,
        [FILINGS[7], {"filing_id": 10, "extra": {"city": "no"}, "zip_code": 7}],
        row_limit=3,
    ),
    response(3, 1, 1, None, status=503, row_limit=99),
    response(4, 1, 2, [], row_limit=3),
    response(5, 1, 3, [{}, FILINGS[0], FILINGS[0]], status=299, row_limit=2),
    response(6, 2, 1, '{"error": true}'),
    response(7, 2, 2, '[{"filing_id": "1"}, {"fil'),
    response(8, 2, 3, [FILINGS[0]]),
    response(9, 2, 4, [FILINGS[0], None]),
    response(10, 2, 5, [FILINGS[0], 1]),
    response(11, 2, 6, '[{"filing_id": "1"}] trailing'),
    response(12, 3, 2, [FILINGS[0]], status=None),
    response(13, 3, 1, "null"),
    response(14, 4, 0, [FILINGS[10]]),
    response(15, 4, 2, [FILINGS[12]]),
    response(16, 5, 1, [FILINGS[5]], row_limit=2),
    response(17, 6, 1, [], row_limit=0),
    response(18, 7, 1, [FILINGS[0]], status=300),
]

CSV_FILES = {
    "quoted.csv": [
        'any "header',
        '"10","","Parent","Twin Oaks Diner","5 Elm St","Waco","TX","007"',
        '"10","","Parent","Twin Oaks Diner","5 Elm St","Waco","TX","007"',
        '"9",""",""","Parent","Twin Oaks Diner","5 Elm St","Waco","\\",""""',
    ],
    "bare.csv": [
        "",
        ",,Parent,Río Café and Bakery of the Valley,1 A St,,,",
        ",,,,,,,",
        ' 2, a\\b ,"x,y",O\'Brien Bar,,,,',
    ],
    "header_only.csv": ["header"],
    "seven.csv": ["header", "1,2,3,4,5,6,7,8", "1,2,3,4,5,6,7"],
    "nine.csv": ["header", "1,2,3,4,5,6,7,8,"],
    "open_quote.csv": ["header", '1,2,3,4,5,6,7,"8'],
    "inner_quote.csv": ["header", '1,2,3,4"4,5,6,7,8'],
    "after_quote.csv": ["header", '1,2,3,"4" ,5,6,7,8'],
    "empty_line.csv": ["header", "", "1,2,3,4,5,6,7,8"],
    "inner_return.csv": ["header", '1,2,3,"4\r",5,6,7,8'],
}

CSV_LINES = [
    {"file_name": name, "line_number": number, "csv_line": line}
    for name, lines in {
        **CSV_FILES,
        "line_end.csv": ["header", "1,2,3,4,5,6,7,8\n"],
    }.items()
    for number, line in enumerate(lines, start=1)
]

NEW_COMPANY = company("new", "Fresh Start Bakery", "Waco", "1 Rye Road", in_scope=None)

COMPANY_CHANGES = [
    change(
        9,
        "update",
        at(3),
        company("new", "Twin Oaks Diner", "Waco", None, in_scope=None),
    ),
    change(1, "insert", at(0), NEW_COMPANY),
    change(6, "delete", at(2), company("1-copy", None, in_scope=None)),
    change(
        3,
        "insert",
        at(0),
        company("a-gate", "Fresh Start Bakery", "Waco", in_scope=False),
    ),
    change(4, "delete", at(1), company("0-tie", None, in_scope=None)),
    change(5, "update", at(1), company("0-tie", "Holdings Co", "Paris", "PO Box 22")),
    change(2, "insert", at(1), {**NEW_COMPANY, "company_name": "Twin Oaks Diner"}),
    change(8, "delete", at(1), company("never-known", None, in_scope=None)),
    change(10, "DELETE", at(1), company("L-upper", None, in_scope=None)),
    change(11, "update", at(1), company("h-outside", "Twin Oaks Diner", "Waco", "")),
    change(7, "update", at(1), company("1-copy", "Twin Oaks Diner")),
    change(1, "insert", at(0), NEW_COMPANY),
    change(12, "insert", at(14), {**NEW_COMPANY, "id": "later"}),
]

NEW_PERMIT = permit("N1", "FRESH START BAKERY", "WACO", "1 RYE ROAD", "1.00")

PERMIT_CHANGES = [
    change(1, "insert", at(7), NEW_PERMIT),
    change(4, "delete", at(2), permit("P10", None)),
    change(7, "update", at(2), {**PERMITS[12], "total_receipts": None}),
    change(10, "insert", at(1), permit("A-first", "X", "AUSTIN", "1 A ST", "5.00")),
    change(
        2, "insert", at(7, microseconds=1), {**NEW_PERMIT, "tabc_permit_number": "N2"}
    ),
    change(6, "update", at(1), permit("P7", "медведь белый", None, None, "7.00")),
    change(8, "update", at(1), permit("p-legal", None)),
    change(9, "delete", at(1), permit("never-known", None)),
    change(3, "insert", at(-7), {**NEW_PERMIT, "tabc_permit_number": "N3"}),
    change(5, "update", at(1), PERMITS[0]),
    change(11, "update", at(1), PERMITS[2]),
    change(1, "insert", at(7), NEW_PERMIT),
]

REVIEWS = [
    make_review(1, "0-tie", "P10", False),
    make_review(2, "0-tie", "P10", True),
    make_review(3, "0-tie", "P10", None, at(1)),
    make_review(4, "1-copy", "P2", False, at(1)),
    make_review(5, "1-copy", "P2", True),
    make_review(6, "a-gate", "P5", True),
    make_review(7, "d-null", "P8", True),
    make_review(8, "h-outside", "P3", False),
    make_review(9, "nobody", "P2", True),
    make_review(10, "0-tie", "gone", True),
    make_review(11, "b-padded", "P6", None),
    make_review(12, "L-upper", "p-x", True),
    make_review(13, "L-upper", "P9", False),
]

CHAIN_SITES = [
    {"site_id": number, **row}
    for number, row in enumerate([*COMPANIES, *COMPANIES[:3]])
]

TABLES = {
    schemas.COMPANIES: COMPANIES,
    schemas.PERMITS: PERMITS,
    schemas.OUTLETS: OUTLETS,
    schemas.LINKS: LINKS,
    schemas.REGISTRY: REGISTRY,
    schemas.REGISTRATIONS: REGISTRATIONS,
    schemas.FILINGS: FILINGS,
    schemas.FILING_PAGES: RESPONSES,
    schemas.FILING_CSV_LINES: CSV_LINES,
    schemas.COMPANY_CHANGES: COMPANY_CHANGES,
    schemas.PERMIT_CHANGES: PERMIT_CHANGES,
    schemas.REVIEWS: REVIEWS,
    schemas.CHAIN_SITES: CHAIN_SITES,
}
