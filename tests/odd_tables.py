"""Small rule tables, and fact tables sampled from edge-case values.

All companies, models, amounts and malformed strings here are synthetic test data.
"""

import math
import random
from datetime import date, datetime, timedelta

from coldledger import schemas
from coldledger.sources.deliveries import TRADE_HEADERS
from tests.helpers import line, make_sheet

LEXICON = (
    "MODEL Compressor compressor scroll screw crew kit a spare spar seal o-ring".split()
)

RULES = {
    "fx_rates": [
        (date(2025, 6, 30), None),
        (date(2025, 3, 1), 1.25),
        (date(2025, 2, 10), math.nan),
        (date(2025, 2, 5), 0.0),
        (date(2025, 2, 1), 1.1),
        (date(2023, 12, 5), 1.0),
        (date(2023, 12, 1), None),
    ],
    "competitor_aliases": [
        (7, "Tavo", "TAVO"),
        (1, "Hanmer", "MERCA"),
        (2, "Okiru", "OKIRUNA"),
        (3, "P&Q", "P & Q (UK)"),
        (4, "Brekk", "BREKKA"),
        (5, "Nordal", "NORDAL"),
        (6, "VORTA", "VORTAG"),
        (8, "Nordal", "ND."),
    ],
    "maker_rules": [
        (2, "rewrite", "Brekk", "388", " BQ "),
        (1, "rewrite", "Brekk", "38817", " BWX "),
        (3, "rewrite", "Brekk", "BQ 9", "BWX"),
        (4, "rewrite", "Brekk", "", "!"),
        (5, "underscore", "VORTA", " ", "_"),
        (6, "void_type", "Nordal", "Recip", ""),
        (7, "void_type", "Nordal", "Recip", ""),
        (8, "watch_model", "Nordal", "QD", ""),
        (9, "watch_model", "Nordal", "D", ""),
        (10, "known_code", "Tavo", "XJ", ""),
        (11, "major_name", "Nordal", "Nordal", ""),
        (12, "major_name", "Tavo", "tavo", ""),
    ],
    "model_catalog": [
        (1, "VORTA", "VQ", "", "Screw", None, "KIT|GASKET", 1500.0),
        (2, "VORTA", "VQZ", None, "Screw", "Compact", None, None),
        (3, "VORTA", "4", "WES", "Recip", "Semi", "KIT|GASKET", 1500.0),
        (4, "VORTA", "COMPRESSOR_X", None, "Open-type", "Open", r"\bSEAL\b", 0.0),
        (5, "Brekk", "BQ", None, "Recip", "Semi", None, 300.0),
        (6, "Brekk", "BWX", None, " ", "Vehicle", "SEAL (KIT", 9000.0),
        (7, "Nordal", "QD", None, "Scroll", "Fixed", "SPARE", None),
        (
            8,
            "Nordal",
            "VMV300",
            None,
            "Centrifugal",
            "Oil-free",
            r"^O-?RING|M\d+ BOLT",
            math.nan,
        ),
        (9, "Nordal", "ZJ", "TC", "Scroll", "Large", None, None),
        (10, "Nordal", "ZJ", None, "Scroll", "Standard", "", 0.0),
        (11, "Nordal", "ZJ", "", "Rotary", "Repeated", None, None),
        (12, "Nordal", "qd", None, "Scroll", "Lower", None, None),
        (13, "Tavo", "XJ", None, None, "Inverter", None, None),
        (14, "Tavo", "OD", None, "Rotary", "Wordy", None, None),
        (15, "Hanmer", "KB2", None, "ACP", "Pack", None, None),
        (16, "P&Q", None, "TC", None, None, None, None),
        (17, "P&Q", "", None, "Screw", None, None, None),
        (18, None, "QD", None, "Scroll", None, "QD", None),
        (19, "Nordal ", "QD1", None, "Scroll", None, None, 1e6),
    ],
    "supplier_sheet": [
        (1, ["Kept by hand"]),
        (3, ["Nordal", None, "Tavo", "Nordal", "Idle"]),
        (4, ["nordal works ", "lost", " ", "Acme", None, "beyond"]),
        (7, [None, None, "Acme"]),
        (5, []),
        (9, ["nordal works ", None, "Tavo"]),
    ],
    "lexicon": [(word,) for word in LEXICON],
}

EXPORTERS = [
    *["Nordal Works", "nordal works", "Vortag Kühlung", "Brekka GmbH", "Tavo 涡旋"] * 4,
    *[
        "Tavo Okiruna Sales",
        "Supermercado Merca",
        "Supermercado",
        "P & Q (UK) Ltd",
        "P &  Q (UK)",
    ],
    *[
        "Oxford Nordal",
        "Acme Trading",
        "ACME TRADING",
        "Acme Trding",
        "Acme Trdin",
        "Akme Trading",
    ],
    *[
        "Nordel Works",
        "Vortaag Nordl",
        "Brekk a",
        "Grand. Nordal",
        "ND. Works",
        "---",
        "",
        None,
    ],
]
IMPORTERS = [
    *[
        "Buyer One",
        "buyer one",
        "BUYER-ONE",
        " Buyer One ",
        "Buyer Two",
        "Käufer 3",
        "买家",
    ],
    *[f"Firm {number}" for number in range(12)],
    *["", " ", "...", None],
]
WORDS = [
    *"scroll SCREW recip Rotary compressor compresor scrol skrew MODEL".split(),
    *"kit gasket seal spare".split(),
    *"QD120 qd7 VMV300 ZJ144TC ZJ190 TC VQZ95 VQ65 4WES WES X 38817 3889 x38856 XJ33 KB2".split(),
    *[
        "M8 bolt",
        "o-ring",
        'say "so", a\\b',
        "R&D <1>",
        "压缩机📦",
        "_x0041_",
        "AB1 CD2",
        "CD2 EF3",
    ],
]
BAD_DATES = [
    "2025/2/30",
    "2025/13/1",
    "2025-1-5",
    " 2025/1/5",
    "2025/1/5\n",
    "45731",
    "",
    None,
]
BAD_ISO_DATES = ["2024-7-30", "2023-02-30", "2024/01/05", "", None]
UNITS = [*["NOS"] * 8, "SET", "set", "KGS", "KGS", "KGS ", "KGS ", "kgs", "", None]
PRICES = [
    *[2000, 2010, 2020, 2050] * 4,
    0,
    90,
    91,
    110,
    300,
    301,
    1499,
    1500,
    90_000,
    -101,
    None,
]


def make_workbook(
    lines: list[dict], columns=tuple(schemas.TRADE), header_row: int = 8
) -> bytes:
    """Build a delivery workbook. Non-trade names in ``columns`` are used verbatim as headers."""
    banner = [["进口记录"]] + [[]] * (header_row - 2)
    header = [TRADE_HEADERS.get(name, name) for name in columns]
    return make_sheet(
        [*banner, header, *([row.get(n) for n in columns] for row in lines)]
    )


def make_archive_row(path: str, content: bytes, day: int = 1) -> dict:
    return {
        "file_path": path,
        "file_bytes": content,
        "delivered_at": datetime(2025, 3, day),
    }


def make_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate low-cardinality tables so that ties, duplicates and boundary cases are common."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_trade() -> dict:
        text = choice([" ", " ", " ", "\xa0", "\t", "\n", "\r\n", "  ", ""]).join(
            rng.choices(WORDS, k=rng.randrange(6))
        )
        return {
            "hs_code": choice([84143000, 84143000, 84148019, None]),
            "detailed_description": choice(
                [text] * 9 + [f" {text} ", "QD120", "QD120", None]
            ),
            "indian_importer": choice(IMPORTERS),
            "quantity_units": choice(UNITS),
            "quantity": choice([1, 2, 3, 10, 15, 20, 30, 4999, 5000, 0, -4, None]),
            "total_dollar_amount": choice(PRICES),
            "usd_unit_price": choice(PRICES),
            "total_rupees_amount": choice([8000, 2**53 + 1, 9000, 9000, None]),
            "rupees_unit_price": choice([80, 81, 82, None]),
            "trans_amount_foreign_currency": choice(
                [1.5, -2.75, 1e-7, 0.0, -0.0, math.nan, None]
            ),
            "trans_unit_price_foreign_currency": choice(
                [0.1, 0.2, 12345678.9, math.inf]
            ),
            "currency": choice(["USD", "EUR", " "]),
            "foreign_exporter": choice(EXPORTERS),
            "product_description": choice(["COMPRESSORS", "#1", "null"]),
            "importer_address": choice(["Plot 1, Ring Road", '"', "\\", None]),
            "origin_country": choice(["CHINA", " china ", "ITALY", "", " ", None]),
        }

    declarations = []
    for _ in range(1200):
        day = date(2024, 10, 1) + timedelta(rng.randrange(190))
        date_strings = [f"{day:%Y/%m/%d}", f"{day.year}/{day.month}/{day.day}"] * 30
        file_id = rng.randrange(12)
        delivered_at = datetime(2024, 11, 20, 9) + timedelta(
            30 * (file_id // 2), hours=file_id % 2
        )
        values = make_trade() | {
            "decl_date": choice([*date_strings, "2052/1/1", "2015/1/1", *BAD_DATES])
        }
        if declarations and rng.random() < 0.15:
            values = choice(declarations[-20:])
        company_code = choice([None] * 40 + [rng.randrange(30)])
        declarations.append(
            values
            | {
                "file_id": file_id,
                "delivered_at": delivered_at,
                "importer_company_code": company_code,
            }
        )

    history = []
    for _ in range(900):
        day = date(2024, 11, 30) - timedelta(
            choice([rng.randrange(130), rng.randrange(900)])
        )
        row = make_trade() | {
            "decl_date": choice([str(day)] * 30 + BAD_ISO_DATES),
            "quantity": choice([1.0, 2.5, 10.0, 20.0, 30.0, 0.0, math.nan, None]),
            "total_euro_amount": choice(PRICES),
            "euros_unit_price": choice(PRICES),
            "competitor": choice(
                [*["Nordal"] * 5, "VORTA", "Tavo", "Okiru", "Other", "", None]
            ),
            "models": choice(
                ["QD", "QD", "ZJ", *["Unknown_Model"] * 2, "Unknown_Company", "", None]
            ),
            "comp_types": choice(
                ["Scroll", "Recip", "Screw", "Rotary", "Unknown Type", "ACP", None]
            ),
            "comp_family": choice(["Fixed", "Unknown_Family", None]),
            "decl_year": choice([day.year, day.year, None]),
            "decl_month": choice([1, 13, None]),
        }
        history.append(choice(history) if history and rng.random() < 0.1 else row)
    spare_parts = ["SEAL_KIT", "A_SEAL_RING", "SPARE M8 BOLT", "GASKET"] * 10
    history += [
        row | {"detailed_description": text} for row, text in zip(history, spare_parts)
    ]

    reviews = [
        choice(declarations)
        | choice([{}, {}, {}, {"total_rupees_amount": 1}])
        | {
            "reviewed_type": choice(["Scroll", "Screw", None]),
            "is_spare": choice([True, False, None]),
        }
        for _ in range(200)
    ]
    workbooks = [
        make_archive_row("2025/full.xlsx", make_workbook(declarations[:150]), 1),
        make_archive_row(
            "2024/no origin 副本 (2).xlsx",
            make_workbook([line()] * 2, [*schemas.TRADE][-2::-1]),
            9,
        ),
        make_archive_row("2025/cut.xlsx", make_workbook(declarations[:5])[:-40], 20),
        make_archive_row("2025/old/deep.xlsx", make_workbook(declarations[:5]), 20),
    ]
    fact_tables = {
        "declarations": declarations,
        "import_history": history,
        "reviewed_lines": reviews,
    }
    return RULES | fact_tables | {"workbooks": workbooks}
