"""A small dataset dense in edge cases. All names and data quality issues are synthetic."""

import random
from datetime import date, timedelta
from decimal import Decimal

from tests.helpers import build

PRODUCT_NAMES = [
    "Alpha",
    "Alpha",
    "alpha",
    "Alpha ",
    "Beta <depot>",
    "Gämma",
    "",
    None,
    "D" * 300,
]
CUSTOMER_NAMES = [
    "Acme New",
    "Acme",
    "acme",
    "Acne",
    "  ACME\tnew\n",
    "Cole & Co",
    "O'Hara",
    "Caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    "薬局\N{HERB}",
    "薬局",
    "",
    " ",
    None,
]
COUNTRIES = ["Guinea", "New Guinea", "Guinea", "", None]
TERRITORIES = [
    "North",
    "North",
    "north",
    "South",
    "\N{HERB}",
    "\N{FULLWIDTH TILDE}",
    "",
    None,
]
FIRST_NAMES = ["Ada", "Ada", "Bo", "ada", "Émile", "Ada Stone", "", None]
LAST_NAMES = ["Stone", "Stone", "Reed", None]

PRODUCT_IDS = [1, 2, 5, 9, 10, 11, 30, 31, 100]
REP_IDS = [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 5_000_000_000]
CUSTOMER_IDS = [*range(1, 40), 9_000_000_000]

REP_ID_TEXTS = [
    "1",
    "1",
    "2",
    "003",
    " 4\n",
    "5",
    "6",
    "7",
    "20",
    "21",
    "22",
    "5000000000",
]
INVALID_IDS = ["r1", "1.0", "-1", "1" * 19, "\N{ARABIC-INDIC DIGIT ONE}", "", None]
NUMBERS = [
    "1",
    "2",
    "12.7",
    "-3",
    "-0.5",
    "+4",
    "0",
    "1.005",
    "-1.005",
    "\t7 ",
    "999999999.999",
]
INVALID_NUMBERS = ["1,5", "1e3", ".5", "5.", "1234567890", "n/a", "NaN", "", None]
RECENT_DATES = [
    "1/31/2025",
    "2/28/2025",
    "3/1-2025",
    "03-02-2025",
    "4/1/2025",
    " 4/2/2025\n",
]
DISTANT_DATES = [
    "5/3/2025",
    "2/29/2024",
    "12/31/2021",
    "1/1/0025",
    "10/10/1582",
    "12/31/9999",
]
INVALID_DATES = ["2/29/2025", "13/1/2025", "2025-03-04", "1/2/25", "1/1/0000", "", None]
DATES = RECENT_DATES + DISTANT_DATES + INVALID_DATES


def write(folder, seed=7):
    rng = random.Random(seed)
    return build.write_tables(
        folder,
        wh_products=list(zip(PRODUCT_IDS, PRODUCT_NAMES, strict=True)),
        wh_customers=[
            (key, *_sample_from_pools(rng, CUSTOMER_NAMES, COUNTRIES))
            for key in CUSTOMER_IDS
        ],
        wh_reps=[
            (
                key,
                *_sample_from_pools(
                    rng, FIRST_NAMES, LAST_NAMES, TERRITORIES, [0.0, 1.0, 1.25]
                ),
            )
            for key in REP_IDS
        ],
        wh_sales=_generate_sales(rng),
        txn_records=_generate_txn_records(rng),
        rep_records=_generate_rep_records(rng),
        xml_files=[
            (name, _generate_arrival_time(rng), text)
            for name, text in _generate_xml_files(rng).items()
        ],
    )


def _sample_from_pools(rng, *pools):
    return [rng.choice(pool) for pool in pools]


def _generate_field(rng, pool):
    """Generate an array field: usually one value, occasionally empty, two values or None."""
    count = rng.choice([1] * 12 + [0, 2, None])
    return None if count is None else rng.choices(pool, k=count)


def _generate_sales(rng):
    edge_case_dates = [
        date(2020, 2, 28),
        date(2020, 2, 29),
        date(2021, 2, 28),
        date(2021, 3, 1),
        None,
    ]
    offset_dates = [
        date(2022, 12, 31) + timedelta(days)
        for days in (0, 1, 27, 28, 29, 56, 59, 60, 400)
    ]
    amounts = ["0", "10", "10", "30", "30.01", "3.33", "-10", "-0.25", "1200.5", "0.05"]
    rows = [
        _sample_from_pools(
            rng,
            [1, 2, 3, None, rng.randrange(10**6)],
            [*PRODUCT_IDS[:-1], rng.randrange(101, 112), None],
            [*REP_IDS[1:], 777, None],
            [1] * 20 + [*CUSTOMER_IDS[20:], 777, None],
            [*edge_case_dates, *offset_dates, date(2024, 2, 29)],
            [1, 1, 1, 2, 3, 0, -1],
            list(map(Decimal, amounts)),
        )
        for _ in range(600)
    ]
    return [(3 * index + 1, *row) for index, row in enumerate(rows + rows[:20] * 2)]


def _generate_arrival_time(rng):
    return build.NOON + timedelta(
        hours=rng.choice([-12.5, -12, 0, 11.5, 720, 720.5, 1500])
    )


def _generate_txn_records(rng):
    numbers = NUMBERS * 6 + INVALID_NUMBERS
    rows = [
        build.txn_record(
            rng.choice(
                ["a.xml", "B.xml", "é.xml", "\N{HERB}.xml", "\N{FULLWIDTH TILDE}.xml"]
            ),
            position,
            _generate_arrival_time(rng),
            txn_id=rng.choice(REP_ID_TEXTS + INVALID_IDS),
            rep_id=rng.choice(REP_ID_TEXTS * 3 + INVALID_IDS),
            customer=_generate_field(rng, [*CUSTOMER_NAMES, "Dune"]),
            country=_generate_field(rng, COUNTRIES),
            date=_generate_field(rng, DATES),
            product=_generate_field(rng, [*PRODUCT_NAMES, "Omega", "omega"]),
            qty=_generate_field(rng, numbers),
            total=_generate_field(rng, numbers),
            currency=rng.choice(["USD", "usd", "EUR", "", None]),
        )
        for position in range(1, 400)
    ]
    original_rows = [row for row in rows if row[0] == "a.xml"]
    duplicate_file_rows = [("copy.xml", *row[1:]) for row in original_rows]
    near_duplicate_file_rows = [
        ("near.xml", row[1] + 5, *row[2:]) for row in original_rows[4:]
    ]
    null_sale_rows = [(*build.txn_record("z.xml", 9)[:-1], None)]
    return (
        rows
        + duplicate_file_rows
        + near_duplicate_file_rows
        + null_sale_rows
        + rows[:15]
        + rows[:1] * 30
    )


def _generate_rep_records(rng):
    ids = [f"r{text.strip()}" for text in REP_ID_TEXTS] + ["7", "2r0", " r 21 "]
    rows = [
        build.rep_record(
            f"reps-{rng.randrange(30)}.xml",
            position,
            _generate_arrival_time(rng),
            rid=rng.choice(ids * 2 + ["R1", "rr1", "r", None]),
            first=_generate_field(rng, FIRST_NAMES),
            last=_generate_field(rng, LAST_NAMES),
            territory=_generate_field(rng, TERRITORIES),
            commission=_generate_field(rng, NUMBERS * 8 + INVALID_NUMBERS),
        )
        for position in range(1, 90)
    ]
    overlapping_id_rows = [
        build.rep_record(f"new-{file_no}.xml", position, rid=f"r{rep_id}")
        for position, (file_no, rep_id) in enumerate(
            [(1, 50), (1, 50), (2, 50), (2, 51), (3, 51)]
        )
    ]
    return rows + overlapping_id_rows + rows[:10]


def _generate_xml_files(rng):
    def make_txns(count):
        return [
            build.txn_xml(
                *_sample_from_pools(
                    rng, REP_ID_TEXTS + INVALID_IDS, REP_ID_TEXTS * 3 + INVALID_IDS
                ),
                *(
                    _generate_field(rng, pool)
                    for pool in (CUSTOMER_NAMES, COUNTRIES, DATES, PRODUCT_NAMES)
                ),
                *_sample_from_pools(rng, NUMBERS, NUMBERS),
            )
            for _ in range(count)
        ]

    def make_rep_file(*ids):
        pools = (FIRST_NAMES, LAST_NAMES, TERRITORIES)
        return build.rep_file(
            *(
                build.rep_xml(rid, *(_generate_field(rng, p) for p in pools))
                for rid in ids
            )
        )

    valid_xml = build.txn_file(*make_txns(12))
    nested_txn = "<txn repID='1'><a><qty>2</qty><b><total>3</total><product>X</product></b></a></txn>"
    return {
        "pharmaReps-a.xml": make_rep_file("r1", "r2", "r3", "r01", "4", "r5000000000"),
        "pharmaReps-b.xml": make_rep_file("r3", "r20"),
        "pharmaReps-c.xml": make_rep_file("r20", "r21"),
        "pharmaReps-0.xml": make_rep_file("r5", "rep-new"),
        "pharmaReps-cut.xml": make_rep_file("r6")[:-5],
        "pharmaReps-for-pharmaSalesTxn.xml": make_rep_file("r5", "r6", "r7"),
        "pharmaReps-nested.xml": make_rep_file("r30", "r31").replace(
            "name>", "person>"
        ),
        "pharmaReps-none.xml": "<salesteam/>",
        "pharmaSalesTxn-a.xml": valid_xml,
        "Copy of pharmaSalesTxn-a.xml": valid_xml,
        "pharmaSalesTxn-B [1] {2,3} 5%+#?*.xml": build.txn_file(*make_txns(9)),
        "pharmaSalesTxn-10:30.xml": build.txn_file(*make_txns(3)),
        "_pharmaSalesTxn.xml": build.txn_file(*make_txns(3)),
        "pharmaSalesTxn-comment.xml": build.txn_file(
            f"<!-- {build.txn_xml()} -->", *make_txns(8)
        ),
        "pharmaSalesTxn-batch.xml": f"<export><batch>{''.join(make_txns(5))}</batch></export>",
        "pharmaSalesTxn-none.xml": "<txns/>",
        "pharmaSalesTxn-empty.xml": "",
        "pharmaSalesTxn-cut.xml": valid_xml.removesuffix("</txns>\n"),
        "pharmaSalesTxn-twice.xml": valid_xml + valid_xml,
        "pharmaSalesTxn-junk.xml": build.txn_file(
            *make_txns(2), build.txn_xml(qty="n/a"), build.txn_xml(total=None)
        ),
        "pharmasalestxn-lower.xml": build.txn_file(
            *make_txns(6), build.txn_xml(product="Only here")
        ),
        "pharmaSalesTxn-upper.XML": valid_xml,
        "pharmaSalesTxn-a.xml.bak": valid_xml,
        "year=2020/pharmaSalesTxn-old.xml": build.txn_file(nested_txn),
        "folder.xml/pharmaReps-old.xml": make_rep_file("r1"),
    }
