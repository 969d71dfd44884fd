"""Small edge-case tables that satisfy only the constraints guaranteed by the schemas.

All data is synthetic, including the deliberately malformed text. The keys are skewed: one user, one page, one
load and one request each account for about a third of their table. Some views reference unknown pages.
"""

import json
import random
from datetime import datetime, timedelta

from footfall import schemas
from tests.support import page, save

URLS = [
    *(
        "/",
        "/basket",
        "/pay",
        "/Pay",
        "/basket ",
        "",
        "no-slash",
        "/?q",
        "/#top",
        "/Dept/x",
        "/dept/X",
    ),
    *(f"/item/{number}" for number in range(9)),
    *("/Item/1", "/item/é", "/ITEM/É", "/ｚ", "/\U0001f9ed", "/item/" + "x" * 1018),
    *(
        r"\N",
        "/tab\there",
        "/line\nbreak\r\n",
        r"/back\\t\n" + "\\",
        '/"quoted",',
        " /padded ",
    ),
]
UNREGISTERED_URLS = [
    *(
        "/find?text=A+b",
        "/find?text=%20a%20%20B+",
        "/find?x=1&text=%D0%AF&text=no",
        "/find?text=a%2Bb#text=c",
    ),
    *(
        "/find?text=100%",
        "/find?text=%+1",
        "/find?text=%FF",
        "/find?text=%D0",
        "/find?text=%EF%BF%BD",
    ),
    *(
        "/find?text=%2541",
        "/find?text=+",
        "/find?context=a",
        "/find?#&text=a",
        "/FIND?text=a",
        "/find?a?text=b",
    ),
    *("/new/ｚ", "/new/\U0001f9ed", None),
]
TIMES = [
    "2025-09-14 00:00:00",
    "2025-9-15 7:5:9",
    "2025-09-16 23:59:59",
    "2025-09-18 23:59:59",
    "2025-10-05 02:30:00",
]
TIMES += ["0001-01-01 00:00:00", "1582-10-10 00:00:00", "9999-12-31 23:59:59"]
BAD_TIMES = [
    None,
    "",
    "2025-09-15",
    "2025-09-15T10:00:00",
    "2025-09-15 10:00:00 ",
    "2025-02-30 00:00:00",
]
AMOUNT_VALUES = [
    *(
        "100",
        "87.25",
        "-50",
        "0",
        "-0",
        " 7\t",
        "+3",
        ".5",
        "5.",
        "1e2",
        "12.5E-1",
        "199.999",
        "-0.004",
    ),
    *(
        "0.0000004",
        "0.0000005",
        "999999999999999999",
        "1e18",
        "",
        "NaN",
        "1,5",
        "0x1A",
        "1d",
        "1 000",
        None,
    ),
    "999999999999999999.9999999",
]
VERDICTS = ["person", "crawler", "person", "crawler", "unsure", None]
STATUSES = ["paid", "paid", "paid", "pending", "PAID", "paid ", "", None]


def write_edge_case_tables(data_dir) -> str:
    rng = random.Random(7)
    page_ids = [3 * index + 1 for index in range(len(URLS))]
    page_ids[3], page_ids[12] = -3, 2**32 + 5
    tables = [
        (
            schemas.PAGES,
            [
                *map(page, page_ids, URLS),
                page(500, "/item/unseen"),
                page(501, "/promo/unseen"),
            ],
        ),
        (schemas.DEVICES, [(1, "phone"), (5, "tablet"), (9, "other")]),
        (
            schemas.EVENTS,
            _with_random_ids(rng, _make_events(rng, page_ids), start=2**33),
        ),
        (
            schemas.FLAT_VIEWS,
            _with_random_ids(
                rng, _with_duplicates([_make_flat_view(rng) for _ in range(500)])
            ),
        ),
        (schemas.FLAT_LOADS, _with_random_ids(rng, _make_flat_loads(rng))),
        (schemas.EVENT_LOADS, _with_random_ids(rng, _make_event_loads(rng, page_ids))),
        (
            schemas.FLAT_LINES,
            [("views.tsv", line) for line in _with_duplicates(_make_lines())],
        ),
        (schemas.PAGE_OFFERS, _with_random_ids(rng, _make_offers(rng))),
        (schemas.PAGE_DELETES, _make_deletes(rng)),
        (schemas.ORDERS, _with_duplicates([_make_order(rng) for _ in range(200)])),
        (
            schemas.ORDER_FEED,
            _with_random_ids(rng, [(payload,) for payload in _make_payloads(rng)]),
        ),
        (schemas.COUNTRY_CODES, [("UKR", "UA"), ("POL", "PL")]),
        (schemas.AUDIT_VIEWS, _with_random_ids(rng, _make_events(rng, page_ids))),
        (
            schemas.ACCOUNT_REVIEWS,
            [
                (user_id, VERDICTS[user_id % len(VERDICTS)], None)
                for user_id in range(-1, 20)
            ],
        ),
        (
            schemas.IMPORTED_EVENTS,
            [
                (rng.choice([None, 1, *range(99)]), *row)
                for row in _make_events(rng, page_ids)
            ],
        ),
        (
            schemas.IMPORTED_PAGES,
            _with_duplicates(
                [*map(page, page_ids, URLS), (None,) * 4, (1, "X", "x" * 1025, None)]
            ),
        ),
    ]
    for table, rows in tables:
        save(data_dir, table, rows)
    return str(data_dir)


def write_empty_tables(data_dir) -> str:
    for table in schemas.INPUT_TABLES.values():
        save(data_dir, table, [])
    return str(data_dir)


def _with_random_ids(rng, rows, start=1):
    return [
        (row_id, *row)
        for row_id, row in zip(
            rng.sample(range(start, start + 2 * len(rows)), len(rows)), rows
        )
    ]


def _with_duplicates(rows):
    return rows + rows[:20] + rows[:1] * (len(rows) // 2)


def _make_events(rng, page_ids):
    rows = []
    for _ in range(130):
        user_id = rng.choice([17] * 6 + [None, None, 0, -1, 2**40, *range(1, 8)])
        created_at = datetime(2025, 9, 15) + timedelta(
            days=rng.choice([-40, -14, -7, -1, 0, 3, 3, 4, 8, 10, 14, 20])
        )
        created_at += timedelta(seconds=rng.choice([0, 8000, 84600, 86399]))
        for _ in range(rng.randint(1, 9)):
            page_id = rng.choice(
                page_ids[:1] * 25
                + page_ids[1:3] * 10
                + page_ids[11:16] * 8
                + page_ids
                + [999] * 9
            )
            country = rng.choice(
                ["UA", "UA", "UA", "ua", "Ua", "pl", "", "01", "я/", "U "]
            )
            duration_ms = rng.choice(
                [None, 0, 2**32 - 1, rng.randint(1, 50), rng.randint(1, 50)]
            )
            rows.append(
                (
                    user_id,
                    page_id,
                    country,
                    rng.choice([1, 1, 5, 9, 200, None]),
                    created_at,
                    duration_ms,
                )
            )
            created_at += timedelta(seconds=rng.choice([0, 0, 1, 30, 30, 1800, 1801]))
    for sentinel_time in (datetime.min, datetime(1970, 1, 1)):
        rows += [
            (user_id, page_ids[index], "UA", 1, sentinel_time, 5)
            for user_id, index in ((1, 1), (1, 2), (2, 1))
        ]
    return rows + [(17, page_ids[1], "UA", 1, datetime(2025, 9, 18), 5)] * 150


def _make_flat_view(rng):
    return (
        rng.choice([17, 17, None, 0, -1, *range(1, 6)]),
        rng.choice(["/"] * 20 + URLS + UNREGISTERED_URLS),
        rng.choice(["UA"] * 8 + ["ua", "pl", "UA ", "UKR", "", None]),
        rng.choice(["phone", "Phone", "phone ", "tablet", "watch", "", None]),
        rng.choice(TIMES * 4 + BAD_TIMES),
        rng.choice([None, 0, 5, 5, 2**31 - 1, -1]),
    )


def _make_flat_loads(rng):
    valid_rows = [
        (rng.choice([1, 1, 1, 1, *range(2, 12)]), *_make_flat_view(rng))
        for _ in range(120)
    ]
    return valid_rows + [
        (2, 2**31, "/", "UA", "phone", None, 1),
        (3, 1, "x" * 1025, "UA", "phone", None, -(2**31) - 1),
        (4, 1, "/", "UA  ", None, None, None),
        (4, 1, "/", None, "d" * 17, None, None),
        (5, 1, "/", None, None, "t" * 33, None),
        (6, -(2**31), "\U0001f9ed" * 1024, "\U0001f9ed" * 3, "d" * 16, "t" * 32, None),
    ]


def _make_event_loads(rng, page_ids):
    def make_row(load_id, **overrides):
        defaults = {
            "user_id": rng.choice([None, 0, 17, 2**32 - 1]),
            "page_id": rng.choice(page_ids[:1] * 15 + page_ids),
            "country": rng.choice(["UA", "ua", "", "U ", "\U0001f9ed" * 2]),
            "device_id": rng.choice([None, 0, 1, 255]),
            "created_at": rng.choice(TIMES),
            "duration_ms": rng.choice([None, 0, 2**32 - 1]),
        }
        return load_id, *{**defaults, **overrides}.values()

    invalid_cases = [
        *({"user_id": value, "duration_ms": value} for value in (-1, 2**32)),
        *({"page_id": value} for value in (None, 999, -1)),
        *({"country": value} for value in (None, "UKR")),
        *({"created_at": value} for value in BAD_TIMES),
        {"device_id": 256},
    ]
    valid_rows = [make_row(rng.choice([1] * 12 + [*range(2, 26)])) for _ in range(150)]
    return _with_duplicates(valid_rows) + [
        make_row(10 + i, **overrides) for i, overrides in enumerate(invalid_cases)
    ]


def _make_lines():
    fields = ["7", "/item/1", "UA", "phone", "2025-09-15 10:00:00", "5"]
    overrides = {
        0: [
            r"\N",
            "",
            "-0",
            "007",
            "+1",
            " 1",
            "1.0",
            "2147483647",
            "2147483648",
            "9" * 30,
            "١",
        ],
        1: [r"\N", r"\\N", "", '"open', r"a\tb", " x ", "я" * 1024, "я" * 1025],
        2: [r"\N", "", "UKR", "UKRA"],
        4: ["junk", "t" * 33],
        5: [r"\N", "", "-2147483648", "-2147483649", "5\textra"],
    }
    lines = [
        "\t".join([*fields[:i], value, *fields[i + 1 :]])
        for i, values in overrides.items()
        for value in values
    ]
    return [
        "\ufeff" + lines[0],
        *lines,
        "",
        "\t" * 5,
        "\t".join(schemas.FLAT_FIELDS),
        "\t".join(fields[:5]),
    ]


def _make_offers(rng):
    urls = ["/offer/hot"] * 15 + [
        None,
        "/",
        "x" * 1025,
        "/Offer/1",
        *(f"/offer/{number}" for number in range(40)),
    ]
    return [
        (rng.choice([600] * 20 + [None, 1, *range(601, 640)]), rng.choice(urls))
        for _ in range(150)
    ]


def _make_deletes(rng):
    requests = [
        (rng.randint(2, 25), rng.choice([None, 1, 500, 500, 501, 999, 12345]))
        for _ in range(60)
    ]
    return requests + [(1, 500)] * 30


def _make_order(rng):
    buyer = rng.choice(["hot", "hot", "Hot", "hot ", "яр", "", None])
    return (
        rng.choice([None, 1, 1, 1, *range(2, 9)]),
        buyer,
        rng.choice(AMOUNT_VALUES),
        rng.choice(STATUSES),
    )


def _make_payloads(rng):
    def make_payload():
        fields = {
            "id": rng.choice(
                [1] * 8 + [*range(-3, 9), 2**63 - 1, 2**63, 1.5, "3", None]
            ),
            "user": rng.choice(["hot", "|odd|", 'я"\\', "", 5, None]),
            "amount": rng.choice(
                [*AMOUNT_VALUES, 12, 12.75, -3, True, [5], {"value": 5}]
            ),
            "status": rng.choice([*STATUSES, 1]),
            "before": {"status": "paid", "amount": 9, "id": 4},
        }
        return json.dumps(
            dict(rng.sample(list(fields.items()), rng.choice([3, 5, 5, 5])))
        )

    return [make_payload() for _ in range(200)] + [
        None,
        "",
        "[]",
        "null",
        "{}",
        '{"id": 1',
        '{"id": 1} x',
        "{'id': 1}",
    ]
