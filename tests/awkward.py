"""Small input tables in which nearly every row is an edge case. All text is synthetic and deliberately malformed.

Values are sampled from short lists, so that keys collide, rules overlap and manifest counts sometimes match.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from sheetlake import schemas
from tests.samples import SAMPLE_REPORT, grid, rule, sheet_row, snapshot

TABS = {"tab": "source", "tab two": "source", "täb/3=%": "other", "idle": "idle source"}
# 02:30 on 2025-03-09 falls in New York's daylight saving time gap.
DAYS = [
    date(2025, 1, 31),
    date(2025, 3, 9),
    date(2025, 2, 1),
    date(2025, 2, 2),
    date(2024, 12, 30),
]

LABELS = {
    "toko": [
        "Shop",
        " shop\t",
        "SHOP\xa0",
        "Café",
        "\N{IDEOGRAPHIC SPACE}CAFÉ\n",
        "~x~",
        "",
        " ",
        None,
    ],
    "id_campaign": ["c1", " C1 ", "c2", "c3", "c4", "-", "NaN", "", "\xa0", None],
    "id_produk": ["p1", "P1", "p2", "", None],
    "id_video": ["v1", "V1 ", "v2", "v3", "-", "N/A", "", None],
    "status": ["Tayang", " tayang", "", None],
    "akun_tiktok": ["a", "b", "c", "-", None],
    "judul_video": [
        'say "hi", ||',
        "two\nlines",
        "cr\rlf\r\n",
        "back\\slash\\",
        "#hash",
        "🔥",
        '""',
        "",
        None,
    ],
}
NUMBERS = [
    *(
        "0",
        "1",
        "2,5",
        "3,5",
        "0,5000000001",
        "Rp\xa01.234,56",
        "-5",
        "12.5",
        "1,234.56",
        "1.2345",
        ",5",
        "7,",
    ),
    *(
        "#5",
        " 1 2 ",
        "0000000000000000000000007",
        "0,0000000005",
        "-",
        "",
        " N/A ",
        "None",
        None,
    ),
]
BAD_NUMBERS = [
    "######",
    "1,2,3",
    ",",
    "Rp",
    "RP 5",
    "5%",
    "12rb",
    "NaT",
    "1.000.000.000.000.000.000",
    "５",
    "-|-",
]
RATES = [
    "1.5%",
    "1,5%",
    " 2 % ",
    "-0.0%",
    ".5%",
    "5.%",
    "125",
    "1.234,5%",
    "0.00000005%",
    "1-2",
    "#",
    "-",
    "",
    None,
]
BAD_RATES = ["IDR", "1.5x", "+3%", "1e3", "nat"]
BAD_DATES = [
    "31/02/2025",
    "12/31/2024",
    "kemarin",
    "2025-03-04 24:00",
    "1/1/1677",
    "106752",
    "99",
    "-",
    "",
    None,
]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    bronze = _make_bronze(rng)
    return {
        "sheet_rows": _make_sheet_rows(rng),
        "sheet_grids": _make_grids(rng),
        "sheet_registry": [
            {"sheet_name": tab, "source_id": source, "sheet_no": 10 - index}
            for index, (tab, source) in enumerate(TABS.items())
        ],
        "sheet_watermarks": _make_watermarks(),
        "error_manifest": _make_manifest(rng),
        "scaling_rules": _make_rules(rng),
        "bronze_ads": bronze,
        "silver_ads": _make_silver(rng, bronze),
    }


def _random_labels(rng: random.Random) -> dict:
    return {
        name: rng.choice(values[: rng.choice([2, len(values)])])
        for name, values in LABELS.items()
    }


def _random_date_string(rng: random.Random, day: date) -> str:
    serial_date = str((day - date(1899, 12, 30)).days)
    short_date = f" {day.day}.{day.month}-{day:%y}\n"
    return rng.choice(
        [
            f"{day}",
            f"{day:%d/%m/%Y}",
            short_date,
            serial_date,
            f"{day} 02:30",
            f"{day}T00:00:00",
        ]
    )


def _make_report(
    rng: random.Random, day: date | None = None, error_rate: float = 0.25
) -> dict:
    row = SAMPLE_REPORT | _random_labels(rng)
    row |= {
        name: rng.choice(NUMBERS[: rng.choice([2, len(NUMBERS)])])
        for name in schemas.NUMBER_COLUMNS
    }
    row |= {name: rng.choice(RATES) for name in (*schemas.PERCENT_COLUMNS, "roi")}
    row["tanggal"] = _random_date_string(rng, day or rng.choice(DAYS))
    row["waktu_posting"] = rng.choice(
        [*BAD_DATES, "1/2/69", "1/2/68", "2024", "2025-01-01T08:15"]
    )
    if rng.random() < error_rate:
        blank_row = {
            name: rng.choice(["", "-", " nan", "None", "NaT", None])
            for name in SAMPLE_REPORT
        }
        row |= rng.choice(
            [
                {rng.choice(schemas.NUMBER_COLUMNS): rng.choice(BAD_NUMBERS)},
                {rng.choice(schemas.PERCENT_COLUMNS): rng.choice(BAD_RATES)},
                {"tanggal": rng.choice(BAD_DATES), "biaya": rng.choice(["1", "x"])},
                blank_row,
                blank_row | {"status": "-|-"},
            ]
        )
    return row


def _make_sheet_rows(rng: random.Random) -> list[dict]:
    low_volume_days = [
        date(2025, 1, day) for day in range(1, 21) for _ in range(rng.randint(0, 6))
    ]
    reports = [_make_report(rng) for _ in range(500)] + [
        _make_report(rng, day, 0.1) for day in low_volume_days
    ]
    tabs = [rng.choice(list(TABS)[:3]) for _ in reports]
    return [
        sheet_row(row_id=3 * index - 40, sheet_name=tab, source_id=TABS[tab], **report)
        for index, (tab, report) in enumerate(zip(tabs, reports))
    ]


def _make_grids(rng: random.Random) -> list[dict]:
    fetch_times = [
        datetime(2025, 3, 9, 2, 10),
        datetime(2025, 3, 9, 2, 40),
        datetime(2025, 4, 1),
    ]
    rows = grid([], "idle", fetch_times[1]) + [
        row for row in grid([[], ["x"]], "tab", fetch_times[2]) if row["row_no"] != 3
    ]
    for tab in ("tab", "tab two", "täb/3=%", "unregistered"):
        reports = [_make_report(rng) for _ in range(25)]
        for fetch_index, fetched_at in enumerate(
            fetch_times[: 2 if tab == "tab" else 3]
        ):
            columns = [*SAMPLE_REPORT, "Source ID", "a`b,c", "(%)", "", None, "BIAYA"]
            columns = [
                name
                for name in columns
                if name in SAMPLE_REPORT and name != "status" or rng.random() < 0.7
            ]
            if rng.random() < 0.5:
                rng.shuffle(columns)
            repaired = SAMPLE_REPORT | {
                "tanggal": "2024-11-05",
                "toko": tab,
                "pesanan_sku": "3" if fetch_index else "#REF!",
            }
            reports = [
                *reports[2:],
                reports[5],
                _make_report(rng),
                reports[1] | {"biaya": "77"},
            ]
            cells = [[report.get(name, "9") for name in columns] for report in reports]
            ragged_rows = [row[: rng.choice([0, 7, *[len(row)] * 15])] for row in cells]
            header = [
                name and f" {name.replace('_', ' ').title()}\xa0" for name in columns
            ]
            rows += grid(
                [header, [repaired.get(name, "") for name in columns], *ragged_rows],
                tab,
                fetched_at,
            )
    return rows


def _make_watermarks() -> list[dict]:
    records = [
        ("source", "tab", " 2025-01-31T10:00", "2025-02-01T01:00:00"),
        (None, "tab two", "2025-02-01", None),
        ("", "tab two", "2025-02-30", ""),
        ("other", "täb/3=%", "yesterday", None),
        (None, "gone", "2024-12-01", "2024-12-02T00:00:00"),
        ("orphan", "a", "2025-1-5", None),
        ("orphan", "b", "", None),
    ]
    return [
        dict(zip(schemas.WATERMARKS.names, record)) for record in [*records, records[1]]
    ]


def _make_manifest(rng: random.Random) -> list[dict]:
    days = [f"2025-01-{day:02d}" for day in range(1, 21)] + [
        "INVALID_DATE",
        "2025-02-30",
        "2025-1-5",
        "2025-02-01",
    ]
    return [
        {
            "sheet_name": tab,
            "source_id": source,
            "error_date": day,
            "affected_columns": rng.choice([["biaya", None], [], None]),
            "n_rows": rng.choice([1, 1, 1, 2, 0, -1, None]),
            "reported_at": rng.choice(["2025-02-01T00:00:00", "", None]),
            "path": rng.choice(['a "place"', "", None]),
            "status": rng.choice([*["open"] * 8, "OPEN", "fixed", None]),
        }
        for tab, source in TABS.items()
        for day in days
    ]


def _make_rules(rng: random.Random) -> list[dict]:
    def random_date_bound() -> str | None:
        return rng.choice(
            [None, *(str(day + timedelta(rng.randint(-1, 1))) for day in DAYS)]
        )

    factors = [None, "1", "0", "10", "10", "0.007"]
    return [
        *(
            rule(
                rng.choice(factors),
                random_date_bound(),
                random_date_bound(),
                rng.choice(LABELS["toko"][3:]),
            )
            for _ in range(14)
        ),
        *[rule("3", "2025-01-31", "2025-02-01")] * 2,
        rule("-1.111", "2025-02-02", "2025-02-02", " SHOP"),
        rule("0", "2024-12-30", "2024-12-30"),
        rule(None, "2025-03-01"),
        rule("1", "2025-03-09", "9999-12-31"),
    ]


def _make_bronze(rng: random.Random) -> list[dict]:
    rows = []
    for index in range(500):
        snapshot_ts = rng.choice(
            [
                "2025-01-31T23:59:59.999999",
                "2025-02-01",
                "2025-03-01",
                "2025-03-09T02:30",
            ]
        )
        day = datetime.fromisoformat(str(rng.choice(DAYS))) + timedelta(
            minutes=rng.choice([0, 150])
        )
        metrics = {
            "biaya": rng.choice([100, 100, 7, 0, -5, 10**15 + 1]),
            "pesanan_sku": rng.choice([1, 1, 1, 0, None]),
            "biaya_per_pesanan": rng.choice([50, None]),
            "pendapatan_kotor": rng.choice(
                [*[Decimal(200)] * 3, Decimal("0.000000001"), Decimal(0), None]
            ),
            "impresi_iklan_produk": rng.choice([1000, 1000, 1000, 0]),
            "jumlah_klik_iklan_produk": rng.choice([40, 40, 40, 0, None]),
            "waktu_posting": rng.choice(
                [None, datetime(2025, 1, 25, 23), datetime(2025, 2, 1, 12)]
            ),
            **{
                name: rng.choice(RATES + BAD_RATES)
                for name in (*schemas.PERCENT_COLUMNS, "roi")
            },
        }
        audit_fields = {
            "run_id": f"{rng.choice('ab')}-{snapshot_ts}",
            "row_hash_raw": f"{rng.getrandbits(200):054x}{index:010}",
        }
        rows += [
            snapshot(
                snapshot_ts,
                tanggal=day,
                **_random_labels(rng),
                **metrics,
                **audit_fields,
            )
        ] * rng.choice([1, 1, 1, 3])
    return rows


def _make_silver(rng: random.Random, bronze: list[dict]) -> list[dict]:
    rows = []
    for index, bronze_row in enumerate(rng.sample(bronze, 300)):
        row = {
            name: bronze_row[name] and bronze_row[name].strip().upper()
            for name in schemas.LABEL_COLUMNS
        }
        row |= {name: bronze_row[name] for name in schemas.AUDIT_COLUMNS}
        row |= {
            name: bronze_row[bronze_name]
            for bronze_name, name in (
                schemas.MONEY_COLUMN_MAP | schemas.COUNT_COLUMN_MAP
            ).items()
        }
        row |= {
            name: rng.choice([0.04, 0.041, 0.025, 2.0, -0.015, None])
            for name in schemas.SILVER_RATES
        }
        row |= {
            "tanggal": bronze_row["tanggal"].date()
            - timedelta(rng.choice([0, 0, 0, 7, 9])),
            "snapshot_ts": min(bronze_row["snapshot_ts"], datetime(2025, 2, 1)),
            "row_hash_clean": f"stale-{index}",
        }
        rows += [row | rng.choice([{}, {}, {}, {"toko": "shop"}])] * rng.choice(
            [1, 1, 2]
        )
    return rows
