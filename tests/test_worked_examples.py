"""Test report queries on small synthetic datasets against hand-computed results for nulls, ties and boundaries."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal
from hashlib import sha256
from typing import NamedTuple

import pytest

from sheetlake.queries import discover_queries
from sheetlake.schemas import REPORT_COLUMNS
from tests.comparing import sorted_tuples
from tests.samples import SAMPLE_REPORT, grid, rule, sheet_row, snapshot, write_tables

EARLIER = datetime(2025, 4, 1)
LATER = datetime(2025, 5, 1)
MARCH, APRIL = date(2025, 3, 1), date(2025, 4, 1)
IDS = {name: SAMPLE_REPORT[name] for name in ("id_campaign", "id_produk", "id_video")}
BLANK_ROW = dict.fromkeys(REPORT_COLUMNS, "") | {
    "id_campaign": "-",
    "toko": " NaN",
    "biaya": None,
}
RAW_HASH = sha256(
    f"2025-03-04 00:00:00||SHOP||{'||'.join(IDS.values())}||1200||1000".encode()
).hexdigest()
CLEAN_HASH = sha256(
    b"2025-03-04||SHOP||1800000000000001||7450000000000000001||SPRING||1730000000000000001||VIDEO||A TITLE"
    b"||SOME.ACCOUNT||TAYANG||AKUN TOKO||IDR||1200||2||600||4800.5||4||1000||40||0.04||0.05"
    b"||0.425||0.32||0.26||0.18||0.13||0.08"
).hexdigest()


class Example(NamedTuple):
    tables: dict[str, list[dict]]
    columns: str
    expected: list[tuple]


def day(day_of_month: int) -> date:
    return date(2025, 3, day_of_month)


def midnight(day_of_month: int) -> datetime:
    return datetime(2025, 3, day_of_month)


def sheet_inputs(*rows: dict) -> dict:
    return {
        "sheet_rows": [
            sheet_row(row_id=row_id, **overrides)
            for row_id, overrides in enumerate(rows, 1)
        ]
    }


def grid_inputs(*grids: list[dict], tabs: tuple[str, ...] = ("tab",)) -> dict:
    registry = [
        {"sheet_name": tab, "source_id": "source", "sheet_no": sheet_no}
        for sheet_no, tab in enumerate(tabs)
    ]
    return {
        "sheet_grids": [row for rows in grids for row in rows],
        "sheet_registry": registry,
    }


def bronze_inputs(*snapshots: dict, rules: tuple[dict, ...] = ()) -> dict:
    return {"bronze_ads": list(snapshots), "scaling_rules": list(rules)}


def silver_inputs(*rows: dict) -> dict:
    metrics = {
        "spend": 1200,
        "orders_sku": 2,
        "cpo": 600,
        "revenue_gross": Decimal("4800.5"),
        "clicks": 40,
    }
    defaults = {
        "tanggal": day(4),
        "toko": "SHOP",
        **IDS,
        **metrics,
        "impressions": 1000,
        "row_hash_clean": "stale",
    }
    return {"silver_ads": [defaults | row for row in rows]}


def watermark_inputs(**days: int) -> dict:
    records = (
        {"source_id": name, "sheet_name": "tab", "last_processed_date": str(day(n))}
        for name, n in days.items()
    )
    return {"sheet_watermarks": list(records)}


def manifest_inputs(*entries: tuple) -> dict:
    defaults = {"sheet_name": "tab", "source_id": "source", "status": "open"}
    return {
        "error_manifest": [
            defaults | dict(zip(("error_date", "n_rows", "status"), entry))
            for entry in entries
        ]
    }


EXAMPLES = {
    "header_names": Example(
        grid_inputs(
            grid([["Pesanan (SKU)", "(%)", None, "\xa0PESANAN SKU ", "a.b/c-d!"]])
        ),
        "position column_name outcome",
        [
            (1, "pesanan_sku", "kept"),
            (2, "", "empty"),
            (3, "", "empty"),
            (4, "pesanan_sku", "repeated"),
            (5, "abcd!", "kept"),
        ],
    ),
    "evolving_schema_load": Example(
        grid_inputs(
            grid([["Toko"], ["a"], [""], [None]], fetched_at=EARLIER),
            grid([["Toko", "Note"], ["a"], ["a", "x"]]),
            grid([["Foreign"], ["a"]], "not registered"),
        ),
        "fetched_at column_name n_rows n_null n_empty n_filled",
        [
            (EARLIER, "note", 3, 3, 0, 0),
            (EARLIER, "toko", 3, 1, 1, 1),
            (LATER, "note", 2, 1, 0, 1),
            (LATER, "toko", 2, 0, 0, 2),
        ],
    ),
    "ingest_report": Example(
        grid_inputs(
            grid([["Toko"], ["a"]], fetched_at=EARLIER),
            grid([[*REPORT_COLUMNS[2:], "Zeta", "Alpha", ""], [""], [""]]),
            grid([], "headless"),
            tabs=("tab", "headless", "absent"),
        ),
        "sheet_name fetched_at state n_rows missing_columns extra_columns",
        [
            ("absent", None, "never_fetched", 0, [], []),
            ("headless", LATER, "no_header", 0, [], []),
            ("tab", LATER, "read", 2, ["tanggal", "toko"], ["alpha", "zeta"]),
        ],
    ),
    "header_drift": Example(
        grid_inputs(
            grid([["Toko", "Biaya", "Old"]], fetched_at=EARLIER),
            grid([], fetched_at=datetime(2025, 4, 15)),
            grid([[" TOKO", "New", "Biaya"]]),
        ),
        "column_name change old_position new_position",
        [
            ("biaya", "moved", 2, 3),
            ("new", "added", None, 2),
            ("old", "removed", 3, None),
        ],
    ),
    "fetch_changes": Example(
        grid_inputs(
            grid(
                [
                    ["Toko", "Biaya"],
                    *map(list, ["a1", "a2", "b1", "b1", "c1"]),
                    [None, "1"],
                ],
                fetched_at=EARLIER,
            ),
            grid(
                [
                    ["Biaya", "Toko"],
                    ["2", "a"],
                    ["1", "a"],
                    ["1", "b"],
                    ["1,0", "c"],
                    ["1", ""],
                ]
            ),
        ),
        "previous_fetched_at added_keys removed_keys edited_keys same_keys",
        [(EARLIER, 1, 1, 2, 1)],
    ),
    "row_triage": Example(
        sheet_inputs(
            BLANK_ROW,
            BLANK_ROW | {"status": "n/a"},
            BLANK_ROW | {"id_campaign": "\t"},
            {"biaya": "#", "tanggal": "31/2/25"},
            {},
        ),
        "row_id outcome error_reason",
        [
            (1, "blank", None),
            (2, "error", "date_unparsable"),
            (3, "no_key", None),
            (4, "error", "numeric_mixed|date_unparsable"),
            (5, "valid", None),
        ],
    ),
    "tab_day_counts": Example(
        sheet_inputs(
            {},
            {"tanggal": "4.3.25"},
            {"biaya": "x"},
            {"tanggal": "soon"},
            BLANK_ROW,
            {"id_campaign": None},
        ),
        "report_date n_valid n_error n_blank",
        [("2025-03-04", 2, 1, 0), ("INVALID_DATE", 0, 1, 1)],
    ),
    "number_column_profile": Example(
        sheet_inputs(
            {"biaya": "12,00"}, {"biaya": "-"}, {"biaya": "99,5", "tanggal": "soon"}
        ),
        "column_name n_values n_zero n_fractional all_integral max_value",
        [
            ("biaya", 2, 1, 0, True, 12),
            ("biaya_per_pesanan", 2, 0, 0, True, 600),
            ("impresi_iklan_produk", 2, 0, 0, True, 1000),
            ("jumlah_klik_iklan_produk", 2, 0, 0, True, 40),
            ("pendapatan_kotor", 2, 0, 2, False, 4800.5),
            ("pesanan_sku", 2, 0, 0, True, 2),
        ],
    ),
    "duplicate_rows": Example(
        sheet_inputs(
            {},
            {"toko": " SHOP", "biaya": "1200,0", "sheet_name": "other"},
            {"pesanan_sku": "3"},
            {"biaya": "5"},
        ),
        "row_id sheet_name kept_row_id kept_sheet_name figures_differ",
        [(2, "other", 1, "tab", False), (3, "tab", 1, "tab", True)],
    ),
    "tab_quality": Example(
        sheet_inputs(
            *({"sheet_name": tab} for tab in "abc"),
            {"sheet_name": "a", "pesanan_sku": "x", "biaya": "x"},
            {"sheet_name": "b", "tanggal": "soon"},
            {"sheet_name": "d", "id_campaign": "", "biaya": "x"},
            BLANK_ROW | {"sheet_name": "d"},
        ),
        "sheet_name n_valid n_error n_blank n_no_key error_rate worst_column error_rank",
        [
            ("a", 1, 1, 0, 0, 0.5, "biaya", 1),
            ("b", 1, 1, 0, 0, 0.5, None, 1),
            ("c", 1, 0, 0, 0, 0.0, None, 3),
            ("d", 0, 0, 1, 1, None, None, None),
        ],
    ),
    "silent_misreads": Example(
        sheet_inputs(
            *({"biaya": cell} for cell in ("-1.5", "12.5", "1,234.567", "-")),
            {"roi": "3,45", "tingkat_klik_iklan_produk": "4,5%"},
            {"biaya": "-5", "tanggal": "soon"},
        ),
        "column_name kind n_cells first_row_id",
        [
            ("biaya", "dot_decimal", 2, 2),
            ("biaya", "sign_lost", 1, 1),
            ("roi", "comma_dropped", 1, 5),
            ("tingkat_klik_iklan_produk", "rate_lost", 1, 5),
        ],
    ),
    "watermark_audit": Example(
        grid_inputs()
        | watermark_inputs(a=5, b=3, c=4, d=1)
        | bronze_inputs(
            *(
                snapshot(source_id=source, tanggal=datetime(2025, 3, 4, 23, 59))
                for source in "abce"
            )
        ),
        "source_id verdict lag_days",
        [
            ("a", "ahead", 58),
            ("b", "behind", 58),
            ("c", "agrees", 58),
            ("d", "no_rows", None),
            ("e", "state_lost", 58),
            ("source", "new", None),
        ],
    ),
    "future_dates": Example(
        sheet_inputs(
            {"tanggal": "2025-05-01 23:00"},
            {"tanggal": "3/5/25"},
            {"tanggal": "1/5/25", "source_id": "other"},
        ),
        "source_id n_rows newest_date newest_plausible_date days_ahead",
        [("source", 1, date(2025, 5, 3), date(2025, 5, 1), 2)],
    ),
    "stuck_errors": Example(
        sheet_inputs(
            {"tanggal": "1/3/25", "biaya": "x"},
            *({"tanggal": str(day(n))} for n in (3, 4, 4, 5, 6)),
        )
        | manifest_inputs(
            *((str(day(n)), count) for n, count in enumerate((1, 1, None, 1, 2, 1), 1)),
            ("2025-03-07", 1, "OPEN"),
            ("INVALID_DATE", 1),
        ),
        "error_date bad_rows_now valid_rows_now cause age_days",
        [
            ("2025-03-01", 1, 0, "still_failing", 61),
            ("2025-03-02", 0, 0, "rows_gone", 60),
            ("2025-03-03", 0, 1, "no_count", 59),
            ("2025-03-04", 0, 2, "more_rows", 58),
            ("2025-03-05", 0, 1, "fewer_rows", 57),
            ("INVALID_DATE", 0, 0, "undated", None),
        ],
    ),
    "mixed_day_recovery": Example(
        sheet_inputs({}, {"biaya": "5"}, {"tanggal": "5/3/25"}, {"tanggal": "5/3/25"})
        | manifest_inputs(("2025-03-04", 1), ("2025-03-05", 1))
        | bronze_inputs(snapshot(row_hash_raw=RAW_HASH)),
        "row_id error_date",
        [(2, "2025-03-04")],
    ),
    "snapshot_history": Example(
        bronze_inputs(
            *(
                snapshot(str(day(n)), biaya=2 if n == 7 else 1, pesanan_sku=None)
                for n in (5, 5, 6, 7, 8)
            )
        ),
        "version biaya n_snapshots valid_from valid_to",
        [
            (1, 1, 2, midnight(5), midnight(7)),
            (2, 2, 1, midnight(7), midnight(8)),
            (3, 1, 1, midnight(8), None),
        ],
    ),
    "late_rows_missed": Example(
        sheet_inputs(
            {"toko": " shop"},
            {"toko": None},
            {"tanggal": "1/3/25"},
            {"tanggal": "2025-03-04 10:00", "toko": None},
        )
        | watermark_inputs(source=4)
        | bronze_inputs(snapshot(source_id="other")),
        "row_id tanggal toko days_behind",
        [(2, day(4), None, 0), (3, day(1), "SHOP", 3)],
    ),
    "edits_missed": Example(
        sheet_inputs({"biaya": "1.200,5"}, {"biaya": "1.201,5"}, {"toko": "unknown"})
        | watermark_inputs(source=4)
        | bronze_inputs(snapshot(pesanan_sku=None), snapshot("2025-03-04", biaya=7)),
        "row_id column_name sheet_value bronze_value",
        [
            (1, "pesanan_sku", 2, None),
            (2, "biaya", 1202, 1200),
            (2, "pesanan_sku", 2, None),
        ],
    ),
    "run_audit": Example(
        bronze_inputs(
            *(snapshot(), snapshot(), snapshot(source_id="other", tanggal=midnight(1))),
            *(snapshot("2025-03-06", toko=shop) for shop in (" SHOP", None)),
        ),
        "snapshot_ts n_rows repeated_rows n_sources first_date last_date n_keys new_keys",
        [
            (midnight(5), 3, 1, 2, day(1), day(4), 2, 2),
            (midnight(6), 2, 0, 1, day(4), day(4), 2, 1),
        ],
    ),
    "layer_reconciliation": Example(
        sheet_inputs({}, {}, {"id_video": "new"})
        | bronze_inputs(snapshot(), snapshot(toko=None))
        | silver_inputs(*[{"toko": None}] * 2),
        "toko sheet_keys bronze_keys silver_keys not_in_bronze not_in_silver silver_surplus",
        [(None, 0, 1, 1, 0, 0, 1), ("SHOP", 2, 1, 0, 1, 1, 0)],
    ),
    "scaling_rule_audit": Example(
        bronze_inputs(
            snapshot(),
            rules=(
                *(rule(10, end="2025-03-04", toko=shop) for shop in ("shop", " SHOP")),
                *(
                    rule(0, "2025-03-02", "2025-03-01"),
                    rule(None, "2025-03-04"),
                    rule(1, "2025-03-05"),
                ),
            ),
        ),
        "start_date copies usable zero_factor n_conflicts covered_keys",
        [
            (date(2025, 1, 1), 2, True, False, 1, 1),
            (day(2), 1, False, True, 0, 0),
            (day(4), 1, True, False, 1, 1),
            (day(5), 1, True, False, 0, 0),
        ],
    ),
    "silver_as_of": Example(
        bronze_inputs(
            snapshot("2025-01-31T23:59:59", id_video="a", biaya=1),
            snapshot("2025-01-15", id_video="b", biaya=3),
            *(snapshot("2025-02-01", id_video=video, biaya=2) for video in "ac"),
        ),
        "id_video spend reloaded_since",
        [("A", 1, True), ("B", 3, False)],
    ),
    "merge_actions": Example(
        bronze_inputs(snapshot(), snapshot(toko=None))
        | silver_inputs(
            {"row_hash_clean": CLEAN_HASH},
            {},
            {},
            {"toko": None},
            {"id_video": "EXPIRED"},
        ),
        "toko action n_rows",
        [
            (None, "insert", 1),
            (None, "target_only", 1),
            ("SHOP", "target_only", 1),
            ("SHOP", "unchanged", 1),
            ("SHOP", "update", 2),
        ],
    ),
    "merge_change_log": Example(
        bronze_inputs(snapshot(), snapshot(toko=None))
        | silver_inputs(
            {"spend": 7, "clicks": None}, {"spend": 7}, {}, {"toko": None, "spend": 7}
        ),
        "column_name old_value new_value",
        [("clicks", None, 40), ("spend", 7, 1200), ("spend", 7, 1200)],
    ),
    "metric_consistency": Example(
        silver_inputs(
            {"ctr": 0.041, "roi": 4.5},
            {"ctr": 0.0411, "cvr": 0.05, "spend": 0},
            {"toko": None, "clicks": None, "revenue_gross": None},
        ),
        "toko metric n_computable n_missing n_wrong",
        [
            *((None, metric, 0, 0, 0) for metric in ("ctr", "cvr", "roi")),
            *(
                ("SHOP", "ctr", 2, 0, 1),
                ("SHOP", "cvr", 2, 1, 0),
                ("SHOP", "roi", 1, 0, 1),
            ),
        ],
    ),
    "suspect_scale_days": Example(
        silver_inputs(
            *(
                {"tanggal": day(n), "spend": cost}
                for n, cost in enumerate((19, 20, 90, 110, 500, 501, 0), 1)
            )
        ),
        "tanggal cpm shop_median_cpm ratio",
        [(day(1), 19, 100, 0.19), (day(6), 501, 100, 5.01)],
    ),
    "shop_daily_kpis": Example(
        bronze_inputs(
            *(
                snapshot(),
                snapshot("2025-03-04", biaya=7),
                snapshot(id_video="b", pesanan_sku=None),
            ),
            *(
                snapshot(toko=None, pesanan_sku=0, jumlah_klik_iklan_produk=None),
                snapshot(toko="zero"),
            ),
            rules=(rule(10), rule(0, toko="zero")),
        ),
        "toko n_ads spend orders_sku cpo cvr",
        [(None, 1, 1200, 0, None, None), ("SHOP", 2, 240, 2, 120, 0.025)],
    ),
    "campaign_rollup": Example(
        silver_inputs(
            *[{"id_campaign": "C", "spend": 1}] * 2,
            {"id_campaign": None, "id_produk": None, "spend": 2},
            {
                "tanggal": date(2025, 4, 30),
                "toko": None,
                "id_campaign": "C",
                "spend": 4,
            },
        ),
        "level month toko id_campaign n_rows n_products spend",
        [
            ("campaign", MARCH, "SHOP", None, 1, 0, 2),
            ("campaign", MARCH, "SHOP", "C", 2, 1, 2),
            ("campaign", APRIL, None, "C", 1, 1, 4),
            ("month", MARCH, None, None, 3, 1, 4),
            ("month", APRIL, None, None, 1, 1, 4),
            ("shop", MARCH, "SHOP", None, 3, 1, 4),
            ("shop", APRIL, None, None, 1, 1, 4),
            ("total", None, None, None, 4, 1, 8),
        ],
    ),
    "top_products": Example(
        silver_inputs(
            *(
                {"id_produk": product, "revenue_gross": revenue}
                for product, revenue in zip(
                    [*"DCBAAE", "", None], (40, 20, 20, 10, 10, None, 99, 99)
                )
            )
        ),
        "position id_produk revenue_gross revenue_share",
        [(1, "D", 40, 0.4), (2, "A", 20, 0.2), (3, "B", 20, 0.2)],
    ),
    "rolling_campaign_roi": Example(
        silver_inputs(
            *(
                {
                    "toko": None,
                    "tanggal": day(n),
                    "spend": cost,
                    "revenue_gross": revenue,
                }
                for n, cost, revenue in (
                    (1, 10, 20),
                    (7, 10, None),
                    (8, 0, 30),
                    (15, 0, 5),
                )
            )
        ),
        "tanggal spend_7d revenue_7d roi_7d roi_prior_7d",
        [
            (day(1), 10, 20, 2, None),
            (day(7), 20, 20, 1, None),
            (day(8), 10, 30, 3, 2),
            (day(15), 0, 5, None, 3),
        ],
    ),
    "account_leaderboard": Example(
        silver_inputs(
            {"akun_tiktok": "A", "revenue_gross": 40, "toko": None, "id_video": None},
            {"akun_tiktok": "B", "revenue_gross": 20, "toko": "OTHER"},
            *(
                {"akun_tiktok": account, "revenue_gross": 20}
                for account in ("B", "C", "N/A", "-", "", None)
            ),
        ),
        "akun_tiktok n_shops n_videos revenue_gross revenue_rank cumulative_share",
        [("A", 0, 0, 40, 1, 0.8), ("B", 2, 1, 40, 1, 0.8), ("C", 1, 1, 20, 3, 1)],
    ),
    "spend_response": Example(
        bronze_inputs(
            *(
                snapshot(
                    toko=shop,
                    id_video=str(index),
                    biaya=cost,
                    pendapatan_kotor=cost**elasticity,
                )
                for shop, costs, elasticity in zip(
                    "abcd", ((1, 2, 4), (1, 2, 4), (0, 1, 2), (2, 2, 2)), (2, 0, 1, 1)
                )
                for index, cost in enumerate(costs)
            )
        ),
        "toko n_rows elasticity intercept r2",
        [("A", 3, 2, 0, 1), ("B", 3, 0, 0, None)],
    ),
    "video_retention": Example(
        silver_inputs(
            *(
                {"impressions": impressions, "vtr_2s": rate}
                for impressions, rate in ((100, 0.5), (300, 1.5), (0, 9.0))
            ),
            {"impressions": 600, "tanggal": day(5), "toko": "OTHER"},
            {"id_video": "-", "vtr_2s": 0.1},
        ),
        "impressions n_days vtr_2s vtr_6s",
        [(1000, 2, 1.25, None)],
    ),
    "creative_fatigue": Example(
        bronze_inputs(
            *(
                snapshot(id_video=str(posted_at), waktu_posting=posted_at)
                for posted_at in (
                    datetime(2025, 3, 4, 23),
                    datetime(2025, 2, 26),
                    midnight(5),
                    None,
                )
            ),
            snapshot(
                waktu_posting=datetime(2025, 2, 25, 23),
                impresi_iklan_produk=0,
                jumlah_klik_iklan_produk=None,
            ),
        ),
        "age_week n_ad_days impressions clicks ctr",
        [(0, 2, 2000, 80, 0.04), (1, 1, 0, 0, None)],
    ),
    "status_spells": Example(
        bronze_inputs(
            *(
                snapshot(tanggal=midnight(n), status=status)
                for n, status in ((1, " on"), (2, "ON"), (4, "ON"), (5, None), (6, ""))
            )
        ),
        "first_day last_day status n_days",
        [
            (day(1), day(2), "ON", 2),
            (day(4), day(4), "ON", 1),
            (day(5), day(5), None, 1),
            (day(6), day(6), "", 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, request):
    """Yield a future per selected example. Queries run concurrently because planning dominates on small inputs."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    input_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), EXAMPLES[name].tables)
        for name in names
    }

    def run_query(name: str) -> list[tuple]:
        return sorted_tuples(
            discover_queries()[name](spark, input_dirs[name]),
            *EXAMPLES[name].columns.split(),
        )

    with ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(run_query, name) for name in names}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    rows = results[name].result()
    rounded_rows = [
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    ]
    assert rounded_rows == EXAMPLES[name].expected
