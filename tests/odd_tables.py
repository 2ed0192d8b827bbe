"""Small edge-case tables for tests. All data, including the malformed JSON and CSV, is synthetic."""

import math
import random
from datetime import timedelta
from itertools import count

from candlework.schema import FEED_MEASURES
from tests.builders import (
    CSV_HEADER,
    LANDED_AT,
    make_bar,
    nth_day,
    make_kline,
    make_kline_response,
    make_listing_response,
    make_raw_bar,
)

POLLED_CODE = "000007"
CODES = [
    POLLED_CODE,
    "000008",
    "000008 ",
    "",
    'a,"b"',
    "#9",
    "科创",
    "𝔘",
    "ｚ",
    "two\nlines",
    "1234567",
    None,
]
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "-",
    "NaN",
    "inf",
    "1e999",
    "1,204.50",
    "3.1%",
    "1.5f",
    "0x1p3",
    "\t2",
    "2\n",
    "１２",
    ".",
]
EDGE_CASE_NUMBERS = [" 12.5 ", "+3", ".5", "5.", "1e2", "0", "-0.0", "-4"]
EDGE_CASE_DATES = [
    None,
    "",
    "2024-02-30",
    "2024-1-2",
    "20240102",
    "2024-01-02T00:00",
    " 2024-06-03 ",
    "0000-01-01",
]

MALFORMED_BODIES = [
    None,
    "",
    "Bad Gateway",
    "} {",
    "{}",
    "<style>p{margin:0}</style>",
    '{"data":null}',
    '{"data":[]}',
    '{"data":"text"}',
    '{"data":{"code":"000008","klines":"no array","diff":{"0":{"f12":"000001"}}}}',
    '{"data":{"klines":["2024-12-02,1,1,1,1,1"],"diff":null}}',
    '{"data":{"code":"000008","klines":[],"diff":[]}}',
    '{"data":{"code":"000008","klines":["2024-12-02,1,1,1,1,1"],"diff":[{"f12":"000001"}]}',
    '{"data":{"code":"000008","klines":["2024-12-02,1,1,1,1,1"],"diff":[{"f12":"000001"}]}}}',
    '{"data":{"code":"000008","klines":["2024-12-02,1,1,1,1,1"],"diff":[{"f12":"000001"}]}} {"more":1}',
    "{'data':{'code':'000008','klines':['2024-12-02,1,1,1,1,1'],'diff':[{'f12':'000001'}]}}",
]

LONG_CELL = 'a,""' * 1500
CSV_BODIES = [
    None,
    "",
    "\ufeff",
    CSV_HEADER,
    f"\ufeff{CSV_HEADER}\r\n000001,2024-01-02,1,2,3,4,5,6,7,8,9,10\r\n\r\n000001,2024-01-02,1,2,3,4,5,6,7,8,9,10\r\n",
    f"\n{CSV_HEADER}\n 07 ,2024-01-03,1,2\n,,,,\n8,bad,1,2,3,4,5,6,7,8,9,10,11,12\n{CSV_HEADER}\n",
    'volume,"Name, full",CLOSE,close,Code\n5,"say ""hi"", ok",2.5,9,"0,1"\n0,"",1e2,9,""\n-1,"open,3,4,x\n',
    f'Code,Close,Volume,Wide,Day,Blank\n-007,1,1,{"9" * 19},2024-01-02, \n1,1,1,"{LONG_CELL}",2024-02-30,\n',
    *["Code,Close,Volume\n9,1,1", "\ufeffCode,Close,Volume\r\n\r\n9,1,1\r\n"] * 2,
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng, ids = random.Random(7), count(10, 3)
    history = _make_bar_history(rng, ids)
    return {
        "bar_history": history,
        "bar_updates": _make_bar_updates(rng, ids, history),
        "raw_bars": _make_raw_bars(rng, history),
        "kline_payloads": _make_kline_payloads(rng, ids),
        "listing_payloads": _make_listing_payloads(rng, ids),
        "bar_files": [
            {
                "file_id": next(ids),
                "file_name": "bars.csv",
                "arrived_at": LANDED_AT,
                "body": body,
            }
            for body in CSV_BODIES
        ],
        "watchlists": [
            *(
                {"list_id": rng.randrange(6), "ts_code": rng.choice(CODES)}
                for _ in range(40)
            ),
            *({"list_id": 0, "ts_code": f"unknown {i}"} for i in range(200)),
        ],
    }


def _make_bar_history(rng: random.Random, ids: count) -> list[dict]:
    rows = [
        make_bar(next(ids), "flat", nth_day(day_offset), 5.0, volume=0.0)
        for day_offset in range(230, 330)
    ]
    rows += [
        make_bar(next(ids), f"short{length}", nth_day(i), 3.0 + i * i)
        for length in (1, 2, 3)
        for i in range(length)
    ]
    for code in CODES:
        close = rng.uniform(5, 500)
        for day_offset in sorted(
            rng.sample(range(200, 372), 140 if code == POLLED_CODE else 90)
        ):
            n_polls = (
                (200 if day_offset % 50 == 0 else 15)
                if code == POLLED_CODE
                else rng.choice([1, 1, 1, 2])
            )
            for _ in range(n_polls):
                close = round(close * math.exp(rng.choice([0, rng.gauss(0, 0.04)])), 2)
                measures = {
                    name: round(close * rng.uniform(0.9, 1.1), 2)
                    for name in FEED_MEASURES
                }
                measures |= {
                    "close": close,
                    "volume": rng.choice([0.0, 100.0, 100.0, rng.randrange(9000)]),
                }
                if rng.random() < 0.06:
                    measures[rng.choice(FEED_MEASURES)] = rng.choice(
                        [None, math.nan, math.inf, -1.0, 0.0]
                    )
                trade_date = None if rng.random() < 0.03 else nth_day(day_offset)
                loaded_at = LANDED_AT + timedelta(
                    days=day_offset - 351, hours=rng.choice([-3, 3, 5])
                )
                rows.append(
                    make_bar(
                        next(ids), code, trade_date, **measures, loaded_at=loaded_at
                    )
                )
    rng.shuffle(rows)
    return rows


def _make_bar_updates(
    rng: random.Random, ids: count, history: list[dict]
) -> list[dict]:
    corrections = [
        row | {"row_id": next(ids), "close": rng.choice([0.0, 7.5, row["close"]])}
        for row in history[:80]
    ]
    replays = [row | {"close": 99.0} for row in history[80:160]]
    new_bars = [
        make_bar(
            next(ids),
            rng.choice([*CODES, "new"]),
            nth_day(rng.randrange(365, 385)),
            8.0 + i,
        )
        for i in range(90)
    ]
    rows = [
        *corrections,
        *replays,
        *new_bars,
        make_bar(1, POLLED_CODE, nth_day(300), 1.0),
    ]
    rows += rows[::7]
    rng.shuffle(rows)
    return rows


def _make_raw_bars(rng: random.Random, history: list[dict]) -> list[dict]:
    rows = []
    for typed_bar in history:
        values = {name: typed_bar[name] for name in (*FEED_MEASURES, "loaded_at")}
        row = make_raw_bar(
            typed_bar["row_id"], typed_bar["ts_code"], typed_bar["trade_date"], **values
        )
        for name, probability in (
            ("high", 0.1),
            ("low", 0.03),
            ("open", 0.005),
            ("close", 0.01),
        ):
            if rng.random() < probability:
                row[name] = rng.choice(INVALID_NUMBERS + EDGE_CASE_NUMBERS)
        if rng.random() < 0.02:
            row["trade_date"] = rng.choice(EDGE_CASE_DATES)
        rows.append(row)
    rows += rows[::50]
    rows += [make_raw_bar(5, "000008", nth_day(250), 20, open="-")] * 90
    rows += [
        make_raw_bar(2, "no close", nth_day(250), "-"),
        make_raw_bar(3, "zero", nth_day(1), 0),
        make_raw_bar(4, "zero", nth_day(2), 9000),
    ]
    rng.shuffle(rows)
    return rows


def _make_kline_payloads(rng: random.Random, ids: count) -> list[dict]:
    rows = [
        make_kline_response(next(ids), "000008", [], body=body)
        for body in MALFORMED_BODIES
    ]
    for code in CODES * 2:
        klines = [
            make_kline(nth_day(rng.randrange(345, 372)), rng.randrange(0, 40))
            for _ in range(25)
        ]
        klines += [
            None,
            "",
            5,
            "2024-12-03,1,2",
            make_kline(nth_day(350), 3) + ",extra",
            make_kline("soon", 3),
            make_kline(nth_day(351), "-"),
        ]
        rng.shuffle(klines)
        rows.append(
            make_kline_response(
                next(ids),
                code,
                klines,
                http_status=rng.choice([200, 200, 200, 399, 400, None]),
            )
        )
    rows.append(
        make_kline_response(
            next(ids),
            POLLED_CODE,
            [
                make_kline(nth_day(-day_offset), 5 + day_offset % 7)
                for day_offset in range(1050)
            ],
        )
    )
    rows.append(
        make_kline_response(
            next(ids),
            42,
            [make_kline(nth_day(day_offset), day_offset) for day_offset in range(1, 9)],
            ts_code="000008",
        )
    )
    return rows + rows[::4]


def _make_listing_payloads(rng: random.Random, ids: count) -> list[dict]:
    rows = [
        make_listing_response(next(ids), [], body=body) for body in MALFORMED_BODIES
    ]
    ratios = [*range(-5, 9), "-", "2.5", None]
    for page, board in enumerate(["star"] * 9 + ["main", "Star", "", None]):
        entries = [
            {"f12": rng.randrange(10, 700), "f14": 'a "{}"', "f9": rng.choice(ratios)}
            for _ in range(130)
        ]
        entries += [
            None,
            5,
            "text",
            [],
            {"f9": 99},
            {"f12": "", "f9": 99},
            {"f12": None},
            {"f12": 9, "f2": True},
        ]
        fetched_at = LANDED_AT + timedelta(days=page % 3 * 5, hours=page // 6 * 3)
        rows.append(
            make_listing_response(
                next(ids), entries, board=board, page=page, fetched_at=fetched_at
            )
        )
    rows.append(
        make_listing_response(
            next(ids), [{"f12": code, "f9": "1e3", "f5": -0.0} for code in CODES]
        )
    )
    return rows + rows[::4]
