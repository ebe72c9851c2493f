"""A small synthetic market dataset in which nearly every row is an edge case.

The malformed files, pages and deliveries are intentional.
"""

import datetime as dt
import math
import random
from collections.abc import Iterator
from decimal import Decimal
from itertools import accumulate, count
from pathlib import Path

import pyarrow.parquet as pq

from barloom.schemas import INPUT_TABLES, INVESTOR_LABELS
from tests.builders import make_arrow_table, make_quote_page

HOT_CODE = "0000010"
# The last two sort one way by code point and the other way in UTF-16.
RANDOM_WALK_CODES = (
    HOT_CODE,
    "0000020",
    "0000030",
    "00004K0",
    " 0000050",
    "",
    "Ａ",
    "𝐀",
)
CODES = (
    *RANDOM_WALK_CODES,
    "twin",
    "flat",
    "steps",
    "signed",
    "dear",
    "halted",
    "short",
    "single",
)
LABELS = [labels[0] for labels in INVESTOR_LABELS.values()]

Rows = list[tuple]


def weekdays(start_date: str, end_date: str) -> list[dt.date]:
    start, end = map(dt.date.fromisoformat, (start_date, end_date))
    days = (start + dt.timedelta(offset) for offset in range((end - start).days + 1))
    return [day for day in days if day.weekday() < 5]


def august(number: int) -> dt.date:
    return dt.date(2023, 8, number)


def tables(seed: int = 1) -> dict[str, Rows]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    prices = list(_prices(rng))
    return {
        "company_info": _generate_companies(),
        "daily_price": prices,
        "daily_agent": list(_generate_flows(rng, prices)),
        "price_feed": _inject_duplicates(rng, _generate_price_feed(rng)),
        "investor_trades": _inject_duplicates(rng, _generate_investor_trades(rng)),
        "market_caps": _inject_duplicates(rng, _generate_market_caps(rng)),
        "listings": _inject_duplicates(rng, _generate_listings(rng)),
        "watchlists": [(1, code) for code in (*CODES, HOT_CODE, None, "nobody")]
        + [(2, HOT_CODE), (3, None)],
        "world_price": _inject_duplicates(rng, _generate_world_closes(rng)),
        "index_price": _inject_duplicates(rng, _generate_index_closes(rng)),
        "quote_pages": _inject_duplicates(rng, _generate_quote_pages(prices)),
        "provider_files": _files(),
    }


def write(folder: Path, rows_by_table: dict[str, Rows]) -> None:
    """Write one Parquet file per table."""
    for name, rows in rows_by_table.items():
        pq.write_table(
            make_arrow_table(rows, INPUT_TABLES[name]), folder / f"{name}.parquet"
        )


def _inject_duplicates(rng: random.Random, rows: Iterator[tuple]) -> Rows:
    duplicated_rows = [
        row for row in rows for _ in range(rng.choice((1, 1, 1, 1, 1, 2, 3)))
    ]
    rng.shuffle(duplicated_rows)
    return duplicated_rows


def _inject_nulls(rng: random.Random, values: tuple, null_rate: float) -> tuple:
    return tuple(None if rng.random() < null_rate else value for value in values)


def _generate_random_walk(rng: random.Random, length: int, start: float) -> list[float]:
    steps = (math.exp(rng.gauss(0, 0.02)) for _ in range(length - 1))
    return list(accumulate(steps, lambda level, step: level * step, initial=start))


def _generate_companies() -> Rows:
    regular_rows = [(code, f"회사 {code} ", "KOSPI", august(18)) for code in CODES[3:]]
    return [
        (HOT_CODE, "O'Hot", "KOSDAQ", dt.date(2024, 1, 1)),
        ("0000020", None, None, None),
        ("gone", "Delisted", "KOSPI", dt.date(2022, 5, 1)),
        *regular_rows,
    ]


def _prices(rng: random.Random) -> Iterator[tuple]:
    days = weekdays("2022-05-02", "2023-08-18")
    closes = {
        code: [round(level) for level in _generate_random_walk(rng, len(days), 900)]
        for code in RANDOM_WALK_CODES
    }
    closes |= {
        "twin": closes[HOT_CODE],
        "flat": [500] * len(days),
        # Sixteen equal closes followed by four lower ones put a price exactly on the lower band.
        "steps": [(100 if i % 20 < 16 else 90) for i in range(len(days))],
        "signed": [rng.randint(-3, 4) for _ in days],
        "dear": [
            round(level) for level in _generate_random_walk(rng, len(days), 110_000_000)
        ],
        "halted": closes["0000020"][:120]
        + closes["0000020"][119:120] * (len(days) - 120),
        "short": closes["0000030"][:21],
        "single": [7],
    }
    for code, history in closes.items():
        for i, (day, close) in enumerate(zip(days, history)):
            if code in RANDOM_WALK_CODES[1:] and rng.random() < 0.03:
                continue
            prev_close = history[max(i - 1, 0)]
            high = max(prev_close, close) + rng.randint(0, 2)
            low = min(prev_close, close)
            volume = rng.choice((10, 10, 20, 90, 900))
            change = round(Decimal(100 * (close - prev_close)) / (prev_close or 1), 5)
            bar = (prev_close, high, low, close, volume, change)
            if code == "halted" and i >= 120:
                bar = (0, 0, 0, close, 0, Decimal(0))
            elif code in RANDOM_WALK_CODES[1:]:
                swapped_bar = (prev_close, low, high, close, volume, change)
                bar = _inject_nulls(
                    rng, swapped_bar if rng.random() < 0.02 else bar, 0.01
                )
            yield code, day, *bar


def _generate_flows(rng: random.Random, prices: Rows) -> Iterator[tuple]:
    yield "gone", august(10), *[1] * 12
    yield HOT_CODE, august(30), *[None] * 12
    for code, day, open_price, _, _, close, *_ in prices:
        if day.year == 2023 and (day == august(10) or rng.random() > 0.02):
            net_buying = {
                name: rng.randint(-(10**8), 10**8) for name in INVESTOR_LABELS
            }
            price_change = (
                close - open_price if close and open_price and code != "dear" else 0
            )
            net_buying["ts" if len(code) % 2 else "fr"] += price_change * 10**8
            if code == "0000030":
                net_buying["fr"] = 0
            yield code, day, *_inject_nulls(rng, tuple(net_buying.values()), 0.003)


def _generate_price_feed(rng: random.Random) -> Iterator[tuple]:
    changes = (
        0.000005,
        -0.000005,
        1.000005,
        0.01234565,
        1e13,
        1e15,
        -9.9e14,
        0.0,
        -0.0,
        2.5,
    )
    changes = (*changes, *changes, math.nan, math.inf, -math.inf)
    days = [
        dt.date(2021, 12, 31),
        dt.date(2022, 1, 1),
        *weekdays("2023-08-16", "2023-09-01"),
    ]
    base_time = dt.datetime(2023, 8, 29, 22, tzinfo=dt.UTC)
    for feed_id in range(-50, 900):
        code = (
            HOT_CODE
            if rng.random() < 0.34
            else rng.choice((*CODES, "0000010 ", "0000099"))
        )
        day_idx = min(
            len(days) - 1, max(0, feed_id // 55 + rng.choice((0, 0, 0, -1, -9)))
        )
        amounts = [rng.randint(0, 9) for _ in range(6)]
        bar = (code, days[day_idx], *amounts, rng.choice(changes))
        provider = rng.choice(("exchange", "exchange", "portal", "Exchange"))
        fetched_at = base_time + dt.timedelta(
            minutes=4 * feed_id, microseconds=-(feed_id % 2)
        )
        yield feed_id, fetched_at, provider, *_inject_nulls(rng, bar, 0.02)
    # This price spike and the last investor trades fetch produce a pick on the evening of the 30th.
    yield 900, fetched_at, "exchange", "twin", august(30), *[90_000] * 6, 1.0


def _generate_investor_trades(rng: random.Random) -> Iterator[tuple]:
    fetch_ids = count(-5)
    for day in map(august, (2, 3, 4, 10, 30)):
        for code in (*CODES[:-1], *[HOT_CODE] * 6, *RANDOM_WALK_CODES):
            fetch_id = next(fetch_ids)
            extra_labels = rng.choice(
                ([], [], ["연기금등"], ["기관합계", "미분류", "투신 "])
            )
            for label in LABELS + extra_labels:
                if rng.random() > 0.02:
                    sell = rng.randint(0, 10**9)
                    buy = rng.randint(0, 15 * 10**8)
                    amounts = _inject_nulls(rng, (sell, buy, buy - sell), 0.02)
                    yield fetch_id, code, day, label, *amounts
    yield next(fetch_ids), "twin", august(4), "미분류", 1, 2, 1
    fetch_id = next(fetch_ids)
    for label in LABELS:
        net = 10**13 if label == "외국인" else 0
        yield fetch_id, "twin", august(30), label, 0, net, net


def _generate_market_caps(rng: random.Random) -> Iterator[tuple]:
    for code in CODES[:-2]:
        for day in weekdays("2023-07-03", "2023-08-31"):
            market_cap = rng.choice(
                (None, 0, -5, 10**11, *[10**11 + 1, 3 * 10**11] * 6)
            )
            yield code, day, 2 * 10**11 if code == "twin" else market_cap


def _generate_listings(rng: random.Random) -> Iterator[tuple]:
    listing_ids = count()
    industries = ("차량용\n구독서비스", "It's ‘fine’", None, "구독 서비스", "")
    for day in (
        dt.date(2023, 2, 28),
        dt.date(2023, 4, 30),
        *map(august, (4, 10, 30, 31)),
    ):
        for code in (*CODES, "0000099", *rng.sample(CODES[1:], 4)):
            if code in (HOT_CODE, "twin") or rng.random() > 0.1:
                market = rng.choice(("KOSPI",) * 6 + ("KOSDAQ", "KONEX", None))
                name = rng.choice((f"이름's {code} ",) * 6 + ("1WR", "wr", None))
                sector = rng.choice(("제조업",) * 6 + ("unknown", "", None))
                if code in (HOT_CODE, "twin"):
                    market = "KOSDAQ"
                    name = name or code
                    sector = "제조업"
                yield next(listing_ids), day, code, market, name, sector, rng.choice(
                    industries
                )


def _generate_closes(
    rng: random.Random, code: str, days: list, levels: list
) -> Iterator[tuple]:
    for day, level in zip(days, levels):
        is_invalid = len(days) > 9 and rng.random() < 0.08
        close = rng.choice((None, math.nan, math.inf)) if is_invalid else level
        yield code, day, close, level * 0.9 if rng.random() > 0.05 else math.nan


def _generate_world_closes(rng: random.Random) -> Iterator[tuple]:
    early_days = weekdays("2003-12-29", "2005-03-01")
    recent_days = weekdays("2021-03-25", "2021-11-05")
    volatile_levels = [rng.choice((0.0, -1.5, 2.25, 3.1)) for _ in recent_days]
    yield from _generate_closes(
        rng, "EARLY", early_days, _generate_random_walk(rng, len(early_days), 50)
    )
    yield from _generate_closes(
        rng, "^WEST", recent_days, _generate_random_walk(rng, len(recent_days), 7)
    )
    yield from _generate_closes(rng, "BUMPY", recent_days, volatile_levels)
    yield from _generate_closes(rng, "FLAT", recent_days, [0.1] * len(recent_days))
    yield from _generate_closes(rng, "ONE", [dt.date(2004, 1, 5)], [0.0])
    yield from _generate_closes(
        rng, "TWO", [dt.date(2004, 1, 5), dt.date(2004, 1, 6)], [4.0, 3.0]
    )
    yield from _generate_closes(
        rng, "AFTER", weekdays("2024-01-01", "2024-01-05"), [3.0, 1.0, 4.0, 1.5]
    )


def _generate_index_closes(rng: random.Random) -> Iterator[tuple]:
    recent_days = weekdays("2022-06-01", "2023-08-11")
    days_with_gaps = (
        weekdays("2004-02-02", "2004-06-30")
        + weekdays("2021-06-01", "2021-07-30")
        + recent_days
    )
    yield from _generate_closes(
        rng, "^HOME", recent_days, _generate_random_walk(rng, len(recent_days), 2500)
    )
    yield from _generate_closes(
        rng,
        "^WEST",
        days_with_gaps,
        _generate_random_walk(rng, len(days_with_gaps), 10_000),
    )
    yield from _generate_closes(rng, "^FLAT", recent_days, [0.7] * len(recent_days))
    yield from _generate_closes(
        rng, "^TWO", [dt.date(2004, 1, 5), dt.date(2004, 1, 6)], [1.0, 2.0]
    )


def _format_cell(number: int | None) -> str:
    return "N/A" if number is None else f"{number:,}"


def _generate_quote_pages(prices: Rows) -> Iterator[tuple]:
    fetch_ids = count(1)
    for code in (HOT_CODE, "0000020", "short"):
        bars = [
            (f"{day:%Y.%m.%d}", *map(_format_cell, (close, 0, *open_high_low, volume)))
            for ticker, day, *open_high_low, close, volume, _ in reversed(prices)
            if ticker == code
        ]
        pages = [bars[start : start + 11] for start in range(0, len(bars), 10)]
        for page_no, rows in enumerate(pages, start=1):
            if page_no != 2:
                url = f"https://quotes.example/?code={code}&page={page_no}"
                yield next(fetch_ids), code, page_no, url, make_quote_page(
                    rows, len(pages)
                )
    corrected_rows = [
        ("2023.08.21", "1,000", *"12345"),
        ("<b>2023.08.18</b>&nbsp;", *"123456"),
        ("2023.08.18", *"654321"),
        ("2023.02.30", *"123456"),
        ("2023.08.17", "9" * 20, *"12345"),
        ("",),
    ]
    yield next(fetch_ids), HOT_CODE, 1, "https://quotes.example/hot", make_quote_page(
        corrected_rows, 3
    )
    yield next(
        fetch_ids
    ), HOT_CODE, 1, "https://quotes.example/?page=1", "<p>Too many requests</p>"
    yield next(fetch_ids), "0000099", 1, "https://quotes.example/?page=1", None
    yield next(fetch_ids), "flat", 1, "https://quotes.example/?page=1", make_quote_page(
        [], "0"
    )


def _files() -> Rows:
    flow_header = ",".join(["날짜", *LABELS])
    flow_lines = [
        f"2023-08-{day:02}," + ",".join([str(-day)] * 12) for day in (2, 3, 30, 31)
    ]
    malformed_lines = [
        "2023-08-04,1",
        "2023-02-30" + ",1" * 12,
        "2023-08-10" + ",1" * 11 + ",+1",
    ]
    files = [
        (
            "flows",
            HOT_CODE,
            "\n".join([flow_header, *flow_lines, "2021-12-31" + ",5" * 12]),
        ),
        (
            "flows",
            HOT_CODE,
            "\r\n".join([flow_header.replace(" ", ""), "2023-08-02" + ",7" * 12, ""]),
        ),
        (
            "flows",
            "twin",
            "\n".join(["", flow_header, *flow_lines, *malformed_lines, ""]),
        ),
        ("flows", None, "\n".join([flow_header, *flow_lines])),
        ("flows", "flat", None),
        (
            "bars",
            HOT_CODE,
            "Date,Open,High,Low,Close,Volume,Change\n2023-01-02,1,2,3,4,5,.01\n",
        ),
        (
            "bars",
            HOT_CODE,
            '"Date","Open","High","Low","Close","Volume"\n"20230102","6","7","8","9",1',
        ),
        (
            "bars",
            "twin",
            "Volume,Close,Low,High,Open,Date\n1,2,3,4,5e1,2023-01-03\n1,2,3\n",
        ),
        ("bars", "flat", "<html>Too many requests</html>"),
        ("listing", None, 'Code,Name,Market\n007,"a,""b""\nc",KOSPI\n,x,y\n'),
    ]
    return [(file_id, *fields) for file_id, fields in enumerate(files)]
