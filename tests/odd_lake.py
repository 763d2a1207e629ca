"""Generate a small synthetic data lake of edge cases: nulls, ties, duplicates and malformed documents."""

import json
import math
import random
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from eodlake import schemas

TICKERS = [
    "AAA",
    "aaa",
    "AAA ",
    "BB-B",
    "BB.B",
    "0050",
    "50",
    "",
    "A/B=%41",
    "^IDX",
    "NULL",
    "SS",
    "HOT",
]
TIMESTAMP = pa.timestamp("us", "UTC")
TEXT = pa.string()

SCHEMAS = {
    "price_feed": to_arrow_schema(schemas.FEED_SCHEMA),
    "bronze_bars": to_arrow_schema(schemas.BRONZE_SCHEMA),
    "silver_bars": to_arrow_schema(schemas.SILVER_SCHEMA),
    "gold_prices": to_arrow_schema(schemas.GOLD_SCHEMA),
    "load_manifests": to_arrow_schema(schemas.MANIFEST_OBJECT_SCHEMA),
    "handoff_payloads": to_arrow_schema(schemas.PAYLOAD_SCHEMA),
    "ingest_requests": pa.schema(
        {"request_id": pa.int64(), "run_ts": TIMESTAMP}
        | dict.fromkeys(("tickers", "start_date", "end_date", "bar_interval"), TEXT)
    ),
    "default_symbols": pa.schema({"pos": pa.int64(), "ticker": TEXT}),
    "constituent_pages": pa.schema(
        {"page_id": pa.int64(), "url": TEXT, "fetched_at": TIMESTAMP, "html": TEXT}
    ),
    "lake_objects": pa.schema(
        {
            "object_path": TEXT,
            "size_bytes": pa.int64(),
            "modified_at": TIMESTAMP,
            "column_names": pa.list_(TEXT),
        }
    ),
    "listings": pa.schema(
        dict.fromkeys(
            ("ticker", "company", "exchange_zone", "sector", "industry", "renamed_to"),
            TEXT,
        )
    ),
    "trading_days": pa.schema({"date": pa.date32()}),
}


def write_lake(output_dir: Path, seed: int, empty: bool = False) -> str:
    """Write each table as a single Parquet file in random row order and return the output directory."""
    generator = _RowGenerator(seed)
    for name, schema in SCHEMAS.items():
        rows = (
            []
            if empty
            else [
                dict(zip(schema.names, row, strict=True))
                for row in getattr(generator, name)()
            ]
        )
        generator.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _date_range(start: date, end: date) -> list[date]:
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


class _RowGenerator(random.Random):
    """Random row generator with one method per table. Low-cardinality values make ties and duplicates common."""

    def one_of(self, *values):
        return self.choice(values)

    def price(self):
        return self.one_of(
            None,
            math.nan,
            math.inf,
            -math.inf,
            0.0,
            -1.0,
            1.5,
            1.5,
            2.0,
            2.0,
            2.001,
            1 / 3,
        )

    def quote(self):
        return (
            *(self.price() for _ in range(4)),
            self.one_of(None, -5, 0, 7, 7, 2**53 + 1),
        )

    def actions(self):
        return (
            self.one_of(0.0, 0.0, 0.0, None, math.nan, math.inf, -1.0, 0.5, 2.0)
            for _ in range(2)
        )

    def instant(self, day):
        offset = self.one_of(
            timedelta(),
            timedelta(hours=5),
            timedelta(hours=-9),
            timedelta(days=1, microseconds=-1),
        )
        return datetime.combine(day, time(), UTC) + offset

    def stamp(self, day):
        return f"{day}T{self.one_of('06:00:00', '06:00:00.000123', '23:30:00')}+00:00"

    def copies(self, row):
        return [row] * self.one_of(1, 1, 1, 2, 3)

    def price_feed(self):
        """Generate valid bars at the boundaries of the default date range and dirty bars after it."""
        boundary_dates = [
            date(2010, 10, 7),
            date(2010, 10, 8),
            date(2015, 10, 8),
            date(2015, 10, 9),
        ]
        for ticker in TICKERS[:-2] + ["HOT", "UNLISTED"]:
            for day in boundary_dates:
                yield (
                    ticker,
                    "1d",
                    datetime.combine(day, time(), UTC),
                    math.nan,
                    None,
                    1.0,
                    2.0,
                    None,
                    *self.actions(),
                )
            for day in self.choices(
                _date_range(date(2015, 10, 12), date(2015, 12, 28)),
                k=300 if ticker == "HOT" else 40,
            ):
                bar_ts = self.one_of(None, *[self.instant(day)] * 9)
                yield from self.copies(
                    (
                        ticker,
                        self.one_of("1d", "1d", "1d", "1wk"),
                        bar_ts,
                        *self.quote(),
                        *self.actions(),
                    )
                )
        yield ("SS", "1mo", None, *self.quote(), *self.actions())

    def ingest_requests(self):
        symbols = [
            "aaa",
            "\tAAA\n",
            "\xa0bb-b\u3000",
            "bb.b",
            "0050",
            "",
            " ",
            "ß",
            "hot",
            "HOT",
            "no such",
            "^idx",
        ]
        dates = [
            None,
            None,
            "2015-10-09",
            "2015-10-20",
            "2015-11-01",
            "2015-11-15",
            "2015-12-01",
            "2016-01-01",
        ]
        malformed_dates = [
            "",
            "2015-02-30",
            "2015-1-5",
            "2015-11-01\n",
            "2015-11-01T00:00",
        ]
        for request_id in range(120):
            tickers = self.one_of(
                None, "", " ,", *[",".join(self.choices(symbols, k=4))] * 6
            )
            run_ts = self.instant(
                self.one_of(date(2016, 1, 2), date(2016, 3, 13), date(2016, 11, 6))
            )
            start, end = (self.choice(dates * 6 + malformed_dates) for _ in range(2))
            yield request_id, run_ts, tickers, start, end, self.one_of(
                None, "1d", "1d", "1wk", "1mo", ""
            )

    def default_symbols(self):
        return [(7, "HOT"), (-1, " aaa"), (3, "50,0050"), (9, "AAA"), (20, "")]

    def bronze_bars(self):
        for load_date in (date(2015, 12, day) for day in (11, 14, 18, 21)):
            for ticker in self.sample(TICKERS, 9):
                for day in self.choices(
                    _date_range(date(2015, 12, 1), date(2015, 12, 8)),
                    k=self.one_of(1, 2, 12, 30),
                ):
                    bar_ts = self.one_of(
                        None, *[self.instant(day).replace(microsecond=0)] * 9
                    )
                    yield from self.copies(
                        (
                            ticker,
                            bar_ts,
                            *self.quote(),
                            *self.actions(),
                            self.stamp(load_date),
                            load_date,
                        )
                    )

    def load_manifests(self):
        bodies = [
            None,
            "",
            "[]",
            "null",
            '{"tickers": ["AAA"], "uploa',
            '{"load_ts": 5, "tickers": [], "uploaded": []}',
        ]
        for _ in range(40):
            ts = self.stamp(date(2015, 12, self.one_of(11, 14, 18, 22)))
            manifest = {
                "tickers": self.one_of(
                    None, "AAA", *[self.choices([*TICKERS, None, 50, ["AAA"]], k=5)] * 8
                ),
                "uploaded": self.one_of(
                    None,
                    {},
                    [],
                    *[self.choices([*TICKERS, None, 50], k=self.one_of(4, 5))] * 8,
                ),
                "load_ts": self.one_of(
                    "soon",
                    ts[:19],
                    ts[:19] + "+05:30",
                    "2015-02-30T06:00:00Z",
                    *[ts] * 9,
                ),
            }
            body = json.dumps(manifest, indent=self.one_of(None, 1))
            bodies += self.copies(self.one_of(body + " x", f"[{body}]", *[body] * 10))
        return [
            (manifest_id, "raw/eod/_manifests/2015-12-11.json", body)
            for manifest_id, body in enumerate(bodies)
        ]

    def silver_bars(self):
        """Generate two loads with every defect type, one with only duplicates, and three that pass validation."""
        days = _date_range(date(2015, 11, 10), date(2015, 11, 15))
        for load_date in (date(2015, 11, 10), date(2015, 11, 18)):
            for _ in range(150):
                key = self.choice([None, *days[:2]]), self.choice([None, *TICKERS])
                yield from self.copies(
                    (
                        *key,
                        *self.quote(),
                        self.one_of(None, self.stamp(load_date)),
                        load_date,
                    )
                )
        yield from [
            (days[0], "AAA", 1.0, 1.0, 1.0, 1.0, 1, None, date(2015, 11, 19))
        ] * 3
        for load_date in (date(2015, 11, 13), date(2015, 11, 16), date(2015, 12, 11)):
            for ticker in TICKERS:
                for day in self.sample(days, 4):
                    *prices, _, volume = self.quote()
                    load_ts = self.one_of(
                        None, self.stamp(load_date), self.stamp(date(2015, 11, 13))
                    )
                    yield day, ticker, *prices, self.one_of(
                        math.inf, -1.0, 2.0, 1e-11
                    ), volume, load_ts, load_date

    def gold_prices(self):
        """Generate prices where later tickers are less correlated with the market.

        The first three and last five tickers have clean data.
        """
        days = [
            day
            for day in _date_range(date(2014, 9, 1), date(2015, 11, 13))
            if day.weekday() < 5 or self.random() < 0.05
        ]
        market_returns = {day: self.gauss(0, 0.01) for day in days}
        for index, ticker in enumerate(
            [*TICKERS, "É", "Ａ", "\U0001f600", "FROZEN", "LATE"]
        ):
            close, noise_std = 20.0, 0.0005 * index**1.5
            for day in days[self.one_of(0, 0, 0, 100) if ticker != "LATE" else -1 :]:
                if ticker != "FROZEN" and not (index % 5 == 4 and day.month == 3):
                    close *= 1 + market_returns[day] + self.gauss(0, noise_std)
                if index < 3 or index > 12:
                    yield ticker, day, close, close, close, close, 100 + index, self.stamp(
                        date(2015, 6, 1)
                    )
                    continue
                for _ in range(
                    self.one_of(0, 1, 1, 1, 1, 2) * (8 if ticker == "HOT" else 1)
                ):
                    valid_ts = self.stamp(
                        self.one_of(date(2015, 10, 20), date(2015, 11, 13))
                    )
                    load_ts = self.one_of(
                        None, "2015-13-45T00", "soon", *[valid_ts] * 12
                    )
                    reported_close = self.one_of(
                        math.nan, math.inf, 0.0, close * 2, *[close] * 60
                    )
                    volume = self.one_of(-5, 0, 7, 900)
                    yield from self.copies(
                        (
                            ticker,
                            day,
                            self.price(),
                            self.price(),
                            self.price(),
                            reported_close,
                            volume,
                            load_ts,
                        )
                    )
        yield "NEVER", days[0], None, None, None, -1.0, 0, None

    def handoff_payloads(self):
        payloads = [
            None,
            "",
            " ",
            "[]",
            "{}",
            "[{}]",
            "[1]",
            "[{}, null]",
            "[[{}]]",
            "[{}] x",
            "[{}][{}]",
            "[{'a': 1}]",
            '[{"da',
        ]
        volumes = [
            None,
            5,
            12.7,
            "-12.7",
            " 1e3 ",
            "n/a",
            "1,200",
            "Infinity",
            2**63 - 1,
            str(2**53 + 1),
            2**63,
            1e30,
            True,
        ]
        for _ in range(40):
            records = [
                {
                    "date": self.one_of(
                        None,
                        "2015-11-02",
                        1.5,
                        -1,
                        *[1446422400000 + self.one_of(0, 86399999, 86400000)] * 6,
                    ),
                    "ticker": self.one_of(None, 50, *TICKERS[:4]),
                    **{
                        name: self.one_of(None, "1.5", False, 2, 2.0, 0.1 + 0.2, 1e-7)
                        for name in schemas.PRICE_COLUMNS
                    },
                    "volume": self.choice(volumes),
                    "load_ts": self.one_of(None, 7, self.stamp(date(2015, 11, 4))),
                    "extra": {"close": 1},
                }
                for _ in range(self.one_of(1, 2, 9))
            ]
            payload = json.dumps(records)
            payloads += self.copies(
                self.one_of(
                    payload.replace('"close"', '"Close"'),
                    payload.replace('"low"', '"x"', 1),
                    payload,
                    payload,
                )
            )
        return [
            (payload_id, self.one_of(None, "2015-11-04"), payload)
            for payload_id, payload in enumerate(payloads)
        ]

    def constituent_pages(self):
        symbols = [
            "AAA",
            "aaa",
            "<a href='/q'>BB.B</a>\n",
            "BB&#46;B",
            "&nbsp;0050",
            "HOT",
            "ß",
            "NULL",
            "A&amp;B",
            " ",
        ]
        for page_id in range(90):
            headers = self.sample(
                ["Symbol", "Security", "Sector", "symbol", "Symbol&nbsp;"],
                self.one_of(2, 4, 5),
            )
            cells = [
                self.choices(symbols, k=self.one_of(1, *[5] * 9))
                for _ in range(self.one_of(0, 2, 4, 9))
            ]
            tag = self.one_of("td", "TD")
            rows = "".join(
                f"<tr>{''.join(f'<{tag}>{cell}</{tag}>' for cell in row)}</tr>"
                for row in [headers, *cells]
            )
            prefix = self.one_of(
                "<!-- <table><tr><th>Symbol</th></tr></table> -->",
                "<table></table>",
                *[""] * 6,
            )
            html = self.one_of(
                None,
                "<p>Try later</p>",
                *[f"{prefix}<table class='x'>{rows}</table>"] * 10,
            )
            day = date(2015, self.one_of(1, 2, 6, 11, 12), self.one_of(1, 2, 28))
            yield page_id, self.one_of("a", "a", "a", "A", "b"), self.instant(day), html

    def lake_objects(self):
        required = list(schemas.REQUIRED_COLUMNS)
        column_lists = [
            None,
            [],
            required,
            required[::-1],
            [*required, "x", None, "x", ""],
            ["Close", *required[:4]],
        ]
        partitions = [
            "2015-12-01",
            "2015-13-45",
            "2015-3-9",
            "2015-12-02.tmp",
            "2015-12-03\n",
            "２015-12-04",
        ]
        for bucket in ("main", "", "team/sub", "Main"):
            for tier in ("curated/eod", "raw/eod/ticker=A", "Curated/eod"):
                for partition in self.sample(partitions, 3):
                    for suffix in (
                        "",
                        "/",
                        "/_SUCCESS",
                        "/a.parquet",
                        "/load_date=2001-01-01/b.parquet",
                        "/c.PARQUET",
                    ):
                        size = self.one_of(None, 0, 2**20 - 1, 2**20)
                        mtime = self.one_of(None, self.instant(date(2015, 12, 1)))
                        yield f"{bucket}/{tier}/load_date={partition}{suffix}", size, mtime, self.choice(
                            column_lists
                        )
        yield "bare/curated/eod/", None, None, None

    def listings(self):
        zones = [
            None,
            "Asia/Tokyo",
            "America/New_York",
            "Australia/Lord_Howe",
            "asia/tokyo",
            "+09:00",
            "Mars/Base",
            "",
        ]
        renames = {
            "AAA": "N0",
            "aaa": "N0",
            "BB.B": "BB-B",
            "50": "50",
            "SS": "L1",
            "L1": "L2",
            "L2": "L1",
            "NULL": "GONE",
        }
        renames |= {f"N{step}": f"N{step + 1}" for step in range(20)} | {"N20": "0050"}
        for ticker in sorted(
            {*TICKERS[:-1], "É", "Ａ", "\U0001f600", "FROZEN", *renames}
        ):
            sector = self.one_of(None, "all", "Food")
            industry = self.one_of(None, "unknown", *["Bread"] * 8)
            yield ticker, None, self.choice(zones), sector, industry, renames.get(
                ticker
            )

    def trading_days(self):
        return [
            (day,)
            for day in _date_range(date(2014, 10, 1), date(2015, 12, 31))
            if day.weekday() < 5 and self.random() < 0.97
        ]
