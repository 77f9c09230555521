"""Edge-case rows for the landing tables. All data, including the malformed payloads, is synthetic."""

import json
import random
from datetime import UTC, date, datetime, time, timedelta
from math import inf, nan

from brinkwatch.schemas import INDICATOR_CODES
from tests.support import at, day

GROWTH, INFLATION = INDICATOR_CODES.values()

COUNTRIES = {
    "O'HARE\\.XA": "IN",
    "o'hare\\.xa": None,
    " SPACE LED": "",
    "": "in",
    ".XA": "A/B=C",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}~*+/%": "IN",
    "\N{ROCKET}.B.XA": "IN",
    "TWIN.XA": "XA",
    "TWIN.XB": "XA",
    "FALLS.XA": "IN",
    "ENDS-AT-ZERO": "IN",
    "ONLY-NULL": "IN",
    "BRIEF": "IN",
    "UNQUOTED": "ZZ",
}

TITLES = [
    None,
    "",
    " ",
    "?!",
    "GREAT",
    "GREAT 7",
    "not very GOOD but never, really awful!!!!! ??",
    "But good but bad???",
    "barely slightly somewhat breakthrough ????",
    "isn't (write-off) --loss-- good\N{NO-BREAK SPACE}gain",
    "good\x0bgain\x0closs\r\nprofit\twin",
    '"quoted", \\"escaped\\" and ""doubled"" \\',
    "\rreturn first, and last\r",
    "# hash\n# lines\n",
    '"',
    '""',
    "\\N",
    "null",
    "\N{ZERO WIDTH NO-BREAK SPACE}mark \N{ROCKET} \N{LINE SEPARATOR} DÉBÂCLE loss\x85",
    "very good " * 3000 + "but AWFUL",
]


def _midnight(calendar_date: date) -> datetime:
    return datetime.combine(calendar_date, time(), UTC)


def _quotes(rng: random.Random) -> list[dict]:
    series = {
        "TWIN.XA": [50.0 + i % 7 for i in range(200)],
        "TWIN.XB": [50.0 + i % 7 for i in range(200)],
        "FALLS.XA": [100.0] * 70 + [90.0] * 40 + [80.99] * 40 + [-5.0] * 100,
        "ENDS-AT-ZERO": [20.0 + i % 3 for i in range(90)] + [0.0],
        "ONLY-NULL": [None, nan, inf] * 20,
    }
    for ticker in [*list(COUNTRIES)[:7], "NOT-AN-ISSUER"]:
        base_prices = [
            round(40 * (1 + rng.uniform(-0.15, 0.15)), 2)
            for _ in range(rng.randint(150, 400))
        ]
        series[ticker] = [
            rng.choice([None, nan, -inf, 0.0, -3.0]) if rng.random() < 0.04 else p
            for p in base_prices
        ]

    rows = [
        {
            "ticker": "BRIEF",
            "trade_date": day(440 + i),
            "adj_close": 9.0,
            "pulled_at": _midnight(day(441 + i)),
        }
        for i in range(5)
    ]
    for ticker, prices in series.items():
        trade_dates = (
            day(i)
            for i in range(1000)
            if day(i).weekday() < 5 and day(i) < date(2021, 4, 1)
        )
        for trade_date, price in zip(trade_dates, prices):
            quote = {"ticker": ticker, "trade_date": trade_date, "adj_close": price}
            close_time = _midnight(trade_date) + timedelta(hours=18)
            rows += [{**quote, "pulled_at": close_time}] * rng.choice([1, 1, 1, 3])
            for _ in range(rng.choice([0] * 12 + [8])):
                earlier_time = close_time - timedelta(
                    microseconds=rng.randint(1, 200_000_000)
                )
                rows.append(
                    {
                        **quote,
                        "adj_close": rng.choice([price, price, None, 1.0]),
                        "pulled_at": earlier_time,
                    }
                )
    late_quote = {"ticker": "FALLS.XA", "pulled_at": at("2021-03-01 00:00:00")}
    return [
        *rows,
        {**late_quote, "trade_date": day(50), "adj_close": 0.0},
        {**late_quote, "trade_date": date(2020, 11, 1), "adj_close": 70.0},
        {**late_quote, "trade_date": date(1969, 12, 31), "adj_close": 1.0},
    ]


def _headlines(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(1500):
        published = _midnight(day(rng.randint(-5, 300))) + timedelta(
            hours=rng.choice([0, 6, 12, 18, 18])
        )
        published += timedelta(microseconds=rng.choice([0, 0, 0, 1, -1, -90_000_000]))
        row = {
            "headline_id": -i,
            "ticker": rng.choice([*COUNTRIES, "NOT-AN-ISSUER", *["FALLS.XA"] * 15]),
            "published_utc": rng.choice(
                [published] * 40 + [None, at("1969-12-31 23:59:59.5")]
            ),
            "title": TITLES[i] if i < len(TITLES) else rng.choice(TITLES[:-1]),
            "link": rng.choice(
                [
                    None,
                    "",
                    f"story {rng.randint(0, 1500)}",
                    f"Story {rng.randint(0, 1500)} ",
                ]
            ),
            "sentiment": rng.choice(
                [None, nan, -inf, -0.2, -0.6, -0.9, 0.4, round(rng.uniform(-1, 1), 3)]
            ),
            "pulled_at": published + timedelta(days=rng.choice([0, 0, 0, 400])),
        }
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _item(
    title: str,
    date_xml: str = "<pubDate>Fri, 06 Mar 2020 23:30:00 GMT</pubDate>",
    link: str = "x",
) -> str:
    return f"<item><title>{title}</title><link>{link}</link>{date_xml}</item>"


def rss(*items: str) -> str:
    """Build an RSS document containing the given items."""
    return f'<rss version="2.0"><channel><title>Search</title>{"".join(items)}</channel></rss>'


def _feed_payloads() -> list[str | None]:
    rfc822_dates = [
        "6 Mar 2020 23:30:00 UTC",
        "Mon, 06 Mar 2020 23:30:00 -0830",
        "\n Fri, 06 Mar 2020 23:30:00 +0000\t",
        "Fri, 30 Feb 2020 23:30:00 GMT",
        "Fri, 06 Mar 2020 24:00:00 GMT",
        "Fri, 06 Mar 2020 23:30 GMT",
        "Fri, 06 Mar 20 23:30:00 GMT",
        "Fri, 06 Mar 2020 23:30:00 EST",
        "Fri, 06 Mrz 2020 23:30:00 GMT",
        "2020-03-06T23:30:00Z",
        "Thu, 02 Jan 2020 00:00:00 GMT",
        "Wed, 01 Jan 2020 23:59:59 GMT",
        "Tue, 01 Jan 2030 00:00:00 GMT",
    ]
    iso_dates = [
        "2020-03-06T23:30:00.999Z",
        "2020-03-06T23:30:00-03:30",
        "2020-03-06T23:30:00",
        "2020-13-06T23:30:00Z",
    ]
    valid_item = _item("great gain")
    return [
        None,
        "",
        "<rss/>",
        "<rss><channel/></rss>",
        "<rss>text<channel>text</channel></rss>",
        rss(
            *(
                _item("loss", f"<pubDate>{text}</pubDate>", text.strip())
                for text in rfc822_dates
            )
        ),
        rss(
            *(
                _item("loss", f"<pubDate>soon</pubDate><updated>{text}</updated>", text)
                for text in iso_dates
            )
        ),
        rss(
            "<item/>",
            "<item>text</item>",
            "<item><title/><title>second</title></item>",
            valid_item,
            valid_item,
        ),
        rss(
            _item(" a &amp; b &#233;&#x1F680; <![CDATA[<not> &amp; bad]]> "),
            _item("\N{NO-BREAK SPACE}win", link=""),
        ),
        rss(
            _item("007"),
            _item("null"),
            _item("two  <!-- unseen --> parts"),
            _item("<![CDATA[</rss>]]>"),
        ),
        rss(
            '<item id="1"><title lang="en">profit</title><source><title>inner</title></source></item>',
            valid_item,
        ),
        rss("<image><item><title>nested</title></item></image>", valid_item),
        rss("<item/>", *[valid_item] * 200),
        f"<rss><channel>{valid_item}</channel><channel/><channel>{_item('bad')}</channel>{valid_item}</rss>",
        '<rss xmlns:m="urn:m"><channel><item><m:title>no</m:title><title>yes</title></item><m:item/></channel></rss>',
        '\ufeff<?xml version="1.0"?>\n<!-- note --><!DOCTYPE rss>'
        + rss(valid_item)
        + "<!-- end -->\n",
        ' <?xml version="1.0"?>' + rss(valid_item),
        rss(valid_item) + "trailing",
        rss(valid_item) + rss(valid_item),
        rss(valid_item).removesuffix("</rss>"),
        rss(valid_item, _item("this & that")),
        rss(valid_item, _item("&nbsp;")),
        rss(valid_item, _item("\x01")),
        rss(valid_item, "<item><title>crossed</item></title>"),
        rss(valid_item).replace("</channel>", "</channel><open>"),
        rss(valid_item).replace("rss", "RSS"),
        rss(valid_item).replace("rss", "rssx"),
        f"<page>{rss(valid_item)}</page>",
    ]


def _macro_payloads() -> list[str | None]:
    def make_payload(*records: object) -> str:
        return json.dumps([{"page": 1}, list(records)])

    valid = {"date": "2019", "value": 4.25}
    return [
        make_payload(
            valid,
            {"date": "2019", "value": 5},
            {"date": "2021", "value": -1e-7},
            {"date": "2020Q1", "value": None},
        ),
        make_payload(valid, {"date": "2018"}, {"date": 2017, "value": 10**20}),
        make_payload(valid),
        make_payload(valid),
        make_payload(valid, {"date": "2018", "value": "4.2"}),
        make_payload(valid, {"date": "2018", "value": True}),
        make_payload(valid, {"date": "2018", "value": [1]}),
        make_payload(valid, {"date": "2018\n", "value": 1}),
        make_payload(valid, {"value": 1}),
        make_payload(valid, 7),
        make_payload(valid, None),
        make_payload({"date": "2019", "value": None}),
        make_payload(),
        make_payload(valid) + " trailing",
        make_payload(valid) + "}",
        make_payload(valid)[:-1],
        json.dumps([{}, valid]),
        json.dumps({"1": [valid]}),
        "",
        None,
    ]


def edge_case_rows() -> dict[str, list[dict]]:
    """Return deterministic edge-case rows, keyed by table name."""
    rng = random.Random(11)
    sectors = [None, "", "Banks", "unknown"]
    macro_responses = [
        {
            "country": country,
            "indicator_code": code,
            "pulled_at": at("2020-03-02 00:00:00")
            + timedelta(minutes=rng.choice([-1, 0, 0, 1, 59, 61, 90_000])),
            "http_status": rng.choice([200] * 6 + [399, 400, None]),
            "payload": payload,
        }
        for country in ("IN", "", "in", "A/B=C")
        for code in (GROWTH, GROWTH, INFLATION, "OTHER")
        for payload in _macro_payloads()
    ]
    feed_pulls = [
        ("FALLS.XA", "2020-04-01 23:59:59"),
        ("FALLS.XA", "2019-12-31 23:59:59"),
        ("", "2020-04-01"),
    ]
    feed_responses = [
        {"ticker": ticker, "pulled_at": at(pulled_at), "payload": payload}
        for ticker, pulled_at in feed_pulls
        for payload in _feed_payloads()
    ]
    readings = [
        (2018, 3.0),
        (2018, 3.0),
        (2018, 6.0),
        (2019, nan),
        (2019, inf),
        (2020, None),
        (2021, -2.0),
    ]
    return {
        "issuers": [
            {"ticker": t, "country": c, "sector": rng.choice(sectors)}
            for t, c in COUNTRIES.items()
        ],
        "watchlists": [
            {"watchlist_id": -1, "tickers": ""},
            {
                "watchlist_id": -2,
                "tickers": ",,",
                "country": "",
                "news_lang": "",
                "news_region": "a b",
            },
            {
                "watchlist_id": -3,
                "tickers": ",".join([*COUNTRIES, *COUNTRIES, "nobody"]),
                "country": "QQ",
            },
            {
                "watchlist_id": -4,
                "tickers": "TWIN.XB,TWIN.XA",
                "start_date": day(100),
                "news_lang": "hi",
            },
            {
                "watchlist_id": -5,
                "tickers": "ONLY-NULL,UNQUOTED",
                "start_date": date(1999, 1, 1),
            },
        ],
        "daily_quotes": _quotes(rng),
        "price_sheets": [
            {"sheet_id": -i, "saved_at": at("2020-01-01"), "csv_text": text}
            for i, text in enumerate(
                [
                    None,
                    "",
                    "Date,A",
                    "Date\n2020-01-01,1",
                    "Date,A\n2020-01-01,\n2020-01-02,n/a\n",
                    "Date,A,B,A,,Date\r\n2020-01-03,1e2,-.5,9,4,5,6\r\n2020-01-01,,,7\r\n"
                    "2020-01-02,1d,0x1F, 3\r\n2020-01-04",
                    "Date,A, A\n2020-01-02,1,2\n2020-01-01,3\n2020-01-02,Infinity,1e999\n2020-02-30,4\n2020-1-5,5\n\n",
                ]
            )
        ],
        "headlines": _headlines(rng),
        "feed_responses": [
            {**row, "response_id": -i} for i, row in enumerate(feed_responses)
        ]
        * 2,
        "macro_responses": [
            {**row, "response_id": -i} for i, row in enumerate(macro_responses)
        ]
        * 2,
        "macro_readings": [
            {
                "country": country,
                "indicator_code": code,
                "obs_year": year,
                "obs_value": value,
            }
            for country, code in (
                ("", GROWTH),
                ("", INFLATION),
                ("in", GROWTH),
                ("A/B=C", GROWTH.lower()),
            )
            for year, value in readings
        ],
    }
