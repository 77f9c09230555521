"""Test feed parsing, news ingestion and recovery of entries from malformed feeds. The malformed feeds are synthetic."""

import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from brinkwatch.plans import ingest, upkeep
from brinkwatch.schemas import LANDING_SCHEMAS
from brinkwatch.settings import Settings
from brinkwatch.sources.salvage import salvage_entries
from brinkwatch.sources.workspace import Workspace
from tests import plain
from tests.odd_rows import rss
from tests.support import (
    assert_same_rows,
    at,
    copy_landing_tables,
    append_landing_file,
    records,
    run_sql_statement,
    table,
    tuples,
)


def as_responses(payloads):
    pull_metadata = {"ticker": "A", "pulled_at": at("2020-01-01")}
    return [
        pull_metadata | {"response_id": response_id, "payload": payload}
        for response_id, payload in enumerate(payloads)
    ]


def assert_matches(df, expected):
    actual = df.toArrow()
    assert expected
    assert_same_rows(actual, pa.Table.from_pylist(expected, actual.schema))


def test_entries_match_strict_xml_parser(spark, odd_dir):
    assert_matches(ingest.feed_entries(spark, odd_dir), plain.feed_entries(odd_dir))


def test_fuzzed_feeds_match_strict_parser(spark, tmp_path):
    rng = random.Random(3)
    item = "<item><title>a &amp; <![CDATA[b]]></title>\n<link>c</link><category domain='d'>e</category></item>"
    valid_feed = rss(item, "<!-- f -->", item)
    payloads = []
    for _ in range(3000):
        start = rng.randrange(len(valid_feed))
        replacement = rng.choice(
            ["", "", "<", ">", "&", "/", " ", "x", '"', "]]>", "</item>", "</rss>"]
        )
        payloads.append(
            valid_feed[:start]
            + replacement
            + valid_feed[start + rng.choice([0, 1, 7, 500]) :]
        )
    append_landing_file(tmp_path, "feed_responses", as_responses(payloads))
    assert_matches(ingest.feed_entries(spark, tmp_path), plain.feed_entries(tmp_path))


def test_news_table_matches_reference_implementation(spark, odd_dir):
    assert_matches(ingest.ingest_news(spark, odd_dir), plain.news(odd_dir))


def test_lookback_start_is_inclusive_and_dropped_entries_count_toward_feed_limit(
    spark, small_dir, tmp_path
):
    pub_dates = [
        "never",
        "29 Mar 2024 23:59:59 GMT",
        "30 Mar 2024 00:00:00 GMT",
        "1 Jan 2030 00:00:00 GMT",
    ]
    payload = rss(
        *(
            f"<item><pubDate>{pub_date}</pubDate></item>"
            for pub_date in [*pub_dates, pub_dates[-1]]
        )
    )
    response = {
        "response_id": 1,
        "ticker": "BRK.B.XA",
        "pulled_at": at("2024-04-01 23:00:00"),
        "payload": payload,
    }
    append_landing_file(tmp_path, "feed_responses", [response])
    copy_landing_tables(small_dir, tmp_path, "lexicon")
    news = ingest.ingest_news(
        spark, tmp_path, settings=Settings(lookback_days=2, feed_limit=4)
    )
    assert tuples(news, "entry_pos", "query", "title", "sentiment") == [
        (3, "BRK", "", 0.0),
        (4, "BRK", "", 0.0),
    ]


def test_source_health_accounts_for_every_response(spark, odd_dir):
    keys_by_group = defaultdict(list)
    for row in plain.distinct_responses(odd_dir, "feed_responses"):
        items = plain.feed_items(row["payload"])
        outcome = (
            "unreadable"
            if items is None
            else "over_limit" if len(items) > 200 else "ok" if items else "empty"
        )
        keys_by_group[
            "news",
            row["pulled_at"].date(),
            "no_payload" if row["payload"] is None else outcome,
        ].append(row["ticker"])
    valid_response_ids = set(
        run_sql_statement(odd_dir, "macro_records")["response_id"].to_pylist()
    )
    for row in plain.distinct_responses(odd_dir, "macro_responses"):
        failure_reason = (
            "http_error" if (row["http_status"] or 400) >= 400 else "unreadable"
        )
        outcome = (
            "no_payload"
            if row["payload"] is None
            else "ok" if row["response_id"] in valid_response_ids else failure_reason
        )
        keys_by_group["macro", row["pulled_at"].date(), outcome].append(row["country"])
    health = ingest.source_health(spark, odd_dir)
    assert tuples(health, *health.columns) == sorted(
        (*group, len(keys), len(set(keys))) for group, keys in keys_by_group.items()
    )


def test_news_merge_deduplicates_stories_and_quarantines_rows_without_links(
    spark, odd_dir, tmp_path
):
    news = plain.news(odd_dir)
    versions_by_story = defaultdict(list)
    for row in sorted(
        news, key=lambda row: (row["pulled_at"], row["response_id"], -row["entry_pos"])
    ):
        versions_by_story[row["ticker"], row["link"]].append(row)
    expected = [
        versions[-1]
        | {
            "first_seen": versions[0]["pulled_at"],
            "last_seen": versions[-1]["pulled_at"],
            "n_responses": len({row["response_id"] for row in versions}),
        }
        for (_, link), versions in versions_by_story.items()
        if link
    ]
    assert_matches(upkeep.merge_news_pulls(spark, odd_dir, tmp_path), expected)
    assert_matches(
        Workspace(spark, tmp_path).unlinked_news.read(),
        [row for row in news if not row["link"]],
    )


def salvage_payloads(spark, *payloads):
    rows = as_responses(payloads)
    return records(
        salvage_entries(table(spark, LANDING_SCHEMAS["feed_responses"], rows * 2)),
        "response_id",
        "entry_pos",
    )


def test_salvage_recovers_entries_for_each_defect_type(spark):
    actual = salvage_payloads(
        spark,
        "<rss><channel><item><title>whole</title><link>a</link></item><item><title>cut</title><link>https://ha",
        rss(
            "<item><title>R&D < 5 &nbsp;&#233;&#x1F680;&bogus;</title><pubDate>6 Mar 2020 18:30 EST</pubDate></item>"
        ),
        '<feed><entry><title type="html"><![CDATA[a <b> &amp;]]> <i>c</i></title><link rel="self" href="no"/>'
        "<link href='b?x&amp;y'/><updated>2021-01-01T00:00:00Z</updated><published>2020-03-06T23:30:00Z</published>"
        "</entry></feed>",
        "<rdf:RDF><items/><item about='c'><title/><link>c</link><dc:date>2020-03-07T05:00:00+05:30</dc:date></item>",
        rss("<item><title>well-formed</title></item>"),
        "<html><title>Slow down</title></html>",
        None,
    )
    published_utc = at("2020-03-06 23:30:00")
    assert [
        (
            row["defect"],
            row["entry_pos"],
            row["title"],
            row["link"],
            row["published_utc"],
        )
        for row in actual
    ] == [
        ("truncated", 1, "whole", "a", None),
        ("truncated", 2, "cut", "", None),
        (
            "ill_formed",
            1,
            "R&D < 5 \N{NO-BREAK SPACE}é\N{ROCKET}&bogus;",
            "",
            published_utc,
        ),
        ("other_format", 1, "a <b> &amp; c", "b?x&y", published_utc),
        ("other_format", 1, "", "c", published_utc),
    ]


@pytest.mark.parametrize(
    "sound, damaged", [("</channel></rss>", ""), ("<channel>", "<channel>&")]
)
def test_salvage_recovers_original_entries_from_corrupted_feeds(
    spark, small_dir, sound, damaged
):
    raw_responses = plain.distinct_responses(small_dir, "feed_responses")
    valid_responses = [row for row in raw_responses if plain.feed_items(row["payload"])]
    corrupted_responses = [
        row | {"payload": row["payload"].replace(sound, damaged)}
        for row in valid_responses
    ]
    recovered = salvage_entries(
        table(spark, LANDING_SCHEMAS["feed_responses"], corrupted_responses)
    ).drop("defect")
    assert_matches(
        recovered,
        [
            entry
            for entry in plain.feed_entries(small_dir)
            if entry["title"] or entry["link"]
        ],
    )


def test_declared_entities_and_nested_tags_parse_to_plain_text(spark, tmp_path):
    doctype = """<!DOCTYPE rss [<!ENTITY co "Acme &amp; Co"><!ENTITY file SYSTEM "file:///etc/hostname">]>"""
    feed_template = "<rss><channel><item><title>{}</title></item></channel></rss>"
    payloads = [
        doctype + feed_template.format("&co; <![CDATA[&co;]]>"),
        feed_template.format(
            "a <b class='x'>bold</b> c<br/> &lt;i&gt; <![CDATA[<u>]]>"
        ),
        doctype + feed_template.format("&file;"),
    ]
    append_landing_file(tmp_path, "feed_responses", as_responses(payloads))
    titles = tuples(ingest.feed_entries(spark, tmp_path), "response_id", "title")
    assert titles == [(0, "Acme & Co &co;"), (1, "a bold c <i> <u>")]


def make_rss_with_titles(*titles, declared=None):
    items = "".join(
        f"<item><title>{title}</title><link>after</link></item>" for title in titles
    )
    return f"{'' if declared is None else f'<!DOCTYPE rss [{declared}]>'}<rss><channel>{items}</channel></rss>"


def titles_by_response(spark, landing_dir, payloads):
    append_landing_file(landing_dir, "feed_responses", as_responses(payloads))
    entries = records(
        ingest.feed_entries(spark, landing_dir), "response_id", "entry_pos"
    )
    actual = defaultdict(list)
    expected = defaultdict(list)
    for rows, grouped in (
        (entries, actual),
        (plain.feed_entries(landing_dir), expected),
    ):
        for row in rows:
            grouped[row["response_id"]].append((row["title"], row["link"]))
    for response_id, payload in sorted(
        enumerate(payloads), key=lambda pair: len(pair[1])
    ):
        assert actual[response_id] == expected[response_id], payload
    return [
        [title for title, _ in actual[response_id]]
        for response_id in range(len(payloads))
    ]


def test_expands_long_and_nested_entities_but_rejects_xml_bombs(spark, tmp_path):
    def make_nested_entity_feed(depth, fanout, base_text):
        declarations = (
            f"<!ENTITY e{level + 1} '{f'&e{level};' * fanout}'>"
            for level in range(depth)
        )
        return make_rss_with_titles(
            f"&e{depth};", declared=f"<!ENTITY e0 '{base_text}'>{''.join(declarations)}"
        )

    (tmp_path / "private.txt").write_text("never read")
    item_entity = "<!ENTITY item '<item><title>made</title></item>'>"
    expected = {
        make_rss_with_titles("&a;", "next", declared=f"<!ENTITY a '{'x' * 201}'>"): [
            "x" * 201,
            "next",
        ],
        make_rss_with_titles("&a;&a;", declared=f"<!ENTITY a '{'long ' * 100_000}'>"): [
            ("long " * 200_000).strip()
        ],
        make_rss_with_titles(
            "&b;", declared='<!ENTITY b "&a;B"><!ENTITY a "A"><!ENTITY a "ignored">'
        ): ["AB"],
        f"<!DOCTYPE rss [{item_entity}]><rss><channel>&item;&item;</channel></rss>": [
            "made",
            "made",
        ],
        make_rss_with_titles(
            "my__nested__title", "a <link>b</link> c", "&lt;!&lt;b>"
        ): ["my__nested__title", "a b c", "<!<b>"],
        make_nested_entity_feed(300, 1, "deep"): ["deep"],
        make_nested_entity_feed(4, 10, "ha"): ["ha" * 10_000],
        make_nested_entity_feed(9, 200, "ha"): [],
        make_nested_entity_feed(9, 200, ""): [],
        make_rss_with_titles("&a;", declared='<!ENTITY a "&b;"><!ENTITY b "&a;">'): [],
        make_rss_with_titles(
            "unused", declared='<!ENTITY a "&a;"><!ENTITY b "<open>">'
        ): ["unused"],
        make_rss_with_titles(
            "&b;",
            declared=f"<!ENTITY a SYSTEM '{tmp_path.as_uri()}/private.txt'><!ENTITY b '&a;'>",
        ): [],
    }
    assert titles_by_response(spark, tmp_path, list(expected)) == list(
        expected.values()
    )


def test_random_entities_and_nested_tags_match_strict_parser(spark, tmp_path):
    rng = random.Random(5)
    fragments = [
        "x",
        " y ",
        "!",
        ">",
        "'",
        "]",
        "é",
        "&amp;",
        "&lt;",
        "&#x3C;i/>",
        "&#38;#60;",
        "&#34;",
    ]
    fragments += [
        "&a;",
        "&b;",
        "&c;",
        "<![CDATA[<b>&a;&lt;]]>",
        "<!-- &z; <i> -->",
        "<?note &z;?>",
        "<br/>",
        "\n",
    ]

    def generate_content(depth, allow_malformed):
        parts = rng.choices(
            fragments + ["<i>", "</i>", "&z;", "<&a;/>"] * allow_malformed,
            k=rng.randint(0, 3),
        )
        if depth and rng.random() < 0.5:
            tag = rng.choice(["b", "link", "title", "item", "channel"])
            attribute = rng.choice(
                ["", "", " k='>'", " k='&gt;&lt;' l='&quot;'", " k='&c;'"]
            )
            parts.insert(
                rng.randint(0, len(parts)),
                f"<{tag}{attribute}>{generate_content(depth - 1, allow_malformed)}</{tag}>",
            )
        return "".join(parts)

    def generate_payload():
        allow_malformed = rng.random() < 0.15
        entities = {name: generate_content(1, allow_malformed) for name in "abc"}
        if not allow_malformed:
            entities = {
                name: re.sub(f"&[a-{name}];", "", value)
                for name, value in entities.items()
            }
        declarations = [
            f'<!ENTITY {name} "{value}">' for name, value in entities.items()
        ]
        declarations += ['<!-- <!ENTITY a "no"> ]> -->', "<!ELEMENT rss ANY>", "\n"]
        return make_rss_with_titles(
            generate_content(2, allow_malformed),
            generate_content(2, False),
            declared="".join(rng.sample(declarations, len(declarations))),
        )

    titles = titles_by_response(
        spark, tmp_path, [generate_payload() for _ in range(2000)]
    )
    assert 0.5 < sum(map(bool, titles)) / len(titles) < 0.95


def test_tag_names_are_case_sensitive_and_root_tag_can_be_nested(spark, tmp_path):
    expected = {
        rss("<item><Title>no</Title><title>yes</title><LINK>no</LINK></item>"): ["yes"],
        rss("<Item><title>no</title></Item>", "<item><TITLE/></item>"): [""],
        rss("<item><Title>mismatched</Title_></item>"): [],
        "<rss><Channel><item><title>no</title></item></Channel></rss>": [],
        make_rss_with_titles("<![CDATA[<Title>]]>&lt;Link> <Title>inner</Title>"): [
            "<Title><Link> inner"
        ],
        make_rss_with_titles("a <rss>b<rss/></rss> <rss v='/>'>c</rss>", "next"): [
            "a b c",
            "next",
        ],
        make_rss_with_titles("&a·b;", declared="<!ENTITY a·b 'dotted'>"): ["dotted"],
    }
    assert titles_by_response(spark, tmp_path, list(expected)) == list(
        expected.values()
    )


def test_prolog_and_trailing_content_validation_matches_strict_parser(spark, tmp_path):
    valid_fragments = [
        "",
        "\n",
        "<!-- </rss> -->",
        "<!---->",
        "<?note?>",
        "<?xml-stylesheet href='a'?>",
    ]
    edge_cases = [
        "<?xml version='1.0'?>",
        "<!DOCTYPE rss>",
        "<![CDATA[]]>",
        "<!-- a -- b -->",
        "<!-- \x01 -->",
        "<? ?>",
    ]
    fragments = [
        *valid_fragments,
        *edge_cases,
        "\f",
        "x",
        "<rss/>",
        "<rss></rss>",
        "<rss>",
        "</rss>",
        "<other/>",
    ]
    payloads = [
        prefix + make_rss_with_titles("t") + suffix
        for prefix in fragments
        for suffix in fragments
    ]
    payloads += [
        make_rss_with_titles("t") + first + second
        for first in fragments
        for second in fragments
    ]
    assert sum(map(bool, titles_by_response(spark, tmp_path, payloads))) == (
        2 * len(valid_fragments) + 2
    ) * len(valid_fragments)


def test_parameter_entities_can_declare_other_entities(spark, tmp_path):
    (tmp_path / "outside.dtd").write_text("<!ENTITY a 'never read'>")
    names_entity = """<!ENTITY % names "<!ENTITY a 'Acme'>">"""
    entity_bomb = "".join(
        f"<!ENTITY % t{level + 1} '{f'&#37;t{level};' * 200}'>" for level in range(9)
    )
    expected = {
        f"{names_entity}%names;": "Acme",
        f"{names_entity}%names;<!ENTITY a 'second'>": "Acme",
        f"{names_entity}<!ENTITY a 'first'>%names;": "first",
        f"{names_entity}<!ENTITY % outer '&#37;names;'>%outer;": "Acme",
        """<!ENTITY % outer "<!ENTITY &#37; inner '<!ENTITY a &#34;deep&#34;>'>">%outer;%inner;""": "deep",
        f"{names_entity}<!-- %names; --><!ENTITY a '&#37;names;'>": "%names;",
        f"<!ENTITY % far SYSTEM '{tmp_path.as_uri()}/outside.dtd'>%far;": None,
        names_entity: None,
        f"{names_entity}%names;<!ENTITY % cut '<!ENTITY b'>%cut;": None,
        f"{names_entity}%names;<!ENTITY % loop '&#37;loop;'>%loop;": None,
        f"{names_entity}%names;<!ENTITY % t0 '<!-- ha -->'>{entity_bomb}%t9;": None,
    }
    append_landing_file(
        tmp_path,
        "feed_responses",
        as_responses(
            make_rss_with_titles("&a;", declared=declarations)
            for declarations in expected
        ),
    )
    actual = dict(tuples(ingest.feed_entries(spark, tmp_path), "response_id", "title"))
    assert [actual.get(response_id) for response_id in range(len(expected))] == list(
        expected.values()
    )


def test_deeply_nested_feed_is_parsed_when_valid_and_salvaged_when_truncated(
    spark, tmp_path
):
    nested_feed = rss(f"<item>{'<x>' * 1001}{'</x>' * 1001}<title>kept</title></item>")
    payloads = [nested_feed, nested_feed.replace("</channel></rss>", "")]
    assert titles_by_response(spark, tmp_path, payloads) == [["kept"], []]
    assert [
        (row["response_id"], row["title"]) for row in salvage_payloads(spark, *payloads)
    ] == [(1, "kept")]


def test_salvage_ignores_tags_inside_source_elements_comments_and_cdata(spark):
    payloads = [
        "<feed><entry><source><title>Feed name</title></source><title>Story</title></entry></feed>",
        "<rss><!-- <item><title>Old</title></item> --><item><title><![CDATA[An <item> &amp; more]]></title></item>",
        "<rss><item><source>Wire<title>Soci&eacute;t&eacute; &bogus;</title><item><title>Next</title></source>",
    ]
    actual = salvage_entries(
        table(spark, LANDING_SCHEMAS["feed_responses"], as_responses(payloads))
    )
    expected = [
        (0, 1, "Story"),
        (1, 1, "An <item> &amp; more"),
        (2, 1, "Société &bogus;"),
        (2, 2, "Next"),
    ]
    assert tuples(actual, "response_id", "entry_pos", "title") == expected


def nested(depth, content):
    return f"{'<b>' * depth}{content}{'</b>' * depth}"


def test_deep_nesting_and_large_attributes_do_not_drop_valid_items(spark, tmp_path):
    many_attributes = " ".join(f"a{i}='{i}'" for i in range(1500))
    inline_image = f"<img src='data:image/png;base64,{'QUJD' * 200_000}'/>"
    expected = {
        make_rss_with_titles(nested(depth, "x<br/>"), "next"): ["x", "next"]
        for depth in (*range(993, 1003), 20_000)
    }
    expected |= {
        f"<rss><channel><item/>{nested(depth, '<br/>')}</channel></rss>": [""]
        for depth in range(996, 1001)
    }
    expected |= {
        make_rss_with_titles("<i>a " * 2000 + "z</i>" * 2000): [
            "a " * 2000 + "z" * 2000
        ],
        make_rss_with_titles(
            "&deep;", declared=f"<!ENTITY deep '{nested(1200, 'declared')}'>"
        ): ["declared"],
        make_rss_with_titles(f"a<i {many_attributes}>b</i>"): ["ab"],
        make_rss_with_titles(f"a{inline_image}b"): ["ab"],
        make_rss_with_titles(f"<i {many_attributes} a7='again'/>"): [],
        make_rss_with_titles(nested(1200, "<i><u></i></u>")): [],
        make_rss_with_titles(nested(1200, "<i></i k='1'>")): [],
        make_rss_with_titles(nested(1200, "<i k='&#0;'/>")): [],
        make_rss_with_titles(nested(1200, "<i k='&z;'/>")): [],
    }
    assert titles_by_response(spark, tmp_path, list(expected)) == list(
        expected.values()
    )


def test_fuzzed_deeply_nested_feeds_match_strict_parser(spark, tmp_path):
    rng = random.Random(7)
    valid_content = """a <i k='v&amp;&#65;' l="w">&lt; <![CDATA[<b>]]><!-- <u> --><title>c</title> <br /></i >\nd"""
    payloads = []
    for _ in range(300):
        start = rng.randrange(len(valid_content))
        replacement = rng.choice(
            [
                "",
                "",
                "<",
                ">",
                "&",
                "/",
                " ",
                "x",
                '"',
                "=",
                "]]>",
                "</i>",
                "<i>",
                " k='x'",
            ]
        )
        mutated_content = (
            valid_content[:start]
            + replacement
            + valid_content[start + rng.choice([0, 1, 7]) :]
        )
        payloads.append(
            rng.choice(
                [
                    make_rss_with_titles(nested(1000, mutated_content)),
                    make_rss_with_titles(mutated_content, nested(1000, "deep")),
                ]
            )
        )
    titles = titles_by_response(spark, tmp_path, payloads)
    assert 0.1 < sum(map(bool, titles)) / len(titles) < 0.9
