"""Tests for article extraction from synthetic response bodies, many of them deliberately malformed."""

import json
import random

from newssift.operators.extract import decode_payloads, extract_articles
from newssift.operators.formats import FORMATS, FrontPageFormat
from newssift.operators.freshness import compute_feed_health, find_fetch_gaps
from newssift.schemas import FEED_SCHEMA, PAYLOAD_SCHEMA
from tests import plain_extractors as plain
from tests.support import create_df, rows, utc

FETCHED_AT = "2025-03-09T02:30:00.000120"


def extract_article_fields(
    spark, kind, bodies, fields=("title",), limit=30, formats=FORMATS
):
    """Map each body to the selected fields of its articles, ordered by item position."""
    bodies = list(bodies)
    feeds = create_df(
        spark, FEED_SCHEMA, [(1, "Daily", kind, "https://daily.example", limit)]
    )
    payloads = create_df(
        spark,
        PAYLOAD_SCHEMA,
        [(n, 1, utc(FETCHED_AT), 500, body.encode()) for n, body in enumerate(bodies)],
    )
    articles = extract_articles(decode_payloads(payloads, feeds), formats).select(
        "payload_id", "item_pos", *fields
    )
    fields_by_body = {body: [] for body in bodies}
    for payload_id, position, *values in sorted(rows(articles)):
        assert position == len(fields_by_body[bodies[payload_id]])
        fields_by_body[bodies[payload_id]].append(
            values[0] if len(values) == 1 else tuple(values)
        )
    return fields_by_body


def test_extracts_article_from_rss_item(spark):
    body = """<?xml version="1.0" encoding="UTF-8"?>
        <rss version="2.0"><channel><title>Daily</title>
            <item>
                <title>Le blé monte</title>
                <description>Un résumé très court</description>
                <pubDate>Mon, 01 Jan 2024 12:00:00 +0000</pubDate>
            </item>
        </channel></rss>"""
    date = "2024-01-01T12:00:00+00:00"
    assert extract_article_fields(
        spark,
        "rss",
        [body],
        ["source", "title", "summary", "event_date", "publish_date"],
    ) == {body: [("Daily", "Le blé monte", "Un résumé très court...", date, date)]}


def test_rss_distinguishes_missing_from_empty_elements(spark):
    expected = {
        "<item/><item></item>": [("", "", FETCHED_AT)] * 2,
        "<item><description/><pubDate>soon</pubDate></item>": [("", "...", FETCHED_AT)],
        "<item><title> a </title><description></description></item>": [
            (" a ", "...", FETCHED_AT)
        ],
        "<item><description><![CDATA[<p>x</p>]]></description></item>": [
            ("", "<p>x</p>...", FETCHED_AT)
        ],
        f"<item><description>{'&#128200;' * 201}</description></item>": [
            ("", "📈" * 200 + "...", FETCHED_AT)
        ],
    }
    assert (
        extract_article_fields(
            spark, "rss", expected, ["title", "summary", "event_date"]
        )
        == expected
    )


def test_rss_items_are_found_at_any_depth_but_not_in_comments_or_cdata(spark):
    def make_item(title):
        return f"<item><title>{title}</title></item>"

    expected = {
        f"<rdf:RDF><items/>{make_item('a')}<x><y>{make_item('b')}</y></x></rdf:RDF>": [
            "a",
            "b",
        ],
        f"<!-- {make_item('no')} -->{make_item('a')}<![CDATA[{make_item('no')}]]>": [
            "a"
        ],
        "<item><description><![CDATA[<title>no</title></item>]]></description><title>a</title></item>": [
            "a"
        ],
        "<item a='>'><media:title>no</media:title><title x='1'>a <i>b</i></title><title>no</title></item >": [
            "a b"
        ],
        f"<item><item></item><title>outer</title></item>{make_item('a')}": [
            "outer",
            "",
            "a",
        ],
        f"{make_item('R&D')}{make_item('R&D')}<item><title>cut</title>": ["R&D", "R&D"],
        f"{make_item('a')}<!-- {make_item('cut')}": ["a"],
        f"<?pi {make_item('no')} ?><item><title>a<?pi </title> ?></title></item>": [
            "a"
        ],
        f"</item>{make_item('a<title>b<title/></title>c')}</item>{make_item('d')}": [
            "abc",
            "d",
        ],
        "<item>" * 20_000 + make_item("a"): ["a"],
        "<item " * 200_000 + make_item("a"): ["a"],
        "<feed><entry><title>Atom</title></entry></feed>": [],
        "": [],
    }
    assert extract_article_fields(spark, "rss", expected) == expected


def test_rss_handles_deeply_nested_items_and_titles(spark):
    nested_items = (
        "".join(f"<item><title>{n}</title>" for n in range(50)) + "</item>" * 50
    )
    nested_titles = "<item>" + "<title>a" * 5000 + "b</title>" * 5000 + "no</item>"
    expected = {
        nested_items: list(map(str, range(50))),
        nested_titles: ["a" * 5000 + "b" * 5000],
    }
    assert extract_article_fields(spark, "rss", expected, limit=60) == expected


def test_rss_matches_reference_parser_on_random_feeds(spark):
    rng = random.Random(8)
    tags = ["item", "item", "items", "title", "media:title", "description", "b"]
    texts = [
        "a",
        " é ",
        ">",
        "R&D",
        "&amp;lt;",
        "&#x41;",
        "<![CDATA[<title>&amp;</item>]]>",
        "<!-- <item/> -->",
    ]
    texts.append("<?pi <item/> ?>")

    def generate_node(depth):
        if depth == 0 or rng.random() < 0.4:
            return rng.choice(texts)
        tag = rng.choice(tags)
        attributes = rng.choice(["", " ", ' x="a>b"', " y='/'"])
        content = "".join(generate_node(depth - 1) for _ in range(rng.randrange(4)))
        return (
            f"<{tag}{attributes}/>"
            if rng.random() < 0.1
            else f"<{tag}{attributes}>{content}</{tag}>"
        )

    full_bodies = [
        f"<rss>{generate_node(5)}{generate_node(5)}{generate_node(5)}</rss>"
        for _ in range(1000)
    ]
    bodies = {*full_bodies, *(body[: rng.randrange(len(body))] for body in full_bodies)}
    expected = {
        body: [article[:2] for article in plain.rss_articles(body, 5, "", "")]
        for body in bodies
    }
    assert (
        extract_article_fields(spark, "rss", expected, ["title", "summary"], limit=5)
        == expected
    )


def test_strips_html_from_wordpress_posts(spark):
    post = {
        "date": "hier",
        "title": {"rendered": "A &amp; <em>B</em>"},
        "excerpt": {"rendered": f"<p>{'é' * 300}</p>"},
    }
    expected = {
        json.dumps([post]): [("A & B", "é" * 200 + "...", "hier")],
        '[{}, {"title": {}, "date": null}]': [
            ("", "...", FETCHED_AT),
            ("", "...", None),
        ],
        '[{"title": 1, "title": {"rendered": " a\\n"}}]': [(" a\n", "...", FETCHED_AT)],
    }
    assert (
        extract_article_fields(
            spark, "wp", expected, ["title", "summary", "event_date"]
        )
        == expected
    )


def test_malformed_post_invalidates_payload_unless_beyond_item_limit(spark):
    malformed_posts = [
        "null",
        "1",
        '"{}"',
        "[]",
        '{"title": null}',
        '{"excerpt": "{}"}',
        '{"title": {"rendered": null}}',
    ]
    malformed_posts.append('{"excerpt": {"rendered": 5}}')
    expected = {f"[{{}}, {post}]": [] for post in malformed_posts} | {
        f"[{{}}, {{}}, {post}]": ["", ""] for post in malformed_posts
    }
    expected |= dict.fromkeys(
        ['{"title": {"rendered": "Error"}}', "[{}, {}, {", "[{}] x", "[]", "null", ""],
        [],
    )
    expected['[{}],"newssift.closing":null}} junk'] = []
    assert extract_article_fields(spark, "wp", expected, limit=2) == expected


def test_html_extracts_first_heading_of_each_article(spark):
    default_title = "Titre indisponible"
    expected = {
        "<article><h4>&nbsp;A <b>B</b><!-- x --> </h4><h3>C</h3></article>": ["A B"],
        "<h3>no</h3><ARTICLE CLASS=x><h2>no</h2></ARTICLE><h3>no</h3><article><H3></H3></article>": [
            default_title,
            "",
        ],
        "<article><article><h3>in</h3></article><h3>out</h3></article>": ["in", "in"],
        "<article><article></article><h3>out</h3></article>": ["out", default_title],
        "<div><article><p></div><h3>no</h3><article></span></br><h3>a<br>b</article>no": [
            default_title,
            "ab",
        ],
        "<script>'<article>'</script><!-- <article> --><a title='<article>'><article><h3>cut <b": [
            "cut"
        ],
        "<articles><h3>no</h3></articles><article": [],
        "<article data-url=/a/b/><h3>T</h3></article>": ["T"],
        "<article><h3 data-u=/x/>T</h3></article>": ["T"],
        '<script src=/js/>"<article><h3>no</h3></article>"</script><article><h3>T</h3></article>': [
            "T"
        ],
        "<article><h3>&eacutet&#233 &amp &notit; &#x41 R&D &euro</h3></article>": [
            "été & ¬it; A R&D &euro"
        ],
    }
    assert extract_article_fields(spark, "html", expected) == expected


def test_html_matches_reference_parser_on_random_pages(spark):
    rng = random.Random(9)
    fragments = "<article> </article> <article/> <h3> </h3> <h4> </H4> <div> </div> <p> </p> <br> a &amp; &nbsp;".split()
    fragments += ['<ARTICLE a="x>y">', "<!-- <h3>c</h3> -->", " 1 < 2"]
    fragments += [
        "<article u=/a/>",
        "<h3 u=/x/>",
        "<h4 u=x />",
        "<div a='/'/>",
        "<script src=/js/>'<article>'</script>",
    ]
    fragments += ["&eacute ", "&#233 ", "&notit;", "R&D "]
    bodies = {"".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(2000)}
    expected = {
        body: [article[0] for article in plain.page_articles(body, 4, "", "")]
        for body in bodies
    }
    assert extract_article_fields(spark, "html", expected, limit=4) == expected


def test_supports_custom_front_page_format(spark):
    body = "<article><h3>no</h3><h1>A</h1></article><article></article>"
    page_format = FrontPageFormat("blog", ("h1",), "Untitled", "From %s")
    assert extract_article_fields(
        spark,
        "blog",
        [body],
        ["title", "summary", "publish_date"],
        formats=[page_format],
    ) == {
        body: [("A", "From Daily", FETCHED_AT), ("Untitled", "From Daily", FETCHED_AT)]
    }


def test_feed_health_handles_item_limits_failures_and_unfetched_feeds(spark):
    feed_configs = [("rss", 2), ("html", 2), ("rss", -1), ("atom", 5), ("wp", 5)]
    feeds = create_df(
        spark,
        FEED_SCHEMA,
        [(n, "Daily", kind, "", limit) for n, (kind, limit) in enumerate(feed_configs)],
    )
    body = b"<item/><article></article>" * 3
    early = utc("2025-04-08")
    late = utc("2025-04-09")
    fetches = [
        (0, early, 503, body),
        (0, late, None, None),
        *((feed_id, late, 200, body) for feed_id in (1, 2, 3, 99)),
    ]
    payloads = create_df(
        spark, PAYLOAD_SCHEMA, [(n, *fetch) for n, fetch in enumerate(fetches)]
    )
    assert sorted(
        rows(compute_feed_health(feeds, payloads).drop("source", "kind"))
    ) == [
        (0, 2, 2, 1, 2, 1, early),
        (1, 1, 0, 0, 2, 1, late),
        (2, 1, 0, 1, 0, 0, None),
        (3, 1, 0, 1, 0, 0, None),
        (4, 0, 0, 0, 0, 0, None),
    ]


def test_fetch_gaps_use_time_range_of_all_feeds(spark):
    def make_timestamp(hour):
        return utc(f"2025-04-{8 + hour // 24:02}T{hour % 24:02}:00")

    feeds = create_df(spark, FEED_SCHEMA, [(n, "Daily", "rss", "", 30) for n in (1, 2)])
    fetches = [
        (99, make_timestamp(0), 200, b"x"),
        (1, make_timestamp(6), 200, b"x"),
        (1, make_timestamp(11), 200, b"x"),
        (1, make_timestamp(12), 200, b""),
    ]
    payloads = create_df(
        spark,
        PAYLOAD_SCHEMA,
        [
            (n, *fetch)
            for n, fetch in enumerate([*fetches, (1, make_timestamp(18), 503, b"x")])
        ],
    )
    expected_gaps = [
        (1, make_timestamp(0), make_timestamp(6), 1),
        (1, make_timestamp(12), make_timestamp(24), 2),
        (2, make_timestamp(0), make_timestamp(24), 4),
    ]
    assert sorted(rows(find_fetch_gaps(feeds, payloads))) == expected_gaps
    assert rows(find_fetch_gaps(feeds, payloads.limit(0))) == []
