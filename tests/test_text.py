"""Tests for text, markup and charset functions. The malformed markup and bytes are synthetic test data."""

from html.entities import html5

from pyspark.sql import functions as F

from newssift.functions.charsets import declared_charset, decode_body
from newssift.functions.markup import html_to_text, xml_to_text
from newssift.functions.text import (
    digest,
    normalize_title,
    build_model_input,
    strip_whitespace,
    summarize,
    words,
)
from tests.support import evaluate_expression, create_df, rows


def test_summarize_truncates_by_code_point_and_always_appends_ellipsis(spark):
    expected = {
        "": "...",
        "short": "short...",
        "📈" * 201: "📈" * 200 + "...",
        None: None,
    }
    assert evaluate_expression(spark, summarize("x"), expected) == expected


def test_model_input_renders_null_as_none_string(spark):
    df = create_df(
        spark, "title string, summary string", [(None, None), ("", "s"), ("t", None)]
    )
    assert rows(df.select(build_model_input())) == [
        ("None. None",),
        (". s",),
        ("t. None",),
    ]


def test_words_tokenizes_into_lowercase_letter_sequences(spark):
    expected = {
        "L’Été2025 d'A-b": ["l", "été", "d", "a", "b"],
        "e\u0301te ½m²": ["e", "te", "m"],
        "İzmir ΟΔΟΣ 東京": ["i\u0307zmir", "οδος", "東京"],
        "12 📈": [],
        None: None,
    }
    assert evaluate_expression(spark, words("x"), expected) == expected


def test_unicode_whitespace_is_collapsed_and_stripped(spark):
    text = "\u00a0\n Big\u2003\tNEWS\u202f"
    assert evaluate_expression(
        spark, F.array(normalize_title("x"), strip_whitespace("x")), [text]
    ) == {text: ["big news", "Big\u2003\tNEWS"]}


def test_digest_distinguishes_nulls_and_field_boundaries(spark):
    pairs = [
        (None, None),
        ("", None),
        (None, ""),
        ("", ""),
        ("-", None),
        ("ab", ""),
        ("a", "b"),
        ("1:a", None),
    ]
    assert create_df(spark, "a string, b string", pairs * 2).select(
        digest("a", "b")
    ).distinct().count() == len(pairs)


def test_html_to_text_strips_markup_and_preserves_text(spark):
    expected = {
        "A &amp; <em>B</em>&#8217;s": "A & B’s",
        " &lt;b&gt; &amp;amp; &nbsp;\n": " <b> &amp; \u00a0\n",
        "<a title=\"a > b\" href='>'>x</a><br/>y<!-- <p> -->z": "xyz",
        "<p l'été>x": "x",
        "1 < 2 <3 R&D &amp &unknown; &1; &;": "1 < 2 <3 R&D &amp &unknown; &1; &;",
        'cut <a href="x>...': "cut ",
        "cut <!-- a > b...": "cut ",
        "&am<b>p;": "&",
        "&#x1F4C8;&#X41;&#0065;&#xFEFF;": "📈AA\ufeff",
        "&#146;&#129;&#0;&#xD800;&#99999999999999999999;&#xFFFFFFFFFFFFFFFFFF;": "’\x81"
        + "\ufffd" * 4,
        "": "",
        None: None,
    }
    assert evaluate_expression(spark, html_to_text(F.col("x")), expected) == expected


def test_every_named_html_entity_is_decoded(spark):
    expected = {
        f"&{name}": characters
        for name, characters in html5.items()
        if name.endswith(";")
    }
    assert evaluate_expression(spark, html_to_text(F.col("x")), expected) == expected


def test_xml_to_text_preserves_cdata_and_unknown_entities(spark):
    expected = {
        "<![CDATA[<p>&amp;]]]>&amp;lt;": "<p>&amp;]&lt;",
        "a<b x='>'>b</b><!-- <![CDATA[ -->c<![CDATA[<!--]]>": "abc<!--",
        "a <b et <i>c</i>": "a <b et c",
        "&#233;&#xA0;&apos;&quot;&gt;": "é\u00a0'\">",
        " R&D &nbsp; &#0; 1 < 2\r\n": " R&D &nbsp; &#0; 1 < 2\r\n",
    }
    assert evaluate_expression(spark, xml_to_text(F.col("x")), expected) == expected


def test_html_to_text_handles_very_long_markup(spark):
    long_tag = "<a " + "x='y' " * 100_000 + ">end"
    many_tags = "<b>&lt;</b>" * 50_000
    assert evaluate_expression(
        spark, html_to_text(F.col("x")), [long_tag, many_tags]
    ) == {long_tag: "end", many_tags: "<" * 50_000}


def test_decode_body_uses_declared_charset(spark):
    latin1_header = "<?xml version='1.0' encoding='ISO-8859-1'?>"
    cp1252_header = '<META content="text/html; charset=Windows-1252">'
    unsupported_header = '<?xml version="1.0" encoding="iso-8859-15"?>'
    padded_header = " " * 1024 + '<meta charset="iso-8859-1">'
    expected = {
        None: ["utf-8", ""],
        b"\xef\xbb\xbf\xc3\xa9\r\n": ["utf-8", "é\r\n"],
        b"a\xffb\xe2\x82": ["utf-8", "a\ufffdb\ufffd"],
        latin1_header.encode() + b"\xe9\x80": ["iso-8859-1", f"{latin1_header}é\x80"],
        cp1252_header.encode()
        + b"\xe9\x80\x81": ["windows-1252", f"{cp1252_header}é€\ufffd"],
        unsupported_header.encode(): ["utf-8", unsupported_header],
        padded_header.encode(): ["utf-8", padded_header],
    }
    charset = declared_charset(F.col("x"))
    assert (
        evaluate_expression(
            spark,
            F.array(charset, decode_body(F.col("x"), charset)),
            expected,
            "binary",
        )
        == expected
    )
