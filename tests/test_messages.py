"""Tests for message serialization and model response parsing. The malformed JSON is synthetic."""

import json

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newssift.functions.strict_json import is_valid_json
from newssift.functions.verdicts import is_flagged, read_verdict
from newssift.operators.messages import decode_messages, encode_messages
from newssift.schemas import ARTICLE_SCHEMA, ARTICLE_FIELDS
from tests.support import evaluate_expression, create_df, rows

INVALID_JSON = [
    None,
    "",
    " ",
    "ping",
    '{"a": 1',
    '{"a": 1} x',
    "{}{}",
    "{}}}",
    '{},"b":{}',
    "{'a': 1}",
    '{"a": NaN}',
]
INVALID_JSON += [
    '{"a": 01}',
    '{"a": 1,}',
    '{"title": "a\t}',
    '{"a": "\\q"}',
    "1 2",
    "\ufeff{}",
]
INVALID_JSON += [
    '{"a": 1, 2: 3}',
    '{"a": 1.}',
    '{"a": [1 2]}',
    '{"title":"a"},"newssift.closing":null}} junk',
]


def decoded(spark, values, *columns):
    return rows(
        decode_messages(
            create_df(spark, "value binary", [(value,) for value in values])
        ).select(*columns)
    )


@given(st.lists(st.tuples(*[st.none() | st.text()] * 5), min_size=20))
def test_articles_round_trip_through_message_encoding(spark, articles):
    encoded_df = encode_messages(create_df(spark, ARTICLE_SCHEMA, articles))
    assert [json.loads(value) for (value,) in rows(encoded_df)] == [
        dict(zip(ARTICLE_FIELDS, row)) for row in articles
    ]
    assert rows(decode_messages(encoded_df).select(*ARTICLE_FIELDS)) == articles


def test_decodes_fields_by_exact_top_level_key(spark):
    expected_titles = {
        b"{}": None,
        b' {"title": " a\\u00e9 "}\n': " aé ",
        b'{"Title": "a", "extra": {"title": "b"}}': None,
        b'{"title": "a", "title": "b"}': "b",
        b'{"title": "a", "title": null}': None,
        b'{"title": 12}': "12",
        b'{"title": 1e400}': "1e400",
        b'{"a": "\\" 1", "title": 12345678.9}': "12345678.9",
        b'{"title": [-0.1000000000000000001, "2.50", {"1": 1E+2}]}': '[-0.1000000000000000001,"2.50",{"1":1E+2}]',
        b'{"title": "a \\": 1.50", "score": 1.50}': 'a ": 1.50',
        b'{"title": {"a": [true, null]}}': '{"a":[true,null]}',
        b'{"title": "a\xffb"}': "a\ufffdb",
    }
    assert decoded(spark, expected_titles, "title", "malformed") == [
        (title, False) for title in expected_titles.values()
    ]


def test_non_object_value_decodes_as_malformed_with_null_fields(spark):
    values = [
        None if text is None else text.encode()
        for text in [*INVALID_JSON, "null", "7", '""', '[{"title": "a"}]']
    ]
    assert decoded(spark, values, *ARTICLE_FIELDS, "malformed") == [
        (None,) * 5 + (True,)
    ] * len(values)


def test_json_validation_rejects_envelope_injection(spark):
    sentinel_keys = ['"~"', '"\\u007e"', '"\\u007E"']
    expected = {f"1,{key}:null}}}} junk": False for key in sentinel_keys} | {
        f"{{{key}: {key}}}": True for key in sentinel_keys
    }
    assert evaluate_expression(spark, is_valid_json(F.col("x")), expected) == expected


def test_json_validation_matches_python_on_all_substrings_and_deletions(spark):
    def is_parseable(text):
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    document = '{"a": [1, -2.5e3, {"b": "c\\"\\u00e9"}], "d": null, "e": [true, []]}'
    spans = [
        (start, end)
        for start in range(len(document))
        for end in range(start, len(document) + 1)
    ]
    texts = {document[start:end] for start, end in spans} | {
        document[:start] + document[end:] for start, end in spans
    }
    assert evaluate_expression(spark, is_valid_json(F.col("x")), texts) == {
        text: is_parseable(text) for text in texts
    }


def test_verdict_matches_fake_except_in_top_level_keys_and_echoed_input(spark):
    fake = [
        '{"label": "FAKE"}',
        '{"label": "not fake"}',
        '{"scores": {"fake": 0.01}}',
        '["FAKE"]',
        '"fake"',
    ]
    fake += [
        '[{"text": "fake"}]',
        '{"label": "F\\u0041KE"}',
        ' {"Text": "fake"}',
        '{"a": "\\\\fake"}',
        '["\\\\fake"]',
    ]
    real = [
        '{"text": "fake", "label": "REAL"}',
        '{"fake": true}',
        '{"label": null}',
        "{}",
        "null",
        "0",
        '["fa", "ke"]',
    ]
    real += [
        '{"a": ["\\fake", "\\u001fake", "\\ud83d\\ude0fake", "😏ake"]}',
        '{"\\u0074ext": {"fake": 1}}',
    ]
    expected = (
        dict.fromkeys(fake, True)
        | dict.fromkeys(real, False)
        | dict.fromkeys(INVALID_JSON)
    )
    assert evaluate_expression(spark, read_verdict("x"), expected) == expected
    assert evaluate_expression(spark, is_flagged("x"), expected) == {
        response: bool(verdict) for response, verdict in expected.items()
    }
