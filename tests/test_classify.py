"""Test the translator and model protocol. HTTP responses are stubbed, so the clients open no connections."""

import io
import json
import time
from dataclasses import replace
from itertools import accumulate
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest
from pyspark.sql import functions as F

from newssift.operators import classify, model_log
from newssift.schemas import GLOSSARY_SCHEMA, MODEL_CALL_SCHEMA
from newssift.services import standins, web
from newssift.services.classifier import (
    Classifier,
    ServiceResponse,
    RetryPolicy,
    call_with_retries,
)
from newssift.services.standins import GlossaryTranslator, TermWeightModel
from newssift.sources.logs import ParquetLog
from tests.support import (
    april_timestamp,
    article,
    articles,
    create_df,
    make_hoax_classifier,
    rows,
)

FAKE = ServiceResponse(200, '{"label": "FAKE"}')
REAL = ServiceResponse(200, '{"label": "REAL"}')
BUSY = ServiceResponse(503, '{"error": "fake model is loading"}')
GARBLED = ServiceResponse(200, '{"score": NaN}')


class ScriptedModel:
    version = "scripted"

    def __init__(self, *script):
        self.script, self.requests = script, []

    def post(self, request, timeout_s):
        self.requests.append((json.loads(request), timeout_s))
        outcome = self.script[(len(self.requests) - 1) % len(self.script)]
        if isinstance(outcome, Exception):
            raise outcome
        return outcome


@pytest.mark.parametrize(
    ("script", "response", "error", "pauses"),
    [
        ([REAL], REAL.body, None, []),
        ([BUSY, FAKE], FAKE.body, None, []),
        ([TimeoutError(), FAKE], FAKE.body, None, [2]),
        ([GARBLED, FAKE], FAKE.body, None, [2]),
        ([BUSY, BUSY], None, "http_error", []),
        ([TimeoutError(), TimeoutError()], None, "no_reply", [2, 2]),
        ([BUSY, ServiceResponse(200, "<html>")], None, "invalid_json", [2]),
    ],
)
def test_model_calls_follow_retry_policy(script, response, error, pauses):
    model, sleep_calls = ScriptedModel(*script), []
    assert call_with_retries(model, 'é "x"', RetryPolicy(sleep=sleep_calls.append)) == (
        response,
        len(script),
        error,
    )
    assert model.requests == [({"text": 'é "x"'}, 15)] * len(script)
    assert sleep_calls == pauses


def test_glossary_translator_replaces_whole_words_in_one_pass():
    translator = GlossaryTranslator(
        {"selon": "according to", "l": "the", "the": "tea", "été": "summer"}
    )
    assert (
        translator.translate("SELON  l’Été2\n<l> selons l²")
        == "according to  the’summer2\n<the> selons the²"
    )


def test_term_weight_model_counts_repeated_words():
    def predict_label(text):
        return json.loads(
            TermWeightModel({"hoax": 2, "audit": -2})
            .post(json.dumps({"text": text}), 1)
            .body
        )["label"]

    assert [
        predict_label("hoax audit"),
        predict_label("Hoax,hoax audit"),
        predict_label("hoaxes"),
    ] == ["REAL", "FAKE", "REAL"]


def test_oversized_word_list_is_rejected(spark, monkeypatch):
    monkeypatch.setattr(standins, "MAX_WORD_LIST", 1)
    with pytest.raises(ValueError, match="at most"):
        standins.build_offline_translator(
            create_df(spark, GLOSSARY_SCHEMA, [("un", "a"), ("le", "the")])
        )


def test_failed_translation_keeps_original_text_without_affecting_other_rows(spark):
    max_length_text = "un " + "x" * 4996
    oversized_text = "un " + "x" * 4997
    texts_df = create_df(
        spark, "text string", [(max_length_text,), (oversized_text,), ("",)]
    )
    translated_df = classify.translate(texts_df, GlossaryTranslator({"un": "a"})).drop(
        "text"
    )
    assert rows(translated_df) == [
        ("a " + "x" * 4996, False),
        (oversized_text, True),
        ("", False),
    ]


def test_call_model_reports_attempt_count(spark):
    responses_df = classify.call_model(
        create_df(spark, "text_en string", [("a",)]), ScriptedModel(BUSY, FAKE)
    )
    assert rows(responses_df) == [("a", FAKE.body, 2, None)]


def test_articles_are_translated_then_classified_and_default_to_real(spark):
    expected_by_title = {
        "Un canular": (True, False),
        "A fake in the echo only": (False, False),
        None: (False, False),
        "hoax".ljust(998): (True, False),
        "hoax".ljust(999): (False, True),
    }
    classified_df = classify.classify(
        articles(spark, [article(title, summary="") for title in expected_by_title]),
        make_hoax_classifier(),
    )
    assert rows(classified_df.select("is_fake", "model_failed")) == list(
        expected_by_title.values()
    )


def test_model_receives_original_text_when_translation_fails():
    model = ScriptedModel(FAKE)
    assert (
        Classifier(GlossaryTranslator({"un": "a"}), model).answer("un " * 2000).response
        == FAKE.body
    )
    assert model.requests == [({"text": "un " * 2000}, 15)]


def test_duplicates_and_filters_do_not_trigger_extra_model_calls(spark, tmp_path):
    classifier = make_hoax_classifier(tmp_path / "log")
    classified_df = classify.classify(
        articles(spark, [article("hoax", summary="s")] * 50).coalesce(1), classifier
    )
    assert (
        len(rows(classified_df.filter(F.col("is_fake") & ~F.col("model_failed")))) == 50
    )
    assert classifier.model.asked() == ["hoax. s"]


def test_model_calls_respect_concurrency_limit(spark, tmp_path):
    log_path = tmp_path / "times"

    class SlowModel:
        version = "slow"

        def post(self, request, timeout_s):
            start = time.monotonic()
            time.sleep(0.02)
            with log_path.open("a") as log_file:
                log_file.write(f"[{start}, 1]\n[{time.monotonic()}, -1]\n")
            return FAKE

    classifier = replace(
        make_hoax_classifier(), model=SlowModel(), max_concurrent_calls=3
    )
    df = articles(spark, [article(f"title {n % 60}") for n in range(240)])
    assert rows(classify.classify(df, classifier).select("is_fake")) == [(True,)] * 240
    events = sorted(map(json.loads, log_path.read_text().splitlines()))
    assert len(events) == 2 * 60
    assert max(accumulate(delta for _, delta in events)) <= 3


def test_interrupted_run_resumes_without_repeating_persisted_calls(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(classify, "TEXTS_PER_CALLER_AND_WAVE", 5)
    classifier = replace(make_hoax_classifier(tmp_path / "log"), max_concurrent_calls=2)
    df = articles(spark, [article(f"hoax {n}", summary="") for n in range(30)])
    original_append = ParquetLog.append
    should_succeed = iter([True, True, False])

    def append_or_interrupt(log, responses_df):
        if not next(should_succeed, True):
            raise InterruptedError
        original_append(log, responses_df)

    monkeypatch.setattr(ParquetLog, "append", append_or_interrupt)
    with pytest.raises(InterruptedError):
        classify.classify(df, classifier, str(tmp_path / "memory"))
    assert 0 < len(classifier.model.asked()) < 30
    assert (
        rows(
            classify.classify(df, classifier, str(tmp_path / "memory")).select(
                "is_fake"
            )
        )
        == [(True,)] * 30
    )
    assert classifier.model.asked() == sorted(f"hoax {n}. " for n in range(30))


def test_http_clients_post_json_over_persistent_connections(monkeypatch):
    sent_requests, connected_hosts = [], []

    class StubConnection:
        def __init__(self, host, timeout):
            self.host = host
            self.timeout = timeout
            self.uses = 0
            connected_hosts.append(host)

        def request(self, method, path, body, headers):
            self.uses += 1
            if self.uses == 3:
                raise ConnectionResetError
            sent_requests.append(
                (method, path, headers["Content-Type"], json.loads(body), self.timeout)
            )

        def getresponse(self):
            status, body = (
                (503, b"later")
                if "down" in self.host
                else (200, b'{"translatedText": "wheat"}')
            )
            return addinfourl(io.BytesIO(body), {}, self.host, status)

        def close(self):
            pass

    monkeypatch.setattr(web, "HTTPSConnection", StubConnection)
    translator = web.HttpTranslator("https://translator.example/v1?a=b")
    assert [translator.translate("blé") for _ in range(4)] == [
        "wheat"
    ] * 4 and connected_hosts == ["translator.example"] * 2
    assert web.HttpModel("https://down.example/").post('{"text": "a"}', 7) == (
        503,
        "later",
    )
    assert sent_requests[3:] == [
        (
            "POST",
            "/v1?a=b",
            "application/json",
            {"q": "blé", "source": "auto", "target": "en"},
            15,
        ),
        ("POST", "/", "application/json", {"text": "a"}, 7),
    ]
    with pytest.raises(OSError, match="503"):
        web.HttpTranslator("https://down.example").translate("blé")


def test_download_returns_error_status_and_rejects_file_urls(monkeypatch):
    def raise_http_error(request, timeout):
        raise HTTPError(request.full_url, 503, "down", {}, io.BytesIO(b"later"))

    monkeypatch.setattr(web, "urlopen", raise_http_error)
    assert web.download("https://down.example") == (503, b"later")
    assert web.download("file:///made/up") == (None, None)


def make_call_log(spark, calls):
    """Build a model call log DataFrame in which every call appears twice."""
    records = [
        (
            request_id,
            attempt,
            april_timestamp(hour * 3600),
            "Daily",
            f"t{request_id}",
            status,
            5,
            body,
        )
        for request_id, attempt, hour, (status, body) in calls
    ]
    return create_df(spark, MODEL_CALL_SCHEMA, records * 2)


def test_logged_request_outcomes_follow_retry_policy(spark):
    no_response = (None, None)
    scripts = [
        {1: REAL, 2: FAKE},
        {2: FAKE},
        {1: BUSY},
        {1: BUSY, 2: no_response, 3: FAKE},
        {2: BUSY},
        {2: (200, None)},
    ]
    calls_df = make_call_log(
        spark,
        [
            (n, attempt, 0, response)
            for n, script in enumerate(scripts)
            for attempt, response in script.items()
        ],
    )
    assert sorted(rows(model_log.resolve_request_outcomes(calls_df))) == [
        (0, 1, REAL.body, None, False),
        (1, 2, FAKE.body, None, True),
        (2, 2, None, "no_reply", False),
        (3, 2, None, "no_reply", False),
        (4, 2, None, "http_error", False),
        (5, 2, None, "invalid_json", False),
    ]
    assert sorted(rows(model_log.find_failed_articles(calls_df))) == [
        ("Daily", f"t{n}") for n in (2, 3, 4, 5)
    ]


def test_outages_merge_adjacent_windows_where_most_calls_failed(spark):
    calls = [
        (1, 1, 5, BUSY),
        (1, 2, 6, BUSY),
        (2, 1, 18, GARBLED),
        (3, 1, 24, BUSY),
        (4, 1, 24, REAL),
    ]
    assert sorted(rows(model_log.detect_outages(make_call_log(spark, calls)))) == [
        (april_timestamp(0), april_timestamp(12 * 3600), 2, 2, 1),
        (april_timestamp(18 * 3600), april_timestamp(24 * 3600), 1, 1, 1),
    ]
