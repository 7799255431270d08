"""Translate and classify a single text. Spark tasks call this for each text in their partition."""

import json
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, Protocol

HTTP_OK = 200

# Error codes for a failed attempt.
NO_REPLY = "no_reply"
HTTP_ERROR = "http_error"
INVALID_JSON = "invalid_json"


class ServiceResponse(NamedTuple):
    """The HTTP status and body returned by a service."""

    status: int
    body: str


class Translator(Protocol):
    """Translates text to English. Instances are pickled to the executors and must be thread-safe."""

    version: str

    def translate(self, text: str) -> str:
        """Return the English translation. May raise any exception."""


class Model(Protocol):
    """Classifies English text. Instances are pickled to the executors and must be thread-safe."""

    version: str

    def post(self, request: str, timeout_s: float) -> ServiceResponse:
        """Send one JSON request. May raise any exception."""


class ModelResult(NamedTuple):
    """The outcome of all attempts for one text. Exactly one of ``response`` and ``error`` is None."""

    response: str | None
    attempts: int
    error: str | None


class CallRecord(NamedTuple):
    """The log record for one attempt.

    ``called_at`` is the start time in epoch microseconds. ``http_status`` is None if there was no response.
    """

    called_at: int
    http_status: int | None
    latency_ms: int
    body: str | None


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum attempts, timeout and retry delay for model calls."""

    attempts: int = 2
    timeout_s: float = 15.0
    pause_s: float = 2.0
    sleep: Callable[[float], None] = time.sleep


@dataclass(frozen=True)
class Classifier:
    """Combines a translator and a model. ``max_concurrent_calls`` limits calls to them across the cluster."""

    translator: Translator
    model: Model
    retry: RetryPolicy = RetryPolicy()
    max_concurrent_calls: int | None = None

    @property
    def version(self) -> str:
        """The combined translator and model version. A change invalidates earlier results."""
        return json.dumps([self.translator.version, self.model.version])

    def answer(self, text: str, calls: list[CallRecord] | None = None) -> ModelResult:
        """Classify the translated text, or the original if translation fails. Append each attempt to ``calls``."""
        translation = try_translate(self.translator, text)
        return call_with_retries(
            self.model, text if translation is None else translation, self.retry, calls
        )


def try_translate(translator: Translator, text: str) -> str | None:
    """Return the translation, or None if the translator raises an exception."""
    try:
        return translator.translate(text)
    except Exception:
        return None


def call_with_retries(
    model: Model,
    text: str,
    retry: RetryPolicy = RetryPolicy(),
    calls: list[CallRecord] | None = None,
) -> ModelResult:
    """Call the model until it returns a valid JSON response or all attempts are exhausted.

    An HTTP error shows that the model is reachable, so it is retried immediately. Other failures incur the retry delay.
    """
    # Serializing just the string is several times faster than serializing a dict.
    request = f'{{"text": {json.dumps(text)}}}'
    error = NO_REPLY
    for attempt in range(1, retry.attempts + 1):
        call = _attempt(model, request, retry.timeout_s)
        if calls is not None:
            calls.append(call)
        if (error := _get_call_error(call)) is None:
            return ModelResult(call.body, attempt, None)
        if error != HTTP_ERROR:
            retry.sleep(retry.pause_s)
    return ModelResult(None, retry.attempts, error)


def _attempt(model: Model, request: str, timeout_s: float) -> CallRecord:
    start_ns = time.time_ns()
    try:
        status, body = model.post(request, timeout_s)
    except Exception:
        status = body = None
    return CallRecord(
        start_ns // 1000, status, (time.time_ns() - start_ns) // 1_000_000, body
    )


def _get_call_error(call: CallRecord) -> str | None:
    if call.http_status != HTTP_OK:
        return NO_REPLY if call.http_status is None else HTTP_ERROR
    return None if _is_json(call.body) else INVALID_JSON


def _is_json(body: str | None) -> bool:
    try:
        # NaN and Infinity are not valid JSON, and int() rejects them. Set parse_constant only when needed, because any
        # custom option makes json.loads build a new decoder per call.
        may_contain_non_finite = "NaN" in body or "Infinity" in body
        json.loads(body, parse_constant=int if may_contain_non_finite else None)
    except (TypeError, ValueError, RecursionError):
        return False
    return True
