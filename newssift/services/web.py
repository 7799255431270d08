"""HTTP clients for the translation service, the model service and feeds."""

import json
import threading
from collections.abc import Callable
from dataclasses import dataclass, field
from http.client import HTTPConnection, HTTPException, HTTPSConnection
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from newssift.services.classifier import HTTP_OK, ServiceResponse

# Posts a JSON payload to a URL, with a timeout in seconds. It is pickled to the executors.
Transport = Callable[[str, str, float], ServiceResponse]


class KeepAliveTransport:
    """A transport that keeps one persistent connection per thread and host."""

    def __init__(self) -> None:
        self._of_thread = threading.local()

    def __reduce__(self) -> tuple:
        return type(self), ()

    def __call__(self, url: str, payload: str, timeout_s: float) -> ServiceResponse:
        """Post the payload. If the server has closed the cached connection, reconnect and retry once."""
        request, idle_connections = _build_http_request(url), vars(self._of_thread)
        origin = f"{request.type}://{request.host}"
        cached_connection = idle_connections.pop(origin, None)
        connection_cls = HTTPSConnection if request.type == "https" else HTTPConnection
        connection = cached_connection or connection_cls(
            request.host, timeout=timeout_s
        )
        try:
            connection.request(
                "POST",
                request.selector,
                payload.encode(),
                {"Content-Type": "application/json"},
            )
            http_response = connection.getresponse()
            response = ServiceResponse(
                http_response.status, http_response.read().decode(errors="replace")
            )
        except Exception as error:
            connection.close()
            if cached_connection and isinstance(error, ConnectionError):
                return self(url, payload, timeout_s)
            raise
        idle_connections[origin] = connection
        return response


@dataclass(frozen=True)
class HttpModel:
    """Client for a model's JSON endpoint. Update ``release`` when the model deployed at the URL changes."""

    url: str
    release: str = ""
    transport: Transport = field(default_factory=KeepAliveTransport)

    @property
    def version(self) -> str:
        """The URL and release, identifying which model produced a result."""
        return f"{self.url} {self.release}"

    def post(self, request: str, timeout_s: float) -> ServiceResponse:
        """Send one request."""
        return self.transport(self.url, request, timeout_s)


@dataclass(frozen=True)
class HttpTranslator:
    """Client for a service that accepts ``q``, ``source`` and ``target`` and returns ``translatedText``."""

    url: str
    release: str = ""
    timeout_s: float = 15.0
    transport: Transport = field(default_factory=KeepAliveTransport)

    @property
    def version(self) -> str:
        """The URL and release, identifying which translator produced a result."""
        return f"{self.url} {self.release}"

    def translate(self, text: str) -> str:
        """Translate to English, letting the service detect the source language."""
        response = self.transport(
            self.url,
            json.dumps({"q": text, "source": "auto", "target": "en"}),
            self.timeout_s,
        )
        if response.status != HTTP_OK:
            raise OSError(f"the translator answered with status {response.status}")
        return json.loads(response.body)["translatedText"]


class FeedResponse(NamedTuple):
    """The HTTP status and body returned by a feed. Both are None if there was no response."""

    http_status: int | None
    body: bytes | None


def download(url: str, timeout_s: float = 10.0) -> FeedResponse:
    """Fetch a feed's response body, regardless of HTTP status."""
    try:
        try:
            response = urlopen(_build_http_request(url), timeout=timeout_s)
        except HTTPError as http_error:
            response = http_error
        with response:
            return FeedResponse(response.status, response.read())
    except (OSError, HTTPException, ValueError):
        return FeedResponse(None, None)


def _build_http_request(url: str) -> Request:
    # URLs come from input data, so allow only HTTP(S) to prevent access to an executor's local files.
    if (request := Request(url)).type not in ("http", "https"):
        raise ValueError(f"{url} is no web address")
    return request
