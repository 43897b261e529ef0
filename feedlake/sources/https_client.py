"""Per-task HTTPS client for a provider API."""

from __future__ import annotations

import email.utils
import http.client
import os
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote

# Both providers accept the API key in this header.
KEY_HEADER = "x-apisports-key"

REDACTED = "[redacted]"
# Cap Retry-After delays so that a provider cannot stall the task.
MAX_WAIT_SECONDS = 120.0


@dataclass(frozen=True)
class Provider:
    """Connection settings for a provider API.

    ``key_variable`` names the executor environment variable that holds the API key. Only the name is
    serialized with the job, so the key never appears in query plans, logs or tables.
    ``key_parameter`` is set if the provider also requires the key in the query string.
    ``pause_seconds`` is the delay before each request; ``retry_seconds`` is the backoff before a batch of retries.
    """

    name: str
    host: str | None
    key_variable: str
    key_parameter: str | None = None
    timeout_seconds: float = 30.0
    pause_seconds: float = 0.0
    retry_seconds: float = 2.0
    connect: Callable[..., http.client.HTTPConnection] = http.client.HTTPSConnection


class Client:
    """Client that sends requests sequentially over a keep-alive connection and reconnects after errors."""

    def __init__(self, provider: Provider):
        self._provider = provider
        self._key = os.environ.get(provider.key_variable, "").strip()
        self._connection = None

    def get(self, url: str) -> dict:
        """Send a GET request and return ``fetched_at`` with either ``status`` and ``body``, or ``error``.

        Request errors are returned, not raised. If the host or API key is missing, only ``error`` is returned.
        """
        provider = self._provider
        if not provider.host:
            return {"error": f"not sent: no host is set for {provider.name}"}
        if not self._key:
            return {"error": f"not sent: {provider.key_variable} is not set"}
        time.sleep(provider.pause_seconds)
        response = {"fetched_at": datetime.now(timezone.utc).replace(tzinfo=None)}
        try:
            status, body = self._exchange(url)
        except (OSError, ValueError, http.client.HTTPException) as error:
            self.close()
            return response | {
                "error": self._redact(f"{type(error).__name__}: {error}")
            }
        return response | {"status": status, "body": self._redact(body)}

    def back_off(self) -> None:
        """Sleep before retrying failed requests to give the provider time to recover."""
        if self._provider.host and self._key:
            time.sleep(self._provider.retry_seconds)

    def close(self) -> None:
        if self._connection is not None:
            self._connection.close()
            self._connection = None

    def _exchange(self, url: str) -> tuple[int, str]:
        provider = self._provider
        if self._connection is None:
            self._connection = provider.connect(
                provider.host, timeout=provider.timeout_seconds
            )
        if provider.key_parameter:
            url = f"{url}&{provider.key_parameter}={quote(self._key, safe='')}"
        self._connection.request("GET", url, headers={KEY_HEADER: self._key})
        response = self._connection.getresponse()
        body = response.read().decode("utf-8-sig", errors="replace")
        # Honoring Retry-After here delays both this task's next request and the retries that follow the task.
        time.sleep(parse_retry_after(response.getheader("Retry-After") or ""))
        return response.status, body

    def _redact(self, text: str) -> str:
        """Redact the API key, since error pages and messages often echo the request."""
        return text.replace(self._key, REDACTED).replace(
            quote(self._key, safe=""), REDACTED
        )


def parse_retry_after(retry_after: str) -> float:
    """Parse a Retry-After header (seconds or HTTP date) into a capped delay in seconds, or 0 if invalid."""
    if retry_after.strip().isdecimal():
        return min(float(retry_after), MAX_WAIT_SECONDS)
    date = email.utils.parsedate_tz(retry_after)
    return (
        min(max(email.utils.mktime_tz(date) - time.time(), 0.0), MAX_WAIT_SECONDS)
        if date
        else 0.0
    )
