"""A fake HTTPS connection that opens no sockets. The API key and responses are synthetic test data."""

from __future__ import annotations

import json
import uuid
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import parse_qsl, urlsplit

API_KEY = "made-up key/123"
API_KEY_ENV_VAR = "FEEDLAKE_TEST_KEY"


class FakeConnection:
    """Record requests and simulate provider responses by league ID.

    League 2 fails once with a 503, league 3 always times out, league 4 returns a 403 page that
    echoes the API key and URL, and league 5 is rate limited with a ``Retry-After`` header.
    """

    def __init__(self, request_log_dir: str, host: str, timeout: float):
        self._folder = Path(request_log_dir)
        self._call = {"host": host, "timeout": timeout, "connection": uuid.uuid4().hex}

    def request(self, method: str, url: str, headers: dict) -> None:
        self._url = url
        self._league = dict(parse_qsl(urlsplit(url).query)).get("league_id")
        call = {**self._call, "method": method, "url": url, "headers": headers}
        (self._folder / f"{self._league}-{uuid.uuid4().hex}.json").write_text(
            json.dumps(call)
        )

    def getresponse(self) -> SimpleNamespace:
        status = 200
        body = json.dumps([{"team_key": self._league}])
        headers = {}
        if self._league == "2" and len(list(self._folder.glob("2-*"))) == 1:
            status = 503
        if self._league == "3":
            raise TimeoutError(f"no answer to {self._url}")
        if self._league == "4":
            status = 403
            body = f"<html>{API_KEY} may not ask for {self._url}</html>"
        if self._league == "5":
            status, headers = 429, {"Retry-After": "7"}
        return SimpleNamespace(status=status, read=body.encode, getheader=headers.get)

    def close(self) -> None:
        self._url = None
