"""Client for a language model served by a chat-completions HTTP endpoint."""

import json
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from http import HTTPStatus
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from pyspark.sql import SparkSession

URL_SETTING = "spark.lanecast.model.url"
NAME_SETTING = "spark.lanecast.model.name"
# Spark redacts a config value from logs if its key contains "token".
TOKEN_SETTING = "spark.lanecast.model.token"


def _is_transient_error(error: Exception) -> bool:
    if isinstance(error, HTTPError):
        return (
            error.code == HTTPStatus.TOO_MANY_REQUESTS
            or error.code >= HTTPStatus.INTERNAL_SERVER_ERROR
        )
    return isinstance(error, OSError)


@dataclass(frozen=True)
class HostedModel:
    """A text model that sends each prompt as one chat request.

    Each task has at most ``concurrency`` requests in flight. Rate limit, server and network errors
    are retried with exponential backoff. If a prompt still fails, its exception is returned in
    place of a response.
    """

    url: str
    name: str
    token: str | None = field(default=None, repr=False)
    timeout_seconds: float = 60.0
    concurrency: int = 4
    attempts: int = 3
    first_pause_seconds: float = 1.0
    opener: Callable = urlopen

    @classmethod
    def from_session(cls, spark: SparkSession) -> "HostedModel | None":
        """Create a client from the session config, or return None if no URL is configured."""
        url = spark.conf.get(URL_SETTING, None)
        if not url:
            return None
        return cls(
            url, spark.conf.get(NAME_SETTING), spark.conf.get(TOKEN_SETTING, None)
        )

    def __call__(self, prompts: list[str]) -> list[str | Exception]:
        with ThreadPoolExecutor(self.concurrency) as pool:
            return list(pool.map(self._answer, prompts))

    def _answer(self, prompt: str, attempt: int = 1) -> str | Exception:
        try:
            return self._request(prompt)
        except Exception as error:
            if attempt >= self.attempts or not _is_transient_error(error):
                return error
        time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
        return self._answer(prompt, attempt + 1)

    def _request(self, prompt: str) -> str:
        headers = {"Content-Type": "application/json"}
        if self.token:
            headers["Authorization"] = f"Bearer {self.token}"
        messages = [{"role": "user", "content": prompt}]
        body = json.dumps({"model": self.name, "messages": messages, "temperature": 0})
        request = Request(self.url, body.encode(), headers)
        with self.opener(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]
