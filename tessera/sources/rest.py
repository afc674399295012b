"""Fetching JSON over HTTP inside Spark tasks.

A table of URLs is split across tasks; each task fetches its URLs and returns
(url, fetched_at, http_status, body) rows as Arrow batches, so response
bodies never pass through the driver. The fetch function is a parameter: the
default uses the standard library with a timeout, and tests inject an
offline one. Responses are meant to be landed (written) before they are
parsed, so that no later action fetches them again.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

RESPONSE_SCHEMA = "url string, fetched_at timestamp_ntz, http_status int, body string"

Fetcher = Callable[[str], tuple[int, str]]


def http_get(timeout: float = 30.0) -> Fetcher:
    """A fetcher that GETs a URL and returns (status, body text)."""
    def fetch(url: str) -> tuple[int, str]:
        import urllib.error
        import urllib.request

        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
    return fetch


def patient(fetch: Fetcher, retries: int = 2, wait: float = 1.0) -> Callable[[str], tuple[int | None, str]]:
    """``fetch`` that never fails: without a response, the status is None and the body says why.

    Lost connections, timeouts and server errors are tried again ``retries`` times, after
    a wait that doubles.
    """
    def attempt(url: str) -> tuple[int | None, str]:
        import time

        found = None, ""
        for turn in range(retries + 1):
            if turn:
                time.sleep(wait * 2 ** (turn - 1))
            try:
                found = fetch(url)
                if found[0] < 500:
                    break
            except (OSError, ValueError) as error:      # of the network, or of a text that can't be decoded
                found = None, f"{type(error).__name__}: {error}"
        return found
    return attempt


def page_source(fetch: Fetcher | None = None, retries: int = 2, wait: float = 1.0) -> type[DataSource]:
    """A Spark data source of the pages of an API, for ``spark.dataSource.register``.

    ``spark.read.format("api_pages").option("url", "https://.../users?page={page}")
    .option("last", 500).load()`` gives one row per page, from option ``first`` (1) to ``last``. Each
    task fetches ``pagesPerTask`` (20) pages. A page that can't be fetched is a row, too.
    """
    attempt = patient(fetch or http_get(), retries, wait)

    class Pages(DataSourceReader):
        def __init__(self, options: dict):
            self.url = options["url"]
            self.first, self.last = int(options.get("first", 1)), int(options["last"])
            self.size = int(options.get("pagesPerTask", 20))

        def partitions(self):
            return [InputPartition((at, min(at + self.size, self.last + 1)))
                    for at in range(self.first, self.last + 1, self.size)]

        def read(self, partition):
            for page in range(*partition.value):
                url = self.url.replace("{page}", str(page))
                status, body = attempt(url)
                yield url, datetime.datetime.now(), status, body

    class PageSource(DataSource):
        @classmethod
        def name(cls):
            return "api_pages"

        def schema(self):
            return RESPONSE_SCHEMA

        def reader(self, schema):
            return Pages(self.options)

    return PageSource


def fetch_all(urls: DataFrame, fetch: Fetcher | None = None, url_col: str = "url",
              partitions: int | None = None) -> DataFrame:
    """Fetch every URL of ``urls`` inside tasks; one row per URL, with or without a response."""
    fetcher = patient(fetch or http_get())

    def run(batches):
        import pandas as pd

        for pdf in batches:
            out = []
            for url in pdf[url_col]:
                status, body = fetcher(url)
                out.append((url, datetime.datetime.now(), status, body))
            yield pd.DataFrame(out, columns=["url", "fetched_at", "http_status", "body"]).astype({"http_status": "Int32"})

    frame = urls.select(url_col)
    if partitions:
        frame = frame.repartition(partitions)
    return frame.mapInPandas(run, RESPONSE_SCHEMA)
