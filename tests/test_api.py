import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tessera.sources import rest


def test_patience_is_bounded():
    seen = []

    def fetch(url):
        seen.append(url)
        return (500, "") if len(seen) < 3 else (200, "ok")

    assert rest.patient(fetch, retries=2, wait=0)("x") == (200, "ok")
    seen.clear()
    assert rest.patient(fetch, retries=1, wait=0)("x") == (500, "") and len(seen) == 2
