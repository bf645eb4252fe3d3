"""Tests for the downloader, using stubbed HTTP responses instead of the network."""

import io
from email.message import Message
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from talkshelf.operators.responses import ResponseResolver
from talkshelf.sources import download
from talkshelf.sources.download import Downloader, http_get
from talkshelf.sources.tables import load_table
from tests.awkward import CUTOVER_TIME


def test_retries_only_transient_errors_and_never_fails_the_job(spark, make_tables):
    stub_responses = {
        "failed-before": [(200, "fresh")],
        "flaky": [(429, "slow down"), TimeoutError("timed out"), (200, "at last")],
        "missing": [(404, "not found"), (200, "never asked for")],
        "down": [(503, "busy"), (503, "busy"), ConnectionResetError("reset")],
    }

    def fake_get(url):
        response = stub_responses[url].pop(0)
        if isinstance(response, Exception):
            raise response
        return response

    fetch_log = [
        {
            "fetch_id": 1,
            "url": "logged",
            "fetched_at": CUTOVER_TIME,
            "status": 200,
            "body": "stored",
        },
        {
            "fetch_id": 2,
            "url": "failed-before",
            "fetched_at": CUTOVER_TIME,
            "status": 500,
        },
    ]
    responses_df = load_table(
        spark, make_tables(responses=fetch_log).folder, "responses"
    )
    urls_df = spark.createDataFrame(
        [(url,) for url in ["logged", *stub_responses]], "url STRING"
    )
    result_df = ResponseResolver(
        responses_df, Downloader(fake_get, connections=2, pause_seconds=0)
    ).attach_content(urls_df)
    assert set(result_df.select("url", "status", "body", "error").collect()) == {
        ("logged", 200, "stored", None),
        ("failed-before", 200, "fresh", None),
        ("flaky", 200, "at last", None),
        ("missing", 404, "not found", None),
        ("down", None, None, "ConnectionResetError: reset"),
    }


def test_http_get_normalizes_url_and_decodes_body(monkeypatch):
    headers = Message()
    headers["Content-Type"] = "text/vtt; charset=latin-1"

    def fake_urlopen(request, timeout):
        if request.full_url != "https://cdn.example.org/q%20&%20%C3%A9.vtt":
            raise HTTPError(
                request.full_url, 404, "", Message(), io.BytesIO(b"not found")
            )
        return addinfourl(
            io.BytesIO("é".encode("latin-1")), headers, request.full_url, 200
        )

    monkeypatch.setattr(download, "urlopen", fake_urlopen)
    assert http_get("cdn.example.org/q & é.vtt") == (200, "é")
    assert http_get("http://cdn.example.org/other.vtt") == (404, "not found")


def test_http_get_rejects_file_urls(tmp_path):
    with pytest.raises(ValueError, match="not a web address"):
        http_get((tmp_path / "private.vtt").as_uri())
