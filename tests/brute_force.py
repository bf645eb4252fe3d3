"""Independent pure-Python reference implementations of the HTML, caption, token and load logic.

Pages are parsed with the standard library's parser and text is tokenized with ``tokenizers``.
"""

import re
from html.parser import HTMLParser
from itertools import groupby

import numpy as np
from tokenizers import Tokenizer

from talkshelf.functions.urls import PAGE_PREFIX

MEDIA_URL_PATTERN = r"(https?://)?[a-zA-Z0-9]+([-.][a-zA-Z0-9]+)*\.[a-zA-Z]{2,5}(:[0-9]{1,5})?(/[^\n]*)?"

_TIMESTAMP_PATTERN = r"(\d+:)?\d\d:\d\d\.\d\d\d"
_CUE_TIMING_RE = re.compile(f"{_TIMESTAMP_PATTERN} --> {_TIMESTAMP_PATTERN}")


class _PageParser(HTMLParser):
    def __init__(self, html: str | None) -> None:
        super().__init__()
        self.links = []
        self.videos = []
        self.heading = None
        self.in_heading = False
        self.feed(html or "")

    def handle_starttag(self, tag, attrs):
        attributes = {name: value or "" for name, value in attrs}
        if tag == "h2":
            self.heading, self.in_heading = [], True
        elif tag == "video":
            self.videos.append(attributes.get("src"))
        elif tag == "a" and attributes.get("title") and attributes.get("href"):
            self.links.append((self.heading, attributes["title"], attributes["href"]))

    def handle_endtag(self, tag):
        self.in_heading &= tag != "h2"

    def handle_data(self, data):
        if self.in_heading and not self.cdata_elem:
            self.heading.append(data.strip())


def parse_links(pages: list[dict]) -> list[dict]:
    return [
        {
            **page,
            "link_pos": link_pos,
            "section": None if heading is None else "".join(heading).lower(),
            "title": title.strip(" '\"").lower(),
            "video_url": href,
        }
        for page in pages
        for link_pos, (heading, title, href) in enumerate(
            _PageParser(page["html"]).links, 1
        )
    ]


def parse_media_urls(body: str | None) -> dict:
    src = next(iter(_PageParser(body).videos), None)
    return {
        f"{ext}_url": src and src.replace("mp4", ext, 1)
        for ext in ("mp4", "mp3", "vtt")
    }


def parse_transcript(body: str | None) -> str | None:
    if not (body or "").removeprefix("\ufeff").startswith("WEBVTT"):
        return None
    texts = []
    for _, lines in groupby(
        re.split(r"\r?\n", body), key=lambda line: bool(line.strip())
    ):
        lines = list(lines)
        timing_indices = [
            i for i, line in enumerate(lines[:2]) if _CUE_TIMING_RE.match(line)
        ]
        if timing_indices and lines[timing_indices[0] + 1 :]:
            texts.append(
                "\n".join(
                    re.sub("<[^>]*>", "", line)
                    for line in lines[timing_indices[0] + 1 :]
                )
            )
    return " ".join(text for text, _ in groupby(texts)).strip()


def parse_video_id(url: str) -> int | None:
    match = re.search("id=([0-9]+)", url)
    return int(match[1]) if match and int(match[1]) < 2**63 else None


def is_page_url(url: str) -> bool:
    return re.fullmatch(re.escape(PAGE_PREFIX) + "[0-9]+", url) is not None


def sort_by_fetch_order(responses: list[dict]) -> list[dict]:
    distinct = {response["fetch_id"]: response for response in responses}.values()
    return sorted(
        distinct, key=lambda response: (response["fetched_at"], response["fetch_id"])
    )


def latest_by_url(responses: list[dict]) -> dict[str, dict]:
    return {response["url"]: response for response in sort_by_fetch_order(responses)}


def to_valid_vector(embedding: list | None) -> np.ndarray | None:
    vector = np.array(embedding or [], dtype=float)
    return vector if len(vector) == 64 and np.isfinite(vector).all() else None


def index_vectors_by(rows: list[dict], key: str) -> dict:
    vectors = {row[key]: to_valid_vector(row["embedding"]) for row in rows}
    return {name: vector for name, vector in vectors.items() if vector is not None}
