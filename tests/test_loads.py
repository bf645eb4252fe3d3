"""End-to-end load tests, checked against a plain Python reference over the same tables."""

from dataclasses import replace

import pytest

from talkshelf.functions.urls import PAGE_PREFIX
from talkshelf.operators import load
from talkshelf.operators.responses import ResponseResolver
from talkshelf.plans import loads
from talkshelf.plans.scraping import crawl_live_site
from talkshelf.sources.collections import open_named_collection
from talkshelf.sources.download import Downloader
from talkshelf.sources.store import Store
from talkshelf.streaming.runner import read_landing_stream
from talkshelf.streaming.videos import stream_ingest_archive
from tests.awkward import make_caption_file, make_media_url


def make_archive_page_df(spark, *video_ids):
    links = "".join(f"<a title=talk href=v?id={video_id}>" for video_id in video_ids)
    return spark.createDataFrame(
        [(1, f"<h2>Lectures</h2>{links}")], "page_id BIGINT, html STRING"
    )


def test_crawl_is_repeatable_deduplicates_requests_and_feeds_ingest(
    spark, make_tables, tmp_path
):
    # Fake site. Only the first listing of video 1 has a section that is in the lookup table.
    site = {
        f"list/{n}": "<h2>Unmapped</h2><a title=talk href=v?id=1>" for n in range(1, 9)
    }
    site["list/0"] = (
        "<h2>Lectures</h2><a title=talk href=v?id=1><a title=down href=v?id=2>"
    )
    site[f"{PAGE_PREFIX}1"] = f"<video src={make_media_url(1)}>"
    site[make_media_url(1, "vtt")] = make_caption_file("walking by a river")
    seeds = [{"address_id": n, "url": f"list/{n}"} for n in range(9)]
    input_dir = make_tables(archive_addresses=seeds).folder
    crawl_dir = str(tmp_path / "crawl")

    def run_crawl(log_name: str) -> tuple[list, list]:
        request_log = tmp_path / log_name

        def fake_get(url):
            with request_log.open("a") as log_file:
                log_file.write(url + "\n")
            return (200, site[url]) if url in site else (503, "busy")

        fetcher = Downloader(fake_get, connections=2, pause_seconds=0, attempts=1)
        result_df = crawl_live_site(spark, input_dir, crawl_dir, fetcher=fetcher)
        return sorted(result_df.collect()), sorted(request_log.read_text().split())

    (first_rows, first_requests), (second_rows, second_requests) = run_crawl(
        "first"
    ), run_crawl("second")
    assert first_rows == second_rows and first_requests == sorted(
        [*site, f"{PAGE_PREFIX}2"]
    )
    assert second_requests == [f"{PAGE_PREFIX}2", *(seed["url"] for seed in seeds)]
    stored_df = loads.ingest_archive(spark, input_dir, crawl_dir=crawl_dir)
    assert stored_df.select("video_id", "transcript", "chunks_count").collect() == [
        (1, "walking by a river", 1)
    ]


@pytest.mark.parametrize(
    "first_listing_wins, outcome", [(False, "stored"), (True, "same_media")]
)
def test_deduplication_when_caption_changes_between_loads(
    spark, make_tables, tmp_path, first_listing_wins, outcome
):
    def run_load(second_caption_text: str, *video_ids: int) -> None:
        bodies = {
            f"{PAGE_PREFIX}{n}": f"<video src={make_media_url(min(n, 2))}>"
            for n in (1, 2, 3)
        }
        bodies[make_media_url(1, "vtt")] = make_caption_file("coming soon")
        bodies[make_media_url(2, "vtt")] = make_caption_file(second_caption_text)
        input_dir = make_tables(
            responses=[{"url": u, "body": b} for u, b in bodies.items()]
        ).folder
        loader = replace(
            loads.create_loader(store, input_dir), first_listing_wins=first_listing_wins
        )
        loader.run(make_archive_page_df(spark, *video_ids))

    store = Store(spark, str(tmp_path))
    run_load("coming soon", 1, 2)
    run_load("the talk at last", 3)
    outcomes = dict(store.read(store.ledger).select("video_id", "outcome").collect())
    assert outcomes == {1: "stored", 2: "same_text", 3: outcome}


def test_live_load_fetches_only_new_videos_and_each_url_once(
    spark, empty_tables, tmp_path
):
    site = {
        f"{PAGE_PREFIX}{n}": f"<video src={make_media_url(n // 2)}>"
        for n in range(2, 9)
    }
    texts = {1: "first text", 2: "first text", 3: "other text", 4: "third text"}
    site |= {
        make_media_url(n, "vtt"): make_caption_file(text) for n, text in texts.items()
    }
    request_log = tmp_path / "requests"

    def fake_get(url):
        with request_log.open("a") as log_file:
            log_file.write(url + "\n")
        return 200, site[url]

    loader = loads.create_loader(
        Store(spark, str(tmp_path / "store")), empty_tables.folder
    )
    loader = replace(
        loader,
        site=ResponseResolver(
            loader.site.responses, Downloader(fake_get, pause_seconds=0)
        ),
    )
    loader.run(make_archive_page_df(spark, 2, 3, 4))
    loader.run(make_archive_page_df(spark, 2, 4, 6, 7, 8))

    outcomes = dict(
        loader.store.read(loader.store.ledger).select("video_id", "outcome").collect()
    )
    assert outcomes == {
        **dict.fromkeys([2, 6, 8], "stored"),
        **dict.fromkeys([3, 7], "same_media"),
        4: "same_text",
    }
    assert sorted(request_log.read_text().split()) == sorted(
        set(site) - {f"{PAGE_PREFIX}5"}
    )
