"""Small test tables covering edge cases: nulls, ties, duplicates, hot keys and boundary values.

All names, URLs and texts are synthetic, including the malformed ones.
"""

import math
import string
from datetime import UTC, datetime, timedelta
from itertools import count
from random import Random

from talkshelf.functions.urls import PAGE_PREFIX

CUTOVER_TIME = datetime(2025, 4, 1, tzinfo=UTC)
MAX_ID = 2**63 - 1

WORDS = "lamp river Stone bell the of and walks walking café naïve 山川 🙂 x9 don't a\u200bb".split()
WORD_SEPARATORS = [" "] * 20 + [". ", ", ", "? ", "; ", "  ", "\t", "\xa0", "\x0b"]
SECTIONS = [
    *("lectures", "talksdr. ada moss", "summit2021", "summit 2021", "misc", "tv") * 3,
    *(
        "music",
        "clips dr. ada moss",
        "summit 2022",
        "lécturés",
        "𝒜rchive",
        "\uffe0",
        "",
        None,
    ),
]
TITLES = [
    *(
        "dr moss intro2019",
        "ivo lund and ada moss",
        "open floor",
        "dr dr édr dré",
        "mossy stones",
    ),
    *("professor lund live", "professor quill returns", "🙂🙂", "abc", "ab", ""),
]
CUE_TEXTS = [
    "a",
    "a",
    "b",
    "A",
    "",
    " ",
    "\n",
    "a\nb",
    "b\nc",
    "a\na",
    "[music]",
    "\xa0x",
    None,
]


def tables() -> dict[str, list[dict]]:
    random = Random(5)
    rows_by_table = {
        "label_rules": _to_dicts(
            "priority kind pattern replacement",
            (9, "title", r"\bdr\b", "doctor"),
            (1, "deny", "music", ""),
            (2, "deny", "music", ""),
            (3, "section", "(talks)(dr)", "$1 $2"),
            (4, "section", r"dr\.", "doctor"),
            (5, "section", "([a-z]+)([0-9]{4})", "$1 $2"),
            (6, "section", "never seen", "x"),
            (7, "remark", "misc", "x"),
            (10, "title", "([a-z]+)([0-9]{4})", "$1 $2"),
        ),
        "speaker_aliases": _to_dicts(
            "priority alias canonical",
            (4, "moss", "elder bo moss"),
            (1, "doctor moss", "doctor ada moss"),
            (2, "ada moss", "doctor ada moss"),
            (3, "ivo lund", "professor ivo lund"),
        ),
        "section_lookup": _to_dicts(
            "section preacher",
            ("talks doctor ada moss", "doctor ada moss"),
            ("talks dr. ada moss", "unknown"),
            ("clips dr. ada moss", "doctor ada moss"),
            ("lectures", "professor ivo lund"),
            ("summit 2021", "evaluate"),
            ("misc", "unknown"),
            ("tv", "unknown"),
        ),
        "wordpieces": _make_wordpieces(random),
        "known_ids": _to_dicts("video_id", (13,), (13,), (None,), (26,), (999,)),
        "scraped_links": _with_duplicates(random, _make_links(random)),
        "archive_pages": _make_archive_pages(random),
        "responses": _with_duplicates(random, _make_responses(random)),
        "transcript_input": _make_saved_records(random),
        "caption_cues": _with_duplicates(random, _make_cues(random)),
        "stored_chunks": _make_stored_chunks(random),
        "search_requests": _make_search_requests(random),
        "documents": _to_dicts("doc_id text", *enumerate(_make_texts(random) * 2)),
    }
    return rows_by_table | _make_archive_site(random, rows_by_table["archive_pages"])


def random_text(random: Random, length: int) -> str:
    separators = WORD_SEPARATORS + ["\n"] * random.randrange(2)
    return "".join(
        random.choice(WORDS) + random.choice(separators) for _ in range(length)
    )


def make_caption_file(*texts: str) -> str:
    return "WEBVTT" + "".join(f"\n\n00:01.000 --> 00:02.000\n{text}" for text in texts)


def make_media_url(media_id: int | str, suffix: str = "mp4") -> str:
    return f"https://cdn.example.org/v/{media_id}.{suffix}"


def _to_dicts(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def _with_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    rows = rows + random.choices(rows, k=len(rows) // 5) + rows[:1] * 20
    return random.sample(rows, len(rows))


def _with_nulls(random: Random, rows: list[dict], *non_nullable: str) -> list[dict]:
    return [
        {
            name: v if name in non_nullable or random.random() > 0.04 else None
            for name, v in row.items()
        }
        for row in rows
    ]


def _random_timestamp(random: Random) -> datetime:
    """Pick one of a few timestamps around a month boundary, so that many rows tie."""
    hours = random.choice([-900, -1, -1, 0, 0, 0, 1, 1, 30])
    return CUTOVER_TIME + timedelta(
        hours=hours, microseconds=random.choice([-1, 0, 0, 1])
    )


def _random_vector(random: Random) -> list[float]:
    return [random.gauss(0, 0.125) for _ in range(64)]


def _random_invalid_vector(random: Random) -> list[float | None] | None:
    non_finite = [
        _random_vector(random)[1:] + [value]
        for value in (math.nan, math.inf, -math.inf, None)
    ]
    return random.choice([None, [], [1.0] * 32, [1.0] * 65, *non_finite])


def _make_wordpieces(random: Random) -> list[dict]:
    letters = string.ascii_lowercase
    tokens = [
        "[UNK]",
        *letters,
        *(f"##{c}" for c in letters),
        *".,'山",
        "walk",
        "##ing",
        "lamp",
    ]
    pieces = [
        (token, _random_vector(random)) for token in [*tokens, "river", "stone", "cafe"]
    ]
    return _to_dicts(
        "token embedding", *pieces, ("the", [math.nan] * 64), ("of", [1.0])
    )


def _random_href(random: Random) -> str:
    video_id = 7 if random.random() < 0.33 else random.randrange(60)
    valid_hrefs = [
        f"video.php?id={video_id}",
        f"{PAGE_PREFIX}{video_id}",
        f"/v?vid={video_id:025d}&id=1",
    ] * 6
    return random.choice(
        [*valid_hrefs, "about.php", "v?ID=3", f"v?id={MAX_ID}", f"v?id={2**63}"]
    )


def _make_links(random: Random) -> list[dict]:
    rows = [
        (
            page_id,
            link_pos,
            random.choice(SECTIONS),
            random.choice(TITLES),
            _random_href(random),
            scraped_at,
        )
        for page_id, scraped_at in (
            (page_id, _random_timestamp(random)) for page_id in range(-2, 14)
        )
        for link_pos in range(1, 16)
    ]
    return _to_dicts("page_id link_pos section title video_url scraped_at", *rows)


def _make_archive_pages(random: Random) -> list[dict]:
    headings = [
        "<h2>{}</h2>",
        "<H2 id=x>&nbsp;<b>{} </b><!-- new --></H2 >",
        "<h3>{}</h3>",
    ]
    links = [
        '<li><a title="{}" href="{}">x</a>',
        "<A data-title='>' TITLE = ' &quot;{}&#34;' HREF={} >",
        '<a title=old title="{} &amp; ÉΣ"href="{}"/>',
        '<!-- <a title="{}" href="{}"> -->',
        '<script>"<h2>x</h2><a title="{}" href="{}">"</script>',
        '<area title="{}" href="{}"> 1 < 2 <a title="" href=x><a title=x>',
    ]

    def make_page() -> str:
        return "\n".join(
            (
                random.choice(headings).format((random.choice(SECTIONS) or "").upper())
                if random.random() < 0.3
                else random.choice(links).format(
                    random.choice(TITLES), _random_href(random)
                )
            )
            for _ in range(30)
        )

    pages = [make_page() for _ in range(16)] + [
        None,
        "",
        "<h2>Not found</h2>",
        make_page() + '<a title="x',
    ]
    random.shuffle(pages)
    rows = [
        (n, f"shelf/{max(n % 6, 2)}", _random_timestamp(random), html)
        for n, html in enumerate(pages)
    ]
    return _to_dicts(
        "page_id url fetched_at html",
        *rows,
        (len(rows), "never saved", CUTOVER_TIME, None),
    )


def _make_archive_site(random: Random, pages: list[dict]) -> dict[str, list[dict]]:
    rows = [(p["url"], p["fetched_at"], 200, None, p["html"], None) for p in pages[:-1]]
    redirects = {
        "former": "older",
        "older": "shelf/5",
        "loop": "loop",
        "astray": "nowhere",
    }
    rows += [
        (url, CUTOVER_TIME, 301, target, "", None) for url, target in redirects.items()
    ]
    rows.append(("down", CUTOVER_TIME, None, None, None, "timed out"))
    seed_urls = [
        "former",
        None,
        "shelf/4",
        "shelf/2",
        "shelf/4",
        "SHELF/3",
        "shelf/3",
        "shelf/5",
    ]
    addresses = _to_dicts(
        "address_id url", *enumerate([*seed_urls, "loop", "astray", "down"], -3)
    )
    columns = "fetch_id url fetched_at status location body error"
    responses = _to_dicts(columns, *((-i, *row) for i, row in enumerate(rows)))
    return {
        "archive_addresses": addresses[::-1],
        "archive_responses": _with_duplicates(random, responses),
    }


def _make_texts(random: Random) -> list[str | None]:
    boundary_texts = [
        " ".join(f"w{n}" for n in range(length)) for length in (256, 257, 482, 483)
    ]
    edge_cases = [
        None,
        "",
        ".",
        "ééééé",
        "🙂" * 6,
        " " * 9,
        "\xa0" * 9,
        "\u200b" * 9,
        "山川" * 400,
    ]
    return [
        *boundary_texts,
        *edge_cases,
        *(random_text(random, length) for length in (3, 9, 40, 40, 90, 300, 900)),
    ]


def _make_caption_bodies(random: Random) -> list[str | None]:
    irregular_vtt = (
        "\ufeffWEBVTT - draft\r\n\r\nNOTE skip\r\n \r\nid\r\n100:00:01.500 --> 00:02.000 line:1\r\n"
        "<v Ann>one</v> &amp;\r\n<i></i>\r\n\xa0\r\n\r\n00:03.000 --> 00:04.000\r\n\r\nx\ny\n"
        "00:05.000 --> 00:06.000\nnot a cue\n\n00:07.000 --> 00:08.000\n1 < 2\n3 > 2\n "
    )
    edge_cases = [
        None,
        "",
        "WEBVTT",
        " WEBVTT",
        "<html>404</html>",
        make_caption_file(".", "."),
        irregular_vtt,
    ]
    return edge_cases + [
        make_caption_file(*random.choices(CUE_TEXTS[:-1], k=8)) for _ in range(3)
    ]


def _make_responses(random: Random) -> list[dict]:
    fetch_ids, rows = count(1), []

    def add_response(
        url: str,
        body: str | None,
        status: int | None = 200,
        location: str | None = None,
    ):
        error = None if status else "timed out"
        rows.append(
            (
                next(fetch_ids),
                url,
                _random_timestamp(random),
                status,
                location,
                body,
                error,
            )
        )

    bodies = _make_caption_bodies(random)
    for video_id in [*range(55), MAX_ID]:
        media_url = make_media_url("soon" if video_id % 4 == 0 else video_id)
        page_bodies = [
            f'<video-list src=x><VIDEO title=">" src={media_url} ><video src=x.mp4>'
        ] * 12
        page_bodies += [
            "<video src=cdn.example.org/mp4/a.mp4>",
            "<video src>",
            "<p>gone",
            None,
        ]
        page_bodies += [
            '<video><source src="a.mp4"></video>',
            '<video src="a.org/q&amp;a.mp4\n">',
        ]
        for _ in range(random.choice([1, 1, 2, 3])):
            status = random.choice([200] * 9 + [404, 429, 503, None])
            add_response(f"{PAGE_PREFIX}{video_id}", random.choice(page_bodies), status)
        unique_vtt = make_caption_file(
            *(random_text(random, 60) for _ in range(random.randrange(1, 9)))
        )
        for _ in range(random.choice([0, 1, 1, 1, 2, 3])):
            body = random.choice(bodies + [unique_vtt] * 15)
            add_response(
                make_media_url(video_id, "vtt"), body, random.choice([200] * 6 + [500])
            )
    for _ in range(60):
        add_response(
            make_media_url("soon", "vtt"),
            make_caption_file(random.choice(["coming soon", "not yet"])),
        )
    add_response("cdn.example.org/mp4/a.vtt", make_caption_file("found again"))
    add_response(f"{PAGE_PREFIX}1\n", "<video src=a.org/a.mp4>")
    add_response("HTTP://Upper.example.org:80/x", "", 399)

    for hop in range(35):
        add_response(
            f"chain/{hop}",
            "",
            random.choice([301, 302, 303, 307, 308]),
            f"chain/{hop + 1}",
        )
        add_response(f"/fan/{hop}", "", 301, "chain/20")
    add_response("chain/35", "", 404)
    add_response("self", "", 302, "self")
    add_response("ping", "", 302, "pong")
    add_response("pong", "", 302, "ping")
    add_response("lost", "", 302, "nowhere")
    add_response("to-blank", "", 302, "blank")
    add_response("blank", "", 302)
    add_response("not-modified", "", 304, "self")
    return _to_dicts("fetch_id url fetched_at status location body error", *rows)


def _make_saved_records(random: Random) -> list[dict]:
    texts = _make_texts(random)
    bodies = _make_caption_bodies(random)
    rows = []

    def add_record(
        video_id: int, mp4_url: str, text: str | None, body: str | None
    ) -> None:
        video_url = PAGE_PREFIX + str(random.choice([video_id] * 9 + [1, "x"]))
        labels = (
            random.choice(SECTIONS),
            random.choice(["unknown", "ada", "ivo", "x"]),
            "a title",
        )
        rows.append(
            (
                len(rows),
                video_id,
                *labels,
                video_url,
                mp4_url,
                body,
                text,
                _random_timestamp(random),
            )
        )

    for i in range(90):
        text = random.choice(
            [*texts, *[random_text(random, 8)] * 20, *["coming soon"] * 10]
        )
        mp4_urls = [make_media_url(i)] * 12 + [make_media_url("soon")] * 3
        mp4_urls += ["", "a.org/mp4/a.mp4", make_media_url(i) + "\n", "a.commp4"]
        body = random.choice(bodies + [make_caption_file(text or "")] * 20)
        add_record(
            7 if i % 4 == 0 else random.randrange(90),
            random.choice(mp4_urls),
            text,
            body,
        )
    for chain_pos, video_id in enumerate(random.sample(range(100, 140), 40)):
        add_record(
            video_id,
            make_media_url(f"c{chain_pos // 2}"),
            f"chained {(chain_pos + 1) // 2}",
            f"WEBVTT {chain_pos}",
        )
    for saved_at in (CUTOVER_TIME - timedelta(microseconds=1), CUTOVER_TIME):
        rows.append((len(rows), MAX_ID, *[None] * 6, "saved twice alike", saved_at))
    columns = "record_id video_id section preacher title video_url mp4_url vtt transcript saved_at"
    records = _to_dicts(columns, *rows)
    return _with_nulls(random, records[:90], "record_id", "saved_at") + records[90:]


def _make_cues(random: Random) -> list[dict]:
    rows = []
    for video_id, num_cues in {7: 200, -1: 40, 2: 1, 3: 90, MAX_ID: 30}.items():
        cue_pos, text = -20, "a"
        for _ in range(num_cues):
            cue_pos += random.choice([1, 1, 1, 2, 10**15])
            long_text = random_text(random, random.choice([4] * 9 + [30, 600]))
            text = random.choice([text] * 8 + CUE_TEXTS + [long_text] * 8)
            offsets_ms = [
                random.choice([None, random.randrange(10**6)]) for _ in range(2)
            ]
            rows.append(
                (video_id, cue_pos, *offsets_ms, text, _random_timestamp(random))
            )
    rows += [(4, cue_pos, None, None, "same", CUTOVER_TIME) for cue_pos in range(40)]
    rows += [
        (5, 1, 0, 1, None, CUTOVER_TIME),
        (6, 1, 0, 1, "", datetime(1969, 1, 1, 0, 0, 1, 0, UTC)),
    ]
    for video_id, num_cues in ((8, 256), (9, 257)):
        rows += [
            (video_id, cue_pos, cue_pos, cue_pos, f"w{cue_pos}", CUTOVER_TIME)
            for cue_pos in range(num_cues)
        ]
    return _to_dicts("video_id cue_pos start_ms end_ms text sent_at", *rows)


def _make_stored_chunks(random: Random) -> list[dict]:
    shared_vector = _random_vector(Random(1))
    rows = {}
    for video_id in [*range(-2, 25), MAX_ID]:
        num_chunks = 40 if video_id == 7 else random.randrange(1, 6)
        words = random_text(random, 50 * num_chunks + 50).split()
        labels = (
            random.choice(SECTIONS),
            random.choice(["ada", "ivo", "unknown", "evaluate"]),
        )
        for chunk_number in [
            *range(1, num_chunks + 1),
            *random.choices(range(-1, num_chunks + 3), k=video_id % 3),
        ]:
            start = max(0, 40 * chunk_number - random.choice([0, 5, 30, 31]))
            text = " ".join(words[start : 40 * chunk_number + 40])
            text = random.choice(
                [text] * 12 + ["", " ", "abcd", "100% a_b", "100% a_b"]
            )
            vectors = (
                [_random_vector(random)] * 4
                + [shared_vector] * 2
                + [_random_invalid_vector(random)]
            )
            chunk_id = f"{video_id}_{chunk_number}"
            if random.random() < 0.9:
                rows[
                    (
                        chunk_id
                        if chunk_id not in rows
                        else random.choice("\uffe0𝒜") + chunk_id
                    )
                ] = (
                    *(
                        video_id,
                        *labels,
                        random.choice(TITLES),
                        "page",
                        make_media_url(video_id),
                        chunk_number,
                    ),
                    *(random.choice([num_chunks] * 6 + [0, 9]), len(text), text),
                    shared_vector if video_id > 15 else random.choice(vectors),
                    *(random.choice([None, False, True]), _random_timestamp(random)),
                )
    columns = (
        "chunk_id video_id section preacher title video_url mp4_url chunk_number chunks_count "
        "token_count chunk embedding gibberish written_at"
    )
    chunks = _to_dicts(columns, *((chunk_id, *row) for chunk_id, row in rows.items()))
    return _with_nulls(random, chunks, "chunk_id", "written_at")


def _make_search_requests(random: Random) -> list[dict]:
    requests = [
        ("lamp river", None, None, None),
        (" RIVER  lâmp ", "ada", None, None),
        ("walking stone", "Ada", None, None),
        ("the of", None, "lectures", None),
        ("", None, None, "%"),
        (None, "ivo", "misc", "lamp"),
        ("🙂", None, None, ""),
        ("100% a_b", None, "", "l_mp"),
    ]
    rows = [(*request, _random_vector(random)) for request in requests]
    rows += [
        (*requests[0], _random_vector(Random(1))),
        *((*requests[0], _random_invalid_vector(random)) for _ in range(6)),
    ]
    columns = "request_id query_text preacher section phrase embedding"
    return _to_dicts(
        columns, *((request_id, *row) for request_id, row in enumerate(rows))
    )
