"""Synthetic test documents and pure-Python reference implementations of the operators."""

import base64
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import tiktoken

from talkshelf.llm.frames import vocabulary_path

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc variant row bucket block start size node c0 words original a.b".split()
)

# Syllables for two synthetic languages.
SYLLABLES = {
    "aa": "ka ki ku ta ti tu ra ri ru ma mi mu".split(),
    "bb": "bel bos den dof gez gol sel sov wen wob".split(),
}

# Edge cases for tokenizers and word splitters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r ",
    "a",
    "\x00nul\x00 \x1c\x1d\x1e\x1f\x85 next\u00a0line\u2028\u3000end",
    "it's we'll they'VE 'd''s",
    "<|endoftext|>x  <|endoftext|><|endof",
    "naïve Ǆ İß 漢字かな 👩\u200d👩\u200d👧 e\u0301 ٣½",
    "x" * 3000,
    " " * 700 + "tail" + "\n" * 300,
    "12345" * 200 + "!?" * 200,
]


def random_words(seed, length: int, lang: str = "aa") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 3)))
        for _ in range(length)
    ]


def make_documents_df(spark, rows):
    """Build a three-partition DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    records = [
        dict(zip(DOCUMENT_SCHEMA.names, row), n_chars=len(row[1] or "")) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).repartition(3)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def preserves_conflicting_columns(rows: list[dict]) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\x0b\x0c\r]+", text or "")


def expected_deduplicated_words(rows, window: int = 20) -> dict[int, list[str]]:
    """Return each document's words after removing every n-gram that already occurred earlier."""
    seen, words_by_doc = set(), {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words, removed = split(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        words_by_doc[doc_id] = [
            word for i, word in enumerate(words) if i not in removed
        ]
    return words_by_doc


def expected_jaccard_classes(
    rows, threshold: float = 0.8
) -> dict[int, tuple[int, int]]:
    """Return each document's class id and link count, comparing all pairs that share a shingle."""
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in rows:
        words = split((text or "").lower())
        shingles[doc_id] = {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    classes = {doc_id: {doc_id} for doc_id in shingles}
    link_counts = Counter()
    for (a, b), overlap in overlaps.items():
        if overlap / (len(shingles[a]) + len(shingles[b]) - overlap) >= threshold:
            link_counts.update([a, b])
            if classes[a] is not classes[b]:
                merged = classes[a] | classes[b]
                classes.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (min(members), link_counts[doc_id])
        for doc_id, members in classes.items()
    }


def load_reference_encoding(file_name: str) -> tiktoken.Encoding:
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    with open(vocabulary_path(file_name), "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
