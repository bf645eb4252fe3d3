"""Compression-based language identification using one Zstandard dictionary per language."""

from collections import Counter
from collections.abc import Callable, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    greatest,
    left,
    lit,
    lower,
    pmod,
    size,
    split,
    transform,
    xxhash64,
)

from talkshelf.llm.frames import map_texts, materialize, sanitize_text, expand_struct
from talkshelf.sources.tables import collect_bounded

UNDETERMINED = "und"

# Every task loads all dictionaries, so the number of languages is limited.
MAX_LANGUAGES = 256

# Compress segments independently, or a long text would mostly match itself, not the dictionary.
SEGMENT_BYTES = 1024

# Zstandard stores a block uncompressed unless it shrinks enough. Padding makes even a single word
# compressible.
_PADDING = bytes(32)


def fit_dictionaries(
    labelled_docs: DataFrame,
    texts_per_language: int = 1000,
    words_per_text: int = 200,
    dictionary_bytes: int = 2**16,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> dict[str, bytes]:
    """Build a raw-content dictionary per language from its words with highest document frequency.

    Training uses a bounded, hash-based sample of at most ``texts_per_language`` rows per language,
    taking the middle ``words_per_text`` words of each. The most frequent words go last, where
    back-references are cheapest. Rows with a null language or no letters are ignored, and duplicate
    texts count once.
    """
    valid_docs = labelled_docs.select(
        col(lang_col).cast("string").alias("lang"),
        xxhash64(id_col, text_col).alias("draw"),
        sanitize_text(text_col).alias("text"),
    ).filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    # Sample the minimum hash in each (language, bucket), which allows map-side partial aggregation.
    buckets = valid_docs.groupBy(
        "lang", pmod("draw", lit(texts_per_language)).alias("place")
    )
    sample_keys = materialize(buckets.agg(F.min("draw").alias("draw")), "draws")
    languages = collect_bounded(
        sample_keys.select("lang").distinct(), MAX_LANGUAGES, "languages"
    )

    sample = valid_docs.join(broadcast(sample_keys), ["lang", "draw"], "left_semi")
    sample = sample.select(
        "lang", split(lower("text"), r"[^\p{L}\p{M}]+").alias("words")
    )
    start = greatest((size("words") - words_per_text) / 2, lit(0)).cast("int") + 1
    # Writing systems without spaces produce very long words, for which a prefix is enough.
    words = transform(
        F.slice("words", start, words_per_text), lambda w: left(w, lit(32))
    )
    excerpts = sample.select("lang", array_join(words, " ").alias("words")).distinct()

    doc_freqs = {lang: Counter() for lang in sorted(languages["lang"].to_pylist())}
    for lang, excerpt in excerpts.collect():
        doc_freqs[lang].update(set(excerpt.split()))
    return {
        lang: " ".join(sorted(counts, key=lambda w: (counts[w], w))).encode()[
            -dictionary_bytes:
        ]
        for lang, counts in doc_freqs.items()
    }


def identify_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.02,
    text_col: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to every row.

    ``lang_pred`` is the language whose dictionary compresses the full text best, with ties broken
    by name. ``score`` is the fraction of bytes saved relative to the runner-up, or to an empty
    dictionary if there is only one language. ``rejected`` is true if ``score < min_margin``.

    Null texts and texts without letters are labelled ``und``, scored 0 and rejected, as are all
    texts when ``dictionaries`` is empty. Duplicate rows are each classified. Existing columns with
    the output names are overwritten and all others are preserved. Empty input gives empty output.
    """
    prediction = map_texts(
        text_col,
        partial(_make_classifier, dict(sorted(dictionaries.items())), min_margin),
        "lang_pred STRING, score DOUBLE, rejected BOOLEAN",
    )
    return expand_struct(docs, prediction)


def _make_classifier(
    dictionaries: Mapping[str, bytes], min_margin: float
) -> Callable[[pa.Array], pa.Array]:
    languages = np.array([*dictionaries] or [UNDETERMINED], object)
    compressors = [
        _make_compressor(content) for content in [*dictionaries.values()] or [b""]
    ]
    if len(compressors) == 1:
        compressors.append(_make_compressor(b""))

    def get_compressed_sizes(text: bytes) -> list[int]:
        starts = range(0, len(text), SEGMENT_BYTES)
        segments = [
            b" " + text[start : start + SEGMENT_BYTES] + _PADDING for start in starts
        ]
        return [sum(map(len, map(compress, segments))) for compress in compressors]

    def classify(texts: pa.Array) -> pa.Array:
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\pL\pM ][^\pL\pM]*", " "
        )
        sizes = np.array(
            [
                get_compressed_sizes(text)
                for text in normalized.cast(pa.large_binary()).to_pylist()
            ]
        )
        best_idx = sizes[:, : len(languages)].argmin(axis=1)
        runner_up_size = np.maximum(np.partition(sizes, 1)[:, 1], 1)
        is_classifiable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        is_classifiable &= bool(dictionaries)
        score = np.where(
            is_classifiable,
            1 - sizes[np.arange(len(texts)), best_idx] / runner_up_size,
            0.0,
        )
        return pa.StructArray.from_arrays(
            [
                np.where(is_classifiable, languages[best_idx], UNDETERMINED),
                score,
                ~is_classifiable | (score < min_margin),
            ],
            ["lang_pred", "score", "rejected"],
        )

    return classify


def _make_compressor(content: bytes) -> Callable[[bytes], bytes]:
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=max(len(content).bit_length() + 1, 17),
        hash_log=17,
        chain_log=17,
        search_log=3,
        min_match=4,
    )
    # Zstandard does not index the last eight bytes of a dictionary.
    padded = b" " + content + b" " * 8
    dictionary = zstandard.ZstdCompressionDict(
        padded, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        compression_params=params, dict_data=dictionary
    ).compress
