"""Tests that Python worker memory stays bounded regardless of partition size."""

import gc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from talkshelf.functions import batches
from talkshelf.functions.wordpiece import BoundedCache, Tokenizer
from talkshelf.plans import loads
from talkshelf.streaming.videos import stream_ingest_archive

MB = 2**20
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_text_batches_preserve_values_and_order(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 6)
    input_batches = [["abc", None, "def", "山川", "a longer text", "", "g"], [], [None]]
    result = batches.iter_text_batches(
        pa.array(texts, pa.string()) for texts in input_batches
    )
    assert list(result) == [
        ["abc", None, "def"],
        ["山川"],
        ["a longer text"],
        ["", "g"],
        [None],
    ]


def test_cache_size_is_bounded_for_short_keys():
    cache = BoundedCache(int)
    assert all(cache[str(number)] == number for number in range(250_000))
    assert len(cache) <= 100_000
