"""Tests for the speaker and gibberish classifiers, evaluated on held-out videos."""

from statistics import mean

import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Observation
from pyspark.sql.functions import count

from talkshelf.operators.gibberish import score_gibberish
from talkshelf.operators.speakers import SpeakerClassifier, build_video_features
from talkshelf.plans.learning import learn_gibberish_chunks, learn_unknown_preachers
from talkshelf.sources.tables import load_table
from tests.support import assert_rows_equal, collect_records

HOLDOUT_VIDEOS = """
SELECT video_id, min(preacher) FILTER (preacher NOT IN ('unknown', 'evaluate')) AS label
FROM stored_chunks WHERE video_id IS NOT NULL AND chunk IS NOT NULL
GROUP BY video_id HAVING label IS NULL OR video_id % 5 = 0
"""


def test_speaker_classifier_is_accurate_and_saved_model_matches(
    spark, large_tables, tmp_path
):
    result_df = learn_unknown_preachers(spark, large_tables.folder, str(tmp_path))
    expected = large_tables.query(HOLDOUT_VIDEOS).to_pylist()
    assert_rows_equal(result_df.select("video_id", "label"), expected)
    rows = collect_records(result_df)
    is_correct = [row["predicted"] == row["label"] for row in rows if row["label"]]
    assert mean(is_correct) >= 0.8
    assert all(0 <= row["confidence"] <= 1 for row in rows)
    assert mean(row["confidence"] for row in rows if row["label"]) == pytest.approx(
        mean(is_correct), abs=0.1
    )
    metrics = pq.read_table(tmp_path / "speaker_accuracy.parquet").to_pylist()
    assert metrics == [
        {"held_out": len(is_correct), "accuracy": pytest.approx(mean(is_correct))}
    ]

    model = SpeakerClassifier.load(str(tmp_path / "speaker_model"))
    holdout_df = load_table(spark, large_tables.folder, "stored_chunks")
    holdout_df = holdout_df.filter("video_id % 5 = 0 AND chunk IS NOT NULL")
    predictions_df = model.predict(build_video_features(holdout_df, model.vocabulary))
    assert_rows_equal(predictions_df, [row for row in rows if row["video_id"] % 5 == 0])


@pytest.mark.parametrize(
    "video_id, preacher, proposal",
    [(1, "ada", ("ada", 1.0)), (1, "unknown", (None, None)), (10, "ada", (None, None))],
)
def test_handles_zero_or_one_training_speaker(
    spark, make_tables, video_id, preacher, proposal
):
    chunks = [
        {"chunk_id": "a", "video_id": video_id, "preacher": preacher, "chunk": ""},
        {"chunk_id": "b", "video_id": 5, "chunk": "lamp river"},
    ]
    result_df = learn_unknown_preachers(spark, make_tables(stored_chunks=chunks).folder)
    assert result_df.filter("video_id = 5").collect() == [(5, None, *proposal)]


def test_gibberish_classifier_separates_classes_and_saved_model_matches(
    spark, large_tables, tmp_path, caplog
):
    rows = collect_records(
        learn_gibberish_chunks(spark, large_tables.folder, str(tmp_path))
    )
    positives, negatives = (
        [r for r in rows if r["gibberish"] is label] for label in (True, False)
    )
    assert (
        mean(pos["score"] > neg["score"] for pos in positives for neg in negatives)
        >= 0.85
    )
    assert mean(row["flagged"] for row in positives) >= 0.7
    assert mean(row["flagged"] for row in negatives) <= 0.02
    assert all(
        0 <= row["score"] <= 1 and row["flagged"] == (row["score"] >= 0.5)
        for row in rows
    )
    assert "look like gibberish" in caplog.text

    model = LogisticRegressionModel.load(str(tmp_path / "gibberish_model"))
    scoring_df = load_table(spark, large_tables.folder, "stored_chunks").filter(
        "chunk IS NOT NULL AND (gibberish IS NULL OR coalesce(video_id, 0) % 5 = 0)"
    )
    assert_rows_equal(
        score_gibberish(scoring_df, model).select("chunk_id", "gibberish", "score"),
        rows,
    )


def test_scoring_works_in_session_with_observed_metrics(spark, awkward_tables):
    spark.range(1).observe(Observation(), count("*")).collect()
    assert not learn_gibberish_chunks(spark, awkward_tables.folder).isEmpty()


def test_single_class_training_set_flags_nothing(spark, make_tables):
    chunks = [
        {"chunk_id": "a", "video_id": 1, "chunk": "lamp", "gibberish": True},
        {"chunk_id": "b", "chunk": "lamp", "gibberish": False},
    ]
    result_df = learn_gibberish_chunks(spark, make_tables(stored_chunks=chunks).folder)
    assert result_df.collect() == [("b", False, 0.0, False)]


@pytest.mark.parametrize("job", [learn_unknown_preachers, learn_gibberish_chunks])
def test_empty_collection_returns_no_rows(spark, empty_tables, job):
    assert job(spark, empty_tables.folder).isEmpty()
