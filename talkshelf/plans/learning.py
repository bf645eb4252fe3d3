"""Jobs that train classifiers on the collection's labels, holding out every fifth video id."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull

from talkshelf.operators.gibberish import fit_gibberish_model, score_gibberish
from talkshelf.operators.speakers import (
    SpeakerClassifier,
    fit_vocabulary,
    build_video_features,
)
from talkshelf.sources.collections import load_chunks
from talkshelf.sources.folders import checkpoint, new_unique_path
from talkshelf.sources.tables import repartition_if_small, write_stage

log = logging.getLogger(__name__)


def learn_unknown_preachers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a speaker classifier on chunk text, and predict the speaker of unlabelled videos.

    Held-out videos also get a prediction, alongside their true ``label``. The model, the
    predictions and the holdout accuracy are saved.
    """
    output_dir = output_dir or new_unique_path(spark)
    chunks = repartition_if_small(load_chunks(spark, data_dir)).dropna(
        subset=["video_id", "chunk"]
    )
    vocabulary = fit_vocabulary(chunks)
    videos = checkpoint(build_video_features(chunks, vocabulary))
    is_training = isnotnull("label") & _is_training_row()
    training_df = videos.filter(is_training)
    inference_df = videos.filter(~is_training)
    if training_df.isEmpty():
        log.warning("no attributed videos to learn from")
        return inference_df.selectExpr(
            "video_id",
            "label",
            "string(NULL) AS predicted",
            "double(NULL) AS confidence",
        )

    model = SpeakerClassifier.fit(training_df, vocabulary)
    model.save(f"{output_dir}/speaker_model")
    predictions = write_stage(
        model.predict(inference_df), output_dir, "speaker_proposals"
    )
    metrics = predictions.selectExpr(
        "count(label) AS held_out", "avg(int(predicted = label)) AS accuracy"
    )
    holdout_count, accuracy = write_stage(
        metrics, output_dir, "speaker_accuracy"
    ).first()
    log.info("accuracy on %d held-out videos: %s", holdout_count, accuracy)
    return predictions


def learn_gibberish_chunks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a gibberish classifier on hand-labelled chunks, and score all other chunks.

    The model and the scores are saved. Flagged chunks trigger a warning but are not removed.
    """
    output_dir = output_dir or new_unique_path(spark)
    chunks = repartition_if_small(load_chunks(spark, data_dir)).filter(
        "chunk IS NOT NULL"
    )
    is_training = isnotnull("gibberish") & _is_training_row()
    model = fit_gibberish_model(chunks.filter(is_training))
    if model is None:
        log.warning("the labelled chunks do not show both gibberish and sound text")
    else:
        model.save(f"{output_dir}/gibberish_model")
    scored = score_gibberish(chunks.filter(~is_training), model)
    scores = write_stage(
        scored.select("chunk_id", "gibberish", "score", "flagged"),
        output_dir,
        "gibberish_scores",
    )
    if flagged_count := scores.filter("flagged").count():
        log.warning("%d chunks look like gibberish", flagged_count)
    return scores


def _is_training_row() -> Column:
    return expr("video_id IS NOT NULL AND video_id % 5 != 0")
