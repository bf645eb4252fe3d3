"""Speaker classification using naive Bayes on per-video word counts."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import CountVectorizerModel, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    array_size,
    col,
    exp,
    explode,
    lit,
    lower,
    regexp_extract_all,
    sqrt,
    when,
)

from talkshelf.functions.labels import is_speaker

# Common words capture speaking style. Rarer ones mostly reflect the topic and mislead the model.
MIN_DOC_FREQUENCY = 0.01


def fit_vocabulary(chunks: DataFrame) -> CountVectorizerModel:
    """Build a vocabulary of the words that meet the minimum document frequency across chunks.

    Regardless of the number of chunks, the vocabulary size is at most 100 times the average
    chunk's word count, so it is safe to collect.
    """
    frequent_words = (
        chunks.select(explode(array_distinct(_tokenize_chunk())).alias("word"))
        .groupBy("word")
        .count()
        .filter(col("count") >= MIN_DOC_FREQUENCY * chunks.count())
        .collect()
    )
    # Spark's models need at least one feature, even if no chunk has a word.
    vocabulary = sorted(row.word for row in frequent_words) or [""]
    return CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="words", outputCol="counts"
    )


def build_video_features(
    chunks: DataFrame, vectorizer: CountVectorizerModel
) -> DataFrame:
    """Return each video's word counts as ``features`` and its speaker, if known, as ``label``.

    Counts are aggregated map-side, so a video of any length shuffles one vector per task.
    """
    label = F.min(when(is_speaker("preacher"), col("preacher")))
    return (
        vectorizer.transform(chunks.withColumn("words", _tokenize_chunk()))
        .groupBy("video_id")
        .agg(
            label.alias("label"),
            Summarizer.sum(col("counts")).alias("features"),
            F.sum(array_size("words") + 1).alias("length"),
        )
    )


@dataclass(frozen=True)
class SpeakerClassifier:
    """Predict one of the speakers seen in training for each row of ``build_video_features``."""

    vocabulary: CountVectorizerModel
    classifier: NaiveBayesModel
    names: IndexToString

    @classmethod
    def fit(cls, training_df: DataFrame, vectorizer: CountVectorizerModel) -> Self:
        """Train on labelled videos; at least one is required."""
        indexer = StringIndexer(inputCol="label", outputCol="speaker").fit(training_df)
        classifier = NaiveBayes(labelCol="speaker").fit(indexer.transform(training_df))
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="predicted", labels=indexer.labels
        )
        return cls(vectorizer, classifier, label_decoder)

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a saved model."""
        return cls(*PipelineModel.load(path).stages)

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        PipelineModel([self.vocabulary, self.classifier, self.names]).save(path)

    def predict(self, videos: DataFrame) -> DataFrame:
        """Return each video's ``predicted`` speaker and a ``confidence`` between 0 and 1.

        Naive Bayes assumes that words are independent, which makes it overconfident. Confidence
        is therefore a softmax whose temperature is the square root of the word count.
        """
        scores = col("scores")

        def add_odds(acc: Column, score: Column) -> Column:
            return acc + exp((score - array_max(scores)) / sqrt("length"))

        confidence = 1 / aggregate(scores, lit(0.0), add_odds)
        return (
            self.names.transform(self.classifier.transform(videos))
            .withColumn("scores", vector_to_array("rawPrediction"))
            .select("video_id", "label", "predicted", confidence.alias("confidence"))
        )


def _tokenize_chunk() -> Column:
    return regexp_extract_all(lower("chunk"), lit(r"[\p{L}\p{M}]+"), 0)
