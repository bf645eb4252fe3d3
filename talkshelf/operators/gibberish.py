"""Detect gibberish chunks with a logistic regression trained on hand-labelled examples."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    xxhash64,
    zip_with,
)

from talkshelf.functions.text import split_words
from talkshelf.sources.folders import checkpoint

# Patterns that indicate noise or mojibake (text decoded with the wrong character set).
GIBBERISH_PATTERNS = (
    r"\p{L}[0-9]|[0-9]\p{L}",
    r"(?i)[b-df-hj-np-tv-xz]{4,}",
    r"[ÂÃâ][^\x00-\x7f]|�",
)


def fit_gibberish_model(labelled_chunks: DataFrame) -> LogisticRegressionModel | None:
    """Train on ``chunk`` and its ``gibberish`` label; return None unless both classes occur."""
    training_df = checkpoint(
        _with_features(labelled_chunks).select(
            array_to_vector("features").alias("features"),
            expr("int(gibberish) AS label"),
        )
    )
    if training_df.select("label").distinct().count() < 2:
        return None
    return LogisticRegression(regParam=0.001, maxIter=15, tol=1e-4).fit(training_df)


def score_gibberish(
    chunks: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Add a ``score`` from 0 to 1, based only on the text, and ``flagged`` for scores >= 0.5.

    If ``model`` is None, every score is 0.
    """
    if model is None:
        scored_df = chunks.withColumn("score", lit(0.0))
    else:
        # Send only the coefficients to the tasks: a newly fitted model references the SparkSession.
        terms = (
            col("features")[i] * float(w) for i, w in enumerate(model.coefficients)
        )
        score = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
        scored_df = _with_features(chunks).select(*chunks.columns, score.alias("score"))
    return scored_df.withColumn("flagged", col("score") >= 0.5)


def _with_features(chunks: DataFrame) -> DataFrame:
    """Add ``features``: per-word rates of repeated bigrams and ``GIBBERISH_PATTERNS`` matches.

    Repeated bigrams indicate a speech recognizer stuck in a loop.
    """
    word_count = greatest(array_size("_words"), lit(1))

    def rate_per_word(occurrences: Column) -> Column:
        return least(occurrences / word_count, lit(1.0))

    bigrams = zip_with(
        "_words", F.slice("_words", 2, word_count), lambda a, b: xxhash64(a, b)
    )
    features = array(
        rate_per_word(array_size("_words") - array_size(array_distinct(bigrams))),
        *(
            rate_per_word(regexp_count("chunk", lit(pattern)))
            for pattern in GIBBERISH_PATTERNS
        ),
    )
    return chunks.withColumn("_words", split_words("chunk")).withColumn(
        "features", features
    )
