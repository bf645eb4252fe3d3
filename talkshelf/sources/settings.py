"""Manually maintained config tables: label rules, speaker aliases, section lookup and vocabulary.

Rules, aliases and the vocabulary are embedded in the query plan, so their sizes are checked on
read. The lookup remains a DataFrame. Two scalar settings come from the Spark session config.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, expr, inline

from talkshelf.functions.expressions import array_literal
from talkshelf.functions.labels import SpeakerAlias, LabelRule
from talkshelf.functions.urls import PAGE_PREFIX
from talkshelf.functions.wordpiece import Tokenizer
from talkshelf.sources.tables import collect_bounded, load_table

DEFAULT_EMBEDDING_DIM = 64
MAX_SETTINGS_ROWS = 10_000
MAX_VOCABULARY_SIZE = 500_000


@dataclass(frozen=True)
class CatalogSettings:
    """Settings that determine a video's labels, speaker and URL."""

    rules: list[LabelRule]
    aliases: list[SpeakerAlias]
    lookup: DataFrame
    page_prefix: str


def page_prefix(spark: SparkSession) -> str:
    """Return the prefix that precedes the video ID in a video page URL."""
    return spark.conf.get("spark.talkshelf.pagePrefix", PAGE_PREFIX)


def get_embedding_dim(spark: SparkSession) -> int:
    """Return the dimension of the stored embeddings and token vectors."""
    return int(spark.conf.get("spark.talkshelf.dimensions", str(DEFAULT_EMBEDDING_DIM)))


def load_settings(spark: SparkSession, data_dir: str) -> CatalogSettings:
    """Load the label rules, speaker aliases, section lookup and page prefix."""
    return CatalogSettings(
        load_rules(spark, data_dir),
        load_aliases(spark, data_dir),
        load_table(spark, data_dir, "section_lookup"),
        page_prefix(spark),
    )


def load_rules(spark: SparkSession, data_dir: str) -> list[LabelRule]:
    """Load the deny and rewrite rules, sorted by ascending priority."""
    return [
        LabelRule(**row) for row in _collect_by_priority(spark, data_dir, "label_rules")
    ]


def load_aliases(spark: SparkSession, data_dir: str) -> list[SpeakerAlias]:
    """Load the speaker aliases, sorted by ascending priority."""
    rows = _collect_by_priority(spark, data_dir, "speaker_aliases")
    return [SpeakerAlias(row["alias"], row["canonical"]) for row in rows]


def load_tokenizer(spark: SparkSession, data_dir: str) -> Tokenizer:
    """Build a tokenizer from the vocabulary in ``wordpieces``."""
    tokens = load_table(spark, data_dir, "wordpieces").select("token")
    return Tokenizer(
        collect_bounded(tokens, MAX_VOCABULARY_SIZE, "tokens")["token"].to_pylist()
    )


def unpivot_lookup(wide_df: DataFrame) -> DataFrame:
    """Unpivot a settings record with one column per section into ``(section, preacher)`` rows.

    Spark reads a JSON object keyed by section in this wide format. Columns are selected by
    position, so their names may contain dots, spaces and backticks, or differ only in case.
    """
    sections = wide_df.columns
    fields = [f"field_{position}" for position in range(len(sections))]
    preachers = expr(f"CAST(array({', '.join(fields)}) AS ARRAY<STRING>)")
    pairs = arrays_zip(array_literal(sections, "string"), preachers)
    return wide_df.toDF(*fields).select(inline(pairs)).toDF("section", "preacher")


def _collect_by_priority(spark: SparkSession, data_dir: str, name: str) -> list[dict]:
    table = collect_bounded(
        load_table(spark, data_dir, name), MAX_SETTINGS_ROWS, f"rows in {name}"
    )
    return table.sort_by("priority").to_pylist()
