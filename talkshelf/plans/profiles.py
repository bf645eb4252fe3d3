"""Lightweight data profiling jobs to run before more expensive ones."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    floor,
    inline,
    least,
    lit,
    spark_partition_id,
)

from talkshelf.functions.text import count_words
from talkshelf.sources.tables import load_table

PROFILED_COLUMNS = ("video_id", "video_url", "mp4_url", "vtt", "transcript")
PERCENTILES = (50, 90, 99)

# 2 ** 16 registers give a standard error of 0.4%.
HLL_LG_CONFIG_K = 16

# With this many counters, the error in any text's count is at most 0.05% of the total cue count.
MAX_TRACKED_TEXTS = 6000

# Merge sketches in two stages so that no single task receives one from every task of a large scan.
SKETCHES_PER_MERGE = 1000


def approx_uniqueness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, in one scan, the number of duplicates in each column that should be unique."""
    # Hash the values first because the HLL sketch ignores empty strings.
    sketch_exprs = [f"""struct(
            count({name}) AS filled,
            count_if({name} IS NULL) AS nulls,
            hll_sketch_agg(nvl2({name}, xxhash64({name}), NULL), {HLL_LG_CONFIG_K}) AS sketch
        ) AS {name}""" for name in PROFILED_COLUMNS]
    merge_exprs = [f"""struct(
            '{name}' AS column_name,
            coalesce(sum({name}.filled), 0) AS filled,
            coalesce(sum({name}.nulls), 0) AS nulls,
            hll_sketch_estimate(hll_union_agg({name}.sketch)) AS distinct_values
        )""" for name in PROFILED_COLUMNS]
    return (
        load_table(spark, data_dir, "transcript_input")
        .groupBy(_merge_group_id())
        .agg(*map(expr, sketch_exprs))
        .agg(array(*map(expr, merge_exprs)).alias("profiles"))
        .select(inline("profiles"))
        .withColumn("distinct_values", least("distinct_values", "filled"))
        .withColumn("surplus", expr("filled - distinct_values"))
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of transcript length, in words, for each speaker.

    Length has low cardinality regardless of the record count, so a histogram of lengths is no
    larger than a sketch and gives exact percentiles.
    """
    speaker_window = Window.partitionBy("preacher")
    cumulative_pct = (
        100
        * F.sum("count").over(speaker_window.orderBy("length"))
        / F.sum("count").over(speaker_window)
    )
    return (
        load_table(spark, data_dir, "transcript_input")
        .filter("transcript IS NOT NULL")
        .groupBy("preacher", count_words("transcript").alias("length"))
        .count()
        .withColumn("reached", cumulative_pct)
        .groupBy("preacher")
        .agg(
            F.sum("count").alias("records"),
            F.max("length").alias("longest"),
            *(
                expr(f"min(length) FILTER (WHERE reached >= {p}) AS p{p}")
                for p in PERCENTILES
            ),
        )
    )


def approx_placeholder_cues(
    spark: SparkSession, data_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Find likely placeholders: caption texts making up roughly ``min_share`` or more of all cues.

    Texts are counted with fixed-size top-k sketches to avoid grouping the long tail of rare values.
    """
    return (
        load_table(spark, data_dir, "caption_cues")
        .filter("text IS NOT NULL")
        .select("video_id", "cue_pos", "text")
        .distinct()
        .groupBy(_merge_group_id())
        .agg(
            count("*").alias("cues"),
            expr(f"approx_top_k_accumulate(text, {MAX_TRACKED_TEXTS}) AS sketch"),
        )
        # A constant key returns no rows on empty input; a global aggregate fails on zero sketches.
        .groupBy(lit("all"))
        .agg(
            F.sum("cues").alias("total"),
            expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_TEXTS}) AS sketch"),
        )
        .selectExpr(
            "total", f"inline(approx_top_k_estimate(sketch, {MAX_TRACKED_TEXTS}))"
        )
        .filter(col("count") >= min_share * col("total"))
        .selectExpr("item AS text", "count AS cues")
    )


def _merge_group_id() -> Column:
    return floor(spark_partition_id() / SKETCHES_PER_MERGE)
