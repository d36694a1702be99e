"""Validation reports over the whole patient line feed.

Both reports are order-dependent (what arrived *before* a line), which a naive window over a
whole feed would evaluate in one task. They are written so that no task ever holds more than
a bounded block of lines or the copies of one record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.streaming.feed import PARSED_FEED_SQL, RECORD_NAMES, records

BLOCK_LINES = 1_000_000


def late_lines(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Per feed: lines, late lines and the largest lateness in seconds.

    A line is late when its ``received_at`` is earlier than that of a line of the same feed
    read before it (smaller ``line_id``). The running maximum is computed in three bounded
    steps: the maximum of each block of ``block_lines`` line ids, the maximum over all earlier
    blocks (a window over the small per-block table), and a running maximum inside each block.
    """
    rows = lines.select("feed", "line_id", "received_at", F.floor(F.col("line_id") / F.lit(block_lines)).alias("block"))
    per_block = rows.groupBy("feed", "block").agg(F.max("received_at").alias("_block_max"))
    earlier_blocks = Window.partitionBy("feed").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_block.withColumn("_prior_max", F.max("_block_max").over(earlier_blocks)).drop("_block_max")
    earlier_lines = Window.partitionBy("feed", "block").orderBy("line_id").rowsBetween(Window.unboundedPreceding, -1)
    within = rows.withColumn("_run_max", F.max("received_at").over(earlier_lines))
    joined = within.join(prior, ["feed", "block"])
    seen_max = F.greatest(F.col("_run_max"), F.col("_prior_max"))
    lag = F.timestamp_diff("MICROSECOND", F.col("received_at"), seen_max) / F.lit(1e6)
    flagged = joined.withColumn("_lag", F.when(F.col("received_at") < seen_max, lag))
    return flagged.groupBy("feed").agg(
        F.count("*").alias("n_lines"),
        F.count("_lag").alias("n_late"),
        F.max("_lag").alias("max_late_seconds"),
    )


def resent_records(lines: DataFrame) -> DataFrame:
    """Per feed: parsed records and those that repeat a record read earlier on either feed.

    Records are compared on all twelve fields (nulls equal). Lines are first aggregated per
    (record, feed) with map-side partial aggregation, so a record sent millions of times is as
    cheap as any other; the window that finds the feed where a record came first then sees at
    most one row per feed.
    """
    parsed = records(lines)
    per_feed = parsed.groupBy(*RECORD_NAMES, "feed").agg(F.min("line_id").alias("_first"), F.count("*").alias("_n"))
    order = Window.partitionBy(*RECORD_NAMES).orderBy("_first")
    ranked = per_feed.withColumn("_rank", F.row_number().over(order))
    resent = F.when(F.col("_rank") == 1, F.col("_n") - 1).otherwise(F.col("_n"))
    return ranked.groupBy("feed").agg(F.sum("_n").alias("n_records"), F.sum(resent).alias("n_resent"))


FEED_LATE_LINES_SQL = """
WITH l AS (SELECT feed, line_id, received_at,
                  max(received_at) OVER (PARTITION BY feed ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
           FROM patient_feed)
SELECT feed, count(*) AS n_lines, count(*) FILTER (WHERE received_at < m) AS n_late,
       max(epoch_us(m) - epoch_us(received_at)) FILTER (WHERE received_at < m) / 1e6 AS max_late_seconds
FROM l GROUP BY feed
"""

FEED_RESENT_RECORDS_SQL = f"""WITH {PARSED_FEED_SQL},
k AS (SELECT feed, row_number() OVER (PARTITION BY {', '.join(RECORD_NAMES)} ORDER BY line_id) AS copy FROM r WHERE NOT blank)
SELECT feed, count(*) AS n_records, count(*) FILTER (WHERE copy > 1) AS n_resent FROM k GROUP BY feed
"""
