"""Exact token counts for every context limit from a histogram of encoded lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Lengths in one block of the two-level sums.
BLOCK = 1024


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Number of documents per encoded length: ``n_tokens, documents``.  A null length counts as 0."""
    return lengths.groupBy(F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens")).agg(
        F.count(F.lit(1)).alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each context limit keeps and cuts, one row per distinct encoded length taken as the limit.

    ========================  =====================================================
    ``context_limit``         the length
    ``documents``             documents of exactly this length
    ``documents_over``        longer documents, which the limit truncates
    ``tokens_over``           all tokens of those longer documents
    ``tokens_kept``           tokens left when every document is cut at the limit
    ``tokens_cut``            tokens lost by that
    ``share_within``          share of documents that fit: the limit is this quantile
    ========================  =====================================================

    Limits between two lengths follow from the next smaller row, as
    ``tokens_kept`` rises by ``documents_over`` per token of context.  Suffix
    sums run within blocks of lengths; only one total per block is summed over
    all blocks.  No documents give no rows.
    """
    tokens = F.col("n_tokens") * F.col("documents")
    rows = histogram.withColumn("block", F.floor(F.col("n_tokens") / BLOCK)).withColumn("tokens", tokens)
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    blocks = rows.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t")).select(
        "block",
        F.coalesce(F.sum("d").over(later), F.lit(0)).alias("later_documents"),
        F.coalesce(F.sum("t").over(later), F.lit(0)).alias("later_tokens"),
        F.sum("d").over(whole).alias("all_documents"),
        F.sum("t").over(whole).alias("all_tokens"))
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    over = F.col("later_documents") + F.coalesce(F.sum("documents").over(longer), F.lit(0))
    tokens_over = F.col("later_tokens") + F.coalesce(F.sum("tokens").over(longer), F.lit(0))
    cut = F.col("tokens_over") - F.col("documents_over") * F.col("n_tokens")
    return (rows.join(blocks, "block")
            .withColumn("documents_over", over)
            .withColumn("tokens_over", tokens_over)
            .select(F.col("n_tokens").alias("context_limit"), "documents", "documents_over", "tokens_over",
                    (F.col("all_tokens") - cut).alias("tokens_kept"), cut.alias("tokens_cut"),
                    (1 - F.col("documents_over") / F.col("all_documents")).alias("share_within")))
