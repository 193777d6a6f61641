"""Score texts with an add-one smoothed unigram model that supports any vocabulary size."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.llm.arrays import sha256_digests, hash_strings, split_words
from rowferry.llm.census import NO_MARK, BlockKeyCounts, map_with_global_counts
from rowferry.llm.frames import left_join_results, digest, materialize, text_or_empty

_TOTALS_SCHEMA = "digest binary, training boolean, n_words long, n_known long, n_new long, logs double"


@dataclass(frozen=True)
class UnigramScores:
    """Unigram scores for the distinct texts of a corpus, keyed by text digest.

    Texts are split on ASCII whitespace, A-Z is lower-cased, and one end token is appended. Null or
    empty text has only the end token. Words are compared by their 64-bit hashes.
    """

    scores: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, training: Column) -> UnigramScores:
        """Train on the rows where `training` is true, including duplicates, and score every text."""
        is_training = F.coalesce(training, F.lit(False)).alias("training")
        input_df = docs.select("doc_id", text_or_empty().alias("text"), is_training)
        stats_df = materialize(
            map_with_global_counts(
                input_df,
                _count_training_words,
                _TOTALS_SCHEMA,
                exact=True,
                distinct=False,
            )
        )
        totals_df = stats_df.selectExpr(
            "count_if(training)", "sum(n_words * int(training))", "sum(n_new)"
        )
        n_texts, n_words, n_distinct = (total or 0 for total in totals_df.first())
        end_token_known = int(n_texts > 0)

        n_tokens = F.col("n_words") + 1
        train_tokens = n_words + n_texts
        log_total = math.log10(train_tokens + n_distinct + end_token_known + 1)
        scores_df = stats_df.dropDuplicates(["digest"]).select(
            "digest",
            n_tokens.alias("n_tokens"),
            (F.col("n_known") + end_token_known).alias("n_known"),
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            (F.col("logs") + math.log10(n_texts + 1) - n_tokens * log_total).alias(
                "base_score"
            ),
        )
        return cls(scores_df)

    def add_to(self, docs: DataFrame) -> DataFrame:
        """Left-join the score columns onto `docs`; texts that were not scored get nulls.

        Adds `n_tokens`; `n_known`, the number of tokens seen in training; `train_tokens`, N; and
        `base_score`, the sum of log10((count + 1) / (N + V + 1)), where V is the training
        vocabulary size.
        """
        return left_join_results(docs, self.scores, {"digest": digest(text_or_empty())})


def _count_training_words(rows: pa.RecordBatch, block: int) -> BlockKeyCounts:
    """Count a block's training words. The first block containing a word also counts it as new."""
    words = split_words(pc.ascii_lower(rows["text"]))
    is_training = rows["training"].to_numpy(zero_copy_only=False)
    local_counts = np.bincount(
        words.index[is_training[words.row]], minlength=len(words.distinct)
    )

    def compute_row_stats(
        global_counts: np.ndarray, first_blocks: np.ndarray
    ) -> pa.Table:
        n_new = np.zeros(len(rows), np.int64)
        n_new[0] = np.count_nonzero(first_blocks == block)
        log_sums = np.bincount(
            words.row, np.log10(global_counts + 1)[words.index], len(rows)
        )
        return pa.table(
            {
                "digest": sha256_digests(rows["text"]),
                "training": is_training,
                "n_words": np.bincount(words.row, minlength=len(rows)),
                "n_known": np.bincount(
                    words.row[(global_counts > 0)[words.index]], minlength=len(rows)
                ),
                "n_new": n_new,
                "logs": log_sums.astype(float),
            }
        )

    return BlockKeyCounts(
        hash_strings(words.distinct),
        compute_row_stats,
        local_counts,
        np.where(local_counts > 0, block, NO_MARK),
    )
