"""Turn raw documents into a deduplicated, balanced and tokenized training corpus.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the input columns, passing extra columns through unchanged regardless of their
names. Text is never truncated, and an empty input produces an empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.llm.frames import materialize
from rowferry.llm.jaccard import drop_near_duplicates
from rowferry.llm.language import UNDETERMINED, LanguageModel
from rowferry.llm.mixing import Mixture, keyword_topic, word_count
from rowferry.llm.queries import MIX_BUDGET, MIX_TARGETS, N_TOPICS, default_codec
from rowferry.llm.repeats import remove_repeats
from rowferry.session import workspace
from rowferry.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.5


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that have a dominant language, and set `lang` to that language.

    The model is trained on the documents' own non-null labels. Documents whose text is null or has
    no letters are dropped, and the result is empty if no document is labeled. Identical texts get
    the same prediction, and ties between languages are broken alphabetically.
    """
    predictions_df = LanguageModel.fit(docs).identify(_pack_row(docs, "text"))
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return _unpack_row(predictions_df.filter(is_confident), lang="lang_pred")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest `doc_id` (nulls last) in each group of near duplicates.

    Identical rows are deduplicated. Texts that are null or have no words are not treated as
    duplicates if their ids differ.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur under a smaller `doc_id` (nulls last), and update `n_chars`.

    Documents that have no text or are left with none are dropped. Rows with the same id are not
    deduplicated against each other.
    """
    deduped_df = remove_repeats(
        _pack_row(docs, "doc_id", "text", replaced="text")
    ).filter("kept_text != ''")
    return _unpack_row(
        deduped_df, text="kept_text", n_chars="bigint(length(kept_text))"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the target source, language and topic proportions, treating null as a category.

    Sampling is deterministic by `doc_id`, so duplicate rows are kept or dropped together. Null text
    is treated as empty.
    """
    packed_df = _pack_row(docs, "doc_id", "text", "source", "lang")
    packed_df = packed_df.withColumn("topic", keyword_topic(N_TOPICS))
    mixture = Mixture.fit(packed_df, word_count(), MIX_TARGETS, MIX_BUDGET)
    return _unpack_row(mixture.sample(packed_df.drop("text")))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's `text` with its token `ids`, `n_tokens` and `decoded_sha256`.

    Null text has no tokens. Input columns with those names are overwritten, and `decoded` is dropped.
    """
    encoded_df = default_codec().encode_and_decode(docs)
    summary_columns = {
        "n_tokens": F.size("ids").cast("long"),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded_df.withColumns(summary_columns).drop("text", "decoded")


STAGES = [
    ("language_id", identify_languages),
    ("jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with workspace(spark) as work:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir), work)
        return materialize(final_stage(spark, docs, sf_dir))


def _pack_row(
    docs: DataFrame, *required_columns: str, replaced: str | None = None
) -> DataFrame:
    """Select an operator's inputs and nest the full row in a `row` struct to avoid name collisions."""
    row = F.struct("*").withField(replaced, F.lit("")) if replaced else F.struct("*")
    return docs.select(*required_columns, row.alias("row"))


def _unpack_row(packed_df: DataFrame, **overrides: str) -> DataFrame:
    row = F.col("row")
    for name, expression in overrides.items():
        row = row.withField(name, F.expr(expression))
    return packed_df.select(row.alias("row")).select("row.*")
