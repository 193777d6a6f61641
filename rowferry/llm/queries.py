"""Predefined queries that run the corpus operators on the `documents` and `pages` tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.llm.bpe import BytePairCodec
from rowferry.llm.context_mixing import ContextMixer
from rowferry.llm.frames import materialize
from rowferry.llm.jaccard import link_components
from rowferry.llm.language import LanguageModel
from rowferry.llm.mixing import Mixture, Tempered, keyword_topic, word_count
from rowferry.llm.quality import evaluate_quality, add_text_statistics
from rowferry.llm.repeats import remove_repeats
from rowferry.llm.successors import with_next_row
from rowferry.llm.syncmers import fingerprint_to_hex, fingerprint, jaccard_similarity
from rowferry.llm.unigram import UnigramScores
from rowferry.llm.url_filter import (
    ALLOW,
    BLOCK,
    AssociationRules,
    apply_url_rules,
    filter_urls,
)
from rowferry.session import create_small_dataframe
from rowferry.sources.tables import read_table

# Sample half of the tokens, weighting sources, languages and topics by the square root of size.
MIX_TARGETS = {"source": Tempered(0.5), "lang": Tempered(0.5), "topic": Tempered(0.5)}
MIX_BUDGET = 0.5
N_TOPICS = 8

URL_LIST = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
TOKENIZER_FILE = "word_bpe_49k.json"

# The SQL below provides DuckDB reference implementations of the queries, where expressible in SQL.
_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')".format
)
_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')".format


def default_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load `TOKENIZER_FILE` from `tokenizer_dir`, falling back to the TOKENIZER_DIR env var."""
    return BytePairCodec(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    )


def raked_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate under `MIX_TARGETS` and whether it is sampled."""
    docs = read_table(spark, data_dir, "documents")
    topic = keyword_topic(N_TOPICS).alias("topic")
    n_tokens = word_count().alias("n_tokens")
    attributes_df = materialize(
        docs.select("doc_id", "source", "lang", topic, n_tokens)
    )
    draws_df = Mixture.fit(
        attributes_df, F.col("n_tokens"), MIX_TARGETS, MIX_BUDGET
    ).draw(attributes_df)
    return draws_df.withColumn("sampled", F.col("n_copies") > 0).drop("n_copies")


def syncmer_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's fingerprint and its similarity to an edited copy and an unrelated text.

    The edit replaces the second half of the text with the beginning of the next document.
    """
    docs = read_table(spark, data_dir, "documents")
    paired_df = with_next_row(docs, {"prints": fingerprint(F.col("text"))})
    n_chars = F.length("text")
    half_length = F.shiftright(n_chars, 1)
    edited_text = F.concat(
        F.left("text", n_chars - half_length), F.left("next.text", half_length)
    )
    edited_df = paired_df.withColumn("edited", edited_text).withColumn(
        "changed", fingerprint(F.col("edited"))
    )
    return edited_df.select(
        "doc_id",
        n_chars.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint_to_hex(F.col("prints")).alias("fingerprint"),
        fingerprint_to_hex(F.col("changed")).alias("edited_fingerprint"),
        jaccard_similarity(F.col("prints"), F.col("changed")).alias("near_edited"),
        jaccard_similarity(F.col("prints"), F.col("next.prints")).alias("near_next"),
    )


def bpe_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's token count and SHA-256 digests of its token IDs and decoded text."""
    tokenized_df = default_codec().encode_and_decode(
        read_table(spark, data_dir, "documents")
    )
    return tokenized_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


LISTED_URLS_SQL = f"""
WITH places AS (
    SELECT page_id, {_LOWER("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, domain || prefix AS rule, verdict
FROM places LEFT JOIN (VALUES {", ".join(map(str, URL_LIST))}) rules(domain, prefix, verdict)
     ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict, using pages matched by `URL_LIST` as labels for the rest."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules_df = create_small_dataframe(
        spark, URL_LIST, "host string, path string, verdict string"
    )
    labeled_df = materialize(apply_url_rules(pages, rules_df))
    return filter_urls(labeled_df, AssociationRules.mine(labeled_df)).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        F.array_join("mined.tokens", " ").alias("mined_rule"),
        F.col("mined.verdict").alias("mined_verdict"),
        "mined.confidence",
    )


TEXT_COUNTS_SQL = f"""
WITH texts AS (
    SELECT doc_id, {_WORDS("text")} AS words,
           [line FOR line IN split(coalesce(text, ''), chr(10)) IF len({_WORDS("line")})] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS three,
           unnest(range(1, len(words) - 1)) AS start
    FROM texts),
twice AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
repeats AS (SELECT doc_id, count(DISTINCT start + i) AS n FROM twice, range(3) t(i) GROUP BY ALL)
SELECT doc_id, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars,
       len(regexp_extract_all(array_to_string(words, ''), '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's statistics and whether it passes the base rules and outlier check."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    scored_df = evaluate_quality(materialize(add_text_statistics(docs).drop("text")))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


REMOVED_BYTES_SQL = """
WITH texts AS (SELECT doc_id, regexp_extract_all(hex(text), '..') AS bytes FROM documents),
bytes AS (SELECT doc_id, unnest(bytes) AS byte, unnest(range(len(bytes))) AS place FROM texts),
windows AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS ahead
    FROM bytes),
repeats AS (
    SELECT *, length(ahead) = 100 AND min(doc_id) OVER (PARTITION BY ahead) < doc_id AS seen
    FROM windows),
covered AS (
    SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM repeats),
runs AS (
    SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (gone) AS n_removed,
       count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), '')))
           AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id) GROUP BY doc_id
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each text duplicates earlier documents, and a digest of the remainder."""
    deduped_df = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    zero = F.lit(0).cast("long")
    n_removed = F.aggregate(
        "removed", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return deduped_df.select(
        "doc_id",
        (F.length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each text's languages, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, of=3)
    )
    predictions_df = LanguageModel.fit(docs.filter("NOT held_out")).identify(docs)
    languages = F.array_join("languages.lang", " ").alias("languages")
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", languages)


WORD_SCORES_SQL = f"""
WITH RECURSIVE checksums(doc_id, step, crc) AS (
    SELECT doc_id, 0, 4294967295::BIGINT FROM documents
    UNION ALL
    SELECT doc_id, step + 1, xor(crc >> 1,
           (xor(crc, ascii((doc_id::VARCHAR)[step // 8 + 1]) >> step % 8) & 1) * 3988292384)
    FROM checksums WHERE step < 8 * length(doc_id::VARCHAR)),
tokens AS (
    SELECT doc_id, xor(crc, 4294967295) % 7 = 2 AS held_out,
           unnest(list_append({_WORDS(_LOWER("text"))}, ' ')) AS token
    FROM documents JOIN checksums USING (doc_id) WHERE step = 8 * length(doc_id::VARCHAR)),
counted AS (SELECT *, count(*) FILTER (NOT held_out) OVER (PARTITION BY token) AS c FROM tokens),
totals AS (SELECT count(*) AS n, count(DISTINCT token) AS v FROM tokens WHERE NOT held_out)
SELECT doc_id, held_out, count(*) AS n_tokens, count(*) FILTER (c > 0) AS n_known,
       n AS train_tokens, sum(log10((c + 1) / (n + v + 1))) AS base_score
FROM counted, totals GROUP BY doc_id, held_out, n
"""


def context_mixing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's unigram and context-mixing log10 probabilities, with a 1/7 holdout."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", _in_fold(2, of=7).alias("held_out")
    )
    mixer_scores_df = ContextMixer.fit(docs.filter("NOT held_out")).score(docs)
    scored_df = UnigramScores.of(docs, training=~F.col("held_out")).add_to(
        mixer_scores_df
    )
    count_cols = "n_tokens", "n_known", "train_tokens"
    return scored_df.select(
        "doc_id", "held_out", *count_cols, "base_score", "score", "bits_per_byte"
    )


LINKED_DOCUMENTS_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WORDS(_LOWER("text"))} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([words[i:i + 4] FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION
    SELECT reached.doc_id, other FROM reached JOIN links ON member = links.doc_id)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reached.doc_id) AS n_shingles,
       min(member) AS component_id
FROM reached GROUP BY doc_id
"""


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    components_df = link_components(read_table(spark, data_dir, "documents"))
    return components_df.select("doc_id", "n_shingles", "component_id")


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
