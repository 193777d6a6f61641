"""Tests for the corpus pipeline stages, from raw documents to token IDs."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rowferry.llm.frames import materialize
from tests.llm.corpora import (
    by_id,
    create_documents_df,
    replace_random_words,
    generate_text,
)
from tests.llm.test_repeats import brute_force
from tests.support import count_rows_by_value, joined_rows

PASSAGE = generate_text(1000, 70)
OTHER_LANGUAGE_SYLLABLES = "sch ung ei der ö"
CONFLICTING_COLUMNS = (
    "row",
    "score",
    "topic",
    "rate",
    "kept_text",
    "component_id",
    "odd.name",
)


def raw_rows():
    rows = [(i, generate_text(i, 120), "aa", f"source {i % 3}") for i in range(60)]
    rows += [
        (100 + i, generate_text(i, 120, OTHER_LANGUAGE_SYLLABLES), "bb", None)
        for i in range(20)
    ]
    edge_case_rows = [
        (200, None, "aa", "web"),
        (201, "12 34", None, None),
        (202, generate_text(77, 90, OTHER_LANGUAGE_SYLLABLES), None, "web"),
        (203, rows[0][1], "aa", "web"),
        (204, replace_random_words(rows[1][1], 1, 1), "aa", "web"),
        (205, generate_text(205, 99) + PASSAGE, "aa", "web"),
        (206, generate_text(206, 20_000) + "#" + PASSAGE, "aa", "web"),
        (207, PASSAGE, "aa", "web"),
        (None, generate_text(208, 60), "aa", "web"),
    ]
    return rows + edge_case_rows + rows[5:6]


@pytest.fixture(scope="module")
def results(spark):
    docs = create_documents_df(spark, raw_rows()).withColumns(
        {name: F.lit(7) for name in CONFLICTING_COLUMNS}
    )
    stage_dfs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "unused")))
    return stage_dfs


def test_all_stages_except_last_preserve_input_columns(results):
    for docs in results[1:-1]:
        assert docs.dtypes == results[0].dtypes
        assert {
            row[name] for row in docs.collect() for name in CONFLICTING_COLUMNS
        } == {7}


def test_language_detection_labels_texts_and_drops_unidentified(results):
    raw, identified = map(by_id, results[:2])
    assert raw.keys() - identified.keys() == {200, 201}
    assert identified[202].lang == "bb"


def test_deduplication_keeps_one_document_per_cluster(results):
    identified, deduplicated = map(by_id, results[1:3])
    assert identified.keys() - deduplicated.keys() == {203, 204}
    assert results[2].count() == len(deduplicated)


def test_repeated_passage_is_kept_only_in_first_document(results):
    deduplicated, cleaned = map(by_id, results[2:4])
    assert {
        doc_id for doc_id in deduplicated if deduplicated[doc_id] != cleaned.get(doc_id)
    } == {206, 207}
    assert cleaned[206].text == generate_text(206, 20_000) + "#" and cleaned[
        206
    ].n_chars == len(cleaned[206].text)
    assert 207 not in cleaned


def test_removes_megabytes_of_repeated_lines_without_join_explosion(spark):
    # Synthetic pages: each contains its ID followed by many copies of the same line.
    rows = [(i, f"<{i}" + "|- an empty row -|\n" * (150 + i)) for i in range(400)]
    with joined_rows(spark) as join_row_counts:
        cleaned_df = corpus_pipeline.cut_repeated_passages(
            spark, create_documents_df(spark, rows), "unused"
        )
    expected = [
        (i, kept_bytes.decode(), len(kept_bytes))
        for i, _, kept_bytes in brute_force(rows, 50)
    ]
    assert count_rows_by_value(
        cleaned_df.select("doc_id", "text", "n_chars")
    ) == count_rows_by_value(expected)
    assert max(join_row_counts) < sum(len(text) for _, text in rows) / 100


def test_cleaned_documents_are_sampled_then_tokenized(results):
    cleaned, sampled, encoded = map(by_id, results[3:])
    assert 0 < len(sampled) < len(cleaned) and all(
        cleaned[i] == row for i, row in sampled.items()
    )
    assert encoded.keys() == sampled.keys()
    assert all(row.n_tokens == len(row.ids) > 0 for row in encoded.values())


@contextmanager
def losing_shuffle_output(spark, every_jobs):
    """Repeatedly drop all shuffle output to simulate executor loss. Yield the observed job IDs."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark.sparkContext.statusTracker()
    job_ids = set()
    stop_event = Event()

    def drop_shuffle_output():
        job_threshold = every_jobs
        while not stop_event.wait(0.01):
            job_ids.update(tracker.getActiveJobsIds())
            if len(job_ids) >= job_threshold:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                job_threshold = len(job_ids) + every_jobs

    with ThreadPoolExecutor() as pool:
        future = pool.submit(drop_shuffle_output)
        try:
            yield job_ids
        finally:
            stop_event.set()
    future.result()


def test_deduplication_is_deterministic_after_shuffle_output_loss(spark, results):
    with losing_shuffle_output(spark, every_jobs=5) as job_ids:
        deduplicated_df = materialize(
            corpus_pipeline.drop_near_copies(spark, results[1], "unused")
        )
        cleaned_df = materialize(
            corpus_pipeline.cut_repeated_passages(spark, deduplicated_df, "unused")
        )
    assert (count_rows_by_value(deduplicated_df), count_rows_by_value(cleaned_df)) == (
        count_rows_by_value(results[2]),
        count_rows_by_value(results[3]),
    )

    # Adaptive query execution runs one stage per job unless earlier stages must be recomputed.
    tracker = spark.sparkContext.statusTracker()
    stages_per_job = (
        map(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds)
        for job_id in job_ids
    )
    assert any(
        sum(bool(stage and stage.numCompletedTasks) for stage in stages) > 1
        for stages in stages_per_job
    )


def test_pipeline_handles_empty_table(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.isEmpty() and "ids" in result.columns
