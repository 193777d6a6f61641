"""Test language identification on monolingual, mixed-language and edge-case texts."""

import pytest
from pyspark.sql import functions as F

from rowferry.llm.language import LanguageModel
from rowferry.llm.queries import language_mixtures
from rowferry.sources.tables import read_table
from tests.llm.corpora import by_id, create_documents_df, generate_text

SYLLABLES = {
    "aa": "ka to mi ra ne su",
    "bb": "sch ung ei der ra ö",
    "cc": "да не ко ли ст ра",
}


def generate_language_text(lang, n_words, seed=99):
    return generate_text(seed, n_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        (i, generate_language_text(lang, 300, i), lang, None)
        for lang in SYLLABLES
        for i in range(5)
    ]
    ignored_rows = [
        (7, "no label", None, None),
        (8, None, "dd", None),
        (9, "42", "ee", None),
    ]
    return LanguageModel.fit(create_documents_df(spark, training_rows + ignored_rows))


def test_fit_ignores_documents_without_label_or_letters(model):
    assert model.languages == ("aa", "bb", "cc")


def test_estimates_language_proportions_in_mixed_texts(spark, model):
    mixtures = [
        {"aa": 200},
        {"bb": 700, "aa": 300},
        {"cc": 500, "aa": 300, "bb": 200},
        {"bb": 40_000},
    ]
    texts = [
        "".join(generate_language_text(lang, n) for lang, n in mixture.items())
        for mixture in mixtures
    ]
    predictions = by_id(model.identify(create_documents_df(spark, enumerate(texts))))
    for doc_id, mixture in enumerate(mixtures):
        expected_shares = [n / sum(mixture.values()) for n in mixture.values()]
        assert [language.lang for language in predictions[doc_id].languages] == list(
            mixture
        )
        assert [share for _, share in predictions[doc_id].languages] == pytest.approx(
            expected_shares, abs=0.03
        )
        assert predictions[doc_id].lang_pred == next(iter(mixture))
        assert predictions[doc_id].score == pytest.approx(expected_shares[0], abs=0.03)


def test_penalty_controls_secondary_language_detection(spark, model):
    docs_df = create_documents_df(
        spark,
        [(1, generate_language_text("aa", 100) + generate_language_text("cc", 3))],
    )
    assert len(model.identify(docs_df).first().languages) == 1
    assert len(model.identify(docs_df, penalty=0.1).first().languages) == 2


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [None, "", " \n", "12 ?! ٣", "\u0301", "日本", "KATOMI!"]
    docs_df = create_documents_df(spark, enumerate(texts)).withColumn(
        "score", F.lit("clash")
    )
    predictions = model.identify(docs_df.coalesce(1)).collect()
    assert [(row.lang_pred, row.score, row.languages) for row in predictions[:5]] == [
        ("und", 0, [])
    ] * 5
    assert predictions[5].lang_pred in SYLLABLES and 0 < predictions[5].score < 0.5
    assert predictions[6].lang_pred == "aa"
    assert (
        model.identify(docs_df.repartition(7)).orderBy("doc_id").collect()
        == predictions
    )


def test_model_fit_on_empty_corpus_predicts_undetermined(spark):
    empty_model = LanguageModel.fit(create_documents_df(spark, []))
    assert (
        empty_model.identify(create_documents_df(spark, [(1, "some text")]))
        .first()
        .lang_pred
        == "und"
    )


def test_fit_rejects_too_many_labels(spark):
    with pytest.raises(ValueError):
        LanguageModel.fit(
            create_documents_df(spark, [(i, "a", str(i), None) for i in range(3)]), 2
        )


def test_held_out_documents_are_identified(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "documents").select("doc_id", "lang")
    rows = (
        language_mixtures(spark, sample_dir)
        .join(labels_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert 280 < len(rows) < 390 and all(0 <= row.score <= 1 for row in rows)
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.98 * len(rows)
