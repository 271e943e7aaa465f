"""Test language identification against a reference Viterbi and on mixed and held-out texts."""

import numpy as np
import pytest

from streamwatch.llm.arrays import lengths_to_offsets
from streamwatch.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from streamwatch.llm.queries import document_languages
from streamwatch.llm.viterbi import viterbi_decode
from tests.llm.corpus import collect_by_id, make_documents_df, read_records

# Synthetic test sentences.
SENTENCES = {
    "en": "the weather was nothing that they thought would change through the whole long night",
    "de": "die schönen Bäume stehen zwischen kleinen Häusern und blühen jeden Frühling",
    "ru": "сегодня хорошая погода и мы идём гулять",
    "ja": "今日はとても良い天気ですね",
    "zh": "今天天气很好我们去公园",
}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(0, text, lang) for lang, text in SENTENCES.items()]
    invalid_rows = [(1, "ohne Angabe", None), (2, None, "fr"), (3, "123", "it")]
    return train_language_model(
        make_documents_df(spark, rows + invalid_rows, LABELLED_SCHEMA)
    )


def compute_best_path_score(scores, penalty):
    totals = np.zeros(scores.shape[1], int)
    for row in scores:
        totals = np.maximum(totals, totals.max() - penalty) + row
    return totals.max()


@pytest.mark.parametrize("penalty", [0, 3, 40, 4000])
def test_blockwise_viterbi_finds_optimal_path(penalty):
    rng = np.random.default_rng(penalty)
    offsets = lengths_to_offsets([0, 1, 63, 64, 65, 0, 128, 3000, 7])
    scores = -rng.integers(0, 9, (offsets[-1], 4))
    scores[1000:1500] = 0
    labels = viterbi_decode(scores, offsets, penalty)
    for start, end in zip(offsets, offsets[1:]):
        path = labels[start:end]
        n_switches = np.count_nonzero(np.diff(path))
        path_score = scores[np.arange(start, end), path].sum() - penalty * n_switches
        assert path_score == compute_best_path_score(scores[start:end], penalty)


def test_splits_multilingual_text_into_language_spans(spark, model):
    languages = ["de", "en", "ru", "zh", "en", "ja"]
    text = "  " + "\n".join(SENTENCES[lang] for lang in languages) + " "
    row = collect_by_id(
        identify_languages(make_documents_df(spark, ["é 😀", text]).coalesce(1), model)
    )[1]
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == [
        (lang, SENTENCES[lang]) for lang in languages
    ]
    assert row.lang_pred == "en"
    assert 0.4 < row.score < 0.6


def test_loanword_switches_language_only_if_script_differs(spark, model):
    texts = [
        f"{SENTENCES['en']} {word} {SENTENCES['en']}" for word in ("Frühling", "погода")
    ]
    rows = collect_by_id(identify_languages(make_documents_df(spark, texts), model))
    assert [[span.lang for span in rows[n].spans] for n in (0, 1)] == [
        ["en"],
        ["en", "ru", "en"],
    ]


def test_texts_without_known_letters_score_zero_and_are_filtered_out(spark, model):
    assert sorted(model.languages) == sorted(SENTENCES)
    docs = make_documents_df(
        spark, [None, "", "12 + ½ 😀", "καλημέρα κόσμε", SENTENCES["de"].upper()]
    )
    rows = collect_by_id(identify_languages(docs, model))
    assert [rows[n][1:] for n in range(3)] == [("und", 0.0, [])] * 3
    assert rows[3][1:3] == ("en", 0.0)
    assert (
        filter_by_language_score(docs, model).collect()
        == docs.filter("doc_id = 4").collect()
    )


def test_empty_model_rejects_only_texts_without_letters(spark):
    docs = make_documents_df(
        spark,
        [(0, "unlabelled", None), (1, "123", None), (2, None, "en")],
        LABELLED_SCHEMA,
    )
    assert list(
        collect_by_id(filter_by_language_score(docs, train_language_model(docs)))
    ) == [0]


def test_training_rejects_too_many_languages(spark):
    rows = [(0, text, lang) for lang, text in SENTENCES.items()]
    with pytest.raises(ValueError, match="more than 4 languages"):
        train_language_model(
            make_documents_df(spark, rows, LABELLED_SCHEMA), max_languages=4
        )


def test_classifies_held_out_documents_accurately(spark, stored_dir):
    rows = collect_by_id(document_languages(spark, stored_dir))
    is_correct = [
        rows[doc["doc_id"]].lang_pred == doc["lang"]
        for doc in read_records(stored_dir)
        if rows[doc["doc_id"]].held_out
    ]
    assert 0.25 < len(is_correct) / len(rows) < 0.42
    assert sum(is_correct) >= 0.97 * len(is_correct)
    assert all(0 <= row.score <= 1 for row in rows.values())
