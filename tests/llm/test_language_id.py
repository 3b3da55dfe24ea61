"""Tests that language identification is accurate on unseen text and well defined on edge cases."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from feedtrace.llm import language_id, queries
from tests.llm.corpora import documents, read_rows

LANG = ", lang string"

# Synthetic languages with real codes. Related languages share most of their syllables, and "xx" has no known family.
SYLLABLES = {
    "da": "en er og af ke de sk øj",
    "nb": "en er og av ke de sk øy",
    "sv": "en er och av ka de sk äj",
    "es": "la os que ci ón de ar ño",
    "pt": "la os que çã ão de ar nh",
    "xx": "жа ли ко ну ст ве",
}


def make_labelled_rows(seed: int, rows_per_language: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            doc_id,
            " ".join(
                "".join(rng.choices(SYLLABLES[lang].split(), k=3))
                for _ in range(rng.randint(8, 40))
            ),
            lang,
        )
        for doc_id, lang in enumerate(list(SYLLABLES) * rows_per_language)
    ]


@pytest.fixture(scope="module")
def training_rows() -> list[tuple]:
    invalid_rows = [
        (None, None, "da"),
        (1, "", "sv"),
        (2, "123", "digits"),
        (3, "no label", None),
    ]
    return make_labelled_rows(1, 60) + invalid_rows + make_labelled_rows(1, 1) * 50


@pytest.fixture(scope="module")
def model(spark, training_rows) -> language_id.LanguageModel:
    return language_id.train(documents(spark, training_rows, LANG), max_rows=240)


def test_trains_one_classifier_per_family_and_related_language_pair(model):
    assert model.families == [["da", "nb", "sv"], ["es", "pt"], ["xx"]]
    assert len(model.weights) == 3 + 3 + 1


def test_distinguishes_closely_related_languages(spark, model):
    rows = language_id.identify_languages(
        documents(spark, make_labelled_rows(2, 50), LANG), model
    ).collect()
    assert sum(
        row.lang_pred == row.lang and row.score > 0.5 for row in rows
    ) >= 0.98 * len(rows)


def reference_prediction(model: language_id.LanguageModel, text: str) -> dict:
    """Predict the language of one text, computing n-grams, margins and votes without vectorisation."""
    normalised = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode())
    ngrams = [
        normalised[start : start + size]
        for size in range(1, 5)
        for start in range(len(normalised) - size + 1)
    ]
    counts = Counter(
        int.from_bytes(ngram) * 0x9E3779B1 % 2**32 >> 18 for ngram in ngrams
    )
    features = {
        index: math.sqrt(count / len(ngrams)) for index, count in counts.items()
    }
    margins = (
        sum(float(weights[index]) * value for index, value in features.items())
        for weights in model.weights
    )
    family, family_margin = max(zip(model.families, margins), key=lambda item: item[1])
    pair_margins = {
        language: [math.inf] for members in model.families for language in members
    }
    for (left, right), margin in zip(
        (pair for members in model.families for pair in combinations(members, 2)),
        margins,
    ):
        pair_margins[left].append(margin)
        pair_margins[right].append(-margin)
    predicted = max(
        family,
        key=lambda language: (
            sum(m > 0 for m in pair_margins[language]),
            min(pair_margins[language]),
        ),
    )
    score = math.prod(
        1 / (1 + math.exp(-4 * margin))
        for margin in (family_margin, min(pair_margins[predicted]))
    )
    return {"lang_pred": predicted, "score": pytest.approx(score, abs=1e-4)}


def test_predictions_match_reference_implementation(model):
    texts = [text for _, text, _ in make_labelled_rows(4, 10)] + [
        "x",
        "EN, er -- og 12 ØJ!",
        " la\tos  жа ",
    ]
    assert model.predict(pa.array(texts)).to_pylist() == [
        reference_prediction(model, text) for text in texts
    ]


def test_vote_ties_are_broken_by_min_margin_then_label_order():
    predictions = {}
    for pair_weights in product([-0.2, -0.1, 0, 0.1], repeat=3):
        weights = np.outer([0.1, 0.1, *pair_weights], np.ones(2**14)).astype(np.float32)
        tied_model = language_id.LanguageModel([["da", "nb", "sv"], ["xx"]], weights)
        (actual,) = tied_model.predict(pa.array(["en er"])).to_pylist()
        assert actual == reference_prediction(tied_model, "en er")
        predictions[pair_weights] = actual["lang_pred"]
    assert (
        predictions[0, 0, 0],
        predictions[0.1, -0.1, 0.1],
        predictions[0.1, -0.2, 0.1],
    ) == ("da", "da", "nb")


def test_training_does_not_depend_on_row_order(spark, training_rows, model):
    retrained = language_id.train(
        documents(spark, reversed(training_rows), LANG), max_rows=240
    )
    assert retrained.weights.tobytes() == model.weights.tobytes()


def test_prediction_uses_full_text(spark, model):
    prefix, body = (
        " ".join(text for _, text, lang in make_labelled_rows(3, 40) if lang == code)
        for code in ("es", "xx")
    )
    assert (
        language_id.identify_languages(
            documents(spark, [(1, prefix + body * 50)]), model
        )
        .first()
        .lang_pred
        == "xx"
    )


def test_edge_case_rows_get_valid_predictions(spark, odd_rows, model):
    docs_df = documents(spark, odd_rows)
    rows = language_id.identify_languages(docs_df, model).collect()
    assert len(rows) == len(odd_rows)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    filtered_df = language_id.filter_by_language_score(docs_df, model, min_score=0.3)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == sum(
        row.score >= 0.3 for row in rows
    )


@pytest.mark.parametrize(
    ("rows", "answer"), [([], "und"), ([(1, "only one language", "en")], "en")]
)
def test_supports_models_with_zero_or_one_language(spark, rows, answer):
    model = language_id.train(documents(spark, rows, LANG))
    docs_df = documents(spark, [(1, "one language")])
    assert language_id.identify_languages(docs_df, model).first().lang_pred == answer
    assert language_id.filter_by_language_score(docs_df, model).count() == 1
    assert language_id.identify_languages(documents(spark, []), model).collect() == []


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, data_dir, tmp_path
):
    true_labels = dict(
        read_rows(str(data_dir / "sf0.01"), "documents", "doc_id", "lang")
    )
    queries.read_documents(spark, str(data_dir / "sf0.01")).selectExpr(
        "doc_id", "text", "IF(crc32(string(doc_id)) % 4 = 2, 'leaked', lang) AS lang"
    ).write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.language_predictions(spark, str(tmp_path)).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        i: zlib.crc32(str(i).encode()) % 4 == 2 for i in true_labels
    }
    assert "leaked" not in {row.lang_pred for row in rows}
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)
