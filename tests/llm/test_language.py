"""Test the string kernel against an n-gram set reference and check held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from bounceback.llm import queries
from bounceback.llm.language import LanguageModel, SpectrumKernel
from tests.llm.samples import BLANK_TEXTS, evaluate_column, table
from tests.support import as_pandas, read_pandas_table

COLUMNS = {"doc_id": "bigint", "lang": "string", "text": "string"}
WIDE_KERNEL = SpectrumKernel(bits=20)

# Synthetic test sentences.
SENTENCES = {
    "en": ["the cat is on the mat", "this is what they think", "we were with them"],
    "de": [
        "die katze ist auf der matte",
        "ich denke das nicht",
        "wir sind schon zuhause",
    ],
    "ru": ["кошка сидит на ковре", "они так не думают"],
}
LABELLED_SENTENCES = [
    (lang, text) for lang, texts in SENTENCES.items() for text in texts
]


def kernel(texts, other_texts):
    def extract_ngrams(text):
        padded = f"   {text}    "
        return {
            padded[end - n : end]
            for n in range(1, 5)
            for end in range(4, len(padded) + 1)
        }

    rows = map(extract_ngrams, texts)
    columns = list(map(extract_ngrams, other_texts))
    return np.array(
        [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in columns] for a in rows]
    )


def test_presence_features_match_blended_spectrum_kernel():
    texts = [text for _, text in LABELLED_SENTENCES]
    ((_, features),) = WIDE_KERNEL.passages(
        pa.array([text.upper() + "?!" for text in texts])
    )
    features /= np.linalg.norm(features, axis=1, keepdims=True)
    assert features @ features.T == pytest.approx(kernel(texts, texts), abs=1e-5)


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    rows = [(doc_id, *row) for doc_id, row in enumerate(LABELLED_SENTENCES)]
    rows += [
        (None, *LABELLED_SENTENCES[0]),
        rows[1],
        (20, None, "no"),
        (21, "xx", None),
        (22, "xx", "7"),
    ]
    model = LanguageModel.fit(
        table(spark, rows, **COLUMNS), penalty=0.5, kernel=WIDE_KERNEL
    )
    assert model.languages == ["de", "en", "ru"]

    labels, texts = zip(*LABELLED_SENTENCES)
    test_texts = [
        "they think the cat is with them",
        "ich bin nicht die katze",
        "кошка думает",
    ]
    targets = np.equal.outer(labels, model.languages)
    expected = kernel(test_texts, texts) @ np.linalg.solve(
        kernel(texts, texts) + 0.5 * np.eye(8), targets
    )
    predictions = evaluate_column(spark, model.identify(), test_texts)
    assert [row.lang for row in predictions] == ["en", "de", "ru"]
    assert [row.score for row in predictions] == pytest.approx(
        expected.max(axis=1), abs=1e-3
    )


def test_identifies_language_of_held_out_documents(spark, corpus_dir):
    pdf = as_pandas(queries.document_languages(spark, corpus_dir))
    pdf = pdf.merge(
        read_pandas_table(corpus_dir, "documents"), how="outer", validate="1:1"
    )
    assert pdf["held_out"].tolist() == [
        zlib.crc32(b"%d" % key) % 3 == 1 for key in pdf["doc_id"]
    ]
    assert pdf["score"].between(0.25, 1).all()
    assert (pdf["lang"] == pdf["lang_pred"])[pdf["held_out"]].mean() > 0.99


def test_handles_non_alphabetic_unknown_language_and_long_texts(
    spark, corpus_dir, corpus
):
    model = LanguageModel.fit(corpus, rows_per_language=60, landmarks=80)
    non_alphabetic = [*BLANK_TEXTS, "12 + 3 = ?"]
    assert (
        evaluate_column(spark, model.identify(), non_alphabetic) == [("und", 0.0)] * 4
    )

    text_by_lang = (
        read_pandas_table(corpus_dir, "documents").groupby("lang")["text"].agg(" ".join)
    )
    long_text = text_by_lang["de"][:200_000] + text_by_lang["fr"] * 10
    assert evaluate_column(spark, model.identify().lang, [long_text]) == ["fr"]
    texts = [
        long_text,
        text_by_lang["es"][:300],
        None,
        SENTENCES["ru"][0],
        "これは日本語の文です",
    ]
    assert evaluate_column(spark, model.accepts(), texts) == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = table(spark, [], **COLUMNS)
    model = LanguageModel.fit(empty_df)
    assert empty_df.select(model.identify()).collect() == []
    assert evaluate_column(spark, model.identify(), ["some text"]) == [("und", 0.0)]
