"""Test the label model on votes of known accuracy and the quality scorer on unseen labels."""

import numpy as np
import pytest

from bounceback.llm import queries
from bounceback.llm.quality import ABSTAIN, BAD, GOOD, LabelModel, QualityModel
from bounceback.sources.tables import read_all_columns
from tests.llm.samples import BLANK_TEXTS, evaluate_column, documents
from tests.support import as_pandas, roc_auc, read_pandas_table


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6, 0.55])
    is_good = rng.random((50_000, 1)) < 0.7
    votes = np.where((rng.random((50_000, 6)) < accuracies) == is_good, GOOD, BAD)
    votes[rng.random(votes.shape) < 0.25] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.03)
    assert model.prior[1] == pytest.approx(0.7, abs=0.03)
    model_preds = model.posterior(votes) > 0.5
    majority_preds = votes.mean(axis=1) >= ABSTAIN
    assert (model_preds == is_good.T).mean() > (
        majority_preds == is_good.T
    ).mean() + 0.03


def test_scores_agree_with_manual_labels(spark, corpus_dir):
    pdf = as_pandas(queries.quality_scores(spark, corpus_dir))
    assert sorted(pdf["doc_id"]) == sorted(
        read_pandas_table(corpus_dir, "documents")["doc_id"]
    )
    pdf = pdf.merge(read_pandas_table(corpus_dir, "labels"))
    assert roc_auc(pdf["quality"], pdf["score"]) > 0.99
    assert (pdf["keep"] == pdf["quality"]).mean() > 0.98


def test_retains_high_quality_corpus(spark, corpus_dir, corpus):
    high_quality_df = corpus.join(
        read_all_columns(spark, corpus_dir, "labels").where("quality = 1"), "doc_id"
    )
    assert (
        high_quality_df.where(QualityModel.fit(high_quality_df).accepts()).count()
        >= 0.99 * high_quality_df.count()
    )


def test_handles_blank_duplicate_and_long_texts(spark, corpus_dir):
    labelled = read_pandas_table(corpus_dir, "documents").merge(
        read_pandas_table(corpus_dir, "labels")
    )
    bad_text, good_text = labelled.groupby("quality")["text"].agg("\n".join)
    edge_cases = [
        *BLANK_TEXTS,
        good_text * 4,
        good_text * 4,
        good_text[:20_000] + bad_text * 20,
    ]
    texts = [*labelled["text"], *edge_cases]
    model = QualityModel.fit(
        documents(spark, texts, [None, 1, *range(1, len(texts) - 1)])
    )
    *blank_scores, long_score, duplicate_score, mixed_score = evaluate_column(
        spark, model.score(), edge_cases
    )
    assert (
        blank_scores == [0, 0, 0] and mixed_score < 0.5 < long_score == duplicate_score
    )


def test_handles_empty_table(spark):
    empty_df = documents(spark, [])
    model = QualityModel.fit(empty_df)
    assert empty_df.select(model.score()).collect() == []
    assert evaluate_column(spark, model.score(), ["any text"]) == [0.5]
