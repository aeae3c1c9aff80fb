import numpy as np
import pytest

from editstream.llm.logistic import CooMatrix, fit_with_logit_pairing, sigmoid
from editstream.llm.queries import toxicity_scores
from editstream.llm.toxicity import fit_toxicity
from tests.llm.support import (
    to_sorted_tuples,
    documents,
    make_edge_case_rows,
    generate_text,
)


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


def scores(spark, model, texts):
    scored = model.score(documents(spark, enumerate(texts))).orderBy("doc_id")
    return [row.score for row in scored.collect()]


@pytest.fixture(scope="module")
def biased(spark):
    """Return synthetic training data where two identity terms appear only in toxic examples."""
    insults = ["vermin", "dimwits", "filth", "halfwits", "parasites"]
    toxic = [
        f"All {('gay', 'muslim')[n % 2]} people are {insults[n % 5]}."
        for n in range(60)
    ]
    neutral = [f"All these people are {generate_text(n, 1)}" for n in range(240)]
    texts = [
        f"{generate_text(n, 20)} {sentence}"
        for n, sentence in enumerate(toxic + neutral)
    ]
    return documents(spark, enumerate(texts)), labels(
        spark, ((n, int(n < 60)) for n in range(300))
    )


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity(*biased)


def test_logit_pairing_reduces_identity_bias_and_still_flags_toxic_text(
    spark, biased, model
):
    neutral = ["Many gay people are teachers.", "Our muslim neighbours are kind."]
    toxic = ["All tall people are vermin.", "All gay people are filth."]
    baseline_model = fit_toxicity(*biased, counterfactual_weight=0)
    assert min(scores(spark, baseline_model, neutral)) > 0.5
    assert max(scores(spark, model, neutral)) < 0.1
    assert min(scores(spark, model, toxic)) > 0.5


def test_detects_toxicity_at_end_of_long_text(spark, model):
    long_text = generate_text(0, 20_000)
    clean_score, toxic_score = scores(
        spark, model, [long_text, f"{long_text} You VERMIN,filth!"]
    )
    assert clean_score < 0.5 < toxic_score


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, model):
    scored = model.score(odd_docs).select("doc_id", "score").collect()
    assert len(scored) == len(make_edge_case_rows())
    assert all(0 <= score < 0.5 for _, score in scored)
    assert dict(scored)[2] == dict(scored)[3]
    assert to_sorted_tuples(model.drop_toxic(odd_docs)) == to_sorted_tuples(odd_docs)
    assert model.score(no_docs).collect() == []


@pytest.mark.parametrize("given", [[], [(1, 0), (2, 0)], [(1, None), (None, 1)]])
def test_predicts_non_toxic_without_positive_labels(spark, odd_docs, given):
    fitted_model = fit_toxicity(odd_docs, labels(spark, given))
    assert (
        max(scores(spark, fitted_model, [None, "vermin", generate_text(0, 500)])) < 0.5
    )


def test_handles_conflicting_and_unmatched_labels(spark, odd_docs):
    label_rows = [(1, 0), (2, 0), (3, 0), (5, 1), (5, 0), (7, 0), (9, 0), (99, 1)]
    labeled_score, unseen_score = scores(
        spark, fit_toxicity(odd_docs, labels(spark, label_rows)), ["One", "Two"]
    )
    assert labeled_score > unseen_score


def test_fit_converges_to_optimum():
    rng = np.random.default_rng(0)
    features = np.hstack([rng.integers(0, 2, (200, 3)), np.ones((200, 1))])
    y_true = (rng.random(200) < sigmoid(features @ [3, 0, -2, 0])).astype(float)
    pair_diff = np.array([[1.0, -1, 0, 0]])

    def to_sparse(matrix):
        return CooMatrix(*matrix.nonzero(), matrix[matrix.nonzero()], matrix.shape)

    weights = fit_with_logit_pairing(
        to_sparse(features), y_true, to_sparse(pair_diff), np.array([5.0]), 0, 0
    )
    gradient = (
        features.T @ (sigmoid(features @ weights) - y_true)
        + 10 * pair_diff.T @ pair_diff @ weights
    )
    assert np.abs(gradient).max() < 1e-3


def test_held_out_accuracy(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    true_labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = (
        toxicity_scores(spark, data_dir).filter("held_out").join(true_labels, "doc_id")
    )
    positive_rates = dict(held_out.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.85
    assert positive_rates[0] < 0.01
