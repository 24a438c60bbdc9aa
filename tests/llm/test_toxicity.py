"""Test the label model on simulated votes and the classifier on held-out texts. All insults are synthetic test data."""

import zlib
from random import Random

import numpy as np
import pyarrow.parquet
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose, read_sample_rows
from tests.samples import make_arrow_table, make_df
from viewtide.llm.label_model import fit_label_model
from viewtide.llm.tables import SCHEMAS
from viewtide.llm.toxicity import THRESHOLD, document_toxicity, train_toxicity


def test_label_model_recovers_accuracies_and_correlation_without_labels():
    rng = np.random.default_rng(9)
    is_toxic = rng.random(200_000) < 0.2
    rates = np.array([[0.02, 0.1, 0.05, 0.3, 0.01], [0.8, 0.6, 0.7, 0.3, 0.5]])
    votes = rng.random((len(is_toxic), 5)) < rates[is_toxic.astype(int)]
    correlated_votes = votes[:, 1] ^ (rng.random(len(is_toxic)) < 0.02)
    patterns, counts = np.unique(
        np.column_stack([votes, correlated_votes]), axis=0, return_counts=True
    )
    model = fit_label_model(
        patterns,
        counts,
        np.where(patterns[:, 0], 0.9, 0.01),
        np.zeros(len(counts), bool),
    )

    assert model.prior == pytest.approx(0.2, abs=0.01) and model.rates[
        :, :5
    ] == pytest.approx(rates, abs=0.015)
    assert model.accuracies()[:5] == pytest.approx(
        [is_toxic[fired].mean() for fired in votes.T], abs=0.02
    )
    most_correlated = model.correlations.argmax()
    assert {most_correlated, model.parents[most_correlated]} == {1, 5}
    single_vote_prob, both_votes_prob = model.posterior(
        np.array([[0, 1, 0, 0, 0, 0], [0, 1, 0, 0, 0, 1]], bool)
    )
    assert single_vote_prob == pytest.approx(both_votes_prob, abs=0.02)


def predict_toxic(model, *texts: str | None) -> list[bool]:
    return [
        score >= THRESHOLD
        for _, score in sorted(
            model.score(make_documents_df(enumerate(texts))).collect()
        )
    ]


def test_weak_supervision_learns_word_unknown_to_labeling_functions(spark):
    rng = Random(10)
    insults = ["idiot", "loser", "scum", "shut up", "Blorgish"]
    texts = [
        f"{prose(n, 30)} {' '.join(rng.sample(insults, 3)) if n % 5 == 0 else ''}"
        for n in range(1_000)
    ]
    model = train_toxicity(make_documents_df(enumerate(texts)))
    assert predict_toxic(
        model, "BLORGISH!", prose("long", 100_000) + " blorgish", prose("clean")
    ) == [True, True, False]


def test_lexicons_learned_from_labels_exclude_benign_words_in_near_duplicates(spark):
    rows = [
        (n, f"{prose(n, 30)} {f'zarkul{n}' if n % 10 == 0 else ''}") for n in range(400)
    ]
    rows += [
        (n, f"harmless garden zarkul {prose(n, 3)}") for n in range(400, 1_400, 10)
    ]
    rows += [(n, f"harmless garden {prose(n, 30)}") for n in range(2_001, 2_006)]
    labels_df = make_df(
        "doc_id long, toxic int",
        [*((n, int(n % 10 == 0)) for n, _ in rows), (1, None), (None, 1), (2, 0)],
    )
    model = train_toxicity(make_documents_df(rows + EDGE_CASE_TEXTS), labels_df)
    assert predict_toxic(model, "a zarkulish text", "a harmless garden", "", None) == [
        True,
        False,
        False,
        False,
    ]
    scores = collect_sorted_rows(model.score(make_documents_df(EDGE_CASE_TEXTS)))
    assert len(scores) == len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for _, score in scores
    )


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    model = train_toxicity(make_documents_df([]))
    assert model.score(make_documents_df([])).collect() == [] and predict_toxic(
        model, "anything"
    ) == [False]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_predicts_held_out_sample_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "toxic"))
    scored = collect_sorted_rows(document_toxicity(spark, sample_dir))
    assert all(
        held_out == is_held_out(doc_id) and predicted == (score >= THRESHOLD)
        for doc_id, held_out, score, predicted in scored
    )
    pairs = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in scored
        if held_out and doc_id in labels
    ]
    assert sum(label == predicted for label, predicted in pairs) >= 0.93 * len(pairs)
    assert pairs.count((1, 1)) > pairs.count((1, 0)) + pairs.count((0, 1))

    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flipped_labels = [
        (doc_id, 1, toxic ^ is_held_out(doc_id)) for doc_id, toxic in labels.items()
    ]
    pyarrow.parquet.write_table(
        make_arrow_table(SCHEMAS["labels"], flipped_labels), tmp_path / "labels.parquet"
    )
    rescored = collect_sorted_rows(document_toxicity(spark, str(tmp_path)))
    assert [row[2] for row in rescored] == pytest.approx([row[2] for row in scored])
