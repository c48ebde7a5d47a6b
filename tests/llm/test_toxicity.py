"""Test the toxicity classifier on held-out text. All sentences and insults are synthetic."""

import random

import pytest

from ridegauge.llm.queries import document_toxicity, read_table
from ridegauge.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity_model,
    sample_labelled_docs,
    score_toxicity,
)
from ridegauge.session import create_literal_df
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.samples import make_documents_df, random_text, with_conflicting_columns

LABEL_SCHEMA = "doc_id long, toxic int"


def score_texts(spark, model: ToxicityModel, *texts: str | None) -> list[float]:
    return [
        score
        for _, score in collect_sorted_rows(
            score_toxicity(make_documents_df(spark, enumerate(texts)), model)
        )
    ]


def test_counterfactual_pairing_removes_identity_bias_and_still_detects_insults(spark):
    rng, rows = random.Random(0), []
    for i in range(400):
        toxic = i % 4 == 0
        # One identity term appears only in toxic examples, as can happen in real training data.
        phrase = (
            f"the elderly {rng.choice(['dolts', 'oafs'])}"
            if toxic
            else rng.choice(["the young", "the"])
        )
        rows.append((f"{random_text(rng, 6)}. {phrase} {random_text(rng, 4)}", toxic))
    train_df = create_literal_df(spark, rows, "text string, toxic boolean")
    eval_texts = (
        "Our elderly neighbours have a garden",
        "Our young neighbours have a garden",
        "Those young oafs again",
    )

    biased_score, _, _ = score_texts(
        spark, fit_toxicity_model(train_df, counterfactual_weight=0), *eval_texts
    )
    elderly_score, young_score, insult_score = score_texts(
        spark, fit_toxicity_model(train_df), *eval_texts
    )
    assert biased_score > 0.5
    assert (
        elderly_score < 0.1
        and abs(elderly_score - young_score) < 0.01
        and insult_score > 0.9
    )


def test_learns_rare_insults_in_large_vocabulary(spark):
    # These synthetic insults and their stems yield 1,200 terms. The last 100 insults are the least frequent.
    insults = [f"z{i:03}oaf" for i in range(300)]
    rows = [(f"you {insult} again", True) for insult in insults * 3 + insults[:200]]
    rows += [(f"you friend{i} again", False) for i in range(3000)]
    model = fit_toxicity_model(
        create_literal_df(spark, rows, "text string, toxic boolean")
    )
    non_toxic_score, *toxic_scores = score_texts(
        spark, model, "you friend again", *(f"what a {insult}" for insult in insults)
    )
    assert non_toxic_score < 0.1 and min(toxic_scores) > 0.5


def test_sampling_caps_size_and_resolves_conflicting_labels(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, "a"),
            (1, "a"),
            (2, "b"),
            (3, "b"),
            (4, None),
            (5, "e"),
            (None, "f"),
            (6, "g"),
        ],
    )
    labels_df = create_literal_df(
        spark,
        [(1, 0), (1, 1), (2, 0), (3, 1), (4, 0), (5, None), (None, 1), (7, 1)],
        LABEL_SCHEMA,
    )
    result_df = sample_labelled_docs(
        with_conflicting_columns(docs_df),
        with_conflicting_columns(labels_df, unless=["toxic"]),
    )
    assert_same_rows(result_df, [("a", True), ("b", True), ("", False)])
    same_id_df = make_documents_df(spark, [(1, f"text {i}") for i in range(50)])
    assert sample_labelled_docs(same_id_df, labels_df, max_examples=8).count() == 8


def test_scores_and_filters_edge_case_rows_without_truncation(spark):
    model = ToxicityModel({"dolt*": 6.0}, bias=-4.0)
    text_with_toxic_suffix = random_text(random.Random(0), 300_000) + " Dolts!" * 3000
    non_toxic_rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "kind words"),
        (4, "adolt"),
        (4, "adolt"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [*non_toxic_rows, (5, text_with_toxic_suffix), (None, "you,DOLT")]
        )
    )
    assert_same_rows(
        drop_toxic(docs_df, model),
        with_conflicting_columns(make_documents_df(spark, non_toxic_rows)).toArrow(),
    )
    assert score_texts(spark, model, None, "") == [pytest.approx(0.018, abs=0.001)] * 2


def test_empty_training_set_predicts_non_toxic(spark):
    model = fit_toxicity_model(
        sample_labelled_docs(
            make_documents_df(spark, []), create_literal_df(spark, [], LABEL_SCHEMA)
        )
    )
    assert score_texts(spark, model, "any text")[0] < 0.1
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()


def test_accuracy_and_recall_on_held_out_documents(spark, tables):
    predictions = (
        document_toxicity(spark, tables)
        .join(read_table(spark, tables, "labels"), "doc_id", "left")
        .toPandas()
    )
    assert (
        predictions.score.between(0, 1).all()
        and (predictions.predicted == (predictions.score >= 0.5)).all()
    )
    held_out = predictions[predictions.held_out].dropna()
    assert (held_out.predicted == held_out.toxic).mean() > 0.93
    assert held_out[held_out.toxic == 1].predicted.mean() > 0.6
