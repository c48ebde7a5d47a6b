"""Test language identification on held-out text. The toy languages are synthetic."""

import random

import pytest

from ridegauge.llm.language_id import identify_languages, fit_language_filters
from ridegauge.llm.queries import document_languages, read_table
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.samples import make_documents_df, random_text, with_conflicting_columns

# Use more languages than fit in a one-byte bitmask. Adjacent alphabets share half of their letters.
ALPHABETS = {
    f"l{start:02}": "abcdefghijklmnopqrstuvwxyzäöüαβγδεζ日本語"[start : start + 6]
    for start in range(0, 33, 3)
}


def make_labeled_examples(num_words: int) -> list[tuple]:
    rng = random.Random(num_words)
    return [
        (doc_id, random_text(rng, num_words, letters), lang)
        for doc_id, (lang, letters) in enumerate(ALPHABETS.items())
    ]


def test_identifies_languages_of_unseen_and_edge_case_texts(spark):
    invalid_rows = [(90, None, "l00"), (91, "123", "digits"), (92, "abc", None)]
    filters = fit_language_filters(
        with_conflicting_columns(
            make_documents_df(spark, make_labeled_examples(2000) * 2 + invalid_rows)
        )
    )
    mixed_language_text = random_text(
        random.Random(0), 100_000, ALPHABETS["l00"]
    ) + random_text(random.Random(0), 250_000, ALPHABETS["l27"])
    rows = [
        *make_labeled_examples(40),
        (20, None, "und"),
        (21, "", "und"),
        (22, "12 ½ _ 😀", "und"),
        (23, mixed_language_text, "l27"),
    ]
    rows += [(None, "ABBA, CAB!", "l00")] * 2
    predictions = collect_sorted_rows(
        identify_languages(
            with_conflicting_columns(make_documents_df(spark, rows)), filters
        )
    )
    assert_same_rows(
        [row[:2] for row in predictions], [(doc_id, lang) for doc_id, _, lang in rows]
    )
    assert all(
        score == 0 if lang == "und" else 0.5 < score <= 1
        for _, lang, score in predictions
    )


def test_scores_correct_for_false_positives_of_saturated_filter(spark):
    rng = random.Random(0)
    rows = [
        (1, random_text(rng, 1200, "ghijklmnopqrstuvwxyz"), "rich"),
        (2, random_text(rng, 500, "ab"), "poor"),
    ]
    filters = fit_language_filters(make_documents_df(spark, rows), slots=8192)
    assert filters.false_positive_rates[0] > 0.6
    mostly_unknown_text = (
        f"{random_text(rng, 300, 'ab')} {random_text(rng, 700, 'αβγδεζηθικλμνξοπ')}"
    )
    ((_, lang, score),) = collect_sorted_rows(
        identify_languages(
            make_documents_df(spark, [(3, mostly_unknown_text)]), filters
        )
    )
    assert (lang, score) == ("poor", pytest.approx(0.3, abs=0.05))


def test_tie_break_prefers_language_with_more_training_text(spark):
    filters = fit_language_filters(
        make_documents_df(spark, [(1, "same", "a"), (2, "same", "b"), (3, "same", "b")])
    )
    result_df = identify_languages(
        make_documents_df(spark, [(1, "same"), (2, "я")]), filters
    )
    assert_same_rows(result_df, [(1, "b", 1.0), (2, "b", 0.0)])


def test_empty_training_set_predicts_undetermined_language(spark):
    filters = fit_language_filters(make_documents_df(spark, []))
    assert_same_rows(
        identify_languages(make_documents_df(spark, [(1, "text")]), filters),
        [(1, "und", 0.0)],
    )
    assert identify_languages(make_documents_df(spark, []), filters).isEmpty()


def test_accuracy_on_held_out_documents(spark, tables):
    predictions = (
        document_languages(spark, tables)
        .join(read_table(spark, tables, "documents"), "doc_id")
        .toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert (
        0.2 < len(held_out) / len(predictions) < 0.3
        and predictions.score.between(0, 1).all()
    )
    assert (held_out.lang_pred == held_out.lang).mean() > 0.97
