import random

import numpy as np
import pyarrow as pa
import pytest

from linkatlas.llm.language import (
    ByteNetwork,
    split_into_windows,
    fit_language_classifier,
    identify_languages,
)
from linkatlas.llm.quality import fit_quality_classifier, score_quality
from linkatlas.llm.toxicity import (
    fit_toxicity_classifier,
    risk_gradient,
    score_toxicity,
)
from linkatlas.llm.training import SampleLimit, draw_balanced_sample, sigmoid
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, with_clashing_columns

# The languages, junk text and insults are all synthetic test data.
SYLLABLES = {
    "ka": "ka to mi ren su".split(),
    "ak": "ak ot im ner us".split(),
    "zh": "жа по ми ре".split(),
}
INSULTS = ["grobnik", "grobnist", "zlurp"]
TRAINING, ALL = 600, 900
EDGE_CASE_ROWS = [(None, text) for text in EDGE_CASE_TEXTS] * 2


def make_language_text(seed, language="ka", words=80):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    )


def junk(seed):
    return make_language_text(seed).replace(" ", [" | ", "$$$ ", "!! "][seed % 3])


def make_toxic_text(seed, words=80):
    return f"{make_language_text(seed, words=words)} {INSULTS[seed % 3].title()}!"


def labels(spark, rows, label_type="int"):
    return make_documents_df(spark, rows, f"doc_id long, label {label_type}")


def collect_column_by_id(df, column="score"):
    return np.array(
        [value for _, value in sorted(df.select("doc_id", column).collect())]
    )


def assert_scores_edge_cases(spark, score_fn, model):
    docs_df = with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    rows = score_fn(docs_df, model).collect()
    scores = [row.score for row in rows]
    assert [row.document for row in rows] == docs_df.collect()
    assert all(0 <= value <= 1 for value in scores) and scores[0] == scores[1]
    assert scores[: len(EDGE_CASE_TEXTS)] == pytest.approx(
        scores[len(EDGE_CASE_TEXTS) :]
    )
    assert score_fn(make_documents_df(spark, []), model).collect() == []


def test_balanced_sample_respects_limits_and_includes_rare_label_without_truncation(
    spark,
):
    rows = [
        *((doc_id, make_language_text(doc_id)) for doc_id in range(ALL)),
        (0, make_language_text(0)),
        (1, None),
        (None, "no id"),
    ]
    labels_df = labels(
        spark,
        [
            *((doc_id, int(doc_id < 40)) for doc_id in range(ALL)),
            (None, 1),
            (5, None),
            (5, 1),
        ],
    )
    sample = draw_balanced_sample(
        make_documents_df(spark, rows), labels_df, SampleLimit(60, 10**6)
    ).collect()
    assert (
        55 < len({row.text for row in sample}) == len(sample) <= 60
        and sum(row.label for row in sample) > 20
    )
    texts = [
        row.text
        for row in draw_balanced_sample(
            make_documents_df(spark, rows), labels_df, SampleLimit(600, 20_000)
        ).collect()
    ]
    assert 19_000 < sum(map(len, texts)) <= 20_000 and set(texts) <= {
        text for _, text in rows
    }


def test_quality_classifier_learns_from_full_texts(spark):
    is_good = np.arange(ALL) % 5 != 0
    docs_df = make_documents_df(
        spark,
        (
            (doc_id, make_language_text(doc_id) if is_good[doc_id] else junk(doc_id))
            for doc_id in range(ALL)
        ),
    )
    model = fit_quality_classifier(
        with_clashing_columns(docs_df),
        labels(spark, enumerate([*map(int, is_good[:TRAINING]), None, 7])),
    )
    scores = collect_column_by_id(score_quality(docs_df, model))[TRAINING:]
    assert (
        (scores >= 0.5) == is_good[TRAINING:]
    ).all() and scores.mean() == pytest.approx(0.8, abs=0.03)
    text_with_junk_suffix = " ".join(
        [make_language_text(1, words=1000), *map(junk, range(200))]
    )
    assert (
        score_quality(make_documents_df(spark, [(1, text_with_junk_suffix)]), model)
        .first()
        .score
        < 0.5
    )
    assert_scores_edge_cases(spark, score_quality, model)


@pytest.mark.parametrize(
    "rows, share", [([], 0.5), ([(1, "fine"), (2, "also fine")], 0.75)]
)
def test_quality_score_falls_back_to_class_prior_when_a_class_is_missing(
    spark, rows, share
):
    model = fit_quality_classifier(
        make_documents_df(spark, rows),
        labels(spark, [(doc_id, 1) for doc_id, _ in rows]),
    )
    assert score_quality(
        make_documents_df(spark, [(1, "any")]), model
    ).first().score == pytest.approx(share)


def test_quality_classifier_fits_on_two_examples(spark):
    model = fit_quality_classifier(
        make_documents_df(spark, [(1, make_language_text(1)), (2, junk(2))]),
        labels(spark, [(1, 1), (2, 0)]),
    )
    good_score, junk_score = collect_column_by_id(
        score_quality(
            make_documents_df(spark, [(1, make_language_text(4)), (2, junk(5))]), model
        )
    )
    assert 0 <= junk_score <= good_score <= 1


def test_toxicity_classifier_learns_when_most_positives_are_unlabelled(spark):
    is_toxic = np.arange(ALL) % 4 == 0
    docs_df = make_documents_df(
        spark,
        (
            (
                doc_id,
                (
                    make_toxic_text(doc_id)
                    if is_toxic[doc_id]
                    else make_language_text(doc_id)
                ),
            )
            for doc_id in range(ALL)
        ),
    )
    positives_df = labels(
        spark, [(None, 1), (0, 1), *((doc_id, 1) for doc_id in range(0, TRAINING, 16))]
    )
    model = fit_toxicity_classifier(
        with_clashing_columns(docs_df).filter(f"doc_id < {TRAINING}"),
        positives_df,
        prior=0.25,
    )
    assert (
        (collect_column_by_id(score_toxicity(docs_df, model)) >= 0.7) == is_toxic
    ).all()
    long_docs_df = make_documents_df(
        spark,
        [
            (1, make_toxic_text(1, words=100_000)),
            (2, make_language_text(1, words=100_000)),
        ],
    )
    assert (
        collect_column_by_id(score_toxicity(long_docs_df, model)) >= 0.7
    ).tolist() == [True, False]
    assert_scores_edge_cases(spark, score_toxicity, model)


def test_risk_gradient_reverses_when_negative_class_risk_is_below_zero():
    is_toxic, prior = np.arange(10) < 4, 0.4

    def compute_risks(margins):
        scores = sigmoid(margins)
        return (
            prior * (1 - scores[is_toxic]).mean(),
            scores[~is_toxic].mean() - prior * scores[is_toxic].mean(),
        )

    for margins, objective in (
        (np.linspace(-1, 1, 10), sum),
        (np.where(is_toxic, 3.0, -3.0), lambda risks: -risks[1]),
    ):
        numerical_gradient = [
            (
                objective(compute_risks(margins + step))
                - objective(compute_risks(margins))
            )
            / 1e-6
            for step in np.eye(10) * 1e-6
        ]
        assert risk_gradient(margins, is_toxic, prior) == pytest.approx(
            numerical_gradient, abs=1e-6
        )


@pytest.mark.parametrize("rows", [[], [(1, "text"), (2, None)]])
def test_toxicity_score_is_zero_without_positive_examples(spark, rows):
    model = fit_toxicity_classifier(
        make_documents_df(spark, rows), labels(spark, [(2, 1)]), prior=0.1
    )
    assert (
        score_toxicity(make_documents_df(spark, [(1, "text")]), model).first().score
        == 0
    )


def test_distinguishes_languages_with_the_same_alphabet(spark):
    languages = np.resize(list(SYLLABLES), ALL)
    docs_df = make_documents_df(
        spark,
        (
            (doc_id, make_language_text(doc_id, languages[doc_id], words=15))
            for doc_id in range(ALL)
        ),
    )
    labels_df = labels(
        spark, enumerate([*languages[:TRAINING].tolist(), None]), "string"
    )
    network = fit_language_classifier(
        with_clashing_columns(docs_df), labels_df, steps=200
    )
    assert (
        collect_column_by_id(identify_languages(docs_df, network), "language")
        == languages
    )[TRAINING:].all()
    texts = [
        None,
        "",
        "12 + 3 🙂",
        make_language_text(1, "zh").upper(),
        f"{make_language_text(1, 'ka', 2000)} {make_language_text(2, 'ak', 50_000)}",
    ]
    predictions_df = identify_languages(
        make_documents_df(spark, enumerate(texts)), network
    )
    assert collect_column_by_id(predictions_df, "language").tolist() == [
        "und",
        "und",
        "und",
        "zh",
        "ak",
    ]
    assert_scores_edge_cases(spark, identify_languages, network)


def test_backpropagation_matches_finite_differences():
    initial_network = ByteNetwork.untrained(["a", "b"], 3, np.random.default_rng(1))
    *filters, weights, biases = (
        param.astype(float) for param in initial_network.parameters
    )
    network = ByteNetwork(initial_network.languages, filters, weights, biases)
    windows = split_into_windows(
        pa.array(["some text", make_language_text(1, words=12)])
    )[0]
    targets = np.array([0, 1])

    def compute_loss():
        return -np.log(network.probabilities(windows)[[0, 1], targets]).mean()

    for param, gradient in zip(network.parameters, network.gradients(windows, targets)):
        loss_before = compute_loss()
        step = 1e-7 * np.random.default_rng(2).standard_normal(param.shape)
        param += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_language_is_undetermined_without_labels(spark):
    network = fit_language_classifier(
        make_documents_df(spark, []), labels(spark, [], "string")
    )
    assert (
        identify_languages(make_documents_df(spark, [(1, "text")]), network)
        .first()
        .language
        == "und"
    )
