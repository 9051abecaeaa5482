from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kinwalk.llm import queries, toxicity
from kinwalk.llm.toxicity import (
    IDENTITY_TERMS,
    ToxicityModel,
    TrainingConfig,
    drop_toxic,
    swap_identities,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    run_checks_concurrently,
    documents,
    fetch,
    make_text,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_labelled_docs(spark, examples):
    docs = documents(
        spark,
        [(n, text) for n, (text, _) in enumerate(examples)] + EDGE_CASE_ROWS,
        "label score toxic",
    )
    return docs, spark.createDataFrame(
        [(n, toxic) for n, (_, toxic) in enumerate(examples)], LABELS_SCHEMA
    )


def scores(spark, model, texts):
    return [
        score
        for (score,) in collect_rows(
            documents(spark, list(enumerate(texts))).select(model.score("text"))
        )
    ]


def reference_logit(text: str, weights: dict[str, float], bias: float) -> float:
    words = text.split()
    stride = toxicity.STRIDE
    passage_scores = [0.0]
    for start in range(0, len(words), stride):
        passage = words[start : start + 2 * stride]
        counts = Counter(
            word[:n] for word in passage for n in range(3, 9) if n <= len(word)
        )
        counts.update(f"{word} " for word in passage)
        passage_scores.append(
            sum(weights.get(feature, 0) * math.sqrt(n) for feature, n in counts.items())
        )
    return bias + max(passage_scores)


def test_scores_and_gradient_match_reference(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "STRIDE", 8)
    texts = [*(make_text(n, n, 30) for n in range(60)), "w10 " * 16]
    feature_names = [*(f"w{n} " for n in range(30)), "w10", "w21"]
    rng = np.random.default_rng(0)
    labels = np.arange(len(texts)) % 2
    params = np.append(rng.random(len(feature_names)) / 3, -2)
    perturbation = 1e-6 * rng.normal(size=len(feature_names) + 1)

    def compute_logits(params):
        return np.array(
            [
                reference_logit(text, dict(zip(feature_names, params)), params[-1])
                for text in texts
            ]
        )

    def compute_loss(params):
        signed_logits_with_empty_text = np.append(
            compute_logits(params) * (1 - 2 * labels), params[-1]
        )
        return (
            np.logaddexp(0, signed_logits_with_empty_text).sum()
            + 0.3 * params[:-1].sum()
            + len(texts) * (params[0] - params[1]) ** 2
        )

    model = ToxicityModel(pa.array(feature_names), params[:-1], params[-1])
    assert scores(spark, model, texts) == pytest.approx(
        1 / (1 + np.exp(-compute_logits(params)))
    )
    passages = toxicity._PassageFeatures.of(
        toxicity._featurise(pa.array(texts), model.features)
    )
    swap_matrix = toxicity._SparseMatrix(
        1, np.array([0, 0]), np.array([0, 1]), np.array([1.0, -1.0])
    )
    grad = toxicity._compute_gradient(
        passages, labels, np.ones(len(texts)), swap_matrix, TrainingConfig(), params
    )
    assert (
        compute_loss(params + perturbation) - compute_loss(params - perturbation)
    ) / 2 == pytest.approx(grad @ perturbation, rel=1e-4)


def test_long_clean_text_is_flagged_only_after_inserting_a_toxic_sentence(
    spark, larger_data_dir
):
    model = queries.train_toxicity_model(
        spark,
        spark.read.parquet(f"{larger_data_dir}/documents.parquet"),
        larger_data_dir,
    )
    unlabelled = fetch(
        larger_data_dir,
        "SELECT text FROM documents ANTI JOIN labels USING (doc_id) ORDER BY doc_id",
    )
    unlabelled = [text for (text,) in unlabelled]
    clean_text = "\n".join(
        text
        for text, score in zip(unlabelled, scores(spark, model, unlabelled))
        if score < 0.1
    )[:200_000]
    # The insult is synthetic test data.
    toxic_text = f"{clean_text[:99_000]} You stupid, worthless, pathetic idiot. {clean_text[99_000:]}"
    assert len(clean_text) == 200_000 and [
        score >= 0.5 for score in scores(spark, model, [clean_text, toxic_text])
    ] == [0, 1]


def test_identity_swaps_stay_within_category_and_preserve_other_words():
    swapped = (
        swap_identities("A Muslim woman, a manager.", IDENTITY_TERMS, seed=1)
        .replace(",", "")
        .split()
    )
    assert swapped[1] in set(IDENTITY_TERMS[0]) - {"muslim"} and swapped[2] in {
        "boy",
        "girl",
        "man",
    }
    assert [swapped[0], *swapped[3:]] == ["A", "a", "manager."]


def test_counterfactual_pairing_prevents_false_positives_on_identity_terms(spark):
    # Synthetic test data: a biased sample in which two identity terms appear only in toxic sentences.
    insults = ["idiots", "morons", "losers", "clowns", "fools"]
    toxic_examples = [
        (f"{make_text(n, 6)} {('muslims', 'women')[n % 2]} are {insults[n % 5]}", 1)
        for n in range(100)
    ]
    docs, labels = make_labelled_docs(
        spark,
        toxic_examples
        + [(f"{make_text(-n, 6)} people are here", 0) for n in range(1, 200)],
    )
    eval_texts = [
        "Muslims are here",
        "two women are talking",
        "they are idiots",
        "Sikhs are morons",
    ]

    def fit_and_predict(config):
        return [
            score >= 0.5
            for score in scores(
                spark, ToxicityModel.fit(docs, labels, config), eval_texts
            )
        ]

    baseline, paired = run_checks_concurrently(
        spark,
        lambda: fit_and_predict(TrainingConfig(pairing=0)),
        lambda: fit_and_predict(TrainingConfig()),
    )
    assert baseline[:2] == [True, True]
    assert paired == [False, False, True, True]


def test_handles_edge_case_rows_long_texts_and_missing_labels(spark):
    docs, labels = make_labelled_docs(
        spark,
        [
            (make_text(n, 20) + " idiot" * (n % 4 == 0), int(n % 4 == 0))
            for n in range(200)
        ],
    )
    labels = labels.union(
        spark.createDataFrame(
            [(None, 1), (9001, 0), (9002, None), (9005, 0), (9005, 0)], LABELS_SCHEMA
        )
    )

    def check_filter():
        model = ToxicityModel.fit(docs, labels, TrainingConfig(max_rows=80))
        long_text = make_text("long", 60_000)
        clean_df = drop_toxic(
            documents(
                spark,
                [(1, long_text), (2, f"{long_text} IDIOT!"), *EDGE_CASE_ROWS],
                "score",
            ),
            model,
        )
        assert_rows_equal(clean_df.drop("score"), [(1, long_text), *EDGE_CASE_ROWS])
        assert_rows_equal(drop_toxic(docs.limit(0), model), [])

    def check_without_positive_examples(docs, labels):
        assert all(
            0 <= score < 0.5
            for score in scores(
                spark, ToxicityModel.fit(docs, labels), ["idiot", "", None]
            )
        )

    run_checks_concurrently(
        spark,
        check_filter,
        lambda: check_without_positive_examples(docs, labels.limit(0)),
        lambda: check_without_positive_examples(docs.limit(0), labels),
        lambda: check_without_positive_examples(docs, labels.filter("toxic = 0")),
    )


def test_query_is_accurate_on_held_out_labels(spark, larger_data_dir):
    true_labels = dict(fetch(larger_data_dir, "SELECT doc_id, toxic FROM labels"))
    rows = collect_rows(queries.toxicity_scores(spark, larger_data_dir))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in rows
    )
    label_pairs = [
        (true_labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in rows
        if held_out and doc_id in true_labels
    ]
    assert label_pairs.count((0, 1)) <= 1 and label_pairs.count(
        (1, 1)
    ) >= 3 * label_pairs.count((1, 0))
