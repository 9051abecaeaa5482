from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from kinwalk.llm import languages, queries
from kinwalk.llm.languages import LanguageModel
from kinwalk.llm.recurrent import PADDING, BidirectionalGRU
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, fetch


def make_synthetic_text(lang: str, n_words: int, seed: int = 0) -> str:
    """Generate text in one of two synthetic languages that differ only in letter order."""
    words = (
        ["abc", "bca", "cab", "abcab"]
        if lang == "up"
        else ["cba", "acb", "bac", "bacba"]
    )
    return " ".join(random.Random(seed).choices(words, k=n_words))


def test_backpropagation_agrees_with_finite_differences():
    rng = np.random.default_rng(0)
    network = BidirectionalGRU(
        *(param.astype(np.float64) for param in BidirectionalGRU.random(3, 4, rng))
    )
    windows = rng.integers(0, 5, (9, 6), np.uint8)
    labels = rng.integers(0, 4, 6)
    windows[5:, :2] = PADDING
    _, gradients = network.loss_and_gradient(windows, labels)
    for name, grad in gradients._asdict().items():
        perturbation = 1e-6 * rng.normal(size=grad.shape) * (grad != 0)
        network_plus, network_minus = (
            network._replace(**{name: getattr(network, name) + step})
            for step in (perturbation, -perturbation)
        )
        loss_diff = (
            network_plus.loss_and_gradient(windows, labels)[0]
            - network_minus.loss_and_gradient(windows, labels)[0]
        )
        assert perturbation.any() and loss_diff / 2 == pytest.approx(
            (grad * perturbation).sum(), rel=1e-4
        )


def test_prediction_uses_bidirectional_context_and_ignores_padding():
    network = BidirectionalGRU.random(4, 3, np.random.default_rng(1))

    def predict_second_byte(data: bytes) -> np.ndarray:
        return network.probabilities(np.frombuffer(data, np.uint8)[:, None])[1]

    assert np.allclose(predict_second_byte(b"abc"), predict_second_byte(b"abc\xff\xff"))
    assert not np.allclose(
        predict_second_byte(b"abc"), predict_second_byte(b"xbc")
    ) and not np.allclose(predict_second_byte(b"abc"), predict_second_byte(b"abx"))


@pytest.mark.parametrize("update_bias", [0, -200])
def test_windowed_inference_matches_full_sequence_inference(monkeypatch, update_bias):
    monkeypatch.setattr(languages, "WINDOW_BYTES", 16)
    network = BidirectionalGRU.random(6, 2, np.random.default_rng(2))
    # With update gates near zero, the hidden state persists far beyond a single window.
    network.inputs[0, network.inputs[0] != 0] += update_bias
    texts = [
        make_synthetic_text("up", 150),
        "é",
        make_synthetic_text("down", 40) + "🙂" * 99,
    ]
    pooled = LanguageModel(["a", "b"], network)._pool(
        pa.record_batch({"doc_id": [1, 2, 3], "text": texts})
    )[2]
    for text, actual in zip(texts, pooled.to_pylist()):
        full_sequence_probs = network.probabilities(
            np.frombuffer(text.encode(), np.uint8)[:, None]
        )
        assert actual == pytest.approx(full_sequence_probs.mean(axis=(0, 2)), abs=1e-4)


def test_training_covers_all_sampled_bytes_and_ties_resolve_to_first_language(
    spark, monkeypatch
):
    seen_windows = set()
    original_loss_and_gradient = BidirectionalGRU.loss_and_gradient

    def spy_loss_and_gradient(network, windows, labels):
        seen_windows.update(bytes(window).rstrip(b"\xff") for window in windows.T)
        return original_loss_and_gradient(network, windows, labels)

    monkeypatch.setattr(BidirectionalGRU, "loss_and_gradient", spy_loss_and_gradient)
    train_rows = [(make_synthetic_text(lang, 9_000), lang) for lang in ("up", "down")]
    model = LanguageModel.fit(
        spark.createDataFrame(train_rows, "text string, lang string"), n_steps=2
    )
    assert seen_windows == {
        text[start : start + 128].encode()
        for text, _ in train_rows
        for start in range(0, len(text), 128)
    }
    model.network.readout[:], model.network.bias[:] = 0, 0
    assert_rows_equal(
        model.predict(documents(spark, [(1, "abc")])), [(1, "down", 0.5, [0.5, 0.5])]
    )


def test_pooled_predictions_and_spans_cover_full_text(spark):
    train_rows = [
        (make_synthetic_text(lang, 30, n), lang)
        for n in range(100)
        for lang in ("up", "down")
    ]
    train_rows += [(None, "up"), ("123", "digits"), ("abc", None)]
    model = LanguageModel.fit(
        spark.createDataFrame(train_rows, "text string, lang string"), n_steps=60
    )
    assert model.languages == ["down", "up"]

    mixed_text = (
        f"{make_synthetic_text('up', 20_000)} {make_synthetic_text('down', 40_000)}"
    )
    rows = [
        (1, make_synthetic_text("up", 9)),
        (2, mixed_text),
        (3, "12 + 3"),
        *EDGE_CASE_ROWS,
    ]
    predictions = collect_rows(
        model.predict(documents(spark, rows, "lang score n_bytes"))
    )
    by_id = {row[0]: row[1:] for row in predictions}
    assert (
        len(predictions) == len(rows) and by_id[1][0] == "up" and by_id[2][0] == "down"
    )
    assert by_id[2][2] == pytest.approx([2 / 3, 1 / 3], abs=0.05)
    assert {doc_id for doc_id, row in by_id.items() if row == ("und", 0, None)} == {
        3,
        9001,
        9002,
        9003,
    }

    spans = sorted(
        collect_rows(
            model.spans(documents(spark, [(2, mixed_text), (4, None)])).drop("doc_id")
        )
    )
    assert [first for first, _, _ in spans] + [len(mixed_text)] == [0] + [
        last + 1 for _, last, _ in spans
    ]
    n_up = sum(last - first + 1 for first, last, lang in spans if lang == "up")
    assert n_up == pytest.approx(len(mixed_text) / 3, rel=0.05)
    assert_rows_equal(model.predict(documents(spark, [])), [])


def test_predicts_undetermined_without_training_data(spark):
    model = LanguageModel.fit(spark.createDataFrame([], "text string, lang string"))
    assert_rows_equal(
        model.predict(documents(spark, [(1, "words")])).drop("probabilities"),
        [(1, "und", 0.0)],
    )


def test_query_is_accurate_on_held_out_documents(spark, larger_data_dir):
    true_labels = dict(fetch(larger_data_dir, "SELECT doc_id, lang FROM documents"))
    rows = collect_rows(queries.document_languages(spark, larger_data_dir))
    is_correct = [
        lang == true_labels[doc_id] for doc_id, held_out, lang, _ in rows if held_out
    ]
    assert (
        len(rows) == len(true_labels)
        and sum(is_correct) >= 0.98 * len(is_correct) > 100
    )
