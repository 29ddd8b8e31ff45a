"""Tests for language identification: training, full-text inference and edge-case rows."""

import base64
import random
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from coldledger.llm.arrays import Texts
from coldledger.llm.byte_network import KERNEL_WIDTHS, WINDOW_SIZE, ByteNetwork
from coldledger.llm.language import identify_language, train_language_model
from tests.llm.corpora import CONFLICTING_COLUMNS, make_documents_df, edge_case_rows

# Synthetic languages. The first two differ only in letter order.
SYLLABLES = {
    "ka": ["kat", "ilo", "sen"],
    "ak": ["tak", "oli", "nes"],
    "ru": ["да", "нет", "мир"],
}


def random_sentence(rng: random.Random, language: str, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    languages = rng.choices(list(SYLLABLES), [20, 1, 1], k=600)
    rows = [
        (n, random_sentence(rng, language, 30), language)
        for n, language in enumerate(languages)
    ]
    rows += [(1, None, "none"), (2, "123", "digits"), (3, "unlabelled", None)]
    return train_language_model(
        make_documents_df(spark, rows, True), max_examples=90, steps=80
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    filters = [rng.normal(0, 0.3, (width, 257, 2)) for width in KERNEL_WIDTHS]
    network = ByteNetwork(
        filters, rng.normal(size=(2 * len(KERNEL_WIDTHS), 3)), rng.normal(size=3)
    )
    windows = rng.integers(0, 256, (WINDOW_SIZE, 4))
    labels = np.array([0, 1, 2, 1])
    texts = Texts.of(pa.array([bytes(column.tolist()) for column in windows.T]))

    def compute_loss() -> float:
        return -np.log(network.classify(texts)[np.arange(4), labels]).mean()

    for param, gradient in zip(
        network.parameters(), network.gradients(windows, labels)
    ):
        step = rng.normal(0, 1e-7, param.shape)
        loss_before = compute_loss()
        param += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_forward_pass_matches_loop_based_reference():
    rng = np.random.default_rng(1)
    filters = [rng.normal(0, 0.3, (width, 257, 2)) for width in KERNEL_WIDTHS]
    network = ByteNetwork(
        filters, rng.normal(size=(2 * len(KERNEL_WIDTHS), 3)), rng.normal(size=3)
    )

    def predict_proba(content: bytes) -> np.ndarray:
        window = [*content, *[256] * (WINDOW_SIZE - len(content))]
        pooled = []
        for filter_bank in filters:
            for kernel in np.moveaxis(filter_bank, 2, 0):
                ngrams = (
                    window[i : i + len(kernel)]
                    for i in range(WINDOW_SIZE - len(kernel) + 1)
                )
                activations = (
                    sum(row[byte] for row, byte in zip(kernel, ngram))
                    for ngram in ngrams
                )
                pooled.append(max(0, *activations))
        exp_logits = np.exp(pooled @ network.weights + network.biases)
        return exp_logits / exp_logits.sum()

    texts = [rng.bytes(length) for length in (0, 1, 63, 64, 65, 124, 125, 400)]
    for text, actual in zip(texts, network.classify(Texts.of(pa.array(texts)))):
        last_start = max(len(text) - WINDOW_SIZE, 0)
        starts = [
            *range(0, last_start, WINDOW_SIZE - max(KERNEL_WIDTHS) + 1),
            last_start,
        ]
        assert actual == pytest.approx(
            np.mean([predict_proba(text[start:][:WINDOW_SIZE]) for start in starts], 0)
        )


@pytest.mark.parametrize("languages", [["ka", "ak"], ["ka", "ak", "ru"]])
def test_rejects_unseen_scripts_and_noise_but_identifies_clean_text(spark, languages):
    rng = random.Random(4)

    def make_gibberish(letters: str | range) -> str:
        letters = [
            chr(letter) if isinstance(letter, int) else letter for letter in letters
        ]
        return " ".join(
            "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(30)
        )

    # Synthetic noise: random Han, Greek and Arabic characters, consonants, and base64.
    alphabets = [
        range(0x4E00, 0x9FA0),
        range(0x3B1, 0x3CA),
        range(0x627, 0x64A),
        "bcdfghklmnprst",
    ]
    noise = [make_gibberish(letters) for letters in alphabets * 20]
    noise += [base64.b64encode(rng.randbytes(150)).decode() for _ in range(20)]
    clean_rows = [
        (0, random_sentence(rng, lang, rng.randint(1, 40)), lang)
        for lang in languages * 200
    ]
    model = train_language_model(
        make_documents_df(spark, clean_rows[:200]), steps=150, reject_foreign=True
    )
    test_df = make_documents_df(
        spark, clean_rows[200:] + [(1, text, "und") for text in noise]
    )
    predictions = identify_language(test_df, model).collect()
    assert (
        mean(row.lang_pred == row.lang for row in predictions if row.doc_id == 0)
        >= 0.99
    )
    assert (
        mean(row.lang_pred == row.lang for row in predictions if row.doc_id == 1) >= 0.9
    )


def test_identifies_unseen_texts_regardless_of_existing_label(spark, model):
    rng = random.Random(2)
    languages = [*SYLLABLES] * 40
    rows = [
        (0, random_sentence(rng, lang, rng.randint(2, 40)), "ka", lang)
        for lang in languages
    ]
    predictions = identify_language(make_documents_df(spark, rows), model).collect()
    assert model.languages == sorted(SYLLABLES)
    assert all(row.lang_pred == row.source and row.score > 0.5 for row in predictions)


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(3)
    text = f"{random_sentence(rng, 'ka', 10_000)} {random_sentence(rng, 'ak', 30_000)}"
    (row,) = identify_language(make_documents_df(spark, [(1, text)]), model).collect()
    assert (row.lang_pred, row.score) == ("ak", pytest.approx(0.75, abs=0.02))


def test_texts_without_letters_are_undetermined(spark, model):
    rows = edge_case_rows() + [(1, "12 + 3 🙂")]
    docs_df = make_documents_df(spark, rows, True).selectExpr(
        "*", "'old' AS score", "'own' AS guess"
    )
    predictions = identify_language(docs_df, model).collect()
    assert [row[:2] for row in predictions] == rows
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (SYLLABLES if has_letter else ["und"])
        assert 0 < row.score <= 1 if has_letter else row.score == 0
        assert row.guess == "own" and all(
            row[name] == name for name in CONFLICTING_COLUMNS
        )
    assert identify_language(make_documents_df(spark, []), model).collect() == []


def test_training_includes_language_with_only_duplicate_texts(spark):
    rows = [(n, "katilo sen", "ka") for n in range(500)] + [(1, "дамир нет", "ru")]
    assert train_language_model(
        make_documents_df(spark, rows), max_examples=4, steps=1
    )[0] == ["ka", "ru"]


@pytest.mark.parametrize("rows", [[], [(1, "no label")]])
def test_model_trained_without_labels_predicts_undetermined(spark, rows):
    docs_df = make_documents_df(spark, rows)
    predictions = identify_language(docs_df, train_language_model(docs_df)).collect()
    assert [(row.lang_pred, row.score) for row in predictions] == [("und", 0)] * len(
        rows
    )
