from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from foldwise.llm import jobs
from foldwise.llm.classifiers import LabelledSample
from foldwise.llm.quality import PADDING, ByteConvNet, QualityModel
from foldwise.llm.toxicity import NgramClassifier
from foldwise.sources.tables import create_local_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import read_input, collect_pandas, collect_tuples


def make_marked_text(seed: int, marked: bool) -> str:
    """Generate random text, replacing every fourth word with a synthetic marker if ``marked``."""
    return " ".join(
        "#Grøbnak#" if marked and n % 4 == 0 else word
        for n, word in enumerate(generate_text(40, seed).split())
    )


def make_labelled_sample(seeds) -> LabelledSample:
    return LabelledSample(
        pa.array([make_marked_text(n, n % 2) for n in seeds]),
        np.array([n % 2 for n in seeds], "f"),
    )


@pytest.fixture(
    scope="module",
    params=[ByteConvNet(steps=100), NgramClassifier()],
    ids=["bytes", "ngrams"],
)
def learner(request):
    return request.param


@pytest.fixture(scope="module")
def model(learner):
    return learner.fit(make_labelled_sample(range(200)))


def test_model_learns_synthetic_marker(model):
    held_out_sample = make_labelled_sample(range(200, 300))
    assert (
        np.abs(
            model.probabilities(held_out_sample.texts) - held_out_sample.labels
        ).max()
        < 0.2
    )


def test_end_of_long_text_affects_score(model):
    clean_logit, marked_logit = model.logits(
        pa.array(
            [
                f"{generate_text(30_000, 0)} {make_marked_text(1, marked)}"
                for marked in (0, 1)
            ]
        )
    )
    assert marked_logit > clean_logit


def test_score_is_independent_of_other_rows(spark, model):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, generate_text(100_000, 1), make_marked_text(1, True)]
        )
    ]
    rows += [(20, "#Grø"), (None, "bnak#"), (20, "#Grø")]
    docs = with_conflicting_columns(documents(spark, rows)).coalesce(1)
    scored_df = model.score(docs)
    assert scored_df.columns == docs.columns
    individual_scores = [
        model.probabilities(pa.array([text or ""]))[0] for _, text in rows
    ]
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        individual_scores, abs=1e-5
    )
    assert all(0 <= score <= 1 for score in individual_scores)
    assert model.score(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("labels", "mean"), [([], 0.5), ([1, 1], 0.75), ([0, 0], 0.25)]
)
def test_predicts_smoothed_label_mean_when_a_class_is_missing(learner, labels, mean):
    fitted_model = learner.fit(
        LabelledSample(
            pa.array(["text"] * len(labels), pa.string()), np.array(labels, "f")
        )
    )
    assert fitted_model.probabilities(pa.array(["text", ""])) == pytest.approx(mean)


def test_fit_handles_all_empty_texts(learner):
    fitted_model = learner.fit(
        LabelledSample(pa.array([""] * 4), np.array([0, 1, 0, 1], "f"))
    )
    assert fitted_model.probabilities(pa.array([""])) == pytest.approx(0.5, abs=0.1)


def test_chunks_cover_every_convolution_window():
    network = ByteConvNet(chunk_bytes=16, overlap=3)
    texts = [bytes(range(length)) for length in range(60)]
    symbols, text_indices = network.chunks(pa.array(texts))
    for text_index, text in enumerate(texts):
        chunks = [
            bytes(row[row != PADDING].tolist())
            for row in symbols[text_indices == text_index]
        ]
        assert chunks and all(chunk in text for chunk in chunks)
        assert all(
            any(text[start : start + 4] in chunk for chunk in chunks)
            for start in range(len(text))
        )


def test_network_logits_match_reference_implementation():
    network = ByteConvNet(chunk_bytes=16, overlap=4, steps=5)
    model = network.fit(make_labelled_sample(range(6)))
    weights = model.weights

    def compute_reference_logit(text: str) -> float:
        byte_values = list(text.encode())
        last_start = max(len(text.encode()) - 16, 0)
        outputs = []
        for start in [*range(0, last_start, 12), last_start]:
            chunk = (byte_values[start : start + 16] + [PADDING] * 16)[:16]
            activations = [
                weights["embedding"][chunk[i : i + 4]].ravel() @ weights["filters"]
                for i in range(13)
            ]
            pooled = np.max(activations, axis=0) + weights["filter_bias"]
            outputs.append(
                np.tanh(pooled @ weights["hidden"] + weights["hidden_bias"])
                @ weights["output"]
            )
        return np.mean(outputs) + weights["output_bias"][0]

    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        "",
        "x" * 16,
        "y" * 28,
        make_marked_text(9, True),
    ]
    assert model.logits(pa.array(texts)) == pytest.approx(
        list(map(compute_reference_logit, texts)), abs=1e-6
    )


def test_ngram_ratios_and_scores_match_reference_implementation():
    classifier = NgramClassifier(
        shortest=3, longest=4, hash_bits=26, stride=60, steps=20
    )
    sample = make_labelled_sample(range(30))

    def extract_ngrams(text: str) -> list[tuple[int, str]]:
        padded = f" {text.lower()} "
        return [
            (i, padded[i : i + n]) for n in (3, 4) for i in range(len(padded) - n + 1)
        ]

    def hash_ngram(ngram: str) -> int:
        state = 0
        for character in ngram:
            state = (state ^ (state >> 15) ^ ord(character)) * 0x9E3779B1 % 2**32
        return state >> 6

    clean_counts, toxic_counts = (
        Counter(
            feature
            for text in sample.texts.to_pylist()[label::2]
            for feature in {hash_ngram(ngram) for _, ngram in extract_ngrams(text)}
        )
        for label in (0, 1)
    )
    features, ratios = classifier._telling_ratios(sample)
    assert hash_ngram("grø") in features
    assert ratios == pytest.approx(
        [
            np.log((toxic_counts[feature] + 1) / (clean_counts[feature] + 1))
            for feature in features
        ],
        abs=1e-5,
    )

    model = classifier.fit(sample)

    def compute_reference_logit(text: str) -> float:
        length = len(text) + 2
        scores = []
        for start, size in [
            (0, max(length, 120)),
            *((start, 120) for start in range(0, max(length - 60, 1), 60)),
        ]:
            counts = Counter(
                hash_ngram(ngram)
                for position, ngram in extract_ngrams(text)
                if start <= position < start + size
            )
            values = [
                counts[feature] / (counts[feature] + size / classifier.half_density)
                for feature in model.features
            ]
            scores.append(model.weights @ values)
        return max(scores) + model.bias

    texts = [
        "",
        "#Grøbnak#",
        make_marked_text(50, True),
        make_marked_text(51, False),
        f"{generate_text(90, 1)} #Grøbnak# {generate_text(30, 2)}",
    ]
    assert model.logits(pa.array(texts)) == pytest.approx(
        list(map(compute_reference_logit, texts))
    )


def test_detects_toxic_content_in_long_clean_text(data_root):
    data_dir = str(data_root / "sf0.1")
    docs = read_input(data_dir, "documents").merge(read_input(data_dir, "labels"))
    is_held_out = docs.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1
    )
    train_docs = docs[~is_held_out]
    model = NgramClassifier().fit(
        LabelledSample(pa.array(list(train_docs.text)), train_docs.toxic.to_numpy("f"))
    )
    clean_text = " ".join(docs.text[is_held_out & (docs.toxic == 0)])[:50_000]
    scores = [
        model.probabilities(pa.array([f"{text} {clean_text}"]))[0]
        for text in docs.text[is_held_out & (docs.toxic == 1)]
    ]
    assert np.mean(np.array(scores) >= jobs.TOXICITY_THRESHOLD) >= 0.9
    assert model.probabilities(pa.array([clean_text]))[0] < jobs.TOXICITY_THRESHOLD


def test_gradients_match_finite_differences():
    sample = make_labelled_sample(range(6))
    network = ByteConvNet(steps=3)
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(float)
        for name, values in network.fit(sample).weights.items()
    }

    def compute_loss(weight_overrides: dict) -> float:
        logits = QualityModel(network, weights | weight_overrides).logits(sample.texts)
        return np.mean(np.logaddexp(0, logits) - sample.labels * logits)

    for name, gradient in (
        QualityModel(network, weights).gradients(sample.texts, sample.labels).items()
    ):
        step = 1e-7 * rng.normal(size=gradient.shape)
        loss_delta = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert loss_delta / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4, abs=1e-15
        )


def test_sampling_respects_size_limits_and_skips_invalid_labels(spark):
    rows = [(0, None), *((n, f"text {n:05}") for n in range(1, 100)), (None, "x")]
    docs = with_conflicting_columns(documents(spark, rows))
    label_rows = [
        (0, 1),
        (1, None),
        (2, 0),
        (2, 1),
        (3, 7),
        (4, 0),
        (4, 0),
        (None, 1),
        (1000, 1),
    ]
    sample = LabelledSample.draw(
        docs, create_local_table(spark, label_rows, "doc_id long, id int"), "id"
    )
    assert sorted(zip(sample.texts.to_pylist(), sample.labels)) == [
        ("", 1),
        ("text 00004", 0),
    ]
    all_labels_df = spark.range(1, 100).selectExpr("id AS doc_id", "id % 2 = 0 AS good")
    assert (
        len(LabelledSample.draw(docs, all_labels_df, "good", max_documents=20).labels)
        == 20
    )
    assert (
        len(LabelledSample.draw(docs, all_labels_df, "good", max_bytes=75).labels) == 7
    )


@pytest.mark.parametrize("job", [jobs.document_quality, jobs.document_toxicity])
def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory, job):
    rows = [(n, make_marked_text(n, n % 2)) for n in range(90)]
    held_out_ids = {n for n, _ in rows if zlib.crc32(str(n).encode()) % 3 == 1}

    def compute_scores(flipped_ids: set) -> list[tuple]:
        labels = [(n, *[(n + (n in flipped_ids)) % 2] * 2) for n, _ in rows]
        return collect_tuples(
            job(spark, write_corpus(tmp_path_factory.mktemp("corpus"), rows, labels))
        )

    baseline_scores = compute_scores(set())
    assert baseline_scores == compute_scores(held_out_ids)
    assert {row[0] for row in baseline_scores if row[1]} == held_out_ids


@pytest.mark.parametrize(
    ("job", "label", "threshold", "least_recall"),
    [
        (jobs.document_quality, "quality", 0.5, 0.98),
        (jobs.document_toxicity, "toxic", 0.7, 0.9),
    ],
)
def test_jobs_meet_per_class_recall_on_held_out_documents(
    spark, data_root, job, label, threshold, least_recall
):
    data_dir = str(data_root / "sf0.1")
    predictions = collect_pandas(job(spark, data_dir))
    assert len(predictions) == len(read_input(data_dir, "documents"))
    assert (predictions.predicted == (predictions.score >= threshold)).all()
    eval_set = predictions[predictions.held_out].merge(read_input(data_dir, "labels"))
    assert (eval_set.predicted == eval_set[label]).groupby(
        eval_set[label]
    ).mean().min() >= least_recall
