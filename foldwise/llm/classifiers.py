"""Shared text classifier utilities: size-bounded sampling of labelled training data, and DataFrame scoring."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, octet_length, xxhash64

from foldwise.functions.arrow import contiguous
from foldwise.functions.sql import as_column
from foldwise.llm.batches import map_texts
from foldwise.llm.columns import text_or_empty

# Small enough that the intermediate arrays for one slice fit in the CPU cache.
SLICE_BYTES = 128 << 10


@dataclass(frozen=True)
class LabelledSample:
    """Untruncated texts and their binary labels (0 or 1)."""

    texts: pa.Array
    labels: np.ndarray

    @classmethod
    def draw(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str,
        max_documents: int = 10_000,
        max_bytes: int = 32 << 20,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> LabelledSample:
        """Draw a deterministic uniform sample of labelled documents, capped at ``max_documents`` and ``max_bytes``.

        Ids are sampled from the labels first, so only sampled texts are shuffled. Labels other than 0 and 1, null ids,
        ids with conflicting labels and texts larger than a quarter of ``max_bytes`` are skipped. Null text is treated
        as empty, and documents with the same id are not deduplicated.
        """
        label = as_column(label_column).try_cast("double")
        valid_labels = (
            labels.select(as_column(id_column).alias("id"), label.alias("label"))
            .dropna()
            .where("label IN (0, 1)")
        )
        consistent_labels = (
            valid_labels.groupBy("id")
            .agg(avg("label").alias("label"))
            .where("label IN (0, 1)")
        )
        sampled_labels = (
            consistent_labels.withColumn("draw", xxhash64("id"))
            .orderBy("draw", "id")
            .limit(max_documents)
        )

        rows = docs.select(
            as_column(id_column).alias("id"), text_or_empty(text_column).alias("text")
        )
        rows = rows.join(broadcast(sampled_labels), "id").where(
            octet_length("text") <= max_bytes // 4
        )
        running_window = Window.orderBy("draw", "text").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        candidates = rows.orderBy("draw", "text").limit(max_documents)
        within_budget = candidates.withColumn(
            "bytes", F.sum(octet_length("text")).over(running_window)
        ).where(f"bytes <= {max_bytes}")
        sample = within_budget.select("text", "label").toArrow()
        return cls(
            contiguous(sample["text"]), sample["label"].to_numpy().astype(np.float32)
        )

    @property
    def log_odds(self) -> float:
        """The smoothed log odds of label 1; 0 for an empty sample."""
        return float(np.log((self.labels.sum() + 1) / ((1 - self.labels).sum() + 1)))


class TextClassifier(ABC):
    """A fitted, fixed-size binary classifier that predicts the probability of label 1 for a text."""

    @abstractmethod
    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return the log odds for each text. Texts must not be null."""

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.logits(texts).astype(np.float64))

    def probability(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the probability as a column, computed from the full text only. Null text is treated as empty."""
        broadcast_model = spark.sparkContext.broadcast(self)
        return map_texts(
            spark,
            lambda texts: broadcast_model.value.probabilities(texts),
            "double",
            text,
            SLICE_BYTES,
        )

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or replace a ``score`` column with the predicted probability, without a shuffle.

        Null text is treated as empty, duplicate rows get the same score, and empty input gives empty output. Long texts
        are not truncated, so memory use is proportional to text length.
        """
        return docs.withColumn(
            "score", self.probability(docs.sparkSession, text_column)
        )


class Adam:
    """Adam optimizer with per-parameter step sizes (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: dict[str, np.ndarray]):
        self.parameters, self.steps = parameters, 0
        self.means = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self.squares = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }

    def step(self, gradients: dict[str, np.ndarray], learning_rate: float) -> None:
        self.steps += 1
        for name, gradient in gradients.items():
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.001 * (gradient**2 - self.squares[name])
            m_hat = self.means[name] / (1 - 0.9**self.steps)
            v_hat = self.squares[name] / (1 - 0.999**self.steps)
            self.parameters[name] -= learning_rate * m_hat / (np.sqrt(v_hat) + 1e-8)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
