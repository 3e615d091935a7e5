"""Pipeline from raw documents to packed training sequences: quality filtering, deduplication, redaction and packing.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every stage except the
last preserves its input columns, regardless of their names. Null text is treated as empty but remains null, and an
empty input produces an empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from foldwise.__main__ import main
from foldwise.llm import jobs
from foldwise.llm.exact_dedup import drop_duplicates
from foldwise.llm.packing import assemble_sequences, pack_documents
from foldwise.llm.secrets import redact_secrets
from foldwise.llm.simhash import drop_near_duplicates
from foldwise.runtime import materialize_parquet
from foldwise.sources.outputs import OutputStore
from foldwise.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return docs.where(
        jobs.fit_quality_model(spark, sf_dir).probability(spark)
        >= jobs.QUALITY_THRESHOLD
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the row with the largest id."""
    return drop_duplicates(docs, keep="largest")


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each cluster of linked SimHash fingerprints."""
    return drop_near_duplicates(docs, jobs.NEAR_DUPLICATE_SIMHASH)


def scrub_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a redaction marker and update ``n_chars``. No documents are dropped."""
    redacted_df = redact_secrets(docs.select(struct("*").alias("before"), "text"))
    n_chars = when(col("text") != col("before.text"), length("text")).otherwise(
        col("before.n_chars")
    )
    updates = {"text": col("text"), "n_chars": n_chars}
    return redacted_df.select(
        *(updates.get(name, col("before")[name]).alias(name) for name in docs.columns)
    )


def pack_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str, with_ids: bool = False
) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    return pack_documents(
        docs,
        jobs.get_default_tokenizer_path(),
        jobs.END_OF_DOCUMENT_ID,
        jobs.SEQUENCE_TOKENS,
        with_ids,
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("secret_scans", scrub_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    return _apply_stages(spark, sf_dir, PIPELINE_STAGES)


def publish_corpus(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline and publish the cleaned documents, chunk positions and tokenized training sequences."""
    outputs = OutputStore(spark, output_dir, "publish_corpus")
    outputs.report(documents=_apply_stages(spark, sf_dir, PIPELINE_STAGES[:-1]))
    chunks_df = materialize_parquet(
        pack_sequences(spark, outputs.read("documents"), sf_dir, with_ids=True)
    )
    outputs.report(
        pieces=chunks_df.drop("token_ids"), sequences=assemble_sequences(chunks_df)
    )
    return outputs.read("sequences")


def _apply_stages(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Callable]]
) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = materialize_parquet(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main(jobs={"publish_corpus": publish_corpus})
