"""Predefined jobs that run on a directory of corpus tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``embeddings`` (vec_id,
embedding, label) and ``conversations`` (conv_id, turn, role, text). Each job takes a SparkSession and the directory,
processes every row in full and returns an auditable DataFrame of flags, counts and digests. Call the underlying
operators directly to get the full texts and token ids.
"""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, crc32, size, transform

from foldwise.functions.sql import aggregate, project, text
from foldwise.llm import byte_bpe
from foldwise.llm.bpe import encode_and_decode
from foldwise.llm.chat import build_training_examples
from foldwise.llm.classifiers import LabelledSample, TextClassifier
from foldwise.llm.columns import hex64, sha256
from foldwise.llm.exact_dedup import find_duplicates
from foldwise.llm.fingerprints import sketch_to_hex, with_fingerprints
from foldwise.llm.packing import pack_documents
from foldwise.llm.quality import ByteConvNet, QualityModel
from foldwise.llm.secrets import RULES, find_secrets
from foldwise.llm.simhash import SimHash, find_near_duplicates
from foldwise.llm.source_divergence import SourceProfiles
from foldwise.llm.substring_dedup import remove_repeated_passages
from foldwise.llm.toxicity import NgramClassifier
from foldwise.llm.vector_codes import ProductQuantizer
from foldwise.operators.joins import join_lookup
from foldwise.runtime import materialize_parquet
from foldwise.sources.tables import read_table

QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.7
NEAR_DUPLICATE_SIMHASH = SimHash(shingle_words=3, max_distance=3, seed=42)
TOKENIZER_NAME = "word_bpe_49k.json"
RANK_FILE_NAME = "byte_bpe_multi_50k.tiktoken"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
PASSAGE_WORDS = 13
NUM_TOP_TERMS = 50
EMBEDDING_QUANTIZER = ProductQuantizer(parts=4, entries=256, rounds=4, scale=1024)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, and flag those held out of training."""
    return _predict_documents(
        spark, data_dir, fit_quality_model(spark, data_dir), QUALITY_THRESHOLD
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, and flag those held out of training."""
    model = NgramClassifier().fit(_draw_training_sample(spark, data_dir, "toxic"))
    return _predict_documents(spark, data_dir, model, TOXICITY_THRESHOLD)


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return _compute_token_digests(
        encode_and_decode(
            _read_documents(spark, data_dir),
            tokenizer_file or get_default_tokenizer_path(),
        )
    )


def document_byte_tokens(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of its token ids and decoded bytes."""
    rank_file = rank_file or get_default_tokenizer_path(RANK_FILE_NAME)
    return _compute_token_digests(
        byte_bpe.round_trip(_read_documents(spark, data_dir), rank_file)
    )


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise vocabulary divergence of same-language sources, and each source's most distinctive terms."""
    profiles = SourceProfiles.of(read_table(spark, data_dir, "documents"))
    group_columns = ["lang", "source"]
    pairs = project(
        profiles.distances(),
        group_columns,
        part="'pair'",
        item="other",
        value="distance",
        rank="rank",
    )
    terms = profiles.typical_terms(NUM_TOP_TERMS)
    return pairs.unionByName(
        project(
            terms,
            group_columns,
            part="'term'",
            item="term",
            value="excess",
            rank="rank",
        )
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to a four-byte code, and report the squared error per vector and per label."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    codebooks = EMBEDDING_QUANTIZER.fit(vectors)
    encoded = materialize_parquet(codebooks.encode(vectors))
    with_totals = join_lookup(
        encoded, aggregate(encoded, ["label"], label_error="sum(error)"), ["label"]
    )
    return with_totals.selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"{text(codebooks.digest)} AS codebooks_sha256",
    )


def document_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and mark the document with the largest id in each group as kept."""
    return find_duplicates(_read_documents(spark, data_dir), keep="largest")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near-duplicates."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), NEAR_DUPLICATE_SIMHASH
    ).withColumn("fingerprint", hex64("fingerprint"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's bottom-k sketch, for later overlap estimation, and its distinct shingle estimate."""
    sketched = with_fingerprints(_read_documents(spark, data_dir))
    return sketched.select(
        "doc_id", sketch_to_hex("sketch").alias("fingerprint"), "distinct_shingles"
    )


def conversation_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training example per assistant turn and return its length, loss mask length and text digest."""
    return project(
        build_training_examples(read_table(spark, data_dir, "conversations")),
        ["conv_id", "example"],
        n_chars="bigint(length(text))",
        loss_chars="bigint(loss_end - loss_start)",
        text_sha256="sha2(text, 256)",
    )


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in passages duplicated from an earlier document, and hash the remaining text."""
    cleaned = remove_repeated_passages(_read_documents(spark, data_dir), PASSAGE_WORDS)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha256("text").alias("kept_sha256")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as kind:start:end spans, with counts and a digest of the rule-based matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(rule.kind)).cast("long").alias(f"n_{rule.kind}")
            for rule in RULES
        ),
        sha256(format_spans(filter_by_kind(*(rule.kind for rule in RULES)))).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def document_packing(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into training sequences and return the position of each document chunk."""
    tokenizer_file = tokenizer_file or get_default_tokenizer_path()
    return pack_documents(
        _read_documents(spark, data_dir),
        tokenizer_file,
        END_OF_DOCUMENT_ID,
        SEQUENCE_TOKENS,
    )


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labels in ``data_dir``, excluding the held-out third."""
    return ByteConvNet().fit(_draw_training_sample(spark, data_dir, "quality"))


def get_default_tokenizer_path(name: str = TOKENIZER_NAME) -> str:
    """Return the path of a tokenizer file in the directory given by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Pass a tokenizer file, or set TOKENIZER_DIR to the folder that holds {name}."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_reference_sql(job_name: str) -> str:
    """Return the DuckDB SQL that defines a job's expected result over views named after the input tables."""
    return (resources.files(__package__) / "sql" / f"{job_name}.sql").read_text("utf-8")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _compute_token_digests(encoded: DataFrame) -> DataFrame:
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha256("token_ids").alias("ids_sha256"),
        sha256("decoded").alias("decoded_sha256"),
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _draw_training_sample(
    spark: SparkSession, data_dir: str, label_column: str
) -> LabelledSample:
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    return LabelledSample.draw(_read_documents(spark, data_dir), labels, label_column)


def _predict_documents(
    spark: SparkSession, data_dir: str, model: TextClassifier, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    scored = model.score(_read_documents(spark, data_dir))
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)
