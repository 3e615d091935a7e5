from __future__ import annotations

import re
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from corpus_pipeline import PIPELINE_STAGES, publish_corpus, run
from foldwise.runtime import materialize_parquet
from foldwise.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_documents,
    with_conflicting_columns,
    write_corpus,
)
from tests.llm.test_exact_dedup import expected_duplicates
from tests.llm.test_packing import assert_packed
from tests.llm.test_secrets import expected_spans
from tests.llm.test_simhash import expected_groups
from tests.support.tables import read_input, collect_tuples


def test_each_stage_processes_previous_stage_output(
    spark, corpus_dir, tmp_path, tokenizer
):
    rows = read_documents(corpus_dir)
    labels = read_input(corpus_dir, "labels")
    near_duplicates = [
        (10_000 + doc_id, f"{text} And.") for doc_id, text in rows if len(text) > 10_000
    ]
    corpus_dir = write_corpus(
        tmp_path, rows + near_duplicates, labels.itertuples(index=False)
    )
    stage_dfs = [read_table(spark, corpus_dir, "documents")]
    for _, stage in PIPELINE_STAGES[:-1]:
        stage_dfs.append(materialize_parquet(stage(spark, stage_dfs[-1], corpus_dir)))
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
    filtered, exact_deduped, near_deduped, redacted = (
        collect_tuples(df.select("doc_id", "text")) for df in stage_dfs[1:]
    )

    assert (
        set(near_deduped)
        < set(exact_deduped)
        < set(filtered)
        < set(read_documents(corpus_dir))
    )
    assert (labels.doc_id.isin(dict(filtered)) == labels.quality).mean() > 0.98
    assert set(dict(exact_deduped)) == {
        row[1] for row in expected_duplicates(filtered, max)
    }
    assert set(dict(near_deduped)) == {row[2] for row in expected_groups(exact_deduped)}
    assert set(near_deduped) - set(redacted) == {
        row for row in near_deduped if expected_spans(row[1])
    }
    assert len(redacted) == len(near_deduped) and not any(
        expected_spans(text) for _, text in redacted
    )
    assert stage_dfs[-1].where("n_chars != length(text)").isEmpty()
    assert_packed(run(spark, corpus_dir).collect(), redacted, tokenizer, 4096)


@pytest.mark.parametrize(
    ("stage", "n_rows"), list(zip(dict(PIPELINE_STAGES), [10, 8, 7, 10, 59]))
)
def test_stages_handle_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, stage, n_rows
):
    # The password is a fake test value.
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (7, "twice"),
        (7, "twice"),
        (None, "password=abcdef"),
        (9, "la " * 204_000),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows).withColumn("n_chars", lit(None).cast("long"))
    )
    result_df = dict(PIPELINE_STAGES)[stage](spark, docs, write_corpus(tmp_path, rows))
    assert len(result_df.collect()) == n_rows
    assert stage == PIPELINE_STAGES[-1][0] or result_df.dtypes == docs.dtypes


def test_published_sequences_match_tokenized_documents(
    spark, small_dir, tmp_path, tokenizer
):
    sequences = dict(
        publish_corpus(spark, small_dir, str(tmp_path))
        .select("sequence_id", "token_ids")
        .collect()
    )
    docs, pieces = (
        pd.read_parquet(next(tmp_path.glob(f"*/{name}/v*")))
        for name in ("documents", "pieces")
    )
    assert sum(map(len, sequences.values())) == 4 * pieces.length.sum() > 0
    for doc_id, text in zip(docs.doc_id, docs.text):
        doc_pieces = pieces[pieces.doc_id == doc_id].sort_values("piece").itertuples()
        token_ids = [
            np.frombuffer(sequences[piece.sequence_id], "<u4")[piece.offset :][
                : piece.length
            ]
            for piece in doc_pieces
        ]
        assert np.concatenate(token_ids).tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            1,
        ]


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert run(spark, write_corpus(tmp_path, [])).count() == 0


def test_readme_example_is_deterministic_under_task_retries(
    spark, small_dir, tmp_path, tokenizer_file
):
    def fail_once_then_reverse(batches):
        if TaskContext.get().partitionId() == TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("A failure made up for the test.")
        for batch in reversed(list(batches)):
            yield batch[::-1]

    def run_readme_example(docs, output_subdir: str) -> list[tuple]:
        examples = re.findall(
            r"```python\n(.*?)```",
            (Path(__file__).parents[2] / "README.md").read_text(),
            re.DOTALL,
        )
        namespace = {
            "documents": docs,
            "labels": read_table(spark, small_dir, "labels"),
            "tokenizer_file": tokenizer_file,
        }
        exec(
            next(code for code in examples if "foldwise.llm" in code),
            namespace | {"output_dir": tmp_path / output_subdir},
        )
        return collect_tuples(
            spark.read.parquet(f"{tmp_path / output_subdir}/sequences")
        )

    docs = read_table(spark, small_dir, "documents")
    flaky_docs = docs.repartition(3).mapInArrow(fail_once_then_reverse, docs.schema)
    assert (
        run_readme_example(flaky_docs, "retried")
        == run_readme_example(docs, "plain")
        != []
    )
