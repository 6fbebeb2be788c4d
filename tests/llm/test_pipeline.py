"""End-to-end tests for the corpus pipeline. The injected texts and addresses are synthetic."""

import os
from collections import defaultdict
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from moodwire.llm.tables import read_table
from moodwire.llm.tokens import DEFAULT_TOKENIZER
from moodwire.sources.tables import write_table
from tests.llm import corpus
from tests.rows import collect_rows, table_rows


def write_input_folder(spark, source, target, docs_df, n_others=None):
    write_table(docs_df, str(target), "documents")
    for name in ("labels", "benchmark"):
        table_df = read_table(spark, source, name)
        write_table(
            table_df if n_others is None else table_df.limit(n_others),
            str(target),
            name,
        )
    return str(target)


def test_pipeline_applies_every_stage(spark, small_dir, tmp_path):
    source_texts = {
        row["doc_id"]: row["text"] for row in table_rows(small_dir, "documents")
    }
    injected_texts = {
        5_000: corpus.make_text("clean", 3_000),
        5_001: corpus.make_text("clean", 2_990),
        5_002: f"{corpus.make_text('rude')} you stupid worthless idiot",
        5_003: f"{corpus.make_text('leak')} {table_rows(small_dir, 'benchmark')[0]['text']}",
        5_004: f"{corpus.make_text('private')} write to nobody@mail.example today",
    }
    rows = [
        (*row, len(row[1] or ""))
        for row in [
            *(source_texts | injected_texts).items(),
            *corpus.make_edge_case_rows(),
        ]
    ]
    docs_df = corpus.make_dataframe(
        spark, rows, f"{corpus.DOCUMENTS_SCHEMA}, n_chars BIGINT"
    )
    packed_rows = collect_rows(
        corpus_pipeline.run(
            spark, write_input_folder(spark, small_dir, tmp_path, docs_df)
        )
    )

    token_ids_by_doc = defaultdict(list)
    for chunk in sorted(packed_rows, key=lambda chunk: chunk["piece"]):
        token_ids_by_doc[chunk["doc_id"]] += np.frombuffer(chunk["ids"], "<u2").tolist()
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER)
    )
    decoded_texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert {
        doc_id: decoded_texts[doc_id]
        for doc_id in decoded_texts.keys() & injected_texts.keys()
    } == {
        5_000: injected_texts[5_000],
        5_004: injected_texts[5_004].replace("nobody@mail.example", "[EMAIL]"),
    }
    assert decoded_texts[9_000] == decoded_texts[9_001] == "" and decoded_texts[
        None
    ] == corpus.make_text("no id")
    assert (
        0.65 < len(decoded_texts.keys() & source_texts.keys()) / len(source_texts) < 0.9
    )


def test_filters_preserve_document_schema_on_empty_input(spark, tiny_dir, tmp_path):
    docs_df = read_table(spark, tiny_dir, "documents").limit(0)
    input_dir = write_input_folder(spark, tiny_dir, tmp_path, docs_df, n_others=0)
    *filtered_dfs, packed_df = (
        stage(spark, docs_df, input_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.dtypes == docs_df.dtypes and df.isEmpty() for df in filtered_dfs)
    assert packed_df.isEmpty()
