"""Test the five-stage pipeline end to end, with one injected case per stage."""

import shutil

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lotwise.llm.inputs import load_tokenizer
from lotwise.sources.tables import create_literal_df
from lotwise.workspace import materialize
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    make_random_text,
    with_conflicting_columns,
)

PASSAGE = make_random_text("passage", 60)
ITEM = make_random_text("item", 30)
CLEAN_DOCS = {i: make_random_text(i, 80) for i in range(100)}
# "zorp" is a synthetic insult.
TOXIC_DOCS = {
    i: f"{make_random_text(i, 40)} zorp {make_random_text(-i, 40)}"
    for i in range(100, 130)
}
INJECTED_DOCS = {
    200: CLEAN_DOCS[1],
    201: f"{CLEAN_DOCS[2]} again",
    202: f"{make_random_text(202, 40)}<{PASSAGE}>first",
    203: f"second[{PASSAGE}]second",
    204: f"{make_random_text(204, 50)} {ITEM}",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    labels = [(i, 1, int(i in TOXIC_DOCS)) for i in CLEAN_DOCS | TOXIC_DOCS]
    tables = {
        "documents": make_documents_df(
            spark, (CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS).items()
        ),
        "labels": create_literal_df(
            spark, labels, "doc_id long, quality int, toxic int"
        ),
        "benchmark": create_literal_df(spark, [(0, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_applies_all_stages_and_preserves_clean_documents(spark, folder):
    tokenizer = Tokenizer.from_str(load_tokenizer().definition)
    expected_docs = CLEAN_DOCS | {202: INJECTED_DOCS[202], 203: "second[]second"}
    pieces = corpus_pipeline.run(spark, folder).collect()
    actual = {
        piece.doc_id: np.frombuffer(piece.ids, "<u4").tolist() for piece in pieces
    }
    assert actual == {
        i: [*tokenizer.encode(text).ids, 2] for i, text in expected_docs.items()
    }


def test_stages_preserve_schema_for_edge_case_documents(spark, folder):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_documents())
    )
    docs_df = docs_df.selectExpr("*", "CAST(length(text) AS long) AS n_chars")
    expected_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder), "stage")
        assert docs_df.dtypes == expected_dtypes
    assert docs_df.count() == len(make_edge_case_documents()) - 2
    assert docs_df.filter("n_chars IS DISTINCT FROM length(text)").isEmpty()
    assert (
        corpus_pipeline.packed(spark, docs_df, folder).filter("start = 0").count()
        == docs_df.count()
    )


def test_handles_empty_corpus(spark, folder, tmp_path):
    for name in ("labels", "benchmark"):
        shutil.copytree(f"{folder}/{name}.parquet", tmp_path / f"{name}.parquet")
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
