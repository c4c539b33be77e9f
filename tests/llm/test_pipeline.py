"""Test that each stage drops only the expected documents. All text, toxic or not, is synthetic."""

import pytest

import corpus_pipeline
from tests.llm.corpus import random_text, table, with_conflicting_columns
from tests.support import column
from tillhouse.llm.piece_sampling import decode_pieces
from tillhouse.llm.queries import read_table
from tillhouse.sources.workspace import materialize

CLEAN_DOCS = {n: random_text(n, 80) for n in range(120)} | {
    120: None,
    121: random_text(121, 50_000),
}
TOXIC_DOCS = {n: f"{random_text(n, 80)} you nitwit" for n in range(200, 240)}
DUPLICATE_DOCS = {
    300: CLEAN_DOCS[5],
    301: CLEAN_DOCS[6].upper(),
    302: CLEAN_DOCS[121] + " more",
    303: "",
}
CONTAMINATED_DOCS = {400: f"{random_text(400, 60)} {random_text(999, 20)}"}


def write_inputs(spark, input_dir, texts: dict) -> str:
    rows = [
        (doc_id, text, None if doc_id % 2 else "en", "web", len(text or ""))
        for doc_id, text in texts.items()
    ]
    docs = table(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        rows,
    )
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in texts if doc_id < 230]
    benchmark_items = [(1, random_text(999, 20))] if texts else []
    tables = {
        "documents": with_conflicting_columns(
            docs, "score", "member", "spans", "n_pieces"
        ),
        "labels": table(spark, "doc_id bigint, toxic int", labels),
        "benchmark": table(spark, "item_id bigint, text string", benchmark_items),
    }
    for name, df in tables.items():
        df.union(df.limit(3)).coalesce(2).write.parquet(
            str(input_dir / f"{name}.parquet")
        )
    return str(input_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    return write_inputs(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS,
    )


def test_each_filter_drops_expected_documents_and_preserves_schema(spark, folder):
    docs = source_df = read_table(spark, folder, "documents")
    expected = CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS
    for (_, stage), removed in zip(
        corpus_pipeline.STAGES, (TOXIC_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS)
    ):
        docs = materialize(stage(spark, docs, folder))
        expected = {
            doc_id: text for doc_id, text in expected.items() if doc_id not in removed
        }
        assert docs.dtypes == source_df.dtypes
        assert dict(docs.select("doc_id", "text").collect()) == expected
    assert column(docs, "doc_id") == sorted(CLEAN_DOCS)


def test_pipeline_output_decodes_to_clean_documents(spark, folder):
    encoded_df = corpus_pipeline.run(spark, folder)
    assert (
        dict(encoded_df.select("doc_id", decode_pieces("piece_ids")).collect())
        == CLEAN_DOCS
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(spark, tmp_path, {})).isEmpty()
