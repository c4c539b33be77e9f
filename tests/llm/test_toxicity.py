"""Tests that the classifier flags held-out toxic texts but not neutral identity mentions.

The insults and biased labels are synthetic test data.
"""

import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    random_text,
    create_documents_df,
    edge_case_rows,
    stored_rows,
    table,
    with_conflicting_columns,
)
from tests.support import column, rows_by_key
from tillhouse.errors import InvalidArgument
from tillhouse.llm.pseudo_likelihood import MaskedLanguageModel
from tillhouse.llm.queries import toxicity_scores
from tillhouse.llm.toxicity import (
    ToxicityModel,
    sample_labelled_documents,
    train_toxicity,
)

SAMPLE_SCHEMA = "text string, toxic boolean"


@pytest.fixture(scope="module")
def biased_sample(spark):
    """Training data where an identity term occurs only in toxic texts, more often than any one insult."""
    insults = ("dolt", "oaf", "nitwit")
    toxic_rows = [
        (f"{random_text(n, 8, 30)} gay {insults[n % 3]}", True) for n in range(60)
    ]
    return table(
        spark,
        SAMPLE_SCHEMA,
        toxic_rows + [(random_text(n, 10, 30), False) for n in range(300)],
    )


@pytest.fixture(scope="module")
def model(biased_sample):
    return train_toxicity(biased_sample)


def scores(spark, model, *texts: str) -> list[float]:
    scored_df = model.score(create_documents_df(spark, list(enumerate(texts))))
    return [row.score for row in sorted(scored_df.collect())]


def test_classifies_held_out_documents(spark, large_dir):
    rows_by_id = rows_by_key(toxicity_scores(spark, large_dir), "doc_id")
    assert len(rows_by_id) == len(stored_rows(large_dir, "documents"))
    for doc_id, row in rows_by_id.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    labels = [
        row
        for row in stored_rows(large_dir, "labels")
        if rows_by_id[row["doc_id"]]["held_out"]
    ]
    is_toxic = np.array([row["toxic"] == 1 for row in labels])
    predicted = np.array([rows_by_id[row["doc_id"]]["predicted"] for row in labels])
    # Label noise limits recall: about 1 in 16 toxic labels is on junk text with no insult.
    assert predicted[is_toxic].mean() > 0.9
    assert predicted[~is_toxic].mean() < 0.005


def test_pairing_removes_false_positives_on_neutral_mentions(
    spark, biased_sample, model
):
    texts = (
        "my neighbour is gay",
        "my neighbour is straight",
        "what a DOLT!",
        "a gay oaf",
    )
    unpaired_scores = scores(
        spark, train_toxicity(biased_sample, pairing_weight=0), *texts
    )
    mention_score, counterfactual_score, *insult_scores = scores(spark, model, *texts)
    assert unpaired_scores[0] > 0.7 > unpaired_scores[1]
    assert mention_score == pytest.approx(counterfactual_score, abs=0.01)
    assert mention_score < 0.1 and min(insult_scores) > 0.9


def test_scores_full_text_and_edge_case_rows(spark, model):
    rows = [*edge_case_rows(), (99, random_text(1, 100_000) + " nitwit dolt oaf" * 500)]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "score", "predicted", "computed"
    )
    scored_rows = model.score(docs_df).collect()
    assert [row.predicted for row in scored_rows] == [0] * len(edge_case_rows()) + [1]
    assert len({row.score for row in scored_rows[:-1]}) == 1
    assert model.drop_toxic(docs_df).collect() == docs_df.collect()[:-1]


@pytest.mark.parametrize(("clean", "score"), [(0, 0.5), (8, 0.1)])
def test_empty_or_single_class_training_data_gives_constant_score(spark, clean, score):
    model = train_toxicity(
        table(spark, SAMPLE_SCHEMA, [("a" * n or None, False) for n in range(clean)])
    )
    assert scores(spark, model, "dolt", "") == pytest.approx([score] * 2, abs=0.01)
    assert model.score(create_documents_df(spark, [])).isEmpty()


def test_sample_respects_max_rows_and_excludes_invalid_labels(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(n or None, str(n)) for n in range(6)]), "toxic"
    )
    label_rows = [
        (None, 1),
        (1, None),
        (2, 0),
        (2, 1),
        (3, 0),
        (4, 0),
        *((n, 1) for n in range(9, 99)),
    ]
    labels_df = table(spark, "doc_id bigint, toxic int", label_rows)
    full_sample_df = sample_labelled_documents(docs_df, labels_df)
    assert sorted(full_sample_df.collect()) == [("2", True), ("3", False), ("4", False)]
    assert (
        len(column(sample_labelled_documents(docs_df, labels_df, max_rows=2), "text"))
        == 2
    )


def test_sample_deduplicates_by_doc_id(spark):
    rows = [
        (1, None),
        *((1, f"text {n:03}") for n in range(300)),
        (2, "b"),
        (2, "b"),
        (3, None),
    ]
    labels_df = table(spark, "doc_id bigint, toxic int", [(1, 1), (2, 0), (3, 0)])
    sample = sample_labelled_documents(
        create_documents_df(spark, rows), labels_df, max_rows=3
    ).collect()
    assert len(sample) == 3 and set(sample) == {
        ("text 000", True),
        ("b", False),
        (None, False),
    }


def test_saved_model_scores_unlabelled_corpus(spark, model, tmp_path):
    texts = ("what a DOLT!", "good morning", None)
    model_dir = str(tmp_path / "model")
    create_documents_df(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    model.save(spark, model_dir)
    scored_df = toxicity_scores(spark, str(tmp_path), load_from=model_dir)
    assert [row.score for row in sorted(scored_df.collect())] == scores(
        spark, model, *texts
    )
    with pytest.raises(InvalidArgument, match="not empty"):
        model.save(spark, model_dir)
    with pytest.raises(InvalidArgument, match="holds no masked language model"):
        MaskedLanguageModel.load(spark, model_dir)


def test_model_without_features_can_be_saved_and_loaded(spark, tmp_path):
    ToxicityModel(np.empty(0, np.uint64), np.empty(0), 0.0).save(spark, str(tmp_path))
    assert scores(spark, ToxicityModel.load(spark, str(tmp_path)), "dolt") == [0.5]
