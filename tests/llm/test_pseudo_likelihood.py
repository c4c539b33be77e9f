"""Test probability normalization, bidirectional learning and scoring against brute force."""

import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    stored_rows,
    with_conflicting_columns,
)
from tillhouse.errors import InvalidArgument
from tillhouse.llm.pseudo_likelihood import MaskedLanguageModel, train_language_model
from tillhouse.llm.queries import language_model_scores
from tillhouse.llm.window_network import CONTEXT_OFFSETS, SoftmaxTree, WindowNetwork
from tillhouse.llm.words import tokenize_prose

TRAINING_OPTIONS = {"mask_share": 1.0, "rounds": 2, "cohort_bytes": 100_000}


def sequential_text(seed: int, num_words: int = 200) -> str:
    """Generate synthetic text in which each word is predictable from its context."""
    return " ".join(f"n{(seed + position) % 23}" for position in range(num_words))


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    return [(n, sequential_text(n)) for n in range(500)]


@pytest.fixture(scope="module")
def model(spark, corpus):
    return train_language_model(create_documents_df(spark, corpus), **TRAINING_OPTIONS)


@pytest.mark.parametrize("side", [0, 3])
def test_learns_from_left_or_right_context_and_probabilities_sum_to_one(side):
    contexts = np.random.default_rng(0).integers(0, 9, (40_000, 4))
    untrained = WindowNetwork.untrained(SoftmaxTree.huffman(np.arange(1, 10)), seed=0)
    repeated_context = np.tile(contexts[0], (9, 1))
    all_tokens = np.arange(9)
    priors = np.exp(untrained.log_probabilities(repeated_context, all_tokens))
    assert priors == pytest.approx(np.arange(1, 10) / 45, abs=1e-6)
    network = untrained.trained(contexts, contexts[:, side])
    probabilities = np.exp(network.log_probabilities(repeated_context, all_tokens))
    assert probabilities.sum() == pytest.approx(1, abs=1e-5)
    assert probabilities[contexts[0, side]] > 0.9


def test_perplexity_increases_from_held_out_to_shuffled_to_gibberish(spark, model):
    words = sequential_text(5, 77).split()
    texts = [words, random.Random(0).sample(words, len(words)), ["qzxjk"] * 77]
    scored_df = model.score(
        create_documents_df(
            spark, [(n, " ".join(text)) for n, text in enumerate(texts)]
        )
    )
    fluent, shuffled, gibberish = (row.pseudo_perplexity for row in scored_df.collect())
    assert fluent < 1.5 and 23 < shuffled < gibberish


def test_score_sums_token_log_probabilities_within_each_document(spark, model):
    rows = [(50, sequential_text(1, 5)), (51, "n1 rare n3"), *edge_case_rows()]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "n_tokens", "pseudo_perplexity", "computed"
    )
    scored_rows = model.score(docs).collect()
    pad_id = model.network.tree.size
    assert [(row.doc_id, row.text) for row in scored_rows] == rows
    for row in scored_rows:
        words = tokenize_prose(pa.array([(row.text or "").encode()]))
        tokens = model.vocabulary.tokens(words)
        contexts = [
            [
                tokens[n + offset] if 0 <= n + offset < len(tokens) else pad_id
                for offset in CONTEXT_OFFSETS
            ]
            for n in range(len(tokens))
        ]
        expected = model.network.log_probabilities(np.array(contexts), tokens).sum()
        expected += model.vocabulary.spelling(words, tokens).sum()
        assert row.n_tokens == len(tokens)
        assert row.pseudo_log_likelihood == pytest.approx(expected, rel=1e-4)
        assert (row.pseudo_perplexity is None) == (len(tokens) == 0)


def test_training_counts_all_words_and_is_independent_of_partitioning(
    spark, corpus, model
):
    assert model.vocabulary.token_counts.sum() == 500 * 200
    retrained_model = train_language_model(
        create_documents_df(spark, corpus[::-1]).repartition(7), **TRAINING_OPTIONS
    )
    assert np.array_equal(retrained_model.network.weights, model.network.weights)


@pytest.mark.parametrize(
    "rows", [[], [(None, None)], edge_case_rows() * 2], ids=["none", "null", "odd"]
)
def test_edge_case_corpus_produces_usable_model(spark, rows):
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "identity", "cohort"
    )
    model = train_language_model(docs, rounds=1)
    assert model.score(docs).count() == len(rows)
    assert (
        -math.inf
        < model.score(create_documents_df(spark, [(1, "new")]))
        .first()
        .pseudo_log_likelihood
        < 0
    )


def test_scores_all_sample_documents(spark, small_dir):
    scored_rows = language_model_scores(spark, small_dir).collect()
    assert len(scored_rows) == len(stored_rows(small_dir, "documents"))
    assert all(row.pseudo_perplexity > 1 for row in scored_rows if row.n_tokens)


def test_saved_model_reproduces_scores_on_new_corpus(spark, model, tmp_path):
    docs = create_documents_df(
        spark, [(1, sequential_text(3)), (2, "n5 unheard of n6"), (3, None)]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    model.save(spark, str(tmp_path / "model"))
    scored_df = language_model_scores(
        spark, str(tmp_path), load_from=str(tmp_path / "model")
    )
    actual, expected = (
        dict(df.select("doc_id", "pseudo_log_likelihood").collect())
        for df in (scored_df, model.score(docs))
    )
    assert actual == pytest.approx(expected)


@pytest.fixture(scope="module")
def narrow_model(spark):
    """A count-only model of synthetic text; two equally frequent words tie for one vocab slot."""
    rows = [
        (1, "a b " * 50),
        (2, "garden " * 9 + "gravel " * 3),
        (3, "garden " * 3 + "pond"),
    ]
    return train_language_model(
        create_documents_df(spark, rows), vocabulary_size=1, rounds=0
    )


def test_rare_word_is_scored_by_frequency_and_outscores_unseen_anagram(
    spark, narrow_model
):
    # "gdrnae" is a synthetic anagram of "garden".
    docs = create_documents_df(spark, list(enumerate(["garden", "gravel", "gdrnae"])))
    scores = dict(
        narrow_model.score(docs).select("text", "pseudo_log_likelihood").collect()
    )
    class_probability = (15 + 1) / (116 + 257)
    assert scores["garden"] == pytest.approx(
        math.log(class_probability * 12 / (15 + 3)), abs=1e-4
    )
    assert scores["gravel"] == pytest.approx(
        math.log(class_probability * 3 / (15 + 3)), abs=1e-4
    )
    assert -math.inf < scores["gdrnae"] < scores["garden"] - 10
    assert sorted(row["count"] for row in narrow_model.rare_words.collect()) == [
        1,
        3,
        12,
        50,
    ]


def test_rare_words_are_scored_once_per_occurrence_regardless_of_duplicates_and_ids(
    spark, narrow_model
):
    text = "garden pond garden"
    rows = [
        (1, "garden"),
        (1, "pond"),
        *[(2, text)] * 3,
        *[(None, text)] * 2,
        (3, text),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "identity", "n_rare", "sums"
    ).repartition(3)
    for input_df in (docs, docs.drop("doc_id")):
        scored_df = narrow_model.score(input_df)
        assert scored_df.columns[:-3] == input_df.columns
        pairs = scored_df.select("text", "pseudo_log_likelihood").collect()
        scores = dict(pairs)
        assert len(pairs) == len(rows) and len(set(pairs)) == 3
        assert scores[text] == pytest.approx(2 * scores["garden"] + scores["pond"])


def test_rare_words_are_saved_and_load_rejects_missing_counts(
    spark, narrow_model, tmp_path
):
    narrow_model.save(spark, str(tmp_path))
    docs = create_documents_df(spark, [(1, "garden gravel a b new")])
    loaded_model = MaskedLanguageModel.load(spark, str(tmp_path))
    assert loaded_model.score(docs).collect() == narrow_model.score(docs).collect()
    narrow_model.rare_words.limit(1).write.parquet(
        str(tmp_path / "rare_words"), "overwrite"
    )
    with pytest.raises(InvalidArgument, match="lacks counts"):
        MaskedLanguageModel.load(spark, str(tmp_path))


def test_default_settings_train_on_all_windows_and_learn_context(spark, corpus):
    docs = create_documents_df(spark, corpus)
    default_model = train_language_model(docs)
    full_mask_model = train_language_model(docs, mask_share=1.0)
    assert np.array_equal(
        default_model.network.weights, full_mask_model.network.weights
    )
    words = sequential_text(5, 77).split()
    rows = [
        (0, " ".join(words)),
        (1, " ".join(random.Random(0).sample(words, len(words)))),
    ]
    scored_df = default_model.score(create_documents_df(spark, rows)).orderBy("doc_id")
    fluent, shuffled = (row.pseudo_perplexity for row in scored_df.collect())
    assert fluent < 1.5 and shuffled > 23


@pytest.mark.parametrize("size", [9, 600])
def test_batch_gradients_equal_sum_of_per_example_gradients(size):
    rng = np.random.default_rng(0)
    tree = SoftmaxTree.huffman(np.arange(1, size + 1))
    contexts = rng.integers(0, size, (300, 4))
    targets = rng.integers(0, size, 300)
    network = WindowNetwork.untrained(tree, seed=0).trained(contexts, targets)
    _, hidden_weights, node_vectors = network._layers(network.weights)
    grad_embeddings, grad_hidden_weights, grad_nodes = expected = network._layers(
        np.zeros(len(network.weights))
    )
    for context, inputs, hidden, target in zip(
        contexts, *network._encode(contexts), targets
    ):
        depth = tree.depths[target]
        path_index = tree.places[target]
        for node, branch_sign in zip(
            tree.nodes[depth][path_index], tree.turns[depth][path_index]
        ):
            grad_logit = branch_sign / (
                1 + math.exp(branch_sign * node_vectors[node] @ hidden)
            )
            grad_preactivation = (grad_logit * node_vectors[node] * (1 - hidden**2))[
                :-1
            ]
            grad_nodes[node] += grad_logit * hidden
            grad_hidden_weights += np.outer(inputs, grad_preactivation)
            np.add.at(
                grad_embeddings,
                context,
                (hidden_weights @ grad_preactivation).reshape(len(context), -1),
            )
    for expected_grad, (row_indices, gradients) in zip(
        expected, network._slopes(contexts, targets)
    ):
        actual_grad = np.zeros_like(expected_grad)
        actual_grad[row_indices] = gradients
        assert actual_grad == pytest.approx(expected_grad, abs=1e-4)


def test_shared_path_node_vectors_are_not_copied_per_example():
    rng = np.random.default_rng(0)
    tree = SoftmaxTree.huffman(np.ones(2**14, np.int64))
    contexts = rng.integers(0, 2**14, (1024, 4))
    targets = rng.integers(0, 8, 1024) * 2_000
    network = WindowNetwork.untrained(tree, seed=0).trained(contexts, targets)
    tracemalloc.start()
    try:
        network._slopes(contexts, targets)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    _, _, node_vectors = network._layers(network.weights)
    assert peak_bytes < tree.depths[targets].sum() * node_vectors[0].nbytes
