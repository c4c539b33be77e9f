"""A toxicity classifier regularised against identity-term bias.

The model is a logistic regression on the densities of selected words and word stems. Training adds
counterfactual logit pairing (Garg et al., 2019): identity terms in labelled texts are swapped for
others, and any resulting change in the logit is penalised. Weights are constrained to be
non-negative, so no word can offset the contribution of a toxic one.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    ln,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.arrays import HashIndex, sizes_to_offsets, mix64, run_offsets
from tillhouse.llm.columns import (
    filter_preserving_columns,
    text_slices,
    with_arrow_columns,
)
from tillhouse.llm.model_files import load_arrays, save_arrays
from tillhouse.llm.words import WordSpans, sanitize_text, tokenize_prose
from tillhouse.sources.workspace import materialize

# Identity terms by category. Terms in the same tuple are interchangeable.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "transgender", "queer", "straight"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    ("black", "white", "asian", "african", "european", "arab", "latino", "indigenous"),
    ("american", "chinese", "indian", "mexican", "nigerian", "polish", "turkish"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("blind", "deaf", "disabled", "elderly", "young"),
    ("immigrants", "refugees", "foreigners", "citizens"),
)
TOXICITY_THRESHOLD = 0.7

_MODEL_KIND = "toxicity model"
_STEM_BYTES = (4, 5, 6, 7)
_NEUTRAL_TERM = b"someone"
# A feature qualifies if it is at least twice as frequent in toxic texts as in non-toxic ones, and
# its G statistic is significant at p = 0.001.
_MIN_LIFT = 2
_MIN_G_STATISTIC = 10.8
_L1_PENALTY = 0.05
_L2_PENALTY = 0.1
_SPARSE_VECTOR_TYPE = "array<struct<feature: int, density: float>>"
_TRAINING_STEPS = 400
_LEARNING_RATE = 1.0


def _extract_features(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and stem. Stems cover unseen inflections."""
    word_text_idx = words.owners()
    lengths = words.ends - words.starts
    text_indices = [word_text_idx]
    hashes = [words.hashes()]
    for width in _STEM_BYTES:
        long_enough = np.flatnonzero(lengths >= width)
        text_indices.append(word_text_idx[long_enough])
        hashes.append(mix64(~words.prefixes(width)[long_enough]))
    return np.concatenate(text_indices), np.concatenate(hashes)


def _feature_densities(
    index: HashIndex, words: WordSpans
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text indices, feature indices and densities, sorted by text and then by feature.

    Density is a log-scaled, length-normalised term frequency. One occurrence in 300 words gives 1,
    so an incidental match in a much longer text contributes little.
    """
    text_indices, hashes = _extract_features(words)
    positions = index.find(hashes)
    hits = np.flatnonzero(positions >= 0)
    pairs, counts = np.unique(
        text_indices[hits] * 2**32 + positions[hits], return_counts=True
    )
    text_idx, feature_idx = np.divmod(pairs, 2**32)
    return (
        text_idx,
        feature_idx,
        (1 + np.log(counts)) * np.sqrt(400 / (words.counts()[text_idx] + 100)),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier: hashes of the toxicity features, their weights and the bias term."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new or empty folder."""
        save_arrays(spark, folder, _MODEL_KIND, **vars(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a saved model, which reproduces the original's scores exactly."""
        arrays = load_arrays(spark, folder, _MODEL_KIND)
        return cls(arrays["features"], arrays["weights"], float(arrays["bias"]))

    def score(
        self,
        docs: DataFrame,
        *,
        text_column: str = "text",
        threshold: float = TOXICITY_THRESHOLD,
    ) -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

        The score depends only on the text, which is not truncated. Null and empty texts are scored
        from the bias alone. The output has one row per input row, and existing columns with these
        two names are overwritten.
        """
        index = HashIndex(self.features)
        weights = self.weights
        bias = self.bias

        def score_texts(texts: pa.Array) -> tuple[np.ndarray]:
            text_idx, feature_idx, density = _feature_densities(
                index, tokenize_prose(texts)
            )
            return (
                _sigmoid(
                    bias
                    + np.bincount(text_idx, weights[feature_idx] * density, len(texts))
                ),
            )

        scored = with_arrow_columns(
            docs, score_texts, [sanitize_text(text_column)], "score double"
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def drop_toxic(self, docs: DataFrame, **options) -> DataFrame:
        """Drop rows that ``score`` predicts as toxic with these options; keep the rest as is."""
        return filter_preserving_columns(
            docs,
            ("score", "predicted"),
            lambda df: self.score(df, **options).filter(col("predicted") == 0),
        )


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 30_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> DataFrame:
    """Return ``text`` and ``toxic`` for up to ``max_rows`` labelled ids, sampled by id hash.

    Null labels and ids are ignored, and an id with conflicting labels counts as toxic. Duplicate
    ids keep only their minimum text, so the row limit holds however often an id repeats. The limit
    also allows the labels to be broadcast, which avoids shuffling any text outside the sample.
    """
    id_labels = (
        labels.groupBy(id_column)
        .agg(F.max(col(label_column) == 1).alias("toxic"))
        .dropna()
    )
    doc_ids = docs.groupBy(id_column).agg((count("*") > 1).alias("repeated"))
    matched_ids = id_labels.join(doc_ids, id_column)
    sampled_ids = materialize(
        matched_ids.orderBy(xxhash64(id_column), id_column).limit(max_rows)
    )
    texts = docs.select(id_column, col(text_column).alias("text"))
    sample = texts.join(broadcast(sampled_ids), id_column)
    if not sampled_ids.filter("repeated").isEmpty():
        sample = sample.groupBy(id_column, "toxic").agg(F.min("text").alias("text"))
    return sample.select("text", "toxic")


def train_toxicity(
    sample: DataFrame,
    *,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing_weight: float = 5.0,
    max_features: int = 2048,
) -> ToxicityModel:
    """Train a model on the output of ``sample_labelled_documents``, after deduplicating it.

    Spark counts every feature and selects the ``max_features`` most associated with toxic texts.
    Only their densities are collected to the driver. ``pairing_weight`` scales the penalty on the
    squared logit difference caused by an identity-term swap. Unless both classes are present,
    every text gets the same score: the smoothed fraction of toxic examples.
    """
    texts = materialize(
        sample.select(sanitize_text("text").alias("text"), "toxic").distinct()
    )
    features = _select_features(texts, max_features)
    index = HashIndex(features)
    swapper = _IdentityTermSwapper(identity_terms)

    def featurize(batch: pa.Array) -> tuple[list, list]:
        words = tokenize_prose(batch)
        originals = _vectors(index, words)
        text_indices, variants = swapper.counterfactuals(words)
        deltas = [[] for _ in originals]
        for text_idx, swapped in zip(
            text_indices, _vectors(index, tokenize_prose(variants))
        ):
            swapped.subtract(originals[text_idx])
            deltas[text_idx].append(
                sorted(entry for entry in swapped.items() if entry[1])
            )
        return [list(vector.items()) for vector in originals], deltas

    schema = f"vector {_SPARSE_VECTOR_TYPE}, changes array<{_SPARSE_VECTOR_TYPE}>"
    featurized = materialize(
        with_arrow_columns(texts, featurize, [col("text")], schema).drop("text")
    )
    examples = _count_row_occurrences(featurized.select("vector", "toxic"))
    deltas = _count_row_occurrences(
        featurized.select(explode("changes").alias("vector"))
    )
    weights, bias = _fit(examples, deltas, len(features), pairing_weight)
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


class _IdentityTermSwapper:
    """Generates counterfactual texts by substituting identity terms."""

    def __init__(self, groups: Sequence[Sequence[str]]):
        encoded = [[term.lower().encode() for term in group] for group in groups]
        self._next = {
            term: group[(i + 1) % len(group)]
            for group in encoded
            for i, term in enumerate(group)
        }
        alternatives = b"|".join(map(re.escape, self._next)) or b"(?!)"
        self._mention = re.compile(b" (%b)(?= )" % alternatives)

    def counterfactuals(self, words: WordSpans) -> tuple[list[int], pa.Array]:
        """Return source text indices and two variants of each text containing an identity term.

        One variant replaces each term with the next in its category. The other uses a neutral term,
        since swaps alone would let all terms in a category share the same non-zero weight.
        """
        text_indices, variants = [], []
        for text_idx in np.flatnonzero(words.counts()).tolist():
            first = words.bounds[text_idx]
            last = words.bounds[text_idx + 1] - 1
            content = words.content[words.starts[first] - 1 : words.ends[last] + 1]
            swapped, num_swaps = self._mention.subn(
                lambda m: b" " + self._next[m[1]], content
            )
            if num_swaps:
                text_indices += [text_idx, text_idx]
                variants += [swapped, self._mention.sub(b" " + _NEUTRAL_TERM, content)]
        return text_indices, pa.array(variants, pa.binary())


def _vectors(index: HashIndex, words: WordSpans) -> list[Counter]:
    vectors = [Counter() for _ in words.counts()]
    for text_idx, feature_idx, density in zip(
        *(array.tolist() for array in _feature_densities(index, words))
    ):
        vectors[text_idx][feature_idx] = density
    return vectors


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the total and toxic document frequency of each feature, per batch slice."""
    for batch in batches:
        for chunk in text_slices(batch["text"], 4 * 2**20):
            text_indices, hashes = _extract_features(
                tokenize_prose(batch["text"][chunk])
            )
            order = np.lexsort((text_indices, hashes))
            distinct = order[run_offsets(hashes[order], text_indices[order])[:-1]]
            is_toxic = batch["toxic"][chunk].to_numpy(zero_copy_only=False)[
                text_indices[distinct]
            ]
            offsets = run_offsets(hashes[distinct])
            counts = {
                "feature": hashes[distinct[offsets[:-1]]].view(np.int64),
                "texts": np.diff(offsets),
                "toxic": np.diff(sizes_to_offsets(is_toxic)[offsets]),
            }
            yield pa.record_batch(counts)


def _select_features(texts: DataFrame, max_features: int) -> np.ndarray:
    """Select the features most over-represented in toxic texts, ranked by G statistic."""
    total, total_toxic = texts.agg(count("*"), count_if("toxic")).first()
    if total_toxic in (0, total):
        return np.empty(0, np.uint64)
    counts = (
        texts.mapInArrow(_count_features, "feature bigint, texts bigint, toxic bigint")
        .groupBy("feature")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    )
    doc_freq = col("texts")
    toxic_freq = col("toxic")
    toxic_rate = total_toxic / total
    observed_and_expected = [
        (toxic_freq, doc_freq * toxic_rate),
        (doc_freq - toxic_freq, doc_freq * (1 - toxic_rate)),
        (total_toxic - toxic_freq, (total - doc_freq) * toxic_rate),
        (
            total - doc_freq - total_toxic + toxic_freq,
            (total - doc_freq) * (1 - toxic_rate),
        ),
    ]
    g_statistic = 2 * sum(
        zeroifnull(observed * ln(try_divide(observed, expected)))
        for observed, expected in observed_and_expected
    )
    has_min_lift = (
        toxic_freq * (1 - toxic_rate)
        >= _MIN_LIFT * (doc_freq - toxic_freq) * toxic_rate
    )
    significant = counts.filter(has_min_lift & (g_statistic >= _MIN_G_STATISTIC))
    top_features = (
        significant.orderBy(g_statistic.desc(), "feature").limit(max_features).collect()
    )
    return np.array([row.feature for row in top_features], np.int64).view(np.uint64)


def _count_row_occurrences(df: DataFrame) -> pa.Table:
    """Collect the distinct rows with their ``count``, sorted by hash for reproducible training."""
    counts = df.groupBy(*df.columns).count()
    return counts.withColumn("order", xxhash64(*df.columns)).toArrow().sort_by("order")


class _SparseMatrix(NamedTuple):
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, vectors: pa.ChunkedArray, num_cols: int) -> Self:
        array = vectors.combine_chunks()
        columns, values = (field.to_numpy() for field in array.flatten().flatten())
        return cls(
            array.value_parent_indices().to_numpy(),
            columns,
            values,
            (len(array), num_cols),
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * vector.take(self.columns), self.shape[0]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * vector.take(self.rows), self.shape[1]
        )


def _fit(
    examples: pa.Table, deltas: pa.Table, num_features: int, pairing_weight: float
) -> tuple[np.ndarray, float]:
    """Minimise the regularised log loss using projected Adam with a decaying learning rate."""
    x, x_delta = (
        _SparseMatrix.of(table["vector"], num_features) for table in (examples, deltas)
    )
    labels = examples["toxic"].to_numpy()
    sample_weights = examples["count"].to_numpy()
    delta_weights = pairing_weight * deltas["count"].to_numpy()

    def compute_gradient(weights: np.ndarray, bias: float) -> np.ndarray:
        errors = sample_weights * (_sigmoid(x.times(weights) + bias) - labels)
        pair_grad = x_delta.transposed_times(2 * delta_weights * x_delta.times(weights))
        weight_grad = (
            x.transposed_times(errors) + pair_grad + _L1_PENALTY + _L2_PENALTY * weights
        )
        # One empty pseudo-example per class keeps the bias finite.
        return np.append(weight_grad, errors.sum() + 2 * _sigmoid(bias) - 1)

    params, avg_grad, avg_sq_grad = np.zeros((3, num_features + 1))
    for step in range(1, _TRAINING_STEPS + 1):
        grad = compute_gradient(params[:-1], params[-1])
        avg_grad = 0.8 * avg_grad + 0.2 * grad
        avg_sq_grad = 0.8 * avg_sq_grad + 0.2 * grad**2
        params -= (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS) ** 2
            * avg_grad
            / (np.sqrt(avg_sq_grad) + 1e-9)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])
