"""Masked pseudo-likelihood scoring (Salazar et al., 2020) with a model trained on the corpus.

Each word is masked in turn and predicted from the two words on either side; a text's score is the
sum of the log-probabilities. Counting and training cover every document. Documents are
hash-partitioned into cohorts of bounded size, each cohort trains a replica of the network, and
Spark averages the replicas after each round. The model is independent of the input partitioning.

Every word in the corpus has its own probability. The network predicts common words directly and
rare words by class, defined by their first byte. A rare word's probability within its class is
based on its relative frequency. Rare-word counts grow with the corpus, so they are kept in a table
and joined to the rare words of the texts being scored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exp,
    floor,
    inline,
    lit,
    log,
    pmod,
    rint,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tillhouse.errors import InvalidArgument
from tillhouse.llm.arrays import HashIndex, group_and_position_indices, run_offsets
from tillhouse.llm.columns import text_slices, unique_column_name, with_arrow_columns
from tillhouse.llm.model_files import load_arrays, save_arrays
from tillhouse.llm.window_network import (
    SoftmaxTree,
    WindowNetwork,
    build_context_windows,
)
from tillhouse.llm.words import SPACE, WordSpans, sanitize_text, tokenize_prose
from tillhouse.sources import filesystem
from tillhouse.sources.layouts import PARQUET_ZSTD
from tillhouse.sources.workspace import materialize

_MODEL_KIND = "masked language model"
_WORD, _FIRST_BYTE, _ANY_BYTE = range(3)
_COUNT_SCHEMA = "kind tinyint, key bigint, count bigint"
_DELTA_SCHEMA = "cohort bigint, block bigint, examples bigint, change binary"
_RARE_WORDS = "rare_words"
_RARE_WORD_SCHEMA = "key bigint, count bigint"
_OCCURRENCE_SCHEMA = (
    "key bigint, spelling double, uses array<struct<identity: bigint, times: bigint>>"
)
_WEIGHTS_PER_BLOCK = 8192
_AVERAGING_FAN_IN = 512
# Log-probabilities are summed as fixed-point integers so that scores do not depend on row order.
_STEPS_PER_NAT = 2**20


def _first_bytes(words: WordSpans) -> np.ndarray:
    return np.frombuffer(words.content, np.uint8)[words.starts].astype(np.int64)


def _word_keys(words: WordSpans) -> np.ndarray:
    """Return each word's hash with its first byte packed into the lowest eight bits."""
    return (words.hashes() << np.uint64(8)) | _first_bytes(words).view(np.uint64)


def _count_words_and_bytes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [np.empty(0, np.uint64)]
        byte_counts = np.zeros(256, np.int64)
        for chunk in text_slices(batch["text"]):
            words = tokenize_prose(batch["text"][chunk])
            keys.append(_word_keys(words))
            byte_counts += np.bincount(
                np.frombuffer(words.content, np.uint8), minlength=256
            )
        unique_keys, word_counts = np.unique(
            np.concatenate(keys).view(np.int64), return_counts=True
        )
        byte_counts[SPACE] = word_counts.sum()
        first_byte_counts = np.bincount(unique_keys & 255, word_counts, 256).astype(
            np.int64
        )
        for kind, key, count in (
            (_WORD, unique_keys, word_counts),
            (_FIRST_BYTE, np.arange(256), first_byte_counts),
            (_ANY_BYTE, np.arange(256), byte_counts),
        ):
            kinds = np.full(len(key), kind, np.int8)
            yield pa.record_batch({"kind": kinds, "key": key, "count": count})


@dataclass(frozen=True)
class Vocabulary:
    """Maps words to tokens: 0 to 255 are rare-word classes by first byte, the rest common words.

    ``class_sizes`` holds the number of distinct words per class. Each class reserves that count plus
    one for unseen words (Witten and Bell, 1991), which are scored using the corpus byte frequencies.
    Every text therefore has a non-zero probability, and out-of-vocabulary gibberish is not rewarded.
    """

    common: HashIndex
    token_counts: np.ndarray
    byte_counts: np.ndarray
    class_sizes: np.ndarray

    def tree(self) -> SoftmaxTree:
        """Build the hierarchical softmax tree over all tokens, including unseen ones."""
        return SoftmaxTree.huffman(self.token_counts + 1)

    def tokens(self, words: WordSpans) -> np.ndarray:
        """Return the token id of each word."""
        indices = self.common.find(_word_keys(words))
        return np.where(indices >= 0, indices + 256, _first_bytes(words))

    def spelling(self, words: WordSpans, tokens: np.ndarray) -> np.ndarray:
        """Return each rare word's byte-level log-probability, treating it as unseen.

        Covers the bytes after the first one, plus the word terminator.
        """
        byte_log_probs = np.log((self.byte_counts + 1) / (self.byte_counts + 1).sum())
        word_idx, byte_idx = group_and_position_indices(
            np.where(tokens < 256, words.ends - words.starts, 0)
        )
        suffix_bytes = np.frombuffer(words.content, np.uint8)[
            words.starts[word_idx] + byte_idx + 1
        ]
        return np.bincount(word_idx, byte_log_probs.take(suffix_bytes), len(tokens))

    def rare_uses(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield an inverted index per batch: one row per rare word, with its count in each document."""
        for batch in batches:
            occurrences = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
            for chunk in text_slices(batch["text"]):
                words = tokenize_prose(batch["text"][chunk])
                tokens = self.tokens(words)
                rare_idx = np.flatnonzero(tokens < 256)
                doc_hashes = batch["identity"][chunk].to_numpy()[
                    words.owners()[rare_idx]
                ]
                bounds = np.searchsorted(rare_idx, words.bounds)
                words = WordSpans(
                    words.content, words.starts[rare_idx], words.ends[rare_idx], bounds
                )
                keys = _word_keys(words).view(np.int64)
                occurrences.append(
                    (keys, doc_hashes, self.spelling(words, tokens[rare_idx]))
                )
            keys, doc_hashes, log_probs = map(np.concatenate, zip(*occurrences))
            if not len(keys):
                continue
            order = np.argsort(keys, kind="stable")
            pair_offsets = run_offsets(keys[order], doc_hashes[order])
            pair_idx = order[pair_offsets[:-1]]
            counts = pa.record_batch(
                {"identity": doc_hashes[pair_idx], "times": np.diff(pair_offsets)}
            )
            word_offsets = run_offsets(keys[pair_idx])
            postings = pa.ListArray.from_arrays(
                word_offsets.astype(np.int32), counts.to_struct_array()
            )
            word_idx = pair_idx[word_offsets[:-1]]
            yield pa.record_batch(
                {
                    "key": keys[word_idx],
                    "spelling": log_probs[word_idx],
                    "uses": postings,
                }
            )


def _build_vocabulary(texts_df: DataFrame, size: int) -> tuple[Vocabulary, DataFrame]:
    """Count words and bytes; return a vocabulary of the top ``size`` words and counts of the rest."""
    partial_df = texts_df.select("text").mapInArrow(
        _count_words_and_bytes, _COUNT_SCHEMA
    )
    counts_df = materialize(
        partial_df.groupBy("kind", "key").agg(F.sum("count").alias("count"))
    )
    words_df = counts_df.filter(col("kind") == _WORD).drop("kind")
    common_words = words_df.orderBy(desc("count"), "key").limit(size).toArrow()
    keys = common_words["key"].to_numpy()
    word_counts = common_words["count"].to_numpy()
    rare_words_df = words_df
    if len(keys):
        is_excluded_tie = (col("count") == int(word_counts[-1])) & (
            col("key") > int(keys[-1])
        )
        rare_words_df = words_df.filter(
            (col("count") < int(word_counts[-1])) | is_excluded_tie
        )
    class_sizes_df = rare_words_df.groupBy(
        lit(_WORD).alias("kind"), pmod("key", lit(256))
    ).count()
    histograms = np.zeros((3, 256), np.int64)
    for kind, byte, count in (
        counts_df.filter(col("kind") != _WORD).union(class_sizes_df).collect()
    ):
        histograms[kind, byte] = count
    rare_counts = histograms[_FIRST_BYTE] - np.bincount(
        keys & 255, word_counts, 256
    ).astype(np.int64)
    index = HashIndex(keys.view(np.uint64))
    token_counts = np.append(rare_counts, word_counts)
    return (
        Vocabulary(index, token_counts, histograms[_ANY_BYTE], histograms[_WORD]),
        rare_words_df,
    )


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A vocabulary, a network that predicts its tokens, and the counts of all rare words.

    A newly trained model keeps its counts in an intermediate table, so save the model before
    calling ``cleanup_intermediate_tables``.
    """

    vocabulary: Vocabulary
    network: WindowNetwork
    rare_words: DataFrame

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new or empty folder."""
        arrays = vars(self.vocabulary) | {"common": self.vocabulary.common.keys}
        save_arrays(spark, folder, _MODEL_KIND, **arrays, weights=self.network.weights)
        PARQUET_ZSTD.write(
            self.rare_words, filesystem.join(folder, _RARE_WORDS), "error"
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a saved model, which reproduces the original's scores exactly."""
        arrays = load_arrays(spark, folder, _MODEL_KIND)
        table_path = filesystem.join(folder, _RARE_WORDS)
        error_message = (
            f"the {_MODEL_KIND} in {folder} lacks counts of rare words; train it again"
        )
        if not filesystem.exists(spark, table_path):
            raise InvalidArgument(error_message)
        rare_words_df = spark.read.schema(_RARE_WORD_SCHEMA).parquet(table_path)
        if rare_words_df.count() != arrays["class_sizes"].sum():
            raise InvalidArgument(error_message)
        weights = arrays.pop("weights")
        vocabulary = Vocabulary(**arrays | {"common": HashIndex(arrays["common"])})
        return cls(vocabulary, WindowNetwork(vocabulary.tree(), weights), rare_words_df)

    def score(
        self,
        docs_df: DataFrame,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Add ``n_tokens``, ``pseudo_log_likelihood`` and ``pseudo_perplexity``.

        Every word is scored. A text that is null or has no words gets 0 tokens, a log-likelihood of
        0 and a null perplexity. Returns one row per input row and overwrites existing columns with
        the output names. The id column is optional and only spreads duplicate texts across tasks.
        ``docs_df`` is evaluated twice, once eagerly, and must return the same rows both times.
        """
        predictor = _Predictor(self.vocabulary, self.network)
        id_columns = [id_column] if id_column in docs_df.columns else []
        doc_hash = xxhash64(*id_columns, sanitize_text(text_column))
        texts_df = docs_df.select(
            doc_hash.alias("identity"), sanitize_text(text_column).alias("text")
        )
        join_key, n_rare_col, sums_col = (
            unique_column_name(docs_df, stem) for stem in ("identity", "n_rare", "sums")
        )
        rare_scores_df = materialize(self._within_classes(texts_df)).toDF(
            join_key, sums_col
        )

        schema = f"n_tokens bigint, pseudo_log_likelihood double, {n_rare_col} bigint"
        keyed_df = docs_df.withColumn(join_key, doc_hash)
        scored_df = with_arrow_columns(
            keyed_df, predictor.score_texts, [sanitize_text(text_column)], schema
        )
        # Rows with the same id and text were aggregated together, so divide by their count.
        n_copies = try_divide(col(sums_col)["words"], n_rare_col)
        rare_log_prob = zeroifnull(col(sums_col)["steps"] / n_copies / _STEPS_PER_NAT)
        mean_log_prob = try_divide("pseudo_log_likelihood", "n_tokens")
        return (
            scored_df.join(rare_scores_df, join_key, "left")
            .withColumn(
                "pseudo_log_likelihood", col("pseudo_log_likelihood") + rare_log_prob
            )
            .withColumn("pseudo_perplexity", exp(-mean_log_prob))
            .drop(join_key, n_rare_col, sums_col)
        )

    def _within_classes(self, texts_df: DataFrame) -> DataFrame:
        """Sum rare-word counts and class-conditional log-probabilities per ``identity``."""
        reserved_counts = self.vocabulary.class_sizes + 1.0
        reserved, total = (
            lit(class_counts.tolist())[pmod("key", lit(256)).cast("int")]
            for class_counts in (
                reserved_counts,
                reserved_counts + self.vocabulary.token_counts[:256],
            )
        )
        log_backoff = log(reserved) + col("spelling")
        log_prob = coalesce(log(col("count") + exp(log_backoff)), log_backoff) - log(
            total
        )
        scaled_log_prob = rint(log_prob * _STEPS_PER_NAT).cast("long").alias("steps")
        sums = struct(
            F.sum("times").alias("words"),
            F.sum(col("times") * col("steps")).alias("steps"),
        )
        return (
            texts_df.mapInArrow(self.vocabulary.rare_uses, _OCCURRENCE_SCHEMA)
            .join(self.rare_words, "key", "left")
            .select(scaled_log_prob, "uses")
            .select("steps", inline("uses"))
            .groupBy("identity")
            .agg(sums.alias("sums"))
        )


@dataclass(frozen=True)
class _Predictor:
    """The bounded-size part of the model, which is serialised to every task."""

    vocabulary: Vocabulary
    network: WindowNetwork

    def score_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's word count, total token log-probability and rare-word count."""
        words = tokenize_prose(texts)
        (contexts, tokens), text_idx = self._examples(words), words.owners()
        log_probs = self.network.log_probabilities(contexts, tokens)
        rare_counts = np.bincount(text_idx[tokens < 256], minlength=len(texts))
        return words.counts(), np.bincount(text_idx, log_probs, len(texts)), rare_counts

    def _examples(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        tokens = self.vocabulary.tokens(words)
        return (
            build_context_windows(tokens, words.bounds, self.network.tree.size),
            tokens,
        )

    def _train_cohort(self, cohort: pa.Table, mask_share: float, seed: int) -> pa.Table:
        """Train on one cohort and return blocks of weight deltas, scaled by its example count."""
        cohort_id = cohort["cohort"][0].as_py()
        texts = cohort.sort_by("identity")["text"].combine_chunks()
        rng = np.random.default_rng([seed, cohort_id])
        examples = []
        for chunk in text_slices(texts):
            contexts, tokens = self._examples(tokenize_prose(texts[chunk]))
            masked_idx = np.flatnonzero(rng.random(len(tokens)) < mask_share)
            examples.append(
                (contexts.take(masked_idx, axis=0), tokens.take(masked_idx))
            )
        contexts, tokens = map(np.concatenate, zip(*examples))
        order = rng.permutation(len(tokens))
        trained_network = self.network.trained(
            contexts.take(order, axis=0), tokens.take(order)
        )
        delta = (trained_network.weights - self.network.weights) * len(tokens)
        blocks = np.split(
            delta, range(_WEIGHTS_PER_BLOCK, len(delta), _WEIGHTS_PER_BLOCK)
        )
        return pa.Table.from_pylist(
            [
                {
                    "cohort": cohort_id,
                    "block": i,
                    "examples": len(tokens),
                    "change": block.tobytes(),
                }
                for i, block in enumerate(blocks)
            ]
        )


def _sum_weight_deltas(changes: pa.Table) -> pa.Table:
    blocks = changes.sort_by("cohort")["change"].to_pylist()
    total = np.sum([np.frombuffer(block, np.float32) for block in blocks], axis=0)
    return pa.table(
        {
            "cohort": [changes["cohort"][0].as_py() // _AVERAGING_FAN_IN],
            "block": [changes["block"][0].as_py()],
            "examples": [sum(changes["examples"].to_pylist())],
            "change": [total.tobytes()],
        }
    )


def _train_round(
    model: _Predictor, texts_df: DataFrame, n_cohorts: int, mask_share: float, seed: int
) -> _Predictor:
    """Train one replica per cohort and average them by tree aggregation, collecting only the result."""

    def train_cohort(cohort: pa.Table) -> pa.Table:
        return model._train_cohort(cohort, mask_share, seed)

    deltas_df = (
        texts_df.withColumn("cohort", pmod(F.hash("identity"), lit(n_cohorts)))
        .repartitionById(n_cohorts, "cohort")
        .dropDuplicates(["cohort", "identity"])
        .groupBy("cohort")
        .applyInArrow(train_cohort, _DELTA_SCHEMA)
    )
    while n_cohorts > 1:
        parent_id = floor(col("cohort") / _AVERAGING_FAN_IN)
        deltas_df = deltas_df.groupBy("block", parent_id).applyInArrow(
            _sum_weight_deltas, _DELTA_SCHEMA
        )
        n_cohorts = math.ceil(n_cohorts / _AVERAGING_FAN_IN)
    blocks = sorted(deltas_df.collect(), key=lambda row: row.block)
    if not blocks or not blocks[0].examples:
        return model
    mean_delta = (
        np.frombuffer(b"".join(row.change for row in blocks), np.float32)
        / blocks[0].examples
    )
    averaged_network = WindowNetwork(
        model.network.tree, model.network.weights + mean_delta
    )
    return replace(model, network=averaged_network)


def train_language_model(
    docs_df: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    vocabulary_size: int = 16_384,
    mask_share: float = 1.0,
    rounds: int = 3,
    cohort_bytes: int = 16 * 2**20,
    seed: int = 0,
) -> MaskedLanguageModel:
    """Train for one epoch on all words, or on a sample of them if ``mask_share`` is below 1.

    Each document is assigned to one of the ``rounds``; with 0 rounds, the model uses only word
    counts. Each task trains on one cohort of about ``cohort_bytes`` of text. Rows with the same id
    and text are all counted but are deduplicated for training. An empty corpus produces a uniform
    distribution over bytes. The ``vocabulary_size`` most frequent words get their own tokens; all
    others map to class tokens.
    """
    if not 0 < mask_share <= 1:
        raise InvalidArgument("mask_share must be above 0 and at most 1")
    doc_hash = xxhash64(id_column, text_column).alias("identity")
    texts_df = docs_df.select(doc_hash, sanitize_text(text_column).alias("text"))
    vocabulary, rare_words_df = _build_vocabulary(texts_df, vocabulary_size)
    model = _Predictor(vocabulary, WindowNetwork.untrained(vocabulary.tree(), seed))
    for round_idx in range(rounds):
        n_cohorts = max(
            1, math.ceil(vocabulary.byte_counts.sum() / rounds / cohort_bytes)
        )
        round_df = texts_df.filter(pmod("identity", lit(rounds)) == round_idx)
        model = _train_round(model, round_df, n_cohorts, mask_share, seed + round_idx)
    return MaskedLanguageModel(vocabulary, model.network, rare_words_df)
