"""Turn raw documents into training tokens: toxicity filter, deduplicate, decontaminate, tokenize.

Each stage consumes the previous stage's output. Results are checkpointed as Parquet in the
cluster's shared directory, so losing an executor never forces earlier stages to be recomputed.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from tillhouse.cli import Program, main
from tillhouse.llm.decontamination import decontaminate
from tillhouse.llm.jobs import PARAMETER_HELP
from tillhouse.llm.piece_sampling import sample_pieces
from tillhouse.llm.queries import read_table, fit_toxicity_model
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.sources.workspace import IterationCheckpoint


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in ``sf_dir``."""
    return fit_toxicity_model(spark, sf_dir).drop_toxic(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the lowest-id document in each near-duplicate group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark in ``sf_dir``."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with sampled SentencePiece ids; ``decode_pieces`` restores the text."""
    return sample_pieces(docs).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input ``documents`` table and return the final result."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint()
    for _, stage in STAGES:
        docs = checkpoint.advance(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    meanings = {"sf_dir": PARAMETER_HELP["input_dir"]}
    sys.exit(main(program=Program("corpus_pipeline", {"Pipeline": (run,)}, meanings)))
