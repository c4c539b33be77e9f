"""Corpus job registry and option help text for ``python -m tillhouse.llm``."""

from tillhouse.cli import Program
from tillhouse.llm import queries

JOBS_BY_AREA = {
    "Crawl": (queries.archived_pages, queries.url_verdicts),
    "Filtering": (
        queries.toxicity_scores,
        queries.simhash_groups,
        queries.benchmark_overlap,
        queries.language_model_scores,
    ),
    "Training input": (
        queries.document_token_counts,
        queries.sampled_segmentations,
        queries.sharded_documents,
    ),
    "Search": (queries.nearest_embeddings,),
}
PARAMETER_HELP = {
    "input_dir": "folder of documents, labels, benchmark, pages and embeddings as <table>.parquet",
    "folder": "new folder for the archives or shards; by default, one in the shared folder",
    "load_from": "folder of a saved model to use instead of training one",
    "model_path": "SentencePiece model; by default, the one in TOKENIZER_DIR",
    "save_to": "new folder in which to keep the model",
    "seed": "equal seeds give equal draws; take another for each epoch",
    "shards": "number of shards",
}
CORPUS_PROGRAM = Program("tillhouse.llm", JOBS_BY_AREA, PARAMETER_HELP)
