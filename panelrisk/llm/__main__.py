"""CLI entry point: ``python -m panelrisk.llm <job> --data <folder> [--result <folder>] [job options]``."""

from panelrisk.__main__ import main
from panelrisk.llm import jobs

JOBS = (
    jobs.archived_pages,
    jobs.page_texts,
    jobs.predicted_languages,
    jobs.near_duplicate_classes,
    jobs.document_fingerprints,
    jobs.document_likelihoods,
    jobs.nearest_embeddings,
    jobs.source_mix,
    jobs.token_digests,
    jobs.document_shards,
)

if __name__ == "__main__":
    main(offered={job.__name__: job for job in JOBS})
