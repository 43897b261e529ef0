"""Run one corpus job from the command line."""

from feedlake.cli import main
from feedlake.llm import queries

JOBS = (
    queries.page_verdicts,
    queries.page_texts,
    queries.document_quality,
    queries.document_fingerprints,
    queries.similar_documents,
    queries.personal_data,
    queries.target_likeness,
    queries.mixed_documents,
    queries.document_tokens,
    queries.sharded_documents,
)

if __name__ == "__main__":
    main(jobs=JOBS)
