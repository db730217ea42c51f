"""Command-line interface for the corpus jobs: `python -m martwatch.llm JOB TABLES [options]`."""

from martwatch.cli import main
from martwatch.llm import queries

JOBS = (
    queries.page_texts,
    queries.quality_verdicts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.personal_data_spans,
    queries.near_duplicate_documents,
    queries.near_duplicate_embeddings,
    queries.source_mix,
    queries.token_round_trip,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
