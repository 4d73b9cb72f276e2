"""Command-line interface for the corpus jobs. See `python -m fitloom.llm --help`."""

from fitloom.cli import main
from fitloom.llm import queries

JOBS = (
    queries.archived_pages,
    queries.document_languages,
    queries.secret_findings,
    queries.contaminated_documents,
    queries.document_token_counts,
    queries.token_file_counts,
    queries.top_inner_products,
    queries.repeated_passages,
    queries.near_duplicate_components,
    queries.encoded_documents,
    queries.language_model_scores,
    queries.resampled_documents,
    queries.url_verdicts,
    queries.embedding_codes,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
