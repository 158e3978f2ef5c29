"""CLI entry point that also registers the corpus jobs: ``python -m riskloom.llm JOB [options]``."""

from riskloom.cli import main
from riskloom.jobs import job
from riskloom.llm import queries

CORPUS_JOBS = (
    queries.quality_verdicts,
    queries.deduplicated_lines,
    queries.near_duplicate_classes,
    queries.benchmark_contamination,
    queries.language_predictions,
    queries.language_model_scores,
    queries.secret_findings,
    queries.source_mix,
)

if __name__ == "__main__":
    for function in CORPUS_JOBS:
        job(function)
    main()
