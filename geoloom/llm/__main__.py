"""Command-line entry point for the corpus jobs: ``python -m geoloom.llm JOB --source DIR --output DIR``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from geoloom.cli import run_job
from geoloom.llm import jobs

JOBS = (
    jobs.benchmark_leaks,
    jobs.document_languages,
    jobs.document_perplexities,
    jobs.document_secrets,
    jobs.exact_duplicates,
    jobs.hard_negatives,
    jobs.near_duplicates,
    jobs.packed_pieces,
    jobs.pages_without_boilerplate,
    jobs.repeated_passages,
    jobs.spelling_variants,
    jobs.token_counts,
    jobs.toxicity_scores,
)


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="geoloom.llm", description="Run a job and store its result as results/JOB."
    )
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument(
        "--source", required=True, help="the folder of the input tables"
    )
    parser.add_argument("--output", required=True, help="the folder for the result")
    args = parser.parse_args(argv)
    print(run_job(jobs_by_name[args.job], args.source, args.output))


if __name__ == "__main__":
    main()
