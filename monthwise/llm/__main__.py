"""Command-line interface for the corpus jobs: ``python -m monthwise.llm JOB DATA_DIR [options]``."""

from collections.abc import Sequence

from monthwise.cli import run_job
from monthwise.llm import queries

JOBS = (
    queries.personal_data_report,
    queries.documents_without_repeated_runs,
    queries.near_duplicate_groups,
    queries.benchmark_overlap,
    queries.language_predictions,
    queries.packing_plan,
    queries.token_file_index,
    queries.shard_assignment,
    queries.highest_inner_products,
    queries.damaged_records,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the corpus jobs."""
    run_job(
        {job.__name__: job for job in JOBS},
        "Prepare text corpora on Spark.",
        "monthwise.llm",
        argv,
    )


if __name__ == "__main__":
    main()
