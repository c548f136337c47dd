"""Stage status tracking, so that an interrupted job can resume."""

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from monthwise.storage.folder import Folder

log = logging.getLogger(__name__)


def get_stage_status(folder: Folder, stage: str) -> str:
    """Return 'finished', 'failed' or 'pending'. An interrupted stage remains pending."""
    metadata = folder.read_note(f"_stages/{stage}.json")
    return metadata["status"] if metadata else "pending"


def run_stages(
    folder: Folder,
    stages: Mapping[str, Callable[[], Any]],
    resume: bool = False,
    stop_after: str | None = None,
) -> None:
    """Run stages in order and record the outcome of each in the folder.

    With ``resume``, start at the first unfinished stage. All stages from the starting point onward are reset to
    pending before any work begins, so that stale output from a previous run is never treated as current.
    """
    names = list(stages)
    if stop_after is not None and stop_after not in names:
        raise ValueError(
            f"unknown stage '{stop_after}'; the stages are {', '.join(names)}"
        )
    statuses = [get_stage_status(folder, name) for name in names]
    start = 0
    while resume and start < len(names) and statuses[start] == "finished":
        start += 1
    for name, status in zip(names[start:], statuses[start:], strict=True):
        if status != "pending":
            _record_stage_outcome(folder, name, status="pending")

    end = names.index(stop_after) + 1 if stop_after else len(names)
    for name in names[start:end]:
        try:
            stages[name]()
        except Exception as error:
            _record_stage_outcome(folder, name, status="failed", error=str(error))
            raise
        _record_stage_outcome(folder, name, status="finished")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to use executor cores that would otherwise be idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _record_stage_outcome(folder: Folder, stage: str, **outcome: str) -> None:
    log.info("stage %s of %s: %s", stage, folder.path, outcome["status"])
    folder.write_note(f"_stages/{stage}.json", outcome)
