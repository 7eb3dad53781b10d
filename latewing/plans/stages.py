"""Run a sequence of stages, skipping completed ones on restart.

A stage's job id is a hash of its own inputs and those of all upstream stages. The id is written
to the stage's progress file on completion, so a stage stays complete until its own or any upstream
inputs change.
"""

import hashlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from latewing.sources import files
from latewing.sources.warehouse import Database

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """An idempotent step that writes to ``database``; ``inputs`` fingerprints external inputs."""

    name: str
    database: Database
    run: Callable[[str], object]
    inputs: str = ""


def run_stages(stages: Sequence[Stage], only: str | None = None) -> list[str]:
    """Run the incomplete stages in order, and return their names.

    If ``only`` is set, run just that stage, even if complete; its upstream stages must be complete.
    """
    if only is not None and only not in [stage.name for stage in stages]:
        raise ValueError(f"there is no stage {only!r}")
    job_id, executed_stages = "", []
    for stage in stages:
        job_id = hashlib.sha256(
            f"{job_id}/{stage.name}/{stage.inputs}".encode()
        ).hexdigest()[:32]
        spark = stage.database.spark
        progress_path = stage.database.path(f"progress/{stage.name}")
        is_complete = (
            files.exists(spark, progress_path)
            and files.read_text(spark, progress_path) == job_id
        )
        if is_complete and stage.name != only:
            logger.info("stage %s is up to date", stage.name)
            stage.database.publish_tables()
            continue
        if only not in (None, stage.name):
            raise RuntimeError(f"stage {only} needs stage {stage.name} to be run first")
        files.write_text(spark, progress_path, "started")
        stage.run(job_id)
        files.write_text(spark, progress_path, job_id)
        logger.info("stage %s finished", stage.name)
        executed_stages.append(stage.name)
        if only:
            break
    return executed_stages
