"""Restartable stages with atomic publication.

Each run of a stage builds its outputs in a folder of its own. A small marker,
written last, names the folder that counts: readers never see half-written
outputs, nothing is moved (which object stores cannot do in one step), and a
rerun skips every stage that has a marker. Stages lie under the shared
checkpoint folder, keyed by a fingerprint of the input tables, so a changed
input starts a fresh set of stages.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from colliderml.sources import storage

DONE = "_STAGE_DONE"
# Layout version of stage outputs; part of every stage folder's fingerprint, so
# outputs written by an older layout are never mistaken for finished stages.
STAGE_FORMAT = "5"


def input_fingerprint(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = ("collisions",)) -> str:
    """A short hash of the input tables' paths, sizes and modification times."""
    parts = [STAGE_FORMAT, data_dir.rstrip("/")]
    for t in tables:
        fs, p = storage._fs(spark, f"{data_dir.rstrip('/')}/{t}.parquet")
        if fs.exists(p):
            summary = fs.getContentSummary(p)
            parts.append(f"{t}:{summary.getLength()}:{fs.getFileStatus(p).getModificationTime()}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def stage_root(spark: SparkSession, data_dir: str, job: str = "workflow") -> str:
    return f"{storage.work_dir(spark, job, fresh=False)}/{input_fingerprint(spark, data_dir)}"


def published(spark: SparkSession, path: str) -> str | None:
    """The folder with a finished stage's outputs; None while there is none."""
    name = storage.read_marker(spark, f"{path}/{DONE}")
    return f"{path}/{name}" if name else None


def is_done(spark: SparkSession, path: str) -> bool:
    return published(spark, path) is not None


def run_stage(spark: SparkSession, path: str, build: Callable[[str], None]) -> str:
    """Run ``build(folder)`` unless the stage at ``path`` is finished; returns the folder with its outputs.

    Of two runs at a time, both finish, and the marker names the outputs of one.
    """
    if found := published(spark, path):
        return found
    name = f"run-{uuid.uuid4().hex[:12]}"
    build(f"{path}/{name}")
    storage.write_marker(spark, f"{path}/{DONE}", name)
    return f"{path}/{name}"
