"""Publish datasets to a shared directory for downstream consumers."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from quillprint.sources.filesystem import Folder


def publish(
    spark: SparkSession, shared_path: str, name: str, write_fn: Callable[[str], None]
) -> str:
    """Call ``write_fn`` on a hidden staging directory, rename it to ``name``, and return the published path.

    Readers never see a partial dataset. On failure the previous version is restored; if the process is killed between
    the two renames, the next run restores it. Replaced versions are archived under ``_earlier``.
    """
    shared_dir = Folder(spark, shared_path)
    _archive_or_restore_previous(shared_dir, name)
    staging_name = f"_drafts/{name}-{uuid.uuid4().hex}"
    write_fn(shared_dir / staging_name)
    try:
        if shared_dir.exists(name):
            shared_dir.rename(name, f"_outgoing/{name}")
        shared_dir.rename(staging_name, name)
    finally:
        _archive_or_restore_previous(shared_dir, name)
    return shared_dir / name


def _archive_or_restore_previous(shared_dir: Folder, name: str) -> None:
    """Archive the previous version if a new one was published; otherwise restore it."""
    if shared_dir.exists(f"_outgoing/{name}"):
        shared_dir.rename(
            f"_outgoing/{name}",
            f"_earlier/{name}-{uuid.uuid4().hex}" if shared_dir.exists(name) else name,
        )
