"""Completion markers that let a multi-stage pipeline resume after its last completed stage."""

import uuid
from collections.abc import Callable
from typing import Any, NamedTuple

from quillprint.sources.filesystem import Folder


class StageResult(NamedTuple):
    """A completed stage: the ID of the attempt that produced its output, and the metrics that attempt returned."""

    attempt: str
    facts: dict[str, Any]


def run_once(
    folder: Folder, name: str, after: str, job: Callable[[], dict[str, Any]]
) -> StageResult:
    """Run a job unless it has already completed for the input identified by ``after``.

    The marker is written only after the job returns, so partial output is never treated as complete; the job must
    overwrite any existing output. Pass each stage's ``attempt`` as the next stage's ``after`` so that rerunning a
    stage also reruns all downstream stages.
    """
    latest_file = folder.last_name(f"_stages/{name}/*.json")
    if latest_file is not None:
        marker = folder.read_json(f"_stages/{name}/{latest_file}")
        if marker.get("after") == after:
            return StageResult(marker["attempt"], marker["facts"])

    sequence_no = (
        0 if latest_file is None else int(latest_file.removesuffix(".json")) + 1
    )
    if latest_file is not None:
        # The previous output is about to be overwritten, so invalidate its marker by committing an empty one.
        folder.commit_json(f"_stages/{name}/{sequence_no:06d}.json", {})
    result = StageResult(uuid.uuid4().hex, job())
    folder.commit_json(
        f"_stages/{name}/{sequence_no + 1:06d}.json",
        {"after": after, **result._asdict()},
    )
    return result
