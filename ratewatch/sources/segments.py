"""The files of a result store as a list of segments.

Every micro-batch adds a folder, `batch=<id>`. Merging neighbours writes their rows
once more, as a folder for the whole range of batches, `_merged_<first>_<last>_<n>`.
It counts from the moment it is complete, and then hides every folder within its
range. So a reader sees the old files or the merged ones, never both or neither, and
no list has to be kept anywhere. An interrupted merge leaves the old files in force;
the next one writes a folder of its own.

`due` says when to merge while batches keep coming: once several new segments are
together as large as the one before them, and so on. A row is then rewritten about as
often as the store doubles, and the number of segments grows with its logarithm.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import SparkSession

from ratewatch.sources.storage import folder_size, join_path, names_in

BATCH = re.compile(r"batch=(-?\d+)")
MERGED = re.compile(r"_merged_(-?\d+)_(-?\d+)_(\d+)")

#: A merge waits for this many segments.
FEWEST = 8
#: Segments of this many bytes have files of full size and gain nothing from merging.
FULL = 1 << 30


@dataclass(frozen=True)
class Segment:
    """The rows of the batches `first` to `last`, in the folder `name`. Of segments
    with one range, the one with the highest version counts; a batch has version 0."""

    first: int
    last: int
    version: int
    name: str

    @property
    def is_batch(self) -> bool:
        return self.version == 0


def all_segments(spark: SparkSession, path: str) -> list[Segment]:
    found = []
    for name in names_in(spark, path):
        if batch := BATCH.fullmatch(name):
            found.append(Segment(int(batch[1]), int(batch[1]), 0, name))
        elif merged := MERGED.fullmatch(name):
            found.append(Segment(*map(int, merged.groups()), name))
    return found


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether the job that wrote a folder finished."""
    return "_SUCCESS" in names_in(spark, folder)


def live_segments(spark: SparkSession, path: str) -> list[Segment]:
    """What a reader takes, oldest first: complete merges that no other hides, and
    the batches outside them."""
    live: list[Segment] = []
    for segment in sorted(all_segments(spark, path), key=lambda s: (s.first, -s.last, -s.version)):
        hidden = live and segment.last <= live[-1].last
        if not hidden and (segment.is_batch or is_complete(spark, join_path(path, segment.name))):
            live.append(segment)
    return live


def finished(spark: SparkSession, path: str, segments: Sequence[Segment]) -> list[Segment]:
    """The segments before the first batch that is still being written."""
    done = lambda s: not s.is_batch or is_complete(spark, join_path(path, s.name))
    return list(takewhile(done, segments))


def merged_name(spark: SparkSession, path: str, first: int, last: int) -> str:
    """An unused folder name for a merge of the batches `first` to `last`."""
    used = [s.version for s in all_segments(spark, path) if (s.first, s.last) == (first, last)]
    return f"_merged_{first}_{last}_{max(used, default=0) + 1}"


def due(spark: SparkSession, path: str, segments: Sequence[Segment]) -> list[Segment]:
    """The newest segments, if it is time to merge them."""
    chosen: list[Segment] = []
    total = 0
    for segment in reversed(segments):
        size = folder_size(spark, join_path(path, segment.name))
        if chosen and (size > total or size >= FULL):
            break
        chosen.insert(0, segment)
        total += size
    return chosen if len(chosen) >= FEWEST else []


def small_runs(spark: SparkSession, path: str, segments: Sequence[Segment]) -> list[list[Segment]]:
    """Runs of neighbours below full size, where merging leaves fewer files."""
    runs: list[list[Segment]] = [[]]
    for segment in segments:
        if folder_size(spark, join_path(path, segment.name)) < FULL:
            runs[-1].append(segment)
        else:
            runs.append([])
    return [run for run in runs if run]
