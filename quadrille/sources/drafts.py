"""Atomic commits for directories of part files.

A run writes to a hidden staging directory, then moves its part files into the output directory
under names that include its run ID. They are committed once a small metadata file, the *summary*,
lists that run. Readers that use the summary never see a mix of old and new files, no matter when
a writer fails. Other readers can see a mix only while the files are being moved.

Files from previous runs are never deleted. They are archived under ``_replaced``, which readers
ignore, until the owner of the directory removes them.
"""

import json
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, suppress
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs

from quadrille.sources.files import locate, replacing

SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"

_SUMMARY = "_common_metadata"
_RUNS_KEY = b"quadrille.runs"
_RENAMING_THREADS = 16


class StagedWrite:
    """One run's staged write to a directory. Directories with visible non-part files are rejected.

    Part files have the extension ``kind``. If ``nested``, they may be in ``column=value``
    partition directories.
    """

    def __init__(self, location: str, kind: str = "parquet", nested: bool = False):
        self.location = location
        self.kind = kind
        self.nested = nested
        self.run = uuid.uuid4().hex[:16]
        self.hidden = f"{location}/_draft-{self.run}"
        part_pattern = re.compile(rf"(.*/)?part-([0-9a-f]+_)?[0-9]+\.{re.escape(kind)}")
        existing_files = self._visible()
        if not all(map(part_pattern.fullmatch, existing_files)):
            raise FileExistsError(
                f"{location} holds files that are not parts of an earlier run"
            )
        self.is_first = not existing_files

    def open(self) -> None:
        """Create the staging directory."""
        filesystem, path = locate(self.hidden)
        filesystem.create_dir(path)

    def files(self) -> list[str]:
        """Return the sorted paths of the staged files, relative to the staging directory."""
        return sorted(_list_data_files(*locate(self.hidden), self.nested))

    def publish(
        self, parts: Mapping[int, str], schema: pa.Schema, append: bool = False
    ) -> None:
        """Commit the numbered staged files, replacing or appending to the existing part files."""
        publish_all([PendingCommit(self, parts, schema, append)])

    def discard(self) -> None:
        """Delete the staging directory and any files that this run's tasks left in it."""
        filesystem, path = locate(self.hidden)
        # Try twice: a task that is being killed can add or remove its file during the deletion.
        with suppress(OSError):
            filesystem.delete_dir(path)
        with suppress(FileNotFoundError):
            filesystem.delete_dir(path)

    def _bring_in(self, parts: Mapping[int, str]) -> None:
        def get_target_path(part_id: int) -> str:
            name = f"part-{self.run}_{part_id:05}.{self.kind}"
            return posixpath.join(posixpath.dirname(parts[part_id]), name)

        self._move(
            {
                f"_draft-{self.run}/{parts[part_id]}": get_target_path(part_id)
                for part_id in parts
            }
        )

    def _withdraw_parts(self) -> None:
        """Delete this run's part files, unless a failed rollback left the run in the summary."""
        if self.run not in _get_run_ids(read_summary(self.location)):
            filesystem, root = locate(self.location)
            run_files = [name for name in self._visible() if self.run in name]
            _for_each(lambda name: filesystem.delete_file(f"{root}/{name}"), run_files)

    def _restore(self, previous_summary: pa.Schema | None) -> None:
        """Roll back to ``previous_summary``, or delete the summary if there was none before."""
        if previous_summary is None:
            filesystem, path = locate(f"{self.location}/{_SUMMARY}")
            filesystem.delete_file(path)
        else:
            _write_summary(self.location, previous_summary)

    def _set_earlier_parts_aside(self) -> None:
        previous_files = (name for name in self._visible() if self.run not in name)
        self._move(
            {name: f"_replaced/before-{self.run}/{name}" for name in previous_files}
        )

    def _move(self, places: Mapping[str, str]) -> None:
        filesystem, root = locate(self.location)
        for folder in {
            posixpath.dirname(f"{root}/{target}") for target in places.values()
        }:
            filesystem.create_dir(folder)
        _for_each(
            lambda name: filesystem.move(f"{root}/{name}", f"{root}/{places[name]}"),
            places,
        )

    def _visible(self) -> list[str]:
        return list(_list_data_files(*locate(self.location), self.nested))

    def _summarize(self, schema: pa.Schema, run_ids: list[str]) -> None:
        metadata = {**(schema.metadata or {}), _RUNS_KEY: json.dumps(run_ids)}
        _write_summary(self.location, schema.with_metadata(metadata))


class PendingCommit(NamedTuple):
    """A staged write ready to commit, with its files by part number, schema and append flag."""

    draft: StagedWrite
    parts: Mapping[int, str]
    schema: pa.Schema
    append: bool = False


def publish_all(commits: Sequence[PendingCommit]) -> None:
    """Commit staged writes to several directories, rolling all of them back if any fails.

    All part files are moved into place before any summary is updated. The commit is partial only
    if the process is killed between two summary writes, and even then each directory is consistent.
    """
    with ExitStack() as cleanup, ExitStack() as rollback:
        for commit in commits:
            cleanup.callback(commit.draft.discard)
        for staged_write, parts, schema, _ in commits:
            if staged_write.is_first and read_summary(staged_write.location) is None:
                staged_write._summarize(schema, [])
            rollback.callback(staged_write._withdraw_parts)
            staged_write._bring_in(parts)
        for staged_write, _, schema, append in commits:
            previous_summary = read_summary(staged_write.location)
            staged_write._summarize(
                schema,
                [*(_get_run_ids(previous_summary) if append else ()), staged_write.run],
            )
            rollback.callback(staged_write._restore, previous_summary)
        rollback.pop_all()
    for commit in commits:
        if not commit.append:
            commit.draft._set_earlier_parts_aside()


def read_summary(location: str) -> pa.Schema | None:
    """Return a directory's committed schema and metadata.

    Return None if there is no summary file, for example because another tool wrote the data.
    """
    filesystem, path = locate(f"{location}/{_SUMMARY}")
    if not filesystem.get_file_info(path).is_file:
        return None
    return pq.read_schema(path, filesystem=filesystem)


def current_parts_glob(summary: pa.Schema | None, kind: str = "parquet") -> str:
    """Return a pattern for Spark's ``pathGlobFilter`` that matches the committed part files."""
    if summary is None or _RUNS_KEY not in (summary.metadata or {}):
        return "*"
    if not (run_ids := _get_run_ids(summary)):
        raise ValueError("the folder's first write was never completed")
    return f"part-{{{','.join(run_ids)}}}_*.{kind}"


def _write_summary(location: str, summary: pa.Schema) -> None:
    with replacing(f"{location}/{_SUMMARY}") as stream:
        pq.ParquetWriter(stream, summary).close()


def _get_run_ids(summary: pa.Schema | None) -> list[str]:
    return (
        []
        if summary is None
        else json.loads((summary.metadata or {}).get(_RUNS_KEY, "[]"))
    )


def _list_data_files(
    filesystem: fs.FileSystem, folder: str, nested: bool
) -> Iterator[str]:
    """Yield the non-hidden entries of ``folder``, recursing into partitions if ``nested``."""
    for entry in filesystem.get_file_info(
        fs.FileSelector(folder, allow_not_found=True)
    ):
        name = entry.base_name
        if nested and not entry.is_file and re.match("[^.=][^=]*=", name):
            yield from (
                f"{name}/{child}"
                for child in _list_data_files(filesystem, entry.path, nested)
            )
        elif not name.startswith((".", "_")):
            yield name


def _for_each(action: Callable, items: Iterable) -> None:
    with ThreadPoolExecutor(_RENAMING_THREADS) as pool:
        list(pool.map(action, items))
