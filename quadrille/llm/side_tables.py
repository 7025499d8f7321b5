"""Side inputs of any size that every task reads in full, such as queries or test items."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from quadrille.plans.stages import new_scratch_path
from quadrille.sources.files import list_entries, open_file, qualify_path


@dataclass(frozen=True)
class SideTable:
    """A table in shared storage that tasks stream in blocks instead of loading all at once."""

    location: str

    @classmethod
    def of(cls, df: DataFrame) -> "SideTable":
        """Eagerly write ``df`` to scratch storage, with one block per partition."""
        path = new_scratch_path(df.sparkSession, "side_table")
        df.write.parquet(path)
        return cls(qualify_path(df.sparkSession, path))

    def blocks(self) -> Iterator[pa.Table]:
        """Yield the non-empty blocks in a deterministic order. Called from within a task."""
        for path in self._paths:
            if len(
                block := self._first if path == self._paths[0] else _read_parquet(path)
            ):
                yield block

    @cached_property
    def _paths(self) -> list[str]:
        return sorted(path for path, *_ in list_entries(self.location))

    @cached_property
    def _first(self) -> pa.Table:
        """The first block, cached in memory because it is usually the only one."""
        return _read_parquet(self._paths[0])


def _read_parquet(path: str) -> pa.Table:
    with open_file(path) as file:
        return pq.ParquetFile(file).read(use_threads=False)
