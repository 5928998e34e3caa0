"""A table that a stream appends to in small batches and that stays in few files."""

from __future__ import annotations

import re
import time
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

NAME = re.compile(r"batches-(\d+)-(\d+)-\w+")
FILE_BYTES = 128 << 20  # about the size of the files that compaction writes


class Part(NamedTuple):
    name: str
    first: int  # batches that the folder holds
    last: int
    size: int  # bytes


class BatchTable:
    """A Parquet table in folders that each hold a range of micro-batches.

    A folder counts once Spark has put its success mark into it, which it does last, and folders never change
    afterwards. Where ranges overlap the widest counts. So whoever lists the table sees every batch exactly once, before,
    during and after a compaction, and a compaction or batch that stops midway leaves nothing that counts.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self._written: set[str] = set()
        self._replaced: dict[str, float] = {}

    def _file_system(self):
        root = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return root.getFileSystem(self.spark._jsc.hadoopConfiguration()), root

    def _complete(self) -> list[Part]:
        files, root = self._file_system()
        parts = []
        for status in files.listStatus(root) if files.exists(root) else []:
            found = NAME.fullmatch(status.getPath().getName())
            if found:
                inside = files.listStatus(status.getPath())
                if any(f.getPath().getName() == "_SUCCESS" for f in inside):
                    parts.append(Part(found[0], int(found[1]), int(found[2]), sum(f.getLen() for f in inside)))
        return parts

    def parts(self) -> list[Part]:
        """The folders that make up the table now, by batch."""
        out: list[Part] = []
        for part in sorted(self._complete(), key=lambda p: (p.first, -p.last, p.name)):
            if not out or part.first > out[-1].last:
                out.append(part)
        return out

    def read(self) -> DataFrame:
        """All rows appended so far. Later batches and compactions don't change what the result reads."""
        return self._rows(self.parts())

    def _rows(self, parts: list[Part]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{p.name}" for p in parts])

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        name = f"batches-{first}-{last}-{uuid.uuid4().hex[:12]}"
        self._written.add(name)
        rows.write.parquet(f"{self.path}/{name}")

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Add a micro-batch; one that a restarted stream repeats is in the table already and adds nothing."""
        if not any(p.first <= batch_id <= p.last for p in self.parts()):
            self._write(rows.select(*self.schema.names), batch_id, batch_id)

    def compact(self, large: int = 1 << 30) -> int:
        """Rewrite the latest folders as one; returns how many these were.

        Folders up to the last one of ``large`` bytes are left as they are, and so is a folder that is larger than all
        later ones together. So a row's folder at least doubles whenever the row is rewritten again, and the folders that
        stay are few, each larger than all that follow. The replaced folders stay for those who are reading them, until
        ``remove_replaced``.
        """
        small: list[Part] = []
        for part in self.parts():
            small = [] if part.size >= large else [*small, part]
        while small and small[0].size > sum(p.size for p in small[1:]):
            small = small[1:]
        if len(small) < 2:
            return 0
        files = -(-sum(p.size for p in small) // FILE_BYTES)
        self._write(self._rows(small).coalesce(files), small[0].first, small[-1].last)
        now = time.monotonic()
        self._replaced |= {p.name: now for p in small}
        return len(small)

    def remove_replaced(self, idle_seconds: float = 3600) -> int:
        """Delete folders that were replaced at least ``idle_seconds`` ago; returns their number.

        Only folders that this object has written are deleted. Those of earlier runs are left to the storage's own
        clean-up rules.
        """
        current, files = {p.name for p in self.parts()}, self._file_system()[0]
        old = [n for n, at in self._replaced.items() if time.monotonic() - at >= idle_seconds and n in self._written - current]
        for name in old:
            files.delete(self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}"), True)
            del self._replaced[name]
        return len(old)
