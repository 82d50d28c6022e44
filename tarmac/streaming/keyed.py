"""Keyed tables that streams keep up to date: one row per key, the one with the highest order.

A table is a folder of parts. Each batch adds a part with its own rows only, and
parts are merged so that each holds over twice as much as all newer ones. A row is
so rewritten a few times in its life, however large the table grows, and readers
merge a handful of parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.files import exists


class KeyedTable:
    """The table at ``path``, for one writer at a time and any number of readers.

    Of rows with equal ``keys`` the one with the highest ``order`` counts, whichever
    came first, so a batch that is put again changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], order: str):
        self.spark, self.path, self.keys, self.order = spark, path, keys, order
        self.written: set[str] = set()
        self.merged: list[str] = []

    def put(self, rows: DataFrame) -> None:
        """Add a batch of rows, new keys or changed ones."""
        number = 1 + max((last for _, last in self.numbers()), default=-1)
        self.write(rows, number, number)
        parts = self.parts()
        start, size = len(parts) - 1, self.size(parts[-1])
        while start and (older := self.size(parts[start - 1])) <= 2 * size:
            start, size = start - 1, size + older
        if start < len(parts) - 1:
            self.merge(parts[start:])

    def read(self) -> DataFrame:
        """The table's rows now; read them before two more merges have run, which remove old parts."""
        parts = self.parts()
        if not parts:
            raise ValueError(f"no batch was put into {self.path}")
        rows = self.spark.read.parquet(*map(self.folder, parts))
        return self.newest(rows) if len(parts) > 1 else rows

    def newest(self, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in self.keys]
        best = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col(self.order)).alias("row"))
        return best.select(*self.keys, "row.*")

    def merge(self, parts: list[tuple[int, int]]) -> None:
        """Write neighbouring parts as one, and remove those that the merge before replaced.

        Only folders written by this object are removed. Parts left by an earlier
        run stay on disk once merged, and are not read again.
        """
        self.write(self.spark.read.parquet(*map(self.folder, parts)), parts[0][0], parts[-1][1])
        files, _ = self.place(self.path)
        for folder in self.merged:
            files.delete(self.place(folder)[1], True)
        self.merged = [folder for folder in map(self.folder, parts) if folder in self.written]

    def write(self, rows: DataFrame, first: int, last: int) -> None:
        folder = self.folder((first, last))
        self.newest(rows).write.parquet(folder)
        self.written.add(folder)

    def parts(self) -> list[tuple[int, int]]:
        """First and last batch of every complete part that no larger one covers, oldest first."""
        found: list[tuple[int, int]] = []
        for part in sorted(self.numbers(), key=lambda part: (part[0], -part[1])):
            if (not found or part[1] > found[-1][1]) and exists(self.spark, f"{self.folder(part)}/_SUCCESS"):
                found.append(part)
        return found

    def numbers(self) -> list[tuple[int, int]]:
        """First and last batch of every part, unfinished ones included."""
        files, path = self.place(self.path)
        names = [entry.getPath().getName() for entry in files.listStatus(path)] if files.exists(path) else []
        return [(int(first), int(last)) for _, first, last in (name.split("-") for name in names)]

    def folder(self, part: tuple[int, int]) -> str:
        return f"{self.path}/rows-{part[0]}-{part[1]}"

    def size(self, part: tuple[int, int]) -> int:
        files, path = self.place(self.folder(part))
        return files.getContentSummary(path).getLength()

    def place(self, path: str):
        """File system and path object of a file or folder."""
        found = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return found.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), found
