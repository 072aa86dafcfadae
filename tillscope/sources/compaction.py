"""Merging the small files that frequent loads leave in a month-partitioned export.

The months to merge are rewritten next to the export, in ``<path>-compaction/run-<n>/merged``.  Then each
month is swapped by two renames: its old folder moves to ``run-<n>/replaced`` and the merged one takes its
place.  If a run breaks off between the two, :func:`read_months` reads that month from the replaced folder,
and the next run moves it back first.  So every row can be read exactly once at any time.

Nothing is deleted.  Replaced files stay in the compaction folder until its owner removes them, which is safe
whenever no compaction is running and the last one has ended.  The file system must rename a folder in one
step, as HDFS and local disks do.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillscope.plans.storage import unsorted_writes
from tillscope.sources.files import read_export

MONTH = "export_month"
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for rows without a month
SMALL_BYTES = 128 << 20


@dataclass(frozen=True)
class MonthFiles:
    """The data files of one month (``None``: rows without a date)."""

    month: str | None
    sizes: tuple[int, ...]


class _Folders:
    """Lists, renames and marks folders on the file system of a path."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def list(self, folder: str) -> list[tuple[str, int]]:
        """Names and sizes of what is in a folder, hidden files aside; nothing if it does not exist."""
        if not self.exists(folder):
            return []
        found = [(s.getPath().getName(), s.getLen()) for s in self._fs.listStatus(self._path(folder))]
        return sorted((name, size) for name, size in found if name[0] not in "_.")

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def rename(self, source: str, target: str) -> None:
        self._fs.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot rename {source} to {target}")

    def mark(self, path: str) -> None:
        self._fs.create(self._path(path), True).close()


def month_files(spark: SparkSession, path: str) -> list[MonthFiles]:
    """The months of an export with the sizes of their data files."""
    folders = _Folders(spark, path)
    names = [name for name, _ in folders.list(path) if name.startswith(f"{MONTH}=")]
    months = [(name.partition("=")[2], tuple(size for _, size in folders.list(f"{path}/{name}"))) for name in names]
    return [MonthFiles(None if month == NO_MONTH else month, sizes) for month, sizes in months]


def _interrupted(folders: _Folders, path: str) -> tuple[int, str | None, list[str]]:
    """Number of the last run, its folder of replaced months if it broke off, and which of them the
    export lacks."""
    runs = folders.list(f"{path}-compaction")
    if not runs:
        return 0, None, []
    last = runs[-1][0]
    number = int(last.partition("-")[2])
    if folders.exists(f"{path}-compaction/{last}/_DONE"):
        return number, None, []
    replaced = f"{path}-compaction/{last}/replaced"
    missing = [name for name, _ in folders.list(replaced) if not folders.exists(f"{path}/{name}")]
    return number, replaced, missing


def _of_months(months: list[str | None]) -> F.Column:
    named = F.col(MONTH).isin([m for m in months if m is not None])
    return F.when(F.col(MONTH).isNull(), F.lit(None in months)).otherwise(named)


def read_months(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The whole export with ``export_month``, also after a compaction that broke off."""
    path = path.rstrip("/")
    rows = read_export(spark, path, schema)
    _, replaced, missing = _interrupted(_Folders(spark, path), path)
    if missing:
        months = [name.partition("=")[2] for name in missing]
        months = [None if m == NO_MONTH else m for m in months]
        rows = rows.unionByName(read_export(spark, replaced, schema).filter(_of_months(months)))
    return rows


def compact_months(
    spark: SparkSession, path: str, schema: StructType, open_from: str, small_bytes: int = SMALL_BYTES
) -> list[MonthFiles]:
    """Merge the files of every month before ``open_from`` (``yyyy-MM``) and of rows without a month.

    Only months with two or more files below ``small_bytes`` are rewritten, all in one job.  A large month
    is dealt over several tasks by a hash of the row, for files of twice that size or more, since merged
    files take less room.  Later months are not touched, so loads into them may go on.  Returns the
    months that were merged, with their files before.
    """
    path = path.rstrip("/")
    folders = _Folders(spark, path)
    number, replaced, missing = _interrupted(folders, path)
    for name in missing:
        folders.rename(f"{replaced}/{name}", f"{path}/{name}")
    if replaced:
        folders.mark(f"{path}-compaction/run-{number:06d}/_DONE")

    closed = [m for m in month_files(spark, path) if m.month is None or m.month < open_from]
    chosen = [m for m in closed if sum(size < small_bytes for size in m.sizes) > 1]
    if not chosen:
        return []
    run = f"{path}-compaction/run-{number + 1:06d}"
    files = {m.month or "": max(1, sum(m.sizes) // (2 * small_bytes)) for m in chosen}
    firsts = dict(zip(files, accumulate(files.values(), initial=0)))
    of_month = lambda numbers: F.element_at(F.create_map(*(F.lit(x) for pair in numbers.items() for x in pair)), F.coalesce(MONTH, F.lit("")))
    task = of_month(firsts) + F.pmod(F.xxhash64(*schema.names), of_month(files))
    rows = read_export(spark, path, schema).filter(_of_months([m.month for m in chosen]))
    with unsorted_writes(spark, 2):  # each task writes one file
        rows.repartitionById(sum(files.values()), task.cast("int")).write.partitionBy(MONTH).parquet(f"{run}/merged")
    merged = []
    for month in chosen:
        name = f"{MONTH}={NO_MONTH if month.month is None else month.month}"
        if folders.exists(f"{run}/merged/{name}"):  # not so if its files hold no rows
            folders.rename(f"{path}/{name}", f"{run}/replaced/{name}")
            folders.rename(f"{run}/merged/{name}", f"{path}/{name}")
            merged.append(month)
    folders.mark(f"{run}/_DONE")
    return merged
