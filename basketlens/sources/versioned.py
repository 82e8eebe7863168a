"""A table kept as numbered, immutable versions in one folder.

Each commit writes ``<path>/v=<n>`` completely (Spark's commit protocol marks
it with ``_SUCCESS``) and readers take the highest committed version.  A new
version never overwrites the one it was computed from, so an upsert can read
the current table and write the next one in the same job, and a commit
stopped half-way leaves the previous version in place.  Committing under an
explicit version number (e.g. a streaming batch id) is idempotent: replaying
that batch rewrites the same version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm, root.getFileSystem(conf), root

    def versions(self) -> list[int]:
        """Committed version numbers, ascending."""
        jvm, fs, root = self._fs()
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if not name.startswith("v=") or not name[2:].isdigit():
                continue
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[2:]))
        return sorted(out)

    def version_path(self, version: int) -> str:
        return f"{self.path}/v={version}"

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def current(self) -> DataFrame | None:
        v = self.current_version()
        return None if v is None else self.spark.read.parquet(self.version_path(v))

    def before(self, version: int) -> DataFrame | None:
        """The latest committed version below ``version``."""
        older = [v for v in self.versions() if v < version]
        return self.spark.read.parquet(self.version_path(older[-1])) if older else None

    def commit(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as ``version`` (default: next number) and read it back."""
        if version is None:
            cur = self.current_version()
            version = 0 if cur is None else cur + 1
        path = self.version_path(version)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)
