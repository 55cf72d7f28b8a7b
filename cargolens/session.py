"""Session helpers: recommended settings, the shared work folder and Hadoop file access."""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for. Adaptive execution re-plans joins and
# coalesces shuffle partitions from runtime statistics; skew join splitting
# protects the heavy-hitter products and customers.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "cargolens", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings and the UI off."""
    builder = SparkSession.builder.master(master).appName(app_name).config("spark.ui.enabled", "false")
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder for written intermediate tables.

    This is the folder the cluster names in ``spark.checkpoint.dir``. Only a
    local-mode session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="cargolens-work-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


class HadoopFS:
    """Minimal Hadoop FileSystem access (works for local, HDFS and object stores)."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(self._conf)

    def _p(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._p(path)))

    def status(self, path: str) -> tuple[int, int]:
        st = self._fs.getFileStatus(self._p(path))
        if st.isDirectory():
            total, newest = 0, st.getModificationTime()
            for child in self._fs.listStatus(self._p(path)):
                total += child.getLen()
                newest = max(newest, child.getModificationTime())
            return int(total), int(newest)
        return int(st.getLen()), int(st.getModificationTime())

    def write_new(self, path: str, text: str) -> None:
        """Create a small text file atomically: write a uniquely named file, then rename it into place.

        Never replaces an existing file: publishing is done by adding new
        files, so nothing earlier runs wrote is ever removed.
        """
        tmp = self._p(f"{path}.{uuid.uuid4().hex}.tmp")
        out = self._fs.create(tmp, False)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        if not self._fs.rename(tmp, self._p(path)):
            raise RuntimeError(f"could not publish {path}")

    def read_text(self, path: str) -> str | None:
        if not self.exists(path):
            return None
        stream = self._fs.open(self._p(path))
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)

    def first_line(self, path: str) -> str:
        """The first line of a text file; the rest is not read."""
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(self._fs.open(self._p(path)), "UTF-8"))
        line = reader.readLine()
        reader.close()
        return line or ""

    def names(self, folder: str) -> list[str]:
        """Names of the entries of a folder (empty when it does not exist)."""
        if not self.exists(folder):
            return []
        return [st.getPath().getName() for st in self._fs.listStatus(self._p(folder))]

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._p(path))


def publish_marker(spark: SparkSession, folder: str, version: str) -> None:
    """Mark ``version`` as the current one of ``folder`` by adding a newer marker file."""
    stamp = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:6]}"
    HadoopFS(spark, folder).write_new(f"{folder}/_versions/{stamp}", version)


def current_marker(spark: SparkSession, folder: str) -> str | None:
    """The version named by the newest marker of ``folder``, or None."""
    fs = HadoopFS(spark, folder)
    markers = sorted(n for n in fs.names(f"{folder}/_versions") if not n.endswith(".tmp") and not n.startswith("."))
    if not markers:
        return None
    return (fs.read_text(f"{folder}/_versions/{markers[-1]}") or "").strip() or None
