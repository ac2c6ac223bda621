"""Session helpers: where to cut lineage and keep job state.

Iterative jobs (PageRank, distance rounds) cut their lineage by writing to the
shared checkpoint folder that the cluster names in ``spark.checkpoint.dir``.
The folder is read from the session. Only a local session that has none gets
a fresh private folder, so tests and laptops work without setup.
"""

from __future__ import annotations

import json
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master.startswith("local") and not master.startswith("local-cluster")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only when unset.

    On a cluster an unset folder is an error: a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not conf:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a shared folder "
                "(HDFS, S3, ...) so iterative jobs can cut lineage"
            )
        conf = tempfile.mkdtemp(prefix="graphwright-ckpt-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return it.

    The plan of the result starts at the written data, so loops do not grow
    their plans round after round, and a lost executor does not force a
    recomputation from the first round.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop-compatible file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` ([] when it is absent)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file (job parameters, pointers) to ``path``."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_small_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def rows_identity(df: DataFrame) -> tuple[int, str]:
    """Row count of ``df`` and a digest of its rows that doesn't depend on their order."""
    digest = F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)"))
    count, total = df.agg(F.count(F.lit(1)), digest).first()
    return count, f"{count}:{total or 0}"


def claim_state(spark: SparkSession, state_dir: str, run: dict) -> None:
    """Mark ``state_dir`` as holding the rounds of ``run``, or fail if it holds another run's.

    ``run`` names all that decides what a round holds: the input's identity and
    the parameters.
    """
    marker = f"{state_dir}/params.json"
    saved = read_small_text(spark, marker)
    if saved is None:
        write_small_text(spark, marker, json.dumps(run, sort_keys=True))
    elif json.loads(saved) != run:
        raise ValueError(f"{state_dir} holds state of another run: {saved} != {run}")


def commit_attempt(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as a new attempt of the unit ``name`` under ``root``; return its path.

    Every attempt gets a fresh folder and, once fully written, a fresh commit
    marker ``_commits/<name>@<attempt>``. Nothing is overwritten or removed,
    so a rerun or a replayed batch never touches output of an earlier run; a
    half-written attempt simply has no marker.
    """
    attempt = f"{name}.attempt-{uuid.uuid4().hex[:12]}"
    path = f"{root.rstrip('/')}/{attempt}"
    df.write.mode("error").parquet(path)
    write_small_text(df.sparkSession, f"{root.rstrip('/')}/_commits/{name}@{attempt}", "")
    return path


def committed_units(spark: SparkSession, root: str) -> dict[str, str]:
    """``{unit name: path of its committed attempt}`` under ``root``.

    Attempts of one unit hold the same data; the last marker in name order is
    used.
    """
    found: dict[str, str] = {}
    for marker in sorted(list_names(spark, f"{root.rstrip('/')}/_commits")):
        if "@" in marker:
            name, attempt = marker.split("@", 1)
            found[name] = f"{root.rstrip('/')}/{attempt}"
    return found
