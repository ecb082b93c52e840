"""Session-level helpers: where shared output goes and how jobs name their folders."""

from __future__ import annotations

import functools
import hashlib
import tempfile
import uuid
from collections.abc import Sequence
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Every job output that has to survive executor loss (committed tables, stream checkpoints,
    lineage cuts) lives below it. The setting is read from the session. Only a local-mode
    session without it gets a fresh temporary folder of its own (and Spark's checkpoint folder
    is pointed there); a cluster session without it is an error, since a machine-local folder
    would not be shared.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; writing jobs need a shared folder")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a new folder below the shared folder and read it back.

    This cuts the lineage, so a lost executor costs a read of the files. The rows are computed
    once, later steps read only the columns they need, and Spark knows the size of the files.
    """
    path = f"{shared_dir(df.sparkSession)}/tessera/{name}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@functools.cache
def code_digest() -> str:
    """A digest of the library's own source files: it changes with any line of code."""
    digest = hashlib.sha1()
    waiting = [resources.files("tessera")]
    while waiting:
        for item in sorted(waiting.pop().iterdir(), key=lambda i: i.name):
            if item.is_dir():
                waiting.append(item)
            elif item.name.endswith((".py", ".sql")):
                digest.update(item.name.encode() + item.read_bytes())
    return digest.hexdigest()


def table_state(spark: SparkSession, paths: Sequence[str]) -> str:
    """A short name for the files now at ``paths``: it changes with any path, size or time."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    facts = F.xxhash64("path", "length", F.col("modificationTime").cast("double"))
    return str(tuple(files.agg(F.count(F.lit(1)), F.bit_xor(facts), F.sum("length")).first()))


def output_dir(spark: SparkSession, job: str, root: str, *parameters: object, tables: Sequence[str] = ()) -> str:
    """The output folder of a batch job that reads ``tables`` below ``root``, or all files there.

    A job that was stopped, or that has finished, finds its folder again as long as the tables it
    reads, its parameters and the code of this library stay the same. Any change gives a new one.
    """
    paths = [f"{root.rstrip('/')}/{table}.parquet" for table in tables] or [root]
    return job_dir(spark, job, root, table_state(spark, paths), code_digest(), *parameters)


def job_dir(spark: SparkSession, job: str, *inputs: object) -> str:
    """A deterministic output folder for ``job`` run over ``inputs``.

    The same job over the same inputs and parameters maps to the same folder, so a rerun
    after a stop finds the result it committed before instead of writing a second one.
    """
    return f"{shared_dir(spark)}/tessera/{job}/{hashlib.sha1(repr(inputs).encode('utf-8')).hexdigest()[:16]}"
