"""Where jobs write: the shared folder named by the session's ``spark.checkpoint.dir``.

On a cluster that folder is on shared storage that every executor and the
driver can reach, so tables written there survive the loss of any executor and
can be read back to cut lineage. On a cluster, a session without the setting is an
error; there is no way back to a machine-local folder.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
from functools import cache

from pyspark.sql import SparkSession


class MissingSharedFolderError(RuntimeError):
    """The session names no ``spark.checkpoint.dir``."""


@cache
def _local_folder(application: str) -> str:
    """A folder for one local session: all its tasks run on this machine."""
    return tempfile.mkdtemp(prefix=f"{application}-")


def shared_folder(spark: SparkSession) -> str:
    """The shared folder of this session, from ``spark.checkpoint.dir``.

    A session that runs on this machine alone and names none gets a temporary one.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None)
    if not folder and re.fullmatch(r"local(\[.*\])?", sc.master):
        folder = _local_folder(sc.applicationId)
    if not folder:
        raise MissingSharedFolderError(
            "set spark.checkpoint.dir to a shared folder (for example an object-store path) "
            "before running jobs that write tables"
        )
    return folder.rstrip("/")


def job_folder(spark: SparkSession, *parts: str) -> str:
    """``<shared folder>/wardledger/<parts...>``: a job's own output location."""
    return "/".join([shared_folder(spark), "wardledger", *parts])


def source_folder(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """A job's output location for one folder of tables, apart from those of other folders."""
    return job_folder(spark, *parts, hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12])
