"""Where jobs keep their durable outputs and checkpoints.

On a cluster, ``spark.checkpoint.dir`` names shared storage that every
executor can reach.  Jobs write their stage tables and checkpoints below it so
that a lost executor never takes data with it.  When the setting is absent in
a session on one machine, a folder below the SQL warehouse directory is used and
registered as the checkpoint directory; on a cluster that is an error.

Each run writes to a folder of its own (``new_dir``), so a result stays readable
after later runs.  The library never removes these folders; delete those of old
runs by their date when nothing reads them any more.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

WORK_DIR_CONF = "basketlens.work.dir"
_SUBDIR = "basketlens"


def _strip(path: str) -> str:
    return path.rstrip("/") if len(path) > 1 else path


def work_dir(spark: SparkSession) -> str:
    """Root folder for the outputs of the registered jobs.

    Order of preference: ``basketlens.work.dir``; ``spark.checkpoint.dir``;
    the warehouse directory.  The checkpoint directory of the session is set
    as a side effect when it is unset, so ``DataFrame.checkpoint`` works.
    """
    explicit = spark.conf.get(WORK_DIR_CONF, None)
    if explicit:
        root = _strip(explicit)
    else:
        ckpt = spark.conf.get("spark.checkpoint.dir", None)
        if ckpt:
            root = posixpath.join(_strip(ckpt), _SUBDIR)
        else:
            master = spark.sparkContext.master
            if not master.startswith("local") or master.startswith("local-cluster"):
                raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            root = posixpath.join(_strip(warehouse), _SUBDIR)
    ensure_checkpoint_dir(spark, posixpath.join(root, "_checkpoints"))
    return root


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> None:
    """Set the session's checkpoint directory to ``fallback`` only if unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(configured or fallback)


def dataset_tag(data_dir: str) -> str:
    """Short, stable folder name for the dataset read from ``data_dir``."""
    clean = data_dir.rstrip("/")
    base = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in posixpath.basename(clean))
    digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:8]
    return f"{base or 'data'}-{digest}"


def job_dir(spark: SparkSession, name: str, data_dir: str | None = None) -> str:
    """Stable output folder of one named job; reruns replace its contents.

    With ``data_dir`` the folder is specific to that dataset, so jobs over
    different datasets never overwrite or merge into each other's tables.
    """
    root = posixpath.join(work_dir(spark), name)
    return posixpath.join(root, dataset_tag(data_dir)) if data_dir else root


def new_dir(spark: SparkSession, name: str) -> str:
    """A folder for one run of the job ``name``, dated and never used before."""
    started = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return posixpath.join(work_dir(spark), name, f"{started}-{uuid.uuid4().hex[:12]}")
