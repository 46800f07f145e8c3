"""Run parameters shared by the jobs: sensor set and half-open time window."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class RunWindow:
    """Sensor set and zone-less half-open window ``[start, end)``.

    ``sensors`` of ``None`` means every sensor.
    """

    start: _dt.datetime
    end: _dt.datetime
    sensors: tuple[int, ...] | None = field(default=(15,))

    def validate(self) -> "RunWindow":
        if self.sensors is not None and len(self.sensors) == 0:
            raise ValueError("the sensor set is empty")
        if self.end <= self.start:
            raise ValueError(f"empty window: end {self.end} is not after start {self.start}")
        return self

    def minutes(self) -> list[_dt.datetime]:
        """Every minute that overlaps the window; the first and the last may lie in it in part only."""
        first = self.start.replace(second=0, microsecond=0)
        out = []
        m = first
        while m < self.end:
            out.append(m)
            m += _dt.timedelta(minutes=1)
        return out


# The single minute and sensor the rebuild selects by default.
DEFAULT_WINDOW = RunWindow(_dt.datetime(2026, 3, 2, 8, 2), _dt.datetime(2026, 3, 2, 8, 3), (15,))
# The whole capture span, every sensor.
SPAN_WINDOW = RunWindow(_dt.datetime(2026, 3, 2, 8, 0), _dt.datetime(2026, 3, 2, 10, 0), None)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep their durable intermediate tables and run folders below it.
    On a cluster the setting is required.  A local session without it (a
    single machine, as in tests) gets a fresh folder of its own, set once
    for the session.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; the rebuild needs a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="callweave-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def _local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def fresh_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the checkpoint root for one run's outputs."""
    root = _local_path(checkpoint_root(spark))
    return os.path.join(root, f"{label}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session.

    Jobs that run Python inside tasks (capture parsing and writing) call
    this first.  The package is zipped once per Spark application and sent
    with ``addPyFile``, so executors need no installation of their own.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    zip_path = os.path.join(tempfile.mkdtemp(prefix="callweave-pkg-"), "callweave.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zip_path)
    _SHIPPED.add(app)
