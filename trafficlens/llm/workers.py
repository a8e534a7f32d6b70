"""What jobs need from the cluster: this library on its Python workers, and disks free of finished work."""

from __future__ import annotations

import contextlib
import tempfile
import zipfile
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import SparkSession

_PACKAGE = Path(__file__).resolve().parents[1]
_served: set[str] = set()


def share_code(spark: SparkSession) -> None:
    """Send the package's source to all present and later workers, once per application."""
    context = spark.sparkContext
    if context.applicationId in _served:
        return
    bundle = Path(tempfile.mkdtemp(prefix="code-")) / f"{_PACKAGE.name}.zip"
    with zipfile.ZipFile(bundle, "w") as out:
        for source in sorted(_PACKAGE.rglob("*.py")):
            out.write(source, source.relative_to(_PACKAGE.parent))
    context.addPyFile(str(bundle))
    _served.add(context.applicationId)


@contextlib.contextmanager
def shuffles_removed_early(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each query as soon as it ends, for loops that run many queries.

    Otherwise they stay until the driver happens to collect garbage. Results that
    are used again must have been written or checkpointed.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)
