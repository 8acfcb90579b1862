"""Test helpers that expose local directories through URIs only Spark can open."""

import uuid
from pathlib import Path

import pytest

from driftmap.sources import file_tasks


def get_viewfs_uri(spark, local_dir: Path) -> str:
    """Mount a local directory on ``viewfs`` and return its URI."""
    mount_table = f"mount{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", local_dir.as_uri()
    )
    return f"viewfs://{mount_table}/data"


def disable_pyarrow_access(monkeypatch: pytest.MonkeyPatch) -> None:
    """Simulate PyArrow being unable to open any URI, as when only Spark has credentials."""
    monkeypatch.setattr(file_tasks, "can_open", lambda uri: False)
