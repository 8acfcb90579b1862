"""Fault injection that simulates a cluster failure at a chosen point in a job."""

import itertools
from contextlib import contextmanager

import pytest

from driftmap.sources.store import KeyedParquetStore


@contextmanager
def stopped_at_publication(number: int):
    """Inject a failure before publishing the ``number``-th completed write; expect the block to raise."""
    original_publish = KeyedParquetStore.publish
    attempts = itertools.count(1)

    def publish_or_fail(store, marker):
        if next(attempts) >= number:
            raise RuntimeError("stopped on purpose")
        original_publish(store, marker)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(KeyedParquetStore, "publish", publish_or_fail)
        yield
