"""Inject job failures immediately before or after a new table version is published."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import pytest

from barloom.sources.published import VersionedFolder, Version


@contextmanager
def _inject_failure(table: str, published: bool) -> Iterator[None]:
    """Fail the enclosed job when it publishes to ``table``, and assert that the failure occurs."""
    original_publish = VersionedFolder.publish

    def failing_publish(folder: VersionedFolder, version: Version) -> None:
        is_target = folder.path.endswith(f"/{table}") and version.partitions
        if published or not is_target:
            original_publish(folder, version)
        if is_target:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionedFolder, "publish", failing_publish)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


fail_before_publish = partial(_inject_failure, published=False)
fail_after_publish = partial(_inject_failure, published=True)
FAILURE_MODES = fail_before_publish, fail_after_publish
