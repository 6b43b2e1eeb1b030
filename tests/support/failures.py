"""Inject failures at publish boundaries to test job recovery."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tallyhour import Store


@contextmanager
def fail_at_publish(number: int = 1, *, after: bool = False) -> Iterator[None]:
    """Inject a failure just before or just after the job's ``number``-th publish, and assert that it is raised."""
    original_publish, calls = Store.publish, []

    def publish_with_failure(store: Store, **progress) -> None:
        calls.append(store)
        if len(calls) < number or after:
            original_publish(store, **progress)
        if len(calls) == number:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Store, "publish", publish_with_failure)
        yield
