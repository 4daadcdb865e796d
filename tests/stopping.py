"""Fault injection for simulating a job crash at a chosen step."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from seatkeeper.sources.files import Location

_MESSAGE = "stopped by the test"


@contextmanager
def stopped_before(path_part: str) -> Iterator[None]:
    """Inject and expect a failure just before publishing to a path that contains `path_part`."""
    original_move_to = Location.move_to

    def move_or_raise(source: Location, target: Location) -> None:
        if path_part in target.path.rpartition("/output")[2]:
            raise RuntimeError(_MESSAGE)
        original_move_to(source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_MESSAGE
    ):
        patch.setattr(Location, "move_to", move_or_raise)
        yield
