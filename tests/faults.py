"""Fault injection for failing a job at a chosen point."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pytest

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopping(
    owner: type,
    method: str,
    at_call: int = 1,
    after: Callable | None = None,
    lasting: bool = False,
) -> Iterator[None]:
    """Inject a failure on call number `at_call` of a method and assert that the block raises it.

    `after` runs instead of the method before raising. If `lasting` is set, later calls fail too.
    """
    original_method = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        call_number = next(call_counter)
        if call_number < at_call or (call_number > at_call and not lasting):
            return original_method(*args, **kwargs)
        if after:
            after(*args, **kwargs)
        raise OSError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(owner, method, inject_failure)
        yield
