"""Running the cases of a test module a few at a time, because each mostly waits for small jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def submit_selected_cases(
    request: pytest.FixtureRequest, run: Callable
) -> Iterator[dict[str, Future]]:
    """Call ``run`` with the parameters of each selected case, and give the futures by test name."""
    cases = [item for item in request.session.items if item.module is request.module]
    with ThreadPoolExecutor(4) as pool:
        yield {case.name: pool.submit(run, **case.callspec.params) for case in cases}
        pool.shutdown(cancel_futures=True)
