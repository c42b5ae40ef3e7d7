"""Run parametrized test cases concurrently. On small data, each case only keeps one core busy with query planning."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

THREADS = 6


def submit_test_cases(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[str, Future]]:
    """Submit ``check`` to a thread pool with the parameters of each selected test that uses the calling fixture.

    Intended as a fixture body. Yields a mapping from each test's name to the future of its check.
    """
    tests = [test for test in request.session.items if test.module is request.module]
    pool = ThreadPoolExecutor(THREADS)
    yield {
        test.name: pool.submit(check, **test.callspec.params)
        for test in tests
        if request.fixturename in test.fixturenames
    }
    pool.shutdown(cancel_futures=True)
