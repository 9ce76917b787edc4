"""Fault injection that crashes a job after it writes its rows but before it commits them."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from aquatally.sources import folders


class SimulatedCrash(Exception):
    """Injected failure that simulates a killed job."""


@contextmanager
def stopping_before_commit(table_name: str) -> Iterator[None]:
    """Fail every commit to the versioned table whose directory is named ``table_name``."""
    create_empty_file = folders.create_empty_file

    def fail_on_commit(spark, path: str) -> None:
        if f"/{table_name}/commits/" in path:
            raise SimulatedCrash(path)
        create_empty_file(spark, path)

    with mock.patch.object(folders, "create_empty_file", fail_on_commit):
        yield
