"""Autouse fixture checking that corpus operators do not need millwright on the executors."""

import io
import pickle

import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer


class _BareExecutor(pickle.Unpickler):
    def find_class(self, module: str, name: str) -> object:
        assert not module.startswith(
            "millwright"
        ), f"a task would have to import {module}.{name}"
        # Stub out broadcasts: only a real worker can resolve a broadcast ID to its value.
        return (
            int if module == Broadcast.__module__ else super().find_class(module, name)
        )


@pytest.fixture(autouse=True)
def executors_without_the_package(monkeypatch):
    """Fail if a task cannot be unpickled on an executor without the library installed."""
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer: CloudPickleSerializer, command: object) -> bytes:
        pickled = original_dumps(serializer, command)
        _BareExecutor(io.BytesIO(pickled)).load()
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)
