"""Fault injection helpers for simulating a job crash at a chosen step."""

from unittest import mock


class Stop(Exception):
    """Raised to simulate a job crash."""


def raise_after_call(target, method_name, when=lambda *args: True):
    """Return a context manager that patches a method to run normally, then raise ``Stop`` if ``when(*args)`` is true."""
    original = getattr(target, method_name)

    def wrapper(self, *args):
        result = original(self, *args)
        if when(*args):
            raise Stop
        return result

    return mock.patch.object(target, method_name, wrapper)
