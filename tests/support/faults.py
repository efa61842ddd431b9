"""Fault injection helpers that crash a job at a chosen step."""

from contextlib import AbstractContextManager
from itertools import count
from unittest.mock import patch


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def crash_in(target: type, method_name: str) -> AbstractContextManager:
    """Patch a method to raise :class:`SimulatedCrash` instead of running."""
    return patch.object(
        target, method_name, side_effect=SimulatedCrash(f"crashed in {method_name}")
    )


def crash_after(target: type, method_name: str, n_calls: int) -> AbstractContextManager:
    """Patch a method to raise :class:`SimulatedCrash` once it has completed ``n_calls`` calls."""
    original = getattr(target, method_name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == n_calls:
            raise SimulatedCrash(f"crashed after {method_name}")
        return result

    return patch.object(target, method_name, wrapper)
