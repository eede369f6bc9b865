"""Fault injection helpers that simulate a job crashing at a chosen point."""

from itertools import count

import pytest


class InjectedFailure(Exception):
    pass


def inject_failure_at_call(
    monkeypatch: pytest.MonkeyPatch,
    target_class: type,
    method_name: str,
    call_number: int,
    after: bool = False,
) -> None:
    """Patch a method to raise `InjectedFailure` on call `call_number` (1-based).

    The failing call runs the original method first only if `after` is true.
    """
    original = getattr(target_class, method_name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != call_number:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise InjectedFailure(f"stopped at {method_name}")

    monkeypatch.setattr(target_class, method_name, wrapper)
