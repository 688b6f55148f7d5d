"""Registry of entry points: functions taking ``(spark, data_dir)`` that the CLI can run by name."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

EntryPoint = TypeVar("EntryPoint", bound=Callable)

_PACKAGES = ("models", "plans", "reports", "sources", "streaming")
_ENTRY_POINTS: dict[str, Callable] = {}


def entry_point(function: EntryPoint) -> EntryPoint:
    """Register a function under its own name. The first line of its docstring becomes its CLI help text."""
    _ENTRY_POINTS[function.__name__] = function
    return function


def get_entry_points() -> dict[str, Callable]:
    for package in _PACKAGES:
        for module in pkgutil.iter_modules(
            [str(Path(__file__).parent / package)], f"{__package__}.{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_ENTRY_POINTS.items()))
