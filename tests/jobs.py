"""Finding a job function by name among the plan modules."""

from __future__ import annotations

import importlib

MODULES = ["actions", "orders", "cdc", "profiles", "payments", "commands", "markets", "operations", "products",
           "sinks", "services", "state", "texts", "customers"]


def find_job(name: str):
    for m in MODULES:
        try:
            mod = importlib.import_module(f"eventide.plans.{m}")
        except ModuleNotFoundError:
            continue
        f = getattr(mod, name, None)
        if callable(f):
            return f
    raise KeyError(name)
