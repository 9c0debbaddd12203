"""Reference SQL of the jobs, one file per job named after it, for DuckDB over the
input tables registered as views. Tests compare each job with its SQL."""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def load(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
