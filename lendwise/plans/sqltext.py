"""Helpers that write DuckDB SQL text for the statements kept beside the jobs."""

from __future__ import annotations


def exact_round(num: str, den: str, places: int, scale: int = 0) -> str:
    """SQL for ``num / den`` rounded half away from zero with integer arithmetic."""
    n = f"(({num}) * {10 ** scale})::HUGEINT"
    d = f"(({den}) * {10 ** scale})::HUGEINT"
    return (
        f"(CASE WHEN {d} <> 0 THEN sign({n}) * sign({d}) * "
        f"((2 * abs({n}) * {10 ** places} + abs({d})) // (2 * abs({d})))::DOUBLE / {10 ** places} END)"
    )


def in_list(values) -> str:
    return "(" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + ")"
