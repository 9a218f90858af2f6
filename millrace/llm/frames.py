"""Carrying any columns through an operator that needs column names of its own."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def carried(columns: list[str]) -> tuple[list[Column], list[Column]]:
    """Expressions that give the columns neutral names, and those that restore them."""
    away = [F.col(f"`{name}`").alias(f"carried_{i}") for i, name in enumerate(columns)]
    return away, [F.col(f"carried_{i}").alias(name) for i, name in enumerate(columns)]
