"""Column-name clean-up."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame


def snake_case_names(names: list[str]) -> list[str]:
    """Lower-case names with words joined by single underscores, made unique with a numeric suffix."""
    out: list[str] = []
    seen: dict[str, int] = {}
    for name in names:
        s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name)
        s = re.sub(r"[^0-9a-zA-Z]+", "_", s).strip("_").lower() or "x"
        if s[0].isdigit():
            s = "x" + s
        if s in seen:
            seen[s] += 1
            s = f"{s}_{seen[s]}"
        else:
            seen[s] = 1
        out.append(s)
    return out


def clean_names(df: DataFrame) -> DataFrame:
    """Rename every column to unique snake case, keeping order and values."""
    return df.toDF(*snake_case_names(df.columns))
