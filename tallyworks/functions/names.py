"""Column-name cleaning: normalisation and making names unique.

The same rules exist in two forms: on a DataFrame's own column names (schema metadata, handled on the
driver) and on an ``array<string>`` column of header names (evaluated on executors).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(name: str) -> str:
    """In order: lower-case, space to ``_``, delete ``_x0020_``, ``-`` to ``_``, strip outer ``_``."""
    out = name.lower().replace(" ", "_").replace("_x0020_", "").replace("-", "_")
    return out.strip("_")


def dedupe_names(names: list[str]) -> list[str]:
    """Left to right, a name already used becomes ``name_k`` with the smallest unused ``k >= 1``."""
    used: set[str] = set()
    out: list[str] = []
    for name in names:
        candidate = name
        k = 1
        while candidate in used:
            candidate = f"{name}_{k}"
            k += 1
        used.add(candidate)
        out.append(candidate)
    return out


def normalize_name_col(col: Column) -> Column:
    """:func:`normalize_name` as a column expression."""
    step = F.lower(col)
    step = F.replace(step, F.lit(" "), F.lit("_"))
    step = F.replace(step, F.lit("_x0020_"), F.lit(""))
    step = F.replace(step, F.lit("-"), F.lit("_"))
    return F.regexp_replace(step, r"^_+|_+$", "")


def dedupe_names_col(names: Column) -> Column:
    """:func:`dedupe_names` over an ``array<string>`` column, as a fold on executors.

    At most ``size(acc) + 1`` suffixes can be taken, so that many candidates always hold a free one.
    """
    empty = F.array().cast("array<string>")

    def step(acc: Column, name: Column) -> Column:
        free_k = F.filter(
            F.sequence(F.lit(1), F.size(acc) + 1),
            lambda k: ~F.array_contains(acc, F.concat(name, F.lit("_"), k.cast("string"))),
        )[0]
        chosen = F.when(~F.array_contains(acc, name), name).otherwise(
            F.concat(name, F.lit("_"), free_k.cast("string")))
        return F.array_append(acc, chosen)

    return F.aggregate(names, empty, step)
