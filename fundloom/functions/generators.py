"""Generator expressions that produce rows. Each can be used once per ``select``."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_named_values(
    values: Mapping[str, Column], name_col: str, value_col: str
) -> Column:
    """Explode a mapping into one row per entry, with its key in ``name_col`` and its expression in ``value_col``."""
    return F.inline(
        F.array(
            *[
                F.struct(F.lit(k).alias(name_col), v.alias(value_col))
                for k, v in values.items()
            ]
        )
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so the optimiser cannot inline it into every filter and projection that uses it."""
    return F.explode(F.array(expr))
