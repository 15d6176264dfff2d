"""Lookup-table models with one row per context (a group, such as a genus), from coarse to fine.

Fitting is a single aggregation and prediction is one lookup join per context, so a model never has
to fit in memory, regardless of the number of taxa.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafledger.operators.joins import Lookup, resolve_foreign_keys
from leafledger.runtime import materialize

Contexts = Mapping[str, Sequence[str]]

OVERALL = "overall"
_HOLDOUT_INTERVAL = 5


def data_split(target: str) -> Column:
    """Assign each row a split: 'unlabeled' if the target is null, 'test' if held out, else 'train'."""
    return F.expr(f"""CASE WHEN {target} IS NULL THEN 'unlabeled'
                 WHEN source_row % {_HOLDOUT_INTERVAL} = 0 THEN 'test'
                 ELSE 'train' END""")


def _context_hash_expr(columns: Sequence[str]) -> str:
    all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in columns)
    return f"if({all_not_null}, xxhash64({', '.join(columns)}), NULL)"


def build_training_examples(
    df: DataFrame, contexts: Contexts, target: str
) -> DataFrame:
    """Unpivot each training row into one (``context``, ``code``, target) row per context it is in."""
    hash_exprs = {OVERALL: "0L"} | {
        name: _context_hash_expr(columns) for name, columns in contexts.items()
    }
    stack_args = ", ".join(f"'{name}', {expr}" for name, expr in hash_exprs.items())
    train_df = df.filter("data_split = 'train'")
    return train_df.selectExpr(
        f"stack({len(hash_exprs)}, {stack_args}) AS (context, code)", target
    ).dropna()


def with_estimates(
    df: DataFrame, model: DataFrame, contexts: Contexts, row_key: Sequence[str]
) -> DataFrame:
    """Add the model's ``estimate`` as one column per context, plus an ``overall`` column."""
    model = materialize(model, "model")
    keyed_df = df.withColumns(
        {
            f"_{name}": F.expr(_context_hash_expr(cols))
            for name, cols in contexts.items()
        }
    )
    lookups = [
        Lookup(
            model.filter(f"context = '{name}'").selectExpr(
                f"code AS _{name}", f"estimate AS {name}"
            ),
            [f"_{name}"],
        )
        for name in contexts
    ]
    overall = model.filter(f"context = '{OVERALL}'").select("estimate").scalar()
    return resolve_foreign_keys(keyed_df, lookups, row_key).withColumn(OVERALL, overall)
