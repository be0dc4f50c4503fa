"""MERGE as a DataFrame plan: update matched target rows that meet a
condition, insert unmatched source rows, keep everything else.

The target and source are full-outer joined on the merge keys (one shuffle on
the keys, or a broadcast of the source when Spark's size check allows). A
source key that occurs more than once and matches a target row is an
ambiguous merge and fails the job inside the plan (``raise_error``), rather
than silently updating a row twice. A source row that matches but fails the
update condition is neither an update nor an insert.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.sources.tables import FILE_COLUMN, ParquetTable

Expr = Callable[[Callable[[str], Column], Callable[[str], Column]], Column]


def merge_rows(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    update_when: Expr | None,
    update_set: Mapping[str, Expr],
    insert_values: Mapping[str, Expr],
    check_ambiguous: bool = True,
) -> DataFrame:
    """The target after the merge, with the target's columns.

    ``on`` names key columns present on both sides (NULL keys never match).
    Expressions are functions of two column getters ``t`` (target) and ``s``
    (source), e.g. ``lambda t, s: s("ts") > t("updated_at")``. Columns not in
    ``update_set`` keep their target value; columns not in ``insert_values``
    are NULL on inserted rows."""
    tcols = target.columns
    t_df = target.select(*[F.col(c).alias(f"__t_{c}") for c in tcols], F.lit(True).alias("__t"))
    s_df = source.select(*[F.col(c).alias(f"__s_{c}") for c in source.columns], F.lit(True).alias("__s"))
    if check_ambiguous:
        counts = source.groupBy(*on).agg(F.count(F.lit(1)).alias("__n"))
        s_df = s_df.join(
            counts.select(*[F.col(k).alias(f"__s_{k}") for k in on], "__n"), [f"__s_{k}" for k in on], "left"
        )

    def t(c: str) -> Column:
        return F.col(f"__t_{c}")

    def s(c: str) -> Column:
        return F.col(f"__s_{c}")

    cond = None
    for k in on:
        e = t(k) == s(k)
        cond = e if cond is None else (cond & e)
    j = t_df.join(s_df, cond, "full_outer")
    matched = F.col("__t").isNotNull() & F.col("__s").isNotNull()
    insert = F.col("__t").isNull()
    update = matched & (update_when(t, s) if update_when is not None else F.lit(True))
    if check_ambiguous:
        update = F.when(matched & (F.col("__n") > 1), F.raise_error(F.lit("ambiguous merge: a target row matches several source rows"))).otherwise(update)
    out = []
    for c in tcols:
        ins = insert_values[c](t, s) if c in insert_values else F.lit(None)
        upd = update_set[c](t, s) if c in update_set else t(c)
        out.append(F.when(insert, ins).when(update, upd).otherwise(t(c)).cast(target.schema[c].dataType).alias(c))
    return j.select(*out)


def replace_keys(table: ParquetTable, rows: DataFrame, key: str, layout: Callable[[DataFrame], DataFrame] = lambda df: df, properties: dict | None = None) -> None:
    """Put ``rows`` in the place of all stored rows with the same keys.

    ``rows`` is written once and published as the version's changes. Only stored files that hold one
    of its keys are written anew; the list of these files is all that passes through the driver.
    NULL is a key like others."""
    folder = table.write_changes(rows)
    new = table.spark.read.schema(rows.schema).parquet(f"{table.root}/{folder}")
    keys = new.select(F.col(key).alias("__key")).distinct()
    stored = table.read_with_files()
    same = F.col(key).eqNullSafe(F.col("__key"))
    files = [r[0] for r in stored.join(keys, same, "left_semi").select(FILE_COLUMN).distinct().collect()]
    kept = table.read_with_files().where(F.col(FILE_COLUMN).isin(files)).join(keys, same, "left_anti").drop(FILE_COLUMN)
    table.replace_files(files, layout(kept.unionByName(new)), folder, properties, "replace_keys")
