"""Slowly changing customer dimension (type 2) and its checks.

A version row is (key, tracked value, valid_from, valid_to, is_current) with
half-open validity [valid_from, valid_to); open versions end at
9999-12-31 00:00:00 UTC.

Joins here are always many-to-one against a table with one row per key
(latest update, per-key decision). Spark broadcasts that side when it is small
and otherwise shuffles both sides, and adaptive execution splits a hot key's
partition on the many side, since the one-row side can be copied to each split.
Per-key decisions only look at current rows, of which a key has one or two, so
a key with a long history never becomes one large group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.merge import merge_rows

#: Seconds from the epoch to 9999-12-31 00:00:00 UTC, the end of open versions.
OPEN_END_EPOCH_SECONDS = 253402214400

DIM_COLUMNS = ["Customer_ID", "Customer_Location", "valid_from", "valid_to", "is_current"]


def open_end() -> Column:
    """The open-ended validity bound as a timestamp literal (time-zone free)."""
    return F.timestamp_seconds(F.lit(OPEN_END_EPOCH_SECONDS))


def ts_literal(value: dt.datetime | str) -> Column:
    """A timestamp literal; naive datetimes and texts are read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(int(value.timestamp()) * 1_000_000 + value.microsecond))


def current_rows(dim: DataFrame) -> DataFrame:
    """Rows of the dimension with is_current = true (a key may have several)."""
    return dim.where(F.col("is_current"))


def versions_as_of(dim: DataFrame, at: dt.datetime | str, key: str = "Customer_ID", tracked: str = "Customer_Location") -> DataFrame:
    """Versions valid at an instant: valid_from <= t < valid_to, any flag."""
    t = ts_literal(at)
    return dim.where((F.col("valid_from") <= t) & (t < F.col("valid_to"))).select(key, tracked, "valid_from", "valid_to")


def differs(old: Column, new: Column, null_safe: bool = False) -> Column:
    """Is this a change? Exact text comparison. By default a NULL on either
    side is not a change; ``null_safe`` treats NULL as a value of its own."""
    if null_safe:
        return ~old.eqNullSafe(new)
    return old.isNotNull() & new.isNotNull() & (old != new)


def latest_update_per_key(
    updates: DataFrame,
    key: str = "Customer_ID",
    tracked: str = "Customer_Location",
    time_col: str = "update_ts",
    count_col: str | None = None,
) -> DataFrame:
    """Newest update per non-NULL key. Ties at the same instant are broken by
    the greater value (NULL lowest) so that reruns pick the same row. One hash
    partial aggregate per task before the shuffle: a hot key stays cheap."""
    aggs = [F.max(F.struct(F.col(time_col), F.col(tracked))).alias("__m")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = updates.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    cols = [F.col(key), F.col(f"__m.{tracked}").alias(tracked), F.col(f"__m.{time_col}").alias(time_col)]
    if count_col:
        cols.append(F.col(count_col))
    return out.select(*cols)


def compare_snapshot(
    updates: DataFrame,
    dim: DataFrame,
    key: str = "Customer_ID",
    tracked: str = "Customer_Location",
    time_col: str = "update_ts",
) -> DataFrame:
    """Pair every update with each current row of its key (matched = true);
    an update without one, a NULL key included, keeps one row with matched =
    false and no current value."""
    cur = current_rows(dim).select(
        F.col(key).alias("__k"), F.col(tracked).alias("current_location"), F.lit(True).alias("__matched")
    )
    return updates.join(cur, updates[key] == cur["__k"], "left").select(
        updates[key].alias(key),
        updates[tracked].alias("new_location"),
        F.col(time_col),
        F.col("current_location"),
        F.coalesce(F.col("__matched"), F.lit(False)).alias("matched"),
    )


def scd2_changes(compared: DataFrame, null_safe: bool = False) -> DataFrame:
    """Compared rows that need a new version: new keys, or a real change."""
    return compared.where(
        ~F.col("matched") | differs(F.col("current_location"), F.col("new_location"), null_safe)
    )


def scd2_stage(changes: DataFrame, key: str = "Customer_ID", time_col: str = "update_ts") -> DataFrame:
    """One row keyed by merge_key per change; a matched change also gets a copy
    with a NULL merge_key, so the merge both closes the old version (keyed row)
    and inserts the new one (unkeyed copy). One pass: explode of a one- or
    two-element array."""
    k = F.col(key)
    keys = F.when(F.col("matched"), F.array(k, F.lit(None).cast(changes.schema[key].dataType))).otherwise(F.array(k))
    return changes.select(
        F.explode(keys).alias("merge_key"),
        k.alias(key),
        F.col("new_location").alias("Customer_Location"),
        F.col(time_col),
        F.col(time_col).alias("valid_from"),
        open_end().alias("valid_to"),
        F.lit(True).alias("is_current"),
        F.when(F.col("matched"), k).alias("dim_customer_id"),
    )


def scd2_initial(
    latest: DataFrame,
    at: dt.datetime | str,
    key: str = "Customer_ID",
    tracked: str = "Customer_Location",
) -> DataFrame:
    """Open one current version per key from a one-row-per-key frame."""
    return latest.select(
        F.col(key), F.col(tracked), ts_literal(at).alias("valid_from"), open_end().alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def unknown_keys(versions: DataFrame, dim: DataFrame, key: str = "Customer_ID") -> DataFrame:
    """The rows of ``versions`` whose key has no row in ``dim``, open or closed; NULL is a key like others.

    The keys of ``dim`` are compared by a shuffle: stored in order they take so few bytes that Spark
    would broadcast millions of them."""
    known = dim.select(F.col(key).alias("__known")).distinct().hint("merge")
    return versions.join(known, F.col(key).eqNullSafe(F.col("__known")), "left_anti")


def scd2_decisions(
    dim: DataFrame,
    updates: DataFrame,
    null_safe: bool = False,
    key: str = "Customer_ID",
    tracked: str = "Customer_Location",
    time_col: str = "update_ts",
    keep_history: bool = False,
) -> DataFrame:
    """One row per key for which a version opens: its new value (``__new``), the time
    (``__ts``) and whether current versions close (``__closes``).

    NULL keys are skipped and only the latest update per key counts. With ``keep_history``, a key
    that has only closed versions opens one only if the update is not older than the last end."""
    latest = latest_update_per_key(updates, key, tracked, time_col).select(F.col(key), F.col(tracked).alias("__new"), F.col(time_col).alias("__ts"))
    known = (dim if keep_history else current_rows(dim)).select(key, tracked, "valid_from", "valid_to", "is_current")
    open_row = F.coalesce(F.col("is_current"), F.lit(False))
    per_key = (
        latest.join(known.hint("merge"), key, "left")
        .groupBy(key, "__new", "__ts")
        .agg(
            F.max(F.when(open_row, F.col("valid_from"))).alias("__cur_from"),
            F.max(open_row).alias("__has_cur"),
            F.max(open_row & differs(F.col(tracked), F.col("__new"), null_safe)).alias("__any_change"),
            F.max("valid_to").alias("__last_end"),
        )
    )
    closes = F.col("__has_cur") & (F.col("__ts") > F.col("__cur_from"))
    fits = F.coalesce(F.col("__ts") >= F.col("__last_end"), F.lit(True)) if keep_history else F.lit(True)
    opens = F.when(F.col("__has_cur"), closes & F.col("__any_change")).otherwise(fits)
    return per_key.where(opens).select(key, "__new", "__ts", closes.alias("__closes"))


def scd2_change_rows(
    dim: DataFrame,
    updates: DataFrame,
    null_safe: bool = False,
    key: str = "Customer_ID",
    tracked: str = "Customer_Location",
    time_col: str = "update_ts",
    keep_history: bool = False,
) -> DataFrame:
    """The rows by which a change batch alters a type-2 dimension, with ``change_type``.

    Each version that closes gives 'before' and 'after', each version that opens gives 'opened'; other
    columns of ``dim`` are kept on the 'before' row. The dimension without the 'before' rows,
    plus the others, is the new dimension."""
    decisions = scd2_decisions(dim, updates, null_safe, key, tracked, time_col, keep_history)
    more = [c for c in dim.columns if c not in (key, tracked, "valid_from", "valid_to", "is_current")]

    def row(kind: str, **values: Column) -> Column:
        extra = [(F.col(c) if kind == "before" else F.lit(None).cast(dim.schema[c].dataType)).alias(c) for c in more]
        own = [values.get(c, F.col(c)).cast(dim.schema[c].dataType).alias(c) for c in (key, tracked, "valid_from", "valid_to", "is_current")]
        return F.struct(F.lit(kind).alias("change_type"), *own, *extra)

    closing = current_rows(dim).join(decisions.where("__closes").hint("merge"), key).where(differs(F.col(tracked), F.col("__new"), null_safe))
    both = F.array(row("before"), row("after", valid_to=F.col("__ts"), is_current=F.lit(False)))
    closed = closing.select(F.explode(both).alias("row")).select("row.*")
    opened = row("opened", **{tracked: F.col("__new")}, valid_from=F.col("__ts"), valid_to=open_end(), is_current=F.lit(True))
    return closed.unionByName(decisions.select(opened.alias("row")).select("row.*"))


def scd2_apply(
    dim: DataFrame,
    updates: DataFrame,
    null_safe: bool = False,
    key: str = "Customer_ID",
    tracked: str = "Customer_Location",
    time_col: str = "update_ts",
    keep_history: bool = False,
) -> DataFrame:
    """Apply a change batch to a type-2 dimension; returns the whole new dimension.

    Rules: NULL keys are skipped; only the latest update per key counts; an
    update not later than the newest current version of its key is stale and
    ignored; a key without a current row opens a version; otherwise current
    rows whose value differs from the new one close at the update time, and if
    any closed one new version opens. Everything else is unchanged, so applying
    the same batch again changes nothing.
    """
    decisions = scd2_decisions(dim, updates, null_safe, key, tracked, time_col, keep_history)
    joined = dim.join(decisions.where("__closes").select(key, "__new", "__ts"), key, "left")
    close_now = F.col("is_current") & F.col("__ts").isNotNull() & differs(F.col(tracked), F.col("__new"), null_safe)
    kept = joined.select(
        F.col(key),
        F.col(tracked),
        F.col("valid_from"),
        F.when(close_now, F.col("__ts")).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(close_now, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
    )
    opened = decisions.select(
        F.col(key).cast(dim.schema[key].dataType).alias(key),
        F.col("__new").alias(tracked),
        F.col("__ts").alias("valid_from"),
        open_end().alias("valid_to"),
        F.lit(True).alias("is_current"),
    )
    return kept.unionByName(opened)


def timelines(points: DataFrame, key: str = "Customer_ID", tracked: str = "Customer_Location") -> DataFrame:
    """The history of every changed key, rebuilt from its starts and ends, whatever their order of arrival.

    ``points`` holds recorded versions (``recorded`` true, with ``at`` and ``until``) and reported changes
    (``recorded`` false, only ``at``). Each starts a version, which lasts until the next start or the
    furthest end of the recorded versions around it. At the same instant a recorded version
    wins. Touching versions with equal values become one. A change without a value counts only if
    nothing else is known of its key. Keys without a change that counts give no rows."""
    change = ~F.col("recorded")
    about = points.groupBy(key).agg(F.max("recorded").alias("known"), F.max(change & F.col(tracked).isNotNull()).alias("valued"), F.max(change).alias("changed"))
    about = about.where(F.col(key).isNotNull() & F.when(F.col("known"), F.col("valued")).otherwise(F.col("changed")))
    counts = F.when(F.col("recorded"), F.col("at") < F.col("until")).otherwise(F.col(tracked).isNotNull() | ~F.col("valued"))
    starts = points.join(about, key).where(counts).groupBy(key, "at").agg(F.max(F.struct("recorded", tracked))[tracked].alias(tracked), F.max("until").alias("until"))
    order = Window.partitionBy(key).orderBy("at")
    furthest = F.max("until").over(order.rowsBetween(Window.unboundedPreceding, 0))
    end = F.coalesce(F.least(F.lead("at").over(order), F.when(furthest > F.col("at"), furthest)), open_end())
    versions = starts.select(key, tracked, "at", end.alias("end"))
    goes_on = (F.lag("end").over(order) == F.col("at")) & F.lag(tracked).over(order).eqNullSafe(F.col(tracked))
    numbered = versions.withColumn("goes_on", F.coalesce(goes_on, F.lit(False))).withColumn("number", F.sum((~F.col("goes_on")).cast("int")).over(order))
    merged = numbered.groupBy(key, "number", tracked).agg(F.min("at").alias("valid_from"), F.max("end").alias("valid_to"))
    return merged.select(key, tracked, "valid_from", "valid_to", (F.col("valid_to") == open_end()).alias("is_current"))


def integrity_issues(dim: DataFrame, key: str = "Customer_ID") -> DataFrame:
    """One row per (key, issue) that holds, with the key's version count.

    Issues: no_current, many_current, bad_interval (valid_to <= valid_from),
    overlap (two non-empty intervals share an instant), gap (an instant from one
    row's end on and before another row's start lies in no interval) and
    flag_mismatch (flag and end disagree).
    """
    end = open_end()
    begins, ends, nonempty = F.col("valid_from"), F.col("valid_to"), F.col("valid_to") > F.col("valid_from")
    earlier = Window.partitionBy(key).orderBy("valid_from", "valid_to").rowsBetween(Window.unboundedPreceding, -1)
    rows = dim.select(key, "valid_from", "valid_to", "is_current").withColumn("overlap", nonempty & (F.max(F.when(nonempty, ends)).over(earlier) > begins))
    # One sweep over the starts and ends of a key. An end opens a gap if no interval that has
    # started reaches beyond it and a start of another row is still to come.
    both = F.array(F.struct(begins.alias("at"), F.lit(True).alias("starts")), F.struct(ends.alias("at"), F.lit(False).alias("starts")))
    events = rows.withColumn("event", F.explode(both)).select("*", "event.at", "event.starts")
    reached = Window.partitionBy(key).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    begun, all_rows = F.count_if("starts").over(reached), F.count_if("starts").over(Window.partitionBy(key))
    covered = F.coalesce(F.max(F.when(F.col("starts") & nonempty, ends)).over(reached) > F.col("at"), F.lit(False))
    to_come = all_rows - begun - (begins > F.col("at")).cast("int")
    swept = events.withColumn("gap", ~F.col("starts") & ~covered & (to_come > 0))
    flags = swept.groupBy(key).agg(
        F.count_if("starts").alias("versions"),
        F.count_if(F.col("starts") & F.col("is_current")).alias("__n_cur"),
        F.max(~nonempty).alias("bad_interval"),
        F.max("overlap").alias("overlap"),
        F.max("gap").alias("gap"),
        F.max(F.col("is_current") != (ends == end)).alias("flag_mismatch"),
    )
    issues = F.array(
        F.when(F.col("__n_cur") == 0, F.lit("no_current")),
        F.when(F.col("__n_cur") > 1, F.lit("many_current")),
        F.when(F.col("bad_interval"), F.lit("bad_interval")),
        F.when(F.coalesce(F.col("overlap"), F.lit(False)), F.lit("overlap")),
        F.when(F.col("gap"), F.lit("gap")),
        F.when(F.col("flag_mismatch"), F.lit("flag_mismatch")),
    )
    return (
        flags.select(key, F.explode(F.array_compact(issues)).alias("issue"), F.col("versions").cast("long").alias("versions"))
    )


def transitions(dim: DataFrame, key: str = "Customer_ID", tracked: str = "Customer_Location") -> DataFrame:
    """Moves between consecutive versions (a.valid_to = b.valid_from) per
    (from, to) value pair: move count and distinct keys. A row is never paired with
    itself; repeated rows are rows of their own. The self-join is an
    equi-join on (key, instant), which is nearly unique, so a key with a long
    history does not make one big join group."""
    a = dim.select(F.col(key).alias("__k"), F.col(tracked).alias("from_location"), F.col("valid_to").alias("__t"))
    b = dim.select(F.col(key).alias("__k"), F.col(tracked).alias("to_location"), F.col("valid_from").alias("__t"))
    pairs = a.join(b, ["__k", "__t"]).where(F.col("__k").isNotNull())
    # The join also pairs each row of no length with itself.
    itself = dim.where("valid_to = valid_from").select(F.col(key).alias("__k"), F.col(tracked).alias("from_location"), F.col(tracked).alias("to_location"), F.lit(-1).alias("__n"))
    counted = pairs.select("__k", "from_location", "to_location", F.lit(1).alias("__n")).unionByName(itself.where(F.col("__k").isNotNull()))
    per_key = counted.groupBy("from_location", "to_location", "__k").agg(F.sum("__n").alias("__n")).where("__n > 0")
    return per_key.groupBy("from_location", "to_location").agg(
        F.sum("__n").cast("long").alias("moves"), F.count(F.lit(1)).cast("long").alias("customers")
    )


def scd1_upsert(
    target: DataFrame,
    updates: DataFrame,
    key: str = "Customer_ID",
    tracked: str = "Customer_Location",
    time_col: str = "update_ts",
) -> DataFrame:
    """Type-1 upsert of the newest update per key into a one-row-per-key table
    (key, value, updated_at): a later update replaces the row, an unknown key
    is inserted, everything else stays. A MERGE with one source row per key."""
    latest = latest_update_per_key(updates, key, tracked, time_col)
    return merge_rows(
        target,
        latest,
        on=[key],
        update_when=lambda t, s: s(time_col) > t("updated_at"),
        update_set={tracked: lambda t, s: s(tracked), "updated_at": lambda t, s: s(time_col)},
        insert_values={
            key: lambda t, s: s(key),
            tracked: lambda t, s: s(tracked),
            "updated_at": lambda t, s: s(time_col),
        },
    )


def scd1_start(dim: DataFrame, key: str = "Customer_ID", tracked: str = "Customer_Location") -> DataFrame:
    """One row per key from its newest current version: (key, value, updated_at)."""
    agg = current_rows(dim).groupBy(key).agg(F.max(F.struct("valid_from", tracked)).alias("__m"))
    return agg.select(key, F.col(f"__m.{tracked}").alias(tracked), F.col("__m.valid_from").alias("updated_at"))
