"""Type-2 slowly changing history and the queries that read it.

A history holds one row per key version with ``__START_AT`` (the version's
sequence value) and ``__END_AT`` (the key's next sequence value, NULL for the
open version). Intervals are half-open.

Skew. A single key may hold a large share of all changes (one station that
republishes every few minutes). Nothing here puts a whole key into one task:
versions are ordered inside (key, time bucket) groups, whose size is bounded by
how often one key can change within a bucket, and only one row per
(key, bucket) crosses buckets, so the per-key step handles at most
span / bucket rows whatever the data volume. A bucket is a week by default:
versions that follow each other are mostly alike and take little room when
they move together, and few rows cross.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "__START_AT", "__END_AT"
_BUCKET, _NEXT, _PREV, _NB = "_bucket", "_next_seq", "_prev_seq", "_next_bucket_seq"
_WAS, _HAD = "_was", "_had"  # of a stored row: its end; of all rows with its key and start: the same


def _bucket(seq: str, unit: str) -> Column:
    return F.date_trunc(unit, F.col(seq))


def scd2(
    changes: DataFrame,
    keys: Sequence[str],
    sequence_by: str,
    columns: Sequence[str],
    *,
    dedupe: bool = True,
    bucket: str = "week",
) -> DataFrame:
    """Build type-2 history from change rows.

    Every distinct non-NULL sequence value of a key opens a version. Rows that
    share key and sequence collapse to one: identical rows trivially, differing
    rows to the greatest over the remaining listed columns in listed order
    (descending, NULLs last). Rows with a NULL sequence are dropped. The result
    depends only on the set of input rows, not on their order or batching.

    ``dedupe`` removes identical rows with a map-side combine first; turn it off
    when the input is already distinct. ``bucket`` is the time unit that bounds
    per-task work for hot keys.
    """
    rows = changes.where(F.col(sequence_by).isNotNull()).select(*columns)
    return _versions(rows, keys, sequence_by, columns, bucket, dedupe)


def _versions(
    rows: DataFrame, keys: Sequence[str], sequence_by: str, columns: Sequence[str], bucket: str = "week", dedupe: bool = False
) -> DataFrame:
    """Versions from rows with a sequence value; with a column ``_WAS``, see :func:`splice`, also ``_HAD``."""
    keys = list(keys)
    rest = [c for c in columns if c not in keys and c != sequence_by]
    more = [c for c in (_WAS,) if c in rows.columns]
    starts = rows.groupBy(*keys, _bucket(sequence_by, bucket).alias(_BUCKET)).agg(F.min(sequence_by).alias("_start"))
    rows = (rows.distinct() if dedupe else rows).withColumn(_BUCKET, _bucket(sequence_by, bucket))

    # One pass over (key, bucket): the first row of each sequence value wins, then
    # the next winner's sequence value closes the interval.
    w = Window.partitionBy(*keys, _BUCKET).orderBy(
        F.col(sequence_by).asc(), *[F.col(c).desc_nulls_last() for c in [*rest, *more]]
    )
    if more:
        same = Window.partitionBy(*keys, _BUCKET).orderBy(sequence_by).rangeBetween(Window.currentRow, Window.currentRow)
        rows, more = rows.withColumn(_HAD, F.max(_WAS).over(same)), [_WAS, _HAD]
    winners = (
        rows.withColumn(_PREV, F.lag(sequence_by).over(w))
        .where(F.col(_PREV).isNull() | (F.col(_PREV) != F.col(sequence_by)))
        .withColumn(_NEXT, F.lead(sequence_by).over(w))
        .drop(_PREV)
    )
    # Across buckets: each bucket's first sequence value closes the previous bucket's last version.
    next_bucket = starts.withColumn(
        _NB, F.lead("_start").over(Window.partitionBy(*keys).orderBy(_BUCKET))
    ).select(*keys, _BUCKET, _NB)
    return (
        winners.join(next_bucket, [*keys, _BUCKET], "left")
        .select(
            *columns,
            F.col(sequence_by).alias(START),
            F.coalesce(F.col(_NEXT), F.col(_NB)).alias(END),
            *more,
        )
    )


def splice(stored: DataFrame, changes: DataFrame, since: DataFrame, keys: Sequence[str], sequence_by: str, columns: Sequence[str]) -> DataFrame:
    """Work change rows into a stored history: the versions that this adds, changes or takes away.

    ``since`` has one row for each key of ``changes``: ``since``, its first new sequence value, and ``whole``,
    whether ``changes`` holds all of the key's rows, which then replace its stored versions. Only versions in effect
    at that value or later are read and built again; earlier ones cannot change.

    Returns the versions of the history that are new or end at another time, with the columns ``gone``, whether a
    stored version of this key and start makes way, ``gone_end``, the end that it had, ``added``, whether this version
    comes into the history, and ``replaced``, whether it differs from the stored one by more than its end. Versions of
    ``whole`` keys all make way and come anew. Stored and new rows meet in one pass, in which stored ones are marked.
    """
    recent = stored.join(since, list(keys)).where(F.col("whole") | F.col(END).isNull() | (F.col(END) > F.col("since")))
    was = F.struct(F.col(END).alias("end"))
    none = F.lit(None).cast("struct<end: timestamp>")
    rows = changes.where(F.col(sequence_by).isNotNull()).select(*columns, none.alias(_WAS))
    rows = rows.unionByName(recent.where(~F.col("whole")).select(*columns, was.alias(_WAS)))
    built = _versions(rows, keys, sequence_by, columns)
    built = built.where(F.col(_WAS).isNull() | ~F.col(f"{_WAS}.end").eqNullSafe(F.col(END))).select(
        *columns, START, END, F.col(_HAD).isNotNull().alias("gone"), F.col(f"{_HAD}.end").alias("gone_end"),
        F.lit(True).alias("added"), (F.col(_HAD).isNotNull() & F.col(_WAS).isNull()).alias("replaced"),
    )
    cleared = recent.where("whole").select(
        *columns, START, END, F.lit(True).alias("gone"), F.col(END).alias("gone_end"), F.lit(False).alias("added"), F.lit(True).alias("replaced")
    )
    return built.unionByName(cleared)


def in_effect_at(history: DataFrame, instant: Column) -> Column:
    """Predicate: the version is in effect at ``instant``."""
    return (F.col(START) <= instant) & (F.col(END).isNull() | (instant < F.col(END)))


def as_of(history: DataFrame, instant) -> DataFrame:
    """The versions in effect at one instant (at most one per key)."""
    t = F.lit(instant).cast("timestamp") if not isinstance(instant, Column) else instant
    return history.where(in_effect_at(history, t))


def current(history: DataFrame) -> DataFrame:
    """The open versions."""
    return history.where(F.col(END).isNull())


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Rows whose ``order_col`` equals the greatest of their key; all ties kept, NULLs never match.

    Expressed as an aggregate plus a semi join so partial aggregation runs map-side
    and a hot key is never gathered into one window.
    """
    keys = list(keys)
    maxima = df.groupBy(*keys).agg(F.max(order_col).alias(order_col))
    return df.join(maxima, [*keys, order_col], "left_semi")


def newest_per_key(df: DataFrame, keys: Sequence[str], order_col: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """One row per key: the greatest ``order_col``, then the greatest ``tiebreak`` columns (NULL lowest).

    A ``max_by`` over a struct: a hash aggregate with a map-side combine.
    """
    keys = list(keys)
    value_cols = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in (order_col, *tiebreak)])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*value_cols), ordering).alias("_row"))
        .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in value_cols])
        .select(*df.columns)
    )


def previous_in_key(
    history: DataFrame, keys: Sequence[str], value_cols: Sequence[str], order_col: str = START, bucket: str = "week"
) -> DataFrame:
    """Add ``prev_<c>`` for each value column: the value of the key's previous version.

    Uses the same (key, time bucket) split as :func:`scd2`, so a hot key is spread
    over many tasks; only each bucket's last row crosses to the next bucket.
    """
    keys = list(keys)
    b = _bucket(order_col, bucket)
    df = history.withColumn(_BUCKET, b)
    w = Window.partitionBy(*keys, _BUCKET).orderBy(order_col)
    for c in value_cols:
        df = df.withColumn(f"prev_{c}", F.lag(c).over(w))
    df = df.withColumn("_is_first", F.row_number().over(w) == 1)
    df = df.withColumn("_is_last", F.lead(order_col).over(w).isNull())
    # Last row of each bucket, carried to the key's next non-empty bucket.
    lasts = df.where("_is_last").select(*keys, _BUCKET, *[F.col(c).alias(f"_carry_{c}") for c in value_cols],
                                        F.lit(True).alias("_has_prev"))
    wk = Window.partitionBy(*keys).orderBy(_BUCKET)
    carried = lasts.select(
        *keys,
        F.lead(_BUCKET).over(wk).alias(_BUCKET),
        *[F.col(f"_carry_{c}") for c in value_cols],
        "_has_prev",
    ).where(F.col(_BUCKET).isNotNull())
    out = df.join(carried, [*keys, _BUCKET], "left")
    for c in value_cols:
        out = out.withColumn(f"prev_{c}", F.when(F.col("_is_first"), F.col(f"_carry_{c}")).otherwise(F.col(f"prev_{c}")))
    out = out.withColumn(
        "has_previous", F.when(F.col("_is_first"), F.coalesce(F.col("_has_prev"), F.lit(False))).otherwise(F.lit(True))
    )
    return out.drop(_BUCKET, "_is_first", "_is_last", "_has_prev", *[f"_carry_{c}" for c in value_cols])


def max_before(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, out: str, bucket: str = "day"
) -> DataFrame:
    """Add ``out``: the greatest ``value_col`` among the key's rows with a strictly smaller ``order_col``.

    Skew-safe like :func:`scd2`: a running maximum inside (key, time bucket) groups,
    plus the running maximum of whole earlier buckets, computed over one row per
    (key, bucket).
    """
    keys = list(keys)
    order_us = F.unix_micros(F.col(order_col))
    rows = df.withColumn(_BUCKET, F.date_trunc(bucket, F.col(order_col))).withColumn("_ord", order_us)
    w_in = Window.partitionBy(*keys, _BUCKET).orderBy("_ord").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_in_bucket", F.max(value_col).over(w_in))
    per_bucket = rows.groupBy(*keys, _BUCKET).agg(F.max(value_col).alias("_bucket_max"))
    w_key = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_bucket.select(*keys, _BUCKET, F.max("_bucket_max").over(w_key).alias("_earlier"))
    return (
        rows.join(earlier, [*keys, _BUCKET], "left")
        .withColumn(out, F.greatest("_in_bucket", "_earlier"))
        .drop(_BUCKET, "_ord", "_in_bucket", "_earlier")
    )
