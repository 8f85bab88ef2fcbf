"""Join strategies sized for skewed, growing inputs.

Two shapes occur in the preparation job:

* a many-to-many left join on a school code where one placeholder code (and
  the null code) can carry a large share of all rows on both sides, and
* a many-to-one lookup of a small aggregated table.

For the first, the right side is pre-aggregated to distinct (key, values)
with a multiplicity, hot keys are found with a map-side-combined count, and
left rows of a hot key are spread over salt buckets (as many as the key's
row count needs, about two million rows each) while the matching right rows
are replicated to every bucket of their key.  Each left row still meets each of its
right rows exactly once, so the result is the exact join, but no single task
receives the whole hot key.  For the second, the lookup is broadcast only
after its row count has been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows per key above which a key is treated as hot and salted.
HOT_KEY_ROWS = 1_000_000
# A hot key is spread over about (its rows / ROWS_PER_BUCKET) salt buckets,
# at least MIN_SALT_BUCKETS.
ROWS_PER_BUCKET = 2_000_000
MIN_SALT_BUCKETS = 8
# Lookups up to this many rows are broadcast to every task.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       upper_bound: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it provably holds at most ``max_rows`` rows.

    ``upper_bound`` is a known bound on the rows of ``df`` (an aggregate has
    no more rows than its input, whose count a Parquet footer gives for
    free); when it is within ``max_rows`` no job runs.  Otherwise the rows
    are counted with a ``limit`` so the count stops early on a large input;
    above the bound the frame is returned unchanged and Spark picks a
    shuffle join.
    """
    if upper_bound is not None and upper_bound <= max_rows:
        return F.broadcast(df)
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def hot_keys(df: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS,
             source_rows: int | None = None) -> list[tuple]:
    """(key, rows) of the keys of ``df`` holding at least ``min_rows`` rows (null included).

    The count per key is partially aggregated before the shuffle, so only
    one row per key and partition moves; there are at most
    ``rows / min_rows`` hot keys, which return to the driver.  When ``source_rows`` (an upper bound on the rows
    of ``df``, such as the row count in a Parquet footer) is below
    ``min_rows``, no key can be hot and the scan is skipped.
    """
    if source_rows is not None and source_rows < min_rows:
        return []
    rows = (df.groupBy(key).count().where(F.col("count") >= min_rows).collect())
    return [(r[key], r["count"]) for r in rows]


def salt_buckets(rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Salt buckets for a hot key of ``rows`` rows."""
    return int(max(MIN_SALT_BUCKETS, -(-rows // rows_per_bucket)))


def null_safe_left_join(left: DataFrame, right: DataFrame, key: str, right_cols: list[str],
                        *, hot_key_rows: int = HOT_KEY_ROWS, rows_per_bucket: int = ROWS_PER_BUCKET,
                        left_rows_bound: int | None = None) -> DataFrame:
    """Left outer join where a null key matches a null key, one row per match.

    Output: every ``left`` column plus ``right_cols``; a left row with no
    match appears once with nulls in ``right_cols``.  ``left_rows_bound``
    lets the caller skip hot-key detection for inputs too small to hold one.
    """
    mult = "__mult"
    salt = "__salt"
    rkey = "__rkey"
    right_agg = (right.select(F.col(key).alias(rkey), *right_cols)
                      .groupBy(rkey, *right_cols).agg(F.count(F.lit(1)).alias(mult)))

    heavy = hot_keys(left, key, hot_key_rows, left_rows_bound)
    if heavy:
        # buckets per hot key, sized by the key's measured row count
        lk, rk = F.col(key), F.col(rkey)
        sized = [(k, salt_buckets(n, rows_per_bucket)) for k, n in heavy]
        by_key = {k: b for k, b in sized if k is not None}
        null_buckets = next((b for k, b in sized if k is None), None)

        def buckets_of(c: F.Column) -> F.Column:
            found = F.lit(None).cast("int")
            if by_key:
                table = F.create_map(*[F.lit(x) for k, b in by_key.items() for x in (k, b)])
                found = F.when(c.isNotNull(), F.element_at(table, c))
            if null_buckets is not None:
                found = F.when(c.isNull(), F.lit(null_buckets)).otherwise(found)
            return F.coalesce(found, F.lit(1)).cast("int")

        # Salt by the row's place in the scan: equal rows, too, spread evenly.
        left_s = left.withColumn(
            salt, F.pmod(F.xxhash64(F.monotonically_increasing_id()), buckets_of(lk).cast("long")).cast("int"))
        right_s = right_agg.withColumn(
            salt, F.explode(F.sequence(F.lit(0), buckets_of(rk) - F.lit(1))))
        cond = (left_s[key].eqNullSafe(right_s[rkey])) & (left_s[salt] == right_s[salt])
        joined = left_s.join(right_s, cond, "left").drop(salt)
    else:
        joined = left.join(right_agg, left[key].eqNullSafe(right_agg[rkey]), "left")

    expanded = joined.withColumn(mult, F.explode_outer(F.sequence(F.lit(1), F.col(mult))))
    return expanded.select(*left.columns, *right_cols)
