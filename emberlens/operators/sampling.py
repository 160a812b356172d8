"""Top-k, exact seeded sampling and the exact stratified split.

Both are exact in size and reproducible whatever the partitioning or row order,
because rows are ordered by hashes of their content and a seed.

The split counts rows by group and hash prefix, finds the prefix at which each
group's quota runs out, and marks all other rows in a plain scan; only rows with
that one prefix are numbered. A sample gives every copy of a row a hash of its
own, so all rows have the same chance, and finds its limit in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlens.session import checkpoint_dir

# Bits of the hash that the histogram of a split resolves: at most 65,536 cells per group.
_PREFIX_BITS = 16
# Copies of one row are made in chunks of this many, spread over tasks.
_EXPAND_CHUNK = 1 << 16


def top_k(df: DataFrame, order: Sequence[Column], k: int, cols: Sequence[str] | None = None) -> DataFrame:
    """The first ``k`` rows in ``order`` (a total order breaks every tie)."""
    out = df.orderBy(*order).limit(k)
    return out.select(*cols) if cols else out


def head(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``key`` (NULL last): a stable preview."""
    return df.orderBy(F.asc_nulls_last(key)).limit(n)


def row_hashes(cols: Sequence[str], seed: int) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of the row content and the seed."""
    h1 = F.xxhash64(F.lit("order"), F.lit(seed), *[F.col(c) for c in cols])
    h2 = F.xxhash64(F.lit("tiebreak"), F.lit(seed), *[F.col(c) for c in cols])
    return h1, h2


def largest_remainder_quotas(counts: Mapping, total_quota: int) -> dict:
    """Share ``total_quota`` among groups in proportion to their counts.

    Each group gets floor(T * n_g / n); the remaining units go one each to the
    largest remainders, ties to the smaller group key.
    """
    n = sum(counts.values())
    if n == 0:
        return {g: 0 for g in counts}
    base = {g: (total_quota * c) // n for g, c in counts.items()}
    rest = total_quota - sum(base.values())
    order = sorted(counts, key=lambda g: (-((total_quota * counts[g]) % n), _sort_key(g)))
    for g in order[:rest]:
        base[g] += 1
    return base


def _sort_key(g):
    return (g is None, g)


def _group_eq(col: str, value) -> Column:
    return F.col(col).isNull() if value is None else F.col(col) == F.lit(value)


def expand_counts(df: DataFrame, count_col: str, index_col: str = "_copy") -> DataFrame:
    """One output row per unit of ``count_col``, numbered 1..count in ``index_col``.

    Counts are first cut into chunks that are spread over tasks, so no task
    makes all copies of a row that is repeated very often. The number of tasks is
    fixed, because the chunks are few and small until they are copied.
    """
    c = F.col(count_col).cast("long")
    chunks = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((c - 1) / _EXPAND_CHUNK))))
    chunks = chunks.repartition(3 * df.sparkSession.sparkContext.defaultParallelism, F.col("_chunk"), F.xxhash64(*df.columns))
    start, end = F.col("_chunk") * _EXPAND_CHUNK + 1, F.least(c, (F.col("_chunk") + 1) * _EXPAND_CHUNK)
    return chunks.withColumn(index_col, F.explode(F.sequence(start, end))).drop("_chunk")


def exact_hash_select(
    df: DataFrame,
    group_col: str,
    quotas: Mapping | Callable[[dict], Mapping],
    seed: int,
    flag_col: str = "selected",
) -> DataFrame:
    """Every row of ``df`` once, with ``flag_col`` true for exactly
    ``quotas[g]`` rows of each group ``g`` (groups not in ``quotas`` select 0).
    ``quotas`` may also be a function from the group row counts to the quotas.

    Which rows are selected depends only on the row content and ``seed``.
    Groups are few, such as class labels.
    """
    cols = list(df.columns)
    h1, h2 = row_hashes(cols, seed)
    keyed = df.withColumns({"_h1": h1, "_h2": h2}).withColumn("_cell", F.shiftright("_h1", 64 - _PREFIX_BITS))
    cells: dict = {}
    for g, cell, n in keyed.groupBy(group_col, "_cell").count().collect():
        cells.setdefault(g, {})[cell] = n
    totals = {g: sum(c.values()) for g, c in cells.items()}
    if callable(quotas):
        quotas = quotas(dict(totals))
    # Cells before the limit are selected whole; of the limit's own cell ``left`` rows are.
    limit, left = F.lit(1 << _PREFIX_BITS), F.lit(0)
    for g, n in totals.items():
        quota = int(quotas.get(g, 0))
        if not 0 <= quota <= n:
            raise ValueError(f"quota {quota} for group {g!r} is outside 0..{n}")
        for cell in sorted(cells[g]):
            if quota < cells[g][cell]:
                limit, left = F.when(_group_eq(group_col, g), cell).otherwise(limit), F.when(_group_eq(group_col, g), quota).otherwise(left)
                break
            quota -= cells[g][cell]
    marked = keyed.withColumns({"_limit": limit, "_left": left})
    sure = marked.where("_cell <> _limit").select(*cols, (F.col("_cell") < F.col("_limit")).alias(flag_col))
    edge = marked.where("_cell = _limit").groupBy(*cols, "_h1", "_h2", "_left").agg(F.count("*").alias("_w"))
    earlier = Window.partitionBy(group_col).orderBy("_h1", "_h2").rowsBetween(Window.unboundedPreceding, -1)
    edge = edge.withColumn("_take", F.col("_left") - F.coalesce(F.sum("_w").over(earlier), F.lit(0)))
    numbered = expand_counts(edge.select(*cols, "_w", "_take"), "_w")
    return sure.unionByName(numbered.select(*cols, (F.col("_copy") <= F.col("_take")).alias(flag_col)))


def stratified_split(
    df: DataFrame,
    label_col: str,
    test_size: float = 0.25,
    seed: int = 42,
    split_col: str = "split",
) -> DataFrame:
    """Every row once with ``split_col`` = 'train' or 'test'.

    The test set has exactly ceil(test_size * n) rows, shared among labels by
    largest remainder so each label keeps its proportion.
    """
    share = Fraction(str(test_size))

    def quotas(counts: dict) -> dict:
        """Test rows per label for the observed label counts."""
        n = sum(counts.values())
        total_test = -((-share.numerator * n) // share.denominator)  # ceil(share * n)
        return largest_remainder_quotas(counts, total_test)

    flagged = exact_hash_select(df, label_col, quotas, seed, flag_col="_test")
    return flagged.select(
        *df.columns, F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train")).alias(split_col)
    )


def dealt(df: DataFrame, n: int, order: Sequence[Column | str], hand_col: str = "fold") -> DataFrame:
    """Every row with ``hand_col`` from 1 to ``n``, dealt in turn to rows in ``order``.

    Rows are sorted over all tasks, and each task's first position comes from the row
    counts of the tasks before it, so no single task numbers them all. The sorted rows
    go to the checkpoint folder, because both steps must see the same order.
    """
    checkpoint_dir(df.sparkSession)
    place = F.monotonically_increasing_id()
    spread = df.orderBy(*order).select("*", F.shiftright(place, 33).alias("_task"), place.bitwiseAND(F.lit((1 << 33) - 1)).alias("_row")).checkpoint()
    start, offset = {}, 0
    for task, count in sorted(spread.groupBy("_task").count().collect()):
        start[task], offset = offset, (offset + count) % n
    starts = df.sparkSession.createDataFrame(list(start.items()), "_task long, _start long")
    return spread.join(F.broadcast(starts), "_task").select(*df.columns, ((F.col("_start") + F.col("_row")) % n + 1).cast("int").alias(hand_col))


def balanced_folds(df: DataFrame, key_col: str, label_col: str, n: int, seed: int = 42, fold_col: str = "fold") -> DataFrame:
    """Every row with a fold from 1 to ``n``; rows with one key share theirs, and rows
    without a key stand alone.

    Keys are dealt to the folds in the order of their row counts per label (0 or 1), so
    each fold gets about the same number of rows of both labels.
    """
    label = F.col(label_col)
    sizes = df.where(F.col(key_col).isNotNull()).groupBy(key_col).agg(F.sum(label.cast("long")).alias("_ones"), F.count(F.lit(1)).alias("_all"))
    keys = dealt(sizes, n, ["_ones", "_all", F.xxhash64(F.lit(seed), key_col), key_col], fold_col).select(key_col, fold_col)
    alone = df.where(F.col(key_col).isNull())
    single = dealt(alone, n, [label_col, *row_hashes(alone.columns, seed)], fold_col)
    return df.join(keys, key_col).select(*df.columns, fold_col).unionByName(single)


def sample_n(df: DataFrame, n: int, seed: int = 42, count_col: str | None = None) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, reproducible by ``seed``.

    Each copy of a repeated row is drawn on its own, with the same chance as any
    other row. A histogram of hash prefixes finds the prefix at which the sample is
    full; rows below it are filtered in place, and only that prefix's own rows are sorted.
    With ``count_col`` each row of ``df`` stands for that many equal rows.
    """
    cols = [c for c in df.columns if c != count_col]
    copies = expand_counts(df.groupBy(*cols).agg((F.sum(count_col) if count_col else F.count("*")).alias("_w")), "_w")
    h1, h2 = row_hashes([*cols, "_copy"], seed)
    keyed = copies.select(*cols, h1.alias("_h1"), h2.alias("_h2")).withColumn("_cell", F.shiftright("_h1", 64 - _PREFIX_BITS))
    limit, left = 1 << _PREFIX_BITS, n
    for cell, count in sorted(keyed.groupBy("_cell").count().collect()):
        if left < count:
            limit = cell
            break
        left -= count
    edge = keyed.where(F.col("_cell") == limit).orderBy("_h1", "_h2").limit(left)
    return keyed.where(F.col("_cell") < limit).unionByName(edge).select(*cols)
