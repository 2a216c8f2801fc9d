"""Running totals over long ordered groups without putting a whole group in one task.

A window ``partitionBy(group).orderBy(pos)`` sends every row of a group to one task, which is
fatal when one group (one file, one stored result) holds a large share of the table. Here the
order is cut into fixed-width chunks: each chunk is summed on its own, the chunk totals (a few
rows per group) are turned into offsets, and each row adds its offset to a window that only
spans its chunk. Work per task is bounded by the chunk width, whatever the group size. Rows are dealt out by group
and chunk explicitly: a window accepts rows that lie together by group alone, as an earlier join may have left them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pointmap.session import materialize

DEFAULT_CHUNK = 1 << 16


def chunk_of(pos_col: str, chunk: int) -> Column:
    return F.floor(F.col(pos_col) / F.lit(chunk)).cast("long")


def join_group_facts(df: DataFrame, facts: DataFrame, group_col: str, pos_col: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Inner join of long groups with ``facts`` (one row per group) on group and chunk.

    A join on the group alone would bring all rows of a long group to one task where ``facts`` is too large to
    broadcast. Here the facts are copied to the group's chunks, and each chunk meets its own copy. The copies are written
    first: Spark then knows their size before it plans the join, and leaves ``df`` where it is unless there are very many.
    """
    keyed = df.withColumn("_chunk", chunk_of(pos_col, chunk))
    chunks = materialize(keyed.select(group_col, "_chunk").distinct().join(facts, group_col))
    return keyed.join(chunks, [group_col, "_chunk"]).drop("_chunk")


def running_sum(df: DataFrame, group_cols: list[str], pos_col: str, value: Column, out_col: str,
                chunk: int = DEFAULT_CHUNK, inclusive: bool = True) -> DataFrame:
    """Add ``out_col``: the sum of ``value`` over rows of the same group with a smaller ``pos_col``
    (and the row itself when ``inclusive``). ``pos_col`` must be an integer column; rows with
    equal positions are summed in no particular order.
    """
    chunk_col = "_chunk"
    v = "_val"
    base = df.withColumn(chunk_col, chunk_of(pos_col, chunk)).withColumn(v, value).repartition(*group_cols, chunk_col)
    totals = base.groupBy(*group_cols, chunk_col).agg(F.sum(v).alias("_chunk_total"))
    wc = Window.partitionBy(*group_cols).orderBy(chunk_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_chunk_total").over(wc), F.lit(0))).drop("_chunk_total")
    end = Window.currentRow if inclusive else -1
    wr = Window.partitionBy(*group_cols, chunk_col).orderBy(pos_col).rowsBetween(Window.unboundedPreceding, end)
    local = base.withColumn("_local", F.coalesce(F.sum(v).over(wr), F.lit(0)))
    joined = local.join(offsets, [*group_cols, chunk_col], "left")
    return joined.withColumn(out_col, F.col("_local") + F.coalesce(F.col("_offset"), F.lit(0))).drop(
        chunk_col, v, "_local", "_offset")


def dense_positions(df: DataFrame, group_cols: list[str], pos_col: str, out_col: str,
                    chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """0-based rank of each row within its group by ``pos_col`` (distinct positions assumed)."""
    out = running_sum(df, group_cols, pos_col, F.lit(1).cast("long"), out_col, chunk, inclusive=False)
    return out


def running_max(df: DataFrame, group_cols: list[str], pos_col: str, value: Column, out_col: str,
                chunk: int = DEFAULT_CHUNK, inclusive: bool = True) -> DataFrame:
    """Add ``out_col``: the maximum of ``value`` over earlier rows of the group (chunked like
    :func:`running_sum`)."""
    chunk_col = "_chunk"
    v = "_val"
    base = df.withColumn(chunk_col, chunk_of(pos_col, chunk)).withColumn(v, value).repartition(*group_cols, chunk_col)
    totals = base.groupBy(*group_cols, chunk_col).agg(F.max(v).alias("_chunk_max"))
    wc = Window.partitionBy(*group_cols).orderBy(chunk_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_prior", F.max("_chunk_max").over(wc)).drop("_chunk_max")
    end = Window.currentRow if inclusive else -1
    wr = Window.partitionBy(*group_cols, chunk_col).orderBy(pos_col).rowsBetween(Window.unboundedPreceding, end)
    local = base.withColumn("_local", F.max(v).over(wr))
    joined = local.join(offsets, [*group_cols, chunk_col], "left")
    return joined.withColumn(out_col, F.greatest(F.col("_local"), F.col("_prior"))).drop(
        chunk_col, v, "_local", "_prior")


# Two-state transitions. A row maps a state (False = outside, True = inside) to a new state and
# is given by its two outputs (o: from outside, i: from inside). Any chain of such maps is
# either constant or identity/swap, so the composition of a prefix is fixed by the last constant
# map in it and the parity of the swaps after it; both are ordinary window aggregates.


def prefix_transitions(df: DataFrame, part_cols: list[str], order_col: str, o_col: str, i_col: str,
                       out_o: str, out_i: str, inclusive: bool) -> DataFrame:
    """Add the composition of the transitions of earlier rows (and the row itself when
    ``inclusive``) as two columns: the state reached from outside and from inside."""
    o, i = F.col(o_col), F.col(i_col)
    is_swap = (o & ~i).cast("int")
    w_all = Window.partitionBy(*part_cols).orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = df.withColumn("_swaps_incl", F.sum(is_swap).over(w_all))
    end = Window.currentRow if inclusive else -1
    w = Window.partitionBy(*part_cols).orderBy(order_col).rowsBetween(Window.unboundedPreceding, end)
    swaps = F.coalesce(F.sum(is_swap).over(w), F.lit(0))
    last_const = F.last(F.when(o == i, F.struct(o.alias("v"), F.col("_swaps_incl").alias("s"))),
                        ignorenulls=True).over(w)
    staged = staged.withColumn("_swaps", swaps).withColumn("_last_const", last_const)
    odd_after = ((F.col("_swaps") - F.col("_last_const.s")) % 2) == 1
    const_v = F.col("_last_const.v") != odd_after
    parity = (F.col("_swaps") % 2) == 1
    has_const = F.col("_last_const").isNotNull()
    return (staged.withColumn(out_o, F.when(has_const, const_v).otherwise(parity))
            .withColumn(out_i, F.when(has_const, const_v).otherwise(~parity))
            .drop("_swaps_incl", "_swaps", "_last_const"))


def start_states(df: DataFrame, group_cols: list[str], pos_col: str, o_col: str, i_col: str, out_col: str,
                 chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out_col``: the state in force when each row starts, every group starting outside.

    Rows are cut into chunks of ``pos_col``; transitions compose within a chunk, chunk totals
    compose across the (few) chunks of a group, and the two are combined per row, so no task
    ever orders a whole group.
    """
    part = [*group_cols, "_chunk"]
    base = df.withColumn("_chunk", chunk_of(pos_col, chunk)).repartition(*part)
    local = prefix_transitions(base, part, pos_col, o_col, i_col, "_lo", "_li", inclusive=False)
    # the prefix including the row: apply the row's own transition after the earlier ones
    own_o, own_i = F.col(o_col), F.col(i_col)
    local = (local.withColumn("_co", F.when(F.col("_lo"), own_i).otherwise(own_o))
             .withColumn("_ci", F.when(F.col("_li"), own_i).otherwise(own_o)))
    totals = local.groupBy(*part).agg(F.max_by(F.struct(F.col("_co").alias("o"), F.col("_ci").alias("i")),
                                               F.col(pos_col)).alias("_t"))
    totals = totals.select(*part, F.col("_t.o").alias("_to"), F.col("_t.i").alias("_ti"))
    chunk_start = prefix_transitions(totals, group_cols, "_chunk", "_to", "_ti", "_so", "_si", inclusive=False)
    chunk_start = chunk_start.select(*part, F.col("_so").alias("_chunk_in"))
    joined = local.drop("_co", "_ci").join(chunk_start, part, "left")
    state = F.when(F.coalesce(F.col("_chunk_in"), F.lit(False)), F.col("_li")).otherwise(F.col("_lo"))
    return joined.withColumn(out_col, state).drop("_chunk", "_lo", "_li", "_chunk_in")
