"""Mixing sources to target weights, hitting each source's word budget.

Each source gets a share of the mix by weight, at most twice its own words.
Whole passes over a source are taken first; what remains of the budget is a
subset-sum problem over document lengths, solved on the counts per length.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.llm.ranking import rank_in_groups
from claimflow.llm.texts import map_texts


def fit_budget(lengths: list[int], counts: list[int], budget: int, exact_below: int = 1 << 16) -> list[int]:
    """How many documents of each length to take so that their lengths add up to nearly ``budget``.

    An even fraction of every length comes first, then single documents from
    the longest down until less than ``exact_below`` words are open.  That
    rest is a bounded knapsack: the reachable sums are the bits of one
    integer per length, and walking back through them gives the counts.
    """
    total = sum(n * c for n, c in zip(lengths, counts))
    if budget >= total:
        return list(counts)
    # Leave a few documents' worth to the knapsack, so that lengths can still be combined.
    spare = min(budget, exact_below // 2)
    taken = [c * (budget - spare) // total for c in counts]
    rest = budget - sum(n * t for n, t in zip(lengths, taken))
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    for i in order:
        if rest < exact_below:
            break
        more = min(counts[i] - taken[i], (rest - exact_below // 2) // lengths[i] if lengths[i] else 0, 1)
        taken[i] += max(more, 0)
        rest -= max(more, 0) * lengths[i]
    mask, reachable, steps = (1 << (rest + 1)) - 1, 1, []
    for i in order:
        left = min(counts[i] - taken[i], rest // lengths[i] if lengths[i] else 0)
        size = 1
        while left > 0 and not reachable >> rest & 1:
            part = min(size, left)  # parts of 1, 2, 4 ... documents make every count up to left
            steps.append((i, part, reachable))
            reachable |= reachable << part * lengths[i] & mask
            left, size = left - part, 2 * size
    at = reachable.bit_length() - 1
    for i, part, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += part
            at -= part * lengths[i]
    return taken


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5) -> DataFrame:
    """Target words per source, given ``source`` and ``source_size``, one row per source.

    Sources in code-point order, null last, take the weights in turn and
    split ``share`` of all words; a target stops at twice its source's words
    and the excess goes to the others by weight.  The fixed point is found
    directly: sources are full in order of their capacity per weight.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(ordered) - 1) % len(weights)
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before, onward = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(0, Window.unboundedFollowing)
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
             / F.sum("weight").over(onward))
    return (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
            .withColumn("cap", 2 * F.col("source_size")).withColumn("ratio", F.col("cap") / F.col("weight"))
            .withColumn("level", level)
            # the first source that its share does not fill sets the level of all that follow
            .withColumn("level", F.min(F.when(F.col("level") < F.col("ratio"), F.struct("ratio", "level"))).over(everything)["level"])
            .select("source", "source_size", F.least(F.col("cap").cast("double"), F.coalesce(
                F.col("weight") * F.col("level"), F.col("cap").cast("double"))).alias("target")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, seed: int = 7) -> DataFrame:
    """How many words of every document the mix takes: none, all once, or all twice.

    A document's size is its number of words (blanks are ASCII white space; a
    null text has none).  A source whose target exceeds its words is taken
    once whole, and the rest of the target is filled by second copies.  Which
    documents of a length are taken depends on a hash of ``seed`` and doc_id,
    so reruns agree.

    Null sources form one source.  Repeated rows are documents of their own.
    Documents without words are never taken.  Other columns are ignored.
    """
    sized = map_texts(docs, lambda text: (len(text.encode().split()),), {"size": "long"}, keep=("doc_id", "source"))
    lengths = sized.groupBy("source", "size").agg(F.count("*").alias("n"))
    totals = lengths.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    targets = source_targets(totals, weights, share)
    same_source = F.col("source").eqNullSafe(F.col("_source"))
    budgets = lengths.join(targets.withColumnRenamed("source", "_source"), same_source).drop("_source")

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        """Documents to take per length of one source; a source has at most one row per length."""
        rows = rows.sort_values("size", ignore_index=True)
        passes, budget = divmod(round(rows.target[0]), max(int(rows.source_size[0]), 1))
        taken = fit_budget(rows["size"].tolist(), rows.n.tolist(), int(budget))
        return rows.assign(passes=passes, extra=taken)

    chosen = budgets.groupBy("source").applyInPandas(
        choose, f"source {sized.schema['source'].dataType.simpleString()}, size long, n long, source_size long, "
                "target double, passes long, extra long")
    ranked = rank_in_groups(sized, ["source", "size"], F.struct(F.lit(seed), "doc_id"), "rank", pieces=64)
    chosen = chosen.select(F.col("source").alias("_source"), F.col("size").alias("_size"), "source_size", "target",
                           "passes", "extra")
    taken = F.col("size") * (F.col("passes") + (F.col("rank") < F.col("extra")).cast("long"))
    return (ranked.join(chosen, same_source & (F.col("size") == F.col("_size")))
            .select("doc_id", "size", "source_size", "target", taken.alias("taken")))
