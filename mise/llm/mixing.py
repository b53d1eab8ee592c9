"""Mixing sources to target weights by hierarchical budgets.

Documents hang on a tree, for example domain, language and source.  A budget of
tokens flows from the root to the leaves by the weights of the nodes.  Where a
branch cannot use its share, its siblings take the rest, and only what they
cannot use either goes to the branches beside their parent.  Every leaf then
repeats its documents in whole epochs and takes the remainder from the start of
one more epoch, each in its own seeded order.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mise.session import materialize

# The order within an epoch is a hash of this many bits, searched eight bits at a time.
_HASH_BITS = 63
_STEP = 8
_STEPS = 3


def split_budget(budget: float, weights: dict, capacities: dict) -> dict:
    """Divide ``budget`` by weight, but give nobody more than their capacity while others can take it."""
    shares, open_ones = {k: 0.0 for k in weights}, {k for k, w in weights.items() if w > 0 and capacities[k] > 0}
    left = min(budget, sum(capacities[k] for k in open_ones))
    while open_ones and left > 1e-9:
        total = sum(weights[k] for k in open_ones)
        full = {k for k in open_ones if left * weights[k] / total >= capacities[k] - 1e-9}
        if not full:
            return shares | {k: left * weights[k] / total for k in open_ones}
        for k in full:
            shares[k] = capacities[k]
            left -= capacities[k]
        open_ones -= full
    return shares


def leaf_budgets(tokens: dict[tuple, int], weights: dict[tuple, float], budget: float, max_epochs: int) -> dict[tuple, float]:
    """Tokens to take from each leaf.

    ``tokens`` has what each leaf holds, by its path from the root; ``weights`` has
    the weights of nodes by path, 1 where a node is not listed.
    """
    capacity: dict[tuple, float] = defaultdict(float)
    children: dict[tuple, set] = defaultdict(set)
    for path, n in tokens.items():
        for depth in range(len(path) + 1):
            capacity[path[:depth]] += n * max_epochs
            if depth:
                children[path[: depth - 1]].add(path[:depth])
    given = {(): min(budget, capacity[()])}
    for node in sorted(children, key=len):
        below = sorted(children[node], key=repr)
        given |= split_budget(given[node], {k: weights.get(k, 1.0) for k in below}, {k: capacity[k] for k in below})
    return {path: given[path] for path in tokens}


def _cuts(rows: DataFrame) -> DataFrame:
    """For each leaf, the place in its last epoch where its remainder is reached: ``(leaf, cut)``.

    Each step sums tokens by the next eight bits of the order and keeps only the
    slice with the cut.  So no leaf is sorted as a whole, however large it is.
    """
    left = rows.where("rest > 0").select("leaf", "place", "tokens", "rest")
    for step in range(_STEPS):
        shift = _HASH_BITS - _STEP * (step + 1)
        part = F.shiftright("place", shift)
        sums = left.groupBy("leaf", "rest", part.alias("part")).agg(F.sum("tokens").alias("tokens"))
        before = F.sum("tokens").over(Window.partitionBy("leaf").orderBy("part")) - F.col("tokens")
        holds = sums.withColumn("before", before).where("before < rest and before + tokens >= rest")
        chosen = holds.select(F.col("leaf").alias("at"), F.col("part").alias("at_part"), (F.col("rest") - F.col("before")).alias("still"))
        # One row for each leaf.
        left = left.join(F.broadcast(chosen), (F.col("leaf") == F.col("at")) & (part == F.col("at_part")))
        left = materialize(left.select("leaf", "place", "tokens", F.col("still").alias("rest")), "mix-cut")
    before = F.sum("tokens").over(Window.partitionBy("leaf").orderBy("place")) - F.col("tokens")
    ordered = left.groupBy("leaf", "rest", "place").agg(F.sum("tokens").alias("tokens")).withColumn("before", before)
    return ordered.where("before < rest").groupBy("leaf").agg(F.max("place").alias("cut"))


def mix(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    levels: dict[str, Column],
    weights: dict[tuple, float],
    budget_share: float,
    max_epochs: int = 4,
    seed: int = 42,
    tokens: Column | None = None,
) -> DataFrame:
    """Documents chosen so that the tokens of each branch follow its weight.

    ``levels`` names the tree's levels from the root down, with the column that
    places a document; a null place is a branch like any other.  The budget is
    ``budget_share`` of all tokens, which ``tokens`` counts in each document; by default
    they are words between white space.  A leaf is used at most ``max_epochs`` times.

    Returns ``docs`` with ``mix_epoch`` (from 0), ``mix_tokens`` and ``mix_leaf`` (the path
    as an array) added, a row for each time a document is taken; columns of ``docs`` with
    these names are replaced.  A leaf
    exceeds its budget by less than one document; repeated rows have the same
    place in the order and are taken together.  Null and empty texts have no
    tokens and are left out.  An empty table gives an empty result.

    The totals of the leaves are gathered on the driver, so the tree must fit there.
    """
    spark = docs.sparkSession
    path = F.array(*[c.cast("string") for c in levels.values()])
    if tokens is None:
        tokens = F.regexp_count(F.coalesce(F.col(f"`{text_col}`"), F.lit("")), F.lit(r"\S+"))
    key = F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text_col}`"))
    names = [c for c in docs.columns if c not in ("mix_epoch", "mix_tokens", "mix_leaf")]
    # Documents are kept whole in one column, apart from what is worked out here, and tokens are counted once.
    whole = F.struct(*[F.col(f"`{c}`") for c in names]).alias("doc")
    docs = materialize(docs.select(whole, path.alias("path"), tokens.cast("bigint").alias("tokens"), key.alias("key")).where("tokens > 0"), "mix-sizes")
    sized = docs.drop("doc")
    held = {tuple(r["path"]): r["n"] for r in sized.groupBy("path").agg(F.sum("tokens").alias("n")).collect()}
    budgets = leaf_budgets(held, weights, budget_share * sum(held.values()), max_epochs)
    leaves = []
    for leaf, (at, n) in enumerate(sorted(held.items(), key=repr)):
        epochs = int(budgets[at] / n + 1e-9)
        leaves.append((leaf, list(at), epochs, max(0, round(budgets[at] - epochs * n))))
    # One row for each leaf, which the driver holds already.
    tree = spark.createDataFrame(leaves, "leaf int, leaf_path array<string>, epochs int, rest bigint")

    def placed(rows: DataFrame) -> DataFrame:
        same = F.to_json(F.struct(F.col("path").alias("p"))) == F.to_json(F.struct(F.col("leaf_path").alias("p")))
        place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("epochs"), F.col("key")), 1)
        return rows.join(F.broadcast(tree), same).withColumn("place", place)

    cuts = _cuts(placed(sized)).withColumnRenamed("leaf", "cut_leaf")
    rows = placed(docs).join(F.broadcast(cuts), F.col("leaf") == F.col("cut_leaf"), "left")
    times = F.col("epochs") + F.when(F.col("place") <= F.col("cut"), 1).otherwise(0)
    taken = rows.withColumn("times", times).where("times > 0")
    return taken.select(
        "doc.*",
        F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("mix_epoch"),
        F.col("tokens").alias("mix_tokens"),
        F.col("leaf_path").alias("mix_leaf"),
    )
