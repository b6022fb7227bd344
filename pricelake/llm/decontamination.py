"""Search of a corpus for passages of benchmark items, in DataFrame operations alone.

Every run of words as long as some benchmark item is a window. A window and an item are similar if they
share most of their word n-grams, counted with repeats. Windows are found in three steps:

1. Only n-grams that occur in some item can add to a similarity, so the others are left out. Windows that
   start at such an n-gram and hold enough of them get a 64-bit SimHash fingerprint: each bit is the
   majority of that bit in the n-grams' hashes. Running sums of packed bit counts make a window's counts a
   difference of two sums.
2. Fingerprints are cut into eight blocks. Of two fingerprints that differ in at most 15 bits, one block
   differs in at most one; items are therefore listed under all such neighbours of their blocks, and an
   equality join finds every pair within that distance.
3. The n-grams of the pairs found are compared exactly. An n-gram in a text counts for the windows that hold
   it and not yet as many equal ones as the item has. Those windows start in one run of places, so a running
   sum over the runs' ends gives what every window shares with the item.

Texts are searched in overlapping parts. Each is twice as long as the longest item or longer, so that every
window lies whole in some part, and no list or sum grows with the length of a text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.batches import stored

RADIUS = 15
BROADCAST_GRAMS = 2_000_000
PART_WORDS = 1_000
_BLOCKS = 8


def _grams(df: DataFrame, text: str, n: int) -> DataFrame:
    """One row for each n-gram of the words (letters and digits, in lower case): ``at`` and its hash ``gram``."""
    some = ", ".join(f"w[i + {k}]" for k in range(n))
    words = f"array_remove(split(lower({text}), '[^\\\\p{{L}}\\\\p{{N}}]+'), '')"
    found = F.expr(f"flatten(transform(array({words}), w -> if(size(w) < {n}, array(), transform(sequence(0, size(w) - {n}), i -> xxhash64({some})))))")
    return df.select(*[c for c in df.columns if c != text], F.posexplode(found).alias("at", "gram"))


def _lanes(gram: Column, width: int) -> list[Column]:
    """The hash's bits as 0 or 1 in fields of ``width`` bits, ready for adding up."""
    ones = sum(1 << k for k in range(0, 64, width))
    return [F.shiftrightunsigned(gram, j).bitwiseAND(F.lit(ones)) for j in range(width)]


def _fingerprint(sums: list[Column], n: Column) -> Column:
    """The bits that more than half of ``n`` hashes have."""
    bits, width = [], len(sums)
    for j, total in enumerate(sums):
        for k in range(0, 64, width):
            bit = 1 << (k + j)
            ones = F.shiftrightunsigned(total, k).bitwiseAND(F.lit((1 << width) - 1))
            bits.append(F.when(2 * ones > n, F.lit(bit - (1 << 64) if bit >> 63 else bit)).otherwise(F.lit(0)))
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def _block(print_: Column, k: int) -> Column:
    return F.shiftrightunsigned(print_, 8 * k).bitwiseAND(0xFF).cast("int")


def find_leaks(docs: DataFrame, benchmark: DataFrame, n: int = 5, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Find the passages of ``docs`` that are as similar to a benchmark item as ``similarity``.

    Similarity is that of the multisets of word n-grams: shared ones by all ones. Returns one row for each
    document and item with a match: both ids, ``start_word`` and ``n_words`` of the best passage (the first
    of equals that start with an n-gram of the item), its ``similarity`` and ``text_hash``, the ``xxhash64`` of the
    document's text. What a short text lacks of an
    item's length counts as different. Case, punctuation and spacing do not matter. Null texts and items of
    fewer than ``n`` words match nothing; rows that repeat an id are searched one by one.
    """
    items = _grams(benchmark.select(F.xxhash64(item_col, item_text_col).alias("item"), F.col(item_col).alias("item_id"), F.col(item_text_col).alias("item_text")), "item_text", n)
    items = stored(items.distinct(), "items")
    known = items.select("gram").distinct()
    if known.count() <= BROADCAST_GRAMS:
        known = F.broadcast(known)

    rows = docs.select(F.xxhash64(id_col, text_col).alias("doc"), F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("doc_text"))
    hits = stored(_grams(rows, "doc_text", n).join(known, "gram").distinct(), "hits")

    longest = items.groupBy("item").count().agg(F.max("count")).first()[0] or 1
    reach = max(longest, PART_WORDS)
    width = 16 if 2 * reach < 1 << 15 else 32  # the highest field must not reach the sign
    sizes = items.groupBy("item", "item_id").agg(F.count("*").cast("int").alias("size"), *[F.sum(x).alias(f"s{j}") for j, x in enumerate(_lanes(F.col("gram"), width))])
    sizes = sizes.withColumn("print", _fingerprint([F.col(f"s{j}") for j in range(width)], F.col("size"))).select("item", "item_id", "size", "print")

    # Part k holds the hits from k * reach up to (k + 2) * reach, and the windows that start in its first half.
    parts = F.expr(f"explode(if(at < {reach}, array(0), array(int(at div {reach}) - 1, int(at div {reach}))))")
    hits_in_parts = hits.select("doc", "at", "gram", parts.alias("part"))
    order = Window.partitionBy("doc", "part").orderBy("at")
    lanes = [F.sum(x).over(order).alias(f"s{j}") for j, x in enumerate(_lanes(F.col("gram"), width))]
    summed = hits_in_parts.select("doc", "part", "at", "gram", F.row_number().over(order).alias("rank"), *lanes)
    places = hits_in_parts.groupBy("doc", "part").agg(F.sort_array(F.collect_list("at")).alias("places"))

    # Every window that starts at a hit, has an item's size and holds enough hits; these are counted by halving steps.
    enough = 2 * similarity / (1 + similarity)
    lengths = sizes.select("size", F.greatest(F.ceil(enough * F.col("size") - 1e-9), F.lit(1)).cast("int").alias("least")).distinct()
    steps = ", ".join(str(1 << k) for k in reversed(range(longest.bit_length())))
    inside = f"aggregate(array({steps}), 0, (n, step) -> if(get(places, i + n + step - 1) < p + size, n + step, n))"
    found = f"transform(places, (p, i) -> if(p < (part + 1L) * {reach} AND get(places, i + least - 1) < p + size, struct(p AS at, i + 1 AS rank, i + {inside} AS last), null))"
    windows = places.crossJoin(F.broadcast(lengths)).where("size(places) >= least")
    windows = windows.select("doc", "part", "size", F.expr(f"inline(filter({found}, w -> w IS NOT NULL))"))
    low = summed.select("doc", "part", "rank", *[(F.col(f"s{j}") - x).alias(f"a{j}") for j, x in enumerate(_lanes(F.col("gram"), width))])
    high = summed.select("doc", "part", F.col("rank").alias("last"), *[F.col(f"s{j}").alias(f"b{j}") for j in range(width)])
    windows = windows.join(low, ["doc", "part", "rank"]).join(high, ["doc", "part", "last"])
    prints = windows.select("doc", "part", "size", _fingerprint([F.col(f"b{j}") - F.col(f"a{j}") for j in range(width)], F.col("last") - F.col("rank") + 1).alias("window_print"))

    def listed(df: DataFrame, print_: str, near: bool) -> DataFrame:
        keys = [F.struct(F.lit(k).alias("block"), _block(F.col(print_), k).bitwiseXOR(F.lit(x)).alias("value")) for k in range(_BLOCKS) for x in ([0, *(1 << b for b in range(8))] if near else [0])]
        return df.withColumn("key", F.explode(F.array(*keys))).select("*", "key.*").drop("key")

    pairs = listed(prints, "window_print", False).join(listed(sizes, "print", True), ["size", "block", "value"])
    pairs = pairs.where(F.bit_count(F.col("print").bitwiseXOR(F.col("window_print"))) <= RADIUS)
    pairs = pairs.select("doc", "part", "size", "item", "item_id").distinct()

    there = items.groupBy("item", "gram").agg(F.count("*").cast("int").alias("there"))
    shared = pairs.join(hits_in_parts, ["doc", "part"]).join(there, ["item", "gram"])
    shared = shared.groupBy("doc", "part", "size", "item", "item_id", "gram", "there").agg(F.sort_array(F.collect_list("at")).alias("ats"))
    runs = F.expr("inline(transform(ats, (p, i) -> struct(p AS last, greatest(0, p - size + 1, get(ats, if(i < there, -1, i - there)) + 1) AS first)))")
    ends = F.expr("inline(array(struct(first AS start, 1 AS more, false AS hit), struct(last AS start, -1 AS more, true AS hit)))")
    ends = shared.select("doc", "part", "size", "item", "item_id", runs).select("doc", "part", "size", "item", "item_id", ends)
    both = F.sum("more").over(Window.partitionBy("doc", "part", "item").orderBy("start")) + 1  # the run that ends here still counts
    alike = ends.withColumn("both", both).where(f"hit AND start + size <= (part + 2L) * {reach}")
    alike = alike.withColumn("similarity", F.col("both") / (2 * F.col("size") - F.col("both"))).where(F.col("similarity") >= similarity - 1e-9)
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back"), "size")).alias("best")
    found = alike.join(hits.select("doc", "doc_id", "text_hash").distinct(), "doc").groupBy("doc_id", "text_hash", "item_id").agg(best)
    return found.select(
        F.col("doc_id").alias(id_col), F.col("item_id").alias(item_col), (-F.col("best.back")).alias("start_word"), (F.col("best.size") + n - 1).alias("n_words"), F.col("best.similarity").alias("similarity"), "text_hash"
    )
