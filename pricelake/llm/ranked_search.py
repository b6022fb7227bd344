"""Ranked full-text search of many items at once, through a pipeline of stages that each own some terms.

An item's search bundle travels through the stages with its terms and with accumulators: the documents scored so
far and their scores. Each stage adds what its own terms contribute, from the places where they occur, and hands the
bundle on; after the last stage the highest accumulators are the result. Documents are dealt into shards, and
every shard of documents has its own copy of each bundle, so no bundle holds more than a shard's documents.

Rare terms come first. They carry most of a score, so later stages know what a document must still reach: one
that could not be among the best of its shard even with all terms to come is left out, which changes no result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.batches import map_batches, stored
from pricelake.llm.hashing import Block, blocks

STAGES = 4
BUNDLE_ITEMS = 256
SHARD_DOCUMENTS = 8_192
SHARED_TERMS = 2_000_000  # of the items, with 8 bytes each; beyond that, all terms of the documents are joined

#: Letters and digits of ASCII in lower case and all bytes of other characters; the rest parts terms.
_FOLDED = np.array([b if chr(b).isalnum() and b < 128 or b > 127 else 32 for b in bytes(range(256)).lower()], np.uint8)
HIGHEST_SHARE = 1_000_000  # of a term's weight that a document gets at most


def term_counts(texts: DataFrame, id_col: str, text_col: str, wanted: np.ndarray | None = None) -> DataFrame:
    """(id, n, terms): each row's terms with repeats, and (term, tf) for its different terms, or those ``wanted``.

    Terms are runs of letters and digits, with only A to Z lower-cased; a term is its 64-bit hash.
    """
    shared = texts.sparkSession.sparkContext.broadcast(None if wanted is None else np.sort(wanted))

    def count(batch: pa.RecordBatch) -> dict[str, object]:
        totals, sizes, terms, counts = [], [], [], []
        for block in blocks(batch.column(1)):
            words = Block(block.first, _FOLDED[block.data], block.offsets).words
            totals.append(np.diff(words.bounds))
            found, text = words.hashes.view(np.int64), words.text_of
            if shared.value is not None:
                known = shared.value
                there = known[np.minimum(np.searchsorted(known, found), len(known) - 1)] == found if len(known) else np.zeros(len(found), bool)
                found, text = found[there], text[there]
            order = np.lexsort((found, text))
            found, text = found[order], text[order]
            first = np.flatnonzero(np.concatenate([[True], (found[1:] != found[:-1]) | (text[1:] != text[:-1])])[:len(found)])
            sizes.append(np.bincount(text[first], minlength=block.n))
            terms.append(found[first])
            counts.append(np.diff(np.append(first, len(found))))
        pairs = pa.StructArray.from_arrays([pa.array(np.concatenate(terms)), pa.array(np.concatenate(counts).astype(np.int64))], ["term", "tf"])
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
        return {"id": batch.column(0), "n": np.concatenate(totals), "terms": pa.ListArray.from_arrays(pa.array(offsets), pairs)}

    kind = texts.schema[id_col].dataType.simpleString()
    return map_batches(texts.select(id_col, text_col), count, f"id {kind}, n long, terms array<struct<term:long,tf:long>>")


def _accumulate(bundle: pa.Table, postings: pa.Table, stage: int, k: int) -> dict[str, np.ndarray]:
    """A bundle's accumulators for one shard of documents, with what the stage's terms add to them."""
    terms = bundle["terms"].combine_chunks().flatten()
    item, term, weight, owner = (terms.field(c).to_numpy() for c in range(4))
    had = {c: bundle[c].combine_chunks().flatten().to_numpy() for c in ("item", "row", "doc_id", "score")}
    rows, first, at = np.unique(np.concatenate([had["row"], postings["row"].to_numpy()]), return_index=True, return_inverse=True)
    ids = np.concatenate([had["doc_id"], postings["doc_id"].to_numpy()])[first]
    items, own = np.unique(item, return_inverse=True)
    scores = np.zeros((len(items), len(rows)), np.int64)
    scores[np.searchsorted(items, had["item"]), at[:len(had["row"])]] = had["score"]

    order = np.argsort(postings["term"].to_numpy(), kind="stable")
    there, value, at = postings["term"].to_numpy()[order], postings["value"].to_numpy()[order], at[len(had["row"]):][order]
    mine = np.flatnonzero(owner == stage)
    mine = mine[np.argsort(term[mine], kind="stable")]
    for same in np.split(mine, np.flatnonzero(np.diff(term[mine])) + 1) if len(mine) else []:
        a, b = np.searchsorted(there, term[same[0]]), np.searchsorted(there, term[same[0]], "right")
        scores[np.ix_(own[same], at[a:b])] += value[a:b]  # a term stands once for each row

    to_come = np.bincount(own, np.where(owner > stage, weight, 0), len(items)).astype(np.int64) * HIGHEST_SHARE
    enough = np.ones(len(items), np.int64)
    if len(rows) > k:
        enough = np.maximum(enough, np.partition(scores, -k, axis=1)[:, -k])
    of_item, column = np.nonzero((scores + to_come[:, None] >= enough[:, None]) & (scores > 0))
    return {"item": items[of_item], "row": rows[column], "doc_id": ids[column], "score": scores[of_item, column]}


def _first(found: dict[str, np.ndarray], k: int) -> dict[str, np.ndarray]:
    """The ``k`` highest accumulators of each item, ties to smaller document ids."""
    order = np.lexsort((found["row"], found["doc_id"], -found["score"], found["item"]))
    item = found["item"][order]
    order = order[np.arange(len(item)) - np.searchsorted(item, item) < k]
    return {c: x[order] for c, x in found.items()}


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10, saturation: int = 8, length_percent: int = 90, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for the terms of each item, in whole numbers (BM25).

    A term of an item adds its weight, which falls with the number of documents that hold it, times a share that grows
    with its occurrences in the document, up to a million. ``saturation`` (tenths) is how many occurrences make half of
    that in a document of average length; ``length_percent`` tells how far longer documents need more. Returns the
    item's id, ``rank`` (from 1), the document's id and ``score`` above 0, ties to smaller document ids; fewer rows if
    fewer documents match. Null texts have no terms. Documents with a null id count in the weights but are not found;
    rows that repeat an id are documents of their own. Items equal in id and text are one; others that repeat an id are
    answered together. Ids of documents are whole numbers. Other columns are ignored. The terms are counted when this
    is called.
    """
    spark = docs.sparkSession
    numbered = items.select(F.xxhash64(item_col, item_text_col).alias("item"), F.col(item_col).alias("item_id"), F.col(item_text_col).alias("item_text"))
    asked = stored(term_counts(numbered, "item", "item_text").select(F.col("id").alias("item"), F.explode("terms.term").alias("term")).distinct(), "item-terms")
    terms = asked.select("term").distinct()
    wanted = terms.toArrow()["term"].to_numpy() if terms.count() <= SHARED_TERMS else None
    rows = docs.select(F.struct(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id")).alias("id"), F.col(text_col).alias("text"))
    counted = stored(term_counts(rows, "id", "text", wanted), "terms")

    n_docs, n_terms = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    found_in = counted.select(F.explode("terms.term").alias("term")).groupBy("term").agg(F.count("*").alias("df")).join(terms, "term", "left_semi")
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2.0 * F.col("df") + 1)))
    stage = F.greatest(F.lit(0), STAGES - 1 - F.floor(F.log10(n_docs / F.col("df")))).cast("int")  # a tenth of the documents for each stage
    weights = found_in.select("term", weight.alias("weight"), stage.alias("stage"))

    bundles, shards = -(-asked.select("item").distinct().count() // BUNDLE_ITEMS), max(1, -(-n_docs // SHARD_DOCUMENTS))
    bundled = stored(asked.join(weights, "term").withColumn("bundle", F.pmod("item", F.lit(max(1, bundles))).cast("int")), "bundles")
    length = 100 - length_percent + F.expr(f"({length_percent}L * n * {n_docs}L) div {max(1, n_terms)}L")
    share = F.expr(f"(1000000000L * tf) div (1000L * tf + {saturation}L * length)")
    places = counted.where("id.doc_id IS NOT NULL").select("id.*", length.alias("length"), F.inline("terms"))
    places = places.join(bundled.select("term", "bundle", "weight", "stage").distinct(), "term")
    places = places.select("bundle", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard"), "stage", "term", "row", "doc_id", (F.col("weight") * share).alias("value"))

    own = bundled.groupBy("bundle").agg(F.collect_list(F.struct("item", "term", "weight", "stage")).alias("terms"))
    nothing = [F.lit(None).cast("array<long>").alias(c) for c in ("item", "row", "doc_id", "score")]
    travelling = own.select("bundle", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "terms", *nothing)

    def visit(number: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def add(bundle: pa.Table, postings: pa.Table) -> pa.Table:
            made = _accumulate(bundle, postings, number, k)
            if number == STAGES - 1:
                return pa.table(_first(made, k))
            lists = {c: pa.array([x], pa.list_(pa.int64())) for c, x in made.items()}
            return pa.table({c: bundle[c] for c in ("bundle", "shard", "terms")} | lists)

        return add

    for number in range(STAGES):
        schema = travelling.schema if number < STAGES - 1 else "item long, row long, doc_id long, score long"
        visited = places.where(F.col("stage") == number).select(F.col("bundle").alias("for_bundle"), F.col("shard").alias("in_shard"), "term", "row", "doc_id", "value")
        travelling = travelling.groupBy("bundle", "shard").cogroup(visited.groupBy("for_bundle", "in_shard")).applyInArrow(visit(number), schema)

    found = travelling.join(numbered.select("item", "item_id").distinct(), "item")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    found = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return found.select(F.col("item_id").alias(item_col), "rank", F.col("doc_id").alias(id_col), "score")
