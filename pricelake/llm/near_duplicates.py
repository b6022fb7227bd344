"""Join of all texts whose sets of word n-grams overlap strongly, by recursive random splitting.

Each text is stood for by a sketch of MinHash values, which agree in two texts as often as their n-gram
sets overlap. A run sends a text down every branch whose value, hashed together with the branch taken so
far, falls below a bound; the bound is such that two texts at the threshold share one branch at each
split on average. Texts that share a small bucket are compared with each other. A large bucket is
compared with its hub, the sketch that most of its closest members agree on, which catches groups of
copies of any size, and the texts that are not very close to it are split again, by the values that they
do not have in common with it: a passage that many texts share thus keeps them together only once. Runs are
repeated until a pair at the threshold has met with the wanted probability at the depth that was reached.

Pairs that look close by their sketches only choose which texts are brought together; links come from an
exact comparison of the n-gram sets, in blocks of bounded size for large groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.batches import map_batches, stored
from pricelake.llm.hashing import blocks, mix, pack, run_hashes
from pricelake.operators.graph import connected_components


HUB_MEMBERS = 64  # of a bucket, about, that its hub is made from
HUB_SHARES = 32


@dataclass(frozen=True)
class JoinSettings:
    words: int = 5  # in an n-gram; a shorter text is one n-gram
    similarity: float = 0.8  # least Jaccard similarity of a link
    recall: float = 0.999  # for a pair that is exactly as similar
    runs: int = 16  # in one go; enough for the wanted recall after up to two splits
    sketch: int = 128  # MinHash values of a text
    small: int = 256  # texts in a bucket that are compared pair by pair
    depth: int = 6  # splits; the texts of a bucket that is still large then are all compared exactly
    block: int = 512  # texts, and block_grams n-grams, that a task compares at once with as many others
    block_grams: int = 2_000_000


def _gram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of every text; none for a text without words."""
    for block in blocks(texts):
        words = block.words
        for a, b in zip(words.bounds, words.bounds[1:]):
            start = np.arange(max(1, b - a - n + 1)) if b > a else np.zeros(0, np.int64)
            yield np.unique(run_hashes(words.hashes[a:b], start, np.minimum(start + n, b - a)))


def _sketches(docs: DataFrame, s: JoinSettings) -> DataFrame:
    """(text, id, grams, sketch, short) for each row with a word; ``short`` has one byte of each value.

    Whole values choose a text's first branches; inside a bucket, bytes tell texts apart well enough.
    """
    factors = [np.uint64(int(x) | 1) for x in np.random.default_rng(11).integers(1, 1 << 63, s.sketch)]

    def make(batch: pa.RecordBatch) -> dict[str, object]:
        sizes, sketches = [], []
        for grams in _gram_sets(batch.column(2), s.words):
            sizes.append(len(grams))
            sketches.append(np.array([(grams * f).min() >> np.uint64(32) for f in factors], np.uint32) if len(grams) else np.zeros(0, np.uint32))
        made = {"text": batch.column(0), "id": batch.column(1), "grams": pa.array(sizes, pa.int64()), "sketch": pack(sketches)}
        return made | {"short": pack([mix(x.astype(np.uint64)).astype(np.uint8) for x in sketches])}

    return map_batches(docs, make, f"text long, id {docs.schema['id'].dataType.simpleString()}, grams long, sketch binary, short binary").where("grams > 0")


def _matrix(sketches: pa.Array, kind: type = np.uint8) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), kind).reshape(len(sketches), -1)


def _branches(paths: np.ndarray, sketches: np.ndarray, similarity: float, common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The rows that go on, once for each branch taken, and the paths that they take.

    Places marked in ``common`` open no branch. Similar texts that share all of those agree on so many places less, so
    each other place opens a branch more often, and they still share one on average. Of two texts the one with fewer
    marked places decides, and they cannot share more than it has.
    """
    places = mix(np.arange(sketches.shape[1], dtype=np.uint64), 3)
    chance = mix(mix(sketches.astype(np.uint64) ^ places) ^ paths[:, None], 5)
    if common is None:
        taken = chance < np.uint64(int(2.0**64 / (similarity * sketches.shape[1])))
    else:
        taken = ~common & (chance < (2.0**64 / (similarity * sketches.shape[1] - common.sum(1))).astype(np.uint64)[:, None])
    row, place = np.nonzero(taken)
    return row, mix(chance[row, place], 9)


def _groups(close: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links with a true diagonal: the first member of each row's component."""
    label, size = np.arange(len(close)), len(close)
    while True:
        new = np.where(close, label, size).min(1)
        if (new == label).all():
            return label
        label = new


def _agreed(sketches: np.ndarray, close: float) -> np.ndarray:
    """The most frequent value at each place, among the rows close to the row that has most of them."""
    alike = (sketches[:, None] == sketches[None]).mean(2) >= close
    own = sketches[alike[alike.sum(1).argmax()]]
    return np.array([np.bincount(x).argmax() for x in own.T], np.uint8)


def _candidates(texts: DataFrame, s: JoinSettings) -> DataFrame:
    """(a, b): links that join all texts that may be similar, directly or over others; hubs have hashes of their own.

    Copies of one text agree on nearly the same sketch in every bucket, so most of them have one hub in all runs.
    """
    # Jaccard distances add up: a text similar to one that is this close to a hub is linked to the hub itself.
    loose, hub_close, hub_loose = s.similarity - 0.2, s.similarity - 0.1, s.similarity - 0.45
    sketched = texts.select("text", F.col("short").alias("sketch"))
    found, done = None, 0
    while True:
        first = done

        def start(batch: pa.RecordBatch) -> dict[str, object]:
            sketches, made = _matrix(batch.column(1), np.uint32), []
            for run in range(first, first + s.runs):
                made.append(_branches(mix(np.full(len(sketches), run, np.uint64), 1), sketches, s.similarity))
            text = batch.column(0).to_numpy()
            return {"path": np.concatenate([p for _, p in made]).view(np.int64), "text": np.concatenate([text[r] for r, _ in made])}

        def compare(batch: pa.RecordBatch) -> dict[str, object]:
            a, b = [], []
            for members in batch.column(0):
                text = members.values.field(0).to_numpy()
                own = _matrix(members.values.field(1))
                label = _groups((own[:, None] == own[None]).mean(2) >= loose)
                other = label != np.arange(len(label))
                a.append(text[other])
                b.append(text[label[other]])
            return {"a": np.concatenate(a), "b": np.concatenate(b)}

        def centre(batch: pa.RecordBatch) -> dict[str, object]:
            sketches = [_agreed(_matrix(members.values.field(1)), hub_loose) for members in batch.column(1)]
            return {"path": batch.column(0), "hub_sketch": pack(sketches)}

        def split(batch: pa.RecordBatch) -> dict[str, object]:
            text, met = batch.column(0).to_numpy(), batch.column(1)
            own, owner, entries = _matrix(batch.column(2)), np.repeat(np.arange(batch.num_rows), met.value_lengths()), met.flatten()
            hub, paths = entries.field(0).to_numpy(), entries.field(1)
            agree = own[owner] == _matrix(entries.field(2))
            same = agree.mean(1)
            # One link joins a text to a hub; its other hubs are linked to that one, once for all texts that share them.
            link = np.flatnonzero(same >= hub_loose)
            linked, first = np.unique(owner[link], return_index=True)
            through = hub[link][first][np.searchsorted(linked, owner[link])]
            hubs = np.unique(np.stack([through, hub[link]])[:, through != hub[link]], axis=1)
            a, b = np.concatenate([text[linked], hubs[0]]), np.concatenate([hub[link][first], hubs[1]])
            entry = np.repeat(np.arange(len(hub)), paths.value_lengths())
            on = same[entry] < hub_close
            path, entry = paths.flatten().to_numpy()[on], entry[on]
            row, taken = _branches(path.view(np.uint64), own[owner[entry]], s.similarity, agree[entry])
            return {
                "path": np.concatenate([np.zeros(len(a), np.int64), taken.view(np.int64)]),
                "text": np.concatenate([a, text[owner[entry[row]]]]),
                "hub": pa.array(np.concatenate([b, np.zeros(len(row), np.int64)]), mask=np.arange(len(a) + len(row)) >= len(a)),
            }

        members, depth, meets = map_batches(texts.select("text", "sketch"), start, "path long, text long"), 1, 1 - np.exp(-1.0)
        while True:
            sizes = members.groupBy("path").agg(F.count("*").alias("n")).where("n > 1")
            shared = stored(members.join(sizes, "path"), "buckets")
            small = shared.where(F.col("n") <= s.small).join(sketched, "text")
            small = small.groupBy("path").agg(F.collect_list(F.struct("text", "sketch")).alias("members")).select("members")
            links = [stored(map_batches(small, compare, "a long, b long").distinct(), "links")]
            large = shared.where(F.col("n") > s.small)
            more = not large.isEmpty()
            if more and depth > s.depth:
                links.append(large.select(F.col("text").alias("a"), F.col("path").alias("b")))
                more = False
            elif more:
                few = large.where(F.pmod(F.xxhash64("path", "text"), "n") < HUB_MEMBERS).join(sketched, "text")  # about as many from every bucket
                few = few.groupBy("path").agg(F.sort_array(F.collect_list(F.struct("text", "sketch"))).alias("members"))
                centres = stored(map_batches(few, centre, "path long, hub_sketch binary").withColumn("hub", F.xxhash64("hub_sketch")), "hubs")
                large = large.join(centres.select("path", "hub"), "path")
                # The hub of a large group of copies meets them all, so every hub is there once for each share of the texts.
                hubs = centres.select("hub", "hub_sketch").distinct()
                hubs = hubs.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(HUB_SHARES - 1))))
                large = large.groupBy("text", "hub").agg(F.collect_list("path").alias("paths"))  # they may share many buckets
                large = large.withColumn("share", F.pmod(F.hash("text"), F.lit(HUB_SHARES))).join(hubs, ["hub", "share"])
                large = large.groupBy("text").agg(F.collect_list(F.struct("hub", "paths", "hub_sketch")).alias("met")).join(sketched, "text")
                large = stored(map_batches(large, split, "path long, text long, hub long"), "branches")
                links.append(large.where("hub IS NOT NULL").select(F.col("text").alias("a"), F.col("hub").alias("b")).distinct())
                members = large.where("hub IS NULL").select("path", "text")
            for x in links:
                found = x if found is None else found.unionByName(x)
            if not more:
                break
            depth, meets = depth + 1, 1 - np.exp(-meets)
        done += s.runs
        if (1 - meets) ** done <= 1 - s.recall:
            return found


def _links(docs: DataFrame, texts: DataFrame, groups: DataFrame, s: JoinSettings) -> DataFrame:
    """(text, other, links): exact links inside each group; ``links`` counts rows with a similar text."""
    members = texts.select("text", "id", "copies", "grams").join(groups.withColumnRenamed("vertex", "text"), "text")
    sizes = members.groupBy("component").agg(F.ceil(F.greatest(F.count("*") / s.block, F.sum("grams") / s.block_grams)).cast("int").alias("blocks"))
    members = members.join(sizes, "component").withColumn("own", F.pmod(F.hash("text"), "blocks"))
    chosen = docs.join(members.withColumnRenamed("text", "t").withColumnRenamed("id", "i"), (F.col("text") == F.col("t")) & F.col("id").eqNullSafe(F.col("i")))

    def grams(batch: pa.RecordBatch) -> dict[str, object]:
        sets = [x.tobytes() for x in _gram_sets(batch.column(0), s.words)]
        return {c: batch.column(c) for c in ("text", "copies", "component", "blocks", "own")} | {"sets": pa.array(sets, pa.binary())}

    chosen = chosen.select("content", "text", "copies", "component", "blocks", "own")
    sets = map_batches(chosen, grams, "text long, copies long, component long, blocks int, own int, sets binary")
    units = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    units = units.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})

    def compare(table: pa.Table) -> pa.Table:
        text, first = np.unique(table["text"].to_numpy(), return_index=True)
        copies, own = table["copies"].to_numpy()[first], table["own"].to_numpy()[first]
        sets = [np.frombuffer(table["sets"][int(k)].as_py(), np.uint64) for k in first]
        size = np.array([len(x) for x in sets])
        _, gram, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = count[gram] > 1
        column = (np.cumsum(count > 1) - 1)[gram[shared]]
        row = np.repeat(np.arange(len(sets)), size)[shared]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common, step = np.zeros((len(sets), len(sets)), np.float64), 4096
        for k in range(0, int(column[-1]) + 1 if len(column) else 0, step):
            a, b = np.searchsorted(column, (k, k + step))
            has = np.zeros((len(sets), step), np.float32)
            has[row[a:b], column[a:b] - k] = 1
            common += has @ has.T
        close = common >= s.similarity * (size[:, None] + size - common) - 1e-9
        if table["low"][0] != table["high"][0]:
            close &= own[:, None] != own
        np.fill_diagonal(close, False)
        links = close @ copies
        np.fill_diagonal(close, True)
        return pa.table({"text": text, "other": text[_groups(close)], "links": links.astype(np.int64)})

    units = units.select("component", "low", "high", "own", "text", "copies", "sets")
    return units.groupBy("component", "low", "high").applyInArrow(compare, "text long, other long, links long")


def near_duplicates(docs: DataFrame, settings: JoinSettings = JoinSettings(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link all texts whose n-gram sets are similar, and group texts that links join.

    Returns one row for each input row: the id; ``text_hash``, equal for equal texts; ``class_id``, the
    least id of its group; ``class_hash``, the text that this id has in the group; and ``n_links``, the
    number of other rows with an equal or similar text. Rows without a word (null, empty or blank texts)
    have no links and are classes of their own. A null id stands for a group only if it has no other. Texts are told apart by
    64-bit hashes. Links are exact; a pair at the threshold is found with the set probability, a closer
    pair with a higher one. The search runs when this is called.
    """
    rows = docs.select(F.xxhash64(text_col).alias("text"), F.col(id_col).alias("id"), F.col(text_col).alias("content"))
    own = _sketches(rows.select("text", "id", "content"), settings)
    texts = own.groupBy("text").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("grams").alias("grams"), F.first("sketch").alias("sketch"), F.first("short").alias("short"))
    texts = stored(texts, "texts")
    groups = stored(connected_components(_candidates(texts, settings), "a", "b"), "groups")
    links = stored(_links(rows, texts, groups, settings), "links")
    groups = stored(connected_components(links, "text", "other"), "classes").withColumnRenamed("vertex", "text")
    counts = links.groupBy("text").agg(F.sum("links").alias("links"))
    classes = texts.select("text", "id", "copies").join(groups, "text", "left").join(counts, "text", "left")
    classes = classes.withColumn("component", F.coalesce("component", "text"))
    least = classes.groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "text")).alias("least"))
    classes = classes.join(least, "component").select(
        "text", F.col("least.id").alias("class_id"), F.col("least.text").alias("class_hash"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    found = rows.select("text", "id").join(classes, "text", "left")
    alone = F.col("class_hash").isNull()
    return found.select(
        F.col("id").alias(id_col),
        F.col("text").alias("text_hash"),
        F.when(alone, F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_hash", "text").alias("class_hash"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(docs: DataFrame, settings: JoinSettings = JoinSettings(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one row of each group of near duplicates, the one with the least id, with all its columns.

    Rows without a word stay, but rows that repeat both id and text are one row afterwards.
    """
    found = near_duplicates(docs, settings, id_col, text_col)
    firsts = found.where(F.col(id_col).eqNullSafe(F.col("class_id")) & (F.col("text_hash") == F.col("class_hash")))
    firsts = firsts.select(F.col(id_col).alias("_first_id"), F.col("text_hash").alias("_first_text")).distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"))
    kept = rows.join(firsts, F.col("id").eqNullSafe(F.col("_first_id")) & (F.col("hash") == F.col("_first_text")), "left_semi")
    return kept.dropDuplicates(["id", "hash"]).select("row.*")
