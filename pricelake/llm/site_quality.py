"""Document quality from the text and from the sites it belongs to, by hierarchical empirical Bayes.

A classifier gives each document a chance of being good from its text alone. Chances are then averaged
for each site, and for each section of a site. A site with few documents says little, so its average is
drawn towards that of all sites, and a section's towards its site's; how strongly follows from how much
sites, or sections, really differ. A document's final score adds the evidence of its section to its own.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.compression_rules import compression_rules
from pricelake.llm.logistic import fit_logistic

TRAINING_ROWS = 20_000


def _features() -> list[Column]:
    """Shares and logarithms of a text's counts; all 0 for a text without words."""
    words = F.greatest("n_words", F.lit(1))
    return [
        F.log1p("n_words"), F.col("word_chars") / words, F.least(F.col("n_symbols") / words, F.lit(5.0)), F.col("n_repeat_words") / words,
        F.log1p("n_dup_lines"), F.least("ratio", F.lit(1.5)), F.col("bad_chunks"), (F.col("n_words") < 50).cast("double"), (F.col("ratio") < 0.3).cast("double"),
    ]


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-4)), F.lit(1 - 1e-4))
    return F.log(p / (1 - p))


def site_quality(docs: DataFrame, labels: DataFrame, levels: Sequence[str] = ("source", "lang"), label_col: str = "quality", training_rows: int = TRAINING_ROWS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document's quality; ``levels`` name its site and the sections below it, coarse to fine.

    The classifier learns from at most ``training_rows`` labelled documents (by a hash of the id); all
    averages cover all documents. Returns one row for each input row: the id, ``text_score``,
    ``site_score`` (the finest level's posterior), ``score`` and ``kept`` (score of at least one half). Null
    and empty texts are scored as texts without words. Rows with a null site share one; null and repeated
    ids are passed on. Without labels every text counts as good. Training runs when this is called.
    """
    keys = [f"_level{k}" for k in range(len(levels))]
    packed = docs.select(F.struct(F.col(id_col).alias("id"), *[F.col(c).cast("string").alias(k) for c, k in zip(levels, keys)]).alias("row"), F.col(text_col).alias("text"))
    measured = compression_rules(packed, "row", "text").select("row.*", F.array(*_features()).alias("x"))

    known = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("double").alias("y"))
    chosen = known.where("id IS NOT NULL").orderBy(F.xxhash64("id"), "id").limit(training_rows)
    sample = measured.join(F.broadcast(chosen), "id").select("x", "y").limit(2 * training_rows).toPandas()
    if len(sample):
        x = np.stack(sample["x"].to_numpy()).astype(float)
        mean, spread = x.mean(0), x.std(0) + 1e-6
        w, b = fit_logistic((x - mean) / spread, sample["y"].to_numpy())
        w, b = w / spread, b - float((w * mean / spread).sum())
    else:
        w, b = np.zeros(len(_features())), 2.0
    margin = sum((F.col("x")[k] * float(v) for k, v in enumerate(w)), F.lit(float(b)))
    scored = measured.select("id", *keys, (1 / (1 + F.exp(-F.greatest(F.least(margin, F.lit(30.0)), F.lit(-30.0))))).alias("p"))

    mean = scored.agg(F.avg("p")).first()[0]
    mean = 0.5 if mean is None else float(mean)
    sites = scored.groupBy(*keys).agg(F.count("*").alias("n"), F.sum("p").alias("good"))
    posterior = None
    for k in range(len(keys)):
        own = keys[:k + 1]
        groups = sites.groupBy(*own).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        if posterior is None:
            groups = groups.withColumn("above", F.lit(mean))
        else:
            groups = groups.join(posterior, [groups[c].eqNullSafe(posterior[c]) for c in own[:-1]]).select(*[groups[c] for c in own], "n", "good", "above")
        # The spread between groups that chance does not explain gives the size of the prior sample.
        chance = F.col("above") * (1 - F.col("above"))
        excess = F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - F.col("above"), 2) - chance)
        strength = groups.agg(F.sum(F.col("n") * chance) / F.greatest(excess, F.lit(1e-6))).first()[0] or 0.0
        posterior = groups.select(*own, ((F.col("good") + strength * F.col("above")) / (F.col("n") + strength)).alias("above"))
    final = scored.join(posterior, [scored[c].eqNullSafe(posterior[c]) for c in keys])
    score = 1 / (1 + F.exp(-(_logit(F.col("p")) + _logit(F.col("above")) - _logit(F.lit(mean)))))
    made = final.select(F.col("id").alias(id_col), F.col("p").alias("text_score"), F.col("above").alias("site_score"), score.alias("score"))
    return made.withColumn("kept", F.col("score") >= 0.5)
