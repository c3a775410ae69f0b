"""Hard negatives for contrastive training: rows of another label that score just below a positive.

An anchor's positives are its best rows of the same label. Each positive accepts
negatives between a share of its own score and that score, so the windows of one
anchor overlap. Their upper limits cut the scores into disjoint slots. The first k
negatives of every slot are enough to answer all windows: they combine block by
block like any maximum, and a window's rows are the first k of its own slot and
those below it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm import vectors
from tidemark.llm.tables import written

#: Positives of an anchor, negatives of a positive, and the least share of its score in percent.
POSITIVES, NEGATIVES, LEAST_SHARE = 5, 5, 80


def _chunks(anchors: pa.Table, rows: pa.Table):
    """Score matrices (rows by anchors) of a tile, with which entries share the label and which are the anchor itself."""
    ids, labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    wanted, values = (vectors.whole_steps(vectors.matrix(t["vector"])) for t in (anchors, rows))
    row_ids, row_labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    for at in range(0, len(values), vectors.STEP):
        part = slice(at, at + vectors.STEP)
        yield vectors.products(values[part], wanted), row_labels[part, None] == labels, row_ids[part, None] == ids, row_ids[part]


def _table(parts: list[np.ndarray], names: list[str]) -> pa.Table:
    return pa.table({name: pa.array(part, pa.int64()) for name, part in zip(names, parts, strict=True)})


def _best(found: list[tuple], k: int) -> list[np.ndarray]:
    """The first k of each group among the parts (group, score, vec_id) found so far."""
    group, score, vec_id = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in range(3))
    keep = vectors.best(group, score, vec_id, k)
    return [group[keep], score[keep], vec_id[keep]]


def _positives(k: int):
    def compare(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        for scores, same_label, itself, ids in _chunks(anchors, rows):
            row, column = vectors.highest(scores, same_label & ~itself, k)
            found = [_best([*found, (column, scores[row, column], ids[row])], k)]
        column, score, vec_id = _best(found, k)
        return _table([anchors["vec_id"].to_numpy()[column], score, vec_id], ["anchor_id", "score", "vec_id"])

    return compare


def _slots(positives: int, k: int, share: int):
    """The first k rows of another label in every slot; ``limits`` are the positives' scores, in descending order."""

    def compare(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found, lowest = [], np.iinfo(np.int64).min
        limits = np.full((positives + 1, anchors.num_rows), lowest)
        for i, scores in enumerate(anchors["limits"].to_pylist()):
            limits[: len(scores), i] = scores
        # No window reaches below the share of the smallest positive score that is not negative.
        floor = share * np.where(limits >= 0, limits, np.iinfo(np.int64).max // share).min(axis=0)
        for scores, same_label, _, ids in _chunks(anchors, rows):
            fits = ~same_label & (100 * scores >= floor)
            for slot in range(positives):
                row, column = vectors.highest(scores, fits & (scores <= limits[slot]) & (scores > limits[slot + 1]), k)
                found.append((column * positives + slot, scores[row, column], ids[row]))
            found = [_best(found, k)]
        group, score, vec_id = _best(found, k)
        ids = anchors["vec_id"].to_numpy()[group // positives]
        return _table([ids, group % positives, score, vec_id], ["anchor_id", "slot", "score", "vec_id"])

    return compare


def mine(
    anchors: DataFrame, rows: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES, share: int = LEAST_SHARE
) -> DataFrame:
    """The hardest negatives of every anchor and positive; both tables have vec_id, label and vector.

    Scores are inner products of components in whole steps of 1/256 (rounded
    down) and must fit in a long. Higher scores come first, ties go to the smaller
    vec_id. A positive with score s accepts rows of another label whose score lies
    between ``share`` percent of s and s; with a negative s that is none. Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score.
    Rows with a null id or label, and vectors that are null, empty or hold null
    or non-finite components, take no part. Vectors of different lengths never
    meet. Rows with one vec_id count once; other columns are ignored.
    """

    def chosen(table: DataFrame) -> DataFrame:
        known = table.where(vectors.usable("vector") & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
        return known.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector")

    def first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
        return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)

    anchors, rows = written(chosen(anchors), "anchors"), chosen(rows)
    near = vectors.by_tiles(anchors, rows, _positives(positives), "anchor_id long, score long, vec_id long")
    ordered = F.sort_array(F.collect_list(F.struct("place", "vec_id", "score")))
    near = written(first(near, ["anchor_id"], positives).groupBy("anchor_id").agg(ordered.alias("positives")), "positives")

    limits = near.select(F.col("anchor_id").alias("vec_id"), F.col("positives.score").alias("limits"))
    slots = vectors.by_tiles(
        anchors.join(limits, "vec_id"), rows, _slots(positives, negatives, share), "anchor_id long, slot long, score long, vec_id long"
    )
    slots = first(slots, ["anchor_id", "slot"], negatives).groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("slot", "place", "vec_id", "score"))).alias("below")
    )
    # Slots are disjoint and in descending order: a window's rows are the first of its slot and all lower ones.
    both = near.join(slots, "anchor_id").select("anchor_id", "below", F.posexplode("positives").alias("slot", "positive"))
    window = F.slice(F.filter("below", lambda n: n["slot"] >= F.col("slot")), 1, negatives)
    window = F.filter(window, lambda n: (n["score"] * 100 >= F.col("positive.score") * share) & (n["score"] <= F.col("positive.score")))
    return both.select("anchor_id", "positive", F.posexplode(window).alias("rank", "negative")).select(
        "anchor_id",
        F.col("positive.vec_id").alias("positive_id"),
        (F.col("rank") + 1).alias("rank"),
        F.col("negative.vec_id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"),
        F.col("negative.score").alias("negative_score"),
    )
