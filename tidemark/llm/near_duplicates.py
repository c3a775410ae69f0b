"""Near-duplicate documents by an LSH forest over MinHash signatures.

A signature holds the minima of many hash functions over a document's word
shingles. Each tree of the forest sorts the documents by its own run of
signature values; documents that agree in the first of them are likely
near-duplicates. Where few agree, all of them are compared. Where many do, as
among documents with a long common template, neighbours with the longest common
prefixes are compared first, and an exact join on rare shingles then finds every
link between the groups so far. Comparisons use the full shingle sets,
so every link is exact.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.tables import as_bytes, pieces, thinned, written
from tidemark.llm.words import mix, shingles, split_words

#: Words per shingle and the least share of common shingles, in percent.
SHINGLE, SIMILARITY = 5, 75
#: Trees, and signature values that a tree sorts by; the first ROOT of them must agree.
TREES, DEPTH, ROOT = 20, 4, 2
#: Up to so many documents of a region are all compared with each other.
SMALL = 16
#: Of its neighbours in larger regions, each document meets so many: those with the longest common prefixes.
NEAREST = 4
#: Documents whose shingles are counted to tell frequent ones from rare ones.
COUNTED = 2000

_SEEDS = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64) << np.uint64(20)) | np.uint64(1)


def _sets(texts: list[bytes]) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    values, first = shingles(split_words(texts, fold=True), SHINGLE)
    return [np.unique(values[a:b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        sets = _sets(as_bytes(batch["text"]))
        size = np.array([len(s) for s in sets], np.int64)
        signature = np.zeros((len(sets), len(_SEEDS)), np.int32)
        marks = np.zeros((2, len(sets)), np.int64)
        full = np.flatnonzero(size)
        if len(full):
            values = np.concatenate([sets[i] for i in full])
            first = np.r_[0, np.cumsum(size[full])[:-1]]
            for k, seed in enumerate(_SEEDS):
                # The top half of a product with an odd number is well mixed.
                signature[full, k] = np.minimum.reduceat((values * seed) >> np.uint64(32), first).astype(np.uint32).view(np.int32)
            marks[0, full] = np.add.reduceat(values, first).view(np.int64)
            marks[1, full] = np.add.reduceat(mix(values), first).view(np.int64)
        flat = pa.array(signature.reshape(-1))
        offsets = pa.array(np.arange(len(sets) + 1, dtype=np.int32) * len(_SEEDS))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(size), pa.array(marks[0]), pa.array(marks[1]), pa.ListArray.from_arrays(offsets, flat)],
            names=["doc_id", "n_shingles", "mark1", "mark2", "signature"],
        )


def _keep_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        sets = [s.tobytes() for s in _sets(as_bytes(batch["text"]))]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.binary())], names=["doc_id", "shingles"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for a, b in zip(batch["set_a"], batch["set_b"], strict=True):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            both = np.concatenate((a, b))
            both.sort()
            common = int((both[1:] == both[:-1]).sum())
            linked.append(100 * common >= SIMILARITY * (len(both) - common))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _all_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for x in batch["shingles"]:
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(x.as_buffer(), np.int64))], names=["shingle"])


def _rarest(batches: Iterator[pa.RecordBatch], frequent: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rarest shingles of each set: as many as it can lack and still be similar to another, and one more."""
    for batch in batches:
        chosen, sizes = [], []
        for x in batch["shingles"]:
            values = np.frombuffer(x.as_buffer(), np.int64)
            at = np.minimum(np.searchsorted(frequent, values), len(frequent) - 1)
            count = np.where(frequent[at] == values, counts[at], 0)
            chosen.append(values[np.lexsort((values, count))][: len(values) + 1 - -(-SIMILARITY * len(values) // 100)])
            sizes.append(len(values))
        if not chosen:
            continue
        taken = np.array([len(c) for c in chosen])
        rows = pa.array(np.repeat(np.arange(len(taken)), taken))
        # Shingles from this one on, itself included: no more can be common if it is the first common one.
        left = np.repeat(np.array(sizes), taken) - np.concatenate([np.arange(n) for n in taken])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(chosen)), batch["doc_id"].take(rows), batch["part"].take(rows), pa.array(sizes, pa.int64()).take(rows), pa.array(left)],
            names=["shingle", "doc_id", "part", "size", "left"],
        )


def neighbours(sketches: DataFrame) -> DataFrame:
    """Candidate pairs ``(a, b)``, and a pair ``(a, a)`` for each document of a crowded region.

    A tree's regions are the documents that agree in its first ROOT values. In
    regions of up to SMALL documents all pairs are candidates. Larger ones are
    sorted by the remaining values, and a document's neighbours are the one before
    it and the region's smallest. Over all trees it meets the NEAREST of them, by
    the signature values that their common prefixes hold together, so the number of
    pairs is linear in the documents. ``between_groups`` finds what this leaves out.
    """
    values = [F.get("signature", F.col("tree") * DEPTH + i).alias(f"v{i}") for i in range(DEPTH)]
    trees = sketches.select("doc_id", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    region = Window.partitionBy("tree", *(f"v{i}" for i in range(ROOT)))
    order = region.orderBy(*(f"v{i}" for i in range(ROOT, DEPTH)), "doc_id")
    agree, prefix = F.lit(True), F.lit(ROOT)
    for value in (f"v{i}" for i in range(ROOT, DEPTH)):
        agree = agree & F.lag(value).over(order).eqNullSafe(F.col(value))
        prefix = prefix + agree.cast("int")

    def candidate(doc_id: Column, common: Column) -> Column:
        return F.struct(doc_id.alias("a"), common.cast("int").alias("common"))

    some = F.array(candidate(F.lag("doc_id").over(order), prefix), candidate(F.min("doc_id").over(region), F.lit(ROOT)), candidate(F.col("doc_id"), F.lit(None)))
    every = F.transform(F.collect_list("doc_id").over(order.rowsBetween(1 - SMALL, -1)), lambda a: candidate(a, F.lit(None)))
    near = F.when(F.count("*").over(region) > SMALL, some).otherwise(every)
    pairs = trees.select("doc_id", "tree", *values).select(F.col("doc_id").alias("b"), near.alias("near"))
    pairs = pairs.select("b", F.explode("near").alias("near")).select("b", "near.*").where("a IS NOT NULL")

    # Pairs without a prefix length are certain: they are kept and take no place among the nearest.
    pairs = pairs.groupBy("a", "b").agg(F.sum("common").alias("common"), F.bool_or(F.isnull("common") | (F.col("a") == F.col("b"))).alias("certain"))
    rank = F.row_number().over(Window.partitionBy("b", "certain").orderBy(F.desc("common"), "a"))
    pairs = pairs.withColumn("rank", rank).where(F.col("certain") | (F.col("rank") <= NEAREST))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def between_groups(sets: DataFrame) -> DataFrame:
    """All pairs ``(a, b)`` of ``sets(doc_id, part, shingles)`` that can be similar and differ in ``part``.

    Similar sets have a common shingle among the rarest of each, whatever order
    tells rare from frequent. The smaller set needs fewer of them than the
    larger: shingles of a template that all documents share are then in no
    smaller set's part, and bring no pairs.
    """
    counted = thinned(sets, COUNTED).mapInArrow(_all_shingles, "shingle long").groupBy("shingle").count().where("count > 2").toArrow()
    frequent, counts = (np.r_[counted[c].to_numpy(), 0].astype(np.int64) for c in ("shingle", "count"))
    order = np.argsort(frequent, kind="stable")
    rarest = functools.partial(_rarest, frequent=frequent[order], counts=counts[order])
    rows = written(sets.mapInArrow(rarest, "shingle long, doc_id long, part long, size long, left long"), "rare-shingles")

    both = 100 + SIMILARITY
    smaller = f"left * {both} >= size * {2 * SIMILARITY}"
    shared = rows.groupBy("shingle").agg(F.min("part").alias("main"), F.max("part").alias("last"), F.expr(f"bool_or({smaller})").alias("usable"))
    shared = shared.where("main < last AND usable").select("shingle", "main")
    rows = written(rows.join(shared.hint("merge"), "shingle"), "shared-shingles")

    # Pairs inside the main group of a shingle, mostly its largest, are never formed.
    def met(some: str, others: str) -> DataFrame:
        a, b = rows.where(smaller).where(some).alias("a"), rows.where(others).alias("b").hint("merge")
        fits = f"""a.shingle = b.shingle AND a.part <> b.part AND a.size <= b.size AND b.size * {SIMILARITY} <= a.size * 100
            AND least(a.left, b.left) * {both} >= (a.size + b.size) * {SIMILARITY}"""
        return a.join(b, F.expr(fits)).select(F.least("a.doc_id", "b.doc_id").alias("a"), F.greatest("a.doc_id", "b.doc_id").alias("b"))

    return met("part <> main", "true").unionByName(met("part = main", "part <> main")).distinct()


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` whose sets are similar."""
    compared = (
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")).hint("merge"), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")).hint("merge"), "b")
        .select("a", "b", "set_a", "set_b")
    )
    return compared.mapInArrow(_confirm, "a long, b long")


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of near-duplicates among ``docs(doc_id, text)``.

    Texts are split at white space and A-Z lower-cased; two are linked if they
    share at least SIMILARITY percent of their distinct SHINGLE-word shingles.
    Returns doc_id, n_shingles, component_id (the smallest doc_id that links
    lead to) and kept (whether that is the document itself). Null texts and
    texts without words have no shingles and are linked with nothing; texts
    shorter than a shingle count as one. Equal sets collapse into one document
    before any search, so copies cost nothing more. Repeated rows with one
    doc_id are one document and give equal result rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = written(
        texts.mapInArrow(_sketch, "doc_id long, n_shingles long, mark1 long, mark2 long, signature array<int>"), "sketches"
    )
    same = ["n_shingles", "mark1", "mark2"]
    classes = sketches.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("first_id"))
    leaders = sketches.join(classes.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    pairs = written(neighbours(leaders.select("doc_id", "signature")), "pairs")

    # Merge joins at every size: what runs on little data is then what runs on much.
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().hint("merge")
    texts = texts.where("text IS NOT NULL")
    sets = written(texts.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]).mapInArrow(_keep_sets, "doc_id long, shingles binary"), "sets")
    groups = written(connected_components(_links(pairs.where("a < b"), sets)), "groups")

    crowded = pairs.where("a = b").select(F.col("a").alias("doc_id"))
    crowded = crowded.join(groups.withColumnRenamed("node", "doc_id").hint("merge"), "doc_id", "left")
    crowded = sets.join(crowded.hint("merge"), "doc_id").select("doc_id", F.coalesce("component", "doc_id").alias("part"), "shingles")
    more = _links(written(between_groups(written(crowded, "crowded")), "pairs"), sets)
    groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))

    found = classes.join(groups, F.col("first_id") == F.col("node"), "left").select(*same, F.coalesce("component", "first_id").alias("component_id"))
    every = sketches.select("doc_id", *same).join(found, same, "left")
    component = F.coalesce("component_id", "doc_id")
    return every.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def group_documents(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return group_near_duplicates(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
