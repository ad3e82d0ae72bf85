"""Near-duplicate documents: MinHash candidates, exact confirmation, connected components.

1. A signature holds the minima of ``HASHES`` universal hash functions over a
   document's distinct word shingles.  Equal sets are one node from here on.
2. ``ROWS`` minima form a band; documents that share a band are candidates.
   Two documents of similarity 0.8 share none with probability below 10**-6.
3. Within a bucket every member is compared with one pivot: first by signature,
   then on the full sets.  Links are merged to components.  Another pivot follows,
   for members that are still apart.
4. Members that no pivot joins are compared with those documents of other
   components that share one of their rarest shingles: of two sets that are alike
   enough, the rarest common shingle has so many more common ones behind it that
   it must stand near the front of both, rarest first.

So members linked with a pivot cost one comparison each.  A large group of loosely
alike documents, each with changes of its own, costs little more: what its members
have in common is frequent and stands behind their own shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vantage.llm.components import connected_components
from vantage.llm.words import Words, bounded_slices, hash_shingles, hash_words, seeds
from vantage.session import materialize

WORDS_PER_SHINGLE, LEAST_PERCENT = 5, 80
ROWS, BANDS = 3, 20
HASHES = ROWS * BANDS
#: Equal minima that a pair needs to be compared on its full sets: a pair of similarity 0.8 has 48 on average and
#: fewer than 30 with probability below 10**-7.
LEAST_EQUAL = 30
#: Rounds of comparisons with a single pivot per bucket.
PIVOTS = 2


def distinct_shingles(column: pa.Array, size: int) -> Words:
    """The distinct shingle hashes of each text, in order."""
    hashes, offsets = hash_shingles(hash_words(column), size)
    sets = [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    return Words(np.concatenate([*sets, hashes[:0]]), np.concatenate(([0], np.cumsum([len(s) for s in sets], dtype=np.int64))))


def _signer(size: int):
    factors, terms = seeds(HASHES, 3), seeds(HASHES, 4)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            hashes, offsets = distinct_shingles(batch["text"], size)
            sizes = np.diff(offsets)
            full = np.flatnonzero(sizes)
            minima = np.zeros((len(batch), HASHES), np.int32)
            for i in range(HASHES if len(full) else 0):
                values = (hashes * factors[i] + terms[i]) >> np.uint64(32)
                minima[full, i] = np.minimum.reduceat(values, offsets[full]).astype(np.uint32).view(np.int32)
            digests = [hashlib.blake2b(hashes[a:b], digest_size=16).digest() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * HASHES, pa.int32()), pa.array(minima.ravel()))
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(sizes), pa.array(digests, pa.binary()), lists],
                                             ["key", "n_shingles", "digest", "minima"])

    return sign


def _comparer(size: int, least_percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep the pairs whose full sets are similar enough."""
        for large in bounded_slices(batches, "text_a"):
            for batch in bounded_slices(iter([large]), "text_b"):
                (left, a), (right, b) = (distinct_shingles(batch[c], size) for c in ("text_a", "text_b"))
                alike = np.zeros(len(batch), bool)
                for i in range(len(batch)):
                    x, y = left[a[i] : a[i + 1]], right[b[i] : b[i + 1]]
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    alike[i] = 100 * common >= least_percent * (len(x) + len(y) - common)
                yield batch.select(["a", "b"]).filter(pa.array(alike))

    return compare


def _lister(size: int):
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per distinct shingle of a text."""
        for batch in bounded_slices(batches, "text"):
            hashes, offsets = distinct_shingles(batch["text"], size)
            sizes = np.diff(offsets)
            owner = pa.array(np.repeat(np.arange(len(batch)), sizes))
            yield pa.RecordBatch.from_arrays([batch["key"].take(owner), pa.array(np.repeat(sizes, sizes)), pa.array(hashes.view(np.int64))],
                                             ["node", "n", "bucket"])

    return shingles


def _front_shingles(texts: DataFrame, kind: str, size: int, least_percent: int) -> DataFrame:
    """Shingles that can be the rarest one a text shares with a similar text: ``bucket, node, n, reach``.

    With ``r`` shared shingles from this one on, the two sets have at most ``r`` in common, so the other set has at
    most ``reach`` shingles.  Shingles of a single text are left out; being the rarest, they don't change ``r``.
    """
    listed = texts.mapInArrow(_lister(size), f"node {kind}, n long, bucket long")
    shared = listed.groupBy("bucket").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    from_end = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("texts"), F.desc("bucket")))
    reach = F.floor(from_end * (100 + least_percent) / least_percent) - F.col("n")
    return listed.join(shared, "bucket").withColumn("reach", reach).where(
        F.col("reach") * 100 >= F.col("n") * least_percent).select("bucket", "node", "n", "reach")


def _equal_minima() -> Column:
    return F.size(F.filter(F.zip_with("minima_a", "minima_b", lambda x, y: x == y), lambda same: same))


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle_words: int = WORDS_PER_SHINGLE,
                    least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Group near-duplicates: ``key, n_shingles, component_id, kept``, one row per input row.

    Words are runs without white space, with A-Z in lower case.  Documents are
    linked if the Jaccard similarity of their distinct shingles is at least
    ``least_percent`` / 100; a component has all documents that links connect, and
    the one with the smallest key is kept.  A text shorter than a shingle is one
    shingle; null and empty texts have none and link with nothing.  Repeated
    rows are copies of each other.  Keys may repeat.  Rows without a key are
    only grouped with equal sets of shingles.
    """
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    signed = materialize(rows.mapInArrow(_signer(shingle_words), f"key {kind}, n_shingles long, digest binary, minima array<int>"), "signatures")
    nodes = materialize(signed.where("n_shingles > 0").groupBy("digest").agg(F.min("key").alias("node"), F.any_value("minima").alias("minima")), "signatures")

    band = lambda i: F.xxhash64(F.lit(i), *[F.col("minima")[i * ROWS + j] for j in range(ROWS)])
    entries = nodes.select("node", F.explode(F.array(*map(band, range(BANDS)))).alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    entries = materialize(entries.join(shared, "bucket").select("bucket", "node"), "buckets")
    texts = materialize(rows.join(entries.select(F.col("node").alias("key")).distinct(), "key", "left_semi").dropDuplicates(["key"]), "candidates")

    def confirm(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        for side in "ab":
            pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("minima").alias(f"minima_{side}")), side)
        pairs = pairs.where(_equal_minima() >= LEAST_EQUAL).select("a", "b")
        for side in "ab":
            pairs = pairs.join(texts.select(F.col("key").alias(side), F.col("text").alias(f"text_{side}")), side)
        return materialize(pairs.select("a", "b", "text_a", "text_b").mapInArrow(_comparer(shingle_words, least_percent), f"a {kind}, b {kind}"), "links")

    weight = entries.join(shared, "bucket").groupBy("node").agg(F.sum("members").alias("weight"))
    apart = materialize(entries.join(weight, "node").withColumn("component", F.col("node")), "buckets")
    entries, links = apart.drop("component"), None
    for turn in range(PIVOTS):
        # The first pivot is the member with the most company over all its buckets, so the centre of its group.
        order = F.struct(F.lit(turn) if turn else -F.col("weight"), F.xxhash64("node", F.lit(turn)))
        pivot = apart.groupBy("bucket").agg(F.min_by(F.struct("node", "component"), order).alias("pivot"))
        new = confirm(apart.join(pivot, "bucket").where("component != pivot.component").select(
            F.col("node").alias("a"), F.col("pivot.node").alias("b")))
        links = new if links is None else links.unionAll(new)
        components = materialize(connected_components(links), "components")
        joined = entries.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
        split = joined.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y").select("bucket")
        apart = materialize(joined.join(split, "bucket"), "buckets")

    apart = apart.select("node", "component").distinct()
    left = texts.join(apart.select(F.col("node").alias("key")), "key", "left_semi")
    fronts = materialize(_front_shingles(left, kind, shingle_words, least_percent).join(apart, "node"), "fronts")
    sizes = fronts.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("members"))
    main = sizes.groupBy("bucket").agg(F.max_by("component", F.struct("members", "component")).alias("main"))
    fewer = fronts.join(main, "bucket").where("component != main").select(
        "bucket", F.col("node").alias("a"), F.col("component").alias("own"), F.col("n").alias("n_a"), F.col("reach").alias("reach_a"))
    pairs = fronts.join(fewer, (fronts["bucket"] == fewer["bucket"]) & (F.col("component") != F.col("own"))
                        & (F.col("n") <= F.col("reach_a")) & (F.col("n_a") <= F.col("reach")))
    new = confirm(pairs.select("a", F.col("node").alias("b")))
    components = materialize(connected_components(links.unionAll(new)), "components")

    groups = nodes.select("digest", "node").join(components, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "key")
    return signed.join(groups, "digest", "left").select(
        F.col("key").alias(key), "n_shingles", component.alias("component_id"), F.col("key").eqNullSafe(component).alias("kept"))
