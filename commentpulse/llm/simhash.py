"""SimHash near-duplicates: documents whose fingerprints differ in a few bits.

A fingerprint summarizes all word shingles of a text in 64 bits. To find
fingerprints within ``r`` bits of each other without comparing all:

* each is embedded as the bit counts of its 32 two-bit segments. The Manhattan
  distance of two such vectors never exceeds the number of differing bits;
* the segments are dealt to ``2 r`` slices. A distance of ``r`` touches at most
  ``r`` of them, so two near vectors share a cell in at least one of the grids
  that each fix ``r`` slices and leave the rest open;
* within a cell the Manhattan distance discards most pairs, and the exact number
  of differing bits decides.

Equal fingerprints are joined first, so copies never meet each other. A cell
returns links that connect its members, not all its pairs; a cell too large for
one task is linked through hub points instead, at a cost in proportion to its size.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentpulse.llm.frames import type_of
from commentpulse.operators.components import connected_components
from commentpulse.sources.tables import landed

HASH_SEED = 42
CELL_MEMBERS = 50_000  # larger cells are linked through hub points
LOW_BITS = 0x5555555555555555


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """64-bit fingerprint of a UTF-8 text; 0 for a text without words.

    Words are separated by ASCII white space, A-Z is lower-cased; a text shorter
    than a shingle is one shingle. A bit is set if more than half of the
    shingles' hashes, repeats included, have it.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    hash64 = xxhash.xxh64_intdigest
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.array([hash64(s, HASH_SEED) for s in shingles], ">u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at:at + 65536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes)).view(">u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, bits)`` per row of ``docs (doc_id, text)``; ``bits`` is the fingerprint as a signed BIGINT."""
    def hashed(batches):
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], ["doc_id", "bits"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        hashed, f"doc_id {type_of(docs, 'doc_id')}, bits long")


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def grid_masks(distance: int) -> list[int]:
    """For each grid, a mask of the segments whose bit counts name its cells."""
    slices = max(1, 2 * distance)
    fields = [sum(3 << (2 * s) for s in range(32) if s % slices == k) for k in range(slices)]
    return [sum(chosen) for chosen in combinations(fields, slices - distance)]


def manhattan(v: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Manhattan distance of vectors of 32 counts (0 to 2), each packed in 64 bits."""
    x = v ^ w
    low, high = x & np.uint64(LOW_BITS), (x >> np.uint64(1)) & np.uint64(LOW_BITS)
    return np.bitwise_count(low | high) + np.bitwise_count(high & ~low)  # fields differ by 1, 2, 1 where x is 1, 2, 3


def cell_links(bits: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links between members of one cell that connect all that are near each other, directly or through others."""
    bits = np.unique(bits)
    counts = bits - ((bits >> np.uint64(1)) & np.uint64(LOW_BITS))
    rest, links = np.arange(len(bits)), []
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            close = manhattan(counts[rest], counts[at]) <= distance
            close[close] = np.bitwise_count(bits[rest[close]] ^ bits[at]) <= distance
            if close.any():
                links += [(int(bits[at]), int(b)) for b in bits[rest[close]]]
                reached += list(rest[close])
                rest = rest[~close]
    return links


def _links(pairs):
    ends = np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(ends[:, 0], pa.int64()), pa.array(ends[:, 1], pa.int64())], ["a", "b"])


def hub_links(members: DataFrame, distance: int) -> DataFrame:
    """Links between ``members (bits)`` through all points within half the distance.

    For two near fingerprints there is a point at most ``distance // 2`` bits
    from one and at most the rest from the other. Around each point, one member
    of the inner circle is linked to all others; no two of them are further apart
    than ``distance``. A point has a bounded number of members.
    """
    inner = distance // 2
    masks = np.array([sum(1 << i for i in c) for n in range(distance - inner + 1) for c in combinations(range(64), n)], np.uint64)
    near = np.bitwise_count(masks) <= inner

    def spread(batches):
        for batch in batches:
            for bits in np.asarray(batch.column(0)).astype(np.int64).view(np.uint64):
                yield pa.RecordBatch.from_arrays(
                    [pa.array((masks ^ bits).view(np.int64)), pa.array(np.full(len(masks), bits).view(np.int64)), pa.array(near)],
                    ["point", "bits", "near"])

    around = members.select("bits").mapInArrow(spread, "point long, bits long, near boolean").groupBy("point").agg(
        F.min(F.when(F.col("near"), F.col("bits"))).alias("a"), F.collect_set("bits").alias("others"))
    return around.filter("a is not null and size(others) > 1").select("a", F.explode("others").alias("b")).filter("a != b").distinct()


def near_links(bits: DataFrame, distance: int, cell_members: int = CELL_MEMBERS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``bits`` within ``distance`` of each other."""
    low, high = F.col("bits"), F.shiftrightunsigned("bits", 1)
    twos, ones = low.bitwiseAND(high).bitwiseAND(F.lit(LOW_BITS)), low.bitwiseXOR(high).bitwiseAND(F.lit(LOW_BITS))
    v = F.shiftleft(twos, 1).bitwiseOR(ones)
    cells = F.array(*(F.struct(F.lit(g).alias("grid"), v.bitwiseAND(F.lit(_signed(m))).alias("cell"))
                      for g, m in enumerate(grid_masks(distance))))
    members = bits.select("bits", F.explode(cells).alias("c")).select("c.*", "bits")
    shared = members.groupBy("grid", "cell").agg(F.count("*").alias("n")).filter("n > 1")
    crowded = landed(members.join(shared, ["grid", "cell"]), "grid-cells")

    def link(batches):
        for batch in batches:
            found = [x for cell in batch.column(0) for x in cell_links(cell.values.to_numpy().view(np.uint64), distance)]
            yield _links(found)

    small = (crowded.filter(F.col("n") <= cell_members).groupBy("grid", "cell").agg(F.collect_list("bits").alias("m"))
             .select("m").mapInArrow(link, "a long, b long"))
    return small.unionByName(hub_links(crowded.filter(F.col("n") > cell_members).select("bits").distinct(), distance))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """``(doc_id, bits, component_id)`` for every row of ``docs (doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` reachable through fingerprints
    that differ in at most ``distance`` bits. Texts without words (null, empty)
    share the fingerprint 0 and are linked like any other. Repeated rows stay.
    """
    marked = landed(fingerprints(docs, shingle_words), "fingerprints")
    firsts = marked.groupBy("bits").agg(F.min("doc_id").alias("first"))
    roots = connected_components(near_links(marked.select("bits").distinct(), distance))
    joined = firsts.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    classes = joined.select("bits", "root").join(joined.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return marked.join(classes.select("bits", "component_id"), "bits").select("doc_id", "bits", "component_id")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the near-duplicate group it belongs to."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
