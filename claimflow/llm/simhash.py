"""Near-duplicate documents by SimHash, found with an inverted index over fingerprint bytes.

Fingerprints that differ in at most ``d`` bits agree in at least 8 - d of
their 8 bytes, position by position.  The index lists each fingerprint under
small sets of positions with their bytes.  How often a pair meets there is
counted, and pairs that meet as often as 8 - d shared bytes guarantee are
verified on all bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.components import connected_components, write_and_read
from claimflow.llm.texts import map_texts


def fingerprint(text: str, shingle: int = 3) -> int:
    """64-bit SimHash as a signed integer: a bit is set if over half of the shingle hashes have it.

    Words are split at ASCII white space with A-Z in lower case.  Shingles
    count as often as they occur; a text of fewer words is one shingle, and a
    text without words has the fingerprint zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), "<u8")
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def position_sets(max_bits: int) -> tuple[list[tuple[int, ...]], int]:
    """Sets of byte positions to index, and in how many of them a pair within ``max_bits`` bits meets at least.

    Up to 3 bits, these are the 14 sets of four positions whose numbers XOR to
    zero.  Any three positions lie in exactly one of them, so six shared bytes
    always meet in three sets, and five or fewer in one at most.
    """
    if max_bits <= 3:
        sets = [c for c in combinations(range(8), 4) if c[0] ^ c[1] ^ c[2] ^ c[3] == 0]
    else:
        sets = list(combinations(range(8), max(1, 7 - max_bits)))
    least = min(sum(set(c) <= set(shared) for c in sets) for shared in combinations(range(8), 8 - max_bits))
    return sets, least


def link_fingerprints(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``u, v`` of distinct fingerprints that differ in at most ``max_bits`` bits, 7 at most.

    ``fingerprints`` has one row per distinct ``fingerprint``.
    """
    sets, least = position_sets(max_bits)
    entries = []
    for number, positions in enumerate(sets):
        mask = sum(255 << 8 * p for p in positions)
        signed = mask - (1 << 64) if mask >> 63 else mask
        entries.append(F.struct(F.lit(number).alias("positions"), F.col("fingerprint").bitwiseAND(F.lit(signed)).alias("bytes")))
    index = fingerprints.select("fingerprint", F.explode(F.array(*entries)).alias("entry")).select("fingerprint", "entry.*")
    u, v = F.col("u"), F.col("v")
    meetings = index.withColumnRenamed("fingerprint", "u").join(index.withColumnRenamed("fingerprint", "v"), ["positions", "bytes"])
    return (meetings.where(u < v).groupBy("u", "v").agg(F.count("*").alias("met"))
            .where((F.col("met") >= least) & (F.bit_count(u.bitwiseXOR(v)) <= max_bits)).select("u", "v"))


def group_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint of every whole document, and the smallest doc_id reachable over links.

    Documents link when their fingerprints differ in at most ``max_bits``
    bits.  Copies share a fingerprint and are compared once.  Null texts
    count as empty, with the fingerprint zero, which links like any other; a
    null doc_id never names a component unless it is alone there.  Repeated
    rows each get their row; other columns are ignored.
    """
    hashed = write_and_read(map_texts(docs, lambda t: (fingerprint(t, shingle),), {"fingerprint": "long"}), "fingerprints")
    distinct = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    components = connected_components(link_fingerprints(distinct.select("fingerprint"), max_bits))
    linked = (distinct.join(components, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "first_doc", F.coalesce("component", "fingerprint").alias("component")))
    first = linked.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    return (hashed.join(linked.drop("first_doc").join(first, "component"), "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
