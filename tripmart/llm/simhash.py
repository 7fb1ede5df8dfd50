"""SimHash near-deduplication with multi-index hashing."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.components import connected_components
from tripmart.llm.tables import saved, spread_for_join

SEED = 42
HALF_BITS = 32
#: Most fingerprints of one index entry that are compared in one task.
BLOCK = 2048


def fingerprint(text: str | None, words: int = 3) -> int:
    """Signed 64-bit SimHash of a text's word shingles, repeats included.

    Words are separated by ASCII white space and A-Z are lower-cased. A bit is 1
    if more than half the shingle hashes have it. A text with fewer words than a
    shingle is one shingle; a text without words has fingerprint zero.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    if len(tokens) <= words:
        shingles = [b" ".join(tokens)]
    else:
        shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)), strict=False))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, SEED) for s in shingles), dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """Rows (id, print) for every row of docs."""
    @F.pandas_udf(T.LongType())
    def prints(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), prints(F.col(text_col).cast("string")).alias("print"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 3, max_bits: int = 3) -> DataFrame:
    """id, print and component_id for every row of docs.

    Two rows are linked when their fingerprints differ in at most max_bits bits
    (0 to 3); component_id is the smallest id reachable over links, itself
    included. Null text counts as empty, null ids never become a component_id
    unless the whole component has none, and repeated rows each get a row.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves with one flipped bit each find links of up to 3 bits")
    prints = saved(fingerprints(docs, id_col, text_col, words), "fingerprints")
    distinct = saved(prints.groupBy("print").agg(F.min("id").alias("least")), "distinct-fingerprints")
    parts = connected_components(close_fingerprints(distinct.select("print"), max_bits))
    labelled = distinct.join(parts, distinct.print == parts.node, "left").select(
        "print", "least", F.coalesce("component", "print").alias("component"))
    least = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    by_print = labelled.select("print", "component").join(spread_for_join(least), "component")
    return (prints.join(spread_for_join(by_print.select("print", "component_id")), "print")
            .select(F.col("id").alias(id_col), "print", "component_id"))


def close_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that join all distinct prints within max_bits bits of each other.

    Of up to three differing bits, one half of the fingerprint holds at most one.
    So the index has an entry for each half's value, and each print looks up the
    values of its halves with no bit and with each single zero bit set; of two
    halves one bit apart, one finds the other. Only prints that meet another one
    in an entry go on to the comparison of all bits. Its links span each group
    of prints found close to each other, so a dense group gives few of them.
    """
    table = prints.select("print", F.explode(_halves()).alias("entry"))
    flips = F.concat(F.array(F.lit(0).cast("long")), F.transform(
        F.sequence(F.lit(0), F.lit(HALF_BITS - 1)), lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), i)))
    probes = (table.select("print", "entry", F.explode(flips).alias("flip"))
              .where(F.col("entry").bitwiseAND(F.col("flip")) == 0)
              .select("print", F.col("entry").bitwiseOR(F.col("flip")).alias("entry"), (F.col("flip") == 0).alias("held")))
    other = table.select(F.col("print").alias("other"), "entry")
    met = probes.join(other, (probes.entry == other.entry) & (probes.print != other.other), "left_semi")
    # A print that others look up may find none itself, so entries are taken whole.
    entries = met.select("entry").distinct()
    held = table.join(entries, "entry", "left_semi").select("print", "entry", F.lit(True).alias("held"))
    return _compare(saved(held.unionByName(met.where("not held")), "index-matches"), max_bits)


def _halves():
    low = F.col("print").bitwiseAND(F.lit((1 << HALF_BITS) - 1))
    high = F.shiftrightunsigned("print", HALF_BITS)
    return F.array(low, high.bitwiseOR(F.lit(1 << (HALF_BITS + 1))))


def _compare(matches: DataFrame, max_bits: int) -> DataFrame:
    """Compares the prints held by each entry with all that look it up.

    An entry with more than BLOCK prints is cut into blocks, and every pair of
    blocks is compared in a task of its own.
    """
    large = (matches.groupBy("entry").count().where(F.col("count") > BLOCK)
             .select("entry", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    dealt = matches.join(spread_for_join(large), "entry", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    as_held = (dealt.where("held").withColumn("column", F.explode(every))
               .select("entry", own.alias("row"), "column", "print", F.lit(True).alias("held")))
    as_probe = (dealt.withColumn("row", F.explode(every))
                .select("entry", "row", own.alias("column"), "print", F.lit(False).alias("held")))

    cell = ["entry", "row", "column"]

    def link(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None  # the rows of the last cell seen, which the next part may go on with
        for part in itertools.chain(parts, [None]):
            rows = part if rest is None else rest if part is None else pd.concat([rest, part])
            if rows is None:
                return
            keys = rows[cell].to_numpy()
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]) if len(rows) else np.empty(0, int)
            whole = len(rows) if part is None else starts[-1] if len(starts) else 0
            prints, held = rows["print"].to_numpy(), rows["held"].to_numpy()
            links = [np.empty((0, 2), dtype=np.int64)]
            for a, b in itertools.pairwise([*starts[starts < whole], whole]):
                links.append(spanning_links(prints[a:b][held[a:b]], prints[a:b][~held[a:b]], max_bits))
            rest = rows.iloc[whole:]
            yield pd.DataFrame(np.concatenate(links), columns=["a", "b"])

    return (as_held.unionByName(as_probe).repartition(*cell).sortWithinPartitions(*cell)
            .mapInPandas(link, "a long, b long"))


def spanning_links(held: np.ndarray, probes: np.ndarray, max_bits: int) -> np.ndarray:
    """Pairs (print, smallest print of its group) over links between held and probes."""
    if not len(held) or not len(probes):
        return np.empty((0, 2), dtype=np.int64)
    close = np.bitwise_count((held[:, None] ^ probes[None, :]).view(np.uint64)) <= max_bits
    none = np.iinfo(np.int64).max
    of_held, of_probes = held.copy(), probes.copy()
    while True:
        new_probes = np.minimum(of_probes, np.where(close, of_held[:, None], none).min(axis=0))
        new_held = np.minimum(of_held, np.where(close, new_probes[None, :], none).min(axis=1))
        if (new_probes == of_probes).all() and (new_held == of_held).all():
            break
        of_held, of_probes = new_held, new_probes
    links = np.stack([np.concatenate([held, probes]), np.concatenate([of_held, of_probes])], axis=1)
    return np.unique(links[links[:, 0] != links[:, 1]], axis=0)
