"""Near-duplicate lines across a corpus, by MinHash, with one line of each group kept."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.components import connected_components
from tripmart.llm.tables import marked_likely, saved, saved_alone, spread_for_join
from tripmart.llm.text import whole_text

#: Characters in the shingles that similarity is measured on.
SHINGLE = 5
SIMILARITY = 0.8
#: A line has BANDS keys of ROWS shingle hashes each. Two lines at the least similarity share
#: a key with a probability of 0.992, unrelated ones of the same language hardly ever.
BANDS, ROWS = 16, 6
#: Fewest shingles that give all keys from one order of the shingle hashes.
LONG = 160
#: Each minimum of a shorter line orders the shingle hashes anew, by an odd factor and a shift.
FACTORS, SHIFTS = (np.random.default_rng(5).integers(0, 1 << 32, size=(2, BANDS * ROWS, 1), dtype=np.uint32) | np.uint32(1))
#: Most lines on each side of a comparison that one task makes at once, and shingles it looks at together.
BLOCK, COLUMNS = 1024, 4096
#: Characters signed at once, and line hashes that a task remembers to sign each line once.
SIGNED, REMEMBERED = 1 << 17, 1_000_000


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                similarity: float = SIMILARITY) -> DataFrame:
    """docs with repeated and nearly repeated lines removed from text_col.

    Adds lines_removed. Lines are linked when the Jaccard similarity of their
    character shingles is at least similarity, and each group of linked lines
    keeps its first occurrence by document id and line number. Blank lines stay.
    Every row of docs stays, with empty text if all its lines went; null text
    stays null. Repeated rows with the same id and text count as one document.
    """
    text = F.col(text_col).cast("string")
    key = F.xxhash64(F.col(id_col), whole_text(text))
    named = docs.select(key.alias("doc"), F.col(id_col).alias("id"), text.alias("text"))
    removed = saved_alone(lambda: lines_to_remove(named, similarity), "removed-lines")

    # The document travels as one column, so its column names can't clash with these.
    whole = docs.select(F.struct(*(F.col(_quoted(c)) for c in docs.columns)).alias("d"), key.alias("doc"))
    old = F.col(f"d.{_quoted(text_col)}").cast("string")
    # Only documents that may lose lines are shuffled; all others pass straight through.
    marked = marked_likely(whole, removed.select("doc"), "doc")
    changed = marked.where("_likely").join(spread_for_join(removed), "doc", "left")
    rest = _without_lines(F.when(F.col("gone").isNotNull(), old), F.col("gone"))
    cleaned = changed.select(
        "d", F.when(F.col("gone").isNull(), old).otherwise(rest).alias("text"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("lines_removed")
    ).unionByName(marked.where("not _likely").select("d", old.alias("text"), F.lit(0).alias("lines_removed")))
    return cleaned.select(*(F.col("text" if c == text_col else f"d.{_quoted(c)}").alias(c) for c in docs.columns),
                          "lines_removed")


def lines_to_remove(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc, gone), the places of lines that are not the first of their group, from docs (doc, id, text)."""
    lines = saved(docs.select("doc", "id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
                  .where(F.trim("line") != "")
                  .select("doc", "id", "at", F.xxhash64("line").alias("line")), "lines")
    distinct = saved(lines.groupBy("line").agg(F.count("*").alias("times"), F.min(F.struct("id", "doc", "at")).alias("first")),
                     "distinct-lines")
    groups = connected_components(similar_lines(docs.select("text"), similarity))

    grouped = (distinct.join(groups, distinct.line == groups.node, "left")
               .select("line", "times", "first", F.coalesce("component", "line").alias("component"), F.col("component").isNotNull().alias("near"))
               .where("times > 1 or near"))
    first = grouped.groupBy("component").agg(F.min("first").alias("kept"))
    decided = grouped.select("line", "component").join(spread_for_join(first), "component").select("line", "kept")
    return (lines.join(spread_for_join(decided), "line")
            .where((F.col("doc") != F.col("kept.doc")) | (F.col("at") != F.col("kept.at")))
            .groupBy("doc").agg(F.collect_set("at").alias("gone")))


def _without_lines(text: Column, gone: Column) -> Column:
    """text without the lines at the given places."""
    @F.pandas_udf("string")
    def remove(texts: pd.Series, places: pd.Series) -> pd.Series:
        out = []
        for text, at in zip(texts, places, strict=True):
            removed = set() if text is None else set(at)
            out.append(None if text is None else "\n".join([line for i, line in enumerate(text.split("\n")) if i not in removed]))
        return pd.Series(out, dtype=object)

    return remove(text, gone)


def similar_lines(texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links (a, b) between the hashes of the lines in texts that are similar enough.

    Lines that share a key are compared with the key's leaders first. Then all others
    with that key are compared with each other where links don't join them yet, so the
    links span every group of similar lines that meet. Only the texts of lines that are
    compared leave the task that reads them.
    """
    texts = texts.select(F.col("text").cast("string").alias("text"))
    same = Window.partitionBy("band")
    buckets = saved(texts.mapInPandas(sign_lines, "line long, band long")
                    .select("line", "band", F.min("line").over(same).alias("low"), F.max("line").over(same).alias("high"))
                    .where("low < high").distinct(), "line-buckets")
    lines = texts.select(F.explode(F.split("text", "\n")).alias("text")).select(F.xxhash64("text").alias("line"), "text")
    met = saved(buckets.select("line").distinct(), "met-lines")
    likely = marked_likely(lines, met, "line").where("_likely").drop("_likely")
    # An inner join, as Spark would move a semi-join before the filter.
    held = saved(likely.join(met, "line").dropDuplicates(["line"]), "met-texts")
    links = saved(_similar(leader_pairs(buckets), held, similarity), "leader-links")
    return links.unionByName(remaining_links(buckets, connected_components(links), held, similarity))


def sign_lines(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(hash, key) for each key of each line of the texts."""
    seen: set[int] = set()
    for part in parts:
        lines, hashes, size = [], [], 0
        for text in part["text"]:
            for line in (text or "").split("\n"):
                key = xxhash.xxh64_intdigest(line.encode("utf-8", "replace"), seed=42)
                if key in seen or not line.strip(" "):
                    continue
                seen.add(key)
                lines.append(line)
                hashes.append(key)
                size += len(line)
                if size >= SIGNED:
                    yield _signed(lines, hashes)
                    lines, hashes, size = [], [], 0
        if lines:
            yield _signed(lines, hashes)
        if len(seen) > REMEMBERED:
            seen.clear()


def _shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Number of the line and 64-bit hash of every shingle of the lines."""
    lines = [line.ljust(SHINGLE, "\0") for line in lines]
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.uint64)
    count = np.array([len(line) - SHINGLE + 1 for line in lines])
    of = np.repeat(np.arange(len(lines)), count)
    # A line has SHINGLE - 1 fewer shingles than characters.
    at = np.arange(len(of)) + of * (SHINGLE - 1)
    runs = np.zeros(len(at), dtype=np.uint64)
    for i in range(SHINGLE):
        runs = (runs + codes[at + i] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return of, runs


def _distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in rising order. np.unique hashes them first, which takes many times as long."""
    ordered = np.sort(values)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])]


def _signed(lines: list[str], hashes: list[int]) -> pd.DataFrame:
    of, runs = _shingle_hashes(lines)
    # The distinct shingle hashes in rising order, line after line.
    ordered = _distinct(of.astype(np.uint64) << np.uint64(32) | runs >> np.uint64(32))
    count = np.bincount((ordered >> np.uint64(32)).astype(np.int64), minlength=len(lines))
    start = np.cumsum(count) - count
    short = ordered.astype(np.uint32)

    # Similar lines can lie on both sides of LONG, so those a little shorter get both kinds of keys.
    long = np.flatnonzero(count >= int(SIMILARITY * LONG))
    steps = np.arange(BANDS, dtype=np.uint64) << np.uint64(32)
    first = np.searchsorted(ordered, (long.astype(np.uint64) << np.uint64(32))[:, None] + steps // np.uint64(BANDS))
    first -= start[long, None]
    following = [short[start[long, None] + (first + i) % count[long, None]] for i in range(ROWS)]

    few = np.flatnonzero(count < LONG)
    own = short[np.repeat(count < LONG, count)]
    begin = np.cumsum(count[few]) - count[few]
    minima = np.empty((BANDS * ROWS, len(few)), dtype=np.uint32)
    for i in range(BANDS * ROWS if len(few) else 0):
        minima[i] = np.minimum.reduceat((own ^ SHIFTS[i]) * FACTORS[i], begin)

    names = np.array(hashes, dtype=np.uint64).view(np.int64)
    keys = [_keys(following, 0), _keys([minima[i::ROWS].T for i in range(ROWS)], BANDS)]
    return pd.DataFrame({"line": np.repeat(names[np.concatenate([long, few])], BANDS), "band": np.concatenate(keys)})


def _keys(rows: list[np.ndarray], first: int) -> np.ndarray:
    """One number for the hashes at the same place of all rows; columns are numbered from first on."""
    keys = np.zeros(rows[0].shape, dtype=np.uint64) + np.arange(first + 1, first + BANDS + 1, dtype=np.uint64)
    for row in rows:
        keys = (keys ^ row) * np.uint64(0xD6E8FEB86659FD93)
        keys ^= keys >> np.uint64(32)
    return keys.ravel().view(np.int64)


def leader_pairs(buckets: DataFrame) -> DataFrame:
    """Pairs of each line with its buckets' leaders, the lines with the smallest and the largest hash."""
    return (buckets.select("line", F.explode(F.array("low", "high")).alias("leader"))
            .where("line != leader")
            .select(F.least("line", "leader").alias("a"), F.greatest("line", "leader").alias("b")).distinct())


def remaining_links(buckets: DataFrame, groups: DataFrame, held: DataFrame, similarity: float) -> DataFrame:
    """Links between lines that share a bucket, are none of its leaders and are in different groups.

    A bucket with more than BLOCK lines is cut into blocks, and every pair of blocks
    is compared in a task of its own. Buckets that hold the same lines are compared
    once. A line gets one link to each group that it is similar to.
    """
    rest = buckets.where("line not in (low, high)")
    named = saved(rest.join(spread_for_join(groups), rest.line == groups.node, "left")
                  .select("band", "line", F.coalesce("component", "line").alias("group")), "large-buckets")
    parted = (named.groupBy("band").agg(F.count("*").alias("lines"), F.min("group").alias("low"), F.max("group").alias("high"),
                                        F.bit_xor("line").alias("all"), F.bit_xor(F.xxhash64("line")).alias("again"))
              .where("low < high").dropDuplicates(["lines", "all", "again"])
              .select("band", F.ceil(F.col("lines") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("line"), F.col("blocks")).cast("int")
    dealt = (named.join(spread_for_join(parted), "band")
             .select("band", "line", "group", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("band", F.least("own", "other").alias("row"), F.greatest("own", "other").alias("column"), "own", "line", "group"))

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        one = np.flatnonzero(part["own"] == part["row"])
        other = np.flatnonzero(part["own"] == part["column"])
        alike = _alike(list(part["text"]), one, other, similarity)
        line, group = part["line"].to_numpy(), part["group"].to_numpy()
        a, b = (side[at] for side, at in zip((one, other), np.nonzero(alike), strict=True))
        found = pd.DataFrame({"a": line[a], "b": line[b], "of_a": group[a], "of_b": group[b]})
        return found[found["of_a"] != found["of_b"]].drop_duplicates(["a", "of_b"])[["a", "b"]]

    return (dealt.join(held, "line").groupBy("band", "row", "column").applyInPandas(compare, "a long, b long")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _alike(texts: list[str], one: np.ndarray, other: np.ndarray, similarity: float) -> np.ndarray:
    """Whether each text of one is similar enough to each of other, by all their shingles."""
    of, runs = _shingle_hashes(texts)
    _, number = np.unique(runs, return_inverse=True)
    pairs = _distinct(number * len(texts) + of)
    number, of = np.divmod(pairs, len(texts))
    size = np.bincount(of, minlength=len(texts))
    shared = np.zeros((len(one), len(other)), dtype=np.float32)
    for first in range(0, int(number[-1]) + 1, COLUMNS):
        low, high = np.searchsorted(number, (first, first + COLUMNS))
        has = np.zeros((len(texts), min(COLUMNS, int(number[-1]) + 1 - first)), dtype=np.float32)
        has[of[low:high], number[low:high] - first] = 1
        shared += has[one] @ has[other].T
    return shared >= similarity * (size[one][:, None] + size[other] - shared) - 1e-6


def _similar(pairs: DataFrame, held: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose lines are similar enough, by all their shingles."""
    both = (pairs.join(held.withColumnsRenamed({"line": "a", "text": "of_a"}), "a")
            .join(held.withColumnsRenamed({"line": "b", "text": "of_b"}), "b"))

    def compare(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            known: dict[int, set[str]] = {}
            alike = []
            for a, b, of_a, of_b in zip(part["a"], part["b"], part["of_a"], part["of_b"], strict=True):
                one = known.get(a) or known.setdefault(a, _shingles(of_a))
                other = known.get(b) or known.setdefault(b, _shingles(of_b))
                shared = len(one & other)
                alike.append(shared >= similarity * (len(one) + len(other) - shared) - 1e-6)
                if len(known) > 256:
                    known.clear()
            yield part.loc[alike, ["a", "b"]]

    return both.mapInPandas(compare, "a long, b long")


def _shingles(line: str) -> set[str]:
    return {line[i:i + SHINGLE] for i in range(max(1, len(line) - SHINGLE + 1))}


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
