"""Ranked lexical search: the documents that match each of a set of texts best."""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.license_scan import words_of
from tripmart.llm.tables import saved

#: Terms of the items that one pass over the documents looks for. More items take more passes.
TERMS = 500_000
#: Documents whose terms are grouped at once.
DOCUMENTS = 65536
_NO_ID = (1 << 63) - 1


def rank_documents(docs: DataFrame, items: DataFrame, k: int, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """item_col, rank (from 1), id_col and score of the k best documents for each item.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z in lower
    case. A term scores by its rarity among all documents and by its frequency in the
    document relative to the document's length, in whole numbers. Documents without a
    term of the item have no row; equal scores rank by the smaller id.

    Ids are whole numbers; a null id ranks behind others of equal score. Repeated
    documents are ranked each on its own, repeated items once. Null text has no terms.
    Other columns are ignored, and a table without rows gives none.
    """
    ranked = [_rank(docs, block, k, id_col, text_col) for block in _blocks(items, item_col, item_text_col)]
    kind = items.select(item_col).dtypes[0][1]
    if not ranked:
        return docs.sparkSession.createDataFrame([], f"`{item_col}` {kind}, rank int, `{id_col}` long, score long")
    out = reduce(DataFrame.unionByName, ranked)
    return out.select(F.col("item").cast(kind).alias(item_col), "rank", F.col("id").alias(id_col), "score")


@dataclass(frozen=True)
class Item:
    id: object
    terms: Counter


def _blocks(items: DataFrame, item_col: str, text_col: str) -> Iterator[list[Item]]:
    """The items with their terms, in lists of about TERMS terms."""
    block, size = [], 0
    for row in items.select(F.col(item_col).alias("id"), F.col(text_col).alias("text")).distinct().toLocalIterator():
        terms = Counter(words_of(row.text))
        if terms:
            block.append(Item(row.id, terms))
            size += len(terms)
        if size >= TERMS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _rank(docs: DataFrame, items: list[Item], k: int, id_col: str, text_col: str) -> DataFrame:
    places = {term: i for i, term in enumerate(sorted(set().union(*(item.terms for item in items))))}

    @F.pandas_udf("length long, terms binary, times binary")
    def count(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            rows = []
            for text in texts:
                words = words_of(text)
                found = Counter(map(places.get, words))
                found.pop(None, None)
                rows.append((len(words), array("i", found.keys()).tobytes(), array("q", found.values()).tobytes()))
            yield pd.DataFrame(rows, columns=["length", "terms", "times"])

    counted = saved(docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"),
                                count(F.col(text_col).cast("string")).alias("c"))
                    .select("id", "c.*").where("length > 0"), "document-terms")
    documents, length = counted.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = _weights(counted, documents, len(places))
    queries = [_Query([places[t] for t in item.terms], list(item.terms.values()), weights) for item in items]

    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = [], 0
        for part in parts:
            held.append(part)
            rows += len(part)
            if rows >= DOCUMENTS:
                yield _search_block(pd.concat(held, ignore_index=True), queries, documents, length, k)
                held, rows = [], 0
        if held:
            yield _search_block(pd.concat(held, ignore_index=True), queries, documents, length, k)

    best = counted.mapInPandas(search, "query int, id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    names = docs.sparkSession.createDataFrame([(i, None if item.id is None else str(item.id)) for i, item in enumerate(items)],
                                              "query int, item string")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(names, "query").select("item", "rank", F.nullif("id", F.lit(_NO_ID)).alias("id"), "score"))


def _weights(counted: DataFrame, documents: int, terms: int) -> np.ndarray:
    """Rarity of each term: more for a term that fewer documents have."""
    def holders(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(terms, dtype=np.int64)
        for part in parts:
            found += np.bincount(np.frombuffer(b"".join(part["terms"]), dtype=np.int32), minlength=terms)
        some = np.flatnonzero(found)
        yield pd.DataFrame({"term": some, "documents": found[some]})

    out = np.zeros(terms, dtype=np.int64)
    for row in counted.select("terms").mapInPandas(holders, "term int, documents long").groupBy("term").agg(F.sum("documents").alias("n")).collect():
        out[row.term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * row.n + 1)))
    return out


class _Query:
    """An item's terms, each with its weight times its repeats."""

    def __init__(self, terms: list[int], repeats: list[int], weights: np.ndarray):
        self.terms = np.array(terms, dtype=np.int64)
        self.weights = weights[self.terms] * np.array(repeats, dtype=np.int64)


class _Postings:
    """For each term, the documents of a block that hold it and how much it counts there."""

    def __init__(self, block: pd.DataFrame, documents: int, length: int):
        terms = np.frombuffer(b"".join(block["terms"]), dtype=np.int32)
        times = np.frombuffer(b"".join(block["times"]), dtype=np.int64)
        doc = np.repeat(np.arange(len(block)), [len(t) // 4 for t in block["terms"]])
        size = 75 + np.array([25 * int(n) * documents // length for n in block["length"]], dtype=np.int64)
        order = np.argsort(terms, kind="stable")
        self.doc = doc[order]
        self.count = (1_000_000_000 * times // (1000 * times + 12 * size[doc]))[order]
        self.held, self.start = np.unique(terms[order], return_index=True)
        self.end = np.append(self.start[1:], len(terms))

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.held, term)
        if at == len(self.held) or self.held[at] != term:
            return self.doc[:0], self.count[:0]
        here = slice(self.start[at], self.end[at])
        return self.doc[here], self.count[here]


def _search_block(block: pd.DataFrame, queries: list[_Query], documents: int, length: int, k: int) -> pd.DataFrame:
    """The k best documents of a block for each query."""
    postings, ids = _Postings(block, documents, length), block["id"].to_numpy()
    found = []
    for number, query in enumerate(queries):
        doc, score = _best(query, postings, ids, k)
        found.append(pd.DataFrame({"query": np.int32(number), "id": ids[doc], "score": score}))
    return pd.concat(found, ignore_index=True)


def _best(query: _Query, postings: _Postings, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents and scores of the k best, by groups of documents that hold the same terms.

    A group's score is at most the sum of what its terms count anywhere in the block.
    Groups are evaluated from the highest such bound on, until no group left can
    reach the k-th best score.
    """
    held = [(w, *postings.of(t)) for t, w in zip(query.terms, query.weights, strict=True) if w > 0]
    held = [h for h in held if len(h[1])]
    if not held:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    group, bound = np.zeros(len(ids), dtype=np.int64), np.zeros(1, dtype=np.int64)
    for at in range(0, len(held), 32):  # With the groups so far, 32 terms fill one number.
        mask = group << 32
        for bit, (_, doc, _) in enumerate(held[at:at + 32]):
            mask[doc] |= 1 << bit
        masks, group = np.unique(mask, return_inverse=True)
        most = np.array([w * int(count.max()) for w, _, count in held[at:at + 32]], dtype=np.int64)
        bound = bound[masks >> 32] + (masks[:, None] >> np.arange(len(most)) & 1) @ most
    members = np.argsort(group, kind="stable")
    ends = np.cumsum(np.bincount(group, minlength=len(bound)))
    order = np.argsort(-bound, kind="stable")
    order = order[bound[order] > 0]
    best_doc, best_score, at, step = members[:0], np.empty(0, dtype=np.int64), 0, k
    while at < len(order) and (len(best_doc) < k or bound[order[at]] >= best_score[-1]):
        some, docs = 0, []
        while at < len(order) and some < step:
            g = order[at]
            docs.append(members[ends[g - 1] if g else 0:ends[g]])
            some, at = some + len(docs[-1]), at + 1
        step *= 2
        doc = np.sort(np.concatenate(docs))
        score = np.zeros(len(doc), dtype=np.int64)
        for weight, holders, count in held:
            place = np.minimum(np.searchsorted(holders, doc), len(holders) - 1)
            score += np.where(holders[place] == doc, weight * count[place], 0)
        best_doc, best_score = np.concatenate([best_doc, doc]), np.concatenate([best_score, score])
        top = np.lexsort((ids[best_doc], -best_score))[:k]
        best_doc, best_score = best_doc[top], best_score[top]
    return best_doc[best_score > 0], best_score[best_score > 0]
