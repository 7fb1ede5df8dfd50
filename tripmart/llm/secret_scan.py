"""Secret scanning with a ledger of the contents and rule versions already scanned."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.tables import saved, spread_for_join
from tripmart.llm.text import whole_text

#: Matches whose positions are summed together.
RUN = 256
LEDGER_SCHEMA = "blob binary, rule string, version int, spans array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of a group of the match."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 0


#: Kinds reported first at equal positions come first. The patterns are the
#: published shapes of each kind of credential.
RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=6),
    Rule("access", 1, r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", 1, r"(?<![0-9a-f])[0-9a-f]{24,}"),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", 2, r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("code_host", 2, r"gh[opsur]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{82,}"),
    Rule("url_login", 2, r"://[^\s/:@]+:[^\s/:@]{3,}@"),
)


def find_spans(text: Column, rule: Rule) -> Column:
    """Leftmost non-overlapping matches as (start, end) in code points, end exclusive.

    The text between matches and the matches themselves alternate, so their
    lengths add up to the positions. Adding to an array copies it, so positions
    are summed within runs of RUN matches, and the runs are then moved to their
    places: the time stays in proportion to the number of matches.
    """
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    between = F.split(text, rule.pattern, -1)
    sized = F.zip_with(whole, between, lambda m, gap: F.struct(
        F.char_length(gap).alias("gap"), F.char_length(m).alias("size"),
        F.char_length(F.regexp_extract(m, rule.pattern, rule.group)).alias("held")
        if rule.group else F.char_length(m).alias("held")))
    # zip_with pads the matches with one null for the text after the last of them.
    matches = F.filter(sized, lambda m: m["size"].isNotNull())
    none = F.array().cast("array<struct<start:int,end:int>>")

    def add_match(state: Column, m: Column) -> Column:
        begin = state["at"] + m["gap"]
        end = begin + m["size"]
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(m["held"] >= rule.least, F.concat(state["found"], span))
                        .otherwise(state["found"]).alias("found"))

    def add_run(state: Column, run: Column) -> Column:
        moved = F.transform(run["found"], lambda s: F.struct(
            (s["start"] + state["at"]).alias("start"), (s["end"] + state["at"]).alias("end")))
        return F.struct((state["at"] + run["at"]).alias("at"), F.concat(state["found"], F.array(moved)).alias("found"))

    def placed(all_matches: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(all_matches), F.lit(1)), F.lit(RUN))
        runs = F.transform(firsts, lambda first: F.aggregate(
            F.slice(all_matches, first, RUN), F.struct(F.lit(0).alias("at"), none.alias("found")), add_match))
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<start:int,end:int>>>").alias("found"))
        return F.aggregate(runs, start, add_run, lambda state: F.flatten(state["found"]))

    # The one-element array lets every run read the matches without finding them again.
    found = F.transform(F.array(matches), placed)[0]
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def content_versions(docs: DataFrame, path_col: str, text_col: str) -> DataFrame:
    """Each version of each path with the address of its content."""
    return docs.select(F.col(path_col).alias("path"),
                       F.unhex(F.sha2(whole_text(F.col(text_col)), 256)).alias("blob"))


def scan_unseen(docs: DataFrame, text_col: str = "text", ledger: DataFrame | None = None,
                rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows for the contents and rule versions that ledger lacks.

    Each distinct content is scanned once, however many paths and versions hold
    it. Append the result to the ledger table for the next run.
    """
    text = whole_text(F.col(text_col))
    blobs = docs.select(F.unhex(F.sha2(text, 256)).alias("blob"), text.alias("content"))
    wanted = [f"{r.kind}:{r.version}" for r in rules]
    if ledger is not None:
        done = (ledger.groupBy("blob").agg(
            F.collect_set(F.concat_ws(":", "rule", F.col("version").cast("string"))).alias("done"))
            .where(F.size(F.array_except(F.array(*map(F.lit, wanted)), "done")) < len(wanted)))
        blobs = blobs.join(spread_for_join(done), "blob", "left").where(
            F.col("done").isNull() | (F.size(F.array_except(F.array(*map(F.lit, wanted)), "done")) > 0))
    else:
        blobs = blobs.withColumn("done", F.array().cast("array<string>"))
    blobs = blobs.dropDuplicates(["blob"])
    scans = [F.when(F.array_contains(F.coalesce("done", F.array().cast("array<string>")), name), None).otherwise(
        F.struct(F.lit(r.kind).alias("rule"), F.lit(r.version).alias("version"),
                 find_spans(F.col("content"), r).alias("spans"))) for r, name in zip(rules, wanted, strict=True)]
    return (blobs.select("blob", F.explode(F.filter(F.array(*scans), lambda s: s.isNotNull())).alias("s"))
            .select("blob", "s.rule", "s.version", "s.spans"))


def findings_by_path(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """versions with their findings: array of (start, kind_order, kind, end), sorted.

    Every version gets a row, with an empty array where its content holds nothing.
    """
    order = F.create_map(*(F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)))
    current = F.array(*(F.lit(f"{r.kind}:{r.version}") for r in rules))
    found = (ledger.where((F.size("spans") > 0)
                          & F.array_contains(current, F.concat_ws(":", "rule", F.col("version").cast("string"))))
             .select("blob", F.transform("spans", lambda s: F.struct(
                 s["start"].alias("start"), order[F.col("rule")].alias("kind_order"),
                 F.col("rule").alias("kind"), s["end"].alias("end"))).alias("spans"))
             .groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("findings")))
    none = F.array().cast("array<struct<start:int,kind_order:int,kind:string,end:int>>")
    return (versions.join(spread_for_join(found), "blob", "left")
            .withColumn("findings", F.coalesce("findings", none)))


def find_secrets(docs: DataFrame, path_col: str = "doc_id", text_col: str = "text",
                 ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> tuple[DataFrame, DataFrame]:
    """Scan what ledger has not seen; return the findings by path and the new ledger rows.

    Null text counts as empty, a null path keeps its row, repeated rows each get
    one, and columns other than the two named are ignored.
    """
    fresh = saved(scan_unseen(docs, text_col, ledger, rules), "secret-ledger")
    known = fresh if ledger is None else ledger.select(*fresh.columns).unionByName(fresh)
    return findings_by_path(content_versions(docs, path_col, text_col), known, rules), fresh
