"""Secrets in texts, found once for each distinct text.

Files keep their content over many versions and copies. Each text gets an address, the
SHA-256 of its content, and a ledger records which rules have read which address and
what they found. A run scans only pairs of address and rule version that the ledger
lacks, adds them, and joins the findings back to every row that holds the text. A run
over unchanged rows scans nothing; a changed rule scans each distinct text once, for
that rule alone.

All steps are DataFrame expressions. A rule's matches and the text between them have
lengths, and running sums of these give the positions.

The ledger is a folder of Parquet files that runs append to. A run that stops half way
may leave rows of its own behind; a repeated row says the same and counts once. A null
text is an empty one and has no secrets. Copies, repeated rows and null ids each get
their row. An empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riffbase.llm.hot_keys import join_facts
from riffbase.session import materialise


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count if ``group`` has ``at_least`` characters. A changed
    pattern or limit needs a new ``version``."""

    kind: str
    pattern: str
    group: int
    at_least: int
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
    # Further credentials with a form of their own.
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    Rule("hosting", r"gh[opsur]_[A-Za-z0-9]{36,}", 0, 1),
    Rule("jwt", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 1),
]

# Up to this number of unread texts (about 10 MB of addresses) a later run picks them
# out before it moves any text.
BROADCAST_BLOBS = 100_000

LEDGER_SCHEMA = "blob string, rules array<string>, spans array<struct<start:int,rule:string,end:int>>"


def _read_ledger(versions: DataFrame, path: str) -> DataFrame:
    spark = versions.sparkSession
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


def _matches(rule: Rule) -> Column:
    """For each match the lengths of the text before it (since the last match), of the
    match and of its group; null if there is none."""
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split("text", rule.pattern, -1), F.length)
    hits = F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), F.length)
    values = F.transform(F.regexp_extract_all("text", pattern, F.lit(rule.group)), F.length) if rule.group else hits
    zipped = F.arrays_zip(gaps.alias("gap"), hits.alias("hit"), values.alias("value"))
    todo = F.array_contains("rules", rule.name) & F.col("text").rlike(rule.pattern)
    return F.when(todo, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.at_least).alias("at_least"), zipped.alias("matches")))


def find_spans(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Spans (``start``, ``rule``, ``end``; code points) per ``blob`` for rows of ``blob``, ``text``
    and ``rules``, the names of the rules to apply. Blobs without a span have no row."""
    found = blobs.select("blob", F.explode(F.array(*[_matches(r) for r in rules])).alias("m")).where("m is not null")
    each = found.select("blob", "m.rule", "m.at_least", F.posexplode("m.matches").alias("pos", "m"))
    upto = Window.partitionBy("blob", "rule").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    placed = each.withColumn("end", F.sum(F.col("m.gap") + F.col("m.hit")).over(upto).cast("int"))
    # The text after the last match has no match of its own.
    kept = placed.where(F.col("m.value") >= F.col("at_least"))
    span = F.struct((F.col("end") - F.col("m.hit")).alias("start"), "rule", "end")
    return kept.groupBy("blob").agg(F.array_sort(F.collect_list(span)).alias("spans"))


def scan_versions(versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan the texts of ``versions`` (``doc_id``, ``text``) that the ledger lacks and return
    ``doc_id``, ``blob`` and ``spans`` (``start``, ``kind``, ``end``) for each row."""
    texts = versions.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("blob", F.sha2("text", 256))
    paths = materialise(texts.select("doc_id", "blob"))
    names = F.array(*[F.lit(r.name) for r in rules])

    known = _read_ledger(versions, ledger)
    done = known.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("_done"))
    missing = paths.select("blob").distinct().join(done, "blob", "left")
    missing = missing.select("blob", F.array_except(names, F.coalesce("_done", F.array().cast("array<string>"))).alias("rules"))
    missing = materialise(missing.where(F.size("rules") > 0))
    if not missing.isEmpty():
        if not known.isEmpty() and missing.count() <= BROADCAST_BLOBS:
            texts = texts.join(F.broadcast(missing.select("blob")), "blob", "left_semi")
        # Copies are combined before the shuffle; all texts of a blob are the same.
        once = texts.groupBy("blob").agg(F.min("text").alias("text"))
        spans = find_spans(once.join(missing, "blob"), rules)
        none = F.array().cast("array<struct<start:int,rule:string,end:int>>")
        missing.join(spans, "blob", "left").select("blob", "rules", F.coalesce("spans", none).alias("spans")).write.mode("append").parquet(ledger)

    wanted = _read_ledger(versions, ledger).where(F.size("spans") > 0).select("blob", F.explode("spans").alias("s"))
    wanted = wanted.where(F.col("s.rule").isin([r.name for r in rules]))
    kind = F.substring_index("s.rule", "@", 1).alias("kind")
    found = wanted.groupBy("blob").agg(F.array_sort(F.collect_set(F.struct("s.start", kind, "s.end"))).alias("spans"))
    rows = join_facts(paths, found, "blob", F.col("doc_id"))
    return rows.withColumn("spans", F.coalesce("spans", F.array().cast("array<struct<start:int,kind:string,end:int>>")))
