"""Find secrets in texts, scanning each distinct text once per rule version.

Every version of every document is addressed by the SHA-256 of its text (its
blob). A ledger lists the pairs of blob and rule version that were scanned,
with what was found. A run scans only pairs that the ledger lacks, adds them,
and joins the findings back to every document that holds the blob, so copies,
unchanged files and re-runs cost no scan.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.texts import documents
from salesmart.operators.keys import checkpoint_dir
from salesmart.sources.storage import read_if_stored

_SPANS = "array<struct<start:bigint,stop:bigint>>"


@dataclass(frozen=True)
class SecretRule:
    """A pattern (Java syntax) and the least length of the match's ``group``, in characters."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        return hashlib.sha256(f"{self.pattern}\0{self.least}\0{self.group}".encode()).hexdigest()[:16]


ASSIGNMENT = SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2)
ACCESS_KEY = SecretRule("access", r"AKIA[A-Z0-9]+", 20)
HEX_KEY = SecretRule("hex", r"[0-9a-f]{24,}")
PROVIDER_TOKEN = SecretRule("provider", r"(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|eyJ[\w-]{10,}\.eyJ[\w-]{10,}\.[\w-]{10,})")
# The whole key: up to its END line or, where that is missing, all base64 lines that follow. The marks that quoting,
# escaping or a diff puts between the lines belong to it. Possessive steps keep long keys off the matcher's stack.
_BREAK = r"""[\s\\"'`>#*|,-]*+"""
PRIVATE_KEY = SecretRule("private_key", (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-{5,}+END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_BREAK}(?:Proc-Type|DEK-Info):[^\r\n]*+)*+(?:{_BREAK}[A-Za-z0-9+/]{{24,}}+=*+)*+"
    rf"(?:{_BREAK}[A-Za-z0-9+/]++=*+(?=[\x20\t]*+(?:[\r\n\\\"'`<]|\z)))?+)"))
BASE_RULES = (ASSIGNMENT, ACCESS_KEY, HEX_KEY)
RULES = (*BASE_RULES, PROVIDER_TOKEN, PRIVATE_KEY)


def _spans(rule: SecretRule) -> F.Column:
    """All matches of a rule in the column text, as character spans.

    The texts between the matches and the matches themselves alternate; their
    running length gives every position.
    """
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all("text", pattern, F.lit(0))
    steps = F.arrays_zip(F.split("text", rule.pattern, -1).alias("gap"), found.alias("match"))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(state: F.Column, part: F.Column) -> F.Column:
        a = state["at"] + F.length(part["gap"])
        b = a + F.length(part["match"])
        held = F.length(F.regexp_extract(part["match"], rule.pattern, rule.group)) if rule.group else b - a
        span = F.array(F.struct(a.alias("start"), b.alias("stop")))
        return F.struct(F.coalesce(b, a).alias("at"),
                        F.when(held >= rule.least, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate(steps, start, step, lambda state: state["spans"])
    return F.when(F.regexp_like("text", pattern), spans).otherwise(F.array().cast(_SPANS))


def versions_of(docs: DataFrame) -> DataFrame:
    """doc_id and text of ``docs`` with the blob that names the text; a null text counts as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select("doc_id", text.alias("text")).withColumn("blob", F.sha2("text", 256))


def scan_new(docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Scan what the ledger lacks; returns the new ledger rows (blob, kind, version, spans).

    ``docs`` needs doc_id and text. Texts are whole; every blob is scanned
    once, however many documents hold it.
    """
    versions = versions_of(docs)
    held = (versions.select("blob", "doc_id").groupBy("blob")
            .agg(F.min("doc_id").alias("doc_id"), F.lit(None).cast("array<string>").alias("seen")))
    if ledger is not None:
        seen = ledger.groupBy("blob").agg(F.collect_set(F.concat_ws(":", "kind", "version")).alias("seen"))
        every = F.array(*[F.lit(f"{r.kind}:{r.version}") for r in rules])
        held = (held.drop("seen").join(seen, "blob", "left")
                .where(F.col("seen").isNull() | (F.size(F.array_except(every, "seen")) > 0)))
    held = held.select(F.col("blob").alias("new_blob"), F.col("doc_id").alias("holder"), "seen")
    # One document per blob is scanned. The small side is hashed, so texts move once and are not sorted.
    texts = versions.join(held.hint("shuffle_hash"),
                          (F.col("blob") == F.col("new_blob")) & F.col("doc_id").eqNullSafe(F.col("holder")))
    found = F.array(*[
        F.when(F.coalesce(F.array_contains("seen", f"{r.kind}:{r.version}"), F.lit(False)), F.lit(None))
        .otherwise(F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), _spans(r).alias("spans")))
        for r in rules])
    scanned = texts.select("blob", F.explode(F.filter(found, lambda x: x.isNotNull())).alias("f")).select("blob", "f.*")
    # A repeated row of one document and text is scanned beside its twin; the ledger keeps one.
    return scanned.groupBy("blob", "kind", "version").agg(F.first("spans").alias("spans"))


def update_ledger(docs: DataFrame, path: str, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Add to the ledger stored at ``path`` what it lacks for ``docs``, and return all of it.

    The first run starts the ledger. Later ones scan only texts and rules that it does not list.
    """
    spark = docs.sparkSession
    scan_new(docs, read_if_stored(spark, path), rules).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def _found(ledger: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """blob and found, the spans of all rules in order, for blobs that hold any."""
    rank = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.kind), F.lit(i))])
    version = F.create_map(*[x for r in rules for x in (F.lit(r.kind), F.lit(r.version))])
    own = ledger.where((F.size("spans") > 0) & (version[F.col("kind")] == F.col("version")))
    return own.groupBy("blob").agg(F.sort_array(F.flatten(F.collect_list(F.transform(
        "spans", lambda s: F.struct(s["start"].alias("start"), rank[F.col("kind")].alias("rank"),
                                    F.col("kind").alias("kind"), s["stop"].alias("stop")))))).alias("found"))


def redact_secrets(docs: DataFrame, ledger: DataFrame, rules: tuple[SecretRule, ...] = RULES,
                   mark: str = "[secret]") -> DataFrame:
    """``docs`` with every found span replaced by ``mark`` in the column text; spans that touch or overlap share one."""
    found = _found(ledger, rules).select(F.col("blob").alias("__blob"), F.col("found").alias("__found"))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))

    def step(state: F.Column, span: F.Column) -> F.Column:
        ahead = F.substr(F.col("text"), state["at"].cast("int") + 1, (span["start"] - state["at"]).cast("int"))
        return F.struct(F.greatest(state["at"], span["stop"]).alias("at"),
                        F.when((span["start"] > state["at"]) | (state["at"] == 0), F.concat(state["out"], ahead, F.lit(mark)))
                        .otherwise(state["out"]).alias("out"))

    clean = F.aggregate("__found", start, step, lambda s: F.concat(s["out"], F.substr(F.col("text"), s["at"].cast("int") + 1)))
    text = F.when(F.col("__found").isNull(), F.col("text")).otherwise(clean)
    return (docs.withColumn("__key", F.sha2(F.coalesce("text", F.lit("")), 256))
            .join(found, F.col("__key") == F.col("__blob"), "left")
            .withColumn("text", text).select(*[F.col(f"`{c}`") for c in docs.columns]))


def findings(docs: DataFrame, ledger: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """One row per row of ``docs``: doc_id, blob and found, an array of (start, kind, stop) in order.

    Spans are in characters, the end exclusive; those that start together
    stand in the order of ``rules``. A document without secrets has an empty array.
    """
    empty = F.array().cast("array<struct<start:bigint,rank:int,kind:string,stop:bigint>>")
    return (versions_of(docs).select("doc_id", "blob").join(_found(ledger, rules), "blob", "left")
            .select("doc_id", "blob", F.coalesce("found", empty).alias("found")))


def _count(kind: str) -> F.Column:
    return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")


def _joined(found: F.Column) -> F.Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def new_ledger(spark: SparkSession) -> str:
    """A path in the checkpoint folder for a ledger that is not kept for later runs."""
    return f"{checkpoint_dir(spark).rstrip('/')}/salesmart-secret-ledger-{uuid.uuid4().hex}"


def document_secrets(spark: SparkSession, folder: str, ledger_path: str | None = None) -> DataFrame:
    """Secrets in every document: counts per base rule, a digest of the base spans and all spans.

    With a ``ledger_path``, texts that an earlier run scanned are not scanned again.
    """
    docs = documents(spark, folder)
    ledger = update_ledger(docs, ledger_path or new_ledger(spark))
    base = F.filter("found", lambda s: s["kind"].isin([r.kind for r in BASE_RULES]))
    counts = [_count(r.kind).alias(f"n_{r.kind}") for r in BASE_RULES]
    return findings(docs, ledger).select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"),
                                         _joined(F.col("found")).alias("spans"))
