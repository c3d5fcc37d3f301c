"""Secrets in texts, told apart from published examples by who holds them.

Exact rules find assignments, cloud access keys and long hexadecimal strings;
those spans are always reported.  Private keys and other opaque tokens are
candidates only: a value that many owners publish, or that one owner has in many
documents, is an example copied from documentation, while one that only one or
two owners hold in a few places looks like a live credential.  So every
candidate's digest is counted over the whole corpus, by distinct documents and
owners, and those that are rare by both counts are added.

Everything is DataFrame expressions.  Texts are read once and never shuffled:
only digests and positions are, and the counts are combined before the
shuffle.  Secret values are not stored.  Defined results: a null or empty text
has no spans; a null owner is an owner of its own, and a row without an id a
document of its own.  Positions are code points,
the end is exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wrenchbay.session import checkpoint_root

ASSIGNED = r"""(?:(?i)password|passwd|secret|token|api_?key)(?-i)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": ASSIGNED,
    "access": "AKIA[A-Z0-9]+",
    "hex": "[0-9a-f]{32,}",  # runs of hexadecimal digits, so the shorter ones need no second look
    "key": "-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----[A-Za-z0-9+/=\\s]+",
    "opaque": "(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{32,}+",
}
KINDS = list(PATTERNS)
BASE_KINDS = KINDS[:3]
_OPEN, _CLOSE = "\u0001", "\u0002"
_SPANS = "array<struct<start:bigint,kind:int,end:bigint,value:string>>"


def _may_match(text: Column, kind: str) -> Column:
    """A cheap test that every text with a match of this kind passes."""
    if kind == "assign":
        low = F.lower(text)
        return low.contains("passw") | low.contains("secret") | low.contains("token") | low.contains("api")
    return {"access": text.contains("AKIA"), "key": text.contains("PRIVATE KEY-----")}.get(kind, F.col("long_run"))


def _marked(text: Column, kind: str) -> Column:
    """The text with marks around every match; empty where there can be none."""
    return F.when(_may_match(text, kind), F.regexp_replace(text, PATTERNS[kind], f"{_OPEN}$0{_CLOSE}")).otherwise("")


def _spans(marked: str, kind: int) -> Column:
    """Start, end and match of every marked stretch."""
    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.char_length(part)
        span = F.struct(state["at"].alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part.alias("value"))
        return F.struct(end.alias("at"), (~state["inside"]).alias("inside"),
                        F.when(state["inside"], F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit(False).alias("inside"), F.array().cast(_SPANS).alias("found"))
    parts = F.split(F.col(marked), f"[{_OPEN}{_CLOSE}]")
    return F.when(F.instr(marked, _OPEN) > 0, F.aggregate(parts, start, step)["found"]).otherwise(F.array().cast(_SPANS))


def _holds(span: Column) -> Column:
    """Whether a match is long enough for its kind, and for opaque tokens, not a word or a UUID."""
    value = span["value"]
    return (
        F.when(span["kind"] == 0, F.char_length(F.regexp_extract(value, ASSIGNED, 1)) >= 8)
        .when(span["kind"] == 1, F.char_length(value) >= 16)
        .when(span["kind"] == 4, value.rlike("[0-9]") & value.rlike("[A-Z]") & value.rlike("[a-z]")
              & ~value.rlike("^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$"))
        .otherwise(True)
    )


def _secret(span: Column) -> Column:
    """A digest of the secret itself: what is assigned, or the whole match."""
    value = F.when(span["kind"] == 0, F.regexp_extract(span["value"], ASSIGNED, 1)).otherwise(span["value"])
    return F.struct(span["start"].alias("start"), span["kind"].alias("kind"), span["end"].alias("end"),
                    F.sha2(value, 256).alias("value"))


def _joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def _holders(each: DataFrame) -> DataFrame:
    """Per value the number of its owners and documents.

    Repeats are dropped by value, owner and document first and then counted per
    owner, so that a value in very many documents is never gathered in one task.
    """
    places = each.select(
        F.col("span.value").alias("value"), "owner", "place", F.when(F.col("place").isNull(), F.col("row")).alias("unnamed")).distinct()
    return places.groupBy("value", "owner").agg(F.count(F.lit(1)).alias("documents")).groupBy("value").agg(
        F.count(F.lit(1)).alias("owners"), F.sum("documents").alias("documents"))


def find_secrets(docs: DataFrame, owner: str = "source", max_owners: int = 2, document: str = "doc_id", max_documents: int = 20) -> DataFrame:
    """Per document (doc_id, text and `owner`): counts and digest of the exact spans, all spans, and how many look live.

    A secret looks live if at most `max_owners` owners hold it, in at most
    `max_documents` documents.  Where a column names the repository of a text,
    `document` can be that column, so that copies within one count once.
    """
    checkpoint_root(docs.sparkSession)
    # The marks are control characters; where a text has them itself, another one takes their place.
    text = F.translate(F.coalesce("text", F.lit("")), _OPEN + _CLOSE, "\u0003\u0003")
    marked = docs.select("doc_id", F.col(owner).alias("owner"), F.col(document).alias("place"), text.alias("text"))
    # Hexadecimal strings and opaque tokens only stand in long runs of such characters.
    marked = marked.withColumn("long_run", F.col("text").rlike("(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{32}")).select(
        "doc_id", "owner", "place", *[_marked(F.col("text"), k).alias(k) for k in KINDS])
    spans = marked.select("doc_id", "owner", "place", F.concat(*[_spans(k, i) for i, k in enumerate(KINDS)]).alias("spans"))
    found = spans.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "owner", "place",
        F.array_sort(F.transform(F.filter("spans", _holds), _secret)).alias("spans")).checkpoint()

    each = found.select("row", "owner", "place", F.explode("spans").alias("span"))
    judged = each.withColumn("value", F.col("span.value")).join(_holders(each), "value").groupBy("row").agg(
        F.collect_set(F.when((F.col("owners") <= max_owners) & (F.col("documents") <= max_documents), F.col("value"))).alias("live"))

    exact = F.filter("spans", lambda s: s["kind"] < len(BASE_KINDS))
    rows = found.join(judged, "row", "left").withColumn("exact", exact)
    live = F.coalesce("live", F.array().cast("array<string>"))
    added = F.filter("spans", lambda s: (s["kind"] >= len(BASE_KINDS)) & F.array_contains(live, s["value"]) & ~F.exists(
        "exact", lambda e: (e["start"] < s["end"]) & (s["start"] < e["end"])))
    count = lambda k: F.size(F.filter("exact", lambda s: s["kind"] == k)).cast("long")
    return rows.withColumn("all", F.array_sort(F.concat("exact", added))).select(
        "doc_id", *[count(i).alias(f"n_{k}") for i, k in enumerate(BASE_KINDS)],
        F.sha2(_joined(F.col("exact")), 256).alias("base_sha256"), _joined(F.col("all")).alias("spans"),
        F.size(F.filter("all", lambda s: F.array_contains(live, s["value"]))).cast("long").alias("n_live"))
