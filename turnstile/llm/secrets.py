"""Secrets in documents, with multipart credentials linked by an interval join.

Three kinds of secret stand on their own: values assigned to a password-like
name, access-key ids, and long hexadecimal strings. Everything else that could
be a part of a credential (an account name, an endpoint, a random-looking
string) is only a weak candidate. It is reported when a part of another role
stands within the same scope, a stretch of ``SCOPE`` characters to either side.
Everything runs in Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.documents import read_documents
from turnstile.workspace import materialize

# Kinds in the order in which spans that start together are listed: pattern, the
# group whose length counts, the least length, and the role in a credential.
STRONG_KINDS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, "secret"),
    "access": (r"AKIA[A-Z0-9]+", 0, 20, "identifier"),
    "hex": (r"[0-9a-f]{24,}", 0, 24, "secret"),
}
WEAK_KINDS = {
    "account": (r"""(?i:(?:user(?:name|_?id)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]+)""", 0, 8, "identifier"),
    "endpoint": (r"""(?i:(?:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[A-Za-z0-9.:@/_-]+)""", 0, 10, "endpoint"),
    "random": (r"""(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])[A-Za-z0-9+/_=-]{20,}""", 0, 20, "secret"),
}
KINDS = STRONG_KINDS | WEAK_KINDS
ORDER = {kind: place for place, kind in enumerate(KINDS)}

# How far apart, in characters, the parts of one credential may start.
SCOPE = 300
MASK = "[SECRET]"
# Matches that one block of a running sum holds.
BLOCK_ITEMS = 128

SPAN = "struct<start:int,kind_no:int,end:int>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _running(items: Column, start: Column, state: str, step: Callable[[Column, Column], Column]) -> Column:
    """The states (of type ``state``) after each of the items.

    Appending copies what was there before, so only the states at which blocks of
    items start are gathered one by one, and then those within each block.
    """
    first = start.cast(state)

    def add_start(starts: Column, block: Column) -> Column:
        return F.concat(starts, F.array(F.aggregate(block, F.element_at(starts, -1), step)))

    def within(block: Column, at: Column) -> Column:
        states = F.aggregate(block, F.array(at), lambda done, item: F.concat(done, F.array(step(F.element_at(done, -1), item))))
        return F.slice(states, 2, BLOCK_ITEMS)

    def in_blocks(blocks: Column) -> Column:
        starts = F.aggregate(blocks, F.array(first), add_start)
        return F.flatten(F.zip_with(blocks, F.slice(starts, 1, F.size(blocks)), within))

    def cut(given: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(given), F.lit(1)), F.lit(BLOCK_ITEMS))
        return F.transform(firsts, lambda place: F.slice(given, place, BLOCK_ITEMS))

    return _bound(_bound(items, cut), in_blocks)


def _spans(text: Column, kind: str) -> Column:
    """The spans of one kind, leftmost first and without overlap.

    Spark finds the matches and the gaps between them; a span's place is the sum
    of what stands before it.
    """
    pattern, group, least, _ = KINDS[kind]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"), values.alias("value"))

    def after(last: Column, part: Column) -> Column:
        start = last["end"] + F.length(part["gap"])
        return F.struct(start.alias("start"), F.lit(ORDER[kind]).alias("kind_no"),
                        (start + F.coalesce(F.length(part["match"]), F.lit(0))).alias("end"),
                        F.coalesce(F.length(part["value"]) >= least, F.lit(False)).alias("counts"))

    nowhere = F.struct(F.lit(0), F.lit(0), F.lit(0), F.lit(False))
    placed = _running(parts, nowhere, "struct<start:int,kind_no:int,end:int,counts:boolean>", after)
    found = F.transform(F.filter(placed, lambda s: s["counts"]), lambda s: F.struct(
        s["start"].alias("start"), s["kind_no"].alias("kind_no"), s["end"].alias("end")))
    return F.when(text.rlike(pattern), found).otherwise(F.array()).cast(f"array<{SPAN}>")


def _role(kind_no: Column) -> Column:
    return reduce(lambda rest, kind: F.when(kind_no == ORDER[kind], KINDS[kind][3]).otherwise(rest), KINDS, F.lit(None))


def link_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The weak parts with a part of another role that starts within ``scope`` characters.

    ``parts`` has ``row`` and ``part`` (a span). The interval join works on cells
    of ``scope`` characters: all that a part needs to know of its own cell and of
    the two beside it is where each role starts first and last, so no pairs are made.
    """
    placed = parts.select("row", "part", _role(F.col("part.kind_no")).alias("role"),
                          F.floor(F.col("part.start") / scope).alias("cell"))
    present = placed.groupBy("row", "cell", F.col("role").alias("other")).agg(
        F.min("part.start").alias("first"), F.max("part.start").alias("last"))
    reach = present.select("row", "other", "first", "last", F.explode(
        F.array(F.col("cell") - 1, F.col("cell"), F.col("cell") + 1)).alias("cell"))
    near = (F.col("role") != F.col("other")) & (F.col("first") <= F.col("part.start") + scope) & (
        F.col("last") >= F.col("part.start") - scope)
    weak = placed.where(F.col("part.kind_no") >= len(STRONG_KINDS))
    return weak.join(reach, ["row", "cell"]).where(near).select("row", "part").distinct()


def _without_covered(weak: Column, strong: Column) -> Column:
    """Weak spans that touch no strong one.

    In order of their starts, a span must start behind the ends of all strong ones
    before it, and end before the start of the next strong one.
    """
    state = "struct<start:int,kind_no:int,end:int,bound:int>"

    def walk(spans: Column, first_bound: int, bound: Callable[[Column, Column], Column]) -> Column:
        def after(last: Column, span: Column) -> Column:
            new = F.when(span["kind_no"] < len(STRONG_KINDS), bound(last["bound"], span)).otherwise(last["bound"])
            return F.struct(span["start"].alias("start"), span["kind_no"].alias("kind_no"), span["end"].alias("end"), new.alias("bound"))
        return _running(spans, F.struct(F.lit(0), F.lit(0), F.lit(0), F.lit(first_bound)), state, after)

    def is_strong(span: Column) -> Column:
        return span["kind_no"] < len(STRONG_KINDS)

    forward = walk(F.array_sort(F.concat(strong, weak)), 0, lambda last, span: F.greatest(last, span["end"]))
    open_before = F.filter(forward, lambda s: is_strong(s) | (s["bound"] <= s["start"]))
    backward = walk(F.reverse(open_before), 2**31 - 1, lambda last, span: span["start"])
    free = F.transform(F.filter(backward, lambda s: ~is_strong(s) & (s["bound"] >= s["end"])), lambda s: F.struct(
        s["start"].alias("start"), s["kind_no"].alias("kind_no"), s["end"].alias("end")))
    return F.when((F.size(weak) > 0) & (F.size(strong) > 0), free.cast(f"array<{SPAN}>")).otherwise(weak)


def find_secrets(docs: DataFrame, text: str = "text", scope: int = SCOPE) -> DataFrame:
    """Each row of ``docs`` as ``document``, with its secrets.

    ``strong`` and ``spans`` (strong and linked weak ones) list ``start``,
    ``kind_no`` (the place in KINDS) and ``end`` in code points, end exclusive,
    by start and then kind. NULL and empty texts have none; repeated rows each
    keep their own.
    """
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    scanned = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
                          F.monotonically_increasing_id().alias("row"), whole.alias("whole"))
    scanned = scanned.select("document", "row",
                             F.array_sort(F.concat(*[_spans(F.col("whole"), kind) for kind in STRONG_KINDS])).alias("strong"),
                             F.concat(*[_spans(F.col("whole"), kind) for kind in WEAK_KINDS]).alias("weak"))
    scanned = materialize(scanned.withColumn("weak", _without_covered(F.col("weak"), F.col("strong"))), "secret-candidates")
    parts = scanned.where(F.size("weak") > 0).select("row", F.explode(F.concat("strong", "weak")).alias("part"))
    linked = link_parts(parts, scope).groupBy("row").agg(F.collect_list("part").alias("linked"))
    spans = F.array_sort(F.concat("strong", F.coalesce("linked", F.array().cast(f"array<{SPAN}>"))))
    # Only rows with weak candidates are joined; all others stay where they are.
    undecided = scanned.where(F.size("weak") > 0).join(linked, "row", "left").select("document", "strong", spans.alias("spans"))
    return scanned.where(F.size("weak") == 0).select("document", "strong", F.col("strong").alias("spans")).union(undecided)


def mask_spans(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by a mask; overlapping spans share one."""
    def after(last: Column, span: Column) -> Column:
        opens = span["start"] >= last["end"]
        return F.struct(last["end"].alias("gap"), span["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"), opens.alias("opens"))

    def masked(found: Column) -> Column:
        # Four bytes for each character, so that a piece is found without reading what stands before it.
        def piece(encoded: Column, first: Column, last: Column) -> Column:
            return F.decode(F.substring(encoded, 4 * first + 1, 4 * (last - first)), "UTF-32")

        return _bound(F.encode(text, "UTF-32"), lambda encoded: F.concat(
            F.array_join(F.transform(F.filter(found, lambda s: s["opens"]), lambda s: F.concat(piece(encoded, s["gap"], s["start"]), F.lit(MASK))), ""),
            piece(encoded, F.element_at(found, -1)["end"], F.length(text))))

    nowhere = F.struct(F.lit(0), F.lit(0), F.lit(0), F.lit(False))
    merged = _running(spans, nowhere, "struct<gap:int,start:int,end:int,opens:boolean>", after)
    return F.when(F.size(spans) > 0, _bound(merged, masked)).otherwise(text)


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the secrets in their texts masked, and all columns as they were."""
    found = find_secrets(docs, text)
    return found.select(*[
        (mask_spans(F.col(f"document.`{c}`"), F.col("spans")) if c == text else F.col(f"document.`{c}`")).alias(c)
        for c in docs.columns])


def _listed(spans: str) -> Column:
    """Spans as kind:start:end, comma-joined."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(F.col(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind_no"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    found = find_secrets(docs)

    def count(kind: str) -> Column:
        return F.size(F.filter("strong", lambda s: s["kind_no"] == ORDER[kind])).cast("long").alias(f"n_{kind}")

    return found.select(F.col("document.doc_id"), *[count(kind) for kind in STRONG_KINDS],
                        F.sha2(_listed("strong"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
