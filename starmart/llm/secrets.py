"""Find credentials in texts with an inverted index of trigrams.

Each rule's regular expression gives a Boolean query over trigrams. The postings of those trigrams,
built over all documents, are intersected to find each rule's candidates, and only these are
matched against the expression. A rule without mandatory trigrams is matched against every text.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import stored
from starmart.llm.trigrams import trigram_query


@dataclass(frozen=True)
class Rule:
    """What a kind of secret looks like; a match counts if the group is long enough."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: `{16,}` and `{24,}` find the same spans as `+` with a length test: a run that is too short holds
#: no start of a longer one. In `assign` a short value still uses up its key, so the length is tested after matching.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

#: What stands between the lines of an encoded key: white space, also escaped, and the quotes or marks of code around it.
_BETWEEN = r"""(?:\\[nrt]|[\s\\"'+,>#*|])"""
#: Further lines of a key. The last may be short, and has to end its line.
_MORE_LINES = rf"""(?:{_BETWEEN}++[A-Za-z0-9+/]{{16,}}+=*+)*+(?:{_BETWEEN}++=?[A-Za-z0-9+/]{{1,15}}+=*+(?=["'\\]|[^\S\n]*+(?:\n|\Z|-----)))?"""
#: How the encoding of a private key starts: a sequence whose first member is a version number.
_KEY_START = r"M(?:[A-Za-z0-9+/]{2}CAQ[AE]|I[GH][A-Za-z0-9+/]AgE[AB]|II[A-Za-z0-9+/]{3}IBA)[A-Za-z0-9+/]{32,}+"
#: Two long lines in a row with capitals, small letters and digits.
_LONG_LINES = rf"(?=[A-Za-z0-9+/]{{60}})(?=[a-z0-9+/]*+[A-Z])(?=[A-Z0-9+/]*+[a-z])(?=[A-Za-z+/]*+[0-9])[A-Za-z0-9+/]++{_BETWEEN}++[A-Za-z0-9+/]{{60,}}+=*+"
_KEY_FIELDS = rf"(?:{_BETWEEN}*+(?:Proc-Type|DEK-Info|Version|Comment):[^\n\\]*+)*+"
_KEY_END = rf"(?:{_BETWEEN}*+-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----)?"

#: A private key with its header, or the lines of one that lost it. Certificates and public keys match outside the group,
#: so they don't count and their lines aren't taken for a key's.
PRIVATE_KEY = (
    rf"-----BEGIN (?![A-Z ]*PRIVATE KEY)[A-Z0-9 ]+-----{_MORE_LINES}"
    rf"|(-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----{_KEY_FIELDS}{_MORE_LINES}{_KEY_END}"
    rf"|(?<![A-Za-z0-9+/=])(?:{_KEY_START}|{_LONG_LINES}){_MORE_LINES}{_KEY_END})"
)

#: Published formats of other credentials.
TOKEN_RULES = (
    Rule("private_key", PRIVATE_KEY, 1),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("repository_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment_key", r"[rs]k_live_[A-Za-z0-9]{24,}"),
    Rule("service_key", r"AIza[A-Za-z0-9_-]{35}"),
)

REDACTED = "[secret]"

#: Matches whose places are added up together. Adding to a list copies it, so long lists are made of blocks.
BLOCK = 512


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """What `use` makes of a value that it needs for many elements; the value is worked out only once."""
    return F.transform(F.array(value), use)[0]


def trigram_postings(documents: DataFrame, wanted: list[str]) -> DataFrame:
    """(trigram, doc_id) for each wanted trigram that a whole text holds, in either case."""
    lowered = documents.where("text is not null").select("doc_id", F.lower("text").alias("lowered"))
    held = F.array_compact(F.array(*[F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in wanted]))
    return lowered.select("doc_id", F.explode(held).alias("trigram"))


def candidates(documents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """doc_id and the kinds of secret its text may hold, for rules that have mandatory trigrams."""
    spark = documents.sparkSession
    clauses = [
        (rule.kind, number, trigram, len(clause))
        for rule in rules
        for number, clause in enumerate(trigram_query(rule.pattern))
        for trigram in clause
    ]
    if not clauses:
        return documents.select("doc_id", F.array().cast("array<string>").alias("kinds")).limit(0)
    wanted = sorted({trigram for _, _, trigram, _ in clauses})
    # The clauses follow from the rules, not from the data, so broadcasting them is safe.
    terms = F.broadcast(spark.createDataFrame(clauses, "kind string, clause int, trigram string, size int"))
    met = (
        trigram_postings(documents, wanted)
        .distinct()
        .join(terms, "trigram")
        .groupBy("doc_id", "kind", "clause", "size")
        .count()
        .where("count = size")
    )
    return met.groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def spans_of(rule: Rule) -> Column:
    """The rule's matches in the column `text` as structs of start, end and kind.

    Splitting a text at a pattern gives what lies between the matches, so running lengths of gaps
    and matches are the matches' places, in code points.
    """
    pattern, span = F.lit(rule.pattern), "array<struct<start:bigint,end:bigint,kind:string>>"
    pairs = F.arrays_zip(
        F.split("text", rule.pattern, -1).alias("gap"),
        F.regexp_extract_all("text", pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("part"),
    )
    none, zero = F.array().cast(span), F.lit(0).cast("bigint")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["match"]), F.lit(0))
        found = F.array(F.struct(start.alias("start"), end.alias("end"), F.lit(rule.kind).alias("kind")))
        counts = F.coalesce(F.length(pair["part"]) >= max(1, rule.least), F.lit(False))
        return F.struct(end.alias("at"), F.when(counts, F.concat(state["spans"], found)).otherwise(state["spans"]).alias("spans"))

    def add_block(state: Column, block: Column) -> Column:
        blocks = lambda inner: F.struct(inner["at"].alias("at"), F.concat(state["blocks"], F.array(inner["spans"])).alias("blocks"))
        return F.aggregate(block, F.struct(state["at"].alias("at"), none.alias("spans")), add, blocks)

    def in_blocks(pairs: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(pairs), F.lit(BLOCK))
        blocks = F.transform(firsts, lambda first: F.slice(pairs, first, F.lit(BLOCK)))
        start = F.struct(zero.alias("at"), F.array().cast(f"array<{span}>").alias("blocks"))
        return F.aggregate(blocks, start, add_block, lambda state: F.flatten(state["blocks"]))

    return F.when(F.col("text").rlike(rule.pattern), once(pairs, in_blocks)).otherwise(none)


def placed(order: int) -> Callable[[Column], Column]:
    """A span with its rule's number behind its start, to sort by."""
    return lambda s: F.struct(s["start"], F.lit(order).alias("rule"), s["end"], s["kind"])


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + TOKEN_RULES) -> DataFrame:
    """All columns of the documents and `secrets`: structs of start, end and kind in order of place.

    Places count code points, the end exclusive. Spans at one place stand in the order of the rules.
    Null and empty texts have none. Rows with a null or repeated doc_id are all kept and scanned.
    """
    indexed = {rule.kind for rule in rules if trigram_query(rule.pattern)}
    # Only candidates are written: a small share of the documents.
    may_hold = stored(candidates(documents, rules), "secret-candidates").select(F.col("doc_id").alias("_candidate"), F.col("kinds").alias("_kinds"))
    joined = documents.join(may_hold, F.col("doc_id") == F.col("_candidate"), "left")
    found = []
    for order, rule in enumerate(rules):
        spans = spans_of(rule)
        if rule.kind in indexed:
            candidate = F.col("doc_id").isNull() | F.coalesce(F.array_contains("_kinds", rule.kind), F.lit(False))
            spans = F.when(candidate, spans).otherwise(F.array().cast("array<struct<start:bigint,end:bigint,kind:string>>"))
        found.append(F.transform(spans, placed(order)))
    ordered = F.transform(F.array_sort(F.concat(*found)), lambda s: F.struct(s["start"], s["end"], s["kind"]))
    return joined.withColumn("secrets", F.coalesce(ordered, F.array().cast("array<struct<start:bigint,end:bigint,kind:string>>"))).drop("_candidate", "_kinds")


def spans_text(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(documents: DataFrame, base: tuple[Rule, ...] = BASE_RULES, more: tuple[Rule, ...] = TOKEN_RULES) -> DataFrame:
    """Per document: how many spans each base rule has, a SHA-256 of the base spans, and all spans."""
    kinds = [rule.kind for rule in base]
    of_base = F.filter("secrets", lambda s: s["kind"].isin(kinds))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return find_secrets(documents, base + more).select(
        "doc_id", *map(count, kinds), F.sha2(spans_text(of_base), 256).alias("base_sha256"), spans_text(F.col("secrets")).alias("spans")
    )


def redacted(text: Column, secrets: Column) -> Column:
    """The text with every span of secrets replaced by a mark; spans that overlap share one.

    With starts and ends sorted apart, all earlier spans have ended before the n-th start exactly if the end before it in
    order has. What lies between those two places stays. Places are cut from four bytes a letter, so
    that none has to be counted from the text's beginning.
    """
    starts, ends = F.array_sort(secrets["start"]), F.array_sort(secrets["end"])
    zero, length = F.lit(0).cast("bigint"), F.length(text).cast("bigint")
    between = F.arrays_zip(F.concat(F.array(zero), ends).alias("from"), F.concat(starts, F.array(length)).alias("to"))
    kept = F.filter(between, lambda part: part["from"] <= part["to"])

    def cut(wide: Column) -> Column:
        # Decoding takes a byte order mark off, so each part gets one to lose.
        part = lambda p: F.concat(F.lit(b"\0\0\xfe\xff"), F.substring(wide, (p["from"] * 4 + 1).cast("int"), ((p["to"] - p["from"]) * 4).cast("int")))
        return F.array_join(F.transform(kept, lambda p: F.decode(part(p), "UTF-32")), REDACTED)

    return F.when(F.size(secrets) > 0, once(F.encode(F.make_valid_utf8(text), "UTF-32"), cut)).otherwise(text)
