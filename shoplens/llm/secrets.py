"""Finding credentials, and telling live ones from examples by who holds them.

A key that stands in many repositories of several owners was copied from documentation. Any other
looks live, also one that its owner uses in a few places or that somebody else has copied.
Candidates are found in each text, their hashes are counted by distinct repositories and owners
over the whole corpus, and each document learns how many of its candidates are which.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from . import common

#: A private key from its first to its last line. Where the last line is missing, the key ends with
#: its encoded lines, the last of which may be short. Line breaks can be escaped, quoted or indented.
_BREAK = r"""(?:[\s>#*"',+]|\\[nrt])++"""
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:(?!-----)[\s\S])*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_BREAK}(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+(?:{_BREAK}[A-Za-z0-9+/=]{{24,}}+)*+"
    rf"(?:(?<=[A-Za-z0-9+/=]{{24}}){_BREAK}[A-Za-z0-9+/]++(?:=++|(?=[\r\n\\\"']|\z)))?+)"
)
#: Kind, what leads to the credential, the credential, and its fewest characters.
KINDS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", r"[A-Za-z0-9+/_.=-]+", 12),
    ("access", "", r"AKIA[A-Z0-9]{14,}", 18),
    ("hex", "", r"[0-9a-f]{16,}", 16),
    ("hosting", "", r"gh[pousr]_[A-Za-z0-9]{36,}", 40),
    ("chat", "", r"xox[abprs]-[A-Za-z0-9-]{10,}", 15),
    ("private_key", "", PRIVATE_KEY, 20),
)
BASE = ("assign", "access", "hex")
#: Private-use characters that mark a match, its credential and its end while it is measured.
OPEN, BODY, CLOSE, OTHER = "\uE000", "\uE001", "\uE002", "\uE003"
#: An example stands in at least so many repositories, of at least so many owners.
EXAMPLE_REPOSITORIES, EXAMPLE_OWNERS = 10, 3
PLACEHOLDER = "[credential removed]"
SPANS = "array<struct<start:int,kind_order:int,kind:string,end:int,body:int,secret:string>>"
#: Matches whose positions are summed together, and characters that are redacted together.
BLOCK, REDACTED = 64, 1 << 16


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often and deep inside it is read."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _sums_before(sizes: Column) -> Column:
    """For each element of an array the sum of those before it.

    Sums are taken inside blocks and then over blocks, as one sum for each element would take
    quadratic time on texts with many matches.
    """
    total = lambda numbers: F.aggregate(numbers, F.lit(0), lambda a, x: a + x)
    blocks = lambda all_sizes: F.transform(F.sequence(F.lit(1), F.size(all_sizes), F.lit(BLOCK)), lambda i: F.slice(all_sizes, i, BLOCK))
    sums = lambda numbers, first: F.transform(numbers, lambda _, i: first + total(F.slice(numbers, F.lit(1), i)))
    joined = lambda cut: _once(F.transform(cut, total), lambda totals: F.flatten(F.transform(cut, lambda block, k: _once(total(F.slice(totals, F.lit(1), k)), lambda first: sums(block, first)))))
    return _once(sizes, lambda all_sizes: _once(blocks(all_sizes), joined))


def _spans(text: Column, order: int, kind: str, lead: str, body: str, least: int) -> Column:
    """All matches of one kind as structs, from the leftmost on and without overlap."""
    marked = F.regexp_replace(text, f"({lead})({body})", f"{OPEN}$1{BODY}$2{CLOSE}")

    def span(piece: Column, start: Column) -> Column:
        body_at, end_at = F.instr(piece, BODY), F.instr(piece, CLOSE)
        found = F.substring(piece, body_at + 1, end_at - body_at - 1)
        return F.when(F.length(found) >= least, F.struct(
            start.alias("start"), F.lit(order).alias("kind_order"), F.lit(kind).alias("kind"), (start + end_at - 2).alias("end"),
            (start + body_at - 1).alias("body"), F.sha2(found, 256).alias("secret"),
        ))

    # the first piece stands before all matches; each other one begins with a match and holds two marks
    sizes = lambda pieces: F.transform(pieces, lambda x, i: F.length(x) - F.when(i > 0, 2).otherwise(0))
    spans = _once(F.split(marked, OPEN), lambda pieces: F.filter(F.zip_with(pieces, _sums_before(sizes(pieces)), span), lambda x: x.isNotNull()))
    return F.when(text.rlike(f"{lead}{body}"), spans).otherwise(F.from_json(F.lit("[]"), SPANS))


def find_candidates(text: Column) -> Column:
    """Array of candidate credentials: kind, start, end (exclusive) and where the credential begins."""
    plain = F.translate(F.coalesce(text, F.lit("")), OPEN + BODY + CLOSE, OTHER * 3)
    return F.array_sort(F.flatten(F.array(*(_spans(plain, i, *kind) for i, kind in enumerate(KINDS)))))


def ownership(found: DataFrame) -> DataFrame:
    """Per credential hash: in how many distinct repositories and with how many owners it occurs.

    ``found`` has ``secret``, ``repository`` and ``owner``. Both counts come from rows that were
    made distinct first, so a key that fills a third of the corpus is summed in every task.
    """
    held = found.groupBy("secret", "owner", "repository").agg(F.lit(1).alias("one"))
    repositories = held.groupBy("secret", "repository").agg(F.lit(1).alias("one")).groupBy("secret").agg(F.count("*").alias("n_repositories"))
    owners = found.groupBy("secret", "owner").agg(F.lit(1).alias("one")).groupBy("secret").agg(F.count("*").alias("n_owners"))
    return repositories.join(owners, "secret")


def scan_secrets(documents: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """``doc_id``, ``text_key`` and the ``spans`` of each row, each span with ``live``.

    A credential is ``live`` unless ``EXAMPLE_REPOSITORIES`` and ``EXAMPLE_OWNERS`` hold it. Null and empty texts have
    no spans; a null owner counts as one owner. ``text_key`` tells apart rows that share a doc_id.
    """
    key = F.xxhash64("text")
    rows = common.checkpoint(documents.select("doc_id", key.alias("text_key"), F.col(repository).alias("repository"), F.col(owner).alias("owner"), find_candidates(F.col("text")).alias("spans")))
    found = rows.select("doc_id", "text_key", "repository", "owner", F.explode("spans").alias("span")).withColumn("secret", F.col("span.secret"))
    live = (F.col("n_repositories") < EXAMPLE_REPOSITORIES) | (F.col("n_owners") < EXAMPLE_OWNERS)
    judged = (
        found.join(ownership(found), "secret").select(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"), F.col("span").withField("live", live).alias("span"))
        .groupBy("found_id", "found_key").agg(F.array_sort(F.collect_set("span")).alias("found"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key"))
    none = F.from_json(F.lit("[]"), SPANS.replace("secret:string", "secret:string,live:boolean"))
    return rows.join(judged, same, "left").select("doc_id", "text_key", F.coalesce("found", none).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every live credential replaced; overlapping spans are replaced once.

    The text is taken in parts, so that long ones are not copied anew for each credential.
    """

    def part(first: Column, live: Column) -> Column:
        last, own = first + REDACTED, F.substring(text, first + 1, F.lit(REDACTED))

        def cut(whole: Column) -> Column:
            def step(state: Column, span: Column) -> Column:
                before = F.substring(whole, state["at"] - first + 1, F.greatest(span["body"] - state["at"], F.lit(0)))
                mark = F.when(span["body"] >= first, PLACEHOLDER).otherwise("")  # else it stands in the part before
                fresh = span["end"] > state["at"]
                return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(fresh, F.concat(state["out"], before, mark)).otherwise(state["out"]).alias("out"))

            rest = lambda state: F.when(state["at"] < last, F.concat(state["out"], F.substring(whole, state["at"] - first + 1, F.lit(REDACTED)))).otherwise(state["out"])
            within = F.filter(live, lambda x: (x["end"] > first) & (x["body"] < last))
            return F.aggregate(within, F.struct(first.alias("at"), F.lit("").alias("out")), step, rest)

        return _once(own, cut)

    firsts = F.sequence(F.lit(0), F.length(text), F.lit(REDACTED))
    redacted = _once(F.filter(spans, lambda x: x["live"]), lambda live: F.array_join(F.transform(firsts, lambda first: part(first, live)), ""))
    return F.when(F.exists(spans, lambda x: x["live"]), redacted).otherwise(text)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many credentials of each kind, where, and how many look live."""
    scanned = scan_secrets(common.table(spark, folder, "documents"))
    named = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    is_kind = lambda kind: lambda x: x["kind"] == kind
    count = lambda test: F.size(F.filter("spans", test)).cast("long")
    return scanned.select(
        "doc_id",
        *(F.size(F.filter("spans", is_kind(kind))).cast("long").alias(f"n_{kind}") for kind in BASE),
        F.sha2(named(F.filter("spans", lambda x: x["kind"].isin(*BASE))), 256).alias("base_sha256"),
        named(F.col("spans")).alias("spans"),
        count(lambda x: x["live"]).alias("n_live"),
        count(lambda x: ~x["live"]).alias("n_copied"),
    )
