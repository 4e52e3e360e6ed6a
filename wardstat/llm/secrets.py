"""Credentials in texts, with weak parts linked to each other, in DataFrame functions only.

Some strings are secrets by their shape alone. Others are only suspicious: a user name, a random
looking word, an address. Such weak parts are reported where complementary ones stand within the
same scope, a stretch of ``SCOPE`` characters: an identifier with a secret, an endpoint with both.
The parts of all texts are joined by overlapping intervals; a semi-join says whether a part has a
partner, so that a text full of parts yields no pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from wardstat.llm.common import read_documents, stored, text_of

#: Characters between the starts of parts that belong together.
SCOPE = 300


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    #: What the part is: an identifier, a secret or an endpoint.
    role: str
    #: Weak parts count only with their complements.
    weak: bool = False
    #: Group of the pattern that must have at least ``least`` characters.
    value: int = 0
    least: int = 1


#: In the order in which spans with equal starts are listed. Greedy runs need no test of their length
#: afterwards: a run that is long enough is matched from its start, a shorter one not at all.
KINDS = (
    Kind("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "secret", value=2, least=6),
    Kind("access", r"AKIA[A-Z0-9]{16,}", "identifier"),
    Kind("hex", r"[0-9a-f]{24,}", "secret"),
    Kind("identifier", r"""(?i:\b(?:user(?:name)?|login|client_?id|account))["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@+-]+)""", "identifier", True, 1, 3),
    Kind("random", r"(?<![A-Za-z0-9+/=])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{32,}={0,2}", "secret", True),
    Kind("endpoint", r"""\b(?:https?|ftp|ssh|postgres|mysql|mongodb)://[^\x00-\x20"'<>]+""", "endpoint", True),
)
BASE = 3
#: Roles that must stand in the scope of a weak part of each role.
COMPLEMENTS = {"identifier": ("secret",), "secret": ("identifier",), "endpoint": ("identifier", "secret")}


def _matches(text: Column, number: int, kind: Kind) -> Column:
    """Lengths of a pattern's matches, of the texts before and after them, and of their values."""
    lengths = lambda parts: F.transform(parts, F.length)
    found = lambda group: lengths(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(group)))
    return F.when(text.rlike(kind.pattern), F.struct(
        F.lit(number).alias("kind"), lengths(F.split(text, kind.pattern, -1)).alias("between"),
        found(0).alias("matches"), found(kind.value).alias("values")))


def _parts(read: DataFrame) -> DataFrame:
    """(row, kind, role, start, end) of all matches that are long enough."""
    kinds = read.select("row", F.explode("found").alias("f"))
    each = kinds.select("row", "f.kind", F.posexplode(F.arrays_zip("f.between", "f.matches", "f.values")).alias("nth", "m"))
    upto = Window.partitionBy("row", "kind").orderBy("nth")
    each = each.select("row", "kind", F.col("m.matches").alias("size"), F.col("m.values").alias("value"), F.sum(
        F.col("m.between") + F.coalesce(F.col("m.matches"), F.lit(0))).over(upto).alias("end"))
    least, roles = F.array(*[F.lit(k.least) for k in KINDS]), F.array(*[F.lit(k.role) for k in KINDS])
    return each.where(F.col("value") >= least[F.col("kind")]).select(
        "row", "kind", roles[F.col("kind")].alias("role"), (F.col("end") - F.col("size")).alias("start"), "end")


def _linked(parts: DataFrame) -> DataFrame:
    """The weak parts that have all their complements within SCOPE."""
    cells = parts.select(F.col("row").alias("other_row"), F.col("role").alias("other_role"), F.col("start").alias("other_start"),
                         F.explode(F.expr(f"sequence(start div {SCOPE} - 1, start div {SCOPE} + 1)")).alias("cell"))
    weak = parts.where(F.col("kind") >= BASE)
    kept = []
    for role, needed in COMPLEMENTS.items():
        own = weak.where(F.col("role") == role)
        for other in needed:
            partners = cells.where(F.col("other_role") == other)
            own = own.join(partners, (F.col("row") == F.col("other_row")) & (F.expr(f"start div {SCOPE}") == F.col("cell"))
                           & (F.abs(F.col("start") - F.col("other_start")) <= SCOPE), "left_semi")
        kept.append(own)
    return kept[0].union(kept[1]).union(kept[2])


def _listed(spans: Column) -> Column:
    """kind:start:end of each span, by start and kind, comma-joined."""
    names = F.array(*[F.lit(k.name) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per document with the credentials in its text.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (of the list of these spans) and spans
    (the list of all, weak parts with complements included). Spans are kind:start:end in characters,
    the end exclusive. A null text is an empty one. Rows that repeat an id are reported one by one.
    """
    text = text_of(docs)
    read = stored(docs.select(F.monotonically_increasing_id().alias("row"), docs["doc_id"].alias("doc_id"), F.array_compact(
        F.array(*[_matches(text, i, kind) for i, kind in enumerate(KINDS)])).alias("found")), "secret-matches")
    parts = stored(_parts(read), "secret-parts")
    reported = parts.where(F.col("kind") < BASE).union(_linked(parts))
    spans = reported.groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("spans"))
    all_rows = read.select("row", "doc_id").join(spans, "row", "left").withColumn(
        "spans", F.coalesce("spans", F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] < BASE)
    return all_rows.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                           F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in all documents."""
    return scan_secrets(read_documents(spark, data_dir))
