"""Secrets in texts, told from copied examples by how many owners share them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.store import stored

#: What each kind matches, the capture group that holds the secret, and its least length.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
#: Opaque strings: letters and digits mixed, long enough that chance does not repeat them.
OPAQUE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}"
#: The same with short runs left out early, for kinds whose base pattern drops them anyway.
FAST = {"access": r"AKIA[A-Z0-9]{16,}", "hex": r"(?<![0-9a-f])[0-9a-f]{24,}"}
PIECES = "array<struct<kind:string,number:int,gap:int,length:int,secret:string>>"


def pieces(text: Column, kind: str, pattern: str, group: int) -> Column:
    """All matches of ``pattern`` in order: how far each lies behind the one before, its length and its secret."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    secrets = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    zipped = F.slice(F.arrays_zip(gaps.alias("gap"), found.alias("match"), secrets.alias("secret")), 1, F.size(found))
    piece = lambda part, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("number"), part["gap"].alias("gap"), F.length(part["match"]).alias("length"), part["secret"].alias("secret")
    )
    return F.when(F.size(found) > 0, F.transform(zipped, piece)).otherwise(F.array().cast(PIECES))


def placed(matches: DataFrame) -> DataFrame:
    """Matches with ``start`` and ``end`` in code points, from the running sum of gaps and lengths before them."""
    so_far = F.sum(F.col("gap") + F.col("length")).over(Window.partitionBy("row", "kind").orderBy("number"))
    return matches.withColumn("end", so_far.cast("int")).withColumn("start", F.col("end") - F.col("length"))


def uncovered(spans: DataFrame) -> DataFrame:
    """All base spans, and the opaque ones that overlap none of them."""
    is_base = F.col("kind") != "opaque"
    by_start = Window.partitionBy("row").orderBy("start", is_base.desc())
    reached = F.max(F.when(is_base, F.col("end"))).over(by_start)
    backwards = Window.partitionBy("row").orderBy(F.desc("start"), is_base.asc())
    following = F.min(F.when(is_base, F.col("start"))).over(backwards.rowsBetween(Window.unboundedPreceding, -1))
    marked = spans.withColumn("reached", reached).withColumn("following", following)
    apart = (F.coalesce("reached", F.lit(0)) <= F.col("start")) & (F.col("following").isNull() | (F.col("following") >= F.col("end")))
    return marked.filter(is_base | apart).drop("reached", "following")


def written(found: Column) -> Column:
    """Spans as kind:start:end, by start and then in the order of kinds, joined by commas."""
    rank = lambda span: F.array_position(F.array(*map(F.lit, [*KINDS, "opaque"])), span["kind"])
    ordered = F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), rank(s).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    repository_col: str = "doc_id",
    owner_col: str = "source",
    most_owners: int = 1,
    most_repositories: int = 20,
) -> DataFrame:
    """Find secrets in whole texts and judge each by who else has it.

    Base patterns find assigned passwords and keys, access keys and long hex
    strings. Every candidate's hash is counted over the whole corpus by
    distinct repositories and distinct owners: one that at most
    ``most_owners`` owners and ``most_repositories`` repositories hold looks
    live; one that more share is a copied example. Opaque strings that no base
    pattern covers count as secrets only if they look live.

    Returns one row per input row: ``doc_id``; ``n_assign``, ``n_access``,
    ``n_hex`` and ``base_sha256`` of the base spans; ``spans`` with the added
    ones (kind ``opaque``); ``n_live`` and ``n_copied`` candidates. A null text
    is empty; a null repository or owner counts as one of its own. An empty table
    gives no rows. Time grows in proportion to a text's matches. Uses SQL functions
    only.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    patterns = {kind: (FAST.get(kind, pattern), group) for kind, (pattern, group, _) in KINDS.items()} | {"opaque": (OPAQUE, 0)}
    scanned = stored(
        docs.select(
            F.col(id_col).cast("long").alias("id"),
            F.monotonically_increasing_id().alias("row"),
            F.coalesce(F.col(repository_col).cast("string"), F.lit("")).alias("repository"),
            F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
            F.concat(*(pieces(text, kind, *rule) for kind, rule in patterns.items())).alias("pieces"),
        ),
        "secret_matches",
    )
    long_enough = F.create_map(*(F.lit(x) for kind, (_, _, least) in KINDS.items() for x in (kind, least)))[F.col("kind")] <= F.length("secret")
    mixed = F.col("secret").rlike("[0-9]") & F.col("secret").rlike("[A-Za-z]")
    matches = placed(scanned.select("row", "repository", "owner", F.inline("pieces")))
    candidates = uncovered(matches.filter(F.when(F.col("kind") == "opaque", mixed).otherwise(long_enough)))
    hashed = stored(candidates.select("row", "repository", "owner", "kind", "start", "end", F.sha2("secret", 256).alias("hash")), "secret_candidates")
    # Distinct holders first, so a secret copied everywhere arrives as few rows.
    holders = hashed.select("hash", "owner", "repository").distinct().groupBy("hash", "owner").agg(F.count("*").alias("repositories"))
    counted = holders.groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    live = (F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories)
    is_base, span = F.col("kind") != "opaque", F.struct("kind", "start", "end")
    judged = (
        hashed.join(counted, "hash")
        .groupBy("row")
        .agg(
            F.count_if(live).alias("n_live"),
            F.count_if(~live).alias("n_copied"),
            *(F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in KINDS),
            F.collect_list(F.when(is_base, span)).alias("base"),
            F.collect_list(F.when(is_base | live, span)).alias("all"),
        )
    )
    spans = lambda name: written(F.coalesce(name, F.array().cast("array<struct<kind:string,start:int,end:int>>")))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return scanned.join(judged, "row", "left").select(
        F.col("id").alias("doc_id"),
        *(count(f"n_{kind}") for kind in KINDS),
        F.sha2(spans("base"), 256).alias("base_sha256"),
        spans("all").alias("spans"),
        count("n_live"),
        count("n_copied"),
    )
