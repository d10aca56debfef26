"""Site-spelling resolution: from free-text locations to registry keys.

Facts never carry a site key. A spelling resolves when it equals an alias
spelling exactly and every alias row with that spelling names one and the same
key. Spellings with conflicting keys, unknown spellings and nulls stay
unresolved; they are never guessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.typos import close_spellings


def alias_lookup(aliases: DataFrame) -> DataFrame:
    """One row per resolvable spelling: (location, location_key).

    A single partial aggregation (min and max key per spelling) keeps only
    spellings with exactly one distinct key; repeated alias rows count once.
    """
    return (
        aliases.groupBy("location")
        .agg(F.min("location_key").alias("location_key"), F.max("location_key").alias("_max_key"))
        .where(F.col("location_key") == F.col("_max_key"))
        .select("location", "location_key")
    )


def resolve_locations(facts: DataFrame, aliases: DataFrame, parts: int = 32) -> DataFrame:
    """Every fact row, unchanged, plus its ``location_key`` (null when the
    spelling does not resolve). Row count is preserved.

    The lookup side has at most one row per spelling, so the left join never
    fans out. A busy site's spelling can hold most rows, so each spelling is
    split into ``parts`` by a hash of the rest of the row, and the lookup, which
    is far smaller than the facts, has a copy for each part. The split holds
    whether or not the session re-plans skewed joins.
    """
    rest = [c for c in facts.columns if c != "location"]
    part = F.pmod(F.xxhash64(*rest), F.lit(parts)).cast("int") if rest else F.lit(0)
    lookup = alias_lookup(aliases).withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return facts.withColumn("_part", part).join(lookup, ["location", "_part"], "left").select(
        *facts.columns, "location_key")


def alias_conflicts(aliases: DataFrame) -> DataFrame:
    """Spellings that point to two or more distinct keys, with the keys."""
    return (
        aliases.groupBy("location")
        .agg(
            F.count_distinct("location_key").alias("n_keys"),
            F.array_join(F.array_sort(F.collect_set("location_key")), "; ").alias("keys"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .where(F.col("n_keys") >= 2)
        .select("location", "n_keys", "keys", "n_rows")
    )


def unmatched_locations(dissemination: DataFrame, aliases: DataFrame) -> DataFrame:
    """Non-subtotal dissemination spellings that reach no site, with the rows
    and books they carry. Facts are reduced per spelling before the join."""
    per_spelling = (
        dissemination.where(~F.col("location").eqNullSafe("TOTAL"))
        .groupBy("location")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(F.coalesce("books_distributed", F.lit(0))).alias("books_distributed"),
        )
    )
    return per_spelling.join(alias_lookup(aliases), on="location", how="left_anti")


def alias_components(aliases: DataFrame) -> DataFrame:
    """Group site keys linked, directly or through chains, by shared alias
    spellings: one row per key with its component (smallest key in it) and
    the component's numbers of distinct keys and spellings.

    Each spelling links its keys to its smallest key (a star, so no pairs of
    keys are formed within a spelling). Components of that key graph come
    from minimum-label propagation with pointer jumping: each round, every
    key takes the smallest label among itself and its neighbours, then the
    label of its label. Jumping halves chain lengths, so long chains settle in
    a logarithmic number of rounds. Rounds are joins and partial
    aggregations, checkpointed to the shared checkpoint folder; only the
    number of changed labels (one count) returns to the driver, and the loop
    runs until no label changes, which is the exact fixpoint.
    """
    from shelfspark.session import checkpoint_root

    checkpoint_root(aliases.sparkSession)
    edges = aliases.select("location", "location_key").where(F.col("location_key").isNotNull()).distinct()
    edges = edges.checkpoint(eager=True)
    hubs = edges.groupBy("location").agg(F.min("location_key").alias("hub"))
    star = (edges.join(hubs, "location").where(F.col("location_key") != F.col("hub"))
            .select(F.col("location_key").alias("src"), F.col("hub").alias("dst")))
    links = (star.unionByName(star.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
             .distinct().checkpoint(eager=True))
    labels = edges.select("location_key").distinct().withColumn("component", F.col("location_key"))
    while True:
        offered = (links.join(labels.withColumnRenamed("location_key", "dst"), "dst")
                   .select(F.col("src").alias("location_key"), "component"))
        spread = labels.unionByName(offered).groupBy("location_key").agg(F.min("component").alias("component"))
        jumped = (spread.join(spread.select(F.col("location_key").alias("component"),
                                            F.col("component").alias("_next")), "component")
                  .select("location_key", F.least("component", "_next").alias("component"))
                  .checkpoint(eager=True))
        changed = (jumped.alias("n").join(labels.alias("o"), "location_key")
                   .where(F.col("n.component") != F.col("o.component")).count())
        labels = jumped
        if changed == 0:
            break
    sizes = edges.join(labels, "location_key").groupBy("component").agg(
        F.count_distinct("location_key").alias("component_keys"),
        F.count_distinct("location").alias("component_spellings"))
    return labels.join(sizes, "component").select(
        "location_key", "component", "component_keys", "component_spellings")


def spelling_key(c) -> "F.Column":
    """Loose comparison form of a spelling: lower case, letters and digits
    only, so case, spacing, punctuation and a missing space after the colon
    no longer matter."""
    return F.regexp_replace(F.lower(c), r"[^\p{L}\p{N}]+", "")


def fuzzy_alias_suggestions(registry: DataFrame, aliases: DataFrame, *facts: DataFrame) -> DataFrame:
    """Suggest registry sites for fact spellings that match no alias exactly.

    Unmatched spellings (non-subtotal, over the given fact tables) are
    compared with every alias spelling and every ``<partner>: <name>`` of
    the registry through their loose form (``spelling_key``). Equal loose forms
    come first (``edits`` 0); a spelling without any is compared with those one or
    two typing errors away (see ``typos``), of which the nearest count. One key
    gives a suggestion; with several, all are counted but none is picked.
    """
    lookup = alias_lookup(aliases)
    unmatched = None
    for df in facts:
        books = F.col("books_distributed") if "books_distributed" in df.columns else F.lit(None).cast("bigint")
        part = (df.where(F.col("location").isNotNull() & (F.col("location") != "TOTAL"))
                .groupBy("location").agg(F.count(F.lit(1)).alias("n_rows"),
                                         F.sum(F.coalesce(books, F.lit(0))).alias("books")))
        unmatched = part if unmatched is None else unmatched.unionByName(part)
    unmatched = (unmatched.groupBy("location").agg(F.sum("n_rows").alias("n_rows"),
                                                   F.sum("books").cast("bigint").alias("books_distributed"))
                 .join(lookup, "location", "left_anti")
                 .withColumn("loose", spelling_key(F.col("location"))))
    candidates = (
        aliases.select(spelling_key(F.col("location")).alias("loose"), "location_key")
        .unionByName(registry.select(
            spelling_key(F.concat_ws(": ", "partner", "location_name")).alias("loose"), "location_key"))
        .where(F.col("loose") != "").distinct()
    )
    equal = unmatched.join(candidates, "loose").select("location", "location_key", F.lit(0).alias("edits"))
    others = unmatched.join(candidates, "loose", "left_anti")
    near = (close_spellings(others, candidates, "loose").join(others, "loose")
            .join(candidates.withColumnRenamed("loose", "near"), "near").select("location", "location_key", "edits"))
    # The nearest candidates of each spelling: the least number of edits, then their keys.
    best = (equal.unionByName(near).groupBy("location", "edits")
            .agg(F.count_distinct("location_key").alias("n_candidates"), F.min("location_key").alias("_first"))
            .groupBy("location").agg(F.min(F.struct("edits", "n_candidates", "_first")).alias("best")))
    matched = unmatched.join(best.select("location", "best.*"), "location")
    names = registry.select("location_key", "location_name", "partner")
    return (matched.withColumn("location_key", F.when(F.col("n_candidates") == 1, F.col("_first")))
            .join(names, "location_key", "left")
            .select("location", "location_key", "location_name", "partner", "n_candidates", "edits", "n_rows",
                    "books_distributed"))


def alias_coverage(aliases: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per fact table and partner tag: rows, rows whose spelling resolves
    exactly, and (for tables with a books column) books and resolved books,
    with the resolved share of rows in percent. Subtotal rows are left out.

    Facts are reduced per (table, partner, spelling) before the lookup join,
    so the join sees each spelling once per group however many rows carry it.
    """
    parts = None
    for name, df in tables.items():
        books = (F.coalesce(F.col("books_distributed"), F.lit(0)) if "books_distributed" in df.columns
                 else F.lit(None).cast("bigint"))
        part = (df.where(~F.col("location").eqNullSafe("TOTAL"))
                .groupBy(F.lit(name).alias("table_name"), "partner", "location")
                .agg(F.count(F.lit(1)).alias("n"), F.sum(books).alias("b")))
        parts = part if parts is None else parts.unionByName(part)
    resolved = parts.join(alias_lookup(aliases), "location", "left").withColumn(
        "_hit", F.col("location_key").isNotNull())
    out = resolved.groupBy("table_name", "partner").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("_hit"), F.col("n")).otherwise(0)).alias("n_resolved"),
        F.sum("b").alias("books"),
        F.sum(F.when(F.col("_hit"), F.col("b")).otherwise(F.lit(0).cast("bigint"))).alias("books_resolved"),
    )
    return out.select(
        "table_name", "partner",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_resolved").cast("bigint").alias("n_resolved"),
        F.col("books").cast("bigint").alias("books"),
        F.when(F.col("books").isNotNull(), F.col("books_resolved")).cast("bigint").alias("books_resolved"),
        F.round(F.lit(100.0) * F.col("n_resolved") / F.col("n_rows"), 1).alias("pct_rows_resolved"),
    )
