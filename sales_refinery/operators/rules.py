"""Rule lookups: store name -> alias, store id -> region, alias keyword -> category.

Rules are data, not code. Each lookup is an equi-join against a rule table reduced to one
row per match key (the lowest priority wins), so a lookup never multiplies rows. Rule tables
are configuration-sized; they are broadcast when a row count proves them small and are
joined by shuffle otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sales_refinery.functions.text import fold_name, normalize_name
from sales_refinery.schema import NO_CATEGORY, UNKNOWN_REGION
from sales_refinery.session import bounded_broadcast

MATCH_KINDS = ("exact", "folded", "normalized")

# Most keyword rules turned into one CASE expression; larger keyword sets are matched by
# joining the keywords against every substring of each distinct alias instead.
MAX_CASE_KEYWORDS = 256

_PROBES = {
    "exact": lambda c: c,
    "folded": fold_name,
    "normalized": normalize_name,
}


def alias_rule_keys(rules: DataFrame, kinds: tuple[str, ...] = MATCH_KINDS) -> DataFrame:
    """One row per (match, key): the winning (lowest-priority) rule for that key.

    ``key`` is the rule source as stored for exact and folded rules (never trimmed) and
    its normal form for normalized rules, so every kind becomes an equality lookup.
    """
    key = F.when(F.col("match") == "normalized", normalize_name("source")).otherwise(F.col("source"))
    return (
        rules.where(F.col("match").isin(list(kinds)))
        .select("match", key.alias("key"), F.struct("priority", "target").alias("rule"))
        .groupBy("match", "key")
        .agg(F.min("rule").alias("rule"))
    )


def _probe_aliases(df: DataFrame, name_col: str, keys: DataFrame, kinds, broadcast: bool) -> DataFrame:
    """Add ``_alias_rule``: the best matching (priority, target) over all kinds, or NULL."""
    hits = []
    for kind in kinds:
        side = keys.where(F.col("match") == kind).select(
            F.col("key").alias(f"_key_{kind}"), F.col("rule").alias(f"_rule_{kind}")
        )
        if broadcast:
            side = F.broadcast(side)
        df = df.join(side, _PROBES[kind](F.col(name_col)) == F.col(f"_key_{kind}"), "left").drop(
            f"_key_{kind}"
        )
        hits.append(F.col(f"_rule_{kind}"))
    best = F.least(*hits) if len(hits) > 1 else hits[0]
    return df.withColumn("_alias_rule", best).drop(*[f"_rule_{k}" for k in kinds])


def with_alias(
    df: DataFrame,
    alias_rules: DataFrame,
    name_col: str = "store_name",
    out_col: str = "store_alias",
    kinds: tuple[str, ...] = MATCH_KINDS,
    matched_col: str | None = None,
) -> DataFrame:
    """Add ``out_col``: the target of the lowest-priority matching alias rule, else the name.

    Exact rules compare bytes; folded rules compare the name lower-cased with outer ASCII
    spaces stripped; normalized rules compare normal forms of both sides. With
    ``matched_col``, also add whether any rule matched.
    """
    keys, small = bounded_broadcast(alias_rule_keys(alias_rules, kinds), bound_by=alias_rules)
    if small:
        out = _probe_aliases(df, name_col, keys, kinds, broadcast=True)
    else:
        names = df.select(name_col).where(F.col(name_col).isNotNull()).distinct()
        mapping = _probe_aliases(names, name_col, keys, kinds, broadcast=False)
        out = df.join(mapping, name_col, "left")
    out = out.withColumn(out_col, F.coalesce(F.col("_alias_rule.target"), F.col(name_col)))
    if matched_col:
        out = out.withColumn(matched_col, F.col("_alias_rule").isNotNull())
    return out.drop("_alias_rule")


def region_rule_keys(rules: DataFrame) -> DataFrame:
    """One row per store id with the region of its lowest-priority rule."""
    return (
        rules.groupBy("store_id")
        .agg(F.min(F.struct("priority", "region")).alias("rule"))
        .select(F.col("store_id").alias("_rule_store_id"), F.col("rule.region").alias("_rule_region"))
    )


def with_region(
    df: DataFrame,
    region_rules: DataFrame,
    id_col: str = "store_id",
    out_col: str = "region",
    default: str = UNKNOWN_REGION,
    matched_col: str | None = None,
) -> DataFrame:
    """Add ``out_col``: the region of the lowest-priority rule for the store id, else ``default``."""
    keys, _ = bounded_broadcast(region_rule_keys(region_rules), bound_by=region_rules)
    out = df.join(keys, F.col(id_col) == F.col("_rule_store_id"), "left")
    out = out.withColumn(out_col, F.coalesce(F.col("_rule_region"), F.lit(default)))
    if matched_col:
        out = out.withColumn(matched_col, F.col("_rule_region").isNotNull())
    return out.drop("_rule_store_id", "_rule_region")


def recode_case(col: Column, rules: list[tuple[str, str, str]], default: Column | None = None) -> Column:
    """CASE over ``(source, target, match)`` rules in priority order: the first match's target.

    The inline form of ``with_alias`` for a small, fixed rule list (it becomes one expression,
    no join). Unmatched values get ``default``, which is the value itself when not given.
    """
    expr = None
    for source, target, match in rules:
        if match == "normalized":
            cond = normalize_name(col) == normalize_name(F.lit(source))
        else:
            cond = _PROBES[match](col) == F.lit(source)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    fallback = col if default is None else default
    return fallback if expr is None else expr.otherwise(fallback)


def label_by_ids(col: Column, groups: list[tuple[str, list[int]]], default: str = UNKNOWN_REGION) -> Column:
    """CASE over ``(label, ids)`` groups in order: the first group whose ids contain the value.

    The inline form of ``with_region`` for a small, fixed id list; NULL and unknown ids get
    ``default``.
    """
    expr = None
    for label, ids in groups:
        cond = col.isin(list(ids))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def category_case(keywords: list[tuple[str, str]], col: Column, default: str = NO_CATEGORY) -> Column:
    """CASE over ``(keyword, category)`` pairs in priority order: first contained keyword wins."""
    expr = None
    for keyword, category in keywords:
        cond = col.contains(F.lit(keyword))
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def _category_by_substrings(
    df: DataFrame, rules: DataFrame, alias_col: str, out_col: str, default: str
) -> DataFrame:
    """Exact keyword containment for large keyword sets: join keywords to alias substrings."""
    aliases = df.select(alias_col).where(F.col(alias_col).isNotNull()).distinct()
    a = F.col(alias_col)
    subs = F.array_union(
        F.flatten(
            F.transform(
                F.sequence(F.lit(1), F.greatest(F.length(a), F.lit(1))),
                lambda i: F.transform(
                    F.sequence(F.lit(1), F.greatest(F.length(a) - i + 1, F.lit(1))),
                    lambda n: F.substring(a, i, n),
                ),
            )
        ),
        F.array(F.lit("")),
    )
    best_kw = rules.groupBy("keyword").agg(F.min(F.struct("priority", "category")).alias("rule"))
    hits = (
        aliases.select(alias_col, F.explode(F.array_distinct(subs)).alias("_sub"))
        .join(best_kw, F.col("_sub") == F.col("keyword"))
        .groupBy(alias_col)
        .agg(F.min("rule").alias("_cat_rule"))
    )
    out = df.join(hits, alias_col, "left")
    return out.withColumn(out_col, F.coalesce(F.col("_cat_rule.category"), F.lit(default))).drop("_cat_rule")


def with_category(
    df: DataFrame,
    category_rules: DataFrame,
    alias_col: str = "store_alias",
    out_col: str = "category",
    default: str = NO_CATEGORY,
) -> DataFrame:
    """Add ``out_col``: category of the lowest-priority keyword found in the alias, else ``default``.

    Matching is a case- and accent-sensitive substring test. A small keyword set (the usual
    case) is read once and applied as a CASE expression; a large one is joined.
    """
    rows = (
        category_rules.select("priority", "keyword", "category")
        .orderBy("priority")
        .limit(MAX_CASE_KEYWORDS + 1)
        .collect()
    )
    if len(rows) <= MAX_CASE_KEYWORDS:
        pairs = [(r["keyword"], r["category"]) for r in rows]
        return df.withColumn(out_col, category_case(pairs, F.col(alias_col), default))
    return _category_by_substrings(df, category_rules, alias_col, out_col, default)


def rule_conflicts(alias_rules: DataFrame, region_rules: DataFrame) -> DataFrame:
    """Rules that can never win: every rule but the lowest-priority one for the same key.

    Alias rules share a key when they have the same match kind and source; region rules
    when they have the same store id. ``winner`` is the value of the rule that wins.
    """
    wa = Window.partitionBy("match", "source").orderBy("priority")
    alias = (
        alias_rules.withColumn("_rank", F.row_number().over(wa))
        .withColumn("winner", F.first("target").over(wa))
        .where(F.col("_rank") > 1)
        .select(
            F.lit("alias").alias("kind"),
            F.col("source").alias("key"),
            F.col("priority").cast("int").alias("priority"),
            F.col("target").alias("value"),
            "winner",
        )
    )
    wr = Window.partitionBy("store_id").orderBy("priority")
    region = (
        region_rules.withColumn("_rank", F.row_number().over(wr))
        .withColumn("winner", F.first("region").over(wr))
        .where(F.col("_rank") > 1)
        .select(
            F.lit("region").alias("kind"),
            F.col("store_id").cast("string").alias("key"),
            F.col("priority").cast("int").alias("priority"),
            F.col("region").alias("value"),
            "winner",
        )
    )
    return alias.unionByName(region)
