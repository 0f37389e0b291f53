"""Allow or block URLs by their matching rule, falling back to the rules matching their aliases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm import urls
from claimflow.llm.blocking.rules import join_matching_rules
from claimflow.llm.components import connected_components
from claimflow.llm.kernels import temp_column_name
from claimflow.operators.frames import union_all
from claimflow.operators.joins import lookup_join
from claimflow.sources.scratch import materialize


def apply_url_rules(df: DataFrame, rules: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``alias_of`` for each row's ``url``.

    ``rules`` has ``action``, ``host`` and ``path`` columns. ``aliases`` holds redirects and
    canonical links as ``source`` to ``target`` edges. URLs connected in either direction, including
    through their canonical forms, are treated as one page. The verdict is, in order of precedence:

    1. the action of the longest rule matching the URL itself;
    2. allow, if a rule explicitly allows one of its aliases;
    3. block, if a rule blocks one of its aliases;
    4. allow.

    In cases 2 and 3, ``alias_of`` is the lexicographically smallest such alias. A null URL, or one
    without ``://``, has an empty host and path, and is allowed. All input rows are preserved, and
    existing columns with the output names are overwritten.
    """
    input_urls = df.select(F.col("url").cast("string").alias("url")).dropna()
    components = connected_components(_build_alias_edges(input_urls, aliases)).toDF(
        "url", "page"
    )
    url_matches = (
        join_matching_rules(union_all([input_urls, components]), rules)
        .where("fit IS NOT NULL OR page IS NOT NULL")
        .groupBy("url")
        .agg(F.coalesce(F.max("page"), "url").alias("page"), F.max("fit").alias("fit"))
    )
    url_matches = materialize(url_matches, "ruled-urls")

    decision = F.struct((~F.col("fit.allows")).alias("blocks"), "url")
    page_decisions = (
        url_matches.dropna(subset="fit")
        .groupBy("page")
        .agg(F.min(decision).alias("decision"))
    )
    temp_col = temp_column_name()
    url_results = lookup_join(url_matches, page_decisions, ["page"], "inner").select(
        F.struct(
            "url",
            F.col("fit.rule").alias("rule"),
            F.coalesce(~F.col("fit.allows"), "decision.blocks").alias("blocks"),
            F.when(F.isnull("fit"), F.col("decision.url")).alias("alias_of"),
        ).alias(temp_col)
    )
    result = F.col(temp_col)
    output_cols = {
        "host": urls.host("url"),
        "path": urls.path("url"),
        "rule": result["rule"],
        "verdict": F.when(result["blocks"], "block").otherwise("allow"),
        "alias_of": result["alias_of"],
    }
    joined = df.drop(*output_cols).join(
        url_results, F.col("url") == result["url"], "left"
    )
    return joined.withColumns(output_cols).drop(temp_col)


def _build_alias_edges(input_urls: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return aliases where both URLs have a host, plus edges from each URL to its canonical form."""

    def make_edge(source: str, target: Column) -> Column:
        return F.struct(F.col(source).alias("source"), target.alias("target"))

    valid_aliases = aliases.where(
        (urls.host("source") != "") & (urls.host("target") != "")
    )
    canonical_edges = [
        make_edge(col, urls.canonical_url(col)) for col in ("source", "target")
    ]
    alias_edges = valid_aliases.select(
        F.inline(F.array(make_edge("source", F.col("target")), *canonical_edges))
    )
    input_edges = input_urls.select(
        F.inline(F.array(make_edge("url", urls.canonical_url("url"))))
    )
    return alias_edges.union(input_edges).where("source != target")
