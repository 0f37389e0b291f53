"""Match URLs against block and allow rules using equi-joins that scale to large rule lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm import urls
from claimflow.operators.joins import lookup_join

RULE_SCHEMA = {"action": "string", "host": "string", "path": "string"}


def join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Left join each row to the rules matching its ``url``, adding the match as a ``fit`` struct.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The
    maximum ``fit`` takes precedence: the longest rule, with ties going to allow. A null rule path
    is treated as empty. Rules with no host, or with an action other than allow or block, are
    ignored.

    The join keys are only those host suffixes and path prefixes whose lengths occur in the rules,
    so a URL is never compared with the other rules for its host, however many there are.
    """
    rules = (
        rules.where("action IN ('allow', 'block') AND host != ''")
        .groupBy(
            urls.ascii_lower("host").alias("domain"),
            F.coalesce("path", F.lit("")).alias("prefix"),
        )
        .agg(F.bool_or(F.col("action") == "allow").alias("allows"))
    )
    depths = rules.agg(F.collect_set(F.size(F.split("domain", r"\.")))).first()[0] or [
        1
    ]
    prefix_lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    rule_name = F.concat("domain", "prefix")
    rule_match = F.struct(
        F.length(rule_name).alias("length"), "allows", rule_name.alias("rule")
    )

    host_suffixes = F.array_distinct(
        F.array(*[F.substring_index("host", ".", -n) for n in depths])
    )
    path_prefixes = F.array_distinct(
        F.transform("lengths", lambda length: F.left("path", length))
    )
    parsed = df.withColumns({"host": urls.host("url"), "path": urls.path("url")})
    by_host = lookup_join(
        parsed.withColumn("domain", F.explode(host_suffixes)),
        prefix_lengths,
        ["domain"],
    )
    by_path = by_host.select(
        *df.columns, "domain", F.explode_outer(path_prefixes).alias("prefix")
    )
    joined = lookup_join(
        by_path, rules.withColumn("fit", rule_match), ["domain", "prefix"]
    )
    return joined.select(*df.columns, "fit")
