"""URL allowlists and blocklists, matched by equi-joins on hashed host and path expressions.

Each URL is expanded into the host suffixes and path prefixes that could match a rule. These are
prefiltered by a join on a short prefix of each rule's digest, which keeps the lookup table small
even with millions of rules. The few remaining candidates are verified against the full digests.
"""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.llm.columns import pack_input_row, unpack_input_row
from reelmill.operators.frames import literal_rows
from reelmill.operators.joins import lookup_join
from reelmill.workspace import materialize, release

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = {"host": "string", "path": "string", "action": "string"}
MAX_RULE_SHAPES = 10_000
"""Limit on distinct (host label count, path length) pairs, which are inlined in the query plan."""

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def create_rule_table(spark: SparkSession, actions: Mapping[str, str]) -> DataFrame:
    """Build a rule table from a small mapping, such as `{"example.org/private/": "block"}`."""
    parts = ((*rule.partition("/"), action) for rule, action in actions.items())
    rules = [
        {"host": host, "path": slash + rest, "action": action}
        for host, slash, rest, action in parts
    ]
    return literal_rows(spark, RULE_SCHEMA, rules)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add the `host` and `path` parsed from `url`, the best matching `rule` and the `verdict`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased.
    The path runs from there to a `?` or `#`. Both are empty if the URL is null or has no `://`.

    `rules` may be of any size and has the columns of `RULE_SCHEMA`. A rule matches its host and
    all subdomains if its path is a prefix of the URL's path. The longest rule takes precedence;
    ties go to block rules, then to the longer host. If no rule matches, `rule` is null and the
    verdict is `default`. A null rule path is treated as empty, and rules with a null host or
    action are ignored. Duplicate pages get the same result, rules are deduplicated, and either
    table may be empty. Input columns are preserved unless an output column has the same name.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parsed_pages = pack_input_row(
        pages,
        _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    hashed_rules = materialize(_hash_rules(rules), "url-rules")
    prefix = F.substring("digest", 1, prefix_bytes).alias("prefix")
    digests = _build_lookup_digests(
        parsed_pages.select("host", "path").distinct(), hashed_rules
    )
    candidates = lookup_join(
        digests.select("*", prefix), hashed_rules.select(prefix), "prefix", "left_semi"
    )
    # Materialize so that the optimizer cannot push the second join's predicate below the first.
    candidates = materialize(candidates.drop("prefix"), "url-suspects")
    matches = lookup_join(candidates, hashed_rules, "digest")
    best_matches = materialize(
        matches.groupBy("host", "path").agg(F.max("ranked").alias("ranked")),
        "url-winners",
    )
    release(hashed_rules, candidates)
    return unpack_input_row(
        lookup_join(parsed_pages, best_matches, ["host", "path"], "left"),
        "host",
        "path",
        F.col("ranked.rule"),
        F.coalesce("ranked.action", F.lit(default)).alias("verdict"),
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _digest(host: Column, path: Column) -> Column:
    return F.unhex(F.sha2(F.concat_ws("?", host, path), 256)).alias("digest")


def _hash_rules(rules: DataFrame) -> DataFrame:
    """Hash and deduplicate rules by host and path. A greater `ranked` means higher precedence."""
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    rule = F.concat(host, path)
    precedence = F.struct(
        F.length(rule).alias("length"),
        (F.col("action") == BLOCK).alias("blocks"),
        F.length(host).alias("host_length"),
        rule.alias("rule"),
        "action",
    )
    shape = F.struct(
        F.size(F.split(host, r"\.")).alias("labels"), F.length(path).alias("length")
    )
    return (
        rules.filter(F.isnotnull("host") & F.isnotnull("action"))
        .groupBy(_digest(host, path), shape.alias("shape"))
        .agg(F.max(precedence).alias("ranked"))
    )


def _build_lookup_digests(urls: DataFrame, hashed_rules: DataFrame) -> DataFrame:
    """Hash each host suffix and path prefix whose label count and length match some rule's."""
    shapes = (
        hashed_rules.select("shape.*").distinct().limit(MAX_RULE_SHAPES + 1).collect()
    )
    if len(shapes) > MAX_RULE_SHAPES:
        raise ValueError(
            f"The rules have over {MAX_RULE_SHAPES} shapes of host and path."
        )
    shape_array = F.from_json(
        F.lit(str([list(shape) for shape in shapes])), "array<array<int>>"
    )

    def is_applicable(shape: Column) -> Column:
        return (shape[0] <= F.size("labels")) & (shape[1] <= F.length("path"))

    num_labels = F.col("shape")[0]
    path_length = F.col("shape")[1]
    host_suffix = F.array_join(F.slice("labels", -num_labels, num_labels), ".")
    return (
        urls.withColumn("labels", F.split("host", r"\."))
        .withColumn("shape", F.explode(F.filter(shape_array, is_applicable)))
        .select("host", "path", _digest(host_suffix, F.left("path", path_length)))
    )
