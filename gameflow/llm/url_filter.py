"""Allow or block URLs with pattern rules, using a token index to avoid a cross join.

A URL's host and path are split into alphanumeric tokens. A rule can only match URLs that contain
all of its literal tokens, so it is indexed by the token that appears in the fewest URLs. Joining on
token gives each URL a small set of candidate rules, and only those regular expressions are
evaluated. The rules table can be of any size, and only built-in Spark functions are used.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gameflow.llm.documents import unpack
from gameflow.operators.joins import salted_join
from gameflow.sources.scratch import stage

ALLOW, BLOCK = "allow", "block"

# Words that mark a host as gambling, adult, pharmacy spam, link spam or advertising.
BLOCKED_HOST_WORDS = """
    bet bets betting casino gambling jackpot lottery poker roulette slots
    adult escort hentai nsfw porn porno sex xxx
    cialis pills viagra
    spam warez
    ads adserver adverts clicktrack
""".split()

_RULES_DDL = "array<struct<host: string, path: string, verdict: string, priority: int>>"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TOKEN_CHAR = "A-Za-z0-9"
# Added to every URL so that rules with no literal tokens are still evaluated.
_WILDCARD_TOKEN = ""


class Rule(NamedTuple):
    """A rule that matches URLs on ``host`` or its subdomains whose path starts with ``path``.

    In both patterns, ``*`` matches any characters and ``^`` matches a token boundary. An empty or
    null pattern matches anything. Host matching ignores ASCII case; paths are case-sensitive.
    """

    host: str
    path: str
    verdict: str
    priority: int = 0


def build_host_word_rules(
    words: Iterable[str] = BLOCKED_HOST_WORDS, priority: int = -1
) -> list[Rule]:
    """Build rules to block hosts with any of ``words`` as a token, e.g. ``best-casino.com``."""
    return [Rule(f"*^{word}^*", "", BLOCK, priority) for word in words]


def create_rules_df(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Convert a small list of rules to the DataFrame that ``classify_urls`` expects."""
    rules_array = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules]).cast(
        _RULES_DDL
    )
    return spark.tvf.inline(rules_array)


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, ``priority`` and ``verdict`` for each ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    ``rules`` has the columns of ``Rule``, and a rule's name is its host and path concatenated.

    The highest-priority match wins. Ties go to the longest name, then the greatest verdict (so
    block overrides allow), then the greatest name. With no match, the rule is null and the verdict
    is ``default``. Rules with a null verdict are ignored, and a null priority is 0. Duplicate rows
    are preserved, existing columns of the same name are replaced, and empty input returns no rows.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = [
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    ]
    parsed = pages.select(
        F.struct("*").alias("row"), _ascii_lower(host).alias("host"), path.alias("path")
    )
    urls = stage(parsed.select("host", "path").distinct())
    tokens = urls.withColumn(
        "token", F.explode(_tokenize_url(F.col("host"), F.col("path")))
    )

    candidates = salted_join(tokens, index_rules(rules, tokens), "token", how="inner")
    matches = candidates.filter(F.regexp_like(F.concat("host", "path"), "pattern"))
    best_rule = F.max(F.struct("priority", F.length("rule"), "verdict", "rule")).alias(
        "best"
    )
    best_matches = matches.groupBy("host", "path").agg(best_rule)
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    added_columns = F.struct(
        "host", "path", "best.rule", "best.priority", verdict
    ).alias("added")
    return unpack(
        salted_join(parsed, stage(best_matches), "host", "path").select(
            "row", added_columns
        )
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Build each rule's regex ``pattern``, indexed by its rarest ``token`` in ``url_tokens``."""
    host = _ascii_lower(F.coalesce("host", F.lit("")))
    path = F.coalesce("path", F.lit(""))
    host_regex = F.when(host == "", "[^/]*").otherwise(
        _wildcard_to_regex(host, "[^/]*")
    )
    pattern = F.format_string(
        r"(?s)\A(?:[^/]*\.)?%s(?![^/])%s", host_regex, _wildcard_to_regex(path, ".*")
    )
    # Text next to a wildcard or ending the path prefix may be a partial token, so don't index it.
    partial_token = rf"(?<![{_TOKEN_CHAR}])[{_TOKEN_CHAR}]*+\*[*{_TOKEN_CHAR}]*+"
    literal_parts = [
        F.regexp_replace(part, partial_token, " ")
        for part in (host, F.concat(path, F.lit("*")))
    ]
    rule_tokens = stage(
        rules.filter("verdict IS NOT NULL").select(
            F.concat(host, path).alias("rule"),
            pattern.alias("pattern"),
            "verdict",
            F.coalesce("priority", F.lit(0)).alias("priority"),
            F.explode(_tokenize_url(*literal_parts)).alias("token"),
        )
    )
    matched_tokens = salted_join(
        url_tokens, rule_tokens.select("token").distinct(), "token", how="left_semi"
    )
    with_counts = salted_join(
        rule_tokens, matched_tokens.groupBy("token").count(), "token"
    )
    cost = F.struct(
        F.col("token") == _WILDCARD_TOKEN, F.coalesce("count", F.lit(0)), "token"
    )
    rarest_token = F.min_by("token", cost).alias("token")
    return stage(
        with_counts.groupBy("rule", "pattern", "verdict", "priority").agg(rarest_token)
    )


def _tokenize_url(host: Column, path: Column) -> Column:
    """Return the distinct host tokens, slash-prefixed path tokens and ``_WILDCARD_TOKEN``."""
    token_regex = F.lit(f"[{_TOKEN_CHAR}]+")
    path_tokens = F.transform(
        F.regexp_extract_all(path, token_regex, 0),
        lambda token: F.concat(F.lit("/"), token),
    )
    host_tokens = F.regexp_extract_all(host, token_regex, 0)
    return F.array_distinct(
        F.concat(F.lit([_WILDCARD_TOKEN]), host_tokens, path_tokens)
    )


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = F.regexp_replace(pattern, r"[\\.\[\]{}()+?$|]", r"\\$0")
    boundary = f"(?:(?<![{_TOKEN_CHAR}])|(?![{_TOKEN_CHAR}]))"
    return F.replace(
        F.replace(escaped, F.lit("^"), F.lit(boundary)),
        F.lit("*"),
        F.lit(wildcard_regex),
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
