"""URL filtering with allowlists and blocklists of any size.

Each rule is compiled to a regular expression and indexed by the rarest token that a matching URL
must contain. URLs are joined to this index on their tokens, so only candidate rules are evaluated.
A token is a lowercased run of ASCII letters and digits.

A rule has a `kind`, its text in `rule`, and a `verdict` of "allow" or "block".

- A "site" rule is a host and a path prefix, such as `example.net/en/`. It matches that host and
  its subdomains. Path matching is case-sensitive.
- A "pattern" matches anywhere after the scheme, case-insensitively. `*` matches any text, and `^`
  a separator or the end of the URL. A leading `||` anchors it to the start of the host or of a host
  label, and a trailing `|` to the end. A match cannot start or end inside a token unless the
  pattern has a `*` there.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from bridgeflow.functions.literals import literal
from bridgeflow.llm.expressions import ascii_lower, create_literal_table, let
from bridgeflow.llm.rows import attach
from bridgeflow.operators.frames import aggregate, first_per_group
from bridgeflow.operators.joins import broadcast_if_small
from bridgeflow.sources.scratch import materialize

ALLOW = "allow"
BLOCK = "block"

# Advertising and tracking hosts, gambling, pharmacy spam, adult sites, and non-content pages.
SPAM_PATTERNS = dict.fromkeys(
    [
        "||ads.",
        "||ads-",
        "||adserver.",
        "||tracking.",
        "/adclick^",
        "/banners/*.gif^",
        "casino",
        "free-bets",
        "online-poker",
        "cheap-pills",
        "buy-viagra",
        "porn",
        "xxx",
        "/wp-login.php^",
        "/cart/add^",
    ],
    BLOCK,
)

_ADDRESS = "coalesce(regexp_extract(url, '(?s)://(.*)'), '')"
_HOST = ascii_lower(f"regexp_extract({_ADDRESS}, '^[^/?#]*', 0)")
_PATH = f"regexp_extract({_ADDRESS}, '^[^/?#]*([^?#]*)')"
# Rules are matched against the normalized URL: scheme removed and host lowercased.
_MATCH_TARGET = f"concat({_HOST}, regexp_extract({_ADDRESS}, '(?s)^[^/?#]*(.*)'))"

_LABEL_START = literal(r"^(?:[^/?#]*\.)?")
_END = literal(r"\z")
_WHOLE_TOKEN = literal(r"(?<![a-z0-9*])[a-z0-9]++(?!\*)")
# Sentinel token added to every URL, so rules with no tokens are evaluated against all URLs.
_ANY_URL = "''"


def build_rule_table(
    spark: SparkSession,
    sites: Mapping[str, str],
    patterns: Mapping[str, str] = SPAM_PATTERNS,
) -> DataFrame:
    """Build the rule table for `classify_urls` from small rule-to-verdict mappings."""
    rows = [
        {"kind": kind, "rule": rule, "verdict": verdict}
        for kind, rules in (("site", sites), ("pattern", patterns))
        for rule, verdict in rules.items()
    ]
    return create_literal_table(
        spark, rows, "kind: string, rule: string, verdict: string"
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default_verdict: str = ALLOW
) -> DataFrame:
    """Classify each row's `url`, adding `host`, `path`, `rule`, `pattern` and `verdict` columns.

    `rule` is the longest matching site rule and takes precedence. Otherwise `pattern` sets the
    verdict, preferring allow over block and then the longest pattern. If neither matches, the
    verdict is `default_verdict`. Among site rules of equal length, block takes precedence;
    remaining ties are broken by rule text.

    A null URL, or one without "://", has an empty host and path. Each distinct URL is evaluated
    once, regardless of length. Rules with a null or empty field are ignored. The five output
    columns overwrite input columns with the same names.
    """
    distinct_urls = materialize(
        pages.selectExpr(f"{_MATCH_TARGET} AS subject").distinct()
    )
    tokens = f"regexp_extract_all({ascii_lower('subject')}, '[a-z0-9]+', 0)"
    tokens = distinct_urls.selectExpr(
        "*", f"explode(array_union({tokens}, array({_ANY_URL}))) AS token"
    )
    candidates = tokens.join(
        broadcast_if_small(build_rule_index(rules, tokens)), "token"
    )

    def best_match_expr(kind: str, order_by: str) -> str:
        top_rule = f"min_by(struct(rule, verdict), struct({order_by}, rule))"
        return f"{top_rule} FILTER (WHERE kind = '{kind}')"

    best_matches = aggregate(
        candidates.filter("regexp_like(subject, expression)"),
        ["subject"],
        site=best_match_expr("site", f"-length(rule), verdict = '{ALLOW}'"),
        found=best_match_expr("pattern", f"verdict = '{BLOCK}', -length(rule)"),
    )
    verdicts = best_matches.selectExpr(
        "subject",
        "site.rule",
        "found.rule AS pattern",
        "coalesce(site, found).verdict AS verdict",
    )
    parsed_pages = pages.withColumns({"host": expr(_HOST), "path": expr(_PATH)})
    classified_pages = attach(parsed_pages, expr(_MATCH_TARGET), materialize(verdicts))
    return classified_pages.withColumn(
        "verdict", coalesce("verdict", lit(default_verdict))
    )


def build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule and its `expression` by its `token` that is rarest in `url_tokens`."""
    compiled_rules = materialize(_compile_rules(rules))
    rule_tokens = broadcast_if_small(compiled_rules.select("token").distinct())
    frequencies = aggregate(
        url_tokens.join(rule_tokens, "token", "semi"), ["token"], urls="count(*)"
    )
    rule_index = first_per_group(
        compiled_rules.join(frequencies, "token", "left"),
        ["kind", "rule", "verdict"],
        ["coalesce(urls, 0)", "length(token) DESC", "token"],
    )
    return materialize(rule_index.drop("urls"))


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Compile each rule to a regex `expression`, with one row per complete `token` it requires."""
    is_valid = f"kind IN ('site', 'pattern') AND verdict IN ('{ALLOW}', '{BLOCK}')"
    error_expr = "raise_error(concat('unknown kind or verdict of the URL rule ', rule))"
    # A site rule's path is a prefix, so it may end inside a token.
    rule_text = ascii_lower(
        "if(kind = 'site' AND contains(rule, '/'), concat(rule, '*'), rule)"
    )
    tokens = f"regexp_extract_all({rule_text}, {_WHOLE_TOKEN}, 0)"
    return rules.filter("kind != '' AND rule != '' AND verdict != ''").selectExpr(
        "kind",
        "rule",
        f"if({is_valid}, verdict, {error_expr}) AS verdict",
        f"if(kind = 'site', {_site_expression()}, {_pattern_expression()}) AS expression",
        f"explode(coalesce(nullif({tokens}, array()), array({_ANY_URL}))) AS token",
    )


def _site_expression() -> str:
    host_end = literal("(?![^/?#])")
    return let(
        f"concat({_LABEL_START}, {_escape_regex('concat(site, rest)')}, if(rest = '', {host_end}, ''))",
        site=ascii_lower("substring_index(rule, '/', 1)"),
        rest="substr(rule, length(site) + 1)",
    )


def _pattern_expression() -> str:
    body_regex = _escape_regex("body")
    for wildcard, replacement in ((r"\*", ".*"), (r"\^", r"(?:[^a-z0-9_.%-]|\z)")):
        body_regex = (
            f"replace({body_regex}, {literal(wildcard)}, {literal(replacement)})"
        )
    start = f"""CASE
        WHEN startswith(rule, '||') THEN {_LABEL_START}
        WHEN left(body, 1) RLIKE '[A-Za-z0-9]' THEN '(?<![a-z0-9])'
    END"""
    end = f"""CASE
        WHEN endswith(rule, '|') THEN {_END}
        WHEN right(body, 1) RLIKE '[A-Za-z0-9]' THEN '(?![a-z0-9])'
    END"""
    anchors = literal(r"^\|\||\|\z")
    return let(
        f"concat_ws('', '(?is)', {start}, {body_regex}, {end})",
        body=f"regexp_replace(rule, {anchors}, '')",
    )


def _escape_regex(text_expr: str) -> str:
    """Return SQL that escapes the value of `text_expr` so a regex matches it literally."""
    punctuation = literal(r"\p{Punct}")
    replacement = literal(r"\\$0")
    return f"regexp_replace({text_expr}, {punctuation}, {replacement})"
