"""Allow or block URLs against any number of pattern rules, using an inverted index of literal tokens.

A token is a maximal run of ASCII letters and digits, lowercased. A rule can only match URLs that contain
all of its literal tokens, so it is indexed by the one that is least frequent in the input URLs. Joining
on each URL's tokens yields its candidate rules, and only their regular expressions are evaluated.

Rules are DataFrames, so a blocklist with millions of entries is read and joined like any other table.
They are matched against a URL's address: its host, path and query.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    explode_outer,
    length,
    lit,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    split,
    struct,
    translate,
    when,
)

from panelkit.llm.rows import unwrap_rows, wrap_rows
from panelkit.llm.steps import store
from panelkit.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_HOST_OR_SUBDOMAIN = r"\A(?:[^/?]*\.)?"
_SEPARATOR = r"(?:[^A-Za-z0-9]|\A|\z)"
# Added to every address, and used as the index key for rules without a literal token.
_WILDCARD_TOKEN = ""


def compile_site_rules(sites: DataFrame) -> DataFrame:
    """Compile site rules from ``host``, ``path`` and ``verdict`` columns.

    A rule matches its host and all subdomains by path prefix; a null path matches any path. The longest
    rule takes precedence, and site rules override pattern rules. Rows without a host are ignored.
    """
    host = _lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    regex = concat(
        lit(_HOST_OR_SUBDOMAIN),
        _escape_regex(host),
        lit(r"(?![^/?])"),
        _escape_regex(path),
    )
    name = concat(host, path)
    glob_pattern = concat(host, lit("/"), path, lit("*"))
    return _compile_rules(
        sites.filter("host != ''"), "site", name, length(name), regex, glob_pattern
    )


def compile_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Compile Adblock-style rules from ``pattern`` and ``verdict`` columns.

    Patterns are unanchored and ASCII case-insensitive. ``*`` matches any text, and ``^`` matches either
    end of the address or any character other than an ASCII letter or digit. A leading ``||`` anchors to
    the start of a host label, and a trailing ``|`` to the end of the address. Allow patterns are
    exceptions that override block patterns. Null and empty patterns are ignored.
    """
    pattern = col("pattern")
    host_anchored = pattern.startswith("||")
    end_anchored = pattern.endswith("|")
    body = regexp_replace(pattern, r"\A\|\||\|\z", "")
    regex = replace(
        replace(_escape_regex(body), lit(r"\*"), lit(".*?")),
        lit(r"\^"),
        lit(_SEPARATOR),
    )
    start_anchor = when(host_anchored, _HOST_OR_SUBDOMAIN)
    end_anchor = when(end_anchored, r"\z")
    regex = concat_ws("", lit("(?is)"), start_anchor, regex, end_anchor)
    glob_pattern = concat_ws(
        "", when(~host_anchored, "*"), body, when(~end_anchored, "*")
    )
    priority = when(col("verdict") == ALLOW, 0).otherwise(-1)
    return _compile_rules(
        patterns.filter("pattern != ''"),
        "pattern",
        pattern,
        priority,
        regex,
        glob_pattern,
    )


def _compile_rules(
    df: DataFrame,
    kind: str,
    name: Column,
    priority: Column,
    regex: Column,
    glob_pattern: Column,
) -> DataFrame:
    """Build each rule struct and extract literal tokens from ``glob_pattern``, skipping any next to a wildcard."""
    verdict = when(col("verdict").isin(ALLOW, BLOCK), col("verdict"))
    verdict = verdict.otherwise(
        raise_error(concat(lit("Neither allowed nor blocked: "), name))
    )
    fields = {
        "priority": priority,
        "verdict": verdict,
        "name": name,
        "kind": lit(kind),
        "regex": regex,
    }
    tokens = regexp_extract_all(
        _lower_ascii(glob_pattern), lit("(?<![a-z0-9*])[a-z0-9]++(?![*])"), 0
    )
    rule = struct(*[value.alias(field) for field, value in fields.items()])
    return df.select(rule.alias("rule"), tokens.alias("tokens"))


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, its top-priority ``rule`` and ``rule_kind``, and the ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased. A null URL, or one without ``://``, has an
    empty host and path. If no rule matches, the verdict is ``default``. Priority ties go to block rules,
    then to the name that sorts last. URLs are never truncated. Duplicate URLs are matched once and the
    result is joined back to all their rows. Empty input returns an empty DataFrame.
    """
    url = coalesce("url", lit(""))
    host, path, query = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    host = _lower_ascii(host)
    parsed = wrap_rows(pages, host=host, path=path, address=concat(host, path, query))
    matches = find_candidate_rules(store(parsed.select("address").distinct()), rules)
    matches = matches.filter(regexp_like("address", "rule.regex"))
    best_matches = matches.groupBy("address").agg(
        F.max(col("rule").dropFields("regex")).alias("rule")
    )
    joined = lookup_join(parsed, store(best_matches), ["address"], "left")
    verdict = coalesce("rule.verdict", lit(default))
    return unwrap_rows(
        joined,
        host="host",
        path="path",
        rule="rule.name",
        rule_kind="rule.kind",
        verdict=verdict,
    )


def find_candidate_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Pair each ``address`` with every ``rule`` indexed by one of its tokens."""
    tokens = array_union(
        split(_lower_ascii(col("address")), "[^a-z0-9]+"), array(lit(_WILDCARD_TOKEN))
    )
    address_tokens = addresses.select("address", explode(tokens).alias("token"))
    rule_tokens = rules.select("rule", explode_outer("tokens").alias("token")).fillna(
        _WILDCARD_TOKEN, ["token"]
    )
    distinct_rule_tokens = rule_tokens.select("token").distinct().hint("merge")
    # Avoid a semi join: the optimizer would push it below the count and shuffle all rows of a token to one task.
    frequencies = store(
        address_tokens.groupBy("token").count().join(distinct_rule_tokens, "token")
    )
    rarest_token = F.min(struct(coalesce("count", lit(0)), "token"))["token"].alias(
        "token"
    )
    index = (
        lookup_join(rule_tokens, frequencies, ["token"], "left")
        .groupBy("rule")
        .agg(rarest_token)
    )
    return lookup_join(address_tokens, store(index), ["token"], "inner").select(
        "address", "rule"
    )
