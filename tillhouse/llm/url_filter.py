"""URL filtering with allow and block rules that propagate to a page's aliases.

Redirects and canonical links indicate that two URLs are the same page. Their connected components
form alias groups, and a URL that matches no rule inherits its group's verdict. The implementation
uses only built-in Spark functions.
"""

import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

from tillhouse.errors import InvalidArgument
from tillhouse.llm.groups import with_group_minimum, join_lookup
from tillhouse.operators.components import connected_components
from tillhouse.sources.reports import create_report_df
from tillhouse.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"
MAX_BROADCAST_BYTES = 32 * 2**20

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_IGNORED_HTML_PATTERN = r"<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_ALIAS_TAG_PATTERN = (
    r"""<link(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*>"""
    r"""|<meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*>"""
)
_TAG_TARGET_PATTERN = r"""(?i)(?:\shref|[;,]\s*url)\s*=\s*["']?\s*([^\s"'>]*)"""
_RULE_LIST_TYPE = "array<struct<path: string, rule: string, verdict: string>>"


class Rule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains with the path prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


def _extract_url_part(url: Column, group_idx: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_idx)


def url_host(url: Column) -> Column:
    """Extract the host with A-Z lowercased, or an empty string if there is none.

    The host is everything after the first ``://`` up to ``/``, ``?`` or ``#``.
    """
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``. Empty if the URL is null or lacks ``://``."""
    return _extract_url_part(url, 2)


def _normalise_url(url: Column) -> Column:
    """Normalise a URL to an alias graph node, without scheme or fragment. Null if it has no host."""
    address = concat(
        lit("://"), url_host(url), url_path(url), _extract_url_part(url, 3)
    )
    return when(_extract_url_part(url, 1) != "", address)


def _extract_aliases(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh redirects."""
    # Comments and scripts are matched too, but not captured, which skips the tags inside them.
    tags = regexp_extract_all(
        html, lit(f"(?is){_IGNORED_HTML_PATTERN}|({_ALIAS_TAG_PATTERN})"), 1
    )
    targets = transform(
        array_remove(tags, ""), lambda t: regexp_extract(t, _TAG_TARGET_PATTERN, 1)
    )
    return transform(
        array_remove(targets, ""), lambda t: regexp_replace(t, "&amp;", "&")
    )


def _resolve_url(base: Column, target: Column) -> Column:
    """Resolve a possibly relative link against the ``base`` URL."""
    origin = concat(lit("://"), _extract_url_part(base, 1))
    path = url_path(base)
    folder = concat(regexp_replace(path, r"/[^/]*\z", ""), lit("/"))
    return (
        when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.rlike("^([A-Za-z][A-Za-z0-9+.-]*:|#|$)"), None)
        .when(target.startswith("//"), concat(lit(":"), target))
        .when(target.startswith("/"), concat(origin, target))
        .when(target.startswith("?"), concat(origin, path, target))
        .otherwise(concat(origin, _join_relative_path(folder, target)))
    )


def _join_relative_path(folder: Column, target: Column) -> Column:
    """Join a folder and a relative path, resolving leading ``./`` and ``../`` segments."""
    dot_prefix = regexp_extract(target, r"^(?:\.\.?/)*+", 0)
    segments = split(folder, "/")
    depth = greatest(
        size(segments) - 1 - regexp_count(dot_prefix, lit(r"\.\.")), lit(1)
    )
    return concat_ws(
        "/", F.slice(segments, 1, depth), substr(target, length(dot_prefix) + 1)
    )


def _with_matching_rule(
    urls: DataFrame, rules: Sequence[Rule], salt_column: str
) -> DataFrame:
    """Add the longest ``rule`` that matches ``host`` and ``path``, and its ``verdict``.

    The rules are joined once per distinct host depth (number of domain labels). If they are small
    enough to broadcast, no URLs are shuffled. Otherwise they are joined to the distinct hosts, and
    the URLs of skewed hosts are salted by ``salt_column``.
    """
    by_host = defaultdict(list)
    for verdict, host, path in rules:
        host = host.encode().lower().decode()
        by_host[host].append({"path": path, "rule": host + path, "verdict": verdict})
    records = [
        {"suffix": host, "fitting": host_rules} for host, host_rules in by_host.items()
    ]
    rules_df = create_report_df(
        urls.sparkSession, records, f"suffix string, fitting {_RULE_LIST_TYPE}"
    )
    depths = sorted({host.count(".") + 1 for host in by_host})
    if sum(len(rule.host) + len(rule.path) for rule in rules) <= MAX_BROADCAST_BYTES:
        matched = _with_candidate_rules(
            urls, depths, lambda rows: rows.join(broadcast(rules_df), "suffix", "left")
        )
    else:
        # Many hosts share a suffix, so this lookup is salted too.
        hosts = _with_candidate_rules(
            urls.select("host").distinct(),
            depths,
            lambda rows: join_lookup(materialize(rows), rules_df, "suffix", "host"),
        )
        matched = join_lookup(urls, hosts, "host", salt_column)

    def to_sort_key(rule: Column) -> Column:
        neg_length = (-length(rule.rule)).alias("shortness")
        return struct(
            neg_length, rule.verdict.alias("verdict"), rule.rule.alias("rule")
        )

    path_matches = F.filter(
        "candidates", lambda rule: col("path").startswith(rule.path)
    )
    with_best_rule = matched.withColumn(
        "best", array_min(transform(path_matches, to_sort_key))
    )
    return with_best_rule.select(*urls.columns, "best.rule", "best.verdict")


def _with_candidate_rules(
    rows: DataFrame, depths: Sequence[int], join_rules: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add ``candidates``, the rules matching the ``suffix`` of ``host`` at each given depth."""
    empty_rules = array().cast(_RULE_LIST_TYPE)
    matched = rows.withColumn("candidates", empty_rules)
    for depth in depths:
        with_suffix = matched.withColumn("suffix", substring_index("host", ".", -depth))
        candidates = concat("candidates", coalesce("fitting", empty_rules)).alias(
            "candidates"
        )
        matched = join_rules(with_suffix).select(*rows.columns, candidates)
    return matched


def _alias_verdicts(edges: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each linked ``address`` with its ``alias_group`` and ``inherited`` verdict."""
    non_roots = connected_components(edges)
    roots = non_roots.select(col("root").alias("node"), "root").distinct()
    addresses = non_roots.union(roots).toDF("address", "alias_group")
    address = col("address")
    parsed = addresses.withColumns(
        {"host": url_host(address), "path": url_path(address)}
    )
    classified = _with_matching_rule(parsed, rules, "address")
    # "allow" sorts before "block", which gives it precedence.
    groups = with_group_minimum(
        classified, "alias_group", "address", inherited=col("verdict")
    )
    return groups.select("address", "alias_group", "inherited")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    *,
    redirects: DataFrame | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each page's id, ``host``, ``path``, ``rule``, ``verdict`` and ``alias_group``.

    The longest matching rule applies, and allow rules win ties. A page that matches no rule is
    blocked if a rule blocks one of its aliases and no rule allows any; otherwise it is allowed.
    Aliases come from canonical links and meta refresh tags in the HTML, and from ``redirects``,
    whose two columns are the source and target URLs. Aliases need not appear in ``pages``.
    ``alias_group`` is the smallest address in a page's alias group, or null if it has no aliases.

    A URL that is null or lacks ``://`` has an empty host and path, matches no rule and adds no
    alias links. Null HTML adds no links either. The output has one row per input row, including
    duplicates and null ids. Other columns are ignored.
    """
    if invalid := [
        rule for rule in rules if rule.verdict not in (ALLOW, BLOCK) or not rule.host
    ]:
        raise InvalidArgument(
            f"a rule needs a host and must allow or block: {invalid[0]}"
        )
    url = col(url_column)
    parsed = materialize(
        pages.select(
            col(id_column).alias("id"),
            url_host(url).alias("host"),
            url_path(url).alias("path"),
            _normalise_url(url).alias("address"),
            _extract_aliases(col(html_column)).alias("targets"),
        )
    )
    links = parsed.select("address", explode("targets").alias("target"))
    if redirects is not None:
        links = links.union(
            redirects.select(_normalise_url(redirects[0]), redirects[1])
        )
    # Use a separate projection so each link is resolved once rather than once per URL part.
    resolved = links.dropna().withColumn(
        "target", _resolve_url(col("address"), col("target"))
    )
    edges = resolved.withColumn("target", _normalise_url(col("target")))
    aliases = _alias_verdicts(materialize(edges), rules)

    classified = _with_matching_rule(
        join_lookup(parsed.drop("targets"), aliases, "address", "id"), rules, "id"
    )
    return classified.select(
        col("id").alias(id_column),
        "host",
        "path",
        "rule",
        coalesce("verdict", "inherited", lit(ALLOW)).alias("verdict"),
        substr("alias_group", lit(len("://") + 1)).alias("alias_group"),
    )
