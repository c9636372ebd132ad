"""Allow or block pages using explicit rules and a domain blocklist. No Python runs in tasks."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.llm.bloom_cascade import CascadeTooLarge, build_cascade
from terrace.llm.columns import let, unique_column_name, with_lookup_struct
from terrace.operators.joins import balanced_join

HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# The maximum number of labels in a domain name (RFC 1035); longer suffixes cannot be blocklisted.
MAX_DOMAIN_LABELS = 127


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, applied to paths starting with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    max_bits: int = 1 << 26,
) -> DataFrame:
    """Add `host`, `path`, `listed`, `rule` and `verdict` (allow or block) for each page's `url`.

    The longest matching rule takes precedence, with ties broken by rule order. If none matches, a
    page is blocked if it is `listed`: its host or a parent domain is a `domain` in `blocklist`.
    The blocklist lookup ignores any user name, port or trailing dot.

    The blocklist is compiled into a Bloom filter cascade over all domains in `pages`, so the result
    is exact and the pages are neither joined nor shuffled. Falls back to a join only if the cascade
    exceeds `max_bits`, which requires millions of blocklisted domains to occur in the data.

    A URL that is null or has no `://` gets an empty host and path, and is allowed. Duplicate rows
    are all classified, null domains are ignored, and existing output columns are overwritten.
    """
    url = F.coalesce("url", F.lit(""))
    host, path = F.col("host"), F.col("path")
    parsed = pages.withColumns(
        {
            "host": _ascii_lower(F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1)),
            "path": F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2),
        }
    )
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    rule_names = [F.when(rule.fits(host, path), rule.name) for rule in sorted_rules]
    verdicts = [F.when(rule.fits(host, path), rule.verdict) for rule in sorted_rules]
    blocked_domains = blocklist.select(_ascii_lower(F.col("domain")).alias("key"))
    return _with_blocklist_flag(parsed, blocked_domains, max_bits).withColumns(
        {
            "rule": F.coalesce(*rule_names, F.lit(None).cast("string")),
            "verdict": F.coalesce(
                *verdicts, F.when(F.col("listed"), "block").otherwise("allow")
            ),
        }
    )


def _with_blocklist_flag(
    pages: DataFrame, blocked_domains: DataFrame, max_bits: int
) -> DataFrame:
    domains = _domain_suffixes(F.col("host"))
    host_domains = pages.select("host").distinct().withColumn("key", F.explode(domains))
    try:
        cascade = build_cascade(blocked_domains, host_domains, max_bits)
    except CascadeTooLarge:
        blocked_hosts = balanced_join(
            host_domains, blocked_domains, "key", "left_semi"
        ).selectExpr("host AS key")
        match_column = unique_column_name(pages, "_listing")
        joined = with_lookup_struct(
            pages, F.col("host"), blocked_hosts.distinct(), match_column
        )
        return joined.withColumn("listed", F.isnotnull(match_column)).drop(match_column)
    return pages.withColumn(
        "listed", F.exists(domains, lambda domain: cascade.contains(domain))
    )


def _domain_suffixes(host: Column) -> Column:
    """Return an array of the host's domain name and all its parent domains."""

    def build_suffixes(domain: Column) -> Column:
        label_count = F.least(F.size(F.split(domain, r"\.")), F.lit(MAX_DOMAIN_LABELS))
        suffixes = F.transform(
            F.sequence(F.lit(1), label_count),
            lambda count: F.call_function(
                "substring_index", domain, F.lit("."), -count
            ),
        )
        return F.array_remove(suffixes, "")

    return let(
        F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*)?\z", ""),
        build_suffixes,
    )


def _ascii_lower(column: Column) -> Column:
    return F.translate(column, UPPER_CASE, UPPER_CASE.lower())
