"""Allow or block URLs using manual rules, falling back to host reputation estimated from labelled pages."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

from riskloom.llm.shrinkage import with_group_posteriors
from riskloom.storage.scratch import materialize

# Common multi-label public suffixes. For all other hosts, the suffix is the last label.
COMPOUND_SUFFIXES = (
    *("ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au"),
    *(
        "co.in",
        "co.jp",
        "co.kr",
        "co.nz",
        "co.za",
        "com.br",
        "com.cn",
        "com.mx",
        "com.tr",
    ),
)
_URL = r"://([^/?#]*)([^?#]*)"
_USER_OR_PORT = r"(?s)^.*@|\.?(:\d*)?\z"
_IP_ADDRESS = r"^(\[|[\d.]+\z)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError("a rule's verdict must be allow or block")

    def __str__(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
    credibility: float = 0.95,
    compound_suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Assign each page a ``verdict`` from the longest matching ``rule``, falling back to its host's reputation.

    Each host's bad-page rate is shrunk towards its registered domain's rate, and each domain's towards its suffix's,
    using beta-binomial priors fitted to the labels. A host is blocked if ``bad_rate_bound``, the lower credible bound
    of its beta posterior at the given credibility, exceeds ``max_bad_rate``. As a result, a single bad page is not
    enough to block a host, while a new host on a consistently bad domain is blocked from the start.

    ``host`` is the text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased. ``path`` runs from
    there up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``; these pages are grouped as one
    host. Ties between rules of equal length go to the longer host, then to the block rule. The output has one row per
    input row, and duplicate rows are counted separately. Extra columns are ignored, and empty input gives empty output.

    Args:
        pages: DataFrame with ``page_id``, ``url`` and the boolean ``is_bad``, which is null for unlabelled pages.
    """
    if not 0 < credibility < 1:
        raise ValueError("credibility must lie between 0 and 1")
    url = coalesce("url", lit(""))
    parsed = pages.select(
        "page_id",
        "is_bad",
        translate(regexp_extract(url, _URL, 1), ascii_uppercase, ascii_lowercase).alias(
            "host"
        ),
        regexp_extract(url, _URL, 2).alias("path"),
    )
    sites = materialize(_with_domains(parsed, compound_suffixes), "urls")
    posteriors = with_group_posteriors(
        sites, ["suffix", "domain", "site"], "is_bad", "page_id", credibility
    )
    lower_bound = col("rate_bound")
    reputation_verdict = when(lower_bound > max_bad_rate, "block").otherwise("allow")
    return posteriors.withColumn("fit", _longest_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        coalesce("fit.verdict", reputation_verdict).alias("verdict"),
        "domain",
        col("rate_mean").alias("bad_rate"),
        lower_bound.alias("bad_rate_bound"),
    )


def _with_domains(urls: DataFrame, compound_suffixes: Collection[str]) -> DataFrame:
    """Add ``site`` (the host without user info or port), its registered ``domain`` and its public ``suffix``."""
    site = col("site")

    def extract_domain_parts(num_labels: int) -> Column:
        suffix = substring_index(site, ".", -num_labels)
        domain = substring_index(site, ".", -num_labels - 1)
        return struct(suffix.alias("suffix"), domain.alias("domain"))

    parts = when(
        site.rlike(_IP_ADDRESS), struct(lit("").alias("suffix"), site.alias("domain"))
    )
    for depth in sorted(
        {suffix.count(".") + 1 for suffix in compound_suffixes}, reverse=True
    ):
        parts = parts.when(
            substring_index(site, ".", -depth).isin(*compound_suffixes),
            extract_domain_parts(depth),
        )
    sites = urls.withColumn("site", regexp_replace("host", _USER_OR_PORT, ""))
    return sites.withColumn("parts", parts.otherwise(extract_domain_parts(1))).select(
        *sites.columns, "parts.*"
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = concat(lit("."), "host")
    match_exprs = [
        when(
            dotted_host.endswith(f".{rule.host.lower()}")
            & col("path").startswith(rule.path),
            struct(lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (len(str(rule)), len(rule.host), rule.verdict),
            reverse=True,
        )
    ]
    return coalesce(
        *match_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )
