"""Column expressions for parsing URLs and matching them against a short list of rules."""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule for a lower-case host and its subdomains, under the prefix `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Return the ASCII-lower-cased text from the first `://` to `/`, `?` or `#`; empty if absent."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Return the text after the host up to `?` or `#`; empty if the URL is null or has no `://`."""
    return _extract_url_part(url, 2)


def match_rule(host: Column, path: Column, rules: Iterable[Rule]) -> Column:
    """Return the longest matching rule's `name` and `verdict`, or null. Block rules win ties."""
    sorted_rules = sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block", r)
    )
    match_exprs = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted_rules
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, group)
