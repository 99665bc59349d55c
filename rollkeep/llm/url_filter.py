"""Allow or block URLs using an arbitrarily large list of host and path rules, without shuffling the pages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    struct,
)

from rollkeep.llm.batches import make_arrow_udf
from rollkeep.llm.digest_index import SEGMENT_BYTES, DigestIndex
from rollkeep.llm.text import ascii_lower, unique_column_name

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def _domain_suffixes(host: str, max_length: int) -> Iterator[str]:
    """Yield the host and its parent domains, skipping any longer than ``max_length``."""
    if len(host) <= max_length:
        yield host
    dot = host.find(".", max(0, len(host) - max_length - 1))
    while dot >= 0:
        yield host[dot + 1 :]
        dot = host.find(".", dot + 1)


def _match_rules(
    urls: pa.StructArray, index: DigestIndex, max_host_length: int
) -> pa.Array:
    """Find each URL's best rule: look up its domains to get rule path lengths, then look up those path prefixes."""
    hosts, paths = (part.to_pylist() for part in urls.flatten())
    domains = [
        (row, domain)
        for row, host in enumerate(hosts)
        for domain in _domain_suffixes(host, max_host_length)
    ]
    domain_matches = index.probe(
        pa.array([domain for _, domain in domains], pa.string())
    )
    prefixes = []
    for position, lengths in zip(
        domain_matches["position"].to_pylist(),
        domain_matches["path_lengths"].to_pylist(),
    ):
        row, domain = domains[position]
        prefixes.extend(
            (row, domain + paths[row][:size], len(domain))
            for size in lengths
            if size <= len(paths[row])
        )
    prefixes.sort(key=lambda prefix: (len(prefix[1]), prefix[2]))
    matches = index.probe(
        pa.array([key for _, key, _ in prefixes], pa.string())
    ).sort_by("position")
    best_indices = np.full(len(hosts), -1)
    url_indices = np.array([row for row, _, _ in prefixes], np.int64)[
        matches["position"].to_numpy()
    ]
    np.maximum.at(best_indices, url_indices, np.arange(len(matches)))
    best_matches = matches.take(pa.array(best_indices, mask=best_indices < 0))
    columns = [
        best_matches[name].combine_chunks().cast(pa.string())
        for name in ("key", "verdict")
    ]
    return pa.StructArray.from_arrays(columns, ["rule", "verdict"])


class UrlFilter:
    """Filter URLs using allow and block rules.

    Rules are rows of ``host``, ``path`` (empty, or starting with a slash) and ``verdict`` ('allow' or 'block').
    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The longest match
    takes precedence, with ties going to the longer host, then to 'block'. Unmatched URLs get the ``default``
    verdict. Rules without a host are ignored, a null path is treated as empty, and any other invalid rule
    raises ``ValueError``.
    """

    def __init__(
        self,
        rules: DataFrame,
        default: str = "allow",
        segment_bytes: int = SEGMENT_BYTES,
    ):
        rules = rules.select(
            ascii_lower(col("host")).alias("host"),
            coalesce("path", lit("")).alias("path"),
            "verdict",
        ).where("host != ''")
        valid = (
            col("verdict").isin("allow", "block")
            & col("path").rlike(r"^(/|\z)")
            & ~col("host").contains("/")
        )
        max_len, invalid = rules.agg(
            F.max(length("host")), count("*") - count_if(valid)
        ).first()
        if invalid:
            raise ValueError(
                f"{invalid} rules have a slash in the host, none before the path, or an unknown verdict"
            )
        entries = rules.select(
            concat("host", "path").alias("key"), "verdict"
        ).unionByName(
            rules.select(col("host").alias("key"), length("path").alias("path_length")),
            allowMissingColumns=True,
        )
        merged = entries.groupBy("key").agg(
            F.max("verdict").alias("verdict"),
            collect_set("path_length").alias("path_lengths"),
        )
        self._index = DigestIndex.build(merged, segment_bytes)
        self._longest_host = max_len or 0
        self._default = default

    def _winner(self, pages: DataFrame) -> Column:
        index = self._index
        max_host_length = self._longest_host
        url = make_valid_utf8("url")
        match_udf = make_arrow_udf(
            pages.sparkSession,
            lambda urls: _match_rules(urls, index, max_host_length),
            "struct<rule: string, verdict: string>",
        )
        return match_udf(
            struct(extract_host(url).alias("host"), extract_path(url).alias("path"))
        )

    def judge(self, pages: DataFrame) -> DataFrame:
        """Add ``host``, ``path``, ``rule`` and ``verdict`` based on ``url``, replacing columns with those names.

        A null URL, or one without ``://``, has an empty host and path, and matches no rule.
        """
        temp_name = unique_column_name(pages, "winner")
        url, best_match = col("url"), col(temp_name)
        verdict = coalesce(best_match["verdict"], lit(self._default))
        added = {
            "host": extract_host(url),
            "path": extract_path(url),
            "rule": best_match["rule"],
            "verdict": verdict,
        }
        return (
            pages.withColumn(temp_name, self._winner(pages))
            .withColumns(added)
            .drop(temp_name)
        )

    def keep(self, pages: DataFrame) -> DataFrame:
        """Return the rows whose ``url`` is allowed, unchanged."""
        return pages.where(
            coalesce(self._winner(pages)["verdict"], lit(self._default)) == "allow"
        )
