"""Filter pages by URL, using site-level rules and an arbitrarily large blocklist of individual pages.

Rules and blocklisted URLs share one lookup table with canonical keys. Each page's URL is expanded into a few candidate
keys, a blocked Bloom filter discards nearly all non-matching keys, and an exact hash join resolves the rest.
Pages with no Bloom filter hit are never joined or shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    flatten,
    left,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
)

from creditloom.columns import column
from creditloom.llm.bloom import MAX_BYTES, BlockedBloomFilter
from creditloom.llm.frames import pack, unpack
from creditloom.llm.spans import lower_ascii
from creditloom.operators.joins import lookup_join
from creditloom.workspace import checkpoint_with_metrics

ALLOW, BLOCK = "allow", "block"

# Query parameters that only identify the traffic source.
TRACKING_PARAMETERS = r"(?i)^(?:utm_\w+|fbclid|gclid|msclkid|ref)(?:=|$)"

_URL = r"://([^/?#]*+)([^?#]*+)\??+([^#]*+)"


class UrlFilter:
    """A URL filter with rules (``host``, ``path``, ``verdict``) and an optional ``blocklist`` with a ``url`` column.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest matching rule
    takes precedence, and block beats allow on a tie. If no rule matches, a page is blocked if its canonical URL is
    blocklisted and allowed otherwise. The Bloom filter sent to the executors is capped at ``max_filter_bytes``.

    A URL that is null or has no ``://`` has an empty host and path and is allowed. URLs are never truncated. Rules and
    blocklisted URLs without a host are ignored, and a rule with a null path matches every path. Entries are
    deduplicated, but duplicate pages are kept. Empty input gives empty output. Result columns overwrite input columns
    of the same name.
    """

    def __init__(
        self,
        rules: DataFrame,
        blocklist: DataFrame | None = None,
        max_filter_bytes: int = MAX_BYTES,
    ):
        entries = _rule_entries(rules)
        if blocklist is not None:
            blocklist_entries = blocklist.filter(extract_host(col("url")) != "").select(
                _page_key(col("url")).alias("entry"), lit(BLOCK).alias("verdict")
            )
            entries = entries.unionByName(blocklist_entries, allowMissingColumns=True)
        self._entries, metrics = checkpoint_with_metrics(
            entries.distinct(),
            labels=collect_set("labels"),
            lengths=collect_set("path_length"),
        )
        self._labels = sorted(metrics["labels"])
        self._path_lengths = sorted(metrics["lengths"])
        self._filter = BlockedBloomFilter.build(
            self._entries.select("entry"), max_bytes=max_filter_bytes
        )

    def judge(self, pages: DataFrame, url_column: str = "url") -> DataFrame:
        """Add ``host``, ``path``, the applied ``rule`` (or null), the blocklist flag ``listed``, and ``verdict``."""
        url = column(url_column)
        probed = (
            pack(
                pages,
                host=extract_host(url),
                path=extract_path(url),
                page=_page_key(url),
            )
            .withColumn("keys", array_append(self._rule_keys(), col("page")))
            .withColumn("keys", self._filter.possible_members(col("keys")))
        )
        candidates = probed.filter("size(keys) > 0").withColumn("case", to_json("keys"))
        resolved = lookup_join(candidates, self._settle(candidates), ["case"], "pages")
        result_columns = {
            "host": col("host"),
            "path": col("path"),
            "rule": col("rule"),
            "listed": coalesce("listed", lit(False)),
            "verdict": coalesce("verdict", lit(ALLOW)),
        }
        return unpack(
            probed.filter("size(keys) = 0").unionByName(
                resolved, allowMissingColumns=True
            ),
            result_columns,
        )

    def _rule_keys(self) -> Column:
        """Build candidate keys by truncating the host and path to each label count and path length in the rules."""
        label_counts, lengths = (
            lit(sizes).cast("array<int>")
            for sizes in (self._labels, self._path_lengths)
        )

        def build_keys_for_suffix(label_count: Column) -> Column:
            host_suffix = call_function(
                "substring_index", col("host"), lit("."), -label_count
            )
            return transform(
                lengths, lambda length: _rule_key(host_suffix, left("path", length))
            )

        return array_distinct(flatten(transform(label_counts, build_keys_for_suffix)))

    def _settle(self, candidates: DataFrame) -> DataFrame:
        """Resolve the verdict once per distinct set of candidate keys, so pages under a hot rule share one lookup."""
        cases = candidates.groupBy("case", "keys").agg(count("*").alias("pages"))
        hits = cases.withColumn("entry", explode("keys")).join(
            self._entries.hint("shuffle_hash"), "entry", "left"
        )
        best_match = F.max(struct(F.length("rule").alias("length"), "verdict", "rule"))
        return hits.groupBy("case", "pages").agg(
            best_match["rule"].alias("rule"),
            best_match["verdict"].alias("verdict"),
            expr("bool_or(rule IS NULL AND verdict IS NOT NULL)").alias("listed"),
        )


def extract_host(url: Column) -> Column:
    """Extract the host between the first ``://`` and the next ``/``, ``?`` or ``#``, lower-casing ASCII letters."""
    return lower_ascii(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalise a URL to its canonical form.

    Removes the scheme, user info, ``www.``, default port, duplicate and trailing slashes, tracking parameters and
    fragment. The remaining query parameters are sorted.
    """
    host = regexp_replace(
        extract_host(url), r"^(?:[^@]*+@)?(?:www\.)?|\.?(?::80|:443)?\z", ""
    )
    path = regexp_replace(extract_path(url), r"/(?=/|\z)", "")
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(TRACKING_PARAMETERS),
    )
    query = array_join(sort_array(parameters), "&")
    return regexp_replace(concat(host, path, lit("?"), query), r"^([^?]*+)\?\z", "$1")


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL, group)


def _page_key(url: Column) -> Column:
    return concat(lit("page#"), canonical_url(url))


def _rule_key(host: Column, path: Column) -> Column:
    return concat(lit("rule#"), host, lit("#"), path)


def _rule_entries(rules: DataFrame) -> DataFrame:
    host = lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    verdict = col("verdict")
    validated = when(verdict.isin(ALLOW, BLOCK), verdict).otherwise(
        raise_error("A rule must say allow or block.")
    )
    return rules.filter(host != "").select(
        _rule_key(host, path).alias("entry"),
        validated.alias("verdict"),
        concat(host, path).alias("rule"),
        size(split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
    )
