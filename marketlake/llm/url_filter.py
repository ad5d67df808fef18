"""Judging URLs by lists of allowed and blocked sites, with built-in functions only.

A rule is listed under its canonical URL: its lower-case host followed by its path. A URL is
expanded into the few canonical URLs that a fitting rule could have. A blocked Bloom filter turns
most of them away where they are read, and an exact hash join removes its false positives. The
filter takes two bytes per rule, so it can be broadcast for lists that cannot.
"""

from __future__ import annotations

import math
import operator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.corpus import empty_if_null
from marketlake.operators.joins import lookup
from marketlake.workspace import Snapshot

ALLOW, BLOCK = "allow", "block"
BITS_PER_RULE = 16
BROADCAST_BYTES = 32 * 2**20

# A block of the filter is one cache line, and a key sets one bit in each of its words.
_WORDS = [f"word_{number}" for number in range(8)]
_BLOCK_BITS = 64 * len(_WORDS)
_ROW_OVERHEAD_BYTES = 48


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    bits_per_rule: float = BITS_PER_RULE,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """For every row's `page_id` and `url`: `host`, `path`, the deciding `rule` and the `verdict`.

    `rules` has `host`, `path` and a `verdict` of allow or block. A rule fits its host and all its
    subdomains, where the URL's path starts with the rule's. The longest rule wins, then one that
    blocks, then the last by its text. Without one, `rule` is null and `verdict` is `default`.

    The host runs from the first `://` to `/`, `?` or `#`, with A to Z lower-cased, and the path
    from there to `?` or `#`. Both are empty for a null URL and one without `://`. Each row is
    judged, also if its id is null or repeated; other columns are ignored. A rule's null path is
    empty. Rules without a host, with another verdict or with a path that lacks its leading slash
    fit nothing. Either table may be empty.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default verdict must be {ALLOW} or {BLOCK}")
    listed = _canonicalize_rules(rules)
    count = listed.metrics["count"]
    shapes = sorted(listed.metrics["shapes"])
    blocks = max(1, math.ceil(count * bits_per_rule / _BLOCK_BITS))

    def hash_table(table: DataFrame, size: int) -> DataFrame:
        return table.hint("broadcast" if size <= broadcast_bytes else "shuffle_hash")

    url = empty_if_null("url")
    urls = pages.select(
        "page_id",
        _ascii_lower(F.regexp_extract(url, "://([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1).alias("path"),
    )
    probes = _build_probes(urls, shapes)
    bloom = hash_table(
        build_bloom_filter(listed.rows, blocks),
        blocks * (_BLOCK_BITS // 8 + _ROW_OVERHEAD_BYTES),
    )
    exact = hash_table(
        listed.rows.select("rule", "verdict"), listed.metrics["size"] or 0
    )
    precedence = F.struct(F.length("rule"), "verdict", "rule")
    deciding = (
        lookup(apply_bloom_filter(probes, bloom, blocks), exact, "rule")
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("best"))
    )
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    judged = lookup(urls, deciding, ["host", "path"], "left")
    return judged.select("page_id", "host", "path", "best.rule", verdict)


def build_bloom_filter(rules: DataFrame, blocks: int) -> DataFrame:
    """The words of each `block` that any `rule` falls into."""
    words = (F.bit_or(mask).alias(word) for word, mask in _bloom_bit_masks().items())
    return rules.groupBy(_block(blocks).alias("block")).agg(*words)


def apply_bloom_filter(probes: DataFrame, bloom: DataFrame, blocks: int) -> DataFrame:
    """The probes whose `rule` passes the filter: all that are listed, and a few others."""
    is_set = (
        F.col(word).bitwiseAND(mask) != 0 for word, mask in _bloom_bit_masks().items()
    )
    joined = lookup(probes.withColumn("block", _block(blocks)), bloom, "block")
    return joined.filter(reduce(operator.and_, is_set)).select(probes.columns)


def _block(blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), "rule"), blocks)


def _bloom_bit_masks() -> dict[str, Column]:
    """The bit of `rule` in each word, each chosen by six bits of its hash."""
    return {
        word: F.expr(
            f"shiftleft(1L, int(shiftright(xxhash64(rule), {6 * number}) & 63))"
        )
        for number, word in enumerate(_WORDS)
    }


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _rule_shape(host: Column, path: Column) -> Column:
    return F.struct(
        F.size(F.split(host, r"\.")).alias("labels"), F.length(path).alias("length")
    )


def _canonicalize_rules(rules: DataFrame) -> Snapshot:
    """Each canonical `rule` once. The number of their shapes is bounded by the length of a URL."""
    host = _ascii_lower(empty_if_null("host"))
    path = empty_if_null("path")
    is_valid = host.rlike(r"\A[^/]+\z") & path.rlike(r"\A(/|\z)")
    return Snapshot(
        rules.filter(is_valid & F.col("verdict").isin(ALLOW, BLOCK))
        .groupBy(
            F.concat(host, path).alias("rule"), _rule_shape(host, path).alias("shape")
        )
        .agg(F.max("verdict").alias("verdict")),
        count=F.count("*"),
        size=F.sum(F.octet_length("rule") + _ROW_OVERHEAD_BYTES),
        shapes=F.collect_set("shape"),
    )


def _build_probes(urls: DataFrame, shapes: list[tuple[int, int]]) -> DataFrame:
    """For each URL and each shape on the list, the one `rule` of that shape that would fit it."""
    listed = F.expr(
        f"array({', '.join(f'({labels}, {length})' for labels, length in shapes)})"
    )

    def fits(shape: Column) -> Column:
        return (shape.labels <= F.col("own.labels")) & (
            shape.length <= F.col("own.length")
        )

    def rule(shape: Column) -> Column:
        suffix = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape.labels
        )
        return F.concat(suffix, F.left("path", shape.length))

    fitting = F.filter(listed.cast("array<struct<labels: int, length: int>>"), fits)
    shaped = urls.withColumn("own", _rule_shape(F.col("host"), F.col("path")))
    return shaped.select(
        "host", "path", F.explode(F.transform(fitting, rule)).alias("rule")
    )
