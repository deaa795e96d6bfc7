"""Allow or block URLs by host and path rules, using only built-in Spark expressions.

Each URL is expanded into the candidate expressions a rule could match: a host suffix, in whole labels,
followed by a path prefix. Candidates are equi-joined to the rules on the first four bytes of their
SHA-256, and matches are verified against the full digest. This avoids a cross join of URLs and rules.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    count_if,
    explode,
    get,
    greatest,
    least,
    left,
    lit,
    posexplode_outer,
    raise_error,
    regexp_extract,
    right,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from reeltone.frames import as_tuples, collect_or_raise, nested_literal, small_frame
from reeltone.llm.tables import SideTable
from reeltone.operators.joins import join_salted

ALLOW, BLOCK = "allow", "block"
HASH_PREFIX_BYTES = 4

_MAX_RULE_SHAPES = 100_000
_MAX_COPIES_PER_EXPLODE = 2**16
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Precedence packs the rule length, host length and block flag into one integer, most significant first.
_HOST_LENGTH_BITS = 30


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rule table for ``evaluate_urls`` from a small number of ``(verdict, host, path)`` tuples."""
    return small_frame(spark, rules, "verdict string, host string, path string")


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id, host, path``, the applied ``rule`` (its host and path) or null, and the ``verdict``.

    The host runs from the first ``://`` up to ``/``, ``?`` or ``#``, with ASCII letters lowercased, and the
    path continues up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has columns ``verdict, host, path`` and may be any size. A rule matches its host and all
    subdomains if its path is a prefix of the URL's; a null path counts as empty, and a rule without a host
    never matches. The longest rule takes precedence, then the longer host, then ``block``. If no rule
    matches, the verdict is ``default``. Each input row produces one output row, including duplicates and
    rows with null ids. Other columns are ignored.
    """
    rule_table = SideTable.of(_add_rule_digests(rules))
    shapes = rule_table.frame.select(
        "n_labels", "path_length", "ends_folder"
    ).distinct()
    expressions = _explode_url_expressions(
        pages, as_tuples(collect_or_raise(shapes, _MAX_RULE_SHAPES, "shapes of rules"))
    )
    lookup = _group_by_hash_prefix(rule_table.frame)
    if rule_table.is_small:
        candidates = expressions.join(broadcast(lookup), "hash_prefix", "left")
    else:
        candidates = join_salted(expressions, lookup, ["hash_prefix"], how="left")
    matched_rules = F.filter("rules", lambda rule: rule.rule_digest == col("digest"))
    best_matches = candidates.groupBy("page_id", "host", "path").agg(
        F.max(array_max(matched_rules.precedence)).alias("precedence"),
        count_if("is_first").alias("n_rows"),
    )
    host_length = (shiftright("precedence", 1) % 2**_HOST_LENGTH_BITS).cast("int")
    path_length = (
        shiftright("precedence", _HOST_LENGTH_BITS + 1).cast("int") - host_length
    )
    verdict = get(lit([ALLOW, BLOCK]), (col("precedence") % 2).cast("int"))
    return _replicate_rows(best_matches, "n_rows").select(
        "page_id",
        "host",
        "path",
        concat(right("host", host_length), left("path", path_length)).alias("rule"),
        coalesce(verdict, lit(default)).alias("verdict"),
    )


def _digest(host: Column, path: Column) -> Column:
    """Return the SHA-256 of host and path, delimited by ``#`` because no host contains it."""
    return unhex(sha2(concat(host, lit("#"), path), 256))


def _hash_prefix(digest: str) -> Column:
    return conv(F.hex(substring(digest, 1, HASH_PREFIX_BYTES)), 16, 10).cast("bigint")


def _lower_ascii(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _add_rule_digests(rules: DataFrame) -> DataFrame:
    host = _lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    verdict = col("verdict")
    verdict_error = raise_error(lit(f"a rule's verdict must be {ALLOW} or {BLOCK}"))
    block_flag = (
        when(verdict == BLOCK, 1).when(verdict == ALLOW, 0).otherwise(verdict_error)
    )
    packed_lengths = shiftleft(
        (F.length(host) + F.length(path)).cast("bigint"), _HOST_LENGTH_BITS
    ) + F.length(host)
    hashed_rules = rules.where(F.length("host") > 0).select(
        _digest(host, path).alias("rule_digest"),
        (2 * packed_lengths + block_flag).alias("precedence"),
        size(split(host, r"\.")).alias("n_labels"),
        F.length(path).alias("path_length"),
        path.endswith("/").alias("ends_folder"),
    )
    return hashed_rules.distinct().withColumn(
        "hash_prefix", _hash_prefix("rule_digest")
    )


def _group_by_hash_prefix(rules: DataFrame) -> DataFrame:
    """Group rules into one row per hash prefix to avoid join fan-out. Hash collisions are rare, so groups are small."""
    return rules.groupBy("hash_prefix").agg(
        collect_list(struct("rule_digest", "precedence")).alias("rules")
    )


def _replicate_rows(rows: DataFrame, count: str) -> DataFrame:
    """Repeat each row ``count`` times, exploding in two steps to limit array sizes for large counts."""
    last = col(count) - 1
    runs = rows.withColumn(
        "run", explode(sequence(lit(0), last, lit(_MAX_COPIES_PER_EXPLODE)))
    )
    return runs.withColumn(
        "copy",
        explode(sequence("run", least(col("run") + _MAX_COPIES_PER_EXPLODE - 1, last))),
    )


def _explode_url_expressions(
    pages: DataFrame, shapes: list[tuple[int, int, bool]]
) -> DataFrame:
    """Explode each URL into one row per candidate expression; a URL with none is kept with a null digest.

    Only host depths and path lengths that occur in the rules are generated; if all rules of a given
    length end in ``/``, so must the prefix. ``is_first`` marks one output row per input row.
    """
    depths = nested_literal(
        sorted({n_labels for n_labels, _, _ in shapes}), "array<int>"
    )
    lengths = nested_literal(sorted({length for _, length, _ in shapes}), "array<int>")
    no_slash_lengths = sorted(
        {length for _, length, ends_with_slash in shapes if not ends_with_slash}
    )
    host, path = col("host"), col("path")

    def is_valid_prefix_length(length: Column) -> Column:
        return (length <= F.length(path)) & (
            length.isin(no_slash_lengths) | (substr(path, length, lit(1)) == "/")
        )

    def get_host_suffix(depth: Column) -> Column:
        return call_function("substring_index", host, lit("."), -depth)

    suffixes = array_distinct(transform(depths, get_host_suffix))
    prefixes = transform(
        F.filter(lengths, is_valid_prefix_length), lambda length: left(path, length)
    )
    url = coalesce("url", lit(""))
    return (
        pages.select(
            "page_id",
            _lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
            regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        )
        .select("*", posexplode_outer(suffixes).alias("suffix_no", "suffix"))
        .select("*", posexplode_outer(prefixes).alias("prefix_no", "prefix"))
        .withColumn("is_first", greatest("suffix_no", "prefix_no", lit(0)) == 0)
        .select(
            "page_id",
            "host",
            "path",
            "is_first",
            _digest(col("suffix"), col("prefix")).alias("digest"),
        )
        .withColumn("hash_prefix", _hash_prefix("digest"))
    )
