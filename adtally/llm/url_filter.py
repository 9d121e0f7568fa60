"""URL allowlist and blocklist filtering, using a Bloom filter cascade instead of a join."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.bloom_cascade import build_cascade
from adtally.llm.documents import unique_column_name, expand_struct
from adtally.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# Words that indicate gambling, adult, pharmacy, advertising and link-farm hosts.
BANNED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


def _lowercase_host(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _parse_host_and_path() -> Column:
    url, pattern = F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)"
    host, path = (F.regexp_extract(url, pattern, group) for group in (1, 2))
    return F.struct(_lowercase_host(host).alias("host"), path.alias("path"))


def _rule_entry(verdict: Column, host: Column, path: Column) -> Column:
    """Build the entry struct for a rule. Entries that sort higher take precedence."""
    return F.struct(
        (F.length(host) + F.length(path)).alias("length"),
        F.length(host).alias("host_length"),
        verdict.alias("verdict"),
        F.concat(host, path).alias("rule"),
        F.lit(None).cast("string").alias("word"),
        F.concat(verdict, F.lit(" "), host, path).alias("key"),
    )


def _word_entry(word: Column) -> Column:
    """Build the entry struct for a banned word. Any rule entry takes precedence over it."""
    entry = _rule_entry(F.lit(BLOCK), F.lit(None).cast("string"), F.lit(""))
    return entry.withField("word", word).withField(
        "key", F.concat(F.lit("word "), word)
    )


def _candidate_entries(rules: DataFrame) -> Column:
    """Build the candidate entries for ``host`` and ``path``: one per rule shape and host word.

    A rule's shape is its number of host labels, its path length and its verdict.
    """
    shapes = rules.selectExpr(
        "size(split(host, '[.]'))", "length(path)", "verdict"
    ).distinct()
    literals = [F.struct(*map(F.lit, shape)) for shape in sorted(shapes.collect())]
    shape_array = F.array(*literals).cast(
        "ARRAY<STRUCT<labels: INT, chars: INT, verdict: STRING>>"
    )

    def build_candidate(shape: Column) -> Column:
        domain = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape["labels"]
        )
        return _rule_entry(shape["verdict"], domain, F.left("path", shape["chars"]))

    words = F.array_distinct(F.regexp_extract_all("host", F.lit("[a-z]+"), 0))
    return F.concat(
        F.transform(shape_array, build_candidate), F.transform(words, _word_entry)
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    banned_words: Sequence[str] = BANNED_HOST_WORDS,
    **cascade_options: float,
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``rule``, ``verdict`` and ``banned_word``.

    A row of ``rules`` (``host``, ``path``, ``verdict``) matches URLs on its host or any subdomain
    by path prefix. Precedence is longest rule, then longest host, then block over allow. If no rule
    matches, ``rule`` is null, and the page is blocked if an alphabetic token in its host is a
    banned word. The verdicts are exact, and ``pages`` is scanned three times but never shuffled.

    No rows are dropped. A URL that is null or has no ``://`` gets an empty host and path, and is
    allowed. A null rule path is treated as empty. Rules lacking a host or a valid verdict are
    ignored.
    """
    spark = pages.sparkSession
    valid_rules = rules.select(
        _lowercase_host(F.col("host")).alias("host"),
        F.expr("nvl(path, '') AS path"),
        "verdict",
    ).filter(
        F.expr("host != '' AND path RLIKE '^(/|$)'")
        & F.col("verdict").isin(ALLOW, BLOCK)
    )
    valid_rules = materialize(valid_rules, "url-rules")
    words = spark.range(1).select(
        F.explode(F.lit(list(banned_words)).cast("ARRAY<STRING>"))
    )
    member_keys = valid_rules.select(
        _rule_entry(*map(F.col, ("verdict", "host", "path")))["key"]
    ).union(words.select(_word_entry(F.col("col"))["key"]))

    entries_col, mask_col, best_col = (
        unique_column_name(pages, name) for name in ("entries", "listed", "best")
    )
    with_candidates = expand_struct(pages, _parse_host_and_path()).withColumn(
        entries_col, _candidate_entries(valid_rules)
    )
    keys = F.col(entries_col)["key"]
    universe = with_candidates.select(F.explode(keys).alias("key"))
    cascade = build_cascade(member_keys.toDF("key"), universe, **cascade_options)

    matches = F.filter(entries_col, lambda _, i: F.col(mask_col)[i])
    with_mask = with_candidates.withColumn(mask_col, cascade.contains_each(spark, keys))
    result = F.struct(
        F.col(best_col)["rule"].alias("rule"),
        F.coalesce(F.col(best_col)["verdict"], F.lit(ALLOW)).alias("verdict"),
        F.col(best_col)["word"].alias("banned_word"),
    )
    classified = expand_struct(
        with_mask.withColumn(best_col, F.array_max(matches)), result
    )
    return classified.drop(entries_col, mask_col, best_col)
