"""Allow or block URLs by explicit rules, falling back to gradient-boosted trees on lexical features.

Implemented entirely in Spark SQL. Classification needs no shuffle as long as the measured size of the suffix
statistics allows a broadcast; otherwise they are joined with salting on hot suffixes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.literals import double, case_when, text
from lapsewatch.llm import boosting
from lapsewatch.llm.boosting import BoostedTrees, BoostingSettings
from lapsewatch.operators.joins import join_lookup_tables
from lapsewatch.session import checkpoint

_URL_PATTERN = "://([^/?#]*)([^?#]*)(?:[?]([^#]*))?"
_CHAR_FREQUENCY_EXPR = "(length(url) - length(replace(url, c, ''))) / length(url)"
_CHAR_DISTRIBUTION_EXPR = f"transform(filter(array_distinct(split(url, '')), c -> c != ''), c -> {_CHAR_FREQUENCY_EXPR})"

# Each feature is discretised into a few dozen fixed bins: logarithmic for counts, linear for ratios and entropy.
_COUNT_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "host_hyphens": "regexp_count(host, '-')",
    "parameters": "regexp_count(query, '[^&;]+')",
}
_LEXICAL_FEATURES = {
    **{
        name: f"int(4 * log2(1 + {count_expr}))"
        for name, count_expr in _COUNT_FEATURES.items()
    },
    "digit_ratio": "int(32 * regexp_count(url, '[0-9]') / greatest(length(url), 1))",
    "host_digit_ratio": "int(32 * regexp_count(host, '[0-9]') / greatest(length(host), 1))",
    "entropy": f"int(8 * aggregate({_CHAR_DISTRIBUTION_EXPR}, 0D, (bits, share) -> bits - share * log2(share)))",
}

# URL suffixes that are target-encoded as their block rate among the labelled URLs.
_URL_PARTS = {
    "top_domain": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "file_suffix": "regexp_extract(path, '[.]([^./]*)$')",
}
_PARENT_PARTS = {"domain": "top_domain"}
_PRIOR_URLS = 10
_NUM_FOLDS = 5
_FOLD_EXPR = f"int(crc32(url) % {_NUM_FOLDS})"


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(
                f"a rule's verdict is allow or block, not {self.verdict!r}"
            )

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Fitted URL classifier. ``part_counts`` holds labelled and blocked URL ``counts`` by ``part`` and ``value``.

    Including a URL's own label in its block rate would leak the target. URLs are therefore hashed into folds, and
    every URL, labelled or not, uses the counts that exclude its own fold.
    """

    trees: BoostedTrees
    part_counts: DataFrame
    blocked_share: float


def fit(
    labelled_df: DataFrame, settings: BoostingSettings = BoostingSettings()
) -> UrlModel:
    """Train on all rows of ``url`` and boolean ``blocked``. Unlabelled rows are ignored; duplicates are kept."""
    examples_df = _parse_urls(labelled_df.filter("blocked IS NOT NULL"), "blocked")
    global_block_rate = examples_df.selectExpr(
        "(count_if(carried) + 0.5D) / (count(*) + 1)"
    ).first()[0]
    stack_args = ", ".join(f"'{name}', {expr}" for name, expr in _URL_PARTS.items())
    fold_counts_sql = ", ".join(
        f"struct(count_if(fold != {fold}) AS urls, count_if(carried AND fold != {fold}) AS blocked)"
        for fold in range(_NUM_FOLDS)
    )
    suffixes_df = examples_df.selectExpr(
        "carried",
        f"{_FOLD_EXPR} AS fold",
        f"stack({len(_URL_PARTS)}, {stack_args}) AS (part, value)",
    )
    part_counts = checkpoint(
        suffixes_df.groupBy("part", "value").agg(
            F.expr(f"array({fold_counts_sql}) AS counts")
        )
    )
    features_df = _with_features(examples_df, part_counts, global_block_rate)
    return UrlModel(
        boosting.fit(
            features_df, [*_LEXICAL_FEATURES, *_URL_PARTS], "carried", settings
        ),
        part_counts,
        global_block_rate,
    )


def label_by_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return training examples of ``url`` and ``blocked`` for the pages that match a rule."""
    labelled_df = _parse_urls(pages, "url").selectExpr(
        "url", f"{_longest_match_expr(rules)}.verdict = 'block' AS blocked"
    )
    return labelled_df.filter("blocked IS NOT NULL")


def judge(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel,
    key: str = "page_id",
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each row, returning ``key``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; the path from there
    to ``?``, ``#`` or the end. Both are empty for a URL that is null or has no ``://``. The longest matching rule
    applies, with ties resolved to block. If no rule matches, the URL is blocked when its probability exceeds
    ``threshold``. Null and duplicate keys are passed through, and other columns are ignored.
    """
    scored_df = _with_features(
        _parse_urls(pages, key), model.part_counts, model.blocked_share
    ).withColumns(
        {
            "decided": F.expr(_longest_match_expr(rules)),
            "block_probability": F.expr(model.trees.probability()),
        }
    )
    return scored_df.select(
        F.col("carried").alias(key),
        "host",
        "path",
        F.col("decided.rule").alias("rule"),
        F.expr(
            f"coalesce(decided.verdict, if(block_probability > {double(threshold)}, 'block', 'allow')) AS verdict"
        ),
        "block_probability",
    )


def _parse_urls(df: DataFrame, passthrough_col: str) -> DataFrame:
    return df.select(
        F.col(passthrough_col).alias("carried"),
        F.coalesce("url", F.lit("")).alias("url"),
    ).selectExpr(
        "*",
        f"translate(regexp_extract(url, '{_URL_PATTERN}', 1), '{ascii_uppercase}', '{ascii_lowercase}') AS host",
        f"regexp_extract(url, '{_URL_PATTERN}', 2) AS path",
        f"regexp_extract(url, '{_URL_PATTERN}', 3) AS query",
    )


def _with_features(
    parsed_df: DataFrame, part_counts: DataFrame, global_block_rate: float
) -> DataFrame:
    lookup_tables = [
        part_counts.filter(f"part = '{name}'").selectExpr(
            f"value AS {name}", f"counts AS {name}_counts"
        )
        for name in _URL_PARTS
    ]
    joined_df = join_lookup_tables(
        parsed_df.withColumns(
            {name: F.expr(expr) for name, expr in _URL_PARTS.items()}
        ),
        lookup_tables,
        parsed_df.columns,
    )

    def build_block_rate_expr(name: str) -> str:
        """Build SQL for a suffix's block rate, smoothed towards its parent's rate or, without one, the global rate."""
        n_urls, n_blocked = (
            f"coalesce({name}_counts[{_FOLD_EXPR}].{field}, 0)"
            for field in ("urls", "blocked")
        )
        prior = (
            build_block_rate_expr(_PARENT_PARTS[name])
            if name in _PARENT_PARTS
            else double(global_block_rate)
        )
        return f"(({n_blocked} + {_PRIOR_URLS} * {prior}) / ({n_urls} + {_PRIOR_URLS}))"

    rate_features = {
        name: f"int(32 * {build_block_rate_expr(name)})" for name in _URL_PARTS
    }
    return joined_df.withColumns(
        {
            name: F.expr(expr)
            for name, expr in (_LEXICAL_FEATURES | rate_features).items()
        }
    )


def _longest_match_expr(rules: Sequence[UrlRule]) -> str:
    """Build SQL for a struct of the longest matching rule's name and verdict, or null if no rule matches."""
    null_struct = "CAST(NULL AS STRUCT<rule: STRING, verdict: STRING>)"
    branches = [
        (
            f"endswith('.' || host, {text('.' + rule.host.lower())}) AND startswith(path, {text(rule.path)})",
            f"named_struct('rule', {text(str(rule))}, 'verdict', '{rule.verdict}')",
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(str(rule)), rule.verdict != "block", str(rule)),
        )
    ]
    return f"({case_when(branches, null_struct) if branches else null_struct})"
