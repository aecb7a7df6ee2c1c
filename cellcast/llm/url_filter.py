"""Classify URLs by explicit rules, falling back to a tree of path templates learned per host.

The tree is built one path level at a time. At each node, ID-like or rare segments are replaced
with the wildcard `*`, and branches with statistically indistinguishable labels are merged into `~`.
The remaining branches keep their names. A template is blocked if enough of its pages are bad.
Levels without branching are skipped in one step, so path length alone adds no passes.

Only Spark SQL functions are used. Pages are aggregated per path shape before any shuffle, and the
joins back to the rows handle skew by splitting hot hosts and templates.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    percentile_approx,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_divide,
    when,
)

from cellcast.operators.joins import lookup_join
from cellcast.storage import materialize

ALLOW, BLOCK = "allow", "block"

# ID-like path segments: a number, anything with three consecutive digits, or a long hex key.
_IDENTIFIER_PATTERN = r"\A[0-9]+(\.[A-Za-z]+)?\z|[0-9]{3}|\A[0-9A-Fa-f-]{16,}\z"

_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*>|&#?\w{1,8};"
_NOISE_PATTERN = r"[!#$%&*|]"
_MAX_NOISE_RATIO = 0.05

_COUNT_COLUMNS = ("pages", "labelled", "bad")
_NODE_KEYS = ("host", "template")
_BRANCH_KEYS = (*_NODE_KEYS, "segment")


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TemplateTree:
    """Learns and scores URL path templates.

    A segment with fewer than `min_pages` pages becomes a wildcard. Siblings with at least
    `min_labels` labels are merged if their purity is within `max_z` standard errors of the sibling
    median. Paths are used in full unless `max_depth` is set, which collapses deeper levels to `**`.
    A template's purity is the fraction of its labelled pages that are bad, smoothed with
    `smoothing` pseudo-counts, half of them bad. Templates with a purity of at least `max_purity`
    are blocked, so a template without labels is allowed.
    """

    min_pages: int = 5
    min_labels: int = 10
    max_z: float = 2.0
    max_depth: int | None = None
    smoothing: float = 2.0
    max_purity: float = 0.8

    def shape(self, path: Column) -> Column:
        """Split a path into segments, replacing ID-like segments with wildcards."""
        segments = array_remove(split(path, "/"), "")
        normalized = transform(
            F.slice(segments, 1, self._depth(segments)),
            lambda segment: when(segment.rlike(_IDENTIFIER_PATTERN), "*").otherwise(
                segment
            ),
        )
        exceeds_max_depth = F.size(segments) > self.max_depth
        return when(exceeds_max_depth, array_append(normalized, "**")).otherwise(
            normalized
        )

    def fit(self, pages_df: DataFrame) -> DataFrame:
        """Learn each shape's `template` and `purity` from pages with `host`, `shape` and `bad`."""
        counts_df = pages_df.groupBy("host", "shape").agg(
            count("*").alias("pages"),
            count("bad").alias("labelled"),
            count_if("bad").alias("bad"),
        )
        shapes_df = materialize(
            counts_df.withColumns({"template": lit(""), "level": lit(0)})
        )
        while remaining_levels := shapes_df.agg(F.max(self._levels_left())).first()[0]:
            shapes_df = materialize(self._descend(shapes_df))
            # Skipping costs an extra pass, which is not worthwhile when only one level remains.
            if remaining_levels > 2:
                shapes_df = materialize(self._skip_to_fork(shapes_df))
        suffix = when(F.size("shape") > self.max_depth, "/**").when(
            F.size("shape") == 0, "/"
        )
        shapes_df = shapes_df.withColumn("template", concat_ws("", "template", suffix))

        purity = self._purity(F.sum("bad"), F.sum("labelled"))
        join_keys = ["host", "template"]
        templates_df = shapes_df.groupBy(*join_keys).agg(
            purity.alias("purity"), count("*").alias("shapes")
        )
        scored_df = lookup_join(
            shapes_df, materialize(templates_df), join_keys, ["shape"], counts="shapes"
        )
        return materialize(
            scored_df.select("host", "shape", "pages", "template", "purity")
        )

    def _depth(self, segments: Column) -> Column:
        size = F.size(segments)
        return size if self.max_depth is None else least(size, lit(self.max_depth))

    def _levels_left(self) -> Column:
        return greatest(self._depth(col("shape")) - col("level"), lit(0))

    def _skip_to_fork(self, shapes_df: DataFrame) -> DataFrame:
        """Extend each template by the common prefix of its shapes, up to each shape's depth."""
        # Key on a hash of the template, since the full string is too long to repeat per segment.
        keyed_df = shapes_df.withColumn("fork", sha2(concat(*_NODE_KEYS), 256))
        remaining_segments = F.slice("shape", col("level") + 1, self._levels_left())
        step = when(col("pages") >= self.min_pages, col("segment")).otherwise("*")
        common_step = when(F.min(step) == F.max(step), F.min(step))
        steps = sort_array(collect_list(struct("ahead", "step")))["step"]
        prefix_length = coalesce(
            F.min(when(isnull("step"), col("ahead"))), F.max("ahead") + 1
        )
        prefixes_df = (
            keyed_df.select(
                "fork",
                "pages",
                posexplode(remaining_segments).alias("ahead", "segment"),
            )
            .groupBy("fork", "ahead", "segment")
            .agg(F.sum("pages").alias("pages"), count("*").alias("shapes"))
            .groupBy("fork", "ahead")
            .agg(common_step.alias("step"), F.sum("shapes").alias("shapes"))
            .groupBy("fork")
            .agg(
                F.slice(steps, 1, prefix_length).alias("steps"),
                F.max("shapes").alias("shapes"),
            )
        )
        applied_steps = F.slice(coalesce("steps", array()), 1, self._levels_left())
        return (
            lookup_join(
                keyed_df, materialize(prefixes_df), ["fork"], ["shape"], counts="shapes"
            )
            .withColumn("template", concat_ws("/", "template", applied_steps))
            .withColumn("level", col("level") + F.size(applied_steps))
            .select(*shapes_df.columns)
        )

    def _descend(self, shapes_df: DataFrame) -> DataFrame:
        """Extend each template by the shape's segment at `level`, or by its placeholder."""
        level_df = shapes_df.withColumn("segment", get("shape", col("level")))
        aggregates = [
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            count("*").alias("shapes"),
        ]
        branches_df = (
            level_df.filter(col("segment") != "*")
            .groupBy(*_BRANCH_KEYS)
            .agg(*aggregates)
        )
        steps_df = self._merge_similar(
            materialize(branches_df.filter(col("pages") >= self.min_pages))
        )
        step = coalesce("step", when(isnotnull("segment"), "*"))
        return (
            lookup_join(level_df, steps_df, _BRANCH_KEYS, ["shape"], counts="shapes")
            .withColumn("template", concat_ws("/", "template", step))
            .withColumn("level", col("level") + 1)
            .select(*shapes_df.columns)
        )

    def _merge_similar(self, branches_df: DataFrame) -> DataFrame:
        """Assign each branch a `step`: `~` if it and a sibling are near the node's median purity."""
        labelled = col("labelled")
        median_purity = col("typical")
        purity = when(labelled >= self.min_labels, self._purity(col("bad"), labelled))
        branch_count = count("*").alias("branches")
        median_agg = percentile_approx(purity, 0.5)
        nodes_df = branches_df.groupBy(*_NODE_KEYS).agg(
            median_agg.alias("typical"), branch_count
        )
        is_typical = labelled * (
            purity - median_purity
        ) ** 2 <= self.max_z**2 * median_purity * (1 - median_purity)
        flagged_df = (
            lookup_join(
                branches_df,
                materialize(nodes_df),
                _NODE_KEYS,
                ["segment"],
                counts="branches",
            )
            .withColumn("is_typical", is_typical)
            .drop("branches")
        )
        mergeable_df = (
            flagged_df.filter("is_typical")
            .groupBy(*_NODE_KEYS)
            .agg(branch_count)
            .filter("branches > 1")
        )
        merged_df = lookup_join(
            flagged_df,
            materialize(mergeable_df),
            _NODE_KEYS,
            ["segment"],
            counts="branches",
        )
        step = coalesce(when(col("is_typical") & isnotnull("branches"), "~"), "segment")
        return materialize(
            merged_df.select(*_BRANCH_KEYS, "shapes", step.alias("step"))
        )

    def _purity(self, bad_count: Column, labelled_count: Column) -> Column:
        return try_divide(
            bad_count + self.smoothing / 2, labelled_count + self.smoothing
        )


DEFAULT_TEMPLATE_TREE = TemplateTree()


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    is_bad: Column | None = None,
    tree: TemplateTree = DEFAULT_TEMPLATE_TREE,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `template` and `purity` for each page.

    The longest matching rule applies; ties go to the longer host, then to the blocking rule.
    Unmatched pages get their template's verdict. Templates are trained on the rule verdicts and,
    for unmatched pages, on `is_bad`, which is null for unlabelled pages.

    The host follows the first `://`, with A-Z lowercased, and the path ends at `?` or `#`. Both are
    empty if the URL is null, empty or has no `://`. Long URLs are not truncated. Duplicate rows are
    each counted and returned, regardless of `page_id`. Other columns are used only through
    `is_bad`, and empty input returns no rows.
    """
    url = coalesce("url", lit(""))
    authority, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = translate(authority, string.ascii_uppercase, string.ascii_lowercase)
    label = lit(is_bad).cast("boolean")
    parsed_df = pages_df.select(
        "page_id", host.alias("host"), path.alias("path"), label.alias("bad")
    )
    labelled_df = materialize(
        parsed_df.withColumn("match", _match_longest_rule(rules)).select(
            *("page_id", "host", "path", "match.rule", "match.verdict"),
            coalesce(col("match.verdict") == BLOCK, "bad").alias("bad"),
            tree.shape(col("path")).alias("shape"),
        )
    )
    scored_df = lookup_join(
        labelled_df,
        tree.fit(labelled_df),
        ["host", "shape"],
        ["page_id"],
        counts="pages",
    )
    template_verdict = when(col("purity") >= tree.max_purity, BLOCK).otherwise(ALLOW)
    verdict = coalesce("verdict", template_verdict).alias("verdict")
    return scored_df.select(
        "page_id", "host", "path", "rule", verdict, "template", "purity"
    )


def is_noisy_page(html_column: str = "html") -> Column:
    """Return a weak label for a high symbol ratio in the visible text, or null if it is empty."""
    visible_text = regexp_replace(html_column, _MARKUP_PATTERN, "")
    noise_count = regexp_count(visible_text, lit(_NOISE_PATTERN))
    return try_divide(noise_count, length(visible_text)) > _MAX_NOISE_RATIO


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    def precedence(rule: UrlRule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK

    def match_rule(rule: UrlRule) -> Column:
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {rule.verdict}.")
        in_domain = (col("host") == rule.host) | col("host").endswith(f".{rule.host}")
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        result = struct(name.alias("rule"), verdict.alias("verdict"))
        return when(in_domain & col("path").startswith(rule.path), result)

    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    return coalesce(
        *map(match_rule, sorted(rules, key=precedence, reverse=True)), no_match
    )
