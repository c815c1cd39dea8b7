"""Quality rules with adaptive thresholds per language and source, implemented with Spark SQL functions only.

Each signal's distribution is summarized by a quantile sketch with logarithmic buckets (DDSketch, Masson et al.
2019). Sketches merge by summing their counts, so they support map-side aggregation and are independent
of row order. A document is rejected if any signal falls far outside its group's interquartile range (IQR).
Unlike a percentile cutoff, this removes nothing from a group that has no outliers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, get, lit

from ordinal.functions.sql import double, named_columns, quote
from ordinal.llm.batches import unique_column_name
from ordinal.llm.joins import join_lookup, group_key
from ordinal.llm.text import WORD_PATTERN
from ordinal.plans.staging import materialize

# Characters counted as symbols.
SYMBOL_PATTERN = "[#*$%&|<>]"
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
_REPEAT_WINDOW = 5

# Bucket boundaries grow by 2% per bucket. All values below the minimum share one bucket.
_BUCKET_GROWTH = 1.02
_MIN_SIGNAL_VALUE = 1e-4


@dataclass(frozen=True)
class QualityRule:
    """An outlier check that flags unusually high values of `signal`, and unusually low ones if `two_sided`.

    The signal's spread within a group is its IQR. `flat_spread` is the fallback used only when the IQR is zero.
    """

    name: str
    signal: str
    flat_spread: float
    two_sided: bool = False


RULES = (
    QualityRule("word_length", "word_chars / n_words", 0.75, two_sided=True),
    QualityRule("symbols", "n_symbols / n_words", 0.035),
    QualityRule("capitals", "n_capitals / word_chars", 0.08),
    QualityRule("duplicate_lines", "n_dup_lines / n_lines", 0.12),
    QualityRule("stutter", "n_stutters / n_words", 0.05),
)
# Sketched with the other signals to get the median document length, but never enforced as a rule.
_LENGTH_RULE = QualityRule("", "n_words", 0)


def apply_quality_rules(
    docs: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    rules: Sequence[QualityRule] = RULES,
    iqr_multiplier: float = 3.0,
    min_docs: int = 50,
    keep_text: bool = True,
) -> DataFrame:
    """Add the metrics from `add_quality_metrics`, the violated rule names in `broken_rules`, and a `kept` flag.

    A rule is violated when its signal is more than `iqr_multiplier` times the spread beyond a quartile of the
    document's group; see `compute_group_quartiles`. Ratios are noisier for texts shorter than the group median, so
    their margins are scaled by sqrt(median length / text length). Texts are never truncated and need a dozen or so
    times their size in memory. Null or blank texts fail the base rule and violate no others. A null in `group_cols`
    forms its own group. Duplicate rows are all counted and get the same result. If `keep_text` is false, the text is
    neither staged nor returned. Empty input produces empty output. Input columns that share a name with an added one
    are replaced.
    """
    metrics_df = add_quality_metrics(docs)
    metrics_df = materialize(
        metrics_df if keep_text else metrics_df.drop("text"), compression="zstd"
    )

    def pivot_expr(rule: QualityRule, value: str) -> str:
        return f"max(if(rule = '{rule.name}', {value}, NULL))"

    threshold_exprs = {"usual_words": pivot_expr(_LENGTH_RULE, "median")}
    violation_exprs = []
    for i, rule in enumerate(rules):
        spread = f"if(high > low, high - low, {double(rule.flat_spread)})"
        threshold_exprs |= {
            f"low{i}": pivot_expr(rule, "low"),
            f"high{i}": pivot_expr(rule, "high"),
            f"spread{i}": pivot_expr(rule, spread),
        }
        margin = f"{double(iqr_multiplier)} * spread{i} * sqrt(greatest(1, usual_words / greatest(doc.n_words, 1)))"
        too_low = f" OR signals[{i}] < low{i} - {margin}" if rule.two_sided else ""
        violation_exprs.append(
            f"if(signals[{i}] > high{i} + {margin}{too_low}, '{rule.name}', NULL)"
        )

    thresholds = (
        compute_group_quartiles(
            metrics_df, group_cols, [*rules, _LENGTH_RULE], min_docs
        )
        .groupBy("group")
        .agg(*named_columns(**threshold_exprs))
    )
    keyed_docs = metrics_df.drop("broken_rules", "kept").selectExpr(
        "struct(*) AS doc",
        f"{group_key(group_cols)} AS group",
        f"if(n_words > 0, {_signal_array(rules)}, NULL) AS signals",
    )
    return (
        join_lookup(keyed_docs, thresholds, ["group"], "left")
        .selectExpr(
            "doc.*",
            f"array_compact(array({', '.join(violation_exprs)})) AS broken_rules",
        )
        .withColumn("kept", expr("NOT base_failed AND size(broken_rules) = 0"))
    )


def add_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add quality metrics computed over the full `text`, without a shuffle. Counts are 0 for null text.

    - `n_words` and `word_chars`: the number of words and of code points in those words;
    - `n_symbols` and `n_capitals`: the number of symbols and of uppercase letters;
    - `n_lines` and `n_dup_lines`: lines containing a word, and how many of those duplicate an earlier line;
    - `n_repeat_words`: words covered by a 5-gram that occurs more than once;
    - `n_stutters`: words identical to the preceding word;
    - `base_failed`: whether the text is too short or too repetitive.
    """
    words_col, lines_col, stripped_col, bigrams_col = (
        unique_column_name(docs, hint) for hint in ("words", "lines", "marks", "steps")
    )
    text = "coalesce(text, '')"
    hashes = f"transform({words_col}, word -> xxhash64(binary(word)))"
    temp_columns = {
        words_col: f"regexp_extract_all({text}, r'{WORD_PATTERN}', 0)",
        lines_col: rf"filter(split({text}, '\n'), line -> line RLIKE r'{WORD_PATTERN}')",
        # Most characters are neither symbols nor uppercase, so strip them in bulk before counting.
        stripped_col: f"regexp_replace({text}, '[a-z ]+', '')",
        bigrams_col: _let("hashes", hashes, _zip_with_offset("hashes", 1, "a ^ b")),
    }
    count_exprs = {
        "n_words": f"size({words_col})",
        "word_chars": f"length(concat_ws('', {words_col}))",
        "n_symbols": f"regexp_count({stripped_col}, r'{SYMBOL_PATTERN}')",
        "n_capitals": rf"regexp_count({stripped_col}, r'\p{{Lu}}')",
        "n_lines": f"size({lines_col})",
        "n_dup_lines": f"size({lines_col}) - size(array_distinct({lines_col}))",
        "n_repeat_words": _count_repeated_words(words_col, bigrams_col),
        "n_stutters": f"size({bigrams_col}) - size(array_remove({bigrams_col}, 0L))",
    }
    base_failed_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    for name, expression in temp_columns.items():
        docs = docs.withColumn(name, expr(expression))
    return (
        docs.withColumns(
            {name: expr(f"bigint({count})") for name, count in count_exprs.items()}
        )
        .withColumn("base_failed", expr(base_failed_expr))
        .drop(*temp_columns)
    )


def compute_group_quartiles(
    metrics_df: DataFrame,
    group_cols: Sequence[str],
    rules: Sequence[QualityRule],
    min_docs: int,
) -> DataFrame:
    """Return the quartiles `low`, `median` and `high` per `group` and `rule`, accurate to within 1%.

    Documents with no words are excluded. A group with fewer than `min_docs` documents falls back to the merged sketch
    of its parent group, formed by dropping the last column of `group_cols`, and so on up to the whole table.
    """
    depths = range(len(group_cols), -1, -1)
    scope_cols = [f"scope{depth}" for depth in depths]
    bucket_expr = f"ceil(log({double(_BUCKET_GROWTH)}, greatest(value, {double(_MIN_SIGNAL_VALUE)})))"
    sketches = materialize(
        metrics_df.where("n_words > 0")
        .selectExpr(
            *(f"{group_key(group_cols[:depth])} AS scope{depth}" for depth in depths),
            f"posexplode({_signal_array(rules)}) AS (rule, value)",
        )
        .groupBy(*scope_cols, "rule", *named_columns(bucket=bucket_expr))
        .agg(*named_columns(n="count(1)"))
    )

    def quantile_expr(q: float) -> str:
        return f"pow({double(_BUCKET_GROWTH)}, min(if(so_far >= {q} * n_docs, bucket, NULL)) - 0.5D)"

    quartiles_expr = f"named_struct('low', {quantile_expr(0.25)}, 'median', {quantile_expr(0.5)}, 'high', {quantile_expr(0.75)})"
    quartiles = materialize(
        sketches.selectExpr(
            f"explode(array({', '.join(scope_cols)})) AS scope",
            "scope0",
            "rule",
            "bucket",
            "n",
        )
        .groupBy("scope", "scope0", "rule", "bucket")
        .agg(*named_columns(n="sum(n)"))
        .selectExpr(
            "*",
            "sum(n) OVER (PARTITION BY scope, rule ORDER BY bucket) AS so_far",
            "sum(n) OVER (PARTITION BY scope, rule) AS n_docs",
        )
        .where(f"n_docs >= {min_docs} OR scope = scope0")
        .groupBy("scope", "rule")
        .agg(*named_columns(found=quartiles_expr))
    )

    def join_scope_quartiles(groups: DataFrame, scope: str) -> DataFrame:
        return groups.join(
            quartiles.toDF(scope, "rule", f"found_{scope}"), [scope, "rule"], "left"
        )

    return (
        reduce(
            join_scope_quartiles,
            scope_cols,
            sketches.select(*scope_cols, "rule").distinct(),
        )
        .withColumn(
            "found", coalesce(*(quote(f"found_{scope}") for scope in scope_cols))
        )
        .withColumn("rule", get(lit([rule.name for rule in rules]), "rule"))
        .selectExpr(f"{scope_cols[0]} AS group", "rule", "found.*")
    )


def _signal_array(rules: Sequence[QualityRule]) -> str:
    return f"array({', '.join(f'double({rule.signal})' for rule in rules)})"


def _count_repeated_words(words_col: str, bigrams_col: str) -> str:
    """Build a SQL expression that counts the words covered by repeated n-grams.

    The count is exact, but n-gram strings are built only for candidates that share a cheap hash with another n-gram.
    `bigrams_col` holds the XOR of each pair of adjacent word hashes, and the cheap hash combines two of these values.
    """
    ngram_hashes = _zip_with_offset(
        bigrams_col, _REPEAT_WINDOW - 2, "shiftleft(a, 1) ^ b"
    )
    # Pack the hash into the upper 32 bits and the position into the lower 32, so equal hashes sort together.
    packed = "sort_array(transform(rough, (hash, k) -> shiftleft(hash, 32) | k))"
    has_hash_match = "(p, k) -> shiftright(p ^ get(packed, k - 1), 32) = 0 OR shiftright(p ^ get(packed, k + 1), 32) = 0"
    candidate_starts = _let(
        "packed",
        packed,
        f"transform(filter(packed, {has_hash_match}), p -> int(p & {2**31 - 1}))",
    )
    ngram_struct = f"named_struct('words', concat_ws(' ', slice({words_col}, k + 1, {_REPEAT_WINDOW})), 'start', k)"
    repeated_ngrams = "filter(windows, (w, k) -> w.words IN (get(windows, k - 1).words, get(windows, k + 1).words))"
    covered_positions = f"flatten(transform({repeated_ngrams}, w -> sequence(w.start, w.start + {_REPEAT_WINDOW - 1})))"
    count = _let(
        "windows",
        f"sort_array(transform({candidate_starts}, k -> {ngram_struct}))",
        f"size(array_distinct({covered_positions}))",
    )
    return _let(
        "rough",
        ngram_hashes,
        f"if(size(array_distinct(rough)) = size(rough), 0, {count})",
    )


def _zip_with_offset(values: str, offset: int, pair_expr: str) -> str:
    """Build a SQL expression that applies `pair_expr` to each pair of array elements `a` and `b` that are `offset` apart."""
    size = f"greatest(size({values}) - {offset}, 0)"
    return f"zip_with(slice({values}, 1, {size}), slice({values}, {1 + offset}, {size}), (a, b) -> {pair_expr})"


def _let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` within the SQL expression `body`, so that `value` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
