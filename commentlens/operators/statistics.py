"""Exact descriptive statistics for numeric columns. Null, NaN and infinite values are excluded."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from commentlens.operators.ordering import cumulative_counts
from commentlens.sources.workspace import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# This cell width and number of series terms make density_curve accurate to double precision. The normal density
# underflows to zero at _KERNEL_CUTOFF standard deviations and beyond.
_CELLS_PER_BANDWIDTH = 16
_SERIES_TERMS = 18
_KERNEL_CUTOFF = 39


def nullify_non_finite(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Select ``measures`` as doubles, replacing NaN and infinite values with null."""
    return df.selectExpr(
        *(
            f"if(abs({name}) < double('inf'), double({name}), NULL) AS {name}"
            for name in measures
        )
    )


def unpivot_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Unpivot ``measures`` into ``measure`` and ``value`` columns, keeping only finite values."""
    return (
        nullify_non_finite(df, measures)
        .unpivot([], list(measures), "measure", "value")
        .filter("value IS NOT NULL")
    )


def quantiles(
    df: DataFrame, group_col: str, value_col: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles per group, interpolating linearly at sorted position ``(n - 1) * probability``.

    Unlike Spark's built-in ``percentile``, this does not hold all of a group's distinct values in one task's memory.
    """

    def value_at_rank_sql(rank: str) -> str:
        return f"double(min(if(n_at_most > {rank}, {value_col}, NULL)))"

    def quantile_sql(probability: float) -> str:
        position = f"(n_total - 1) * {probability!r}D"
        lower = value_at_rank_sql(f"floor({position})")
        upper = value_at_rank_sql(f"ceil({position})")
        return f"{lower} + ({upper} - {lower}) * max({position} % 1)"

    agg_exprs = (
        expr(f"{quantile_sql(probability)} AS {name}")
        for name, probability in probabilities.items()
    )
    return (
        cumulative_counts(df, group_col, value_col).groupBy(group_col).agg(*agg_exprs)
    )


def describe_numeric(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, minimum, quartiles and maximum of each measure."""
    stats_sql = ", ".join(
        f"""struct('{name}' AS measure, count({name}) AS n_values, avg({name}) AS mean_value,
                   stddev_samp({name}) AS std_value, min({name}) AS min_value, max({name}) AS max_value)"""
        for name in measures
    )
    return (
        nullify_non_finite(df, measures)
        .selectExpr(f"inline(array({stats_sql}))")
        .join(
            quantiles(unpivot_measures(df, measures), "measure", "value", QUARTILES),
            "measure",
            "left",
        )
        .select(
            "measure",
            "n_values",
            "mean_value",
            "std_value",
            "min_value",
            *QUARTILES,
            "max_value",
        )
    )


def correlation_matrix(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for each ordered pair of measures, using rows where both are present.

    The correlation is null if either measure is constant.
    """

    def correlation_sql(col_a: str, col_b: str) -> str:
        x, y = sorted(
            [
                f"if({col_b} IS NULL, NULL, {col_a})",
                f"if({col_a} IS NULL, NULL, {col_b})",
            ]
        )
        pearson = (
            f"try_divide(covar_samp({x}, {y}), stddev_samp({x}) * stddev_samp({y}))"
        )
        has_variance = f"min({x}) < max({x}) AND min({y}) < max({y})"
        correlation = (
            "1D" if col_a == col_b else f"sign({pearson}) * least(abs({pearson}), 1D)"
        )
        return f"""struct('{col_a}' AS measure_a, '{col_b}' AS measure_b, count({x}) AS n_pairs,
                          if({has_variance}, {correlation}, NULL) AS correlation)"""

    entries_sql = ", ".join(
        correlation_sql(col_a, col_b) for col_a, col_b in product(measures, repeat=2)
    )
    return nullify_non_finite(df, measures).selectExpr(f"inline(array({entries_sql}))")


def compute_chart_axes(summary: DataFrame, bins: int | None = None) -> DataFrame:
    """Compute the range, bins and kernel bandwidth for each measure in a ``describe_numeric`` result.

    Unless ``bins`` is given, binning uses the finer of Sturges' rule and the Freedman-Diaconis rule. The bandwidth
    follows Scott's rule. A constant measure gets one bin of width 1 and a null bandwidth.
    """
    value_range = "nullif(max_value - min_value, 0)"
    bin_width = f"least({value_range} / (log2(n_values) + 1), 2 * nullif(p75 - p25, 0) * pow(n_values, -1D / 3))"
    margin = "if(min_value < max_value, 0D, 0.5D)"
    return (
        summary.filter("n_values > 0")
        .selectExpr(
            "measure",
            "n_values AS n_total",
            f"min_value - {margin} AS low",
            f"max_value + {margin} AS high",
            f"int(coalesce({bins or 'NULL'}, ceil({value_range} / {bin_width}), 1)) AS n_bins",
            "if(min_value < max_value, std_value * pow(n_values, -0.2D), NULL) AS bandwidth",
        )
        .selectExpr("*", "(high - low) / n_bins AS bin_width")
    )


def histogram(
    df: DataFrame, measures: Sequence[str], axes: DataFrame | None = None
) -> DataFrame:
    """Count values in equal-width bins, including empty bins. Only the last bin includes its upper edge.

    Pass a ``compute_chart_axes`` result as ``axes`` to avoid recomputing it or to fix the number of bins.
    """
    axes = _axes_or_default(axes, df, measures)
    # Floating-point division can be off by one bin, so check the estimated bin against the reported edges.
    counts = (
        unpivot_measures(df, measures)
        .join(broadcast(axes), "measure")
        .selectExpr("*", "int((value - low) / bin_width) AS guess")
        .selectExpr(
            "measure",
            """least(guess + int(value >= low + guess * bin_width) + int(value >= low + (guess + 1) * bin_width),
                     n_bins) AS bin_no""",
        )
        .groupBy("measure", "bin_no")
        .count()
    )
    # A tiny interquartile range produces a huge number of bins, so generate them in chunks rather than as one array.
    bins = axes.selectExpr(
        "*", "explode(sequence(1, n_bins, 50000)) AS first_bin"
    ).selectExpr(
        "*",
        "explode(sequence(first_bin, first_bin + least(49999, n_bins - first_bin))) AS bin_no",
    )
    return bins.join(counts, ["measure", "bin_no"], "left").selectExpr(
        "measure",
        "bin_no",
        "low + (bin_no - 1) * bin_width AS lower_edge",
        "if(bin_no = n_bins, high, low + bin_no * bin_width) AS upper_edge",
        "coalesce(count, 0) AS n_values",
    )


def density_curve(
    df: DataFrame,
    measures: Sequence[str],
    axes: DataFrame | None = None,
    n_points: int = 200,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate at evenly spaced points, both unscaled and scaled to the histogram.

    Uses the fast Gauss transform (Greengard and Strain, 1991): the values in each narrow cell are aggregated into one
    Taylor series, and only those series are evaluated at the points. The cost per row is independent of ``n_points``.
    """
    axes = _axes_or_default(axes, df, measures).filter("bandwidth > 0")
    terms = range(_SERIES_TERMS)
    cells = (
        unpivot_measures(df, measures)
        .join(broadcast(axes), "measure")
        .selectExpr(
            "measure",
            "(value - low) / bandwidth AS z",
            f"(high - low) / bandwidth / {n_points - 1} AS step",
        )
        .selectExpr(
            "*", f"rint(z * {_CELLS_PER_BANDWIDTH}) / {_CELLS_PER_BANDWIDTH} AS center"
        )
        .selectExpr(
            "measure",
            "step",
            "center",
            "z - center AS shift",
            "exp(-pow(z - center, 2) / 2) AS weight",
        )
        .groupBy("measure", "step", "center")
        .agg(
            *(
                expr(
                    f"sum(weight * pow(shift, {k})) / {math.factorial(k)}D AS term_{k}"
                )
                for k in terms
            )
        )
    )
    series_sql = " + distance * (".join(f"term_{k}" for k in terms) + ")" * (
        _SERIES_TERMS - 1
    )
    kernel_sums = (
        cells.selectExpr("*", f"explode(sequence(1, {n_points})) AS point_no")
        .selectExpr("*", "(point_no - 1) * step - center AS distance")
        .groupBy("measure", "point_no")
        .agg(
            expr(
                f"sum(if(abs(distance) < {_KERNEL_CUTOFF}, exp(-pow(distance, 2) / 2) * ({series_sql}), 0)) AS mass"
            )
        )
    )
    return kernel_sums.join(broadcast(axes), "measure").selectExpr(
        "measure",
        "point_no",
        f"if(point_no = {n_points}, high, low + (point_no - 1) * ((high - low) / {n_points - 1})) AS x",
        "mass / (n_total * bandwidth * sqrt(2 * pi())) AS density",
        "mass / (bandwidth * sqrt(2 * pi())) * bin_width AS scaled_density",
    )


def _axes_or_default(
    axes: DataFrame | None, df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    return (
        materialize(compute_chart_axes(describe_numeric(df, measures)))
        if axes is None
        else axes
    )


def ecdf(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute the empirical CDF per group: each value's ``n_rows`` and ``cum_share``, the fraction at or below it."""
    counts = cumulative_counts(df, group_col, value_col)
    return counts.selectExpr(
        group_col, value_col, "n_equal AS n_rows", "n_at_most / n_total AS cum_share"
    )
