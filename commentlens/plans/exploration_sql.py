"""DuckDB reference SQL for the exploratory queries over scored videos."""

from commentlens.plans.common_sql import utc_timestamp_sql

_MEASURES = "unnest(['conf_total', 'conf_rationale', 'conf_classification'])"

_VALUES = f"""(
    SELECT * FROM (
        SELECT n, {_MEASURES} AS measure, unnest([conf_total, conf_rationale, conf_classification]) AS v
        FROM (SELECT *, row_number() OVER (ORDER BY conf_total, conf_rationale, conf_classification) AS n
              FROM scored_videos))
    WHERE isfinite(v))"""

AI_LABEL_SHARE = """
SELECT is_ai_related, count(*) AS n_rows, 100 * count(*) / sum(count(*)) OVER () AS pct
FROM scored_videos WHERE is_ai_related IS NOT NULL GROUP BY is_ai_related
"""

TOP_TOPICS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, topic)::int AS place, topic, count(*) AS n_mentions
FROM (SELECT unnest(topics) AS topic FROM scored_videos) WHERE topic IS NOT NULL GROUP BY topic QUALIFY place <= 15
"""

TOP_KEYWORDS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, keyword)::int AS place, keyword, count(*) AS n_mentions
FROM (SELECT lower(unnest(keywords)) AS keyword FROM scored_videos)
WHERE keyword IS NOT NULL GROUP BY keyword QUALIFY place <= 20
"""

MONTHLY_AI_SHARE = f"""
SELECT strftime({utc_timestamp_sql("published_at")}, '%Y-%m') AS year_month,
       count(*) FILTER (NOT is_ai_related) AS n_false, count(*) FILTER (is_ai_related) AS n_true,
       100 * n_false / count(*) AS pct_false, 100 * n_true / count(*) AS pct_true
FROM scored_videos WHERE is_ai_related IS NOT NULL AND year_month IS NOT NULL GROUP BY year_month
"""

CONFIDENCE_SUMMARY = f"""
SELECT measure, count(v) AS n_values, avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max_value
FROM (SELECT {_MEASURES} AS measure) LEFT JOIN {_VALUES} USING (measure) GROUP BY measure
"""

CONFIDENCE_CORRELATION = f"""
WITH found AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b, count(*) AS n_found,
           if(count(DISTINCT a.v) > 1 AND count(DISTINCT b.v) > 1, corr(a.v, b.v), NULL) AS correlation
    FROM {_VALUES} AS a JOIN {_VALUES} AS b USING (n) GROUP BY measure_a, measure_b)
SELECT measure_a, measure_b, coalesce(n_found, 0) AS n_pairs, correlation
FROM (SELECT *, {_MEASURES} AS measure_b FROM (SELECT {_MEASURES} AS measure_a))
LEFT JOIN found USING (measure_a, measure_b)
"""

_AXES = f"""(
    SELECT measure, n_values AS n_total, std_value, max_value - min_value AS span,
           if(span > 0, min_value, min_value - 0.5) AS low, if(span > 0, max_value, max_value + 0.5) AS high,
           least(span / (log2(n_values) + 1), nullif(2 * (p75 - p25) / cbrt(n_values), 0)) AS widest,
           if(span > 0, ceil(span / widest), 1)::int AS n_bins, (high - low) / n_bins AS width
    FROM ({CONFIDENCE_SUMMARY}) WHERE n_values > 0)"""

CONFIDENCE_HISTOGRAM = f"""
WITH bins AS (
    SELECT *, low + (bin_no - 1) * width AS lower_edge, if(bin_no = n_bins, high, low + bin_no * width) AS upper_edge
    FROM (SELECT *, unnest(generate_series(1, n_bins))::int AS bin_no FROM {_AXES}))
SELECT measure, bin_no, lower_edge, upper_edge,
       count(*) FILTER (v >= lower_edge AND (v < upper_edge OR bin_no = n_bins)) AS n_values
FROM bins JOIN {_VALUES} USING (measure) GROUP BY measure, bin_no, lower_edge, upper_edge
"""

CONFIDENCE_DENSITY = f"""
WITH points AS (
    SELECT *, low + (point_no - 1) * span / 199 AS x, std_value * pow(n_total, -0.2) AS h
    FROM (SELECT *, unnest(generate_series(1, 200))::int AS point_no FROM {_AXES} WHERE span > 0))
SELECT measure, point_no, x, avg(exp(-0.5 * pow((x - v) / h, 2)) / (h * sqrt(2 * pi()))) AS density,
       density * n_total * width AS scaled_density
FROM points JOIN {_VALUES} USING (measure) GROUP BY measure, point_no, x, n_total, width
"""

EXPLORE_LABELS = f"""
SELECT 'rows' AS section, 'total' AS item, count(*)::double AS figure FROM scored_videos
UNION ALL SELECT 'ai_share', is_ai_related::varchar, pct FROM ({AI_LABEL_SHARE})
UNION ALL SELECT 'topic', topic, n_mentions FROM ({TOP_TOPICS})
UNION ALL SELECT 'keyword', keyword, n_mentions FROM ({TOP_KEYWORDS})
UNION ALL SELECT 'mean', measure, mean_value FROM ({CONFIDENCE_SUMMARY})
UNION ALL SELECT 'month', year_month, pct_true FROM ({MONTHLY_AI_SHARE})
"""
