"""DuckDB reference SQL for the queries that compare coverage with FPKM."""

from readspark.queries.common_sql import integer
from readspark.queries.loading_sql import LOAD_FPKM_TABLES

_POINTS_CTE = rf"""ranges AS (
    SELECT line_no AS gene_no, try_cast(split_part(bounds, '..', 1) AS bigint) AS range_start,
        try_cast(split_part(bounds, '..', 2) AS bigint) AS range_end
    FROM (SELECT line_no, split_part(line, chr(9), 1) AS bounds FROM gene_ranges)
    WHERE regexp_full_match(bounds, '[0-9]{{1,18}}\.\.[0-9]{{1,18}}')),
assigned AS (
    SELECT experiment, gene_no, arg_max(fpkm, line_no) AS fpkm
    FROM (SELECT experiment, line_no, fpkm, min(gene_no) AS gene_no FROM ({LOAD_FPKM_TABLES})
          JOIN ranges ON locus_start >= range_start AND locus_start < range_end GROUP BY ALL)
    GROUP BY ALL),
points AS (
    SELECT experiment, gene_no, range_start, range_end,
        {integer("string_split(line, ' ')[i]")} AS coverage, coalesce(fpkm, 0) AS fpkm
    FROM (SELECT * FROM ranges, (SELECT experiment, row_number() OVER (ORDER BY experiment) AS i FROM experiments))
    LEFT JOIN assigned USING (experiment, gene_no) LEFT JOIN coverage_matrix ON line_no = gene_no)"""

COVERAGE_VS_FPKM = f"WITH {_POINTS_CTE} SELECT * FROM points"

EXPRESSION_VECTORS = f"""
WITH {_POINTS_CTE}
SELECT experiment, count(*) AS n_genes,
    list(coverage ORDER BY gene_no) AS coverages, list(fpkm ORDER BY gene_no) AS fpkms
FROM points GROUP BY experiment
"""

COVERAGE_FPKM_CORRELATION = f"""
WITH {_POINTS_CTE},
ranked AS (
    SELECT *, avg(i) OVER (PARTITION BY experiment, coverage) AS x, avg(j) OVER (PARTITION BY experiment, fpkm) AS y
    FROM (SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY coverage) AS i,
              row_number() OVER (PARTITION BY experiment ORDER BY fpkm) AS j
          FROM points WHERE coverage IS NOT NULL))
SELECT experiment, count(gene_no) AS n_genes,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(coverage, fpkm) END AS pearson,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS spearman
FROM experiments LEFT JOIN ranked USING (experiment) GROUP BY experiment
"""

FIT_FPKM_FROM_COVERAGE = f"""
WITH {_POINTS_CTE},
used AS MATERIALIZED (SELECT * FROM points WHERE coverage > 0 AND fpkm > 0),
lines AS (
    SELECT experiment, regr_slope(ln(fpkm), ln(coverage)) AS slope, regr_intercept(ln(fpkm), ln(coverage)) AS intercept
    FROM used GROUP BY experiment HAVING count(*) >= 3 AND count(DISTINCT coverage) > 1)
SELECT experiment, gene_no, slope, predicted_fpkm,
    abs(residual) > greatest(0.000001, 3 * sqrt(avg(residual * residual) OVER (PARTITION BY experiment))) AS is_outlier
FROM (SELECT *, exp(intercept + slope * ln(coverage)) AS predicted_fpkm, ln(fpkm / predicted_fpkm) AS residual
      FROM used JOIN lines USING (experiment))
"""
