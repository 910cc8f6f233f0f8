"""DuckDB reference SQL for the coverage queries."""

from readspark.queries.common_sql import EXONS_CTE, HITS_CTE, merge_intervals_cte

_PRIMARY_BLOCKS_CTE = "primary_blocks AS (SELECT * FROM blocks WHERE NOT secondary)"

COVERAGE_ISLANDS = f"""
WITH {HITS_CTE}, {merge_intervals_cte('covered', 'blocks', 'experiment, contig')}
SELECT experiment, contig, s AS island_start, e AS island_end, n AS n_blocks, summed / (e - s) AS mean_depth
FROM covered
"""

COVERAGE_JUNCTION_CANDIDATES = f"""
WITH {HITS_CTE}, unspliced AS (SELECT * FROM blocks WHERE NOT contains(cigar, 'N')),
{merge_intervals_cte('covered', 'unspliced', 'experiment, contig')}
SELECT experiment, contig, e AS gap_start, lead(s) OVER w AS gap_end, n AS left_blocks, lead(n) OVER w AS right_blocks
FROM covered WINDOW w AS (PARTITION BY experiment, contig ORDER BY s)
QUALIFY gap_end - gap_start BETWEEN 50 AND 20000
"""

DEPTH_TRACK = f"""
WITH {HITS_CTE}, {_PRIMARY_BLOCKS_CTE},
depths AS (
    SELECT contig, p AS s, p + 1 AS e, count(*) AS depth
    FROM (SELECT contig, unnest(range(s, e)) AS p FROM primary_blocks) GROUP BY contig, p),
{merge_intervals_cte('runs', 'depths', 'contig, depth')}
SELECT contig, s AS run_start, e AS run_end, depth FROM runs
"""

UNANNOTATED_EXPRESSED_REGIONS = f"""
WITH {HITS_CTE}, {EXONS_CTE}, {_PRIMARY_BLOCKS_CTE}, {merge_intervals_cte('regions', 'primary_blocks', 'contig')},
supported AS (
    SELECT r.contig, r.s, r.e, count(DISTINCT (experiment, qname)) AS n_fragments,
        count(DISTINCT experiment) AS n_experiments
    FROM regions r JOIN primary_blocks b ON b.contig = r.contig AND b.s >= r.s AND b.s < r.e GROUP BY ALL)
SELECT * FROM (
    SELECT r.contig, r.s AS region_start, r.e AS region_end, n_fragments, n_experiments, gene_id AS nearest_gene,
        greatest(x.s - r.e, r.s - x.e) AS distance
    FROM supported r LEFT JOIN exons x USING (contig)
    QUALIFY row_number() OVER (PARTITION BY r.contig, r.s ORDER BY distance, gene_id) = 1)
WHERE coalesce(distance, 0) >= 0
"""

TRANSCRIBED_LOCI = f"""
WITH RECURSIVE {HITS_CTE}, {_PRIMARY_BLOCKS_CTE}, {merge_intervals_cte('covered', 'primary_blocks', 'experiment, contig')},
visits AS (
    SELECT DISTINCT experiment, contig, qname, c.s, c.e
    FROM covered c JOIN primary_blocks b USING (experiment, contig) WHERE b.s >= c.s AND b.s < c.e),
links AS (
    SELECT DISTINCT experiment, contig, a.s, b.s AS other
    FROM visits a JOIN visits b USING (experiment, contig, qname) WHERE greatest(b.s - a.e, a.s - b.e) <= 500000),
reach AS (
    SELECT experiment, contig, s AS origin, s FROM covered
    UNION
    SELECT experiment, contig, origin, other FROM reach JOIN links USING (experiment, contig, s)),
members AS (SELECT experiment, contig, s, min(origin) AS locus_start FROM reach GROUP BY ALL)
SELECT experiment, contig, locus_start, locus_end, n_islands, covered_len, n_fragments,
    1e9 * n_fragments / (covered_len * total) AS fpkm
FROM (SELECT experiment, contig, locus_start, max(e) AS locus_end, count(*) AS n_islands,
          sum(e - s)::bigint AS covered_len
      FROM members JOIN covered USING (experiment, contig, s) GROUP BY ALL)
JOIN (SELECT experiment, contig, locus_start, count(DISTINCT qname) AS n_fragments
      FROM members JOIN visits USING (experiment, contig, s) GROUP BY ALL) USING (experiment, contig, locus_start)
JOIN (SELECT experiment, count(DISTINCT qname) AS total FROM primary_blocks GROUP BY ALL) USING (experiment)
"""
