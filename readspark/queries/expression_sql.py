"""DuckDB SQL reference implementations of the gene and transcript queries."""

from readspark.queries.common_sql import EXONS_CTE, HITS_CTE, EXON_OVERLAPS_CTE

_GENE_OVERLAPS_CTE = """on_genes AS (
    SELECT * FROM (SELECT aln_id, experiment, contig, unnest(range(s, e)) AS p FROM blocks)
    JOIN gene_positions USING (contig, p))"""

QUANTIFY_GENE_FPKM = f"""
WITH {HITS_CTE}, {EXONS_CTE}, {EXON_OVERLAPS_CTE},
totals AS (SELECT experiment, count(DISTINCT qname) AS total_fragments FROM hits GROUP BY ALL)
SELECT experiment, gene_id, gene_length, count(DISTINCT qname) AS n_fragments, total_fragments,
    1e9 * n_fragments / (gene_length * total_fragments) AS fpkm
FROM (SELECT * FROM totals, genes) LEFT JOIN touches USING (experiment, gene_id)
GROUP BY experiment, gene_id, gene_length, total_fragments
"""

ASSIGN_HITS_TO_GENES = f"""
WITH {HITS_CTE}, {EXONS_CTE}, {_GENE_OVERLAPS_CTE}
SELECT aln_id, gene_id, overlap_len, aligned_len, count(*) OVER (PARTITION BY aln_id)::int AS n_genes
FROM (SELECT aln_id, gene_id, count(*) AS overlap_len FROM on_genes GROUP BY ALL) JOIN hits USING (aln_id)
"""

GENE_COVERAGE_MATRIX = f"""
WITH {HITS_CTE}, {EXONS_CTE}, {_GENE_OVERLAPS_CTE}
SELECT experiment, gene_id, gene_length, count(DISTINCT contig || ' ' || p) AS covered_len, count(p) AS depth_sum,
    depth_sum / gene_length AS mean_depth, floor(mean_depth + 0.5)::bigint AS coverage
FROM (SELECT * FROM experiments, genes) LEFT JOIN on_genes USING (experiment, gene_id)
GROUP BY experiment, gene_id, gene_length
"""

STRANDED_GENE_COUNTS = f"""
WITH {HITS_CTE}, {EXONS_CTE}, {EXON_OVERLAPS_CTE}
SELECT experiment, gene_id, count(*) FILTER (sense) AS n_sense, count(*) FILTER (NOT sense) AS n_antisense
FROM (SELECT experiment, gene_id, bool_or(CASE
          WHEN library_type || mate IN ('fr-secondstrand1', 'fr-firststrand2') THEN strand = gene_strand
          WHEN library_type || mate IN ('fr-secondstrand2', 'fr-firststrand1') THEN strand <> gene_strand
          ELSE true END) AS sense
      FROM touches LEFT JOIN experiments USING (experiment) GROUP BY experiment, gene_id, qname)
GROUP BY ALL
"""

ISOFORM_ABUNDANCE = f"""
WITH RECURSIVE {EXONS_CTE},
fits AS (
    SELECT DISTINCT experiment, read_no, transcript_id, tx_length FROM mapper_hits
    JOIN (SELECT transcript_id, sum(e - s)::bigint AS tx_length FROM exons GROUP BY ALL) ON target = transcript_id
    WHERE map_type = 'transcript'),
estimates AS (
    SELECT DISTINCT experiment, transcript_id, 1::double AS est, 0 AS step FROM fits
    UNION ALL
    SELECT experiment, transcript_id, sum(portion), step + 1
    FROM (SELECT *, est / tx_length / sum(est / tx_length) OVER (PARTITION BY experiment, read_no) AS portion
          FROM estimates JOIN fits USING (experiment, transcript_id) WHERE step < 20)
    GROUP BY experiment, transcript_id, step)
SELECT experiment, transcript_id, tx_length, n_fragments, est AS est_fragments, 1e9 * est / (tx_length * total) AS fpkm
FROM estimates
JOIN (SELECT experiment, transcript_id, tx_length, count(*) AS n_fragments FROM fits GROUP BY ALL)
    USING (experiment, transcript_id)
JOIN (SELECT experiment, count(DISTINCT read_no) AS total FROM fits GROUP BY ALL) USING (experiment)
WHERE step = 20
"""

AMBIGUOUS_GENE_GROUPS = f"""
WITH RECURSIVE {HITS_CTE}, {EXONS_CTE}, {EXON_OVERLAPS_CTE},
touched AS (SELECT DISTINCT experiment, qname, mate, gene_id FROM touches),
links AS (
    SELECT a.gene_id, b.gene_id AS other FROM touched a JOIN touched b USING (experiment, qname, mate)
    WHERE a.gene_id <> b.gene_id GROUP BY ALL HAVING count(*) >= 2),
reach AS (
    SELECT gene_id AS origin, gene_id FROM genes
    UNION
    SELECT origin, other FROM reach JOIN links USING (gene_id))
SELECT gene_id, min(origin) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.gene_id = reach.gene_id) AS n_links
FROM reach GROUP BY gene_id
"""
