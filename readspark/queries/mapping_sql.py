"""DuckDB reference SQL for the sequence-building and liftover queries. Search queries have no reference SQL."""

from readspark.queries.common_sql import EXONS_CTE, GENOME_BASES_CTE, SITES_CTE

BUILD_TRANSCRIPTOME = f"""
WITH {EXONS_CTE}, {GENOME_BASES_CTE},
cut AS (
    SELECT transcript_id, gene_id, contig, strand, count(DISTINCT s)::int AS n_exons, count(*) AS seq_len,
        string_agg(letter, '' ORDER BY p) AS along_genome
    FROM (SELECT *, unnest(range(s, e)) AS p FROM exons) LEFT JOIN letters USING (contig, p)
    GROUP BY transcript_id, gene_id, contig, strand HAVING count(letter) = count(*))
SELECT * EXCLUDE (along_genome), array_to_string(['>' || transcript_id] || regexp_extract_all(
    CASE WHEN strand = '+' THEN along_genome ELSE translate(reverse(along_genome), 'ACGT', 'TGCA') END,
    '.{{1,60}}'), chr(10)) AS fasta
FROM cut
"""

LIFT_TRANSCRIPT_HITS = f"""
WITH {EXONS_CTE},
positions AS (
    SELECT *, row_number() OVER (PARTITION BY transcript_id ORDER BY CASE strand WHEN '+' THEN p ELSE -p END) - 1 AS t
    FROM (SELECT transcript_id, contig, strand, unnest(range(s, e)) AS p FROM exons)),
covered AS (
    SELECT hit_id, hit_len, contig, CASE WHEN h.strand = x.strand THEN '+' ELSE '-' END AS lifted_strand, p,
        p - row_number() OVER (PARTITION BY hit_id ORDER BY p) AS run
    FROM (SELECT DISTINCT *, unnest(range(hit_start, hit_start + hit_len)) AS t
          FROM mapper_hits WHERE map_type = 'transcript') h
    JOIN positions x ON x.transcript_id = h.target AND x.t = h.t),
runs AS (
    SELECT *, s - lag(e) OVER (PARTITION BY hit_id ORDER BY s) AS skipped
    FROM (SELECT hit_id, hit_len, contig, lifted_strand, min(p) AS s, max(p) + 1 AS e
          FROM covered GROUP BY hit_id, hit_len, contig, lifted_strand, run))
SELECT hit_id, contig, min(s) AS span_start, max(e) AS span_end, lifted_strand AS strand,
    string_agg(concat(skipped || 'N', e - s, 'M'), '' ORDER BY s) AS cigar
FROM runs GROUP BY hit_id, hit_len, contig, lifted_strand HAVING sum(e - s) = hit_len
"""

SPLICE_FLANK_SEQUENCES = f"""
WITH {EXONS_CTE}, {SITES_CTE}, {GENOME_BASES_CTE},
known AS (
    SELECT contig, intron_start, intron_end FROM annotated
    UNION SELECT contig, site_start, site_start + site_len FROM sites WHERE kind = 'junction'),
reached AS (
    SELECT * FROM (
        SELECT *, CASE WHEN is_left THEN intron_start - away ELSE intron_end + away - 1 END AS p
        FROM (SELECT *, unnest(range(1, 27)) AS away FROM (SELECT *, unnest([true, false]) AS is_left FROM known)))
    JOIN letters USING (contig, p)
    QUALIFY away = row_number() OVER (PARTITION BY contig, intron_start, intron_end, is_left ORDER BY away))
SELECT contig, intron_start, intron_end, count_if(is_left)::int AS left_len, string_agg(letter, '' ORDER BY p) AS seq
FROM reached GROUP BY contig, intron_start, intron_end HAVING least(count_if(is_left), count_if(NOT is_left)) >= 3
"""
