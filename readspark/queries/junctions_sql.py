"""DuckDB SQL reference implementations of the junction, indel and fusion queries."""

from readspark.queries.common_sql import (
    EXONS_CTE,
    HITS_CTE,
    GENOME_BASES_CTE,
    SITES_CTE,
)

_GAPS_CTE = """usable AS (
    SELECT * FROM (SELECT DISTINCT * FROM mapper_hits
                   WHERE map_type = 'segment' AND seg_num IS NOT NULL AND mismatches <= 2)
    QUALIFY count(*) OVER (PARTITION BY experiment, read_no, mate, seg_num) <= 40),
gaps AS (
    SELECT * FROM (
        SELECT a.experiment, a.read_no, a.mate,
            CASE a.strand WHEN '+' THEN a ELSE b END AS l, CASE a.strand WHEN '+' THEN b ELSE a END AS r
        FROM usable a JOIN usable b USING (experiment, read_no, mate, strand) WHERE b.seg_num = a.seg_num + 1),
    LATERAL (SELECT l.hit_start + l.hit_len AS left_end, r.hit_start AS right_start,
        CASE WHEN l.target = r.target THEN right_start - left_end END AS gap,
        CASE WHEN gap IS NULL OR abs(gap) >= 10000000 THEN 'fusion' WHEN gap = 0 THEN 'contiguous'
            WHEN gap BETWEEN 1 AND 3 THEN 'deletion' WHEN gap BETWEEN -3 AND -1 THEN 'insertion'
            WHEN gap BETWEEN 50 AND 500000 THEN 'junction' END AS kind)
    WHERE kind IS NOT NULL)"""

ANNOTATION_JUNCTIONS = f"""
WITH {EXONS_CTE}
SELECT contig, intron_start, intron_end, strand, count(DISTINCT transcript_id) AS n_transcripts,
    count(DISTINCT gene_id) AS n_genes
FROM annotated GROUP BY ALL
"""

SEGMENT_GAP_CANDIDATES = f"""
WITH {_GAPS_CTE}
SELECT l.hit_id AS left_hit_id, r.hit_id AS right_hit_id, experiment, kind, left_end, right_start, gap FROM gaps
"""

CHAIN_SEGMENT_HITS = f"""
WITH RECURSIVE {_GAPS_CTE},
chains AS (
    SELECT u AS first_hit, [hit_id] AS ids, '' AS closed, hit_len::bigint AS open_run, mismatches
    FROM usable u WHERE n_segs >= 2 AND seg_num = CASE strand WHEN '+' THEN 0 ELSE n_segs - 1 END
    UNION ALL
    SELECT first_hit, ids || [r.hit_id],
        CASE WHEN gap = 0 THEN closed ELSE concat(closed, open_run, 'M', abs(gap),
            CASE kind WHEN 'junction' THEN 'N' WHEN 'deletion' THEN 'D' ELSE 'I' END) END,
        r.hit_len + CASE WHEN gap = 0 THEN open_run WHEN gap < 0 THEN gap ELSE 0 END, mismatches + r.mismatches
    FROM chains JOIN gaps ON l.hit_id = ids[-1]
    WHERE kind <> 'fusion' AND r.n_segs = l.n_segs AND len(ids) < l.n_segs)
SELECT array_to_string(CASE first_hit.strand WHEN '+' THEN ids ELSE list_reverse(ids) END, ',') AS hit_ids,
    first_hit.experiment, first_hit.read_no, first_hit.mate, first_hit.target AS contig, first_hit.strand,
    first_hit.hit_start AS span_start, concat(closed, open_run, 'M') AS cigar, mismatches
FROM chains WHERE len(ids) = first_hit.n_segs AND mismatches <= 2
"""

FUSION_REPORT = f"""
WITH {_GAPS_CTE}
SELECT experiment, l.target AS left_contig, left_end, r.target AS right_contig, right_start,
    count(DISTINCT (read_no, mate)) AS n_reads, count(DISTINCT read_no) AS n_fragments
FROM gaps
WHERE kind = 'fusion' AND l.hit_len >= 20 AND r.hit_len >= 20 AND l.mismatches + r.mismatches <= 2
    AND 'chrM' NOT IN (l.target, r.target)
GROUP BY ALL HAVING n_reads >= 2 AND n_fragments >= 2
"""

JUNCTION_DATABASE = f"""
WITH {EXONS_CTE}, {SITES_CTE}, {_GAPS_CTE}
SELECT kind, contig, site_start, site_len, CASE WHEN count(DISTINCT strand) = 1 THEN min(strand) END AS strand,
    bool_or(origin = 'annotation') AS in_annotation, bool_or(origin = 'list') AS in_known,
    count(DISTINCT read_key) AS n_reads
FROM (SELECT 'junction' AS kind, contig, intron_start AS site_start, intron_end - intron_start AS site_len,
          strand, 'annotation' AS origin, NULL AS read_key FROM annotated
      UNION ALL
      SELECT kind, contig, site_start, site_len,
          CASE WHEN kind = 'junction' AND detail IN ('+', '-') THEN detail END, 'list', NULL FROM sites
      UNION ALL
      SELECT kind, l.target, left_end, abs(gap), NULL, 'reads', concat_ws(' ', experiment, read_no, mate)
      FROM gaps WHERE kind IN ('junction', 'deletion', 'insertion'))
GROUP BY kind, contig, site_start, site_len
"""

CLOSURE_JUNCTION_CANDIDATES = f"""
WITH {HITS_CTE}
SELECT a.aln_id AS aln_id1, b.aln_id AS aln_id2, experiment, a.rname AS contig,
    CASE a.strand WHEN '+' THEN a.e ELSE b.e END AS gap_start, gap_start + inner_dist AS gap_end,
    inner_dist - coalesce(mate_inner_dist, 50) AS intron_len
FROM mate_pairs LEFT JOIN experiments USING (experiment)
WHERE NOT a.spliced AND NOT b.spliced AND intron_len BETWEEN 50 AND 5000
"""

JUNCTION_REPORT = f"""
WITH {HITS_CTE},
anchors AS (SELECT aln_id, exon_no, sum(len)::bigint AS anchor FROM blocks GROUP BY ALL)
SELECT experiment, contig, s AS intron_start, e AS intron_end,
    CASE sign(count(*) FILTER ('XS:A:+' IN tags)) - sign(count(*) FILTER ('XS:A:-' IN tags))
        WHEN 1 THEN '+' WHEN -1 THEN '-' ELSE '.' END AS strand,
    count(DISTINCT (qname, mate)) AS n_reads,
    max(coalesce(l.anchor, 0)) AS left_anchor, max(coalesce(r.anchor, 0)) AS right_anchor
FROM introns n
LEFT JOIN anchors l ON l.aln_id = n.aln_id AND l.exon_no = n.exon_no - 1
LEFT JOIN anchors r ON r.aln_id = n.aln_id AND r.exon_no = n.exon_no
GROUP BY experiment, contig, s, e
"""

FILTER_JUNCTIONS = f"""
WITH {HITS_CTE}, {GENOME_BASES_CTE},
anchor_letters AS (
    SELECT aln_id, experiment, qname, mate, contig, s, e, upper(seq[used + k + 1]) AS letter,
        CASE WHEN k < 0 THEN s + k ELSE e + k END AS p
    FROM (SELECT n.*, unnest(range(-8, 8)) AS k FROM introns n
          JOIN blocks l ON l.aln_id = n.aln_id AND l.i = n.i - 1
          JOIN blocks r ON r.aln_id = n.aln_id AND r.i = n.i + 1
          WHERE n.len BETWEEN 50 AND 500000 AND l.len >= 8 AND r.len >= 8)),
supported AS (
    SELECT experiment, contig, s, e, count(DISTINCT (qname, mate)) AS n_reads
    FROM (SELECT experiment, qname, mate, contig, s, e FROM anchor_letters JOIN letters USING (contig, p, letter)
          WHERE letter IN ('A', 'C', 'G', 'T')
          GROUP BY aln_id, experiment, qname, mate, contig, s, e HAVING count(*) = 16)
    GROUP BY ALL)
SELECT experiment, contig, a.s AS intron_start, a.e AS intron_end, a.n_reads, max(b.n_reads) AS rival_reads
FROM supported a JOIN supported b USING (experiment, contig) WHERE a.s < b.e AND b.s < a.e
GROUP BY experiment, contig, a.s, a.e, a.n_reads HAVING 100 * a.n_reads >= 15 * rival_reads
"""

INDEL_REPORT = f"""
WITH {HITS_CTE}
SELECT experiment, CASE op WHEN 'I' THEN 'insertion' ELSE 'deletion' END AS kind, contig, s AS site_start,
    len::int AS site_len, CASE op WHEN 'I' THEN upper(seq[used + 1:used + len]) ELSE '' END AS bases,
    count(DISTINCT (qname, mate)) AS n_reads
FROM ops WHERE len <= 3 AND (op = 'D' OR op = 'I' AND seq <> '*' AND used + len <= length(seq))
GROUP BY ALL
"""

CLASSIFY_NOVEL_JUNCTIONS = f"""
WITH {HITS_CTE}, {EXONS_CTE}, {SITES_CTE}, {GENOME_BASES_CTE},
seen AS (
    SELECT contig, s, e, count(DISTINCT (experiment, qname, mate)) AS n_reads,
        count(DISTINCT experiment) AS n_experiments
    FROM introns GROUP BY ALL)
SELECT j.contig, s AS intron_start, e AS intron_end,
    CASE WHEN EXISTS (FROM annotated a WHERE a.contig = j.contig AND a.intron_start = s AND a.intron_end = e)
            THEN 'annotated'
        WHEN EXISTS (FROM sites k WHERE kind = 'junction' AND k.contig = j.contig
            AND site_start = s AND site_len = e - s) THEN 'listed'
        ELSE ['novel', 'one_end', 'new_pairing'][1
            + (EXISTS (FROM annotated a WHERE a.contig = j.contig AND a.intron_start = s))::int
            + (EXISTS (FROM annotated a WHERE a.contig = j.contig AND a.intron_end = e))::int] END AS junction_class,
    w.letter || x.letter || '-' || y.letter || z.letter AS motif, n_reads, n_experiments
FROM seen j
LEFT JOIN letters w ON w.contig = j.contig AND w.p = s
LEFT JOIN letters x ON x.contig = j.contig AND x.p = s + 1
LEFT JOIN letters y ON y.contig = j.contig AND y.p = e - 2
LEFT JOIN letters z ON z.contig = j.contig AND z.p = e - 1
"""
