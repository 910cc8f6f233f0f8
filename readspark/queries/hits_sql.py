"""DuckDB SQL reference implementations of the hit and mate queries."""

from readspark.queries.common_sql import HITS_CTE, GENOME_BASES_CTE, SAM_LINE_EXPR, tag

COMPILE_ACCEPTED_HITS = f"""
WITH {HITS_CTE},
top AS (
    SELECT * FROM hits WHERE {tag('XM')} <= 2 AND {tag('NM')} <= 2 AND gap_len <= 2
    QUALIFY rank() OVER (PARTITION BY experiment, qname, mate ORDER BY score DESC NULLS LAST) = 1),
accepted AS (
    SELECT *, row_number() OVER (PARTITION BY experiment, qname, mate ORDER BY rname, pos, aln_id) AS n
    FROM (SELECT min(aln_id) AS aln_id, experiment, qname, mate, rname, pos, cigar
          FROM top GROUP BY experiment, qname, mate, rname, pos, cigar, strand)
    QUALIFY n <= 20)
SELECT * EXCLUDE (n), count(*) OVER (PARTITION BY experiment, qname, mate)::int AS n_hits, n = 1 AS is_primary
FROM accepted
"""

FILTER_HITS_BY_SCORE = f"""
WITH {HITS_CTE}
SELECT * FROM (
    SELECT aln_id, unnest(['C,-14,0', 'C,-15,0', 'L,-0.6,-0.6', 'S,1,-1.25', 'G,0,-1.5']) AS score_rule,
        read_len, score,
        round(unnest([-14, -15, -0.6 - 0.6 * read_len, 1 - 1.25 * sqrt(read_len), -1.5 * ln(read_len)]), 6) AS min_score
    FROM hits)
WHERE score >= min_score
"""

BEST_HITS_PER_READ = f"""
WITH {HITS_CTE}
SELECT *, hit_rank = 1 AS is_primary, n_hits > 20 AS suppressed FROM (
    SELECT aln_id, experiment, qname, mate, score,
        row_number() OVER (w ORDER BY score DESC NULLS LAST, rname, pos, aln_id)::int AS hit_rank,
        count(*) OVER w AS n_hits
    FROM hits WINDOW w AS (PARTITION BY experiment, qname, mate))
WHERE hit_rank <= 20
"""

_READS_CTE = """reads AS (
    SELECT experiment, qname, mate, count(DISTINCT (rname, pos, strand)) FILTER (is_hit) AS n_places,
        bool_or(is_hit AND contains(cigar, 'N')) AS spliced
    FROM sam_rows GROUP BY experiment, qname, mate)"""

PREFILTER_MULTIHIT_READS = f"""
WITH {HITS_CTE}, {_READS_CTE}
SELECT experiment, qname, mate, n_places,
    CASE WHEN n_places = 0 THEN 'unmapped' WHEN n_places > 20 THEN 'multihit' ELSE 'mapped' END AS status
FROM reads
"""

ALIGNMENT_SUMMARY = f"""
WITH {HITS_CTE}, {_READS_CTE}
SELECT r.experiment, r.mate, count(*) AS n_reads, count(*) FILTER (r.n_places > 0) AS n_mapped,
    count(*) FILTER (r.n_places > 1) AS n_multi, count(*) FILTER (r.n_places > 20) AS n_over_limit,
    count(*) FILTER (r.spliced) AS n_spliced,
    count(*) FILTER (r.n_places > 0 AND other.n_places > 0) AS n_both_mapped, n_mapped / n_reads AS mapped_rate
FROM reads r LEFT JOIN reads other
    ON other.experiment = r.experiment AND other.qname = r.qname AND other.mate <> r.mate
GROUP BY r.experiment, r.mate
"""

RECOUNT_ALIGNMENT_EDITS = f"""
WITH {HITS_CTE}, {GENOME_BASES_CTE},
counted AS (
    SELECT aln_id, count(*) FILTER (letter <> called OR letter NOT IN ('A', 'C', 'G', 'T'))::int AS n
    FROM (SELECT aln_id, contig, s + k AS p, upper(seq[used + k + 1]) AS called
          FROM (SELECT *, unnest(range(len)) AS k FROM blocks))
    LEFT JOIN letters USING (contig, p) GROUP BY aln_id HAVING count(letter) = count(*))
SELECT aln_id, gap_len, CASE WHEN seq <> '*' AND length(seq) = read_len THEN n END AS mismatches,
    mismatches + gap_len <= 2 AS within_limits,
    CASE WHEN mismatches IS NULL THEN 'uncheckable' WHEN {tag('NM')} IS NULL THEN 'untagged'
        WHEN {tag('NM')} = mismatches + gap_len THEN 'agrees' ELSE 'differs' END AS status
FROM hits LEFT JOIN counted USING (aln_id)
"""

EXPORT_UNMAPPED_FASTQ = f"""
SELECT experiment, sort_no, qname, CASE WHEN sort_no % 2 = 1 THEN 1 ELSE 2 END AS mate,
    concat_ws(chr(10), '@' || qname || '/' || mate, seq, '+', qual) AS record
FROM (SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY {SAM_LINE_EXPR}) AS sort_no
      FROM alignments WHERE rname = '*')
"""

PAIR_UNMAPPED_BY_NAME = """
SELECT experiment, qname, len(r) AS n_records,
    CASE len(r) WHEN 1 THEN 'orphan' WHEN 2 THEN 'pair' ELSE 'excess' END AS status,
    r[1].seq AS seq1, r[1].qual AS qual1, r[2].seq AS seq2, r[2].qual AS qual2
FROM (SELECT experiment, qname, list({'seq': seq, 'qual': qual} ORDER BY flag & 128, flag, seq, qual) AS r
      FROM (SELECT DISTINCT experiment, qname, flag, seq, qual FROM alignments WHERE rname = '*')
      GROUP BY experiment, qname)
"""

PAIR_MATES = f"""
WITH {HITS_CTE},
pairs AS (
    SELECT experiment, qname,
        CASE WHEN abs(inner_dist - coalesce(mate_inner_dist, 50)) <= 3 * coalesce(mate_std_dev, 20)
            THEN 'concordant' ELSE 'discordant' END AS pair_class,
        a.aln_id AS aln_id1, b.aln_id AS aln_id2, inner_dist, a.score::bigint + b.score AS score
    FROM mate_pairs LEFT JOIN experiments USING (experiment)
    UNION ALL
    SELECT experiment, qname, 'mixed', CASE mate WHEN 1 THEN aln_id END, CASE mate WHEN 2 THEN aln_id END, NULL, score
    FROM hits)
SELECT * EXCLUDE (score) FROM pairs
QUALIFY row_number() OVER (PARTITION BY experiment, qname
    ORDER BY pair_class, score DESC NULLS LAST, aln_id1, aln_id2) = 1
"""

REWEIGHT_MULTIHIT_READS = f"""
WITH RECURSIVE {HITS_CTE},
places AS (
    SELECT *, count(*) OVER (PARTITION BY experiment, qname, mate) AS n_places
    FROM (SELECT DISTINCT experiment, qname, mate, rname, pos FROM hits)),
weights AS (
    SELECT *, 1 / n_places AS weight, 0 AS step FROM places
    UNION ALL
    SELECT experiment, qname, mate, rname, pos, n_places,
        mass / sum(mass) OVER (PARTITION BY experiment, qname, mate), step + 1
    FROM (SELECT *, sum(weight) OVER (PARTITION BY experiment, rname, (pos - 1) // 200) AS mass
          FROM weights WHERE step < 10))
SELECT * EXCLUDE (step) FROM weights WHERE step = 10 AND n_places > 1
"""
