"""DuckDB reference SQL for the streaming queries, expressing their final output tables as batch queries."""

from readspark.queries.common_sql import (
    EXONS_CTE,
    HITS_CTE,
    READ_FILTER_CTE,
    EXON_OVERLAPS_CTE,
)

STREAM_READ_PREPARATION = f"""
WITH {READ_FILTER_CTE}
SELECT experiment, mate, count(*) AS n_in, n_in - count(reason) AS n_kept, count(reason) AS n_dropped,
    min(read_len) FILTER (reason IS NULL) AS min_len, max(read_len) FILTER (reason IS NULL) AS max_len,
    max(sequenced_at) AS last_sequenced_at
FROM judged GROUP BY experiment, mate
"""

STREAM_ALIGNMENTS_INTO_BINS = """
SELECT rname, CASE WHEN rname = '*' THEN 0 ELSE pos // 10000000 END AS bin, count(DISTINCT aln_id) AS n_rows,
    min(pos) AS first_pos, max(pos) AS last_pos, max(aligned_at) AS last_aligned_at
FROM alignments GROUP BY 1, 2
"""

STREAM_MATE_MATCHING = f"""
WITH {HITS_CTE}
SELECT a.aln_id AS aln_id1, b.aln_id AS aln_id2, experiment, qname, inner_dist FROM mate_pairs
WHERE NOT a.secondary AND NOT b.secondary AND abs(epoch_us(a.aligned_at) - epoch_us(b.aligned_at)) <= 3600000000
"""

STREAM_JUNCTION_UPSERT = f"""
WITH {HITS_CTE}
SELECT contig, s AS intron_start, e AS intron_end, count(*) AS n_hits, count(DISTINCT experiment) AS n_experiments,
    min(aligned_at) AS first_seen, max(aligned_at) AS last_seen
FROM introns GROUP BY ALL
"""

STREAM_GENE_COUNTS = f"""
WITH {HITS_CTE}, {EXONS_CTE}, {EXON_OVERLAPS_CTE}
SELECT experiment, gene_id, count(DISTINCT qname) AS n_fragments, min(aligned_at) AS first_seen
FROM touches WHERE NOT secondary GROUP BY ALL
"""

STREAM_MAPPING_RATE = f"""
WITH {HITS_CTE}
SELECT experiment, to_timestamp(3600 * (floor(epoch(aligned_at) / 3600) - hours_back)) AS window_start,
    count(*) AS n_rows, count(*) FILTER (is_hit) AS n_hits,
    count(*) FILTER (is_hit AND contains(cigar, 'N')) AS n_spliced, n_hits / n_rows AS mapped_rate
FROM (SELECT *, unnest([0, 1]) AS hours_back FROM sam_rows WHERE NOT secondary) GROUP BY 1, 2
"""
