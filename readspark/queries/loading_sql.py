"""DuckDB SQL reference implementations of the loading queries. FASTQ is omitted because it requires a parser."""

from readspark.queries.common_sql import WHITESPACE_EXPR, EXONS_CTE, integer

LOAD_FASTA_SEQUENCES = rf"""
WITH starts AS (
    SELECT path, min(line_no) AS first_line FROM work_files
    WHERE path LIKE 'fasta/%' AND line_no <= 10 AND line[1] IN ('@', '>')
    GROUP BY path HAVING arg_min(line[1], line_no) = '>'),
lines AS (
    SELECT path, line_no, rtrim(line, {WHITESPACE_EXPR}) AS text, line[1] = '>' AS is_title,
        count(CASE WHEN line[1] = '>' THEN 1 END) OVER (PARTITION BY path ORDER BY line_no) AS record_no
    FROM work_files JOIN starts USING (path) WHERE line_no >= first_line),
records AS (
    SELECT path, record_no, regexp_extract(substr(arg_min(text, line_no), 2), '[^ \t\r]+') AS seq_id,
        string_agg(CASE WHEN is_title THEN '' ELSE text END, '' ORDER BY line_no) AS seq
    FROM lines GROUP BY path, record_no)
SELECT path, record_no, chunk_start, seq_id, length(seq) AS seq_len, substr(seq, chunk_start + 1, 1100) AS bases
FROM (SELECT *, unnest(range(0, length(seq), 1000)) AS chunk_start FROM records)
WHERE seq_id <> '' AND length(seq) >= 3
"""

LOAD_SAM_TEXT = f"""
SELECT * FROM (
    SELECT path, line_no, f[1] AS qname, {integer('f[2]', 'int')} AS flag, f[3] AS rname,
        {integer('f[4]', 'int')} AS pos, {integer('f[5]', 'int')} AS mapq, f[6] AS cigar, f[7] AS rnext,
        {integer('f[8]', 'int')} AS pnext, {integer('f[9]', 'int')} AS tlen, f[10] AS seq, f[11] AS qual,
        f[12:] AS tags
    FROM (SELECT *, string_split(line, chr(9)) AS f FROM work_files WHERE path LIKE 'sam/%' AND line NOT LIKE '@%'))
WHERE columns(*) IS NOT NULL
"""

NORMALISE_ALIGNER_DUMP = r"""
WITH split AS (SELECT *, regexp_extract_all(line, '[^ \t]+') AS f FROM work_files WHERE path LIKE 'dump/%')
SELECT path, line_no, array_to_string(list_transform(
    range(1, 12) || CASE len(f) WHEN 13 THEN [12] WHEN 20 THEN [18, 16, 15, 17, 13, 14, 12, 19]
        ELSE [18, 19, 16, 15, 17, 13, 14, 12, 20] END,
    lambda i: CASE i WHEN 1 THEN regexp_replace(f[i], ':\[', '')
        WHEN len(f) - 1 THEN regexp_replace(f[i], '\]', '') ELSE f[i] END), chr(9)) AS sam_line
FROM split WHERE len(f) IN (13, 20, 21)
"""

LOAD_ANNOTATION = f"""
WITH {EXONS_CTE}
SELECT transcript_id, gene_id, contig, strand, min(s) AS tx_start, max(e) AS tx_end,
    sum(e - s)::bigint AS tx_length, list(s ORDER BY s) AS exon_starts, list(e ORDER BY s) AS exon_ends
FROM exons GROUP BY transcript_id, gene_id, contig, strand
"""

LOAD_FPKM_TABLES = r"""
SELECT experiment, line_no, f[1] AS tracking_id, split_part(f[7], ':', 1) AS chrom,
    try_cast(split_part(split_part(f[7], ':', 2), '-', 1) AS bigint) AS locus_start,
    try_cast(split_part(f[7], '-', -1) AS bigint) AS locus_end,
    try_cast(f[10] AS double) AS fpkm, f[13] AS status
FROM (SELECT *, string_split(line, chr(9)) AS f FROM fpkm_tracking
      QUALIFY line_no > min(line_no) OVER (PARTITION BY experiment))
WHERE regexp_full_match(f[7], '[^:]+:[0-9]{1,18}-[0-9]{1,18}')
    AND regexp_full_match(f[10], '[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
"""
