"""DuckDB reference SQL for the sorting and header queries."""

from readspark.queries.common_sql import (
    DICTIONARY_CTE,
    HITS_CTE,
    SAM_LINE_EXPR,
    SITES_CTE,
)

SORT_ALIGNMENTS_INTO_BINS = """
SELECT rname, CASE WHEN rname = '*' THEN 0 ELSE pos // 100000 END AS bin,
    CASE WHEN rname = '*' THEN '~~UNMAPPED' ELSE rname || '-' || min(pos) END AS label,
    min(pos) AS first_pos, max(pos) AS last_pos, count(*) AS n_rows
FROM alignments GROUP BY 1, 2
"""

EXTRACT_ORDERED_SAM = f"""
WITH {DICTIONARY_CTE},
lines AS (
    SELECT 0 AS section, line_no AS place, line, NULL AS rname, NULL::int AS pos
    FROM sam_header WHERE NOT starts_with(line, '@HD')
    UNION ALL
    SELECT 1, line_no, {SAM_LINE_EXPR}, rname, pos FROM alignments JOIN dictionary ON contig = rname WHERE rname <> '*'
    UNION ALL
    SELECT 2, 0, {SAM_LINE_EXPR}, rname, pos FROM alignments WHERE rname = '*')
SELECT row_number() OVER (ORDER BY section, place, pos, line) AS line_no, line, rname, pos FROM lines
"""

FETCH_REGION_ALIGNMENTS = f"""
WITH {HITS_CTE}, {DICTIONARY_CTE}, {SITES_CTE},
regions AS (
    SELECT DISTINCT contig, site_start - 1 AS region_start,
        site_start + 1 + CASE kind WHEN 'deletion' THEN site_len ELSE 0 END AS region_end
    FROM sites WHERE kind IN ('insertion', 'deletion') AND contig IN (SELECT contig FROM dictionary)),
lines AS (SELECT aln_id, {SAM_LINE_EXPR} AS line FROM alignments)
SELECT contig, region_start, region_end,
    row_number() OVER (PARTITION BY contig, region_start, region_end ORDER BY pos, line) AS hit_no, pos, line
FROM hits JOIN lines USING (aln_id) JOIN regions ON contig = rname AND s < region_end AND region_start < e
"""

MERGE_SORTED_BINS = r"""
WITH lines AS (
    SELECT *, try_cast(split_part(path, '/', 2) AS bigint) AS experiment,
        regexp_extract_all(line, '[^ \t]+') AS fields
    FROM work_files
    WHERE regexp_full_match(path, 'sort/[0-9]{1,18}/[^/]*-[0-9]{1,18}')
        AND NOT regexp_matches(path, '/UNMAPPED-[0-9]+$'))
SELECT experiment,
    row_number() OVER (PARTITION BY experiment ORDER BY split_part(path, '-', -1)::bigint, path, line_no) AS merged_no,
    path,
    array_to_string(list_transform(range(1, 12) || [18, 16, 15, 17, 13, 14, 12, 20, 19],
        lambda i: coalesce(fields[i], '')), chr(9)) AS sam_line
FROM lines
"""

MERGE_NEW_ALIGNMENTS = """
WITH kept AS (
    SELECT *, CASE WHEN rname = '*' THEN 0 ELSE pos // 100000 END AS bin FROM alignments
    QUALIFY row_number() OVER (PARTITION BY experiment, qname, flag, rname, pos, cigar
        ORDER BY aligned_at DESC, aln_id DESC) = 1)
SELECT aln_id, rname, bin, pos, mapq, row_number() OVER (PARTITION BY rname, bin ORDER BY pos, aln_id) AS sort_no
FROM kept
"""

SEQUENCE_DICTIONARY = f"""
WITH {DICTIONARY_CTE}
SELECT contig, file_order, name_order, contig_length, coalesce(n_rows, 0) AS n_rows, max_pos
FROM (SELECT *, row_number() OVER (ORDER BY line_no)::int AS file_order,
          row_number() OVER (ORDER BY contig)::int AS name_order FROM dictionary)
FULL JOIN (SELECT rname AS contig, count(*) AS n_rows, max(pos) AS max_pos
           FROM alignments WHERE rname <> '*' GROUP BY rname) USING (contig)
"""

BUILD_SAM_HEADERS = f"""
WITH {DICTIONARY_CTE},
accepted AS (SELECT * FROM experiments WHERE (coalesce(rg_id, '') = '') = (coalesce(rg_sample, '') = '')),
lines AS (
    SELECT experiment, 0 AS section, '' AS contig, concat_ws(chr(9), '@HD', 'VN:1.0', 'SO:coordinate') AS line
    FROM accepted
    UNION ALL
    SELECT experiment, 1, '', concat_ws(chr(9), '@RG', 'ID:' || rg_id, 'SM:' || rg_sample,
        'LB:' || nullif(rg_library, ''), 'DS:' || nullif(rg_description, ''),
        'PU:' || nullif(rg_platform_unit, ''), 'CN:' || nullif(rg_center, ''),
        'PI:' || nullif(coalesce(mate_inner_dist, 50), 0),
        'DT:' || nullif(rg_date, ''), 'PL:' || nullif(rg_platform, ''))
    FROM accepted WHERE rg_id <> ''
    UNION ALL
    SELECT experiment, 2, contig, line FROM accepted, dictionary
    UNION ALL
    SELECT experiment, 3, '', concat_ws(chr(9), '@PG', 'ID:aligner') FROM accepted)
SELECT experiment, row_number() OVER (PARTITION BY experiment ORDER BY section, contig)::int AS line_no, line
FROM lines
"""
