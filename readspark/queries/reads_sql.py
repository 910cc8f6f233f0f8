"""DuckDB reference SQL for the queries on raw reads."""

from readspark.queries.common_sql import WHITESPACE_EXPR, READ_FILTER_CTE

PREPARE_READS = f"""
WITH {READ_FILTER_CTE}
SELECT read_id, experiment, mate, read_len, reason, CASE WHEN reason IS NULL
    THEN row_number() OVER (PARTITION BY experiment, mate, reason ORDER BY read_id) END AS kept_no
FROM judged
"""

CONVERT_QUALITY_SCALES = """
WITH coded AS (
    SELECT DISTINCT read_id, seq, qual,
        CASE WHEN quality_scale IN ('phred64', 'solexa') THEN quality_scale ELSE 'phred33' END AS scale,
        list_transform(range(length(qual)), lambda i: unicode(qual[i + 1])) AS codes
    FROM seq_reads LEFT JOIN experiments USING (experiment)),
judged AS (
    SELECT *, CASE WHEN qual IS NULL THEN 'missing'
        WHEN length(qual) <> length(seq) OR list_max(codes) > 126
            OR list_min(codes) < CASE scale WHEN 'phred33' THEN 33 WHEN 'phred64' THEN 64 ELSE 59 END THEN 'invalid'
        ELSE 'ok' END AS status,
        CASE WHEN status = 'ok' THEN list_transform(codes, lambda c: CASE scale WHEN 'phred33' THEN c - 33
            WHEN 'phred64' THEN c - 64 ELSE round(10 * log10(1 + pow(10, (c - 64) / 10)))::int END) END AS q
    FROM coded)
SELECT read_id, scale, status,
    CASE WHEN status = 'ok'
        THEN coalesce(array_to_string(list_transform(q, lambda v: chr(v + 33)), ''), '') END AS qual33,
    list_avg(q) AS mean_quality
FROM judged
"""

ENCODE_COLOR_READS = """
SELECT read_id, CASE WHEN regexp_full_match(s, '[ACGTN.]+') THEN concat(s[1], array_to_string(
    list_transform(range(1, length(s)), lambda i: CASE
        WHEN s[i:i + 1] IN ('AA', 'CC', 'GG', 'TT') THEN '0' WHEN s[i:i + 1] IN ('AC', 'CA', 'GT', 'TG') THEN '1'
        WHEN s[i:i + 1] IN ('AG', 'CT', 'GA', 'TC') THEN '2' WHEN s[i:i + 1] IN ('AT', 'CG', 'GC', 'TA') THEN '3'
        ELSE '4' END), '')) END AS colors
FROM (SELECT DISTINCT read_id, upper(seq) AS s FROM seq_reads)
"""

_COLOR_RECORDS_CTE = f"""color_lines AS (
    SELECT path, trim(line, {WHITESPACE_EXPR}) AS text, row_number() OVER (PARTITION BY path ORDER BY line_no) AS n
    FROM work_files WHERE path LIKE 'color/%' AND trim(line, {WHITESPACE_EXPR}) <> ''),
records AS (
    SELECT path, read_no, four[1] AS title, four[2] AS colors, four[4] AS qual,
        CASE WHEN regexp_full_match(colors, '[ACGTN.][01234.N]*') THEN list_reduce(string_split(colors, ''),
            lambda so_far, color: so_far || CASE WHEN right(so_far, 1) IN ('N', '.') THEN 'N'
                ELSE translate(right(so_far, 1), 'ACGT', CASE color WHEN '0' THEN 'ACGT' WHEN '1' THEN 'CATG'
                    WHEN '2' THEN 'GTAC' WHEN '3' THEN 'TGCA' ELSE 'NNNN' END) END) END AS bases
    FROM (SELECT path, (n + 3) // 4 AS read_no, list(text ORDER BY n) AS four
          FROM color_lines GROUP BY 1, 2 HAVING count(*) = 4))"""

DECODE_COLOR_READS = (
    f"WITH {_COLOR_RECORDS_CTE} SELECT path, read_no, title, bases FROM records"
)

SPLIT_COLOR_READS = f"""
WITH {_COLOR_RECORDS_CTE},
segments AS (
    SELECT *, 25 * seg_num AS o, CASE WHEN seg_num = n_segs - 1 THEN length(colors) ELSE o + 25 END AS e
    FROM (SELECT *, (length(colors) // 25 + (length(colors) % 25 >= 20)::int)::int AS n_segs,
              unnest(range(n_segs))::int AS seg_num FROM records WHERE bases IS NOT NULL))
SELECT path, read_no, seg_num, n_segs, concat(title, '|', o, ':', seg_num, ':', n_segs) AS seg_name,
    bases[o + 1] || colors[o + 2:e + 1] AS seg_seq, qual[o + 1:e] AS seg_qual
FROM segments
QUALIFY bool_and(seg_num = 0 OR colors[o + 2] IN ('0', '1', '2', '3')) OVER (PARTITION BY path, read_no)
"""

SPLIT_READS_INTO_SEGMENTS = """
WITH segments AS (
    SELECT *, 25 * seg_num AS o, CASE WHEN seg_num = n_segs - 1 THEN length(seq) ELSE o + 25 END AS e
    FROM (SELECT *, (length(seq) // 25 + (length(seq) % 25 >= 20)::int)::int AS n_segs,
              unnest(range(n_segs))::int AS seg_num FROM (SELECT DISTINCT * FROM seq_reads)))
SELECT read_id, seg_num, n_segs, o AS seg_offset, concat(name, '|', o, ':', seg_num, ':', n_segs) AS seg_name,
    seq[o + 1:e] AS seg_seq, qual[o + 1:e] AS seg_qual
FROM segments
"""
