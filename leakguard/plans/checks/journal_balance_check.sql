WITH l AS (SELECT DISTINCT ON (je_header_id, je_line_num) * FROM journal_lines ORDER BY je_header_id, je_line_num),
p AS (
  SELECT je_header_id, min(period_name) AS period_name, CAST(count(*) AS BIGINT) AS lines,
         COALESCE(sum(entered_dr), 0.0) AS total_dr, COALESCE(sum(entered_cr), 0.0) AS total_cr,
         list_sort(list(DISTINCT account)) AS accounts, bool_or(je_status <> 'P') AS has_unposted
  FROM l GROUP BY je_header_id
)
SELECT je_header_id, period_name, lines, total_dr, total_cr, round(total_dr - total_cr, 2) AS imbalance, accounts, has_unposted
FROM p WHERE abs(round(total_dr - total_cr, 2)) > 0.01
