-- Key terms of each contract document; unreadable documents kept as failed parses.
WITH d AS (
  SELECT path AS file_name, try(decode(content)) AS t FROM doc_files WHERE starts_with(path, 'landing/contracts/')
),
p AS (
  SELECT file_name, t, COALESCE(regexp_matches(t, '(?im)^[ \t]*\QContract Number\E[ \t]*:'), FALSE) AS ok FROM d
),
v AS (
  SELECT file_name, ok,
         CASE WHEN regexp_matches(t, '(?im)^[ \t]*\QContract Number\E[ \t]*:([^\r\n]*)') THEN regexp_replace(regexp_extract(t, '(?im)^[ \t]*\QContract Number\E[ \t]*:([^\r\n]*)', 1), '^\s+|\s+$', '', 'g') END AS contract_number,
         CASE WHEN regexp_matches(t, '(?im)^[ \t]*\QSLA Tier\E[ \t]*:([^\r\n]*)') THEN regexp_replace(regexp_extract(t, '(?im)^[ \t]*\QSLA Tier\E[ \t]*:([^\r\n]*)', 1), '^\s+|\s+$', '', 'g') END AS sla_tier,
         CASE WHEN regexp_matches(t, '(?im)^[ \t]*\QTerm\E[ \t]*:([^\r\n]*)') THEN regexp_replace(regexp_extract(t, '(?im)^[ \t]*\QTerm\E[ \t]*:([^\r\n]*)', 1), '^\s+|\s+$', '', 'g') END AS term,
         CASE WHEN regexp_matches(t, '(?im)^[ \t]*\QAuto-Renewal\E[ \t]*:([^\r\n]*)') THEN regexp_replace(regexp_extract(t, '(?im)^[ \t]*\QAuto-Renewal\E[ \t]*:([^\r\n]*)', 1), '^\s+|\s+$', '', 'g') END AS auto_renew,
         CASE WHEN regexp_matches(t, '(?im)^[ \t]*\QStatus\E[ \t]*:([^\r\n]*)') THEN regexp_replace(regexp_extract(t, '(?im)^[ \t]*\QStatus\E[ \t]*:([^\r\n]*)', 1), '^\s+|\s+$', '', 'g') END AS status,
         CASE WHEN regexp_matches(t, '(?im)^[ \t]*\QEffective Date\E[ \t]*:([^\r\n]*)') THEN regexp_replace(regexp_extract(t, '(?im)^[ \t]*\QEffective Date\E[ \t]*:([^\r\n]*)', 1), '^\s+|\s+$', '', 'g') END AS effective_date
  FROM p
)
SELECT file_name, ok AS parse_succeeded,
       CASE WHEN ok THEN contract_number END AS doc_contract_number,
       CASE WHEN ok THEN sla_tier END AS doc_sla_tier,
       CASE WHEN ok AND regexp_matches(term, '^[0-9]+') THEN CAST(regexp_extract(term, '^([0-9]+)', 1) AS INTEGER) END AS doc_term_months,
       CASE WHEN ok AND lower(auto_renew) = 'yes' THEN TRUE WHEN ok AND lower(auto_renew) = 'no' THEN FALSE END AS doc_auto_renew,
       CASE WHEN ok THEN status END AS doc_status,
       CASE WHEN ok AND regexp_full_match(effective_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(effective_date AS DATE) END AS doc_effective_date
FROM v
