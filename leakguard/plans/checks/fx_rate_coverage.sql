SELECT from_currency, to_currency, min(conversion_date) AS first_date, max(conversion_date) AS last_date,
       CAST(count(DISTINCT conversion_date) AS BIGINT) AS days_present,
       CAST(date_diff('day', min(conversion_date), max(conversion_date)) + 1 - count(DISTINCT conversion_date) AS BIGINT) AS days_missing,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT conversion_date, conversion_rate, conversion_type, rate_source
                                               FROM fx_rates f2 WHERE f2.from_currency = f.from_currency AND f2.to_currency = f.to_currency)) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT conversion_date FROM fx_rates f3
                                   WHERE f3.from_currency = f.from_currency AND f3.to_currency = f.to_currency
                                   GROUP BY conversion_date HAVING count(DISTINCT conversion_rate) > 1)) AS BIGINT) AS conflicting_days
FROM fx_rates f GROUP BY from_currency, to_currency
