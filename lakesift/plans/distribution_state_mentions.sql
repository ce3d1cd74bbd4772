-- Recalls per two-letter upper-case token in the distribution text, plus nationwide recalls.
SELECT state_token, count(*) AS recall_count
FROM (
  SELECT unnest(list_distinct(list_filter(regexp_extract_all(distribution_pattern, '[A-Za-z]+'),
                                          lambda t: regexp_full_match(t, '[A-Z]{2}')))) AS state_token
  FROM curated_recalls WHERE distribution_pattern IS NOT NULL
) AS t
GROUP BY state_token
UNION ALL
SELECT 'NATIONWIDE', count(*) FILTER (WHERE contains(lower(distribution_pattern), 'nationwide'))
FROM curated_recalls WHERE distribution_pattern IS NOT NULL
