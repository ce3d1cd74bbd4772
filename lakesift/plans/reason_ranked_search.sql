-- The 20 best distinct reasons per search by BM25 (k1 = 1.2, b = 0.75).
WITH searches AS (
  SELECT unnest(['sterility failure vial', 'foreign particles in tablet', 'wrong strength consumer complaint']) AS query
),
docs AS (
  SELECT reason_for_recall, count(DISTINCT (event_id, recall_number)) AS recall_count,
    regexp_extract_all(lower(reason_for_recall), '[a-z0-9]+') AS terms
  FROM curated_recalls WHERE reason_for_recall IS NOT NULL GROUP BY reason_for_recall
),
totals AS (SELECT count(*) AS texts, avg(len(terms)) AS mean_length FROM docs),
postings AS (
  SELECT reason_for_recall, len(terms) AS length, term, count(*) AS times
  FROM (SELECT *, unnest(terms) AS term FROM docs) GROUP BY ALL
),
holding AS (SELECT term, count(*) AS n FROM postings GROUP BY term),
scores AS (
  SELECT query, reason_for_recall,
    round(sum(ln(1 + (texts - n + 0.5) / (n + 0.5)) * 2.2 * times / (times + 1.2 * (0.25 + 0.75 * length / mean_length))), 6) AS score
  FROM (SELECT query, unnest(string_split(query, ' ')) AS term FROM searches)
  JOIN postings USING (term) JOIN holding USING (term) CROSS JOIN totals
  GROUP BY query, reason_for_recall
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY query ORDER BY score DESC, reason_for_recall) AS position FROM scores
)
SELECT query, CAST(position AS INTEGER) AS position, reason_for_recall, score, recall_count
FROM placed JOIN docs USING (reason_for_recall) WHERE position <= 20
