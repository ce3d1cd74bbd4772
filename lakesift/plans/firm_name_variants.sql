-- Firm spellings that differ only in case, spacing or Unicode composition.
SELECT firm_key, count(DISTINCT recalling_firm) AS variant_count,
       list_sort(list(DISTINCT recalling_firm)) AS variants, count(*) AS record_count
FROM (
  SELECT recalling_firm,
         trim(regexp_replace(lower(nfc_normalize(recalling_firm)), '[\t\n\x0B\f\r\x{85}\p{Z}]+', ' ', 'g'), ' ') AS firm_key
  FROM {{cleaned_records}}
  WHERE recalling_firm IS NOT NULL
) AS f
GROUP BY firm_key
HAVING count(DISTINCT recalling_firm) > 1
