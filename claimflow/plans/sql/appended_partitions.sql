-- What each month holds once all loads are appended. Its number of files is up to the writer.
SELECT
    year(claim_ts)::INT AS year, month(claim_ts)::INT AS month, count(*) AS row_count,
    count(DISTINCT claim_id) AS claims, coalesce(sum(amount), 0) AS total_amount
FROM (SELECT DISTINCT * FROM claim_loads)
GROUP BY ALL
