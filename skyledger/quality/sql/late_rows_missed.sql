WITH landed AS (
    SELECT make_timestamp(epoch_us(landed_at))::DATE AS landing_date, event_date, count(*) AS n
    FROM curated
    GROUP BY ALL),
marked AS (
    SELECT *, (SELECT max(e.event_date) FROM landed e WHERE e.landing_date < l.landing_date)
              AS watermark
    FROM landed l),
judged AS (
    SELECT *, watermark IS NOT NULL AND NOT coalesce(event_date > watermark, false) AS missed
    FROM marked)
SELECT landing_date, watermark,
       sum(n)::BIGINT AS landed_rows,
       coalesce(sum(n) FILTER (missed), 0)::BIGINT AS missed_rows,
       coalesce(sum(n) FILTER (missed AND event_date IS NULL), 0)::BIGINT AS undated_missed_rows,
       min(event_date) FILTER (missed) AS oldest_missed_date
FROM judged
GROUP BY ALL
