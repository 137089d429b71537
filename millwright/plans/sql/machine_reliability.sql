-- Each machine's failure rate and its mean hours between failures and until recovery.
WITH totals AS (
  SELECT machine_id, count(*) AS readings, sum(label)::BIGINT AS failures, avg(label) AS failure_rate
  FROM ${labelled_series}
  GROUP BY machine_id
), spells AS (
  SELECT * EXCLUDE (readings),
         lead(start_ts) OVER (PARTITION BY machine_id ORDER BY episode_no) AS next_start
  FROM ${failure_episodes}
)
SELECT machine_id, readings, failures, failure_rate, count(episode_no) AS episodes,
       avg(epoch_us(next_start) - epoch_us(recovered_ts)) / 3.6e9 AS mean_hours_between,
       avg(epoch_us(recovered_ts) - epoch_us(start_ts)) / 3.6e9 AS mean_hours_to_recover
FROM totals LEFT JOIN spells USING (machine_id)
GROUP BY ALL
