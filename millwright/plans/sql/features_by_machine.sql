-- The training table in machine order, with its last fifth held out.
SELECT *,
       row_number() OVER (ORDER BY machine_id, ts, reading_id) AS position,
       CASE WHEN position <= count(*) OVER () * 4 // 5 THEN 'train' ELSE 'test' END AS split
FROM ${training_features}
