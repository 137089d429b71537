-- Every category of the text features, with a slot if it occurs in the train rows.
WITH divided AS (
  SELECT machine_id, shift_name, product_code,
         row_number() OVER (ORDER BY ts, machine_id, record_id) <= count(*) OVER () * 4 // 5
           AS is_train
  FROM ${open_schema_features}
), counts AS (
  SELECT column_name, category,
         list_position(['machine_id', 'shift_name', 'product_code'], column_name) AS place,
         count(*) FILTER (is_train) AS train_rows, count(*) FILTER (NOT is_train) AS test_rows
  FROM divided UNPIVOT (category FOR column_name IN (machine_id, shift_name, product_code))
  GROUP BY column_name, category
)
SELECT column_name, category,
       CASE WHEN train_rows > 0
            THEN row_number() OVER (PARTITION BY train_rows > 0 ORDER BY place, category) - 1
       END AS slot,
       train_rows, test_rows
FROM counts
