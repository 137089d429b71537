-- The saved forest on the features of the on-time arrivals.
WITH RECURSIVE inputs AS MATERIALIZED (
  SELECT * FROM ${arrival_features}
), input_values AS MATERIALIZED (
  UNPIVOT (SELECT * EXCLUDE (ts, machine_id) FROM inputs)
  ON COLUMNS(* EXCLUDE (reading_id)) INTO NAME feature VALUE value
), path AS (
  SELECT reading_id, machine_id, NULL::BIGINT AS parent_id,
         unnest((SELECT list(node_id) FROM forest_nodes WHERE node_depth = 0)) AS node_id
  FROM inputs
  UNION ALL
  SELECT path.reading_id, machine_id, node.node_id,
         CASE WHEN coalesce(value, (node.feature = 'machine_id=' || machine_id)::INT) <= threshold
              THEN left_id ELSE right_id END
  FROM path
  JOIN forest_nodes AS node ON node.node_id = path.node_id AND NOT is_leaf
  LEFT JOIN input_values AS input
    ON input.reading_id = path.reading_id AND input.feature = node.feature
), scores AS (
  SELECT reading_id, avg(failure_share) AS probability_failure
  FROM path JOIN forest_nodes USING (node_id) WHERE is_leaf GROUP BY reading_id
)
SELECT reading_id, machine_id, ts,
       (probability_failure > 0.5)::INT AS prediction, probability_failure
FROM inputs JOIN scores USING (reading_id)
