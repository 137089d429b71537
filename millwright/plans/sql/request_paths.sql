-- Every node of the saved forest that a valid request passes.
WITH RECURSIVE inputs AS MATERIALIZED (
  SELECT * FROM ${request_point_features}
), input_values AS MATERIALIZED (
  UNPIVOT (SELECT * EXCLUDE (machine_id) FROM inputs)
  ON COLUMNS(* EXCLUDE (request_id)) INTO NAME feature VALUE value
), path AS (
  SELECT request_id, machine_id, NULL::BIGINT AS parent_id,
         unnest((SELECT list(node_id) FROM forest_nodes WHERE node_depth = 0)) AS node_id
  FROM inputs
  UNION ALL
  SELECT path.request_id, machine_id, node.node_id,
         CASE WHEN coalesce(value, (node.feature = 'machine_id=' || machine_id)::INT) <= threshold
              THEN left_id ELSE right_id END
  FROM path
  JOIN forest_nodes AS node ON node.node_id = path.node_id AND NOT is_leaf
  LEFT JOIN input_values AS input
    ON input.request_id = path.request_id AND input.feature = node.feature
)
SELECT request_id, parent_id, node_id, is_leaf, failure_share
FROM path JOIN forest_nodes USING (node_id)
