-- The five features whose tests raised an alerting request's probability most.
WITH steps AS MATERIALIZED (
  SELECT * FROM ${request_paths}
), alerts AS (
  SELECT request_id, avg(failure_share) AS probability_failure, count(*) AS trees
  FROM steps WHERE is_leaf GROUP BY request_id HAVING probability_failure > 0.5
), credits AS (
  SELECT request_id, parent.feature, sum(steps.failure_share - parent.failure_share) AS credit
  FROM steps JOIN forest_nodes AS parent ON parent.node_id = steps.parent_id
  GROUP BY request_id, parent.feature
)
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY credit DESC, feature))::INT AS place,
       feature, credit / trees AS contribution, probability_failure
FROM alerts JOIN credits USING (request_id)
QUALIFY place <= 5
